"""Allow or block URLs using rules, falling back to logistic regression on character n-grams.

Classification is a single expression of built-in Spark functions, with the model weights embedded as a constant.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayline.llm.corpus import null_to_empty
from assayline.llm.fitting import minimize, sigmoid
from assayline.llm.frames import constant_array, let, with_struct_fields
from assayline.llm.words import lower_ascii

NGRAM_SIZES = (3, 4, 5)

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for paths starting with ``path`` on a host and all of its subdomains."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression model: the log odds of blocking are the intercept plus the URL's hashed n-gram weights."""

    weights: np.ndarray
    intercept: float


def train_url_model(
    labelled: DataFrame,
    num_features: int = 1 << 15,
    max_rows: int = 50_000,
    penalty: float = 1,
) -> UrlModel:
    """Fit the model on the ``url`` and ``blocked`` columns, sampling at most ``max_rows`` rows by hash.

    Unlabelled and duplicate rows are dropped. With no training rows, every URL scores 0.5 and is allowed.
    """
    examples = (
        labelled.select("url", F.col("blocked").cast("int"))
        .dropna(subset="blocked")
        .distinct()
    )
    sampled = with_struct_fields(
        examples.orderBy(F.xxhash64("url", "blocked")).limit(max_rows),
        _parse_host_and_path(),
    )
    table = sampled.select(
        _hash_ngrams(num_features).alias("grams"), "blocked"
    ).toArrow()
    ngrams = table["grams"].combine_chunks()
    labels = table["blocked"].to_numpy()
    feature_indices = ngrams.flatten().to_numpy()
    row_indices = ngrams.value_parent_indices().to_numpy()

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = (
            np.bincount(row_indices, weights[feature_indices], len(labels))
            + weights[-1]
        )
        errors = sigmoid(logits) - labels
        gradient = np.append(
            np.bincount(feature_indices, errors[row_indices], num_features),
            errors.sum(),
        )
        return np.logaddexp(0, logits).sum() - logits @ labels, gradient

    coefficients = minimize(loss_and_gradient, num_features + 1, penalty).round(4)
    return UrlModel(coefficients[:-1], float(coefficients[-1]))


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Classify the ``url`` column, adding ``host``, ``path``, ``rule``, ``block_score`` and ``verdict``.

    The host follows the first ``://`` and is ASCII-lowercased. The path ends before ``?`` or ``#``. Both are empty if
    the URL is null or has no ``://``, and the model still scores it as usual. The longest matching rule takes
    precedence, with block rules winning ties. If no rule matches, URLs scoring above ``threshold`` are blocked.
    """
    weights = constant_array(model.weights, "double")
    logit = F.aggregate(
        _hash_ngrams(len(model.weights)),
        F.lit(model.intercept),
        lambda acc, i: acc + weights[i],
    )

    def classify(rule: Column, score: Column) -> Column:
        verdict = F.coalesce(
            rule.verdict, F.when(score > threshold, "block").otherwise("allow")
        )
        return F.struct(
            rule.rule.alias("rule"),
            score.alias("block_score"),
            verdict.alias("verdict"),
        )

    result = let(
        _match_longest_rule(rules),
        lambda rule: let(1 / (1 + F.exp(-logit)), lambda score: classify(rule, score)),
    )
    return with_struct_fields(with_struct_fields(pages, _parse_host_and_path()), result)


def _parse_host_and_path() -> Column:
    host, path = (
        F.regexp_extract(null_to_empty("url"), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    return F.struct(lower_ascii(host).alias("host"), path.alias("path"))


def _hash_ngrams(num_features: int) -> Column:
    """Hash host and path n-grams to distinct feature indices, collapsing each punctuation run to one separator."""

    def hash_column(name: str) -> Column:
        def hash_windows(chars: Column, n: int) -> Column:
            starts = F.sequence(F.lit(1), F.greatest(F.size(chars) - n + 1, F.lit(1)))
            return F.transform(
                starts,
                lambda i: F.pmod(
                    F.hash(F.lit(name), F.slice(chars, i, n)), num_features
                ),
            )

        # Slicing an array takes constant time, whereas a string would be scanned from the start for every n-gram.
        char_array = F.split(
            F.regexp_replace(
                F.concat(F.lit("."), F.lower(name), F.lit(".")), r"\p{Punct}+", "."
            ),
            "",
        )
        return let(
            char_array,
            lambda chars: F.concat(*[hash_windows(chars, n) for n in NGRAM_SIZES]),
        )

    return F.array_union(hash_column("host"), hash_column("path"))


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    def match_rule(rule: Rule) -> Column:
        match = F.concat(F.lit("."), "host").endswith(f".{rule.host}") & F.col(
            "path"
        ).startswith(rule.path)
        return F.when(
            match,
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )

    by_precedence = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block")
    )
    return F.coalesce(
        *map(match_rule, by_precedence),
        F.lit(None).cast("struct<rule: string, verdict: string>"),
    )
