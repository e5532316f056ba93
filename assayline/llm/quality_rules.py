"""Heuristic quality rules that reject documents that are too short, repetitive, or unlike prose in any known language.

All rules are native column expressions over a document's text, so they need no shuffle and no Python on the executors.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayline.llm.corpus import null_to_empty
from assayline.llm.frames import constant_array, let, with_struct_fields
from assayline.llm.words import TOKEN, extract_tokens

REPEAT_WINDOW = 8

# Uppercase letters, digits and prose punctuation. The remaining classes are whitespace, lowercase letters and other.
_COUNTED_CHAR_CLASSES = (
    r"[\p{Lu}\p{Lt}]",
    r"\p{N}",
    r"""[.,;:?'"()\p{Pd}\p{Pi}\p{Pf}¿„…]""",
)
_LOWERCASE_OR_WHITESPACE = r"[a-z\x20\x09-\x0D\p{Ll}\p{Lo}\p{Lm}\p{M}]+"
_SYMBOL = r"[#*$%&|<>]"


@dataclass(frozen=True)
class LanguageReference:
    """Reference character and word distributions for typical prose in a language.

    ``classes`` holds the proportions of whitespace, lowercase, uppercase, digits, punctuation and other characters.
    ``words`` maps the most common words, in lowercase, to their frequency per thousand words.
    """

    language: str
    classes: Sequence[float]
    words: Mapping[str, float]


def _parse_word_frequencies(entries: str) -> dict[str, float]:
    return {word: float(count) for word, count in map(str.split, entries.split(","))}


# Approximate frequencies for general written text.
REFERENCES = (
    LanguageReference(
        "en",
        (0.165, 0.773, 0.028, 0.008, 0.025, 0.001),
        _parse_word_frequencies(
            "the 62, of 32, and 27, to 25, a 21, in 19, that 11, is 10, it 10, was 9, for 9, on 7, with 7, as 6, "
            "be 6, by 5, at 5, this 5, are 5, not 5"
        ),
    ),
    LanguageReference(
        "de",
        (0.138, 0.778, 0.050, 0.008, 0.025, 0.001),
        _parse_word_frequencies(
            "der 35, die 35, und 25, in 18, den 11, das 11, von 10, zu 10, mit 9, sich 8, im 8, auf 7, für 7, ist 7, "
            "des 7, nicht 7, ein 7, dem 6, eine 6, als 5"
        ),
    ),
    LanguageReference(
        "fr",
        (0.160, 0.775, 0.022, 0.008, 0.034, 0.001),
        _parse_word_frequencies(
            "de 52, la 28, le 23, et 20, les 19, à 18, des 16, en 14, un 12, du 11, est 11, une 10, que 9, pour 8, "
            "dans 8, qui 8, par 6, sur 6, au 6, pas 6"
        ),
    ),
    LanguageReference(
        "es",
        (0.165, 0.780, 0.025, 0.008, 0.021, 0.001),
        _parse_word_frequencies(
            "de 65, la 41, que 30, el 30, en 28, y 27, a 21, los 17, se 13, del 12, las 11, un 11, por 10, con 10, "
            "no 10, una 9, su 7, para 7, es 7, al 6"
        ),
    ),
)


@dataclass(frozen=True)
class DistanceThreshold:
    """Maximum allowed distance between a histogram and its reference.

    Small samples are noisy, so the threshold only applies to samples of at least ``least_length`` observations. The
    squared threshold is also raised by ``noise / sample_size``, matching how sampling divergence shrinks with size.
    """

    distance: float
    noise: float
    least_length: int

    def is_exceeded(self, distance: Column, sample_size: Column) -> Column:
        """Check whether ``distance`` exceeds the threshold for ``sample_size``. A null distance returns false."""
        exceeds_threshold = distance**2 > self.distance**2 + F.try_divide(
            F.lit(self.noise), sample_size
        )
        return F.coalesce(
            exceeds_threshold & (sample_size >= self.least_length), F.lit(False)
        )


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for rejecting a document. The sample size for ``classes`` is measured in characters."""

    least_words: int = 20
    most_repeat_percent: int = 30
    classes: DistanceThreshold = DistanceThreshold(
        distance=0.17, noise=6, least_length=80
    )
    words: DistanceThreshold = DistanceThreshold(
        distance=0.28, noise=5, least_length=50
    )


def apply_quality_rules(
    documents: DataFrame,
    references: Sequence[LanguageReference] = REFERENCES,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add quality metrics computed over each full text, plus the ``base_failed`` and ``kept`` flags.

    - ``n_words`` and ``word_chars``: number of whitespace-delimited tokens and their total length in code points
    - ``n_symbols``: number of characters in ``#*$%&|<>``
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line
    - ``n_repeat_words``: number of words covered by an 8-gram that occurs more than once in the text
    - ``language``: the reference with the smallest word distance; ties are broken by class distance, then by name
    - ``word_distance`` and ``class_distance``: Jensen-Shannon distances from that reference, from 0 to 1

    A document fails the base rules if it is too short or too repetitive. It is kept if it passes them and neither
    distance exceeds its threshold. Null or blank texts get counts of 0, a null language and distances, and are rejected.
    """
    text = null_to_empty("text")
    n_words = F.col("n_words")
    with_metrics = with_struct_fields(
        documents,
        let(
            extract_tokens(text),
            lambda tokens: _compute_text_metrics(text, tokens, references),
        ),
    )
    is_repetitive = (
        100 * F.col("n_repeat_words") > thresholds.most_repeat_percent * n_words
    )
    base_failed = (n_words < thresholds.least_words) | is_repetitive
    is_char_outlier = thresholds.classes.is_exceeded(
        F.col("class_distance"), F.length(text)
    )
    is_word_outlier = thresholds.words.is_exceeded(F.col("word_distance"), n_words)
    return with_metrics.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~(base_failed | is_char_outlier | is_word_outlier),
        }
    )


def fit_reference(
    documents: DataFrame, language: str, vocab_size: int = 20
) -> LanguageReference:
    """Fit a language reference on all the given documents, which should be clean prose in a single language."""
    text = null_to_empty("text")
    word_counts = (
        documents.select(F.explode(_extract_letter_runs(text)).alias("word"))
        .rollup("word")
        .count()
    )
    # The rollup's grand total row, whose word is null, sorts first.
    top_words = word_counts.orderBy(F.desc("count"), "word").take(vocab_size + 1)
    if not top_words:
        raise ValueError(f"no words to measure {language!r} on")
    class_counts = let(
        _remove_lowercase_and_whitespace(text),
        lambda stripped_text: _count_char_classes(
            text, F.length(F.array_join(extract_tokens(text), "")), stripped_text
        ),
    )
    class_totals = [
        row[1]
        for row in documents.select(F.posexplode(class_counts))
        .groupBy("pos")
        .sum("col")
        .sort("pos")
        .collect()
    ]
    word_frequencies = {
        word: 1000 * count / top_words[0]["count"] for word, count in top_words[1:]
    }
    return LanguageReference(
        language,
        [count / sum(class_totals) for count in class_totals],
        word_frequencies,
    )


def jensen_shannon_distance(counts: Column, expected_probs: Sequence[float]) -> Column:
    """Compute the base-2 Jensen-Shannon distance between ``counts`` and ``expected_probs``; null if all counts are zero."""

    def divergence_term(observed: Column, expected: Column) -> Column:
        observed_term, expected_term = (
            F.when(prob == 0, 0.0).otherwise(
                prob * F.log2(2 * prob / (observed + expected))
            )
            for prob in (observed, expected)
        )
        return (observed_term + expected_term) / 2

    def normalize(values: Column) -> Column:
        return let(
            _array_sum(values),
            lambda total: F.transform(values, lambda count: F.try_divide(count, total)),
        )

    return F.sqrt(
        F.abs(
            _array_sum(
                F.zip_with(
                    let(counts, normalize),
                    constant_array(expected_probs, "double"),
                    divergence_term,
                )
            )
        )
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def _compute_text_metrics(
    text: Column, tokens: Column, references: Sequence[LanguageReference]
) -> Column:
    def build_metrics(word_chars: Column, stripped_text: Column) -> Column:
        non_blank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(TOKEN))
        counts = {
            "n_words": F.size(tokens),
            "word_chars": word_chars,
            "n_symbols": F.regexp_count(stripped_text, F.lit(_SYMBOL)),
            "n_dup_lines": let(
                non_blank_lines,
                lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
            ),
            "n_repeat_words": _count_repeated_words(tokens),
        }
        nearest = let(
            _count_char_classes(text, word_chars, stripped_text),
            lambda class_counts: _find_nearest_reference(
                text, class_counts, references
            ),
        )
        return let(
            F.when(F.size(tokens) > 0, nearest),
            lambda best_match: F.struct(
                *[count.cast("long").alias(name) for name, count in counts.items()],
                *[
                    best_match[name].alias(name)
                    for name in ("language", "word_distance", "class_distance")
                ],
            ),
        )

    return let(
        F.length(F.array_join(tokens, "")),
        lambda word_chars: let(
            _remove_lowercase_and_whitespace(text),
            lambda stripped_text: build_metrics(word_chars, stripped_text),
        ),
    )


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by repeated n-grams.

    N-grams are compared by 64-bit hash and only sorted if there are duplicates, so the worst case is O(n log n).
    """

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram.hash == F.get(sorted_ngrams, i - 1).hash) | (
                ngram.hash == F.get(sorted_ngrams, i + 1).hash
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        ngram_size = F.lit(REPEAT_WINDOW)
        return _array_sum(
            F.transform(
                starts,
                lambda start, i: F.least(F.get(starts, i + 1) - start, ngram_size),
            )
        )

    def count_from_hashes(hashes: Column) -> Column:
        sorted_ngrams = F.sort_array(
            F.transform(
                hashes,
                lambda ngram_hash, i: F.struct(
                    ngram_hash.alias("hash"), i.alias("start")
                ),
            )
        )
        all_distinct = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(all_distinct, 0).otherwise(
            let(let(sorted_ngrams, find_duplicate_starts), count_covered_words)
        )

    positions = F.sequence(F.lit(1), F.size(tokens) - REPEAT_WINDOW + 1)
    hashes = F.transform(
        positions, lambda position: F.xxhash64(F.slice(tokens, position, REPEAT_WINDOW))
    )
    return F.when(
        F.size(tokens) > REPEAT_WINDOW, let(hashes, count_from_hashes)
    ).otherwise(0)


def _remove_lowercase_and_whitespace(text: Column) -> Column:
    """Remove lowercase letters and whitespace, leaving a short string that is cheap to scan repeatedly."""
    return F.regexp_replace(text, _LOWERCASE_OR_WHITESPACE, "")


def _count_char_classes(
    text: Column, word_chars: Column, stripped_text: Column
) -> Column:
    pattern_counts = [
        F.regexp_count(stripped_text, F.lit(pattern))
        for pattern in _COUNTED_CHAR_CLASSES
    ]
    return _append_remainder(
        F.array(
            F.length(text) - word_chars,
            word_chars - F.length(stripped_text),
            *pattern_counts,
        ),
        F.length(text),
    )


def _append_remainder(counts: Column, total: Column) -> Column:
    return let(
        counts.cast("array<double>"),
        lambda values: F.array_append(values, total - _array_sum(values)),
    )


def _extract_letter_runs(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[a-z\p{L}\p{M}]+"), 0)


def _find_nearest_reference(
    text: Column, class_counts: Column, references: Sequence[LanguageReference]
) -> Column:
    vocabulary = sorted({word for reference in references for word in reference.words})

    def compute_distances(
        reference: LanguageReference, common_words: Column, n_words: Column
    ) -> Column:
        def count_occurrences(word: Column) -> Column:
            return (
                F.octet_length(common_words)
                - F.octet_length(F.replace(common_words, word))
            ) / F.octet_length(word)

        word_counts = F.transform(
            constant_array([f"<{word}>" for word in reference.words], "string"),
            count_occurrences,
        )
        expected_probs = [count / 1000 for count in reference.words.values()]
        expected_probs.append(max(0, 1 - sum(expected_probs)))
        return F.struct(
            jensen_shannon_distance(
                _append_remainder(word_counts, n_words), expected_probs
            ).alias("word_distance"),
            jensen_shannon_distance(class_counts, reference.classes).alias(
                "class_distance"
            ),
            F.lit(reference.language).alias("language"),
        )

    def select_nearest(words: Column) -> Column:
        # Counting in a short string of only the common words is much cheaper than scanning the array once per word.
        joined_words = F.array_join(
            F.filter(words, lambda word: word.isin(vocabulary)), "><"
        )
        delimited_words = F.concat(F.lit("<"), joined_words, F.lit(">"))
        n_words = F.greatest(F.size(words), F.lit(1))
        return let(
            delimited_words,
            lambda common_words: F.array_min(
                F.array(
                    *[
                        compute_distances(reference, common_words, n_words)
                        for reference in references
                    ]
                )
            ),
        )

    return let(_extract_letter_runs(text), select_nearest)
