import math
import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from assayline.llm.quality_rules import (
    apply_quality_rules,
    fit_reference,
    jensen_shannon_distance,
)
from assayline.llm.words import TOKEN
from tests.llm.corpora import (
    assert_columns_preserved,
    collect_by_id,
    documents,
    make_low_quality_text,
    get_executed_plan,
    prose,
    with_clashing_columns,
)
from tests.support import assert_rows_equal

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def brute_force_counts(text):
    words = re.findall(TOKEN, text)
    lines = [line for line in text.split("\n") if re.search(TOKEN, line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols, failed = sum(map(text.count, "#*$%&|<>")), len(
        words
    ) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_counts_match_brute_force(spark):
    rng = Random(1)
    fragments = [
        "a ",
        "a ",
        "a ",
        "a ",
        "a ",
        "a\n",
        "b\t",
        "<😀>\r\n",
        "\u00a0\x0b",
        "\n \n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 90))) for _ in range(150)]
    texts += [
        None,
        "",
        " \n ",
        "x " * 8,
        "x " * 9,
        "123 456",
        prose(1, 100_000) + "\n" + prose(1, 72),
        "y " * 50_000,
    ]
    actual_df = apply_quality_rules(documents(spark, texts)).select(
        "doc_id", *COUNT_COLUMNS
    )
    assert_rows_equal(
        actual_df,
        [
            (doc_id, *brute_force_counts(text or ""))
            for doc_id, text in enumerate(texts)
        ],
    )


def test_jensen_shannon_distance_matches_known_values(spark):
    cases = [
        ([1, 1], [0.5, 0.5]),
        ([3, 0], [0, 1]),
        ([4, 0], [0.5, 0.5]),
        ([0, 0], [0.5, 0.5]),
    ]
    distances = [
        jensen_shannon_distance(F.lit(counts), reference_probs)
        for counts, reference_probs in cases
    ]
    actual_df = spark.range(1).select(F.array(*distances))
    assert actual_df.first()[0] == [
        0,
        1,
        pytest.approx(math.sqrt(1.5 - 0.75 * math.log2(3))),
        None,
    ]


def test_keeps_prose_of_varying_length_and_rejects_low_quality_text(spark):
    texts = [prose(n_words, n_words) for n_words in (20, 30, 50, 80, 200, 3000)] + [
        make_low_quality_text(seed, 200) for seed in range(4)
    ]
    rows_by_id = collect_by_id(apply_quality_rules(documents(spark, [*texts, None])))
    assert [rows_by_id[doc_id].kept for doc_id in range(11)] == [True] * 6 + [False] * 5
    assert [rows_by_id[doc_id].base_failed for doc_id in (6, 7, 8, 9)] == [
        False,
        False,
        False,
        True,
    ]
    assert (
        rows_by_id[5].language,
        rows_by_id[10].language,
        rows_by_id[10].word_distance,
    ) == ("en", None, None)


def test_missing_common_words_rejects_only_long_texts(spark):
    texts = [
        prose(1, n_words).translate(str.maketrans("aeiot", "uuyuk"))
        for n_words in (30, 600)
    ]
    assert_rows_equal(
        apply_quality_rules(documents(spark, texts)).select("doc_id", "kept"),
        [(0, True), (1, False)],
    )


def test_fitted_reference_accepts_another_language(spark):
    docs_df = documents(
        spark,
        [
            prose(seed, 600).translate(str.maketrans("aeiot", "аеиот"))
            for seed in range(6)
        ],
    )
    reference = fit_reference(docs_df.filter("doc_id < 3"), "xx")
    assert (
        sum(reference.classes) == pytest.approx(1)
        and next(iter(reference.words)) == "тhе"
    )
    assert_rows_equal(
        apply_quality_rules(docs_df, [reference]).select("language", "kept"),
        [("xx", True)] * 6,
    )


def test_empty_input_duplicates_column_collisions_and_physical_plan(spark):
    assert apply_quality_rules(documents(spark, [])).count() == 0
    result_df = apply_quality_rules(
        with_clashing_columns(
            documents(spark, [prose(1)] * 2, [None] * 2), "kept", "N_WORDS"
        )
    )
    assert (
        not re.search("Python|Exchange", get_executed_plan(result_df))
        and result_df.filter("kept").count() == 2
    )
    assert_columns_preserved(result_df)
