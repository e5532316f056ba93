import re
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from assayline.llm.decontamination import find_contamination, remove_spans
from assayline.llm.fm_index import PADDING, FmIndex, build_suffix_array
from assayline.llm.words import WORD, expand_ranges, split_words
from tests.llm.corpora import (
    assert_columns_preserved,
    collect_by_id,
    documents,
    get_executed_plan,
    prose,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, make_df

ITEM_SCHEMA = "item_id bigint, text string"
PASSAGE = "one two three four five six seven eight nine ten eleven"

hypothesis_settings = settings(deadline=None, database=None)
symbol_lists = st.lists(st.integers(1, 3), min_size=1, max_size=200)


def plain_words(text):
    return re.findall(WORD, (text or "").encode().lower().decode())


def brute_force_overlap(text, items, window):
    doc_words = plain_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = plain_words(item_text)
        width = min(window, len(item_words))
        ngrams = {
            tuple(item_words[start : start + width])
            for start in range(len(item_words) - width + 1)
        } - {()}
        for start in range(len(doc_words)):
            if tuple(doc_words[start : start + width]) in ngrams:
                hit_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    return len(doc_words), len(hit_positions), sorted(map(str, matched_ids - {None}))


@hypothesis_settings
@given(st.lists(st.none() | st.text(), min_size=1))
def test_batch_tokenization_matches_per_text_tokenization(texts):
    words = split_words(pa.array(["ahead", *texts], pa.string())[1:])
    tokens = [word.decode() for word in words.vocabulary.take(words.ids).to_pylist()]
    assert [
        tokens[start:end] for start, end in zip(words.offsets, words.offsets[1:])
    ] == list(map(plain_words, texts))


@hypothesis_settings
@given(symbol_lists, st.sampled_from([1, 1 << 22]))
def test_suffix_array_is_sorted_for_small_and_large_symbols(symbols, scale):
    terminated = [*symbols, 0]
    assert build_suffix_array(np.array(terminated) * scale).tolist() == sorted(
        range(len(terminated)), key=lambda i: terminated[i:]
    )


@hypothesis_settings
@given(
    symbol_lists, st.lists(st.integers(1, 3), min_size=1, max_size=4), st.integers(1, 9)
)
def test_fm_index_locates_all_occurrences(symbols, pattern, sample_rate):
    symbols = [*symbols, 3]
    index = FmIndex(np.array(symbols), sample_rate)
    _, rows = expand_ranges(*index.search(np.array([[*pattern, PADDING]])))
    assert sorted(index.locate(rows)) == [
        i for i in range(len(symbols)) if symbols[i : i + len(pattern)] == pattern
    ]


@pytest.mark.parametrize(
    "sizes",
    [
        {},
        {"shard_bytes": 300, "block_bytes": 120},
        {"block_bytes": 60, "blocks_per_pass": 2},
    ],
)
def test_hits_match_brute_force_across_shard_and_block_sizes(spark, sizes):
    rng = Random(1)

    def make_random_text(max_words):
        return " ".join(
            rng.choices(
                ["a", "B,", "é", "É", "7", "x_y", "\n語"], k=rng.randint(0, max_words)
            )
        )

    items = [(i * 7, make_random_text(12)) for i in range(14)] + [
        (None, "a a a a"),
        (7, "7 7"),
        (3, None),
        (4, "..."),
    ]
    texts = [make_random_text(60) for _ in range(80)] + [None, "", "?!"]
    result_df = find_contamination(
        documents(spark, texts),
        make_df(spark, items + items[:2], ITEM_SCHEMA),
        window=4,
        **sizes,
    )
    expected = [
        (doc_id, *brute_force_overlap(doc_text, items, 4))
        for doc_id, doc_text in enumerate(texts)
    ]
    assert_rows_equal(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids"), expected
    )


@pytest.mark.parametrize("window", [1, 2, 7, 10])
def test_finds_passages_at_any_offset_for_any_item_length(spark, window):
    word_lists = [
        [f"w{length}n{pos}" for pos in range(length)] for length in range(1, 24)
    ]
    items = [(item_id, " ".join(words)) for item_id, words in enumerate(word_lists)]
    texts = [
        " ".join(words[start : start + width])
        for words in word_lists
        for start in range(len(words))
        for width in (window - 1, window)
    ]
    result_df = find_contamination(
        documents(spark, texts), make_df(spark, items, ITEM_SCHEMA), window
    )
    expected = [
        (doc_id, *brute_force_overlap(doc_text, items, window))
        for doc_id, doc_text in enumerate(texts)
    ]
    assert_rows_equal(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids"), expected
    )


def test_spans_are_merged_and_removed(spark):
    texts = [
        f"Größe: {PASSAGE.upper()}, {PASSAGE}. Ende",
        f"{PASSAGE}!",
        "one two three four five",
        PASSAGE[24:],
        None,
    ]
    result_df = find_contamination(
        documents(spark, texts).coalesce(1), make_df(spark, [(1, PASSAGE)], ITEM_SCHEMA)
    )
    assert [tuple(span) for span in collect_by_id(result_df)[0].spans] == [
        (1, 23, 9, 9 + 2 * len(PASSAGE) + 2)
    ]
    assert_rows_equal(
        remove_spans(result_df).select("doc_id", "text"),
        [(0, "Größe:  … . Ende"), *list(enumerate(texts))[2:]],
    )


def test_span_removal_does_not_create_new_matches(spark):
    items_df = make_df(spark, [(1, PASSAGE), (2, "stop here")], ITEM_SCHEMA)
    cleaned_df = remove_spans(
        find_contamination(
            documents(spark, [PASSAGE.replace("five", "five stop here")]), items_df
        )
    )
    assert [
        row.n_hit for row in find_contamination(cleaned_df, items_df).collect()
    ] == [0]


def test_searches_long_text_fully_and_preserves_duplicate_rows(spark):
    docs = documents(
        spark, [f"{prose(1, 300_000)} {PASSAGE}", PASSAGE, PASSAGE], [1, None, None]
    )
    result_df = find_contamination(
        docs, make_df(spark, [(1, PASSAGE)], ITEM_SCHEMA), shard_bytes=1000
    )
    assert_rows_equal(
        result_df.select("doc_id", "n_words", "n_hit"),
        [(1, 300_011, 11), (None, 11, 11), (None, 11, 11)],
    )


def test_handles_empty_input_and_column_name_collisions(spark):
    items_df = make_df(spark, [(1, PASSAGE)], ITEM_SCHEMA)
    docs = documents(spark, [PASSAGE + " more"])
    assert find_contamination(documents(spark, []), items_df).count() == 0
    assert_rows_equal(
        find_contamination(docs, items_df.limit(0)).select("n_words", "n_hit"),
        [(12, 0)],
    )
    assert_columns_preserved(
        remove_spans(
            find_contamination(with_clashing_columns(docs, "SPANS", "n_hit"), items_df)
        )
    )


def test_corpus_is_indexed_once_without_shuffle(spark):
    plan = get_executed_plan(
        remove_spans(
            find_contamination(
                documents(spark, ["a"]), make_df(spark, [(1, PASSAGE)], ITEM_SCHEMA)
            )
        )
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_multi_block_benchmark_runs_in_one_pass_without_materializing_corpus(spark):
    items_df = make_df(
        spark, [(item_id, f"{PASSAGE} {item_id}") for item_id in range(20)], ITEM_SCHEMA
    )
    result_df = find_contamination(
        documents(spark, [PASSAGE]), items_df, block_bytes=10
    )
    assert (
        get_executed_plan(result_df).count("ArrowEvalPython") == 1
        and not result_df.inputFiles()
    )
    assert_rows_equal(
        result_df.select("n_hit", "item_ids"), [(11, sorted(map(str, range(20))))]
    )
