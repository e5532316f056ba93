import math
from random import Random

import pytest
from pyspark.sql import functions as F

from assayline.llm.mixing import (
    plan_mix,
    prose_quality,
    explode_copies,
    cyclic_source_weights,
)
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    make_low_quality_text,
    prose,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, make_df

SCHEMA = "doc_id bigint, text string, source string"


def make_mix_plan(docs, **options):
    return plan_mix(docs, cyclic_source_weights((3, 1, 2)), prose_quality(), **options)


def test_redistributes_budget_above_source_cap(spark):
    sizes = {"B": 10, "a": 500, "é": 200, None: 400}
    docs = make_df(
        spark, [(size, "w " * size, source) for source, size in sizes.items()], SCHEMA
    )
    # With a budget of 1665 words, B is capped at 20, then é at 400, then the null source at 800.
    expected = [
        ("B", 10, 20.0, 20),
        ("a", 500, 445.0, 500),
        ("é", 200, 400.0, 400),
        (None, 400, 800.0, 800),
    ]
    assert_rows_equal(
        make_mix_plan(docs).select("source", "source_size", "target", "taken"), expected
    )


def test_sampling_matches_full_sort_per_source(spark):
    rng = Random(1)
    rows = [
        (doc_id, "w " * rng.randint(1, 40), rng.choice("aaaaabbcd"))
        for doc_id in range(30_000)
    ]
    quality = 1 + F.col("doc_id") % 4
    hash_bits = F.shiftrightunsigned(F.xxhash64(F.lit(7), "doc_id", "text"), 12)
    plan_df = plan_mix(
        make_df(spark, rows, SCHEMA), cyclic_source_weights((3, 1, 2)), quality, seed=7
    )
    plan_rows = plan_df.withColumn("bits", hash_bits).collect()
    for source in "abcd":
        source_rows = [row for row in plan_rows if row.source == source]
        epochs, remainder = divmod(source_rows[0].target, source_rows[0].source_size)
        for row in sorted(
            source_rows,
            key=lambda row: -math.log((row.bits + 0.5) / 2**52) / (1 + row.doc_id % 4),
        ):
            assert row.copies == epochs + (row.size < 2 * remainder)
            remainder -= row.size
        assert sum(row.taken for row in source_rows) == pytest.approx(
            source_rows[0].target, abs=20
        )


def test_sampling_prefers_high_quality_documents_and_is_deterministic(spark):
    docs = documents(
        spark,
        [
            prose(seed, 30) if seed % 2 else make_low_quality_text(4 * seed + 1, 30)
            for seed in range(400)
        ],
    )
    plan_df = make_mix_plan(docs, budget=0.3)
    sampled_labels = [row.doc_id % 2 for row in explode_copies(plan_df).collect()]
    assert len(sampled_labels) == 120 and sum(sampled_labels) > 90
    assert_rows_equal(make_mix_plan(docs.repartition(3), budget=0.3), plan_df)


def test_handles_null_blank_long_and_duplicate_rows(spark):
    rows = [
        (None, None, None),
        (1, " ", "a"),
        (2, "x y", "a"),
        (2, "x y", "a"),
        (None, "w " * 500_000, ""),
    ]
    plan_df = plan_mix(make_df(spark, rows, SCHEMA), F.lit(1), F.lit(None), budget=5)
    expected = [(0, 0.0, 0), (0, 8.0, 0), (2, 8.0, 2), (2, 8.0, 2), (500_000, 1e6, 2)]
    assert_rows_equal(plan_df.select("size", "target", "copies"), expected)
    assert explode_copies(plan_df).count() == 6


def test_source_with_null_weight_is_not_sampled(spark):
    docs = make_df(spark, [(1, "a b", "kept"), (2, "c d", "unlisted")], SCHEMA)
    plan_df = plan_mix(docs, F.when(F.col("source") == "kept", 0.1), F.lit(1), budget=1)
    assert_rows_equal(plan_df.select("doc_id", "taken"), [(1, 4), (2, 0)])


def test_handles_empty_input_and_column_name_collisions(spark):
    assert make_mix_plan(documents(spark, [])).count() == 0
    docs = with_clashing_columns(
        documents(spark, ["a"]), "size", "target", "copies", "cutoff", "epochs"
    )
    assert_columns_preserved(explode_copies(make_mix_plan(docs)))
