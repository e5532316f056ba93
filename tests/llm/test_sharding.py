from collections import defaultdict
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F

from assayline.llm.sharding import assign_shards, shard_documents, write_shards
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    get_executed_plan,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, make_df, session_settings


def collect_shards(df):
    """Collect rows by shard in slot order, asserting that slots are contiguous from zero."""
    shards = defaultdict(list)
    for row in sorted(df.collect(), key=lambda row: (row.shard, row.slot)):
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    return shards


def test_shard_boundaries_are_within_tolerance_on_skewed_data(spark):
    rng = Random(1)
    texts = ["copy " * 10] * 3000 + [
        f"{i}" + "é" * rng.randint(0, 50) for i in range(6000)
    ]
    shards = collect_shards(shard_documents(documents(spark, texts), 7))
    cumulative_sizes = list(
        accumulate(sum(row.size for row in shards[i]) for i in range(7))
    )
    assert cumulative_sizes[-1] == sum(len(text.encode()) + 16 for text in texts)
    assert cumulative_sizes == pytest.approx(
        [cumulative_sizes[-1] * i / 7 for i in range(1, 8)],
        abs=0.002 * cumulative_sizes[-1] / 7,
    )


def test_rows_are_sorted_by_key_regardless_of_partition_count(spark):
    rng = Random(2)
    keys = list(
        {
            "https://site.example/" * rng.randint(0, 2) + str(rng.randrange(3000))
            for _ in range(1500)
        }
    )
    df = make_df(
        spark,
        [(key, rng.choice([0, 1, 5, 400, None, -3])) for key in [*keys, None]],
        "url string, n int",
    )
    baseline_df = assign_shards(df, 9, F.col("url"), F.col("n"))
    with session_settings(spark, {"spark.sql.shuffle.partitions": 60}):
        repartitioned_df = assign_shards(df.repartition(5), 9, F.col("url"), F.col("n"))
    assert [
        row.url for shard in collect_shards(repartitioned_df).values() for row in shard
    ] == [None, *sorted(keys)]
    assert_rows_equal(repartitioned_df, baseline_df)


def test_assigns_slots_to_null_oversized_and_duplicate_rows_in_small_input(spark):
    docs_df = documents(
        spark,
        [None, None, "", "x" * 3_000_000, "a", "a", "b"],
        [None, None, 1, 2, 3, 3, 3],
    )
    shards = collect_shards(shard_documents(docs_df))
    assert set(shards) <= set(range(40))
    assert sorted(row.size for shard in shards.values() for row in shard) == [
        16,
        16,
        16,
        17,
        17,
        17,
        3_000_016,
    ]


def test_empty_input_and_column_collisions(spark):
    assert shard_documents(documents(spark, [])).count() == 0
    assert_columns_preserved(
        shard_documents(
            with_clashing_columns(documents(spark, ["a"]), "size", "shard", "slot")
        )
    )


def test_rows_are_shuffled_once_and_written_by_shard(spark, tmp_path):
    sharded_df = shard_documents(documents(spark, [str(i) for i in range(200)]), 3)
    assert get_executed_plan(sharded_df).count("Exchange") == 1
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "shards")).select(sharded_df.columns),
        sharded_df,
    )
