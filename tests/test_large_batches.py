"""Tests that batches too large to broadcast shuffle each row once and keep task sizes bounded."""

import pytest
from pyspark.sql import functions as F

from assayline.operators.ranges import TASK_BYTES
from assayline.operators.skew import HOT_GROUP_ROWS
from assayline.operators.upsert import upsert_latest_partitioned, upsert_partitioned
from assayline.plans.audits.merges import BARE_RATES, verify_idempotent_replay
from assayline.plans.rates.feed import parse_feed
from assayline.plans.silver.load import SilverPanel
from assayline.settings import RUN_TIME
from assayline.sources import tables
from assayline.sources.declarations import Declaration
from tests.support import assert_rows_equal, make_df, largest_stage, session_settings

ROW_COUNT = 20_000
FIGURES_DECLARATION = Declaration(
    "Somebody's figures.", "id BIGINT, part INT, figure DOUBLE", keys=("id",)
)


@pytest.fixture(autouse=True)
def no_source_is_small(monkeypatch):
    monkeypatch.setattr(tables, "SMALL_SOURCE_BYTES", 0)


def rates(spark, start_id, version):
    return spark.range(start_id, start_id + ROW_COUNT, numPartitions=2).selectExpr(
        "string(id div 100) series_id",
        "date_add(date'2024-12-01', int(id % 100)) data_referencia",
        f"double({version}) valor_cambio",
        f"timestamp_seconds({version}) ingestion_timestamp",
    )


@pytest.fixture
def table(spark, warehouse):
    return warehouse.replace("rates", BARE_RATES, rates(spark, 0, 1))


@pytest.mark.parametrize("hot_rows", [20, 100_000])
def test_partitioned_upsert_preserves_duplicates_and_does_not_match_null_keys(
    spark, hot_rows
):
    target_rows = [(1, 1, 1.0)] * 50 + [
        (2, 1, 2.0),
        (2, 1, 2.5),
        (3, None, 3.0),
        (4, 2, 4.0),
        (None, 1, 5.0),
    ]
    inserted_rows = [(None, 1, 50.0), (6, 2, 60.0), (6, 2, 61.0)]
    source_rows = [(1, 1, 10.0), (2, 1, None), (3, None, 30.0), *inserted_rows]
    expected = (
        [(1, 1, 10.0)] * 50
        + [(2, 1, None)] * 2
        + [(3, None, 30.0), (4, 2, 4.0), (None, 1, 5.0), *inserted_rows]
    )
    input_dfs = [
        make_df(spark, rows, FIGURES_DECLARATION.columns)
        for rows in (target_rows, source_rows)
    ]
    with session_settings(spark, {HOT_GROUP_ROWS: hot_rows, TASK_BYTES: 200}):
        assert_rows_equal(
            upsert_partitioned(*input_dfs, ["id"], [F.col("part")]), expected
        )


def test_merge_shuffles_each_row_once_and_limits_file_count(spark, table):
    with largest_stage(spark) as metrics:
        table.merge(rates(spark, ROW_COUNT // 2, 2), one_per_key=True)
    assert_rows_equal(
        table.read().groupBy("valor_cambio").count(),
        [(1.0, ROW_COUNT // 2), (2.0, ROW_COUNT)],
    )
    assert metrics["shuffled"] < 2.1 * ROW_COUNT and len(table.read().inputFiles()) < 24


def test_merge_into_partitioned_catalog_table_shuffles_each_row_once(spark, warehouse):
    df = spark.range(ROW_COUNT).selectExpr("id", "int(id % 3) part", "double(1) figure")
    df.write.partitionBy("part").saveAsTable(
        table_name := warehouse.qualified("figures")
    )
    with largest_stage(spark) as metrics:
        warehouse.target(table_name, FIGURES_DECLARATION).merge(
            df.withColumn("figure", F.lit(2.0)), one_per_key=True
        )
    assert_rows_equal(
        spark.table(table_name).groupBy("figure").count(), [(2.0, ROW_COUNT)]
    )
    assert metrics["shuffled"] < 2.1 * ROW_COUNT


def test_merge_can_move_row_out_of_null_partition(spark, warehouse):
    table_name = warehouse.qualified("figures")
    make_df(
        spark, [(1, None, 1.0), (2, 5, 2.0)], FIGURES_DECLARATION.columns
    ).write.partitionBy("part").saveAsTable(table_name)
    warehouse.target(table_name, FIGURES_DECLARATION).merge(
        make_df(spark, [(1, 5, 10.0)], FIGURES_DECLARATION.columns)
    )
    assert_rows_equal(
        spark.table(table_name).select("id", "part", "figure"),
        [(1, 5, 10.0), (2, 5, 2.0)],
    )


def test_silver_is_computed_merged_and_written_in_one_shuffle(spark, warehouse):
    records_df = spark.range(ROW_COUNT).selectExpr(
        "id record_id",
        "format_string('2020-%02d', id % 10 + 1) period",
        "string(id div 10) country_id",
        "'Somewhere' country_name",
        "'7' value",
        "'TBPD' unit",
        "timestamp_seconds(0) ingestion_timestamp",
        "'survey' source",
    )
    silver = SilverPanel(warehouse)
    with largest_stage(spark) as metrics:
        silver.merge_current(records_df, RUN_TIME)
    assert (
        silver.table.read().count() == ROW_COUNT
        and len(silver.table.read().inputFiles()) == warehouse.buckets
    )
    assert metrics["shuffled"] < 1.1 * ROW_COUNT

    revisions_df = records_df.filter("record_id % 20 = 0").withColumn(
        "value", F.lit("8")
    )
    with largest_stage(spark) as metrics:
        silver.merge_current(records_df, RUN_TIME, revisions_df)
    assert_rows_equal(
        silver.table.read().groupBy("production_bpd").count().select("count"),
        [(19_000,), (1000,)],
    )
    assert (
        metrics["shuffled"] < 1.7 * ROW_COUNT
        and len(silver.table.read().inputFiles()) == warehouse.buckets
    )


@pytest.mark.parametrize("hot_rows", [20, 100_000])
def test_upsert_latest_deduplicates_only_source_keys(spark, hot_rows):
    unmatched_rows = [(1, 1, 1.0)] * 50
    target_rows = [
        *unmatched_rows,
        (2, 1, 9.0),
        (2, 1, 1.0),
        (3, 2, None),
        (None, 1, 1.0),
    ]
    source_rows = [(2, 1, 5.0)] * 50 + [
        (3, 2, 3.0),
        (None, 1, 2.0),
        (4, 2, 1.0),
        (4, 2, 4.0),
    ]
    input_dfs = [
        make_df(spark, rows, FIGURES_DECLARATION.columns)
        for rows in (target_rows, source_rows)
    ]
    with session_settings(spark, {HOT_GROUP_ROWS: hot_rows, TASK_BYTES: 200}):
        merged_df = upsert_latest_partitioned(
            *input_dfs, ["id"], [F.col("part")], ["figure"]
        )
        assert_rows_equal(
            merged_df,
            [*unmatched_rows, (2, 1, 9.0), (3, 2, 3.0), (None, 1, 2.0), (4, 2, 4.0)],
        )


def test_merge_newest_shuffles_each_row_once(spark, table):
    with largest_stage(spark) as metrics:
        table.merge_newest(rates(spark, ROW_COUNT // 2, 0), ["ingestion_timestamp"])
    assert_rows_equal(
        table.read().groupBy("valor_cambio").count(),
        [(1.0, ROW_COUNT), (0.0, ROW_COUNT // 2)],
    )
    assert metrics["shuffled"] < 2.1 * ROW_COUNT


def test_idempotency_check_uses_one_shuffle_with_bounded_task_size(spark, table):
    with session_settings(spark, {TASK_BYTES: 200_000}):
        audit_df = verify_idempotent_replay(table, rates(spark, 0, 2))
    with largest_stage(spark) as metrics:
        assert_rows_equal(
            audit_df,
            [
                (str(series), 100, 100, 100, 100, 0)
                for series in range(ROW_COUNT // 100)
            ],
        )
    assert metrics["shuffled"] < 3.1 * ROW_COUNT and metrics["per_task"] < 5000


@pytest.mark.parametrize("count", [ROW_COUNT // 4, ROW_COUNT])
def test_parse_feed_keeps_task_size_bounded_as_input_grows(spark, warehouse, count):
    feed_df = spark.range(count).selectExpr(
        "id line_id",
        "if(id % 10 = 0, null, 'A') series_id",
        "'2025-01-02' date_text",
        "if(id % 10 = 1, '.', '1.5') value_text",
        "timestamp_seconds(id) received_at",
    )
    with session_settings(spark, {TASK_BYTES: 200_000}), largest_stage(
        spark
    ) as metrics:
        parsed = parse_feed(warehouse, feed_df.union(feed_df))
    assert parsed.quotes.read().count() == 0.8 * count
    assert parsed.quarantine.read().count() == parsed.gaps_dropped == count // 10
    assert metrics["per_task"] < 3000
