"""Tests for pre-existing catalog tables: compatible tables are merged into and rejected merges change nothing."""

from datetime import date
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.merge import MergeIntoWriter

from assayline.operators.upsert import AmbiguousMergeError
from assayline.plans.bronze.load import run_series_job
from assayline.plans.silver.load import DuplicateKeysError, SilverPanel, run_panel_job
from assayline.plans.silver.transform import build_silver_rows
from assayline.settings import PREVIOUS_RUN_TIME, RUN_TIME
from assayline.sources.catalog import CatalogTable, IncompatibleTableError
from assayline.sources.tables import Table
from tests.panels import make_records_df, make_valid_production
from tests.support import Stopped, assert_rows_equal, make_df, inject_failure
from tests.test_series_job import MARCH, URL, make_catalog_df, make_downloads_df
from tests.test_tables import (
    UPSERT_ROWS,
    FIGURES_DECLARATION,
    INITIAL_ROWS,
    MERGED_ROWS,
    figures,
)


def save_as_table(warehouse, df, *partitioned_by, provider="parquet"):
    table_name = warehouse.qualified("theirs")
    df.write.partitionBy(*partitioned_by).saveAsTable(table_name, provider)
    return table_name


@pytest.mark.parametrize(
    "partitioned_by", [(), ("year",), ("figure",), ("name", "year")]
)
def test_merge_preserves_table_name_column_order_and_partitioning(
    spark, warehouse, partitioned_by
):
    special_chars_row = ("O'Neil: 100% a/b\\c", 2024, 7.0)
    table_name = save_as_table(
        warehouse,
        figures(spark, [*INITIAL_ROWS, INITIAL_ROWS[1]]).select(
            "figure", "year", "name"
        ),
        *partitioned_by
    )
    columns = spark.catalog.listColumns(table_name)
    for _ in range(2):
        warehouse.target(table_name, FIGURES_DECLARATION).merge(
            figures(spark, [*UPSERT_ROWS, special_chars_row])
        )
        assert_rows_equal(
            spark.table(table_name).select("name", "year", "figure"),
            [*MERGED_ROWS, UPSERT_ROWS[0], special_chars_row],
        )
    warehouse.target(table_name, FIGURES_DECLARATION).merge(
        figures(spark, INITIAL_ROWS[2:])
    )
    assert (
        spark.table(table_name).filter("year IS NULL").count() == 2
        and spark.catalog.listColumns(table_name) == columns
    )


def test_merge_rewrites_only_affected_partitions(spark, warehouse):
    table_name = save_as_table(warehouse, figures(spark, INITIAL_ROWS), "year")
    warehouse.target(table_name, FIGURES_DECLARATION).merge(figures(spark, UPSERT_ROWS))
    assert_rows_equal(
        spark.table(table_name)
        .filter(F.input_file_name().contains(".merged/"))
        .select("name"),
        [("b",), ("d",)],
    )


@pytest.mark.parametrize(
    ("alter", "provider", "copies", "error", "message"),
    [
        (
            lambda df: df.withColumn("note", F.lit("x")),
            "parquet",
            1,
            IncompatibleTableError,
            "column note",
        ),
        (
            lambda df: df.withColumn("figure", F.lit(1)),
            "parquet",
            1,
            IncompatibleTableError,
            "figure is int",
        ),
        (
            lambda df: df.drop("year"),
            "parquet",
            1,
            IncompatibleTableError,
            "lacks the key year",
        ),
        (lambda df: df, "json", 1, IncompatibleTableError, "not a plain Parquet"),
        (lambda df: df, "parquet", 2, AmbiguousMergeError, "name=b"),
    ],
)
def test_rejected_merge_reports_reason_and_leaves_table_unchanged(
    spark, warehouse, alter, provider, copies, error, message
):
    table_name = save_as_table(
        warehouse, alter(figures(spark, INITIAL_ROWS)), provider=provider
    )
    with pytest.raises(error, match=message):
        warehouse.target(table_name, FIGURES_DECLARATION).merge(
            figures(spark, UPSERT_ROWS * copies)
        )
    assert_rows_equal(spark.table(table_name), alter(figures(spark, INITIAL_ROWS)))


def test_uses_native_merge_when_catalog_supports_it(spark, warehouse):
    target = warehouse.target(
        save_as_table(warehouse, figures(spark, INITIAL_ROWS)), FIGURES_DECLARATION
    )
    with patch.object(MergeIntoWriter, "merge") as mock_merge, inject_failure(
        CatalogTable, "_merge_by_rewriting"
    ):
        target.merge(figures(spark, UPSERT_ROWS))
    mock_merge.assert_called_once()


def test_series_job_merges_into_existing_table(spark, warehouse):
    existing_rows = [
        ("A", date(2024, 12, day), 1.0, "wire", MARCH, URL, "mercado", False)
        for day in (29, 30)
    ]
    table_name = save_as_table(
        warehouse, make_df(spark, existing_rows, "bronze_exchange"), "series_id"
    )
    downloads_df = make_downloads_df(
        spark, (1, MARCH, "d,v\n2024-12-30,2\n2024-12-31,3")
    )
    assert (
        run_series_job(
            warehouse, downloads_df, make_catalog_df(spark, "A"), table_name
        ).tally.failed
        == 0
    )
    assert_rows_equal(
        spark.table(table_name).select("valor_cambio"), [(1.0,), (2.0,), (3.0,)]
    )


def test_panel_job_merges_into_existing_table_and_promotes_snapshot(spark, warehouse):
    records_df = make_records_df(spark, make_valid_production())
    table_name = save_as_table(
        warehouse, build_silver_rows(records_df, PREVIOUS_RUN_TIME)
    )
    run = run_panel_job(warehouse, records_df, RUN_TIME, table_name, one_per_key=True)
    assert not run_panel_job(
        warehouse, records_df.withColumn("value", F.lit("-1")), RUN_TIME, table_name
    ).is_promoted
    assert spark.catalog.getTable(table_name).tableType == "MANAGED"
    assert_rows_equal(
        spark.table(run.approved_view), build_silver_rows(records_df, RUN_TIME)
    )


def test_table_with_duplicate_keys_is_replaced_only_on_request_after_successful_write(
    spark, warehouse
):
    records_df = make_records_df(spark, make_valid_production())
    table_name = save_as_table(
        warehouse, build_silver_rows(records_df.union(records_df), RUN_TIME)
    )
    silver = SilverPanel(warehouse, table_name)
    with pytest.raises(DuplicateKeysError):
        silver.rebuild(records_df, RUN_TIME)
    with inject_failure(Table, "_publish"), pytest.raises(Stopped):
        silver.rebuild(records_df, RUN_TIME, replace=True)
    assert spark.table(table_name).count() == 2 * records_df.count()
    assert [
        table.name for table in spark.catalog.listTables(warehouse.schema, "theirs*")
    ] == ["theirs"]
    silver.rebuild(records_df, RUN_TIME, replace=True)
    assert_rows_equal(spark.table(table_name), build_silver_rows(records_df, RUN_TIME))


def test_only_initial_load_replaces_incompatible_table(spark, warehouse):
    records_df = make_records_df(spark, make_valid_production())
    table_name = save_as_table(warehouse, spark.range(3))
    with pytest.raises(IncompatibleTableError):
        run_panel_job(warehouse, records_df, RUN_TIME, table_name, one_per_key=True)
    assert spark.table(table_name).count() == 3
    assert run_panel_job(warehouse, records_df, RUN_TIME, table_name).is_promoted
    assert spark.table(table_name).count() == records_df.count()
