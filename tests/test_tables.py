"""Tests for warehouse tables: metadata, write validation and atomic writes."""

from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from assayline.operators.upsert import AmbiguousMergeError
from assayline.session import run_concurrently
from assayline.sources import tables
from assayline.sources.catalog import IncompatibleTableError
from assayline.sources.declarations import (
    Declaration,
    SchemaViolationError,
    Partitioning,
)
from assayline.sources.files import Folder
from assayline.sources.scratch import (
    materialize,
    get_checkpoint_folder,
    staged,
    working_copies,
)
from assayline.sources.tables import Table, Warehouse
from assayline.streaming.feed_log import FEED_LOG
from tests.support import (
    Stopped,
    assert_rows_equal,
    parse_utc,
    make_df,
    session_settings,
    inject_failure,
)

FIGURES_DECLARATION = Declaration(
    comment="Somebody's figures.",
    columns="name STRING COMMENT 'Who', year INT COMMENT 'When', figure DOUBLE NOT NULL COMMENT 'How much'",
    keys=("name", "year"),
    partitioning=Partitioning("year"),
    sort_by=("name",),
)
INITIAL_ROWS = [("a", 2024, 1.0), ("b", 2025, 2.0), ("c", None, 3.0)]
UPSERT_ROWS = [("b", 2025, 20.0), ("d", 2026, 4.0)]
MERGED_ROWS = [("a", 2024, 1.0), ("c", None, 3.0), *UPSERT_ROWS]


def figures(spark, rows):
    return make_df(spark, rows, "name string, year int, figure double")


@pytest.fixture
def table(spark, warehouse):
    table = warehouse.table("figures", FIGURES_DECLARATION)
    table.merge(figures(spark, INITIAL_ROWS))
    return table


def test_new_table_is_empty_and_has_comments(spark, warehouse):
    table = warehouse.table("figures", FIGURES_DECLARATION)
    assert table.is_new and table.read().isEmpty()
    assert spark.catalog.getTable(table.name).description == "Somebody's figures."
    columns = [
        (column.name, column.dataType, column.description)
        for column in spark.catalog.listColumns(table.name)
    ]
    assert columns == [
        ("name", "string", "Who"),
        ("year", "int", "When"),
        ("figure", "double", "How much"),
    ]


@pytest.mark.parametrize("small_source_bytes", [0, tables.SMALL_SOURCE_BYTES])
def test_merge_rewrites_only_affected_partitions(
    spark, table, monkeypatch, small_source_bytes
):
    monkeypatch.setattr(tables, "SMALL_SOURCE_BYTES", small_source_bytes)
    snapshot_df = table.read()
    table.merge(figures(spark, UPSERT_ROWS))
    assert_rows_equal(table.read(), MERGED_ROWS)
    assert_rows_equal(snapshot_df, INITIAL_ROWS)
    assert_rows_equal(
        table.read().filter(F.input_file_name().contains("/version=1/")).select("name"),
        [("a",), ("c",)],
    )


def test_source_with_few_large_rows_is_not_broadcast(spark, table):
    long_names_df = figures(spark, UPSERT_ROWS).withColumn(
        "name", F.repeat("name", tables.SMALL_SOURCE_BYTES // 2)
    )
    with inject_failure(tables, "upsert_small_source"):
        table.merge(long_names_df)
    assert table.read().count() == len(INITIAL_ROWS) + len(UPSERT_ROWS)


def test_merge_histories_upserts_idempotently(spark, table):
    for _ in range(2):
        table.merge_histories(figures(spark, UPSERT_ROWS))
        assert_rows_equal(table.read(), MERGED_ROWS)


def test_overwrite_with_many_tasks_avoids_small_files(spark, table):
    df = spark.range(600, numPartitions=20).selectExpr(
        "string(id) name", "int(id % 3) year", "double(id) figure"
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": 1000}):
        table.overwrite(df)
    assert table.read().select(F.input_file_name()).distinct().count() == 3
    assert_rows_equal(table.read(), df)


def test_table_is_recovered_when_missing_from_catalog(spark, warehouse, table):
    table.merge(figures(spark, UPSERT_ROWS))
    spark.sql(f"DROP VIEW {table.name}")
    reopened = warehouse.table("figures", FIGURES_DECLARATION)
    assert_rows_equal(reopened.read(), MERGED_ROWS)
    reopened.adopt(figures(spark, INITIAL_ROWS))
    assert_rows_equal(spark.table(table.name), MERGED_ROWS)


@pytest.mark.parametrize(
    ("owner", "step", "expected"),
    [
        (Table, "_publish", INITIAL_ROWS),
        (Folder, "write_text", INITIAL_ROWS),
        (Table, "_show", MERGED_ROWS),
    ],
)
def test_interrupted_merge_is_atomic(spark, warehouse, table, owner, step, expected):
    with inject_failure(owner, step), pytest.raises(Stopped):
        table.merge(figures(spark, UPSERT_ROWS))
    assert_rows_equal(spark.table(table.name), INITIAL_ROWS)
    reopened = warehouse.table("figures", FIGURES_DECLARATION)
    assert_rows_equal(reopened.read(), expected)
    reopened.merge(figures(spark, UPSERT_ROWS))
    assert_rows_equal(reopened.read(), MERGED_ROWS)


@pytest.mark.parametrize(
    ("spoil", "error", "message"),
    [
        (
            lambda df: df.withColumn("figure", F.nullif("figure", F.lit(4.0))),
            SchemaViolationError,
            "NOT NULL column",
        ),
        (
            lambda df: df.drop("figure"),
            SchemaViolationError,
            "figure must be double but is missing",
        ),
        (
            lambda df: df.withColumn("figure", F.lit("1")),
            SchemaViolationError,
            "figure must be double but is string",
        ),
        (lambda df: df.union(df), AmbiguousMergeError, "name=b, year=2025"),
    ],
)
def test_rejected_merge_leaves_table_unchanged(
    spark, warehouse, table, spoil, error, message
):
    with pytest.raises(error, match=message):
        table.merge(spoil(figures(spark, UPSERT_ROWS)))
    assert_rows_equal(
        warehouse.table("figures", FIGURES_DECLARATION).read(), INITIAL_ROWS
    )


@pytest.mark.parametrize(
    "declaration",
    [FIGURES_DECLARATION, replace(FIGURES_DECLARATION, partitioning=None)],
)
def test_merge_with_empty_source_leaves_table_unchanged(spark, warehouse, declaration):
    table = warehouse.table("figures", declaration)
    table.merge(figures(spark, INITIAL_ROWS))
    table.merge(figures(spark, []))
    assert_rows_equal(table.read(), INITIAL_ROWS)


def test_table_is_resolved_via_catalog_from_another_warehouse(
    spark, warehouse, table, tmp_path
):
    reopened = Warehouse(spark, str(tmp_path), warehouse.schema, buckets=3).table(
        "figures", FIGURES_DECLARATION
    )
    assert_rows_equal(reopened.read(), INITIAL_ROWS)
    reopened.merge(figures(spark, UPSERT_ROWS))
    assert_rows_equal(
        warehouse.table("figures", FIGURES_DECLARATION).read(), MERGED_ROWS
    )


def test_table_preserves_buckets_comments_and_single_version_pointer(spark, warehouse):
    declaration = replace(FIGURES_DECLARATION, partitioning=None, bucket_by="name")
    for num_buckets, rows in ((8, INITIAL_ROWS), (3, UPSERT_ROWS), (5, UPSERT_ROWS)):
        table = Warehouse(spark, warehouse.root, warehouse.schema, num_buckets).table(
            "figures", declaration
        )
        table.merge(figures(spark, rows))
    assert_rows_equal(spark.table(table.name), MERGED_ROWS)
    assert [column.description for column in spark.catalog.listColumns(table.name)] == [
        "Who",
        "When",
        "How much",
    ]
    versions_dir = Path(
        urlparse(warehouse.root).path, warehouse.schema, "figures.versions"
    )
    assert [path.name for path in versions_dir.iterdir() if path.is_file()] == [
        "_in_force.json"
    ]


def test_conflicting_write_is_rejected(spark, warehouse, table):
    warehouse.table("figures", FIGURES_DECLARATION).merge(figures(spark, UPSERT_ROWS))
    with pytest.raises(FileExistsError):
        table.merge(figures(spark, [("a", 2024, 9.0)]))
    assert_rows_equal(spark.table(table.name), MERGED_ROWS)


def test_incompatible_table_requires_explicit_replace_and_is_backed_up(
    spark, warehouse, table
):
    name = f"{warehouse.schema}.foreign_rows"
    spark.range(3).write.saveAsTable(name)
    with pytest.raises(IncompatibleTableError):
        warehouse.table(name, FIGURES_DECLARATION)
    with pytest.raises(IncompatibleTableError):
        warehouse.table(
            "figures", replace(FIGURES_DECLARATION, columns="name STRING, year INT")
        )
    warehouse.replace(name, FIGURES_DECLARATION, figures(spark, INITIAL_ROWS))
    assert_rows_equal(warehouse.table(name, FIGURES_DECLARATION).read(), INITIAL_ROWS)
    [backup_name] = [
        entry.name
        for entry in spark.catalog.listTables(
            warehouse.schema, "foreign_rows_replaced_*"
        )
    ]
    assert spark.table(f"{warehouse.schema}.{backup_name}").count() == 3


def test_existence_check_error_is_not_treated_as_missing_table(spark, warehouse, table):
    with inject_failure(Folder, "has"), pytest.raises(Stopped):
        warehouse.target("figures", FIGURES_DECLARATION)
    assert_rows_equal(spark.table(table.name), INITIAL_ROWS)


def test_sql_injection_in_table_name_is_rejected(warehouse):
    with pytest.raises(ValueError, match="not a table name"):
        warehouse.table("figures; DROP TABLE other", FIGURES_DECLARATION)


def test_pinned_view_is_unaffected_by_overwrite(spark, table):
    table.pin(f"{table.name}_then")
    table.overwrite(figures(spark, UPSERT_ROWS))
    assert_rows_equal(spark.table(f"{table.name}_then"), INITIAL_ROWS)
    assert_rows_equal(table.read(), UPSERT_ROWS)


def test_log_table_deduplicates_keys_and_is_recovered_after_drop(spark, warehouse):
    lines = [
        (month, "A", None, None, parse_utc(f"2026-0{month}-01")) for month in (1, 2, 6)
    ]
    log = warehouse.log("log", FEED_LOG, "received_at")
    log.append_unseen(make_df(spark, lines[:2] * 2, "rate_feed"))
    initial_files = set(log.read().inputFiles())
    spark.sql(f"DROP TABLE {log.name}")
    log = warehouse.log("log", FEED_LOG, "received_at")
    log.append_unseen(make_df(spark, lines, "rate_feed"))
    assert_rows_equal(log.read(), lines)
    assert initial_files < set(log.read().inputFiles())


def test_run_cleans_up_only_its_own_scratch_files(spark):
    existing_df = materialize(spark.range(3))
    with working_copies():
        scratch_dfs = [
            materialize(spark.range(3)),
            *run_concurrently(spark, lambda: materialize(spark.range(3))),
        ]
        files = [
            Path(urlparse(file).path) for df in scratch_dfs for file in df.inputFiles()
        ]
        assert all(file.exists() for file in files)
    assert not any(file.exists() for file in files) and existing_df.count() == 3


def test_scratch_files_use_checkpoint_dir_and_staged_files_are_deleted(spark):
    checkpoint_dir = urlparse(get_checkpoint_folder(spark)).path
    assert all(
        urlparse(file).path.startswith(checkpoint_dir)
        for file in materialize(spark.range(3)).inputFiles()
    )
    with staged(spark.range(3)) as staged_df:
        [file, *_] = staged_df.inputFiles()
        assert staged_df.count() == 3
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        spark.read.parquet(file)
