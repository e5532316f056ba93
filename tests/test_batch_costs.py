"""Tests that small batches and selective reads touch only a small fraction of a large table."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from assayline.plans.audits.merges import revise_raw_panel
from assayline.plans.silver.load import SilverPanel
from assayline.settings import PREVIOUS_RUN_TIME, RUN_TIME
from assayline.sources.inputs import read_input
from assayline.streaming.board import rate_board
from assayline.streaming.bronze import download_loader, quote_loader
from assayline.streaming.feed_log import feed_log
from assayline.streaming.sessions import session_tracker
from assayline.streaming.silver import build_silver_refresh_job
from tests.support import largest_stage


def make_followup_batch(df):
    """Build a batch that redelivers the latest row for the highest series or country ID one hour later."""
    [timestamp_col] = [name for name, dtype in df.dtypes if dtype == "timestamp"]
    key_col = "series_id" if "series_id" in df.columns else "country_id"
    latest_df = (
        df.filter(F.col(key_col).rlike("^[A-Z0-9_-]+$"))
        .orderBy(F.desc(key_col), F.desc(timestamp_col))
        .limit(1)
    )
    batch_df = latest_df.withColumns(
        {
            df.columns[0]: F.lit(10**12),
            timestamp_col: F.col(timestamp_col) + timedelta(hours=1),
        }
    )
    return df.sparkSession.createDataFrame(batch_df.toArrow())


def test_filtered_reads_are_pruned_and_country_update_rewrites_one_bucket(
    spark, warehouse, data_dir
):
    records_df = read_input(spark, data_dir, "bronze_production")
    silver = SilverPanel(warehouse)
    silver.merge_current(records_df, PREVIOUS_RUN_TIME)
    total_rows = silver.table.read().count()
    original_files = set(silver.table.read().inputFiles())
    for df in (silver.table.read(), spark.table(silver.table.name)):
        for predicate in ("country_id = 'IRN'", "year = 2020"):
            with largest_stage(spark) as metrics:
                assert df.filter(predicate).collect()
            assert 0 < metrics["read"] < total_rows / 4

    silver.merge_current(records_df, RUN_TIME, make_followup_batch(records_df))
    assert (
        len(
            {
                file.split("/")[-2]
                for file in original_files ^ set(silver.table.read().inputFiles())
            }
        )
        == 1
    )


def test_single_revision_rewrites_one_raw_panel_bucket(spark, warehouse, data_dir):
    records_df = read_input(spark, data_dir, "bronze_production")
    files = (
        revise_raw_panel(
            warehouse, make_followup_batch(records_df), inherited=records_df
        )
        .read()
        .inputFiles()
    )
    assert len({file.split("/")[-2] for file in files if "/version=2/" in file}) == 1


JOBS = {
    "downloads": download_loader,
    "quotes": quote_loader,
    "log": lambda warehouse, _: feed_log(warehouse),
    "board": lambda warehouse, _: rate_board(warehouse),
    "sessions": lambda warehouse, _: session_tracker(warehouse),
    "silver": lambda warehouse, _: build_silver_refresh_job(warehouse, RUN_TIME),
}


@pytest.mark.parametrize("name", JOBS)
def test_single_row_batch_avoids_full_scan_and_rewrite(
    spark, warehouse, data_dir, tmp_path, name
):
    catalog_df = read_input(spark, data_dir, "series_catalog")
    input_dir = f"{tmp_path}/inbox"
    checkpoint_dir = f"{tmp_path}/saved"
    job = JOBS[name](warehouse, catalog_df)
    source_df = read_input(spark, data_dir, job.input_name)
    source_df.write.parquet(f"{input_dir}/history")
    job.drain(input_dir, checkpoint_dir)
    target_df = job.table.read()

    [join_key, *_] = [
        column for column in source_df.columns if column in target_df.columns
    ]
    make_followup_batch(
        source_df.join(target_df, join_key, "left_semi").select(source_df.columns)
    ).write.parquet(f"{input_dir}/later")
    with largest_stage(spark) as metrics:
        job.drain(input_dir, checkpoint_dir)
    assert 0 < metrics["written"] < target_df.count() / 3
    assert metrics["read"] < max(target_df.count(), source_df.count()) / 3
