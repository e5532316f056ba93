"""Identify the series that need refetching, so a retry does not have to download everything again."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.plans.bronze.downloads import (
    ACCEPTED,
    FETCH_ORDER,
    validate_downloads,
    is_accepted,
    read_downloads,
)
from assayline.sources.inputs import read_input


def get_fetch_status(downloads: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the latest fetch status, last accepted fetch time and latest rate date for each series in the catalog.

    ``fetch_again`` flags active series IDs that were never fetched or whose latest download was rejected.
    """
    latest_fetch = F.max(F.struct(*FETCH_ORDER, "status"))
    fetch_stats = (
        validate_downloads(downloads, catalog)
        .groupBy("series_id")
        .agg(
            F.count("*").alias("downloads"),
            latest_fetch["fetched_at"].alias("last_fetched_at"),
            latest_fetch["status"].alias("last_status"),
            F.max(F.when(is_accepted(), F.col("fetched_at"))).alias("last_accepted_at"),
            F.max("last_date").alias("last_date"),
        )
    )
    needs_retry = F.isnull("renamed_to") & ~F.col("last_status").eqNullSafe(ACCEPTED)
    all_series = catalog.join(fetch_stats, "series_id", "left").fillna(0, "downloads")
    return all_series.select(*fetch_stats.columns, needs_retry.alias("fetch_again"))


def get_series_to_retry(downloads: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the catalog rows that ``get_fetch_status`` flags for retry."""
    return catalog.join(
        get_fetch_status(downloads, catalog).filter("fetch_again"),
        "series_id",
        "left_semi",
    )


def series_fetch_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the latest fetch status of each series in the catalog and whether it needs a retry."""
    return get_fetch_status(
        read_downloads(spark, data_dir), read_input(spark, data_dir, "series_catalog")
    )
