"""Low-cost approximate audits of the quote feed. Each scans it once and shuffles small sketches instead of keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.functions.periods import date_to_month_number, format_period, to_utc_date
from assayline.plans.rates.feed import rate_lines
from assayline.sources.inputs import read_input

# A HyperLogLog sketch of 2^14 buckets has a standard error of 0.8%.
_HLL_BITS = 14
# Tracking this many series keeps the frequent-items sketch's per-series count error below 0.1% of all rows.
_TRACKED_SERIES = 3000


def _with_receipt_month(feed: DataFrame) -> DataFrame:
    return feed.withColumn(
        "month_no", date_to_month_number(to_utc_date(F.col("received_at")))
    )


def estimate_duplication(feed: DataFrame) -> DataFrame:
    """Compare exact row counts with approximate distinct key counts, per receipt month and overall (``all``)."""
    # xxhash64 skips nulls, so include a null flag to distinguish which key column is missing.
    key_hash = F.xxhash64("series_id", F.isnull("series_id"), "date_text")
    total_rows = F.sum("rows")
    approx_keys = F.hll_sketch_estimate(F.hll_union_agg("keys"))
    return (
        _with_receipt_month(feed)
        .groupBy("month_no")
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg(key_hash, _HLL_BITS).alias("keys"),
        )
        .withColumn("received_month", format_period(F.col("month_no")))
        .rollup("received_month")
        .agg(
            total_rows.alias("total_rows"),
            F.least(approx_keys, total_rows).alias("approx_keys"),
        )
        .fillna("all", "received_month")
        .withColumn("approx_ratio", F.col("total_rows") / F.col("approx_keys"))
    )


def find_heavy_hitter_series(feed: DataFrame, share: float = 0.01) -> DataFrame:
    """Return each month's heavy-hitter series with their approximate row counts.

    Includes every series with at least ``share`` of the month's rows, and none with less than half that share.
    """
    threshold = 0.75 * share
    top_k = int(1 / threshold) + 1
    max_tracked = max(_TRACKED_SERIES, int(30 / share))
    top_series = F.call_function(
        "approx_top_k", F.col("series_id"), F.lit(top_k), F.lit(max_tracked)
    )
    return (
        _with_receipt_month(feed.filter(F.isnotnull("series_id")))
        .groupBy("month_no")
        .agg(F.count("*").alias("month_rows"), top_series.alias("heaviest"))
        .select("*", F.inline("heaviest").alias("series_id", "approx_rows"))
        .filter(F.col("approx_rows") >= F.col("month_rows") * threshold)
        .select(
            format_period(F.col("month_no")).alias("received_month"),
            "series_id",
            "month_rows",
            "approx_rows",
        )
    )


def estimate_active_series(feed: DataFrame, window_days: int = 30) -> DataFrame:
    """Count lines and estimate daily and rolling distinct series for each date with a rate.

    The rolling window covers ``window_days`` days, up to and including that date.
    """
    is_same_day = F.col("days_later") == 0
    return (
        rate_lines(feed)
        .groupBy("data_referencia")
        .agg(
            F.count("*").alias("lines"),
            F.hll_sketch_agg(F.xxhash64("series_id"), _HLL_BITS).alias("series"),
        )
        .withColumn(
            "days_later", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
        )
        .groupBy(F.date_add("data_referencia", "days_later").alias("data_referencia"))
        .agg(
            F.max(F.when(is_same_day, F.col("lines"))).alias("line_count"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("series"))).alias(
                "series_day"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("series")).alias(
                f"series_{window_days}d"
            ),
        )
        .filter(F.isnotnull("line_count"))
    )


def approx_duplicate_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quote feed's duplicate ratio, per receipt month and overall."""
    return estimate_duplication(read_input(spark, data_dir, "rate_feed"))


def approx_heavy_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter series in the quote feed for each month."""
    return find_heavy_hitter_series(read_input(spark, data_dir, "rate_feed"))


def approx_active_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many series quoted a rate on each day and in its trailing 30-day window."""
    return estimate_active_series(read_input(spark, data_dir, "rate_feed"))
