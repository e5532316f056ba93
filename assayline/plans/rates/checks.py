"""Data quality checks for the rate feed: coverage, jump detection and reconciliation with the stored table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.functions.periods import is_weekday, weekdays_between
from assayline.operators.quality import any_null
from assayline.operators.rows import get_latest_per_key, get_latest_per_step
from assayline.operators.skew import prune_hot_groups
from assayline.plans.bronze.repair import CRITICAL_COLUMNS, STORED_ORDER_COLUMNS
from assayline.plans.bronze.tables import RATE_KEY
from assayline.plans.rates.feed import (
    LINE_ORDER_COLUMNS,
    SERIES_DAY_TIMELINE,
    get_candidate_lines,
    read_rates,
)
from assayline.settings import SERIES, SeriesSettings
from assayline.sources.inputs import read_input
from assayline.sources.scratch import materialize


def compute_series_coverage(
    feed: DataFrame, catalog: DataFrame, settings: SeriesSettings = SERIES
) -> DataFrame:
    """Compute days with a rate, missing weekdays, longest gap and staleness for every series in the catalog.

    ``days_behind`` is relative to the latest date across all series, including those not in the catalog.
    """
    rate_date = F.col("data_referencia")
    first_date = F.min(rate_date)
    last_date = F.max(rate_date)
    days_skipped = F.col("day_no") - SERIES_DAY_TIMELINE.rows_back("day_no") - 1
    series_stats = materialize(
        SERIES_DAY_TIMELINE.newest(get_candidate_lines(feed), recency=())
        .withColumn("days_skipped", F.zeroifnull(days_skipped))
        .groupBy("series_id")
        .agg(
            F.count("*").alias("rate_days"),
            first_date.alias("first_date"),
            last_date.alias("last_date"),
            (
                weekdays_between(first_date, last_date)
                - F.count_if(is_weekday(rate_date))
            ).alias("missing_weekdays"),
            F.max("days_skipped").alias("longest_gap_days"),
        )
    )
    latest_feed_date = series_stats.select(F.max("last_date")).scalar()
    coverage_columns = {
        "rate_days": F.zeroifnull("rate_days"),
        "days_behind": F.datediff(latest_feed_date, "last_date"),
        "covers_minimum": F.coalesce(
            F.col("first_date") <= settings.covered_since, F.lit(False)
        ),
    }
    return (
        catalog.select("series_id")
        .join(series_stats, "series_id", "left")
        .withColumns(coverage_columns)
    )


def with_jump_kind(rates: DataFrame, min_ratio: float = 2) -> DataFrame:
    """Add ``previous_value``, and the jump ``kind`` where a rate differs from it by a factor of at least ``min_ratio``.

    A ``spike`` reverts at the next rate, which is labelled ``recovery``. A ``shift`` persists. A jump in a series'
    last rate is ``unconfirmed``.
    """

    def is_within_ratio(left: str, right: str) -> Column:
        return (F.col(left) < F.col(right) * min_ratio) & (
            F.col(right) < F.col(left) * min_ratio
        )

    neighbours = {
        "two_back": SERIES_DAY_TIMELINE.rows_back("valor_cambio", 2),
        "previous_value": SERIES_DAY_TIMELINE.rows_back("valor_cambio"),
        "next_value": F.lead("valor_cambio").over(SERIES_DAY_TIMELINE.ordered),
    }
    kind = (
        F.when(is_within_ratio("two_back", "valor_cambio"), "recovery")
        .when(is_within_ratio("next_value", "previous_value"), "spike")
        .when(F.isnull("next_value"), "unconfirmed")
        .otherwise("shift")
    )
    return rates.withColumns(neighbours).withColumn(
        "kind", F.when(~is_within_ratio("valor_cambio", "previous_value"), kind)
    )


def detect_rate_jumps(rates: DataFrame, min_ratio: float = 2) -> DataFrame:
    """Return each rate jump with its kind and its ratio to the previous rate."""
    ratio = F.col("valor_cambio") / F.col("previous_value")
    jumps = with_jump_kind(rates, min_ratio).filter(F.isnotnull("kind"))
    return jumps.select(
        *RATE_KEY, "valor_cambio", "previous_value", ratio.alias("ratio"), "kind"
    )


def reconcile(stored_rates: DataFrame, feed: DataFrame) -> DataFrame:
    """Return mismatches within each stored series' date range, as ``only_stored``, ``only_feed`` or ``differs``.

    Feed lines outside those ranges are dropped first. Both sources are then unioned to share one shuffle by series.
    """
    rate_date = F.col("data_referencia")
    rate = F.col("valor_cambio")
    is_stored = F.col("is_stored")
    valid_stored = stored_rates.filter(~any_null(CRITICAL_COLUMNS))
    date_ranges = materialize(
        valid_stored.groupBy("series_id").agg(
            F.min(rate_date).alias("first"), F.max(rate_date).alias("last")
        )
    )
    feed_lines = (
        get_candidate_lines(feed)
        .join(date_ranges, "series_id")
        .filter(rate_date.between(F.col("first"), F.col("last")))
    )
    combined_rates = (
        prune_hot_groups(
            valid_stored,
            ["series_id"],
            lambda hot_rows: get_latest_per_key(
                hot_rows, RATE_KEY, STORED_ORDER_COLUMNS
            ),
        )
        .withColumnRenamed("ingestion_timestamp", "received_at")
        .unionByName(feed_lines, allowMissingColumns=True)
        .repartition("series_id")
        .withColumn("is_stored", F.isnull("line_id"))
    )
    stored_value = F.col("stored_value")
    feed_value = F.col("feed_value")
    mismatch_type = (
        F.when(feed_value.isNull(), "only_stored")
        .when(stored_value.isNull(), "only_feed")
        .otherwise("differs")
    )
    return (
        get_latest_per_step(
            combined_rates,
            ["series_id", "is_stored"],
            "data_referencia",
            [*LINE_ORDER_COLUMNS, "valor_cambio"],
        )
        .groupBy(*RATE_KEY)
        .agg(
            F.max(F.when(is_stored, rate)).alias("stored_value"),
            F.max(F.when(~is_stored, rate)).alias("feed_value"),
        )
        .filter(~stored_value.eqNullSafe(feed_value))
        .withColumn("finding", mismatch_type)
    )


def series_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report coverage, missing weekdays and staleness for every series in the catalog."""
    return compute_series_coverage(
        read_input(spark, data_dir, "rate_feed"),
        read_input(spark, data_dir, "series_catalog"),
    )


def rate_jump_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the jumps that caused a failed range check, distinguishing one-day spikes from level shifts."""
    return detect_rate_jumps(read_rates(spark, data_dir))


def stored_feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the dates on which the stored Bronze rates and the quote feed disagree."""
    return reconcile(
        read_input(spark, data_dir, "bronze_exchange"),
        read_input(spark, data_dir, "rate_feed"),
    )
