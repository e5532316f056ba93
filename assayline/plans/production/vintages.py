"""Point-in-time snapshots (vintages) of the panel, and revision statistics."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.functions.measures import percent_change
from assayline.functions.periods import month_number, to_utc_date
from assayline.operators.timeline import Timeline
from assayline.plans.silver.panel import (
    PANEL_KEY,
    RECORD_ORDER_COLUMNS,
    get_candidate_records,
    fill_gaps,
    has_valid_key,
    with_production,
)
from assayline.settings import PANEL, PanelSettings
from assayline.sources.inputs import read_input

MIDYEAR_DATES = (date(2024, 7, 1), date(2025, 7, 1), date(2026, 7, 1))
_MICROS_PER_DAY = 86_400_000_000


def build_panel_vintages(
    records: DataFrame, as_of_dates: Sequence[date], settings: PanelSettings = PANEL
) -> DataFrame:
    """Build a gap-filled panel for each ``as_of`` date from the records ingested before the start of that UTC day.

    Records are exploded across ``as_of`` dates only after the single shuffle, so shuffle size does not grow with the
    number of dates.
    """
    as_of_dates, ingestion_date = sorted(set(as_of_dates)), to_utc_date(
        F.col("ingestion_timestamp")
    )
    dated_records = records.withColumn(
        "first_known",
        F.coalesce(*[F.when(ingestion_date < as_of, as_of) for as_of in as_of_dates]),
    )
    eligible_records = get_candidate_records(
        dated_records, apart_by=["first_known"]
    ).filter(ingestion_date < as_of_dates[-1])
    candidates = (
        with_production(eligible_records, settings)
        .withColumn("month_no", month_number(F.col("period")))
        .repartition("country_id")
        .withColumn("as_of", F.explode(F.lit(as_of_dates)))
        .filter(F.col("as_of") >= F.col("first_known"))
    )
    vintage_timeline = Timeline(("country_id", "as_of"), "month_no")
    latest_records = vintage_timeline.newest(candidates, RECORD_ORDER_COLUMNS)
    bronze_timestamp = F.col("ingestion_timestamp").alias("bronze_timestamp")
    return fill_gaps(latest_records, timeline=vintage_timeline).select(
        "as_of", *PANEL_KEY, "production_bpd", "production_bpd_filled", bronze_timestamp
    )


def summarise_revisions(
    records: DataFrame, settings: PanelSettings = PANEL
) -> DataFrame:
    """Summarise the differences between each month's first and latest record, per country.

    Changes are counted as ``revised``, ``withdrawn`` or ``supplied_late``. ``longest_wait_days`` is the longest time
    between the two records of a changed month, which indicates how long the country's values remain provisional.
    """
    version = F.struct(*RECORD_ORDER_COLUMNS, "production_bpd")
    first_value = F.col("first.production_bpd")
    last_value = F.col("last.production_bpd")
    revision_lag_days = (
        F.unix_micros("last.ingestion_timestamp")
        - F.unix_micros("first.ingestion_timestamp")
    ) / _MICROS_PER_DAY
    return (
        with_production(records, settings)
        .filter(has_valid_key())
        .groupBy(*PANEL_KEY)
        .agg(F.min(version).alias("first"), F.max(version).alias("last"))
        .groupBy("country_id")
        .agg(
            F.count("*").alias("months"),
            F.count_if(first_value != last_value).alias("revised"),
            F.count_if(first_value.isNotNull() & last_value.isNull()).alias(
                "withdrawn"
            ),
            F.count_if(first_value.isNull() & last_value.isNotNull()).alias(
                "supplied_late"
            ),
            F.median(
                F.when(
                    first_value != last_value, percent_change(last_value, first_value)
                )
            ).alias("median_revision_pct"),
            F.max(F.when(~first_value.eqNullSafe(last_value), revision_lag_days)).alias(
                "longest_wait_days"
            ),
        )
    )


def panel_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the gap-filled panel as of 1 July 2024, 2025 and 2026."""
    return build_panel_vintages(
        read_input(spark, data_dir, "bronze_production"), MIDYEAR_DATES
    )


def production_revision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency, size and lag of revisions to each country's initially reported values."""
    return summarise_revisions(read_input(spark, data_dir, "bronze_production"))
