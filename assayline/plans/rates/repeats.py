"""Detect rates carried forward by the source, and forward-fill rates to a daily calendar."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.plans.bronze.tables import RATE_KEY
from assayline.plans.rates.feed import SERIES_DAY_TIMELINE, read_rates
from assayline.sources.inputs import read_input


def _with_policy(df: DataFrame, catalog: DataFrame) -> DataFrame:
    return df.join(catalog.select("series_id", "gap_policy"), "series_id", "left")


def _has_policy(policy: str) -> Column:
    return F.col("gap_policy").eqNullSafe(policy)


def flag_carried_forward(rates: DataFrame, catalog: DataFrame) -> DataFrame:
    """Flag rates equal to the previous rate in their series, for sources known to repeat values on closed days."""
    is_carried_forward = _has_policy("repeat") & F.col("valor_cambio").eqNullSafe(
        F.col("previous_value")
    )
    lagged_df = rates.withColumn(
        "previous_value", SERIES_DAY_TIMELINE.rows_back("valor_cambio")
    )
    return _with_policy(lagged_df, catalog).select(
        *RATE_KEY,
        "valor_cambio",
        "previous_value",
        is_carried_forward.alias("is_carried_forward")
    )


def find_stale_runs(
    rates: DataFrame, catalog: DataFrame, min_run_length: int = 5
) -> DataFrame:
    """Find runs of at least ``min_run_length`` equal rates, setting ``against_policy`` if the policy is ``gap``."""
    runs_df = (
        SERIES_DAY_TIMELINE.number_runs(rates, F.col("valor_cambio"), "run")
        .groupBy("series_id", "run")
        .agg(
            F.min("data_referencia").alias("start_date"),
            F.max("data_referencia").alias("end_date"),
            F.max("valor_cambio").alias("valor_cambio"),
            F.count("*").alias("rate_days"),
        )
        .filter(F.col("rate_days") >= min_run_length)
    )
    return (
        _with_policy(runs_df, catalog)
        .withColumn("against_policy", _has_policy("gap"))
        .drop("run", "gap_policy")
    )


def forward_fill_daily_rates(rates: DataFrame) -> DataFrame:
    """Forward-fill each series daily from its first rate to its last. ``quoted_on`` is the original quote date."""
    return SERIES_DAY_TIMELINE.densify(rates, "quoted_day_no").select(
        "series_id",
        F.date_from_unix_date("day_no").alias("data_referencia"),
        "valor_cambio",
        F.date_from_unix_date("quoted_day_no").alias("quoted_on"),
        (F.col("quoted_day_no") < F.col("day_no")).alias("is_carried_forward"),
    )


def carry_forward_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set the carried-forward flag for sources that repeat their last rate instead of leaving a gap."""
    return flag_carried_forward(
        read_rates(spark, data_dir), read_input(spark, data_dir, "series_catalog")
    )


def stale_rate_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find long runs of an unchanged rate, flagging sources that should leave gaps rather than repeat values."""
    return find_stale_runs(
        read_rates(spark, data_dir), read_input(spark, data_dir, "series_catalog")
    )


def daily_rate_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each series to a complete daily calendar and flag the filled rows."""
    return forward_fill_daily_rates(read_rates(spark, data_dir))
