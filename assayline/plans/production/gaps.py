"""Detect and fill gaps in monthly production, and backtest the fill methods."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.functions.measures import array_median
from assayline.functions.periods import parse_month_number, format_period
from assayline.operators.timeline import (
    estimate_from_neighbours,
    next_known,
    previous_known,
)
from assayline.plans.silver.panel import COUNTRY_MONTH_TIMELINE, fill_gaps, read_panel
from assayline.settings import PANEL, PanelSettings

FILL_METHODS = ("midpoint", "linear", "carry_forward")


def reindex_to_calendar(
    panel: DataFrame, period_range: tuple[str, str] | None = None
) -> DataFrame:
    """Return one row per country and month, from its first to its last period or over ``period_range`` if given.

    ``status`` is ``reported``, ``blank`` (a record with null production) or ``absent`` (no record).
    """
    month_range = period_range and (
        parse_month_number(period_range[0]),
        parse_month_number(period_range[1]),
    )
    dense_panel = COUNTRY_MONTH_TIMELINE.densify(
        panel.select("country_id", "month_no", "production_bpd"), "origin", month_range
    )
    month_no = F.col("month_no")
    has_record = F.col("origin") == month_no
    period = format_period(month_no)
    return dense_panel.select(
        "country_id",
        month_no,
        period.alias("period"),
        period.cast("date").alias("period_date"),
        F.when(has_record, F.col("production_bpd")).alias("production_bpd"),
        F.when(~has_record, "absent")
        .when(F.isnull("production_bpd"), "blank")
        .otherwise("reported")
        .alias("status"),
    )


def linear_fill(panel: DataFrame) -> DataFrame:
    """Reindex each country to a full calendar and linearly interpolate blank and absent months."""
    return fill_gaps(reindex_to_calendar(panel), "linear").drop(
        "month_no", "period_date", "status"
    )


def find_gap_runs(panel: DataFrame) -> DataFrame:
    """Return one row per run of consecutive blank or absent months, with the values before and after it."""
    production = F.col("production_bpd")
    window = COUNTRY_MONTH_TIMELINE.ordered
    neighbour_cols = {
        "last_reported": previous_known(
            F.when(production.isNotNull(), F.col("month_no")), window
        ),
        "value_before": previous_known(production, window),
        "value_after": next_known(production, window),
    }
    return (
        reindex_to_calendar(panel)
        .withColumns(neighbour_cols)
        .filter(production.isNull())
        .groupBy("country_id", "last_reported")
        .agg(
            format_period(F.min("month_no")).alias("start_period"),
            format_period(F.max("month_no")).alias("end_period"),
            F.count("*").cast("int").alias("months"),
            F.count_if(F.col("status") == "absent").cast("int").alias("absent_months"),
            F.max("value_before").alias("value_before"),
            F.max("value_after").alias("value_after"),
        )
        .drop("last_reported")
        .withColumn(
            "fillable", F.isnotnull("value_before") & F.isnotnull("value_after")
        )
    )


def summarise_interpolation(
    filled_panel: DataFrame, settings: PanelSettings = PANEL
) -> DataFrame:
    """Count total, interpolated and unfilled months per country in a filled panel or Silver table."""
    month_count = F.count("*")
    interpolated_count = F.count_if("is_interpolated")
    return filled_panel.groupBy("country_id").agg(
        month_count.alias("months"),
        interpolated_count.alias("interpolated"),
        F.count_if(F.isnull("production_bpd_filled")).alias("unfilled"),
        (100 * interpolated_count / month_count).alias("interpolated_pct"),
        (F.col("country_id") == settings.anchor).alias("is_anchor"),
    )


def backtest_fills(
    panel: DataFrame, methods: Sequence[str] = FILL_METHODS
) -> DataFrame:
    """Compute each method's absolute percent error per country, on positive values with neighbours on both sides."""
    production = F.col("production_bpd")
    neighbours = F.col("neighbours")
    error_cols = {
        method: 100
        * F.abs(estimate_from_neighbours(neighbours, method) - production)
        / production
        for method in methods
    }
    summaries = [
        F.struct(
            F.lit(method).alias("method"),
            F.count("*").alias("months_tested"),
            F.avg(method).alias("mean_error_pct"),
            array_median(F.collect_list(method)).alias("median_error_pct"),
        )
        for method in methods
    ]
    return (
        panel.withColumn(
            "neighbours", COUNTRY_MONTH_TIMELINE.neighbours("production_bpd")
        )
        .filter(
            (production > 0)
            & neighbours["before"].isNotNull()
            & neighbours["after"].isNotNull()
        )
        .withColumns(error_cols)
        .groupBy("country_id")
        .agg(F.array(*summaries).alias("summaries"))
        .select("country_id", F.inline("summaries"))
    )


def monthly_date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reindex every country to a monthly date spine from 2009 to 2026, adding rows for absent months."""
    return reindex_to_calendar(read_panel(spark, data_dir), PANEL.calendar).drop(
        "month_no"
    )


def gap_fill_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate blank and absent months linearly by calendar distance."""
    return linear_fill(read_panel(spark, data_dir))


def production_gap_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each run of consecutive unreported months and whether it can be filled."""
    return find_gap_runs(read_panel(spark, data_dir))


def interpolation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of each country's series that was interpolated."""
    return summarise_interpolation(fill_gaps(read_panel(spark, data_dir)))


def gap_fill_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the midpoint, linear and carry-forward fills on months whose actual value is known."""
    return backtest_fills(read_panel(spark, data_dir))
