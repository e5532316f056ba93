"""Month-over-month and year-over-year production changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.functions.measures import percent_change
from assayline.plans.silver.panel import (
    COUNTRY_MONTH_TIMELINE,
    PANEL_KEY,
    build_panel,
    fill_gaps,
    is_plausible,
    read_panel,
)
from assayline.settings import PANEL, PanelSettings
from assayline.sources.inputs import read_input


def compute_calendar_changes(panel: DataFrame) -> DataFrame:
    """Compute changes from exactly 1 and 12 calendar months earlier, or null if that month is absent.

    ``yoy_base_shifted`` flags rows where Silver's row-based lag selects a different baseline month.
    """
    baseline_cols = {
        "month_before": COUNTRY_MONTH_TIMELINE.steps_back("production_bpd"),
        "year_before": COUNTRY_MONTH_TIMELINE.steps_back("production_bpd", 12),
    }
    production, month_before, year_before = map(
        F.col, ["production_bpd", *baseline_cols]
    )
    is_base_shifted = (
        COUNTRY_MONTH_TIMELINE.rows_back("month_no", 12) != F.col("month_no") - 12
    )
    return panel.withColumns(baseline_cols).select(
        *PANEL_KEY,
        production,
        (production - month_before).alias("mom_change_bpd"),
        percent_change(production, month_before).alias("mom_change_pct"),
        percent_change(production, year_before).alias("yoy_change_pct"),
        F.coalesce(is_base_shifted, F.lit(False)).alias("yoy_base_shifted"),
    )


def build_monitored_panel(
    records: DataFrame, settings: PanelSettings = PANEL
) -> DataFrame:
    """Build the panel of monitored countries, fill gaps for the anchor country only, then compute changes."""
    is_anchor = F.col("country_id") == settings.anchor
    filled_col = "production_bpd_filled"
    monitored_panel = build_panel(
        records.filter(F.col("country_id").isin(*settings.monitored)), settings
    )
    return fill_gaps(monitored_panel, where=is_anchor).select(
        *PANEL_KEY,
        "production_bpd",
        filled_col,
        "is_interpolated",
        percent_change(
            F.col(filled_col), COUNTRY_MONTH_TIMELINE.rows_back(filled_col)
        ).alias("mom_filled_pct"),
        percent_change(
            F.col(filled_col), COUNTRY_MONTH_TIMELINE.rows_back(filled_col, 12)
        ).alias("yoy_filled_pct"),
    )


def compute_decline_from_peak(
    panel: DataFrame, settings: PanelSettings = PANEL, min_months: int = 6
) -> DataFrame:
    """Compare the rolling mean of plausible values over the last 12 calendar months with its running maximum."""
    valid_production = F.when(is_plausible(settings), F.col("production_bpd"))
    window_12m = COUNTRY_MONTH_TIMELINE.steps(-11, 0)
    rolling_cols = {
        "months_in_window": F.count(valid_production).over(window_12m),
        "mean_12m": F.avg(valid_production).over(window_12m),
    }
    return (
        panel.withColumns(rolling_cols)
        .select(*PANEL_KEY, "month_no", *rolling_cols)
        .withColumn(
            "mean_12m",
            F.when(F.col("months_in_window") >= min_months, F.col("mean_12m")),
        )
        .withColumn("peak_12m", F.max("mean_12m").over(COUNTRY_MONTH_TIMELINE.ordered))
        .withColumn(
            "pct_of_peak", F.try_divide(100 * F.col("mean_12m"), F.col("peak_12m"))
        )
        .drop("month_no")
    )


def calendar_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute calendar-based monthly and yearly changes, flagging where a row-based lag uses the wrong baseline."""
    return compute_calendar_changes(read_panel(spark, data_dir))


def monitored_countries_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the panel of monitored countries, filling the anchor country's gaps before computing changes."""
    return build_monitored_panel(read_input(spark, data_dir, "bronze_production"))


def production_decline_from_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each country's trailing 12-month mean production relative to its peak to date."""
    return compute_decline_from_peak(read_panel(spark, data_dir))
