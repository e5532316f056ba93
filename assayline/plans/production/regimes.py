"""Production by regime, using either the configured market-wide regimes or per-country structural breaks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.functions.measures import (
    correlation,
    percent_change,
    has_multiple_values,
)
from assayline.functions.periods import month_number
from assayline.operators.rows import get_latest_per_key
from assayline.plans.silver.panel import (
    COUNTRY_MONTH_TIMELINE,
    PANEL_KEY,
    fill_gaps,
    has_valid_key,
    is_plausible,
    read_panel,
)
from assayline.settings import PANEL, PanelSettings
from assayline.sources.inputs import read_input


def with_regime(df: DataFrame, settings: PanelSettings = PANEL) -> DataFrame:
    """Add ``structural_break_flag``, the regime label for each row's period."""
    return df.withColumn(
        "structural_break_flag", settings.regimes.label(F.col("period"))
    )


def get_valid_breaks(breaks: DataFrame) -> DataFrame:
    """Keep break records with a country and a well-formed period, and add ``month_no``."""
    return breaks.filter(has_valid_key()).withColumn(
        "month_no", month_number(F.col("period"))
    )


def compute_regime_means(
    filled_panel: DataFrame, settings: PanelSettings = PANEL
) -> DataFrame:
    """Compute mean gap-filled production (``media_bpd``) and month count (``meses``) per country and regime."""
    return (
        with_regime(filled_panel, settings)
        .groupBy("country_id", "structural_break_flag")
        .agg(
            F.avg("production_bpd_filled").alias("media_bpd"),
            F.count("period").alias("meses"),
        )
        .withColumn("is_anchor", F.col("country_id") == settings.anchor)
    )


def fit_regime_trends(panel: DataFrame, settings: PanelSettings = PANEL) -> DataFrame:
    """Fit a least-squares trend over calendar months per country and regime, using two or more plausible values."""
    production = F.col("production_bpd")
    month_no = F.col("month_no")
    return (
        with_regime(panel.filter(is_plausible(settings)), settings)
        .groupBy("country_id", "structural_break_flag")
        .agg(
            F.count("*").alias("months"),
            F.avg(production).alias("mean_bpd"),
            F.when(has_multiple_values(production), F.regr_slope(production, month_no))
            .otherwise(0.0)
            .alias("slope_bpd"),
            (correlation(production, month_no) ** 2).alias("r_squared"),
        )
        .filter(F.col("months") >= 2)
    )


def tag_regimes_from_breaks(panel: DataFrame, breaks: DataFrame) -> DataFrame:
    """Tag each month with the regime number, start period and event of its country's most recent break.

    Breaks are deduplicated by country and period, keeping the highest ``break_id``.
    """
    numbered_breaks = get_latest_per_key(
        get_valid_breaks(breaks), PANEL_KEY, ["break_id"]
    ).withColumns(
        {
            "regime_number": F.row_number().over(COUNTRY_MONTH_TIMELINE.ordered),
            "regime_start": F.col("period"),
        }
    )
    return COUNTRY_MONTH_TIMELINE.join_as_of(
        panel, numbered_breaks, ["regime_number", "regime_start", "event"]
    ).select(
        *PANEL_KEY,
        "production_bpd",
        F.zeroifnull("regime_number").alias("regime_number"),
        "regime_start",
        "event",
        F.col("period").eqNullSafe(F.col("regime_start")).alias("is_structural_break"),
    )


def compute_break_impact(
    panel: DataFrame, breaks: DataFrame, window_months: int = 12
) -> DataFrame:
    """Compute the count and mean of production values in the ``window_months`` before and after each break.

    The "after" window includes the break month. One marker row per break month is unioned into the panel, so a break
    is measured even if the panel has no row for that month, and only once if it has duplicate records.
    """
    valid_breaks = get_valid_breaks(breaks)
    join_keys = ["country_id", "month_no"]
    markers = (
        valid_breaks.select(*join_keys).distinct().withColumn("is_marker", F.lit(True))
    )
    windows = {
        "before": COUNTRY_MONTH_TIMELINE.steps(-window_months, -1),
        "after": COUNTRY_MONTH_TIMELINE.steps(0, window_months - 1),
    }
    metrics = {
        f"months_{side}": F.count("production_bpd").over(window)
        for side, window in windows.items()
    }
    metrics |= {
        f"mean_{side}": F.avg("production_bpd").over(window)
        for side, window in windows.items()
    }
    break_stats = (
        panel.select(*join_keys, "production_bpd")
        .unionByName(markers, allowMissingColumns=True)
        .withColumns(metrics)
        .filter("is_marker")
    )
    change = percent_change(F.col("mean_after"), F.col("mean_before"))
    return valid_breaks.join(break_stats, join_keys, "left").select(
        "break_id", *PANEL_KEY, *metrics, change.alias("change_pct")
    )


def regime_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mean gap-filled production and month count per country and regime, flagging the anchor country."""
    return compute_regime_means(fill_gaps(read_panel(spark, data_dir)))


def regime_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each country's production within each regime."""
    return fit_regime_trends(read_panel(spark, data_dir))


def regimes_from_break_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each month with its regime from a table of breaks per country instead of fixed dates."""
    return tag_regimes_from_breaks(
        read_panel(spark, data_dir), read_input(spark, data_dir, "structural_breaks")
    )


def break_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare production in the year before and the year after each recorded structural break."""
    return compute_break_impact(
        read_panel(spark, data_dir), read_input(spark, data_dir, "structural_breaks")
    )
