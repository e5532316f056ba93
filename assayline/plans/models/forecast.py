"""One-month-ahead production forecasts.

A regression pooled across countries predicts the monthly log change from each country's seasonal change, drift and
lagged residuals. The residuals are partly reporting noise, which is expected to revert. All features use only
prior months.
"""

from math import log

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assayline.functions.measures import finite_exp, median_ignore_nulls
from assayline.operators.regression import fit_linear
from assayline.plans.models.seasonality import (
    log_level,
    season,
    with_fourier_amplitudes,
)
from assayline.plans.silver.panel import COUNTRY_MONTH_TIMELINE, PANEL_KEY, read_panel
from assayline.sources.scratch import materialize

# Lags, in rows, of the residuals used as regression features.
_RESIDUAL_LAGS = (1, 2, 3, 4)
# A previous value that is 10x off the recent median is a unit error and is not used as the forecast baseline.
_UNIT_ERROR_LOG_THRESHOLD = log(10)


def forecast_next_month(panel: DataFrame, test_from: str = "2025-01") -> DataFrame:
    """Train on periods before ``test_from`` and forecast the rest where the month and the one before are positive."""
    month_no = F.col("month_no")
    change = F.col("change")
    history_window = COUNTRY_MONTH_TIMELINE.ordered.rowsBetween(
        Window.unboundedPreceding, -1
    )
    component_cols = {
        "seasonal_rise": season(month_no) - season(month_no - 1),
        "drift": F.zeroifnull(
            F.sum(change).over(history_window)
            / (F.count(change).over(history_window) + 12)
        ),
    }
    lagged_residuals = {
        f"surprise_{lag}": F.zeroifnull(
            COUNTRY_MONTH_TIMELINE.rows_back("surprise", lag)
        )
        for lag in _RESIDUAL_LAGS
    }
    lagged_levels = {
        f"level_{lag}": COUNTRY_MONTH_TIMELINE.rows_back("level", lag)
        for lag in (1, 2, 3)
    }
    previous_level = F.col("level_1")
    recent_median = median_ignore_nulls(*map(F.col, lagged_levels))
    baseline_cols = {
        "previous_bpd": COUNTRY_MONTH_TIMELINE.steps_back("production_bpd"),
        "base": F.when(
            F.abs(previous_level - recent_median) < _UNIT_ERROR_LOG_THRESHOLD,
            previous_level,
        ).otherwise(F.zeroifnull(recent_median)),
    }
    positive_df = panel.filter(F.col("production_bpd") > 0).withColumn(
        "level", log_level(F.col("production_bpd"))
    )
    features = [*component_cols, *lagged_residuals]
    examples = materialize(
        with_fourier_amplitudes(positive_df, COUNTRY_MONTH_TIMELINE, history_window)
        .withColumns(component_cols | lagged_levels)
        .withColumn("surprise", change - F.col("seasonal_rise") - F.col("drift"))
        .withColumns(lagged_residuals | baseline_cols)
        .filter(F.isnotnull("previous_bpd"))
        .select(*PANEL_KEY, "production_bpd", change, *baseline_cols, *features)
    )
    is_test = F.col("period") >= test_from
    forecast = finite_exp(
        F.col("base")
        + fit_linear(examples.filter(~is_test & change.isNotNull()), features, change)
    )
    return examples.filter(is_test).select(
        *PANEL_KEY, "production_bpd", "previous_bpd", forecast.alias("forecast_bpd")
    )


def production_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a one-month-ahead model and forecast each country's production from 2025 onwards."""
    return forecast_next_month(read_panel(spark, data_dir))
