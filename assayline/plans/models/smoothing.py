"""Holt's linear smoothing of each country's production."""

from collections.abc import Iterator
from math import isnan

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.functions.periods import format_period
from assayline.operators.histories import map_histories
from assayline.plans.silver.panel import (
    COUNTRY_MONTH_TIMELINE,
    is_plausible,
    read_panel,
)
from assayline.settings import PANEL, PanelSettings


def holt_steps(
    months: np.ndarray, figures: np.ndarray, level_gain: float, trend_gain: float
) -> Iterator[tuple]:
    """Yield one country's forecast and smoothed level for each month from its first observation to its last row."""
    observations = {
        month: value
        for month, value in zip(months.tolist(), figures.tolist())
        if not isnan(value)
    }
    if not observations:
        return
    first_month = min(observations)
    level, trend = observations[first_month], 0.0
    yield first_month, None, level, True
    for month in range(first_month + 1, months[-1] + 1):
        forecast = level + trend
        residual = observations.get(month, forecast) - forecast
        level = forecast + level_gain * residual
        trend = trend + trend_gain * residual
        yield month, forecast, level, month in observations


def smooth_panel(
    panel: DataFrame,
    level_gain: float = 0.3,
    trend_gain: float = 0.03,
    settings: PanelSettings = PANEL,
) -> DataFrame:
    """Smooth plausible production values, extrapolating the trend through missing or implausible months."""
    smoothed = map_histories(
        panel.withColumn(
            "usable", F.when(is_plausible(settings), F.col("production_bpd"))
        ),
        COUNTRY_MONTH_TIMELINE,
        ["month_no", "usable"],
        holt_steps,
        "month_no int, expected_bpd double, level_bpd double, observed boolean",
        level_gain=level_gain,
        trend_gain=trend_gain,
    )
    period = format_period(F.col("month_no"))
    return smoothed.select(
        "country_id", period.alias("period"), "expected_bpd", "level_bpd", "observed"
    )


def smoothed_production_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply Holt's linear smoothing per country, including over gaps at the end of a series."""
    return smooth_panel(read_panel(spark, data_dir))
