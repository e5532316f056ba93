"""Detect structural breaks by binary segmentation of each country's log production."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.operators.histories import map_histories
from assayline.plans.silver.panel import COUNTRY_MONTH_TIMELINE, read_panel

# Gains within this tolerance differ only by floating-point error and count as a tie.
_TIE_TOLERANCE = 1e-11


def find_best_split(levels: np.ndarray, min_months: int) -> tuple[int, float]:
    """Return the index and gain of the split that most reduces the sum of squared errors. Ties go to the earliest."""
    left_sizes = np.arange(min_months, len(levels) - min_months + 1)
    if not left_sizes.size:
        return 0, 0.0
    cusum = np.cumsum(levels - levels.mean())[left_sizes - 1]
    gains = cusum**2 * len(levels) / (left_sizes * (len(levels) - left_sizes))
    best_idx = np.argmax(gains >= gains.max() - _TIE_TOLERANCE)
    return int(left_sizes[best_idx]), float(gains[best_idx])


def segments(
    periods: np.ndarray, figures: np.ndarray, min_months: int, min_gain: float
) -> Iterator[tuple]:
    """Yield one country's segments, excluding values more than 10x off its median as unit errors."""
    median = np.median(figures)
    is_inlier = (figures >= median / 10) & (figures <= median * 10)
    periods = periods[is_inlier]
    figures = figures[is_inlier]
    levels = np.log(figures)
    pending = [(0, len(figures))]
    while pending:
        start, stop = pending.pop()
        split_idx, gain = find_best_split(levels[start:stop], min_months)
        if gain > min_gain:
            pending += [(start + split_idx, stop), (start, start + split_idx)]
        elif stop > start:
            yield periods[start], periods[stop - 1], stop - start, figures[
                start:stop
            ].mean()


def segment_panel(
    panel: DataFrame, min_months: int = 6, min_gain: float = 0.25
) -> DataFrame:
    """Recursively split each country's series at its strongest level shift while the gain exceeds ``min_gain``."""
    return map_histories(
        panel.filter(F.col("production_bpd") > 0),
        COUNTRY_MONTH_TIMELINE,
        ["period", "production_bpd"],
        segments,
        "start_period string, end_period string, months bigint, mean_bpd double",
        min_months=min_months,
        min_gain=min_gain,
    )


def break_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect structural breaks by recursively splitting each country's series at its strongest level shift."""
    return segment_panel(read_panel(spark, data_dir))
