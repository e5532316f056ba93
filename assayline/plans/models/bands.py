"""Estimate the plausible range of monthly change per country using sigma clipping."""

from collections.abc import Iterator
from itertools import count

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.functions.measures import percent_change
from assayline.operators.histories import map_histories
from assayline.plans.silver.panel import COUNTRY_MONTH_TIMELINE, read_panel

# Keep values that lie exactly on a bound, even if floating-point error puts them just outside it.
_BOUND_TOLERANCE_FACTOR = 1 + 1e-12


def clipped_band(
    changes: np.ndarray, deviations: float, min_changes: int
) -> Iterator[tuple]:
    """Yield one country's band after iteratively removing outliers until none remain."""
    if len(changes) < min_changes:
        return
    inliers = changes
    for iteration in count():
        mean = inliers.mean()
        half_width = deviations * inliers.std()
        is_outlier = np.abs(inliers - mean) > half_width * _BOUND_TOLERANCE_FACTOR
        if not is_outlier.any():
            yield mean - half_width, mean + half_width, len(inliers), len(
                changes
            ) - len(inliers), iteration
            return
        inliers = inliers[~is_outlier]


def compute_change_bands(
    panel: DataFrame, deviations: float = 3, min_changes: int = 12
) -> DataFrame:
    """Return each country's clipped mean month-over-month percent change +/- ``deviations`` standard deviations."""
    changes = (
        panel.withColumn("base", COUNTRY_MONTH_TIMELINE.steps_back("production_bpd"))
        .withColumn("change", percent_change(F.col("production_bpd"), F.col("base")))
        .filter(F.isnotnull("change"))
    )
    return map_histories(
        changes,
        COUNTRY_MONTH_TIMELINE,
        ["change"],
        clipped_band,
        "lower_pct double, upper_pct double, kept bigint, removed bigint, rounds int",
        deviations=deviations,
        min_changes=min_changes,
    )


def plausible_change_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each country's plausible range of monthly change by iteratively removing outliers."""
    return compute_change_bands(read_panel(spark, data_dir))
