"""Adjustment for currency redenominations, which fail the Bronze range check even though the rates are correct."""

from math import log10

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assayline.plans.bronze.tables import RATE_KEY
from assayline.plans.rates.feed import SERIES_DAY_TIMELINE, read_rates


def _is_steady(window_radius: int) -> Column:
    """Check that most rates up to ``window_radius`` rows away, and so their median, are within 2x of this rate."""
    rate = F.col("valor_cambio")
    neighbours = [
        F.lag(rate, offset).over(SERIES_DAY_TIMELINE.ordered)
        for offset in range(-window_radius, window_radius + 1)
        if offset
    ]
    return (
        sum(
            F.when((neighbour < rate * 2) & (rate < neighbour * 2), 1).otherwise(0)
            for neighbour in neighbours
        )
        >= window_radius
    )


def restate_rates(
    rates: DataFrame, tolerance: float = 1.25, window_radius: int = 2
) -> DataFrame:
    """Return each rate with its ``restated_rate``, expressed in the series' latest denomination.

    A redenomination is a power-of-ten change between consecutive stable rates, within a factor of ``tolerance`` to
    allow for market movement. ``zeros_struck`` is its exponent, negative if zeros were added, and 0 on all other
    days. Runs of up to ``window_radius`` outliers are not considered stable, even at either end of a series. They are
    not corrected, and neither trigger a false redenomination nor mask a real one.
    """
    rate = F.col("valor_cambio")
    is_steady = F.col("is_steady")
    preceding_window, cumulative_window = (
        SERIES_DAY_TIMELINE.ordered.rowsBetween(Window.unboundedPreceding, end)
        for end in (-1, 0)
    )
    log_ratio = F.log10("steady_before") - F.log10(rate)
    is_redenomination = is_steady & (
        F.abs(log_ratio - F.rint(log_ratio)) <= log10(tolerance)
    )
    zeros_removed_later = F.sum("zeros_struck").over(SERIES_DAY_TIMELINE.whole) - F.sum(
        "zeros_struck"
    ).over(cumulative_window)
    return (
        rates.withColumn("is_steady", _is_steady(window_radius))
        .withColumn(
            "steady_before",
            F.last(F.when(is_steady, rate), ignorenulls=True).over(preceding_window),
        )
        .withColumn(
            "zeros_struck",
            F.when(is_redenomination, F.rint(log_ratio).cast("int")).otherwise(0),
        )
        .withColumn("restated_rate", rate * F.pow(10.0, -zeros_removed_later))
        .select(*RATE_KEY, "valor_cambio", "zeros_struck", "restated_rate")
    )


def redenominated_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate each series' history in its current denomination, so that it is continuous across redenominations."""
    return restate_rates(read_rates(spark, data_dir))
