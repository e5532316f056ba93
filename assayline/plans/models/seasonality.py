"""Model the seasonality of a country's log production with annual and semi-annual Fourier terms.

The terms are fitted to monthly changes instead of levels, so a structural break or unit error affects only one or
two observations, which are detected by magnitude and excluded.
"""

from math import pi

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from assayline.functions.text import is_positive_finite
from assayline.operators.timeline import Timeline

# Larger monthly log changes are treated as breaks or data errors, not the normal variation the models are fitted to.
MAX_INLIER_CHANGE = 0.15
# Shrinks amplitudes towards zero for short histories; roughly equivalent to six months of non-seasonal data.
_SHRINKAGE = 1.0
_FOURIER_TERMS = {
    "yearly_cos": (F.cos, 1),
    "yearly_sin": (F.sin, 1),
    "half_cos": (F.cos, 2),
    "half_sin": (F.sin, 2),
}


def log_level(value: Column) -> Column:
    """Return the natural log of ``value`` if it is positive and finite, otherwise null."""
    return F.when(is_positive_finite(value), F.log(value))


def null_if_outlier(change: Column) -> Column:
    """Return the log change, or null if its magnitude exceeds ``MAX_INLIER_CHANGE``."""
    return F.when(F.abs(change) <= MAX_INLIER_CHANGE, change)


def _fourier_term(name: str, month_no: Column) -> Column:
    trig_func, harmonic = _FOURIER_TERMS[name]
    return trig_func(month_no % 12 * (2 * pi * harmonic / 12))


def with_fourier_amplitudes(
    df: DataFrame, timeline: Timeline, window: WindowSpec
) -> DataFrame:
    """Add the ``change`` in log ``level`` (null for outliers) and each Fourier amplitude, fitted over ``window``."""
    change = F.col("change")
    month_no = F.col(timeline.step)

    def fit_amplitude(name: str) -> Column:
        term_diff = F.when(change.isNotNull(), F.col(name))
        return F.zeroifnull(
            F.sum(term_diff * change).over(window)
            / (F.sum(term_diff * term_diff).over(window) + _SHRINKAGE)
        )

    return (
        df.withColumn("change", F.col("level") - timeline.steps_back("level"))
        .withColumn("change", null_if_outlier(change))
        .withColumns(
            {
                name: _fourier_term(name, month_no) - _fourier_term(name, month_no - 1)
                for name in _FOURIER_TERMS
            }
        )
        .withColumns({name: fit_amplitude(name) for name in _FOURIER_TERMS})
    )


def season(month_no: Column) -> Column:
    """Return the seasonal component of the log level for a month, using the row's Fourier amplitudes."""
    return sum(
        (F.col(name) * _fourier_term(name, month_no) for name in _FOURIER_TERMS),
        F.lit(0.0),
    )


def peak_sector(num_sectors: int) -> Column:
    """Split the year into equal sectors and return the zero-based index of the one where the annual term peaks."""
    year_fraction = F.atan2("yearly_sin", "yearly_cos") / (2 * pi)
    return F.pmod(F.floor(year_fraction * num_sectors), F.lit(num_sectors)).cast("int")
