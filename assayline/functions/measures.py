"""Column expressions for change metrics, interpolation, statistics and unit conversion."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_EXPONENT = 709.0


def percent_change(value: Column, base: Column) -> Column:
    """Return the percentage change from ``base``, or null if the base is not positive."""
    return F.when(base > 0, F.try_divide(value - base, base) * 100)


def log_change(value: Column, base: Column) -> Column:
    """Return the natural logarithm of ``value / base``, or null unless both are positive."""
    return F.when(base > 0, F.log(F.try_divide(value, base)))


def midpoint(prev_value: Column, next_value: Column) -> Column:
    """Return the mean of two neighbouring values, without weighting by distance."""
    return (prev_value + next_value) / 2


def interpolate(
    prev_value: Column, next_value: Column, prev_distance: Column, next_distance: Column
) -> Column:
    """Linearly interpolate between two neighbouring values at the given distances."""
    return prev_value + F.try_divide(
        (next_value - prev_value) * prev_distance, prev_distance + next_distance
    )


def array_median(values: Column) -> Column:
    """Return the exact median of a small array without nulls, or null if it is empty."""
    sorted_values = F.sort_array(values)
    count = F.size(values)
    return midpoint(
        F.get(sorted_values, F.shiftright(count - 1, 1)),
        F.get(sorted_values, F.shiftright(count, 1)),
    )


def median_ignore_nulls(*values: Column) -> Column:
    """Return the exact median of the non-null values across a few columns, or null if all are null."""
    sorted_values = F.sort_array(F.array(*values), asc=False)
    count = sum(value.isNotNull().cast("int") for value in values)
    return midpoint(
        F.get(sorted_values, F.shiftright(count - 1, 1)),
        F.get(sorted_values, F.shiftright(count, 1)),
    )


def has_multiple_values(value: Column) -> Column:
    """Return an aggregate that checks whether the group has more than one distinct value."""
    return F.min(value) < F.max(value)


def correlation(left: Column, right: Column) -> Column:
    """Return a Pearson correlation aggregate; null if either column is constant, where ``corr`` divides by zero."""
    stddev_product = F.stddev_pop(left) * F.stddev_pop(right)
    return F.when(
        has_multiple_values(left) & has_multiple_values(right),
        F.try_divide(F.covar_pop(left, right), stddev_product),
    )


def clamp(value: Column, limit: float) -> Column:
    """Clamp a value to ``[-limit, limit]``, preserving nulls."""
    return F.when(value > limit, limit).when(value < -limit, -limit).otherwise(value)


def finite_exp(exponent: Column) -> Column:
    """Return the exponential, clamping the exponent to avoid overflowing a double."""
    return F.exp(clamp(exponent, _MAX_EXPONENT))


def to_base_unit(
    value: Column, unit: Column, factors: Iterable[tuple[str, float]]
) -> Column:
    """Multiply a value by its unit's conversion factor. Units match exactly; unknown or null units use factor 1."""
    return value * F.coalesce(
        *[F.when(unit == name, float(factor)) for name, factor in factors], F.lit(1.0)
    )
