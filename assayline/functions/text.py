"""Parse raw strings into typed values. Invalid input becomes null, regardless of the session's ANSI mode.

Spark's casts alone are too permissive: they accept ``12d`` and ``NaN`` as doubles and ``2024-03`` as a date. They are
also slow on invalid input, so strings are always validated against a regex before casting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

INFINITY = float("inf")

# Regular expressions for numeric and date strings, without capturing groups.
NUMBER_PATTERN = r" *+[+-]?+(?:(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+|(?i:infinity|inf)) *+"
DATE_PATTERN = r" *+(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} *+"


def number(text: Column) -> Column:
    """Parse a decimal number or infinity as a double, allowing surrounding spaces. The result is never NaN."""
    return F.when(text.rlike(rf"\A{NUMBER_PATTERN}\z"), text.try_cast("double"))


def finite_number(text: Column) -> Column:
    """Parse like ``number``, but return null for positive and negative infinity too."""
    # Unlike a condition on the value, nullif parses the text only once.
    return F.nullif(F.nullif(number(text), F.lit(INFINITY)), F.lit(-INFINITY))


def valid_date(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date, allowing surrounding spaces."""
    return F.when(text.rlike(rf"\A{DATE_PATTERN}\z"), text.try_cast("date"))


def is_positive_finite(value: Column) -> Column:
    """Check whether a number is positive and finite, as required of an exchange rate."""
    return (value > 0) & (value < INFINITY)
