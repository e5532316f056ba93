"""Date arithmetic that is independent of the session time zone.

A *period* is a month formatted as ``yyyy-MM``. Its *month number* is the number of months since year 0, so the
distance between two months can be computed by subtraction.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

_PERIOD = r"\A(?!0000)[0-9]{4}-(?:0[1-9]|1[0-2])\z"
_SECONDS_PER_DAY = 86_400
# Spark counts days from 1970-01-01, which was a Thursday (Monday = 0).
_EPOCH_WEEKDAY = 3


def is_period(text: Column) -> Column:
    """Check whether a string is a valid month in exactly the ``yyyy-MM`` format."""
    return text.rlike(_PERIOD)


def period_year(text: Column) -> Column:
    """Extract the year (characters 1 to 4) as an integer, even from a malformed period."""
    return text.substr(1, 4).try_cast("int")


def period_month(text: Column) -> Column:
    """Extract the month (characters 6 and 7) as an integer, even from a malformed period."""
    return text.substr(6, 2).try_cast("int")


def period_start(text: Column) -> Column:
    """Return the first day of a period, or null if the period is malformed."""
    return F.when(is_period(text), text.try_cast("date"))


def month_number(period: Column) -> Column:
    """Convert a well-formed period to its month number."""
    return period_year(period) * 12 + period_month(period) - 1


def parse_month_number(period: str) -> int:
    """Convert a period given as a Python string to its month number."""
    first_day = date.fromisoformat(f"{period}-01")
    return first_day.year * 12 + first_day.month - 1


def date_to_month_number(date_col: Column) -> Column:
    """Convert a date to its month number."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def format_period(month_no: Column) -> Column:
    """Format a month number as a ``yyyy-MM`` period."""
    year = F.floor(month_no / 12)
    month = month_no % 12 + 1
    return F.concat(
        F.lpad(year.cast("string"), 4, "0"),
        F.lit("-"),
        F.lpad(month.cast("string"), 2, "0"),
    )


def to_utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )


def utc_period(instant: Column) -> Column:
    """Return the UTC month of a timestamp as a period."""
    return format_period(date_to_month_number(to_utc_date(instant)))


def is_weekday(date_col: Column) -> Column:
    """Check whether a date falls on Monday to Friday."""
    return F.weekday(date_col) < 5


def weekdays_between(start_date: Column, end_date: Column) -> Column:
    """Count the weekdays (Monday to Friday) between two dates, inclusive."""

    def count_weekdays_before(epoch_day: Column) -> Column:
        days_since_monday = epoch_day + _EPOCH_WEEKDAY
        return F.floor(days_since_monday / 7) * 5 + F.least(
            F.pmod(days_since_monday, F.lit(7)), F.lit(5)
        )

    return count_weekdays_before(F.unix_date(end_date) + 1) - count_weekdays_before(
        F.unix_date(start_date)
    )
