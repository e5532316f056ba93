"""Tests for column expressions on handwritten inputs. The malformed numbers, dates and CSV text are synthetic."""

import csv
from datetime import date, timedelta
from math import inf

import pytest
from pyspark.sql import functions as F

from assayline.functions import csv_text, periods
from assayline.functions.measures import median_ignore_nulls, percent_change
from assayline.functions.regimes import Regimes
from assayline.functions.text import finite_number, number, valid_date
from tests.support import parse_utc, make_df, session_settings, collect_tuples

NUMBERS = {
    "12": 12,
    " +1.5 ": 1.5,
    "0.": 0,
    ".5": 0.5,
    "-1e3": -1000,
    "INF": inf,
    "-infinity": -inf,
    "1e999": inf,
}
INVALID_NUMBERS = [
    None,
    "",
    ".",
    "--",
    "NaN",
    "1,204.50",
    "12d",
    "1f",
    "0x10",
    "1_000",
    "１２",
    "1e",
    "\t1",
    "1\n",
    "infi",
]
VALID_DATES = {
    "2024-02-29": date(2024, 2, 29),
    " 0001-01-01 ": date(1, 1, 1),
    "9999-12-31": date(9999, 12, 31),
}
INVALID_DATES = [
    None,
    "",
    "2023-02-29",
    "2024-03",
    "2024-3-1",
    "20240301",
    "0000-01-01",
    "2024-03-01T00",
    "+2024-03-01",
]


def apply_to_values(spark, function, values, data_type="string"):
    df = make_df(spark, enumerate(values), f"place int, given {data_type}").select(
        "place", function(F.col("given"))
    )
    return [result for _, result in sorted(collect_tuples(df), key=lambda row: row[0])]


@pytest.mark.parametrize("ansi", [True, False])
def test_parses_only_valid_numbers_and_dates(spark, ansi):
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert apply_to_values(spark, number, [*NUMBERS, *INVALID_NUMBERS]) == [
            *NUMBERS.values(),
            *[None] * len(INVALID_NUMBERS),
        ]
        assert apply_to_values(spark, finite_number, ["2", "inf", "1e999", "NaN"]) == [
            2,
            None,
            None,
            None,
        ]
        assert apply_to_values(spark, valid_date, [*VALID_DATES, *INVALID_DATES]) == [
            *VALID_DATES.values(),
            *[None] * len(INVALID_DATES),
        ]


def test_periods_round_trip_through_month_numbers(spark):
    valid_periods = ["0001-01", "2018-12", "2019-01", "9999-12"]
    assert apply_to_values(spark, periods.month_number, valid_periods) == [
        periods.parse_month_number(period) for period in valid_periods
    ]
    assert (
        apply_to_values(
            spark,
            lambda text: periods.format_period(periods.month_number(text)),
            valid_periods,
        )
        == valid_periods
    )
    assert not any(
        apply_to_values(
            spark,
            periods.is_period,
            ["2019", "2019-13", "2019-00", " 2019-01", "0000-01", None],
        )
    )


def test_utc_period_ignores_session_time_zone(spark):
    timestamps = [
        parse_utc("1969-12-31T23:59:59.5"),
        parse_utc("2026-03-31T23:59:59"),
        parse_utc("2026-04-01T00:00"),
    ]
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Kolkata"}):
        assert apply_to_values(spark, periods.utc_period, timestamps, "timestamp") == [
            "1969-12",
            "2026-03",
            "2026-04",
        ]


def test_weekdays_between_matches_brute_force_count(spark):
    days = [date(1969, 12, 20) + timedelta(offset) for offset in range(22)]
    date_ranges = [(start, end) for start in days for end in days if start <= end]
    df = make_df(spark, date_ranges, "first date, last date")
    for start, end, actual in collect_tuples(
        df.withColumn("found", periods.weekdays_between(df["first"], df["last"]))
    ):
        assert actual == sum(start <= day <= end and day.weekday() < 5 for day in days)


def test_percent_change_requires_positive_base(spark):
    changes = apply_to_values(
        spark,
        lambda base: percent_change(F.lit(3.0), base),
        [2.0, 0.0, -2.0, None],
        "double",
    )
    assert changes == [50, None, None, None]


def test_median_ignores_nulls(spark):
    triples = [
        [3.0, 1.0, 8.0],
        [None, 1.0, 8.0],
        [None, -4.0, None],
        [None, None, None],
    ]
    medians = apply_to_values(
        spark,
        lambda values: median_ignore_nulls(*[values[i] for i in range(3)]),
        triples,
        "array<double>",
    )
    assert medians == [3, 4.5, -4, None]


def test_regime_starts_in_its_break_month(spark):
    regimes = Regimes("A", (("2019-01", "B"), ("2026-01", "C")))
    months = ["2018-12", "2019-01", "2025-12", "2026-01", None]
    assert apply_to_values(spark, regimes.label, months) == ["A", "B", "B", "C", "C"]
    assert apply_to_values(spark, regimes.is_break, months) == [
        False,
        True,
        False,
        True,
        None,
    ]
    with pytest.raises(ValueError, match="rising order"):
        Regimes("A", (("2026-01", "B"), ("2019-01", "C")))


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_column_parsing_matches_csv_module(spark, end):
    lines = [
        "2025-01-02,1.5",
        '"2025-01-03","2"',
        '"Jan 4, 2025",3,x',
        '2025-01-05,"1,5"',
        "2025-01-06",
        ",7",
    ]
    lines += [
        '"a ""b"", c",8',
        " 2025-01-08 , 9 ",
        "2025-01-09,.,10",
        "2025-01-10x,11x",
        "2025-01-11,inf",
    ]
    body = "\ufeff" + end.join(
        [" ", "", "2025-01-01,0", *lines[:3], "  ", *lines[3:], ""]
    )
    fields = [[*row, ""] for row in csv.reader(lines)]
    dates = apply_to_values(spark, lambda text: csv_text.date_column(text, 0), [body])[
        0
    ]
    numbers = apply_to_values(
        spark, lambda text: csv_text.number_column(text, 1), [body]
    )[0]
    assert dates == apply_to_values(spark, valid_date, [row[0] for row in fields])
    assert numbers == apply_to_values(spark, number, [row[1] for row in fields])


def test_parses_header_fields(spark):
    expected_by_body = {
        '\ufeff \r\n"a,b",, c ,"d""e"\r\n1,2': ["a,b", "", " c ", 'd"e'],
        "DAY": ["DAY"],
    }
    expected_by_body |= {" \n\n": None, None: None}
    assert apply_to_values(spark, csv_text.header_fields, expected_by_body) == list(
        expected_by_body.values()
    )
