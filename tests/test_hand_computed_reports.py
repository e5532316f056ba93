"""Tests for reports on small inputs with hand-computed expected results."""

from datetime import date, timedelta

import pytest

from assayline.plans.production.identities import find_id_variants
from assayline.plans.production.totals import compute_market_shares
from assayline.plans.production.vintages import summarise_revisions
from assayline.plans.rates.feed import get_latest_rates
from assayline.plans.rates.redenominations import restate_rates
from assayline.plans.silver.load import build_anchor_report
from assayline.plans.silver.panel import build_panel, fill_gaps
from assayline.plans.silver.transform import build_silver_rows
from assayline.settings import RUN_TIME
from tests.support import assert_rows_equal, parse_utc, make_df


def records(spark, *rows):
    """Build a bronze production DataFrame from (country, period, value, ingestion day in July 2026) tuples."""
    bronze_rows = [
        (
            record_id,
            period,
            country,
            country,
            value,
            "BPD",
            parse_utc(f"2026-07-{day:02}"),
            "desk",
        )
        for record_id, (country, period, value, day) in enumerate(rows)
    ]
    return make_df(spark, bronze_rows, "bronze_production")


@pytest.mark.parametrize(
    ("rates", "struck", "restated"),
    [
        ([5000, 5100, 5200, 5.3, 5.4, 5.5], {3: 3}, [5, 5.1, 5.2, 5.3, 5.4, 5.5]),
        (
            [5000, 5000, 5000, 5, 5000, 5, 5, 5, 5],
            {5: 3},
            [5, 5, 5, 0.005, 5, 5, 5, 5, 5],
        ),
        ([2, 2, 2, 200, 200, 200, 20, 20, 20], {3: -2, 6: 1}, [20] * 9),
        ([5, 5, 5, 0.5, 50, 5, 5, 5], {}, None),
        ([5000, 5, 5, 5, 5, 0.005, 0.005], {}, None),
        ([35, 35, 35, 5, 5, 5], {}, None),
    ],
    ids=[
        "plain",
        "beside a slip",
        "added and struck",
        "two slips",
        "slips at the ends",
        "a devaluation",
    ],
)
def test_redenominations(spark, rates, struck, restated):
    days = [str(date(2025, 1, 1) + timedelta(offset)) for offset in range(len(rates))]
    feed_rows = [
        (index, "A", days[index], str(rate), parse_utc("2026-01-01"))
        for index, rate in enumerate(rates)
    ]
    rows = (
        restate_rates(get_latest_rates(make_df(spark, feed_rows, "rate_feed")))
        .orderBy("data_referencia")
        .collect()
    )
    assert {
        index: row.zeros_struck for index, row in enumerate(rows) if row.zeros_struck
    } == struck
    assert [row.restated_rate for row in rows] == pytest.approx(restated or rates)


def test_id_variants(spark):
    countries = [
        ("VEN", "Venezuela"),
        ("VEN", None),
        ("ven", "VZLA"),
        (" VEN", "VZLA"),
        ("b", None),
        ("B", None),
    ]
    variants_df = find_id_variants(
        make_df(
            spark,
            [*countries, (None, "Nowhere")],
            "country_id string, country_name string",
        )
    )
    expected = [
        ("VEN", 2, "VEN", "VZLA", False),
        ("ven", 1, "VEN", "VZLA", True),
        (" VEN", 1, "VEN", "VZLA", True),
    ]
    assert_rows_equal(
        variants_df, [*expected, ("B", 1, "B", None, False), ("b", 1, "B", None, True)]
    )


def test_market_shares(spark):
    rows = [
        ("A", "2018-11", "30", 1),
        ("B", "2018-11", "10", 1),
        ("A", "2019-02", "10", 1),
        ("B", "2019-02", "30", 1),
    ]
    rows += [("C", "2019-02", "10", 1), ("D", "2019-02", "-5", 1)]
    assert_rows_equal(
        compute_market_shares(fill_gaps(build_panel(records(spark, *rows)))),
        [
            ("A", "PRE_SANCTIONS", 1, 900.0, 75.0, None),
            ("B", "PRE_SANCTIONS", 1, 300.0, 25.0, None),
            ("A", "POST_SANCTIONS", 1, 280.0, 20.0, -55.0),
            ("B", "POST_SANCTIONS", 1, 840.0, 60.0, 35.0),
            ("C", "POST_SANCTIONS", 1, 280.0, 20.0, None),
        ],
    )


def test_revision_sizes(spark):
    values_by_month = {
        "01": ["100", "999", "110"],
        "02": ["100", "130"],
        "03": ["5", "."],
        "04": [".", "5"],
        "05": ["7"] * 9,
    }
    rows = [
        ("A", f"2020-{month}", value, day)
        for month in values_by_month
        for day, value in enumerate(values_by_month[month], 1)
    ]
    assert_rows_equal(
        summarise_revisions(records(spark, *rows)), [("A", 5, 2, 1, 1, 20.0, 2.0)]
    )


def test_anchor_report(spark):
    values_by_period = {
        "2018-11": "10",
        "2018-12": ".",
        "2019-01": "30",
        "2019-02": ".",
    }
    records_df = records(
        spark,
        *[("VEN", period, value, 1) for period, value in values_by_period.items()],
        ("BRA", "2019-01", "9", 1),
    )
    expected = [
        ("PRE_SANCTIONS", 15.0, 2, 1, 50.0),
        ("POST_SANCTIONS", 30.0, 2, 0, 0.0),
        ("all", 20.0, 4, 1, 25.0),
    ]
    assert_rows_equal(
        build_anchor_report(build_silver_rows(records_df, RUN_TIME)), expected
    )
