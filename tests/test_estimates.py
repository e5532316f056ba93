"""Tests for sketch accuracy against exact results and for stratified audit sampling."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from assayline.plans.audits.sketches import (
    approx_active_series,
    approx_duplicate_ratio,
    approx_heavy_series,
)
from assayline.plans.production.sampling import (
    QUANTILES,
    approx_change_quantiles,
    audit_sample,
    stratified_sample,
)
from assayline.plans.silver.panel import build_panel
from assayline.sql_specs import load_sql_spec
from tests.panels import make_records_df
from tests.support import assert_rows_equal, run_sql, collect_tuples

MONTH_EXPR = "strftime(received_at, '%Y-%m')"


@pytest.fixture(params=["large", "awkward"])
def folder(request, data_root, awkward_dir):
    return str(data_root / "sf0.1") if request.param == "large" else awkward_dir


def is_close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_approx_duplicate_ratio_is_within_tolerance(spark, folder):
    query = f"""SELECT coalesce(month, 'all'), count(*), count(DISTINCT (series_id, date_text))
        FROM (SELECT *, {MONTH_EXPR} AS month FROM rate_feed) GROUP BY ROLLUP (month)"""
    exact = {month: counts for month, *counts in collect_tuples(run_sql(folder, query))}
    rows = collect_tuples(approx_duplicate_ratio(spark, folder))
    assert sorted(row[0] for row in rows) == sorted(exact)
    for month, total, n_keys, ratio in rows:
        assert (
            total == exact[month][0]
            and is_close(n_keys, exact[month][1])
            and ratio == total / n_keys
        )


def test_approx_heavy_series_finds_heavy_hitters(spark, folder):
    query = f"""SELECT {MONTH_EXPR} AS month, series_id, count(*), (sum(count(*)) OVER (PARTITION BY month))::BIGINT
        FROM rate_feed WHERE series_id IS NOT NULL GROUP BY month, series_id"""
    exact = {
        (month, series): counts
        for month, series, *counts in collect_tuples(run_sql(folder, query))
    }
    estimates = {
        (month, series): counts
        for month, series, *counts in collect_tuples(approx_heavy_series(spark, folder))
    }
    assert {
        key for key, (n_rows, total) in exact.items() if n_rows >= 0.01 * total
    } <= estimates.keys()
    for key, (month_rows, estimate) in estimates.items():
        n_rows, total = exact[key]
        assert (
            month_rows == total
            and n_rows >= 0.005 * total
            and abs(estimate - n_rows) <= 0.005 * total
        )


def test_approx_active_series_is_within_tolerance(spark, folder):
    query = f"""WITH days AS (
            SELECT data_referencia, series_id, count(*) AS lines FROM ({load_sql_spec("rate_lines")}) GROUP BY ALL)
        SELECT DISTINCT data_referencia, (sum(lines) OVER one_day)::BIGINT, count(*) OVER one_day,
            count(DISTINCT series_id) OVER (ORDER BY data_referencia RANGE INTERVAL 29 DAYS PRECEDING)
        FROM days WINDOW one_day AS (PARTITION BY data_referencia)"""
    estimates = sorted(collect_tuples(approx_active_series(spark, folder)))
    exact_rows = sorted(collect_tuples(run_sql(folder, query)))
    for estimate, exact in zip(estimates, exact_rows, strict=True):
        assert (
            estimate[:2] == exact[:2]
            and is_close(estimate[2], exact[2])
            and is_close(estimate[3], exact[3])
        )


def test_approx_change_quantiles_are_within_rank_tolerance(spark, folder):
    query = f"""SELECT structural_break_flag, list(mom_change_pct ORDER BY mom_change_pct)
        FROM ({load_sql_spec("panel")}) WHERE mom_change_pct IS NOT NULL GROUP BY 1"""
    changes_by_regime = dict(collect_tuples(run_sql(folder, query)))
    rows = sorted(collect_tuples(approx_change_quantiles(spark, folder)))
    assert [row[:2] for row in rows] == [
        (regime, quantile)
        for regime in sorted(changes_by_regime)
        for quantile in QUANTILES
    ]
    assert rows == sorted(rows, key=lambda row: (row[0], row[3]))
    for regime, quantile, count, estimate in rows:
        assert count == len(changes_by_regime[regime])
        assert (
            bisect_left(changes_by_regime[regime], estimate)
            <= (quantile + 0.002) * count + 1
        )
        assert (
            bisect_right(changes_by_regime[regime], estimate)
            >= (quantile - 0.002) * count - 1
        )


def test_sample_fills_every_stratum_with_panel_rows(spark, folder):
    query = f"""SELECT country_id, period, production_bpd, structural_break_flag,
        production_bpd IS NULL AS is_blank, count(*) OVER (PARTITION BY structural_break_flag, is_blank)
        FROM ({load_sql_spec("panel")})"""
    panel = set(collect_tuples(run_sql(folder, query)))
    sample = collect_tuples(audit_sample(spark, folder).drop("record_id"))
    assert len(set(sample)) == len(sample) and set(sample) <= panel
    assert Counter(row[3:] for row in sample) == {
        row[3:]: min(50, row[5]) for row in panel
    }


def test_sample_is_uniform_and_deterministic_per_seed(spark):
    months = range(2009 * 12, 2019 * 12)
    records_df = make_records_df(
        spark, {country: dict.fromkeys(months, 1.0) for country in "ABCDEFGHIJ"}
    )
    sample = collect_tuples(stratified_sample(build_panel(records_df), size=600))
    assert_rows_equal(
        stratified_sample(
            build_panel(records_df.union(records_df).repartition(7)), size=600
        ),
        sample,
    )
    assert (
        240
        < len(
            set(sample)
            & set(
                collect_tuples(
                    stratified_sample(build_panel(records_df), size=600, seed=43)
                )
            )
        )
        < 360
    )
    for counts in (
        Counter(row[0] for row in sample),
        Counter(row[1][:4] for row in sample),
    ):
        assert len(counts) == 10 and all(40 < count < 80 for count in counts.values())
