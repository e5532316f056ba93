"""Tests for the ML models: accuracy on held-out rows and absence of data leakage."""

import math
import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from assayline.plans.models.anomalies import rate_anomaly_scores, score_rates
from assayline.plans.models.breaks import break_classifier, score_breaks
from assayline.plans.models.clusters import (
    cluster_profiles,
    seasonal_profile_clusters,
    build_seasonal_profiles,
)
from assayline.plans.models.counterfactual import (
    break_counterfactual,
    estimate_counterfactuals,
    fit_pool_weights,
)
from assayline.plans.models.forecast import forecast_next_month, production_forecast
from assayline.plans.models.gap_fill import (
    fill_with_model,
    learned_gap_fill,
    is_default_holdout_month,
)
from assayline.plans.rates.feed import get_latest_rates
from assayline.sql_specs import load_sql_spec
from tests.panels import (
    make_breaks_df,
    make_edge_case_production,
    make_panel_df,
    period,
    make_seasonal_production,
)
from tests.support import assert_rows_equal, parse_utc, make_df, run_sql, collect_tuples

MONTHS = range(2017 * 12, 2026 * 12)
PANEL_CTE = f"WITH panel AS ({load_sql_spec('panel')})"


def make_synthetic_figures():
    return make_seasonal_production(24, MONTHS) | make_edge_case_production(MONTHS)


def scaled(production, is_affected, factor):
    """Return the production data with positive values in the affected months multiplied by `factor`."""
    return {
        country: history
        | {
            month: v * factor
            for month, v in history.items()
            if is_affected(month) and v and v > 0
        }
        for country, history in production.items()
    }


def median_relative_error(
    pdf: pd.DataFrame, estimate_col: str, actual_col: str
) -> float:
    return ((pdf[estimate_col] - pdf[actual_col]).abs() / pdf[actual_col]).median()


def is_finite_and_non_negative(values: pd.Series) -> bool:
    return bool((np.isfinite(values) & (values >= 0)).all())


def test_forecast_beats_previous_month_baseline(spark, data_dir):
    forecasts_df = production_forecast(spark, data_dir)
    expected_sql = f"""{PANEL_CTE} SELECT country_id, own.period, own.production_bpd, earlier.production_bpd
        FROM panel AS own JOIN panel AS earlier USING (country_id)
        WHERE earlier.month_no = own.month_no - 1 AND own.year >= 2025
            AND own.production_bpd > 0 AND earlier.production_bpd > 0"""
    assert_rows_equal(
        forecasts_df.drop("forecast_bpd"),
        collect_tuples(run_sql(data_dir, expected_sql)),
    )
    pdf = forecasts_df.toPandas()
    assert len(pdf) >= 500 and is_finite_and_non_negative(pdf.forecast_bpd)
    errors = {
        name: median_relative_error(pdf, name, "production_bpd")
        for name in ("forecast_bpd", "previous_bpd")
    }
    assert errors["forecast_bpd"] <= 0.8 * errors["previous_bpd"]


def test_forecast_has_no_lookahead_leakage(spark):
    production = make_synthetic_figures()
    cutoff_month = 2025 * 12 + 3
    cutoff_filter = f"period <= '{period(cutoff_month)}'"
    results = [
        forecast_next_month(make_panel_df(spark, variant))
        .where(cutoff_filter)
        .drop("production_bpd")
        for variant in (
            production,
            scaled(production, lambda month: month >= cutoff_month, 1.1),
        )
    ]
    assert is_finite_and_non_negative(results[0].toPandas().forecast_bpd)
    assert_rows_equal(*results)


def test_learned_gap_fill_beats_midpoint_baseline(spark, data_dir):
    imputed_df = learned_gap_fill(spark, data_dir)
    expected_sql = f"""{PANEL_CTE}, marked AS (
            SELECT *, coalesce(production_bpd > 0 AND year % 3 = 0 AND month BETWEEN 4 AND 9, false) AS is_hidden,
                if(is_hidden, NULL, production_bpd) AS visible
            FROM panel)
        SELECT country_id, period, is_hidden, production_bpd,
            (lag(visible IGNORE NULLS) OVER history + lead(visible IGNORE NULLS) OVER history) / 2 AS midpoint
        FROM marked WINDOW history AS (PARTITION BY country_id ORDER BY period)
        QUALIFY visible IS NULL AND midpoint IS NOT NULL"""
    assert_rows_equal(
        imputed_df.drop("estimate_bpd"), collect_tuples(run_sql(data_dir, expected_sql))
    )
    pdf = imputed_df.toPandas()
    holdout_pdf = pdf[pdf.is_hidden]
    assert len(holdout_pdf) >= 500 and is_finite_and_non_negative(pdf.estimate_bpd)
    errors = {
        name: median_relative_error(holdout_pdf, name, "actual_bpd")
        for name in ("estimate_bpd", "midpoint_bpd")
    }
    assert errors["estimate_bpd"] <= 0.7 * errors["midpoint_bpd"]


def test_learned_gap_fill_has_no_holdout_leakage(spark):
    production = make_synthetic_figures()
    results = [
        fill_with_model(make_panel_df(spark, variant), is_default_holdout_month()).drop(
            "actual_bpd"
        )
        for variant in (
            production,
            scaled(
                production,
                lambda month: month // 12 % 3 == 0 and 3 <= month % 12 <= 8,
                1.1,
            ),
        )
    ]
    assert is_finite_and_non_negative(results[0].toPandas().estimate_bpd)
    assert_rows_equal(*results)


def test_classifier_has_high_auc_on_holdout_breaks(spark, data_dir):
    scores_df = break_classifier(spark, data_dir)
    expected_sql = f"""{PANEL_CTE} SELECT country_id, period, EXISTS (
            FROM structural_breaks AS note WHERE note.country_id = panel.country_id AND note.period = panel.period)
        FROM panel WHERE production_bpd > 0 AND year >= 2022"""
    assert_rows_equal(
        scores_df.drop("score"), collect_tuples(run_sql(data_dir, expected_sql))
    )
    pdf = scores_df.toPandas()
    positives = pdf.is_noted.sum()
    negatives = (~pdf.is_noted).sum()
    roc_auc = (
        pdf.score.rank()[pdf.is_noted].sum() - positives * (positives + 1) / 2
    ) / (positives * negatives)
    assert positives >= 20 and pdf.score.between(0, 1).all()
    assert roc_auc >= 0.9


def test_classifier_has_no_holdout_label_leakage(spark):
    production = make_synthetic_figures()
    production |= scaled(
        {name: production[name] for name in ("C1", "C2")},
        lambda month: month >= 2019 * 12,
        0.5,
    )
    production |= scaled({"C3": production["C3"]}, lambda month: month >= 2023 * 12, 2)
    training_breaks = [
        ("C1", "2019-01"),
        ("C1", "2019-01"),
        ("C2", "2019-01"),
        (None, "2019-01"),
        ("C4", None),
        ("C4", "2019"),
    ]
    results = [
        score_breaks(
            make_panel_df(spark, production), make_breaks_df(spark, breaks)
        ).drop("is_noted")
        for breaks in (
            training_breaks,
            [*training_breaks, ("C5", "2022-01"), ("C6", "2024-07")],
        )
    ]
    assert max(collect_tuples(results[0]), key=lambda row: row[2])[:2] in {
        ("C3", "2023-01"),
        ("SPLIT", "2025-12"),
    }
    assert_rows_equal(*results)


def test_clusters_are_compact_and_profiles_match_reference_sql(spark, data_dir):
    clusters_df = seasonal_profile_clusters(spark, data_dir)
    expected_sql = f"""{PANEL_CTE}, ratios AS (
            SELECT country_id, month, production_bpd / median(production_bpd) OVER one_year AS ratio
            FROM panel WHERE production_bpd > 0
            WINDOW one_year AS (PARTITION BY country_id, year) QUALIFY count(*) OVER one_year = 12)
        SELECT country_id, count(*), month - 1, median(ratio) FROM ratios GROUP BY ALL HAVING count(*) >= 3"""
    assert_rows_equal(
        clusters_df.selectExpr("country_id", "years", "posexplode(profile)"),
        collect_tuples(run_sql(data_dir, expected_sql)),
    )
    pdf = clusters_df.toPandas()
    points = np.stack(pdf.profile)
    labels = pdf.cluster_id.to_numpy()
    distances = np.stack(
        [
            ((points - points[labels == label].mean(0)) ** 2).sum(1)
            for label in range(4)
        ],
        axis=1,
    )
    assert (distances.argmin(1) == labels).mean() >= 0.95
    assert (
        distances[np.arange(len(pdf)), labels].sum()
        <= 0.5 * ((points - points.mean(0)) ** 2).sum()
    )


def test_clusters_recover_seasonal_patterns_regardless_of_scale(spark):
    production = make_seasonal_production(24, MONTHS) | {
        name: make_edge_case_production(MONTHS)[name]
        for name in ("SINGLE", "DRY", "SPARSE")
    }
    rows = cluster_profiles(
        build_seasonal_profiles(make_panel_df(spark, production))
    ).collect()
    pattern_cluster_pairs = {
        (int(row.country_id[1:]) % 4, row.cluster_id) for row in rows
    }
    assert (
        len(rows) == 24
        and len(pattern_cluster_pairs) == 4
        and {cluster for _, cluster in pattern_cluster_pairs} == {0, 1, 2, 3}
    )


def test_fewer_countries_than_clusters(spark):
    clusters_df = cluster_profiles(
        build_seasonal_profiles(
            make_panel_df(spark, {"FLAT": dict.fromkeys(MONTHS, 2.0)})
        )
    )
    assert collect_tuples(clusters_df) == [("FLAT", 9, [1.0] * 12, 0)]


def test_anomaly_scores_are_relative_to_series_volatility(spark):
    rng = random.Random(5)
    feed_rows = [
        (None, "2025-01-01", "1"),
        ("NEW", "2025-01-01", "3"),
        ("CALM", "soon", "1"),
    ]
    days = [date(2025, 1, 1) + timedelta(offset) for offset in range(300)]
    for series, volatility in [("CALM", 0.002), ("WILD", 0.05), ("PEG", 0.0)]:
        rate = 100.0
        for offset, day in enumerate(days):
            rate *= math.exp(rng.gauss(0, volatility)) * (0.001 if offset == 280 else 1)
            feed_rows.append(
                (series, str(day), repr(rate * (1.08 if offset == 250 else 1)))
            )
    feed_df = make_df(
        spark,
        [(index, *row, parse_utc("2026-01-01")) for index, row in enumerate(feed_rows)],
        "rate_feed",
    )
    tiers = [("CALM", "official"), ("PEG", "official"), ("WILD", "market")]
    catalog_df = make_df(spark, tiers, "series_id string, trust_tier string")
    rows = score_rates(
        get_latest_rates(feed_df), catalog_df, parse_utc("2026-02-01")
    ).collect()

    spikes = {("CALM", days[250]), ("PEG", days[250])}
    redenominations = {(series, days[280]) for series, _ in tiers}
    assert {
        (row.series_id, row.data_referencia) for row in rows if row.is_anomaly
    } == spikes | redenominations
    assert len(rows) == 3 * len(days) + 1 and all(
        math.isfinite(row.score) for row in rows
    )


def test_mistyped_date_does_not_affect_other_scores_and_late_revision_is_scored(spark):
    days = [str(date(2025, 1, 1) + timedelta(offset)) for offset in range(200)]
    feed_rows = [
        (index, "A", day, str(100 + index % 3), parse_utc("2026-01-01"))
        for index, day in enumerate(days)
    ]
    feed_rows.append((200, "A", days[20], "1000", parse_utc("2026-03-01")))

    def score_feed(*extra_rows):
        rates_df = get_latest_rates(
            make_df(spark, [*feed_rows, *extra_rows], "rate_feed")
        )
        return score_rates(
            rates_df, make_df(spark, [], "series_catalog"), parse_utc("2026-02-01")
        )

    baseline_df = score_feed()
    assert_rows_equal(
        baseline_df.where("is_new OR is_anomaly").select(
            "valor_cambio", "is_new", "is_anomaly"
        ),
        [(1e3, True, True)],
    )
    assert_rows_equal(
        score_feed((201, "A", "2052-01-01", "101", parse_utc("2026-03-02"))).where(
            "year(data_referencia) < 2052"
        ),
        baseline_df,
    )


def test_anomalies_are_rare_and_include_every_large_jump(spark, data_dir):
    scores_pdf = rate_anomaly_scores(spark, data_dir).toPandas()
    jumps_pdf = run_sql(
        data_dir, f"FROM ({load_sql_spec('rate_jump_alerts')}) WHERE kind <> 'recovery'"
    ).to_pandas()
    scored_jumps_pdf = scores_pdf.merge(jumps_pdf, on=["series_id", "data_referencia"])
    assert len(scored_jumps_pdf) > 0 and scored_jumps_pdf.is_anomaly.all()
    assert scores_pdf.is_anomaly.mean() < 0.01


def test_fit_pool_weights_recovers_known_weights():
    pools = np.random.default_rng(0).normal(size=(24, 5))
    weights = fit_pool_weights(7 + pools @ [0.7, 0, 0.3, 0, 0], pools)
    assert (
        weights == pytest.approx([0.7, 0, 0.3, 0, 0], abs=0.01) and weights.min() >= 0
    )


def test_counterfactual_recovers_untreated_series(spark):
    production = make_synthetic_figures()
    break_month = 2022 * 12
    treated_production = production | scaled(
        {name: production[name] for name in ("C0", "C1")},
        lambda month: month >= break_month,
        0.9,
    )
    breaks = [
        ("C0", "2022-01"),
        ("C0", "2022-01"),
        ("C1", "2022-01"),
        ("C1", "2022-05"),
        (None, "2022-01"),
        ("C2", "x"),
    ]
    breaks += [
        (country, "2022-01")
        for country in [*make_edge_case_production(MONTHS), "NOWHERE"]
    ]
    pdf = estimate_counterfactuals(
        make_panel_df(spark, treated_production), make_breaks_df(spark, breaks)
    ).toPandas()
    estimates_by_break = {
        key: group.sort_values("period")
        for key, group in pdf.groupby(["country_id", "break_period"])
    }

    for country, month_count in [("C0", 12), ("C1", 4)]:
        estimates_pdf = estimates_by_break[country, "2022-01"]
        expected = [
            production[country][break_month + offset] for offset in range(month_count)
        ]
        assert estimates_pdf.counterfactual_bpd.tolist() == pytest.approx(
            expected, rel=0.035
        )
        assert estimates_pdf.effect_pct.mean() == pytest.approx(-10, abs=1.5)
    for key in [("C1", "2022-05"), ("NOWHERE", "2022-01"), ("DRY", "2022-01")]:
        assert estimates_by_break[key].counterfactual_bpd.isna().all()


def test_counterfactual_beats_carry_forward_baseline(spark):
    production = make_synthetic_figures()
    break_month = 2022 * 12
    rows = (
        estimate_counterfactuals(
            make_panel_df(spark, production), make_breaks_df(spark, [("C0", "2022-01")])
        )
        .orderBy("period")
        .collect()
    )
    actuals = np.array([production["C0"][break_month + offset] for offset in range(12)])
    mean_abs_error = np.abs([row.counterfactual_bpd for row in rows] - actuals).mean()
    assert (
        mean_abs_error
        < 0.5 * np.abs(production["C0"][break_month - 1] - actuals).mean()
    )


def test_known_break_effects_far_exceed_fit_error(spark, data_dir):
    pdf = break_counterfactual(spark, data_dir).toPandas()
    assert pdf.counterfactual_bpd.notna().mean() > 0.8
    assert pdf.effect_pct.abs().median() > 5 * pdf.fit_error_pct.median()
