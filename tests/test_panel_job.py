"""Tests for the panel job: hand-computed transformations, the quality gate, and behavior across runs."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from assayline.operators.quality import GateError, Tally
from assayline.plans.layers import PanelJob, SeriesJob, run_layers
from assayline.plans.silver.gate import PreconditionError, evaluate_panel_gate
from assayline.plans.silver.load import DuplicateKeysError, SilverPanel, run_panel_job
from assayline.plans.silver.panel import get_latest_records
from assayline.plans.silver.promotion import promote_clean_records
from assayline.plans.silver.quarantine import quarantine_records
from assayline.plans.silver.releases import run_releases
from assayline.plans.silver.retraction import (
    FAULTY_LOAD,
    retract_load,
    build_retraction_report,
)
from assayline.plans.silver.revisions import build_change_feed, apply_revisions
from assayline.plans.silver.tables import RAW_PRODUCTION
from assayline.plans.silver.transform import build_silver_rows
from assayline.settings import PANEL, PREVIOUS_RUN_TIME, RUN_TIME
from assayline.sources.inputs import read_input
from assayline.sources.scratch import materialize
from assayline.sources.tables import Table
from tests.panels import make_records_df, make_valid_production
from tests.support import (
    Stopped,
    assert_matches_spec,
    assert_rows_equal,
    parse_utc,
    make_df,
    inject_failure,
)


@pytest.fixture(scope="module")
def sound(spark):
    return materialize(make_records_df(spark, make_valid_production()))


@pytest.fixture(scope="module")
def awkward(spark, awkward_dir):
    return read_input(spark, awkward_dir, "bronze_production"), read_input(
        spark, awkward_dir, "production_revisions"
    )


def test_silver_rows_match_hand_computed_values(spark):
    cases = {
        ("X", "2018-11", "0", "TBPD"): (
            0.0,
            0.0,
            False,
            None,
            None,
            "PRE_SANCTIONS",
            False,
        ),
        ("X", "2018-12", "50", "TBPD"): (
            50e3,
            50e3,
            False,
            50e3,
            None,
            "PRE_SANCTIONS",
            False,
        ),
        ("X", "2019-01", "60", "TBPD"): (
            60e3,
            60e3,
            False,
            10e3,
            20.0,
            "POST_SANCTIONS",
            True,
        ),
        ("X", "2019-02", ".", "TBPD"): (
            None,
            52.5e3,
            True,
            None,
            None,
            "POST_SANCTIONS",
            False,
        ),
        ("X", "2019-04", "45000", "BPD"): (
            45e3,
            45e3,
            False,
            None,
            None,
            "POST_SANCTIONS",
            False,
        ),
        ("X", "2026-01", "90000", None): (
            90e3,
            90e3,
            False,
            45e3,
            100.0,
            "POST_TRANSITION",
            True,
        ),
        ("X", "2026-03", "bad", "BPD"): (
            None,
            None,
            False,
            None,
            None,
            "POST_HORMUZ",
            True,
        ),
        ("Y", None, "5", "tbpd"): (5.0, 5.0, False, None, None, "POST_HORMUZ", None),
    }
    records = [
        (index, period, country, country, value, unit, parse_utc("2026-07-01"), "desk")
        for index, (country, period, value, unit) in enumerate(cases)
    ]
    silver_df = build_silver_rows(
        make_df(spark, records, "bronze_production"), RUN_TIME
    ).select(
        *[
            "country_id",
            "period",
            "production_bpd",
            "production_bpd_filled",
            "is_interpolated",
        ],
        *[
            "mom_change_bpd",
            "mom_change_pct",
            "structural_break_flag",
            "is_structural_break",
        ],
    )
    assert_rows_equal(
        silver_df, [(*inputs[:2], *expected) for inputs, expected in cases.items()]
    )


def override_column(
    column, value, condition="period = '2020-06' AND country_id = 'VEN'"
):
    return lambda df: df.withColumn(
        column, F.when(F.expr(condition), value).otherwise(F.col(column))
    )


FAULT_CASES = {
    "none": (override_column("production_bpd", 20_000_000.0), set()),
    "no recent months": (lambda df: df.filter("period < '2026-01'"), set()),
    "few rows": (lambda df: df.orderBy(F.desc("period")).limit(299), {"volume"}),
    **{
        f"null {name}": (override_column(name, None), {f"nulls_{name}"})
        for name in PANEL.required_columns
    },
    "negative": (override_column("production_bpd", -1.0), {"min_production"}),
    "too large": (override_column("production_bpd", 20_000_001.0), {"max_production"}),
    "skipped regime": (
        lambda df: df.filter("structural_break_flag <> 'POST_TRANSITION'"),
        {"regimes"},
    ),
    "repeated key": (override_column("period", "2020-07"), {"duplicates"}),
    "few monthly changes": (
        override_column("mom_change_pct", None, "month <= 3"),
        {"mom_coverage"},
    ),
    "few yearly changes": (
        override_column("yoy_change_pct", None, "month <= 5"),
        {"yoy_coverage"},
    ),
    "empty": (
        lambda df: df.limit(0),
        {
            "volume",
            "min_production",
            "max_production",
            "regimes",
            "mom_coverage",
            "yoy_coverage",
        },
    ),
}


@pytest.fixture(scope="module")
def sound_silver(sound):
    return materialize(build_silver_rows(sound, RUN_TIME))


@pytest.mark.parametrize("fault", FAULT_CASES)
def test_each_fault_fails_only_expected_checks(sound_silver, fault):
    inject_fault, expected_failures = FAULT_CASES[fault]
    results = evaluate_panel_gate(inject_fault(sound_silver)).collect()
    assert {row.check_name for row in results if not row.passed} == expected_failures
    assert [row.gate_passed for row in results] == [not expected_failures] * 12


def test_blocked_run_is_written_but_not_promoted(spark, warehouse, sound):
    passed_run = run_panel_job(warehouse, sound, PREVIOUS_RUN_TIME)
    passed_run.enforce()
    blocked_run = run_panel_job(
        warehouse, override_column("value", "-1")(sound), RUN_TIME
    )
    with pytest.raises(GateError, match="failed: min_production"):
        blocked_run.enforce()
    assert blocked_run.table.read().filter("production_bpd < 0").count() == 1
    assert_rows_equal(
        spark.table(blocked_run.approved_view),
        build_silver_rows(sound, PREVIOUS_RUN_TIME),
    )


@pytest.mark.parametrize(
    ("kept", "unmet"),
    [
        ("country_id <> 'VEN'", ["source_has_anchor"]),
        ("false", ["source_has_anchor", "source_has_rows"]),
    ],
)
def test_failed_precondition_writes_nothing(spark, warehouse, sound, kept, unmet):
    with pytest.raises(PreconditionError) as exc_info:
        run_panel_job(warehouse, sound.filter(kept), RUN_TIME)
    assert exc_info.value.failed == unmet and not spark.catalog.databaseExists(
        warehouse.schema
    )


def test_merge_is_atomic_idempotent_and_matches_full_build(
    warehouse, awkward, awkward_dir
):
    records, revisions = awkward
    SilverPanel(warehouse).merge_current(records, PREVIOUS_RUN_TIME)
    with inject_failure(Table, "_publish"), pytest.raises(Stopped):
        SilverPanel(warehouse).merge_current(records, RUN_TIME, revisions)
    assert_rows_equal(
        SilverPanel(warehouse).table.read(),
        build_silver_rows(get_latest_records(records), PREVIOUS_RUN_TIME),
    )
    for _ in range(2):
        table = run_panel_job(warehouse, records, RUN_TIME, revisions=revisions).table
        assert_matches_spec(table.read(), "silver_production_merge", awkward_dir)

    full_build = build_silver_rows(apply_revisions(records, revisions), RUN_TIME)
    assert_rows_equal(
        table.read().drop("silver_timestamp"), full_build.drop("silver_timestamp")
    )
    assert_rows_equal(
        run_panel_job(
            warehouse, records, RUN_TIME, "first_load", revisions=revisions
        ).table.read(),
        full_build,
    )


def test_change_feed_ignores_revision_with_unchanged_value(sound):
    assert build_change_feed(sound, sound.filter("period = '2020-06'")).isEmpty()


def test_rebuild_removes_duplicate_keys_only_with_replace(warehouse, sound):
    silver = SilverPanel(warehouse)
    silver.load_all(sound.union(sound), RUN_TIME)
    with pytest.raises(DuplicateKeysError):
        silver.rebuild(sound, RUN_TIME)
    assert silver.has_repeated_keys()
    remaining_df = sound.filter("country_id <> 'BRA'")
    silver.rebuild(remaining_df.union(remaining_df), RUN_TIME, replace=True)
    assert_rows_equal(silver.table.read(), build_silver_rows(remaining_df, RUN_TIME))


def test_gate_error_lists_regimes_and_suggests_fix(warehouse, sound):
    recent_df = sound.filter("period BETWEEN '2019-01' AND '2026-01'")
    with pytest.raises(GateError) as exc_info:
        run_panel_job(warehouse, recent_df.union(recent_df), RUN_TIME).enforce()
    assert exc_info.value.failed == ["duplicates", "regimes"]
    assert str(exc_info.value).split("; ")[1:] == [
        "regimes found: POST_SANCTIONS, POST_TRANSITION",
        "regimes missing: PRE_SANCTIONS",
        "510 rows for 255 keys, a multiple of 2: no merge removes them, so drop and rebuild the table",
    ]


def test_last_release_is_served_while_runs_are_blocked(warehouse, sound):
    sources = [
        override_column("value", "-1")(sound),
        sound,
        override_column("country_id", "SAU", "country_id = 'VEN'")(sound),
    ]
    report = run_releases(
        SilverPanel(warehouse), list(zip(["first", "second", "third"], sources))
    )
    expected = [
        (1, 378, ["min_production"], False, None, None),
        (2, 378, [], True, 2, 378),
        (3, 378, [], False, 2, 378),
    ]
    assert_rows_equal(report.drop("served_total_bpd"), expected)


def test_retraction_restores_and_deletes_rows_idempotently_after_failure(
    spark, warehouse
):
    cases = [
        ("2020-01", "A", "10", "2026-02-01", "desk"),
        ("2020-01", "A", "99", "2026-03-01", "ministry_return"),
        ("2020-02", "A", "99", "2026-03-31T23:59:59", "ministry_return"),
        ("2020-03", "A", "20", "2026-04-01", "ministry_return"),
        ("2019-01", "B", "99", "2026-03-15", "ministry_return"),
        ("2020-01", "C", "7", "2026-03-15", None),
    ]
    rows = [
        (i, period, country, None, value, "BPD", parse_utc(ts), source)
        for i, (period, country, value, ts, source) in enumerate(cases)
    ]
    records = make_df(spark, rows + rows[1:2], "bronze_production")
    bronze = warehouse.table("raw", RAW_PRODUCTION)
    silver = SilverPanel(warehouse)
    bronze.adopt(records)
    silver.merge_current(records, RUN_TIME)
    with inject_failure(Table, "delete"), pytest.raises(Stopped):
        retract_load(bronze, silver, FAULTY_LOAD, RUN_TIME)
    for _ in range(2):
        corrected_df = retract_load(bronze, silver, FAULTY_LOAD, RUN_TIME).table.read()
        assert_rows_equal(bronze.read(), [rows[0], rows[3], rows[5]])
        assert_rows_equal(corrected_df, build_silver_rows(bronze.read(), RUN_TIME))
    assert_rows_equal(
        build_retraction_report(records, corrected_df, FAULTY_LOAD).select(
            "action", "record_id", "mom_change_pct"
        ),
        [
            ("restored", 0, None),
            ("kept", 3, 100.0),
            ("kept", 5, None),
            *[("deleted", None, None)] * 2,
        ],
    )


def test_every_record_is_either_clean_or_quarantined(warehouse, awkward):
    records, _ = awkward
    clean, quarantine = quarantine_records(warehouse, records)
    combined_df = (
        clean.read()
        .select(records.columns)
        .union(quarantine.read().select(records.columns))
    )
    assert_rows_equal(combined_df, records.distinct())


def test_quarantine_unblocks_the_gate(spark, warehouse, sound):
    run = promote_clean_records(
        warehouse, override_column("value", "-1")(sound), RUN_TIME
    )
    assert (
        run.tally == Tally(12, {})
        and spark.table(run.approved_view).count() == sound.count() - 1
    )


def test_custom_settings_apply_to_transform_and_gate(warehouse, sound):
    settings = replace(PANEL, anchor="BRA", unit_factors=(("BPD", 2),), max_bpd=1500)
    run = run_panel_job(
        warehouse, sound.filter("country_id <> 'VEN'"), RUN_TIME, settings=settings
    )
    assert (
        "max_production" in run.tally.failures
        and run.table.read().filter("production_bpd < 2000").isEmpty()
    )


def test_series_and_panel_jobs_are_rerunnable_and_independent(
    spark, warehouse, awkward, awkward_dir
):
    downloads, catalog, existing_df = (
        read_input(spark, awkward_dir, name)
        for name in ("rate_downloads", "series_catalog", "bronze_exchange")
    )
    series_config = SeriesJob(downloads, catalog, existing_df)
    panel_config = PanelJob(awkward[0], RUN_TIME)
    with pytest.raises(Exception, match="no_such_table"):
        run_layers(
            warehouse, replace(series_config, downloads="no_such_table"), panel_config
        )
    assert_matches_spec(
        SilverPanel(warehouse).table.read(), "silver_production_load", awkward_dir
    )

    outcomes = run_layers(warehouse, series_config, panel_config)
    assert [(job.outcome, job.stops_promotion) for job in outcomes] == [
        ("reported", False),
        ("blocked", True),
    ]
    assert run_layers(
        warehouse,
        series_config,
        replace(panel_config, source=awkward[0].limit(0)),
        panel_config,
    ) == [
        outcomes[0],
        ("silver_production", 0, 0, 0, "aborted"),
        outcomes[1],
    ]
