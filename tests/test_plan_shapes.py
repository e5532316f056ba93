"""Tests for the physical plan properties that determine how the jobs scale."""

import re

import pytest

from assayline.operators.skew import HOT_GROUP_ROWS
from assayline.operators.upsert import upsert, upsert_small_source
from assayline.plans.bronze.downloads import validate_downloads
from assayline.plans.silver.gate import evaluate_panel_gate
from assayline.plans.silver.load import SilverPanel
from assayline.plans.silver.panel import PANEL_KEY, get_latest_records
from assayline.plans.silver.transform import build_silver_rows
from assayline.queries import discover_queries
from assayline.settings import RUN_TIME
from assayline.sources.inputs import read_input
from tests.support import session_settings

QUERIES = discover_queries()

# Reports that need only one shuffle to select the latest row per key and compute all windows and aggregations.
SINGLE_SHUFFLE_QUERIES = [
    "break_segmentation",
    "calendar_changes",
    "daily_rate_calendar",
    "gap_fill_backtest",
    "gap_fill_linear",
    "interpolation_report",
    "monthly_date_spine",
    "panel_as_of",
    "production_decline_from_peak",
    "production_gap_runs",
    "rate_jump_alerts",
    "redenominated_rates",
    "regime_report",
    "smoothed_production_level",
    "unit_slip_detection",
]


@pytest.fixture
def plan_of(spark, capsys):
    def capture_plan(df):
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": 10_000}):
            df.explain()
        return capsys.readouterr().out

    return capture_plan


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


@pytest.mark.parametrize("name", SINGLE_SHUFFLE_QUERIES)
def test_report_uses_one_scan_and_one_shuffle(spark, data_dir, plan_of, name):
    plan = plan_of(QUERIES[name](spark, data_dir))
    assert count_shuffles(plan) == 1 and plan.count("FileScan") == 1
    assert not re.search(
        "SinglePartition|Python|Cartesian|NestedLoop|country_name", plan
    )


@pytest.mark.parametrize("name", SINGLE_SHUFFLE_QUERIES)
def test_skewed_groups_are_deduplicated_before_shuffle(
    spark, awkward_dir, plan_of, name
):
    with session_settings(spark, {HOT_GROUP_ROWS: 20}):
        plan = plan_of(QUERIES[name](spark, awkward_dir))
    assert count_shuffles(plan) == 2 and re.search(r"WindowGroupLimit .* Partial", plan)


def test_all_silver_windows_share_one_shuffle_and_sort(spark, data_dir, plan_of):
    records = read_input(spark, data_dir, "bronze_production")
    for df in (
        build_silver_rows(records, RUN_TIME),
        build_silver_rows(get_latest_records(records), RUN_TIME, one_per_key=True),
    ):
        plan = plan_of(df)
        assert count_shuffles(plan) == 1 and plan.count("Sort [") == 1


def test_upsert_shuffles_each_side_once_and_small_source_avoids_sort_merge_join(
    spark, data_dir, plan_of
):
    target_df, source_df = (
        read_input(spark, data_dir, name)
        for name in ("bronze_production", "production_revisions")
    )
    assert count_shuffles(plan_of(upsert(target_df, source_df, PANEL_KEY))) == 2
    assert "SortMergeJoin" not in plan_of(
        upsert_small_source(target_df, source_df, PANEL_KEY)
    )


def test_monitored_countries_filter_is_pushed_down(spark, data_dir, plan_of):
    assert re.search(
        r"PushedFilters: .*In\(country_id",
        plan_of(QUERIES["monitored_countries_panel"](spark, data_dir)),
    )


def test_hot_key_filters_are_pushed_down(spark, awkward_dir, plan_of):
    with session_settings(spark, {HOT_GROUP_ROWS: 20}):
        plan = plan_of(QUERIES["carry_forward_flag"](spark, awkward_dir))
    assert (
        len(re.findall(r"PushedFilters: .*(?:EqualTo|In)\(series_id", plan))
        == plan.count("FileScan")
        > 1
    )


def test_download_validation_does_not_explode_or_shuffle_lines(
    spark, data_dir, plan_of
):
    downloads, catalog = (
        read_input(spark, data_dir, name)
        for name in ("rate_downloads", "series_catalog")
    )
    plan = plan_of(validate_downloads(downloads, catalog))
    assert (
        count_shuffles(plan) == 0
        and "Generate" not in plan
        and plan.count("regexp_extract_all") == 2
    )


def test_silver_table_supports_single_scan_gate_partition_pruning_and_pushdown(
    spark, warehouse, awkward_dir, plan_of
):
    silver = SilverPanel(warehouse)
    silver.load_all(read_input(spark, awkward_dir, "bronze_production"), RUN_TIME)
    assert plan_of(evaluate_panel_gate(silver.table.read())).count("FileScan") == 1
    plan = plan_of(silver.table.read().filter("year = 2020 AND country_id = 'BRA'"))
    assert re.search(
        r"PartitionFilters: .*year#\d+ = 2020.*PushedFilters: .*EqualTo\(country_id,BRA\)",
        plan,
    )
