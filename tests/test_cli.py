"""Tests for the CLI and settings file parsing."""

from datetime import date
from functools import partial
from uuid import uuid4

import pytest

from assayline.cli import main
from assayline.functions.regimes import Regimes
from assayline.queries import discover_queries
from assayline.settings import PANEL, RUN_TIME, read_settings
from assayline.sources.fetch import fetch_exports
from tests.panels import make_records_df, make_valid_production
from tests.support import assert_matches_spec, assert_rows_equal, parse_utc, make_df

SETTINGS_TOML = """
[series]
covered_since = 2020-01-01

[panel]
anchor = "BRA"
monitored = ["BRA", "COL"]
unit_factors = { TBPD = 1000, M3D = 6.2898 }
regimes = { first = "BEFORE", breaks = { "2020-04" = "AFTER", "2020-01" = "DURING" } }
"""


@pytest.fixture
def schema():
    return f"cli_{uuid4().hex}"


@pytest.fixture
def run(spark, tmp_path, awkward_dir, schema):
    """Return a CLI runner with an isolated warehouse. Values ending in .parquet resolve under ``awkward_dir``."""

    def run_command(*args, **options):
        options |= {"warehouse": tmp_path / "warehouse", "schema": schema}
        resolved_options = {
            name: f"{awkward_dir}/{v}" if str(v).endswith(".parquet") else v
            for name, v in options.items()
        }
        return main(
            [
                *args,
                *[
                    f"--{name.replace('_', '-')}={value}"
                    for name, value in resolved_options.items()
                ],
            ]
        )

    return run_command


def test_settings_override_defaults(tmp_path):
    (tmp_path / "settings.toml").write_text(SETTINGS_TOML)
    series, panel = read_settings(str(tmp_path / "settings.toml"))
    assert series.covered_since == date(2020, 1, 1)
    assert (panel.anchor, panel.monitored, panel.min_rows) == (
        "BRA",
        ("BRA", "COL"),
        PANEL.min_rows,
    )
    assert panel.unit_factors == (("TBPD", 1000), ("M3D", 6.2898))
    assert panel.regimes == Regimes(
        "BEFORE", (("2020-01", "DURING"), ("2020-04", "AFTER"))
    )


@pytest.mark.parametrize("text", ["[panle]\nmin_rows = 1", "[panel]\nmin_row = 1"])
def test_unknown_setting_raises(tmp_path, text):
    (tmp_path / "settings.toml").write_text(text)
    with pytest.raises((TypeError, ValueError), match="panle|min_row"):
        read_settings(str(tmp_path / "settings.toml"))


def test_list_prints_all_queries_with_descriptions(capsys):
    assert main(["list"]) == 0
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == discover_queries().keys() and all(
        descriptions.values()
    )


def test_query_writes_results_to_output_dir(spark, awkward_dir, tmp_path):
    assert (
        main(
            [
                "query",
                "regime_report",
                "--data",
                awkward_dir,
                "--output",
                str(tmp_path / "report"),
            ]
        )
        == 0
    )
    assert_matches_spec(
        spark.read.parquet(str(tmp_path / "report")), "regime_report", awkward_dir
    )


def test_blocked_job_is_reported_with_nonzero_exit_code(
    spark, run, schema, awkward_dir, capsys
):
    inputs = {
        "downloads": "rate_downloads.parquet",
        "catalog": "series_catalog.parquet",
    }
    inputs |= {
        "stored": "bronze_exchange.parquet",
        "production": "bronze_production.parquet",
    }
    assert run("run", run_time=RUN_TIME, silver_table="silver", **inputs) == 1
    assert "silver_production: blocked" in capsys.readouterr().out
    assert_matches_spec(
        spark.table(f"{schema}.exchange_rates"), "bronze_exchange_merge", awkward_dir
    )
    assert_matches_spec(
        spark.table(f"{schema}.silver"), "silver_production_load", awkward_dir
    )


def test_series_commands(spark, run, schema, awkward_dir):
    inputs = {
        "downloads": "rate_downloads.parquet",
        "catalog": "series_catalog.parquet",
    }
    for command in ("series", "backfill"):
        assert run(command, bronze_table=f"by_{command}", **inputs) == 0
        assert_matches_spec(
            spark.table(f"{schema}.by_{command}"), "bronze_exchange_load", awkward_dir
        )
    assert run("repair", stored=f"{schema}.by_series", target="repaired") == 0
    assert_matches_spec(
        spark.table(f"{schema}.repaired"), "bronze_exchange_load", awkward_dir
    )


def test_panel_commands(spark, run, schema, tmp_path, capsys):
    records_df = make_records_df(spark, make_valid_production())
    records_df.union(records_df).createOrReplaceTempView("doubled_records")
    assert run("panel", production="doubled_records") == 1
    assert "POST_HORMUZ" in capsys.readouterr().out
    assert not spark.catalog.tableExists(f"{schema}.production_monthly_approved")
    for command in ("rebuild", "promote"):
        assert run(command, production="doubled_records") == 0
        assert (
            spark.table(f"{schema}.production_monthly_approved").count()
            == records_df.count()
        )

    (tmp_path / "settings.toml").write_text('[panel]\nanchor = "NOWHERE"')
    assert (
        run("panel", production="doubled_records", settings=tmp_path / "settings.toml")
        == 1
    )


def test_revise_upserts_into_raw_panel(spark, run, schema, awkward_dir):
    assert (
        run(
            "revise",
            production="bronze_production.parquet",
            revisions="production_revisions.parquet",
        )
        == 0
    )
    assert_matches_spec(
        spark.table(f"{schema}.production_raw"), "upsert_composite_key", awkward_dir
    )


def test_retry_fetches_only_failed_or_missing_series(spark, tmp_path, monkeypatch):
    # The publisher, its URL and its responses are fake.
    url = "https://rates.example"
    body = "d,v\n2025-01-02,1"
    output_dir = str(tmp_path / "downloads")
    monkeypatch.setattr(
        "assayline.cli.fetch_exports",
        partial(fetch_exports, get=lambda url, timeout: (200, body)),
    )
    successors = {"FINE": None, "DOWN": None, "NEVER": None, "FORMER": "FINE"}
    catalog = [
        (series_id, None, "wire", url, "mercado", "gap", successor)
        for series_id, successor in successors.items()
    ]
    make_df(spark, catalog, "series_catalog").createOrReplaceTempView("four_series")
    previous_downloads = [
        (1, "FINE", url, parse_utc("2020-03-01"), 200, body),
        (2, "DOWN", url, parse_utc("2020-03-01"), 503, None),
    ]
    make_df(spark, previous_downloads, "rate_downloads").write.parquet(output_dir)
    for _ in range(2):
        assert (
            main(
                [
                    "fetch",
                    "--catalog",
                    "four_series",
                    "--output",
                    output_dir,
                    "--retry",
                    output_dir,
                ]
            )
            == 0
        )
        assert_rows_equal(
            spark.read.parquet(output_dir).groupBy("series_id").count(),
            [("FINE", 1), ("DOWN", 2), ("NEVER", 1)],
        )


def test_stream_processes_all_available_input(
    spark, run, schema, awkward_dir, tmp_path
):
    spark.read.parquet(f"{awkward_dir}/rate_feed.parquet").write.parquet(
        str(tmp_path / "inbox")
    )
    options = {"inbox": tmp_path / "inbox", "target": "quotes"}
    with pytest.raises(SystemExit, match="needs --catalog"):
        run("stream", "quotes", **options)
    assert run("stream", "quotes", catalog="series_catalog.parquet", **options) == 0
    assert_matches_spec(
        spark.table(f"{schema}.quotes"), "stream_rate_upsert", awkward_dir
    )
