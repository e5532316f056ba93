"""Tests for the series job, from fetch to quality gate. All exports, publishers and URLs are synthetic."""

import io
from datetime import date
from math import nan
from urllib.error import HTTPError

import pytest

from assayline.operators.quality import Tally
from assayline.plans.bronze.backfill import Backfill
from assayline.plans.bronze.downloads import (
    validate_downloads,
    read_validated_downloads,
)
from assayline.plans.bronze.gate import audit_series, evaluate_series_gate
from assayline.plans.bronze.load import run_series_job
from assayline.plans.bronze.repair import repair_duplicates
from assayline.settings import SeriesSettings
from assayline.sources import fetch
from assayline.sources.inputs import read_input
from assayline.sources.landing import land_exports, read_exports
from assayline.sources.scratch import materialize
from tests.support import (
    assert_matches_spec,
    assert_rows_equal,
    parse_utc,
    make_df,
    collect_tuples,
)

URL = "https://rates.example/export"
MARCH = parse_utc("2026-03-01")
APRIL = parse_utc("2026-04-01")


def make_catalog_df(spark, *series_ids):
    rows = [
        (series_id, None, "wire", f"{URL}/{series_id}", "mercado", "gap", None)
        for series_id in series_ids
    ]
    return make_df(spark, rows, "series_catalog")


def make_downloads_df(spark, *downloads):
    return make_df(
        spark,
        [(download_id, "A", URL, ts, 200, body) for download_id, ts, body in downloads],
        "rate_downloads",
    )


def test_later_runs_upsert_without_deleting_rows(spark, warehouse):
    catalog = make_catalog_df(spark, "A")
    initial_downloads = make_downloads_df(
        spark, (1, MARCH, "DAY,A\n2024-12-30,1\n2024-12-31,2\n2025-01-01,.")
    )
    revised_body = "d,v\n2024-12-30,.\n2024-12-31,2.5\n2025-01-02,3"
    later_downloads = make_downloads_df(
        spark, (2, APRIL, revised_body), (3, APRIL, "d,v\nsoon,9")
    )
    run_series_job(warehouse, initial_downloads, catalog)
    for _ in range(2):
        run = run_series_job(warehouse, later_downloads, catalog)
        assert_rows_equal(
            run.table.read().select(
                "data_referencia", "valor_cambio", "ingestion_timestamp"
            ),
            [
                (date(2024, 12, 30), 1.0, MARCH),
                (date(2024, 12, 31), 2.5, APRIL),
                (date(2025, 1, 2), 3.0, APRIL),
            ],
        )
    assert run.tally == Tally(7, {}) and run.approved().count() == 3
    assert collect_tuples(spark.table(f"{run.table.name}_refusals")) == [
        (3, "A", APRIL, "bad_date")
    ]
    assert collect_tuples(run.summary()) == [
        ("A", 1, 1, 3, 1, 3, date(2024, 12, 30), date(2025, 1, 2), True)
    ]


def test_gate_failure_is_persisted_without_aborting_job(spark, warehouse):
    downloads = make_downloads_df(spark, (1, MARCH, "d,v\n2024-12-30,1"))
    settings = SeriesSettings(covered_since=date(2020, 1, 1))
    run = run_series_job(
        warehouse, downloads, make_catalog_df(spark, "A"), "rates", settings
    )
    assert run.tally.failures == {"coverage": 1} and run.approved().isEmpty()
    assert_rows_equal(spark.table(f"{warehouse.schema}.rates_gate"), run.gate)


def test_each_fault_fails_only_expected_check(spark):
    valid_row = {
        "day": date(2025, 1, 1),
        "rate": 1.0,
        "system": "wire",
        "loaded": MARCH,
        "url": URL,
        "tier": "mercado",
    }
    valid_row |= {"carried": False}
    next_row = valid_row | {"day": date(2025, 1, 2), "rate": 99.9}
    cases = {
        "sound": (
            [
                valid_row,
                next_row,
                next_row | {"day": date(2025, 1, 3), "url": None, "carried": None},
            ],
            None,
        ),
        "no_tier": ([valid_row | {"tier": None}], "metadata"),
        "twice": ([valid_row, valid_row], "unique_key"),
        "late": ([next_row], "coverage"),
        "no_rate": ([valid_row, next_row | {"rate": None}], "critical_nulls"),
        "no_date": ([valid_row, next_row | {"day": None}], "critical_nulls"),
        "wide": ([valid_row, next_row | {"rate": 100.0}], "plausible_range"),
        "zero": ([valid_row | {"rate": 0.0}], "plausible_range"),
        "nan": ([valid_row, next_row | {"rate": nan}], "plausible_range"),
        "carried": ([valid_row | {"carried": True}], "not_carried_forward"),
        "grown": ([valid_row, next_row], "idempotent"),
    }
    records = [
        (name, *row.values()) for name, (rows, _) in cases.items() for row in rows
    ]
    bronze_df = make_df(spark, records, "bronze_exchange")
    results = evaluate_series_gate(
        bronze_df.filter("series_id <> 'grown' OR valor_cambio = 1"), bronze_df
    ).collect()
    assert len(results) == 7 * len(cases)
    failed_checks = {
        (row.series_id, row.check_name) for row in results if not row.passed
    }
    assert failed_checks == {
        (name, check) for name, (_, check) in cases.items() if check
    }
    assert {row.series_id for row in results if row.gate_passed} == {"sound"}


def test_backfill_resumes_when_interrupted_before_or_after_any_merge(
    spark, warehouse, awkward_dir
):
    validated_df = materialize(read_validated_downloads(spark, awkward_dir))
    while months := Backfill(warehouse, validated_df).pending():
        Backfill(warehouse, validated_df).merge(months[0])
        retry = Backfill(warehouse, validated_df)
        retry.merge(months[0])
        retry.record(months[0])
    completed_backfill = Backfill(warehouse, validated_df)
    version = completed_backfill.table.version
    assert_matches_spec(completed_backfill.run(), "bronze_load_resume", awkward_dir)
    assert_matches_spec(
        completed_backfill.table.read(), "bronze_exchange_load", awkward_dir
    )
    assert completed_backfill.table.version == version


def test_backfill_rejects_month_older_than_last_loaded(spark, warehouse):
    def make_validated_df(fetched_at):
        return validate_downloads(
            make_downloads_df(spark, (1, fetched_at, "d,v\n2025-01-01,1")),
            make_catalog_df(spark, "A"),
        )

    Backfill(warehouse, make_validated_df(APRIL)).run()
    with pytest.raises(ValueError, match="2026-03 is older"):
        Backfill(warehouse, make_validated_df(MARCH)).run()


def test_backfill_accepts_late_arriving_downloads_for_latest_month(spark, warehouse):
    march = (1, MARCH, "d,v\n2025-01-01,1")
    april = (2, APRIL, "d,v\n2025-01-02,2")
    late = (3, parse_utc("2026-04-20"), "d,v\n2025-01-01,1.5\n2025-01-03,3")

    def make_backfill(*downloads):
        return Backfill(
            warehouse,
            validate_downloads(
                make_downloads_df(spark, *downloads), make_catalog_df(spark, "A")
            ),
        )

    make_backfill(march, april).run()
    with pytest.raises(ValueError, match="2026-04 was loaded from other downloads"):
        make_backfill(late).run()
    with pytest.raises(ValueError, match="2026-03 is older"):
        make_backfill(march, april, (4, *march[1:])).run()
    extended_backfill = make_backfill(march, april, late)
    assert_rows_equal(
        extended_backfill.run(), [("2026-03", 1, 1, 0, 1), ("2026-04", 2, 2, 1, 3)]
    )
    full_load = run_series_job(
        warehouse,
        make_downloads_df(spark, march, april, late),
        make_catalog_df(spark, "A"),
        "at_once",
    )
    assert_rows_equal(extended_backfill.table.read(), full_load.table.read())


def test_repair_reconciles_row_counts_and_is_idempotent(spark, warehouse, awkward_dir):
    bronze_df = read_input(spark, awkward_dir, "bronze_exchange")
    repair = repair_duplicates(warehouse, bronze_df)
    assert (
        sum(row.copies for row in repair.report.collect())
        + repair.set_aside.read().count()
        == bronze_df.count()
    )
    assert repair.table.read().exceptAll(bronze_df).isEmpty()
    assert_rows_equal(
        repair_duplicates(warehouse, repair.table.read(), "again").table.read(),
        repair.table.read(),
    )


def test_series_passes_audit_after_repair_from_catalog(spark, warehouse):
    invalid_rows = [
        (name, date(2024, 12, 30), 1.0, None, MARCH, URL, None, True)
        for name in ("A", "A", "unlisted")
    ]
    repair = repair_duplicates(
        warehouse,
        make_df(spark, invalid_rows, "bronze_exchange"),
        catalog=make_catalog_df(spark, "A"),
    )
    assert_rows_equal(
        repair.table.read(),
        [
            ("A", date(2024, 12, 30), 1.0, "wire", MARCH, URL, "mercado", False),
            invalid_rows[-1],
        ],
    )
    assert_rows_equal(
        audit_series(repair.table.read()).select("series_id", "passed"),
        [("A", True), ("unlisted", False)],
    )


def test_repair_leaves_series_with_repeated_rates_unchanged(spark, warehouse):
    rows = [
        ("A", date(2024, 12, day), 1.0, "wire", MARCH, URL, "mercado", False)
        for day in (30, 31)
    ]
    catalog = make_catalog_df(spark, "A").replace("gap", "repeat")
    repair = repair_duplicates(
        warehouse, make_df(spark, rows, "bronze_exchange"), catalog=catalog
    )
    assert_rows_equal(repair.table.read(), rows)


def test_landed_files_and_stored_bodies_are_parsed_consistently(spark, tmp_path):
    day = date(2025, 1, 3)
    cases = {
        "\t": (None, None),
        "2025-01-03,1,a\rb": (day, 1.0),
        '"2025-01-03","12': (day, None),
        "2025-01-03,2" + "," * 21_000: (day, 2.0),
    }
    downloads = make_downloads_df(
        spark,
        *[
            (download_id, MARCH, f"d,v\n{line}\n")
            for download_id, line in enumerate(cases)
        ],
    )
    land_exports(downloads, str(tmp_path))
    expected = [
        (download_id, *fields, fields[1] is None)
        for download_id, fields in enumerate(cases.values())
    ]
    assert_rows_equal(read_exports(spark, str(tmp_path)), expected)
    assert_rows_equal(
        validate_downloads(downloads, make_catalog_df(spark, "A")).select(
            "download_id", "status", "raw_rows", "gap_rows"
        ),
        [
            (0, "bad_date", None, None),
            (1, "accepted", 1, 0),
            (2, "accepted", 1, 1),
            (3, "accepted", 1, 0),
        ],
    )


def test_landed_files_preserve_response_bodies(spark, tmp_path):
    bodies = {
        7: '\ufeff"día",v\r\n"2025-01-02","1,5"\r\n',
        8: "",
        9: "d\n2025-01-03,2,x\n\nsoon",
    }
    downloads = make_downloads_df(
        spark, *[(download_id, MARCH, body) for download_id, body in bodies.items()]
    )
    for _ in range(2):
        assert land_exports(downloads, str(tmp_path / "landing zone")) == 3
    assert {
        int(file.stem): file.read_bytes().decode()
        for file in (tmp_path / "landing zone").iterdir()
    } == bodies
    expected = [
        (7, date(2025, 1, 2), None, True),
        (9, date(2025, 1, 3), 2.0, False),
        (9, None, None, True),
    ]
    assert_rows_equal(read_exports(spark, str(tmp_path / "landing zone")), expected)


def test_fetched_exports_can_be_validated(spark):
    responses = {
        f"{URL}/A": (200, "d,v\n2025-01-02,1"),
        f"{URL}/B": (503, None),
        f"{URL}/C": (None, None),
    }
    catalog = make_catalog_df(spark, "A", "B", "C")
    downloads = fetch.fetch_exports(
        catalog, MARCH, connections=2, get=lambda url, timeout: responses[url]
    )
    assert downloads.dtypes == make_df(spark, [], "rate_downloads").dtypes
    assert downloads.select("download_id").distinct().count() == 3
    assert_rows_equal(
        validate_downloads(downloads, catalog).select(
            "series_id", "fetched_at", "status"
        ),
        [
            ("A", MARCH, "accepted"),
            ("B", MARCH, "http_error"),
            ("C", MARCH, "http_error"),
        ],
    )


def test_http_get_returns_failures_instead_of_raising(monkeypatch):
    class FakeResponse(io.BytesIO):
        status = 200

    def fake_urlopen(url, timeout):
        failures = {
            f"{URL}/gone": HTTPError(url, 404, "Not Found", None, None),
            f"{URL}/slow": TimeoutError(),
        }
        if url in failures:
            raise failures[url]
        return FakeResponse("día".encode())

    monkeypatch.setattr(fetch, "urlopen", fake_urlopen)
    responses = [
        fetch.http_get(url, 1)
        for url in (URL, f"{URL}/gone", f"{URL}/slow", "file:///etc/hosts")
    ]
    assert responses == [(200, "día"), (404, None), (None, None), (None, None)]
