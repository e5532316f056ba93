"""Check that streaming jobs produce the same table despite out-of-order input and mid-batch failures."""

from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from assayline.settings import RUN_TIME
from assayline.sources.inputs import read_input
from assayline.sources.logs import LogTable
from assayline.sources.tables import Table
from assayline.streaming.board import rate_board
from assayline.streaming.bronze import download_loader, quote_loader
from assayline.streaming.feed_gate import feed_gate
from assayline.streaming.feed_log import feed_log
from assayline.streaming.sessions import session_tracker
from assayline.streaming.silver import get_changed_rows, build_silver_refresh_job
from tests.panels import make_records_df, make_valid_production
from tests.support import (
    Stopped,
    assert_matches_spec,
    assert_rows_equal,
    parse_utc,
    make_df,
    inject_failure,
    collect_tuples,
)

# Maps each SQL spec name to its job factory and the internal columns to exclude from the comparison.
JOBS = {
    "stream_download_load": (download_loader, ["download_id"]),
    "stream_rate_upsert": (quote_loader, []),
    "stream_feed_gate": (feed_gate, []),
    "stream_feed_dedup": (lambda warehouse, _: feed_log(warehouse), []),
    "stream_latest_rate": (lambda warehouse, _: rate_board(warehouse), ["lines"]),
    "stream_feed_sessions": (
        lambda warehouse, _: session_tracker(warehouse),
        ["bursts"],
    ),
    "stream_silver_refresh": (
        lambda warehouse, _: build_silver_refresh_job(warehouse, RUN_TIME),
        ["record_id"],
    ),
}


def inject_write_failure(job, step):
    """Make a table write fail at the given step. Log tables have no steps, so they fail after appending half a batch."""
    if isinstance(job.table, Table):
        return inject_failure(Table, step)
    original_append = LogTable.append_unseen

    def append_half_then_fail(log, source):
        original_append(log, source.filter("line_id % 2 = 0"))
        raise Stopped

    return patch.object(LogTable, "append_unseen", append_half_then_fail)


@pytest.mark.parametrize("name", JOBS)
def test_stream_matches_spec_despite_out_of_order_input_and_failures(
    spark, warehouse, awkward_dir, tmp_path, name
):
    make_job, internal_columns = JOBS[name]
    catalog = read_input(spark, awkward_dir, "series_catalog")
    input_dir = str(tmp_path / "inbox")
    checkpoint_dir = str(tmp_path / "checkpoint")
    source_df = read_input(spark, awkward_dir, make_job(warehouse, catalog).input_name)
    batched_df = source_df.coalesce(1).withColumn("delivery", F.floor(F.rand(5) * 3))

    # Every batch after the first fails once, either before or just after its first write commits.
    for batch_id, failure_step in enumerate([None, "_publish", "_show"]):
        batched_df.filter(F.col("delivery") == batch_id).drop("delivery").write.parquet(
            f"{input_dir}/{batch_id}"
        )
        job = make_job(warehouse, catalog)
        if failure_step:
            with inject_write_failure(job, failure_step), pytest.raises(
                StreamingQueryException, match="Stopped"
            ):
                make_job(warehouse, catalog).drain(input_dir, checkpoint_dir)
            job = make_job(warehouse, catalog)
        job.drain(input_dir, checkpoint_dir)
    assert_matches_spec(job.table.read().drop(*internal_columns), name, awkward_dir)


def test_late_event_merges_two_sessions(spark, warehouse, tmp_path):
    job = session_tracker(warehouse)

    def process_batch(*events):
        batch_df = make_df(
            spark,
            [(line_id, "A", None, None, parse_utc(ts)) for line_id, ts in events],
            "rate_feed",
        )
        batch_df.write.mode("append").parquet(str(tmp_path / "inbox"))
        job.drain(str(tmp_path / "inbox"), str(tmp_path / "checkpoint"))
        return sorted(
            collect_tuples(
                job.table.read().select("line_count", "silence_before_hours")
            ),
            key=str,
        )

    assert process_batch((1, "2026-01-01"), (2, "2026-01-09")) == [
        (1, 192.0),
        (1, None),
    ]
    assert process_batch((3, "2026-01-05"), (1, "2026-01-01")) == [(3, None)]


def test_session_tracker_recovers_from_failure_between_writes(
    spark, warehouse, awkward_dir
):
    with inject_failure(Table, "overwrite"), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        session_tracker(warehouse).replay(awkward_dir)
    sessions = session_tracker(warehouse).replay(awkward_dir, 2)
    assert_matches_spec(sessions.drop("bursts"), "stream_feed_sessions", awkward_dir)


def test_revision_refreshes_only_affected_rows(spark, warehouse):
    records = make_records_df(spark, make_valid_production())
    table = build_silver_refresh_job(warehouse, RUN_TIME).table
    table.merge(get_changed_rows(table.read(), records, RUN_TIME))
    assert get_changed_rows(table.read(), records, RUN_TIME).isEmpty()
    record = (
        9999,
        "2020-06",
        "VEN",
        "VEN",
        "5",
        "BPD",
        parse_utc("2026-08-01"),
        "desk",
    )
    revision = make_df(spark, [record], "bronze_production")
    changed_df = get_changed_rows(table.read(), revision, RUN_TIME).select(
        "country_id", "period"
    )
    assert_rows_equal(
        changed_df, [("VEN", period) for period in ("2020-06", "2020-07", "2021-06")]
    )


def test_every_batch_is_merged_into_silver_regardless_of_size(warehouse, awkward_dir):
    with patch.object(
        Table, "merge", autospec=True, side_effect=Table.merge
    ) as merge_spy:
        build_silver_refresh_job(warehouse, RUN_TIME).replay(awkward_dir)
    assert merge_spy.call_count == 3


def test_rejected_downloads_are_recorded_once(spark, warehouse, awkward_dir):
    job = download_loader(warehouse, read_input(spark, awkward_dir, "series_catalog"))
    for _ in range(2):
        job.replay(awkward_dir, deliveries=1)
    rejected_df = spark.table(f"{job.table.name}_refusals")
    statuses = {status for (status,) in collect_tuples(rejected_df.select("status"))}
    assert statuses == {
        "http_error",
        "unknown_series",
        "empty",
        "bad_date",
        "repeated_date",
    }
    assert rejected_df.count() == rejected_df.select("download_id").distinct().count()
