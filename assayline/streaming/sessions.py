"""Gap-based sessionization of the quote feed.

Lines are counted however late they arrive and may bridge two existing sessions, so a watermark can never close a
session. Sessions are stored in a table along with their bursts (per-slot aggregates of lines). Each micro-batch
recomputes its bursts from the deduplicated log, so reprocessing is idempotent and the job tracks no offsets itself.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assayline.operators.rows import get_latest_per_step
from assayline.sources.declarations import Declaration
from assayline.sources.scratch import staged
from assayline.sources.tables import Warehouse
from assayline.streaming.feed_log import FEED_LOG
from assayline.streaming.jobs import StreamJob, make_foreach_batch_writer

_MICROS_PER_HOUR = 3_600_000_000

SEEN_LINES = replace(
    FEED_LOG,
    comment="The feed lines that have been seen, so that one delivered again is not counted again.",
    columns="""
        line_id     BIGINT    NOT NULL COMMENT 'Key: the line of the feed',
        series_id   STRING    NOT NULL COMMENT 'Its series',
        received_at TIMESTAMP NOT NULL COMMENT 'When it was received'
    """,
)

FEED_SESSIONS = Declaration(
    comment="Each series' spells of delivery. All sessions of a series are replaced together.",
    columns="""
        series_id            STRING    NOT NULL COMMENT 'The series',
        session_start        TIMESTAMP NOT NULL COMMENT 'When the first line of the session was received',
        session_end          TIMESTAMP NOT NULL COMMENT 'When its last was',
        line_count           BIGINT    NOT NULL COMMENT 'Its distinct lines',
        silence_before_hours DOUBLE             COMMENT 'Hours since the previous session ended',
        bursts ARRAY<STRUCT<slot: BIGINT, session_start: TIMESTAMP, session_end: TIMESTAMP, line_count: BIGINT>>
                                       NOT NULL COMMENT 'Its lines, condensed to one interval per slot of time'
    """,
    keys=("series_id",),
    bucket_by="series_id",
)


def bursts(lines: DataFrame, gap_hours: int) -> DataFrame:
    """Aggregate deduplicated lines into one interval per series and slot (a tumbling window of ``gap_hours``).

    Lines in a slot always share a session, so even the busiest series shrinks to a few rows before any window function.
    """
    slot = F.floor(F.unix_seconds("received_at") / (gap_hours * 3600))
    return lines.groupBy("series_id", slot.alias("slot")).agg(
        F.min("received_at").alias("session_start"),
        F.max("received_at").alias("session_end"),
        F.count("*").alias("line_count"),
    )


def merge_intervals(intervals: DataFrame, gap_hours: int) -> DataFrame:
    """Merge each series' intervals into sessions where they are at most ``gap_hours`` apart."""
    window = Window.partitionBy("series_id").orderBy("session_start", "session_end")
    previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_micros = F.col("silence")
    session_id = F.count_if(gap_micros > gap_hours * _MICROS_PER_HOUR).over(window)
    return (
        intervals.withColumn(
            "silence", F.unix_micros("session_start") - F.unix_micros(previous_end)
        )
        .withColumn("session", session_id)
        .groupBy("series_id", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("line_count").alias("line_count"),
            F.when(F.col("session") > 0, F.max(gap_micros) / _MICROS_PER_HOUR).alias(
                "silence_before_hours"
            ),
            F.collect_list(
                F.struct("slot", "session_start", "session_end", "line_count")
            ).alias("bursts"),
        )
        .drop("session")
    )


def session_tracker(
    warehouse: Warehouse, target: str = "feed_sessions", gap_hours: int = 96
) -> StreamJob:
    """Build a job that logs each micro-batch to ``<target>_lines`` and recomputes sessions for the affected series."""
    log = warehouse.log(f"{target}_lines", SEEN_LINES, "received_at")
    sessions = warehouse.table(target, FEED_SESSIONS)

    def process_batch(batch: DataFrame) -> None:
        lines = batch.filter(F.isnotnull("series_id"))
        log.append_unseen(lines)
        series_ids = lines.select("series_id").distinct()
        with staged(
            bursts(log.read_around(lines, gap_hours), gap_hours).join(
                series_ids, "series_id"
            )
        ) as new_bursts:
            affected = sessions.read_buckets_of(new_bursts).join(
                new_bursts, "series_id", "left_semi"
            )
            all_bursts = affected.select("series_id", F.inline("bursts")).unionByName(
                new_bursts
            )
            # A burst's line count only increases, so the row with the highest count is the latest.
            latest_bursts = get_latest_per_step(
                all_bursts, ["series_id"], "slot", ["line_count"]
            )
            sessions.replace_keys(merge_intervals(latest_bursts, gap_hours))

    return StreamJob("rate_feed", sessions, make_foreach_batch_writer(process_batch))


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the quote feed per series and report the inactivity gaps between sessions."""
    return session_tracker(Warehouse.scratch(spark)).replay(data_dir).drop("bursts")
