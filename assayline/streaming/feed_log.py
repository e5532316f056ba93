"""A deduplicated, append-only log of the quote feed.

Duplicates can arrive arbitrarily late, so no watermark could safely evict the state of a streaming
``dropDuplicates``. The log itself serves as the deduplication state instead. Duplicates share the same
``received_at``, so each micro-batch is only checked against the IDs for the days it covers.
"""

from pyspark.sql import DataFrame, SparkSession

from assayline.plans.rates.feed import RAW_LINE_COLUMNS
from assayline.sources.declarations import Declaration, Partitioning
from assayline.sources.tables import Warehouse
from assayline.streaming.jobs import StreamJob, make_foreach_batch_writer

_RECEIVED_DAY_EXPR = (
    "date_from_unix_date(int(floor(unix_seconds(received_at) / 86400)))"
)

FEED_LOG = Declaration(
    comment="Every line of the quote feed, once and unchanged.",
    columns=RAW_LINE_COLUMNS,
    keys=("line_id",),
    partitioning=Partitioning(
        "received_quarter",
        f"year({_RECEIVED_DAY_EXPR}) * 10 + quarter({_RECEIVED_DAY_EXPR})",
    ),
)


def feed_log(warehouse: Warehouse, target: str = "feed_log") -> StreamJob:
    """Build a job that appends the feed lines not already in the log."""
    log_table = warehouse.log(target, FEED_LOG, "received_at")
    return StreamJob(
        "rate_feed", log_table, make_foreach_batch_writer(log_table.append_unseen)
    )


def stream_feed_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the quote feed into an append-only log exactly once, deduplicating redelivered lines."""
    return feed_log(Warehouse.scratch(spark)).replay(data_dir)
