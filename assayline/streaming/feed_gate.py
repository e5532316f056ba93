"""A streaming data quality gate on the quote feed, grouped by received date and publisher."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from assayline.functions.periods import to_utc_date
from assayline.functions.text import is_positive_finite
from assayline.operators.skew import join_salted
from assayline.plans.rates.feed import parse_lines
from assayline.sources.declarations import Declaration
from assayline.sources.inputs import read_input
from assayline.sources.tables import Warehouse
from assayline.streaming.jobs import StreamJob

log = logging.getLogger(__name__)

FEED_GATE_RESULTS = Declaration(
    comment="Daily counts of feed lines per publisher, with the verdict.",
    columns="""
        received_day      DATE    NOT NULL COMMENT 'Key: the UTC day of receipt',
        source_system     STRING           COMMENT 'Key: the publisher; null for an unknown series',
        total_lines       BIGINT  NOT NULL COMMENT 'All lines, repeats included',
        gap_lines         BIGINT  NOT NULL COMMENT 'Lines without a number',
        bad_date_lines    BIGINT  NOT NULL COMMENT 'Lines without a valid date',
        implausible_lines BIGINT  NOT NULL COMMENT 'Lines whose number is zero, negative or infinite',
        late_lines        BIGINT  NOT NULL COMMENT 'Lines that quote a day long past',
        passed            BOOLEAN NOT NULL COMMENT 'Known publisher, no bad date and no implausible number'
    """,
    keys=("received_day", "source_system"),
)


def evaluate_daily_feed_gate(
    feed: DataFrame, catalog: DataFrame, late_after_days: int = 7
) -> DataFrame:
    """Compute the daily quality metrics of ``FEED_GATE_RESULTS`` from a streaming or static feed."""
    quote_date = F.col("data_referencia")
    rate = F.col("valor_cambio")
    passed = (
        F.isnotnull("source_system")
        & (F.col("bad_date_lines") == 0)
        & (F.col("implausible_lines") == 0)
    )
    return (
        join_salted(
            parse_lines(feed),
            catalog.select("series_id", "source_system"),
            "series_id",
            "left",
        )
        .withColumn("received_day", to_utc_date(F.col("received_at")))
        .groupBy(*FEED_GATE_RESULTS.keys)
        .agg(
            F.count("*").alias("total_lines"),
            F.count_if(rate.isNull()).alias("gap_lines"),
            F.count_if(quote_date.isNull()).alias("bad_date_lines"),
            F.count_if(~is_positive_finite(rate)).alias("implausible_lines"),
            F.count_if(F.datediff("received_day", quote_date) > late_after_days).alias(
                "late_lines"
            ),
        )
        .withColumn("passed", passed)
    )


def feed_gate(
    warehouse: Warehouse, catalog: DataFrame, target: str = "feed_gate"
) -> StreamJob:
    """Build a job that upserts quality results after each micro-batch. Failed checks are logged and never stop it.

    There is no watermark because late data must be counted. The state holds one row per day and publisher.
    """
    results = warehouse.table(target, FEED_GATE_RESULTS)

    def upsert_results(updates: DataFrame, batch_id: int) -> None:
        # Counts only increase, so the row with the highest total is the latest.
        results.merge_newest(updates, ["total_lines"])
        if failed_count := results.read().filter(~F.col("passed")).count():
            log.warning(
                "%s: %d daily results fail after batch %d",
                results.name,
                failed_count,
                batch_id,
            )

    def build_writer(feed: DataFrame) -> DataStreamWriter:
        return (
            evaluate_daily_feed_gate(feed, catalog)
            .writeStream.outputMode("update")
            .foreachBatch(upsert_results)
        )

    return StreamJob("rate_feed", results, build_writer)


def stream_feed_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a streaming quality gate on the quote feed, per day and publisher."""
    return feed_gate(
        Warehouse.scratch(spark), read_input(spark, data_dir, "series_catalog")
    ).replay(data_dir)
