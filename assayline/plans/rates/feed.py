"""Quote feed parsing, and deduplication to the latest rate per series and day."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.functions.text import is_positive_finite, number, valid_date
from assayline.operators.ranges import estimate_num_partitions
from assayline.operators.rows import with_columns_no_pushdown, get_latest_per_key
from assayline.operators.skew import prune_hot_groups
from assayline.operators.timeline import Timeline
from assayline.plans.bronze.tables import RATE_KEY
from assayline.session import run_concurrently
from assayline.sources.declarations import Declaration
from assayline.sources.inputs import read_input
from assayline.sources.scratch import materialize
from assayline.sources.tables import Table, Warehouse

log = logging.getLogger(__name__)

LINE_ORDER_COLUMNS = ("received_at", "line_id")
SERIES_DAY_TIMELINE = Timeline(("series_id",), "day_no")

RAW_LINE_COLUMNS = """
    line_id     BIGINT    NOT NULL COMMENT 'Key: the line of the feed',
    series_id   STRING             COMMENT 'The series as delivered',
    date_text   STRING             COMMENT 'The day as delivered',
    value_text  STRING             COMMENT 'The rate as delivered',
    received_at TIMESTAMP NOT NULL COMMENT 'When the line was received'
"""

TYPED_QUOTES = Declaration(
    comment="Feed lines with a series, a date and a number.",
    columns="""
        line_id         BIGINT    NOT NULL COMMENT 'Key: the line of the feed',
        series_id       STRING    NOT NULL COMMENT 'The series',
        data_referencia DATE      NOT NULL COMMENT 'The day quoted',
        valor_cambio    DOUBLE    NOT NULL COMMENT 'Local currency per dollar',
        received_at     TIMESTAMP NOT NULL COMMENT 'When the line was received'
    """,
    keys=("line_id",),
)

QUARANTINED_LINES = Declaration(
    comment="Feed lines without a series or a valid date.",
    columns=f"{RAW_LINE_COLUMNS}, status STRING NOT NULL COMMENT 'What the line lacks'",
    keys=("line_id",),
)


def parse_lines(feed: DataFrame) -> DataFrame:
    """Parse the date and value text into ``data_referencia`` and ``valor_cambio``, with null where parsing fails."""
    return with_columns_no_pushdown(
        feed,
        data_referencia=valid_date(F.col("date_text")),
        valor_cambio=number(F.col("value_text")),
    )


def rate_lines(feed: DataFrame) -> DataFrame:
    """Return parsed lines with a series, a valid date and a positive finite rate, including duplicates."""
    has_rate = F.isnotnull("data_referencia") & is_positive_finite(
        F.col("valor_cambio")
    )
    return parse_lines(feed).filter(F.isnotnull("series_id") & has_rate)


def get_candidate_lines(feed: DataFrame) -> DataFrame:
    """Return valid rate lines with ``day_no`` for ``SERIES_DAY_TIMELINE``, ready to shuffle by series.

    To limit skew, high-volume series are first deduplicated to the latest line per date.
    """
    pruned_feed = prune_hot_groups(
        feed,
        ["series_id"],
        lambda hot_rows: get_latest_per_key(
            rate_lines(hot_rows), RATE_KEY, LINE_ORDER_COLUMNS
        ),
    )
    return rate_lines(pruned_feed).withColumn("day_no", F.unix_date("data_referencia"))


def get_latest_rates(feed: DataFrame) -> DataFrame:
    """Return the latest valid rate line per series and date."""
    return SERIES_DAY_TIMELINE.newest(get_candidate_lines(feed), LINE_ORDER_COLUMNS)


def read_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed from ``data_dir`` and return the latest rate per series and date."""
    return get_latest_rates(read_input(spark, data_dir, "rate_feed"))


def classify_lines(feed: DataFrame) -> DataFrame:
    """Parse the lines and add ``status``: the first match of ``no_series``, ``bad_date``, ``gap`` and ``ok``."""
    status = (
        F.when(F.isnull("series_id"), "no_series")
        .when(F.isnull("data_referencia"), "bad_date")
        .when(F.isnull("valor_cambio"), "gap")
        .otherwise("ok")
    )
    return parse_lines(feed).withColumn("status", status)


@dataclass(frozen=True)
class ParsedFeed:
    """Result of parsing a feed: the quotes and quarantine tables, the dropped gap count and each line's status."""

    quotes: Table
    quarantine: Table
    gaps_dropped: int
    report: DataFrame


def parse_feed(
    warehouse: Warehouse, feed: DataFrame, target: str = "quotes"
) -> ParsedFeed:
    """Deduplicate the feed, writing parsed valid lines to ``target`` and raw rejects to ``<target>_quarantine``."""
    classified = classify_lines(
        prune_hot_groups(feed, ["line_id"], lambda hot_rows: hot_rows.distinct())
    )
    status = F.col("status")
    num_partitions = estimate_num_partitions(feed)

    def deduplicate(lines: DataFrame) -> DataFrame:
        # Repartition first: duplicates are rare, so map-side deduplication would hold a whole input split in memory.
        return lines.repartition(num_partitions, "line_id").distinct()

    quotes = warehouse.table(target, TYPED_QUOTES)
    _, invalid_lines = run_concurrently(
        warehouse.spark,
        lambda: quotes.overwrite(
            deduplicate(TYPED_QUOTES.select_from(classified.filter(status == "ok")))
        ),
        lambda: materialize(deduplicate(classified.filter(status != "ok"))),
    )
    quarantine = warehouse.table(f"{target}_quarantine", QUARANTINED_LINES)
    quarantine.overwrite(invalid_lines.filter(status != "gap"))
    gaps_dropped = invalid_lines.filter(status == "gap").count()
    log.info("%s: dropped %d gaps", quotes.name, gaps_dropped)

    columns = ["line_id", *RATE_KEY, "valor_cambio", "status"]
    report = (
        quotes.read()
        .withColumn("status", F.lit("ok"))
        .select(columns)
        .union(invalid_lines.select(columns))
    )
    return ParsedFeed(quotes, quarantine, gaps_dropped, report)


def feed_parse_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw quotes (dates strictly, numbers leniently) and split them into valid lines, gaps and rejects."""
    return parse_feed(
        Warehouse.scratch(spark), read_input(spark, data_dir, "rate_feed")
    ).report
