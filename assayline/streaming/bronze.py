"""Streaming upserts into the Bronze rate tables.

Each row records its source download or feed line, and the latest one takes precedence. Results are therefore
independent of arrival order and micro-batch boundaries, and reprocessing a batch after a restart is idempotent.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from assayline.operators.quality import any_null
from assayline.operators.rows import ensure_min_parallelism
from assayline.operators.skew import join_salted
from assayline.plans.bronze.downloads import validate_downloads, is_accepted
from assayline.plans.bronze.load import DOWNLOAD_ORDER_COLUMNS, extract_accepted_rates
from assayline.plans.bronze.repair import CATALOG_LINEAGE_COLUMNS, CRITICAL_COLUMNS
from assayline.plans.bronze.tables import EXCHANGE_RATES, RATE_KEY, REJECTED_DOWNLOADS
from assayline.plans.rates.feed import parse_lines
from assayline.sources.declarations import Declaration, Partitioning
from assayline.sources.inputs import read_input
from assayline.sources.scratch import staged
from assayline.sources.tables import Warehouse
from assayline.streaming.jobs import StreamJob, make_foreach_batch_writer

DOWNLOADED_RATES = replace(
    EXCHANGE_RATES,
    columns=f"{EXCHANGE_RATES.columns}, download_id BIGINT NOT NULL COMMENT 'The download that gave the rate'",
)

# Most quotes are for recent dates, so a batch rewrites only the last one or two quarterly partitions.
FEED_RATES = Declaration(
    comment="Bronze: the newest quote of each catalogued series and date.",
    columns="""
        series_id           STRING    NOT NULL COMMENT 'Merge key: the series',
        data_referencia     DATE      NOT NULL COMMENT 'Merge key: the day quoted',
        valor_cambio        DOUBLE    NOT NULL COMMENT 'Local currency per dollar',
        source_system       STRING    NOT NULL COMMENT 'The publisher',
        ingestion_timestamp TIMESTAMP NOT NULL COMMENT 'When the line was received',
        source_url          STRING    NOT NULL COMMENT 'The endpoint of the publisher',
        trust_tier          STRING    NOT NULL COMMENT 'How far the publisher is trusted',
        line_id             BIGINT    NOT NULL COMMENT 'The line that gave the rate'
    """,
    keys=RATE_KEY,
    partitioning=Partitioning(
        "quote_quarter", "year(data_referencia) * 10 + quarter(data_referencia)"
    ),
    sort_by=RATE_KEY,
    bucket_by="series_id",
)


def download_loader(
    warehouse: Warehouse, catalog: DataFrame, target: str = "downloaded_rates"
) -> StreamJob:
    """Build a job that upserts accepted downloads and logs rejected ones to ``<target>_refusals``."""
    rates = warehouse.table(target, DOWNLOADED_RATES)
    rejection_log = warehouse.log(
        f"{target}_refusals", REJECTED_DOWNLOADS, "fetched_at"
    )

    def process_batch(batch: DataFrame) -> None:
        with staged(
            validate_downloads(ensure_min_parallelism(batch), catalog)
        ) as validated:
            rejection_log.append_unseen(validated.filter(~is_accepted()))
            rates.merge_newest(
                extract_accepted_rates(validated), DOWNLOAD_ORDER_COLUMNS
            )

    return StreamJob("rate_downloads", rates, make_foreach_batch_writer(process_batch))


def quote_loader(
    warehouse: Warehouse, catalog: DataFrame, target: str = "quoted_rates"
) -> StreamJob:
    """Build a job that upserts feed lines with a catalogued series, a valid date and any numeric rate."""
    rates = warehouse.table(target, FEED_RATES)
    publishers = catalog.select("series_id", *CATALOG_LINEAGE_COLUMNS)

    def process_batch(batch: DataFrame) -> None:
        quotes = parse_lines(batch).filter(~any_null(CRITICAL_COLUMNS))
        updates = quotes.withColumnRenamed("received_at", "ingestion_timestamp")
        rates.merge_newest(
            join_salted(updates, publishers, "series_id", "inner"),
            ["ingestion_timestamp", "line_id"],
        )

    return StreamJob("rate_feed", rates, make_foreach_batch_writer(process_batch))


def stream_download_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the series job as a stream: validate and upsert each CSV download as it lands."""
    job = download_loader(
        Warehouse.scratch(spark), read_input(spark, data_dir, "series_catalog")
    )
    return EXCHANGE_RATES.select_from(job.replay(data_dir))


def stream_rate_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the quote feed into a Bronze table, handling duplicates, late data and revisions."""
    return quote_loader(
        Warehouse.scratch(spark), read_input(spark, data_dir, "series_catalog")
    ).replay(data_dir)
