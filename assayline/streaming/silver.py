"""Incrementally refresh the Silver panel as Bronze records arrive."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assayline.operators.ordered import OrderedGroups
from assayline.operators.rows import get_latest_per_step
from assayline.plans.silver.panel import (
    PANEL_KEY,
    RECORD_ORDER_COLUMNS,
    get_candidate_records,
    has_valid_key,
    with_production,
)
from assayline.plans.silver.tables import SILVER_PRODUCTION
from assayline.plans.silver.transform import with_silver_columns
from assayline.settings import PANEL, RUN_TIME, PanelSettings
from assayline.sources.scratch import staged
from assayline.sources.tables import Warehouse
from assayline.streaming.jobs import StreamJob, make_foreach_batch_writer

# With the source record ID, a Silver row has everything needed to deduplicate against later records and recompute.
STREAMED_PRODUCTION = replace(
    SILVER_PRODUCTION,
    columns=f"{SILVER_PRODUCTION.columns}, record_id BIGINT COMMENT 'The source record'",
)

_RECORD_COLUMNS = (
    *PANEL_KEY,
    "country_name",
    "production_bpd",
    "source",
    *RECORD_ORDER_COLUMNS,
)
# Two Silver rows that match on these columns are identical.
_CHANGE_DETECTION_COLUMNS = (
    "period",
    "record_id",
    "production_bpd_filled",
    "mom_change_bpd",
    "mom_change_pct",
    "yoy_change_pct",
    "structural_break_flag",
    "is_structural_break",
    "silver_timestamp",
)


def _get_affected_countries(batch: DataFrame) -> DataFrame:
    return batch.filter(has_valid_key()).select("country_id").distinct()


def _recompute_histories(
    target: DataFrame, batch: DataFrame, run_time: str, settings: PanelSettings
) -> DataFrame:
    """Recompute the full Silver history of each country in a micro-batch, adding an ``is_changed`` flag."""
    incoming = with_production(get_candidate_records(batch), settings).select(
        *_RECORD_COLUMNS
    )
    existing = (
        target.join(_get_affected_countries(batch), "country_id", "left_semi")
        .withColumn("ingestion_timestamp", F.col("bronze_timestamp"))
        .select(
            *_RECORD_COLUMNS, F.struct(*_CHANGE_DETECTION_COLUMNS).alias("as_stored")
        )
    )
    # A key's latest record sorts last, so forward-filling gives it that key's existing row, or else an earlier month's.
    window = Window.partitionBy("country_id").orderBy("period", *RECORD_ORDER_COLUMNS)
    last_stored = F.last("as_stored", ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    candidates = existing.unionByName(incoming, allowMissingColumns=True).withColumn(
        "as_stored", last_stored
    )
    latest = get_latest_per_step(
        candidates, ["country_id"], "period", RECORD_ORDER_COLUMNS
    )
    refreshed = with_silver_columns(
        OrderedGroups(latest, ["country_id"], ["period"]), run_time, settings
    )
    return refreshed.withColumn(
        "is_changed",
        ~F.struct(*_CHANGE_DETECTION_COLUMNS).eqNullSafe(F.col("as_stored")),
    )


def get_changed_rows(
    target: DataFrame, batch: DataFrame, run_time: str, settings: PanelSettings = PANEL
) -> DataFrame:
    """Return the Silver rows that a micro-batch inserts or updates, including cascading changes to derived columns."""
    return (
        _recompute_histories(target, batch, run_time, settings)
        .filter("is_changed")
        .select(target.columns)
    )


def build_silver_refresh_job(
    warehouse: Warehouse,
    run_time: str,
    target: str = "production_live",
    settings: PanelSettings = PANEL,
) -> StreamJob:
    """Build a job that merges the changes from each micro-batch into Silver.

    Only the buckets for the batch's countries are read, and only their year partitions with changes are rewritten.
    """
    silver = warehouse.table(target, STREAMED_PRODUCTION)

    def process_batch(batch: DataFrame) -> None:
        with staged(
            get_changed_rows(silver.read_buckets_of(batch), batch, run_time, settings)
        ) as source:
            silver.merge(source, one_per_key=True)

    return StreamJob(
        "bronze_production", silver, make_foreach_batch_writer(process_batch)
    )


def stream_silver_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the Silver panel as Bronze rows arrive, recomputing the affected change metrics and filled values."""
    return SILVER_PRODUCTION.select_from(
        build_silver_refresh_job(Warehouse.scratch(spark), RUN_TIME).replay(data_dir)
    )
