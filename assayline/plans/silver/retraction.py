"""Roll back a faulty load of production records while preserving later loads, and repair Silver."""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.operators.skew import join_lookup
from assayline.plans.audits.merges import RAW_PANEL_TARGET
from assayline.plans.silver.load import PanelJobResult, SilverPanel
from assayline.plans.silver.panel import (
    PANEL_KEY,
    RECORD_ORDER_COLUMNS,
    get_latest_records,
    has_valid_key,
)
from assayline.plans.silver.tables import RAW_PRODUCTION
from assayline.session import run_concurrently
from assayline.settings import RUN_TIME
from assayline.sources.inputs import read_input
from assayline.sources.scratch import staged
from assayline.sources.tables import Table, Warehouse


@dataclass(frozen=True)
class Load:
    """A batch of records ingested from one source between ``start`` (inclusive) and ``end`` (exclusive)."""

    source: str
    start: datetime
    end: datetime

    def has_record(self) -> Column:
        """Return whether a record belongs to this batch. The result is never null."""
        ingested_at = F.col("ingestion_timestamp")
        return (
            (F.col("source") == self.source)
            & (ingested_at >= self.start)
            & (ingested_at < self.end)
        ).eqNullSafe(True)


FAULTY_LOAD = Load(
    "ministry_return",
    datetime(2026, 3, 1, tzinfo=UTC),
    datetime(2026, 4, 1, tzinfo=UTC),
)


def retract_load(
    bronze: Table, silver: SilverPanel, batch: Load, run_time: str
) -> PanelJobResult:
    """Delete a batch from Bronze, recompute the affected countries in Silver without it, and run the quality gate.

    Previous values are restored, and months with no remaining records are deleted. Silver is corrected first so that
    a retry after an interruption can still identify the affected countries from the batch in Bronze.
    """
    records = bronze.read()
    with staged(
        records.filter(batch.has_record() & has_valid_key())
        .select("country_id")
        .distinct()
    ) as countries:
        remaining_df = bronze.read_buckets_of(countries).filter(~batch.has_record())
        latest_df = get_latest_records(
            join_lookup(remaining_df, countries, ["country_id"], "left_semi")
        )
        silver.replace_countries(countries, latest_df, run_time)
    bronze.delete(batch.has_record())
    return silver.gate()


def build_retraction_report(
    records: DataFrame, corrected_df: DataFrame, batch: Load
) -> DataFrame:
    """Label each key in the original ``records`` as ``kept``, ``restored`` or ``deleted``, with its current values."""
    sort_key = F.struct(*RECORD_ORDER_COLUMNS)
    latest_remaining = F.col("remaining")
    action = (
        F.when(latest_remaining.isNull(), "deleted")
        .when(latest_remaining == F.col("newest"), "kept")
        .otherwise("restored")
    )
    metric_columns = [
        "production_bpd",
        "production_bpd_filled",
        "mom_change_pct",
        "yoy_change_pct",
    ]
    return (
        records.filter(has_valid_key())
        .groupBy(*PANEL_KEY)
        .agg(
            F.max(sort_key).alias("newest"),
            F.max(F.when(~batch.has_record(), sort_key)).alias("remaining"),
        )
        .join(corrected_df, list(PANEL_KEY), "left")
        .select(
            "period",
            "country_id",
            action.alias("action"),
            "remaining.record_id",
            *metric_columns
        )
    )


def bad_load_retraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back the March 2026 ``ministry_return`` load from Bronze and Silver, and report the effect on each month."""
    warehouse = Warehouse.scratch(spark)
    records = read_input(spark, data_dir, "bronze_production")
    bronze = warehouse.table(RAW_PANEL_TARGET, RAW_PRODUCTION)
    silver = SilverPanel(warehouse)
    run_concurrently(
        spark,
        lambda: bronze.adopt(records),
        lambda: silver.merge_current(records, RUN_TIME),
    )
    original_df = bronze.read()
    return build_retraction_report(
        original_df,
        retract_load(bronze, silver, FAULTY_LOAD, RUN_TIME).table.read(),
        FAULTY_LOAD,
    )
