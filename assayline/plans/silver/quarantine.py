"""Apply the Silver gate rules at row level, quarantining invalid records so the load can continue."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.functions.periods import is_period
from assayline.operators.ordered import OrderedGroups, lead
from assayline.operators.quality import any_null
from assayline.plans.silver.panel import (
    PANEL_KEY,
    RECORD_ORDER_COLUMNS,
    with_production,
)
from assayline.plans.silver.tables import RAW_PRODUCTION
from assayline.settings import PANEL, PanelSettings
from assayline.sources.inputs import read_input
from assayline.sources.scratch import staged
from assayline.sources.tables import Table, Warehouse

CLEAN = "clean"

CLEAN_RECORDS = replace(
    RAW_PRODUCTION,
    comment="The newest record of each country and month, if it meets the rules of the Silver gate.",
    columns=f"{RAW_PRODUCTION.columns}, production_bpd DOUBLE COMMENT 'The value in barrels a day'",
    bucket_by=None,
)

QUARANTINED_RECORDS = replace(
    CLEAN_RECORDS,
    comment="Production records that were set aside.",
    columns=f"{CLEAN_RECORDS.columns}, status STRING NOT NULL COMMENT 'The first rule that the record breaks'",
    keys=("record_id",),
)


def classify_records(records: DataFrame, settings: PanelSettings = PANEL) -> DataFrame:
    """Return distinct records with ``production_bpd`` and ``status`` (the first rule violated, or ``clean``).

    Within a key, the next record in ingestion order identifies both duplicate and superseded rows, so the two
    checks share one shuffle.
    """
    next_record_id = F.col("successor")
    production_bpd = F.col("production_bpd")
    status = (
        F.when(any_null(PANEL_KEY), "null_key")
        .when(~is_period(F.col("period")), "bad_period")
        .when(next_record_id.isNotNull(), "superseded")
        .when(F.isnull("source"), "null_source")
        .when(production_bpd < settings.min_bpd, "negative")
        .when(production_bpd > settings.max_bpd, "too_large")
        .otherwise(CLEAN)
    )
    with_next_df = (
        OrderedGroups.of_any_size(records, PANEL_KEY, RECORD_ORDER_COLUMNS)
        .measure(successor=lead("record_id"))
        .rows()
    )
    deduplicated_df = with_next_df.filter(
        ~next_record_id.eqNullSafe(F.col("record_id"))
    )
    return (
        with_production(deduplicated_df, settings)
        .withColumn("status", status)
        .drop("successor")
    )


def quarantine_records(
    warehouse: Warehouse,
    records: DataFrame,
    target: str = "production_records",
    settings: PanelSettings = PANEL,
) -> tuple[Table, Table]:
    """Write distinct records to ``target`` if clean, otherwise to ``<target>_quarantine``, and return both tables."""
    clean_table = warehouse.table(target, CLEAN_RECORDS)
    quarantine_table = warehouse.table(f"{target}_quarantine", QUARANTINED_RECORDS)
    with staged(classify_records(records, settings)) as classified_df:
        quarantine_table.overwrite(classified_df.filter(F.col("status") != CLEAN))
        clean_table.overwrite(classified_df.filter(F.col("status") == CLEAN))
    return clean_table, quarantine_table


def silver_row_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Separate clean production records from those that would fail the Silver gate, with the rejection reason."""
    clean_table, quarantine_table = quarantine_records(
        Warehouse.scratch(spark), read_input(spark, data_dir, "bronze_production")
    )
    combined_df = (
        clean_table.read()
        .withColumn("status", F.lit(CLEAN))
        .unionByName(quarantine_table.read())
    )
    return combined_df.select(
        "record_id", "period", "country_id", "production_bpd", "status"
    )
