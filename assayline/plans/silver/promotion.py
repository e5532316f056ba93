"""Recover from a failed quality gate by quarantining invalid records and promoting a table built from the rest."""

from pyspark.sql import DataFrame, SparkSession

from assayline.plans.silver.load import DEFAULT_TARGET, PanelJobResult, SilverPanel
from assayline.plans.silver.quarantine import quarantine_records
from assayline.settings import PANEL, RUN_TIME, PanelSettings
from assayline.sources.inputs import read_input
from assayline.sources.tables import Warehouse


def promote_clean_records(
    warehouse: Warehouse,
    records: DataFrame,
    run_time: str,
    target: str = DEFAULT_TARGET,
    settings: PanelSettings = PANEL,
) -> PanelJobResult:
    """Rebuild ``target`` from clean records and run the gate. Rejected records go to ``<target>_records_quarantine``.

    A month is omitted if its latest record is quarantined. The table can still fail the volume, regime and change
    coverage checks.
    """
    clean_table, _ = quarantine_records(
        warehouse, records, f"{target}_records", settings
    )
    silver = SilverPanel(warehouse, target, settings)
    silver.replace_all(clean_table.read(), run_time)
    return silver.gate()


def silver_clean_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approved Silver rows after quarantining invalid records, or no rows if the gate still fails."""
    result = promote_clean_records(
        Warehouse.scratch(spark),
        read_input(spark, data_dir, "bronze_production"),
        RUN_TIME,
    )
    return (
        spark.table(result.approved_view)
        if result.is_promoted
        else result.table.read().limit(0)
    )
