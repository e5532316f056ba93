"""Run successive Silver releases, continuing to serve the last approved table when a run fails the gate."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.plans.silver.load import PanelJobResult, SilverPanel
from assayline.plans.silver.quarantine import CLEAN, classify_records
from assayline.plans.silver.revisions import apply_revisions
from assayline.settings import RUN_TIME
from assayline.sources.declarations import Declaration
from assayline.sources.inputs import read_input
from assayline.sources.scratch import staged
from assayline.sources.tables import Warehouse

_RELEASES = Declaration(
    comment="How each run ended, and what readers saw after it.",
    columns="""
        run INT, candidate_rows BIGINT, failed_checks ARRAY<STRING>, released BOOLEAN,
        serving_run INT, served_rows BIGINT, served_total_bpd DOUBLE
    """,
)


def run_releases(
    silver: SilverPanel, runs: Sequence[tuple[str, DataFrame]]
) -> DataFrame:
    """Write and validate a release candidate for each ``(run_time, records)`` pair.

    Run times must be distinct, and each run's records must have valid, unique keys. Serving metrics are read from
    the approved view after each run and are null until the first release.
    """
    run_numbers = {run_time: number for number, (run_time, _) in enumerate(runs, 1)}
    reports = []
    for run_time, records in runs:
        silver.replace_all(records, run_time)
        result = silver.gate()
        served_run_time, *served_metrics = _get_served_metrics(result)
        gate_summary = (
            result.details.total_rows,
            result.details.failed_checks,
            result.is_promoted,
        )
        reports.append(
            _RELEASES.row(
                result.table.spark,
                [
                    run_numbers[run_time],
                    *gate_summary,
                    run_numbers.get(served_run_time),
                    *served_metrics,
                ],
            )
        )
    return reduce(DataFrame.union, reports)


def _get_served_metrics(result: PanelJobResult) -> Sequence:
    if not result.table.spark.catalog.tableExists(result.approved_view):
        return None, None, None
    approved_df = result.table.spark.table(result.approved_view)
    return approved_df.agg(
        F.max("silver_timestamp"), F.count("*"), F.sum("production_bpd_filled")
    ).first()


def _filter_clean_records(records: DataFrame) -> DataFrame:
    return (
        classify_records(records)
        .filter(F.col("status") == CLEAN)
        .select(records.columns)
    )


def silver_release_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three daily releases of the clean records: unrevised, with all revisions, and with clean revisions only."""
    records, revisions = (
        read_input(spark, data_dir, name)
        for name in ("bronze_production", "production_revisions")
    )
    run_times = [
        (datetime.fromisoformat(RUN_TIME) + timedelta(days=offset)).isoformat()
        for offset in range(3)
    ]
    with staged(_filter_clean_records(records)) as clean_records, staged(
        _filter_clean_records(revisions)
    ) as clean_revisions:
        sources = [
            clean_records,
            apply_revisions(clean_records, revisions),
            apply_revisions(clean_records, clean_revisions),
        ]
        return run_releases(
            SilverPanel(Warehouse.scratch(spark)), list(zip(run_times, sources))
        )
