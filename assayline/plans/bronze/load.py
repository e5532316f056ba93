"""The series job: validate downloads, merge the accepted ones into Bronze and run the quality gate."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.operators.quality import Tally
from assayline.operators.rows import get_latest_per_key
from assayline.operators.skew import join_lookup
from assayline.plans.bronze.downloads import (
    validate_downloads,
    is_accepted,
    read_validated_downloads,
    read_downloads,
)
from assayline.plans.bronze.gate import evaluate_series_gate
from assayline.plans.bronze.tables import (
    EXCHANGE_RATES,
    RATE_KEY,
    REJECTED_DOWNLOADS,
    SERIES_GATE_RESULTS,
)
from assayline.session import run_concurrently
from assayline.settings import SERIES, SeriesSettings
from assayline.sources.catalog import CatalogTable
from assayline.sources.inputs import Source, read_input, resolve_source
from assayline.sources.scratch import materialize, staged, working_copies
from assayline.sources.tables import Table, Warehouse

log = logging.getLogger(__name__)

DEFAULT_TARGET = "exchange_rates"
DOWNLOAD_ORDER_COLUMNS = ("ingestion_timestamp", "download_id")


def extract_accepted_rates(validated_df: DataFrame) -> DataFrame:
    """Explode accepted downloads into one Bronze row per rate, keeping ``download_id``.

    The ingestion timestamp is the fetch time rather than the load time, so reloading produces identical rows.
    Exports leave gaps instead of forward-filling rates, so ``is_carried_forward`` is always false.
    """
    return validated_df.select(
        "series_id",
        F.inline("quotes"),
        "source_system",
        F.col("fetched_at").alias("ingestion_timestamp"),
        "source_url",
        "trust_tier",
        F.lit(False).alias("is_carried_forward"),
        "download_id",
    )


def get_latest_accepted_rates(validated_df: DataFrame) -> DataFrame:
    """Return one Bronze row per series and date, from the latest accepted download with a rate for that key."""
    return get_latest_per_key(
        extract_accepted_rates(validated_df), RATE_KEY, DOWNLOAD_ORDER_COLUMNS
    ).drop("download_id")


@dataclass(frozen=True)
class SeriesJobResult:
    """The output of a run: the target table, validated downloads, and quality gate results with their totals."""

    table: Table | CatalogTable
    downloads: DataFrame
    gate: DataFrame
    tally: Tally

    def approved(self) -> DataFrame:
        """Return the stored rows of series that pass every check and can be promoted to Silver."""
        passing_series = self.gate.filter("gate_passed").select("series_id").distinct()
        return join_lookup(
            self.table.read(), passing_series, ["series_id"], "left_semi"
        )

    def summary(self) -> DataFrame:
        """Summarize downloads, lines, gaps, stored rows, date range and gate result per fetched or stored series."""
        download_stats = self.downloads.groupBy("series_id").agg(
            F.count_if(is_accepted()).alias("downloads_accepted"),
            F.count_if(~is_accepted()).alias("downloads_refused"),
            F.sum("raw_rows").alias("raw_rows"),
            F.sum("gap_rows").alias("gaps_dropped"),
        )
        rates_by_series = self.table.read().groupBy("series_id")
        coverage = rates_by_series.agg(
            F.count("*").alias("stored_rows"),
            F.min("data_referencia").alias("first_date"),
            F.max("data_referencia").alias("last_date"),
        )
        gate_results = self.gate.groupBy("series_id").agg(
            F.bool_and("passed").alias("gate_passed")
        )
        return (
            download_stats.join(
                coverage.join(gate_results, "series_id"), "series_id", "full"
            )
            .fillna(0)
            .fillna(False)
        )


def run_series_job(
    warehouse: Warehouse,
    downloads: Source,
    catalog: Source,
    target: str = DEFAULT_TARGET,
    settings: SeriesSettings = SERIES,
    inherited: Source | None = None,
) -> SeriesJobResult:
    """Merge downloads into ``target`` and run the quality gate. Gate failures are reported but non-blocking.

    The target may be any compatible catalog table. If it does not exist, it is created and seeded with any legacy
    rows in ``inherited``. Rejected downloads are recorded in ``<target>_refusals`` and gate results in
    ``<target>_gate``. The merge runs twice so the gate can verify on the stored table that a replay adds no rows.
    """
    spark = warehouse.spark
    table = warehouse.target(target, EXCHANGE_RATES)
    validated_df, _ = run_concurrently(
        spark,
        lambda: materialize(
            validate_downloads(
                resolve_source(spark, downloads), resolve_source(spark, catalog)
            )
        ),
        lambda: (
            None if inherited is None else table.adopt(resolve_source(spark, inherited))
        ),
    )
    rejection_log = warehouse.log(
        f"{target}_refusals", REJECTED_DOWNLOADS, "fetched_at"
    )
    merged_once, _ = run_concurrently(
        spark,
        lambda: _merge_twice(table, get_latest_accepted_rates(validated_df)),
        lambda: rejection_log.append_unseen(validated_df.filter(~is_accepted())),
    )

    gate_table = warehouse.table(f"{target}_gate", SERIES_GATE_RESULTS)
    gate_table.overwrite(evaluate_series_gate(merged_once, table.read(), settings))
    tally = Tally.of(gate_table.read())
    if tally.failed:
        log.warning("%s: series that fail each check: %s", table.name, tally.failures)
    return SeriesJobResult(table, validated_df, gate_table.read(), tally)


def _merge_twice(table: Table | CatalogTable, rates: DataFrame) -> DataFrame:
    """Merge ``rates`` twice and return the snapshot taken after the first merge. Keys in ``rates`` must be unique."""
    with staged(rates) as source:
        table.merge(source, one_per_key=True)
        merged_once = table.snapshot()
        table.merge(source, one_per_key=True)
    return merged_once


def _run_series_job_from_inputs(
    spark: SparkSession, data_dir: str, later_run: bool
) -> SeriesJobResult:
    return run_series_job(
        Warehouse.scratch(spark),
        read_downloads(spark, data_dir),
        read_input(spark, data_dir, "series_catalog"),
        inherited=read_input(spark, data_dir, "bronze_exchange") if later_run else None,
    )


def bronze_exchange_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial load of downloaded CSV text into a Bronze table with a declared schema and quality gate."""
    return _run_series_job_from_inputs(spark, data_dir, later_run=False).table.read()


def bronze_exchange_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new downloads into a copy of the existing Bronze table."""
    table = Warehouse.scratch(spark).table(DEFAULT_TARGET, EXCHANGE_RATES)
    with working_copies():
        rates, _ = run_concurrently(
            spark,
            lambda: materialize(
                get_latest_accepted_rates(read_validated_downloads(spark, data_dir))
            ),
            lambda: table.adopt(read_input(spark, data_dir, "bronze_exchange")),
        )
        table.merge(rates, one_per_key=True)
    return table.read()


def bronze_exchange_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the seven quality checks per series on the merged Bronze table, including the idempotency check."""
    return _run_series_job_from_inputs(spark, data_dir, later_run=True).gate


def bronze_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lines read, gaps dropped, rows stored, date coverage and the gate result for each series in a run."""
    return _run_series_job_from_inputs(spark, data_dir, later_run=True).summary()


def bronze_approved_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merged Bronze rows of series that pass the quality gate and can be promoted."""
    return _run_series_job_from_inputs(spark, data_dir, later_run=True).approved()
