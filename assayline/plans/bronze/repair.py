"""Repair a Bronze table populated by append-only writes without constraints."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.operators import quality
from assayline.operators.quality import QualityCheck, Tally, any_null
from assayline.operators.skew import join_lookup
from assayline.plans.bronze.tables import EXCHANGE_RATES, RATE_KEY
from assayline.sources.inputs import read_input
from assayline.sources.scratch import materialize
from assayline.sources.tables import Table, Warehouse

REPAIRED_TARGET = "exchange_rates_repaired"
# Deduplication order: keep the latest row per key, breaking ties by the highest rate.
STORED_ORDER_COLUMNS = ("ingestion_timestamp", "valor_cambio")
CRITICAL_COLUMNS = ("data_referencia", "valor_cambio")
CATALOG_LINEAGE_COLUMNS = ("source_system", "source_url", "trust_tier")


def load_complete_series(rates: DataFrame, table: Table) -> DataFrame:
    """Overwrite the table with the series that have no ``NOT NULL`` violations, and report on every series."""
    required = sorted(table.declaration.required)
    validation_results = materialize(
        rates.groupBy("series_id")
        .agg(
            F.count("*").alias("rows_offered"),
            quality.count_null_rows(*required).alias("rows_violating"),
            F.concat_ws(
                ",",
                *[F.when(quality.count_null_rows(name) > 0, name) for name in required],
            ).alias("null_columns"),
        )
        .withColumn("accepted", F.col("rows_violating") == 0)
    )
    table.overwrite(
        join_lookup(
            rates, validation_results.filter("accepted"), ["series_id"], "left_semi"
        )
    )
    written_counts = (
        table.read().groupBy("series_id").agg(F.count("*").alias("rows_written"))
    )
    return validation_results.join(written_counts, "series_id", "left").fillna(
        0, "rows_written"
    )


def backfill_lineage(rates: DataFrame, catalog: DataFrame) -> DataFrame:
    """Fill missing lineage in Bronze rows from the catalog, and clear invalid carried-forward flags.

    Sources with the ``gap`` policy never forward-fill. Under any other policy the flag is unchanged, so a repair never
    causes a series to fail the quality gate. Missing ingestion timestamps cannot be restored.
    """
    lookup = catalog.select(
        "series_id", F.struct(*CATALOG_LINEAGE_COLUMNS, "gap_policy").alias("listed")
    )
    flag = F.when(F.col("listed.gap_policy") == "gap", False).otherwise(
        F.col("is_carried_forward")
    )
    updates = {
        name: F.coalesce(name, f"listed.{name}") for name in CATALOG_LINEAGE_COLUMNS
    } | {"is_carried_forward": flag}
    return (
        rates.join(lookup, "series_id", "left")
        .withColumns(updates)
        .select(rates.columns)
    )


@dataclass(frozen=True)
class RepairResult:
    """The repaired table, the quarantine table, and a report with one row per retained key."""

    table: Table
    set_aside: Table
    report: DataFrame


def repair_duplicates(
    warehouse: Warehouse,
    rates: DataFrame,
    target: str = REPAIRED_TARGET,
    catalog: DataFrame | None = None,
) -> RepairResult:
    """Deduplicate by series and date into ``target``, quarantining rows with no date or rate in ``<target>_set_aside``.

    Retained rows are unchanged unless a ``catalog`` is given to backfill their lineage. Raises ``GateError``
    if the written table has duplicate keys.
    """
    is_invalid = any_null(CRITICAL_COLUMNS)
    other_columns = [
        name for name in rates.columns if name not in (*RATE_KEY, *STORED_ORDER_COLUMNS)
    ]
    deduplicated_df = materialize(
        rates.filter(~is_invalid)
        .groupBy(*RATE_KEY)
        .agg(
            F.max(F.struct(*STORED_ORDER_COLUMNS, *other_columns)).alias("newest"),
            F.count("*").alias("copies"),
            (F.min("valor_cambio") != F.max("valor_cambio")).alias("values_differ"),
        )
        .select(*RATE_KEY, "newest.*", "copies", "values_differ")
    )
    quarantine = warehouse.table(
        f"{target}_set_aside",
        EXCHANGE_RATES.nullable("Bronze rows without a date or rate."),
    )
    quarantine.overwrite(rates.filter(is_invalid))
    table = warehouse.table(target, EXCHANGE_RATES)
    table.overwrite(
        (
            deduplicated_df
            if catalog is None
            else backfill_lineage(deduplicated_df, catalog)
        ),
        allow_nulls=True,
    )
    Tally.of(
        quality.evaluate_checks(
            table.read(),
            [QualityCheck("unique_key", quality.count_duplicate_rows(*RATE_KEY))],
        )
    ).enforce(table.name)
    report = deduplicated_df.select(
        *RATE_KEY, "valor_cambio", "ingestion_timestamp", "copies", "values_differ"
    )
    return RepairResult(table, quarantine, report)


def not_null_enforcement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load stored series into a table with ``NOT NULL`` constraints, rejecting the entire series on any violation."""
    table = Warehouse.scratch(spark).table("exchange_rates", EXCHANGE_RATES)
    return load_complete_series(read_input(spark, data_dir, "bronze_exchange"), table)


def bronze_duplicate_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicates caused by repeated appends to a Bronze table, leaving one row per key."""
    return repair_duplicates(
        Warehouse.scratch(spark), read_input(spark, data_dir, "bronze_exchange")
    ).report


def bronze_lineage_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated Bronze table with lineage backfilled and invalid carried-forward flags cleared."""
    rates = read_input(spark, data_dir, "bronze_exchange")
    catalog = read_input(spark, data_dir, "series_catalog")
    return repair_duplicates(
        Warehouse.scratch(spark), rates, catalog=catalog
    ).table.read()
