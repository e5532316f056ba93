"""Merge raw batches into working copies of the stored tables, with conflict reports and idempotency checks."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.operators.quality import any_null
from assayline.operators.ranges import range_partition_with_counts
from assayline.operators.rows import get_latest_per_key
from assayline.operators.upsert import AmbiguousMergeError, plan_merge_actions
from assayline.plans.bronze.tables import EXCHANGE_RATES, RATE_KEY
from assayline.plans.rates.feed import read_rates
from assayline.plans.silver.panel import RECORD_ORDER_COLUMNS
from assayline.plans.silver.tables import RAW_PRODUCTION
from assayline.sources.declarations import Declaration
from assayline.sources.inputs import read_input
from assayline.sources.scratch import staged
from assayline.sources.tables import Table, Warehouse

log = logging.getLogger(__name__)

RAW_PANEL_TARGET = "production_raw"

BARE_RATES = Declaration(
    comment="Daily exchange rates without their publishers' lineage.",
    columns="""
        series_id           STRING    NOT NULL COMMENT 'Merge key: the series',
        data_referencia     DATE               COMMENT 'Merge key: the day quoted',
        valor_cambio        DOUBLE             COMMENT 'Local currency per dollar',
        ingestion_timestamp TIMESTAMP          COMMENT 'When the rate was received'
    """,
    keys=RATE_KEY,
    partitioning=EXCHANGE_RATES.partitioning,
    bucket_by="series_id",
)


def deduplicate_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision per key. Keys containing nulls never match, so each distinct such record is kept."""
    keys = RAW_PRODUCTION.keys
    keyed_df = revisions.withColumn(
        "unkeyed_record", F.when(any_null(keys), F.col("record_id"))
    )
    return get_latest_per_key(
        keyed_df, [*keys, "unkeyed_record"], RECORD_ORDER_COLUMNS
    ).drop("unkeyed_record")


def revise_raw_panel(
    warehouse: Warehouse,
    revisions: DataFrame,
    inherited: DataFrame | None = None,
    target: str = RAW_PANEL_TARGET,
) -> Table:
    """Upsert revisions into the raw panel ``target``, seeding it from ``inherited`` if it does not exist."""
    table = warehouse.table(target, RAW_PRODUCTION)
    if inherited is not None:
        table.adopt(inherited)
    with staged(deduplicate_revisions(revisions)) as source:
        table.merge(source, one_per_key=True)
    return table


def merge_if_allowed(table: Table, batch: DataFrame) -> DataFrame:
    """Merge a batch unless it has key conflicts. In either case, return the planned actions with ``merge_allowed``."""
    actions = plan_merge_actions(table.read(), batch, table.declaration.keys)
    try:
        table.merge(batch)
    except AmbiguousMergeError as error:
        log.warning("the merge into %s is refused: %s", table.name, error)
        return actions.withColumn("merge_allowed", F.lit(False))
    return actions.withColumn("merge_allowed", F.lit(True))


def verify_idempotent_replay(table: Table, source: DataFrame) -> DataFrame:
    """Merge rates with unique keys into a table twice, and compare the three table snapshots per series.

    Snapshots are compared by counting identical rows, because a join on duplicate keys would be many-to-many.
    Identical rows from different snapshots are in different files, so they are shuffled before being counted.
    """
    snapshots = [table.read()]
    for _ in range(2):
        table.merge(source, one_per_key=True)
        snapshots.append(table.read())
    count_columns = ["rows_before", "rows_after_first", "rows_after_second"]
    before, after_first, after_second = (
        df.withColumn("state", F.lit(i)) for i, df in enumerate(snapshots)
    )

    def sum_positive_diff(left: str, right: str) -> Column:
        return F.sum(F.greatest(F.col(left) - F.col(right), F.lit(0)))

    def count_snapshot_rows(snapshot_index: int) -> Column:
        return F.sum(
            F.when(F.col("state") == snapshot_index, F.col("copies")).otherwise(0)
        )

    totals = [F.sum(name).alias(name) for name in count_columns]
    return (
        range_partition_with_counts(
            before.union(after_first).union(after_second), [*RATE_KEY, "valor_cambio"]
        )
        .groupBy(*table.declaration.schema.names)
        .agg(
            *[
                count_snapshot_rows(i).alias(name)
                for i, name in enumerate(count_columns)
            ]
        )
        .groupBy(*RATE_KEY, "valor_cambio")
        .agg(
            *totals,
            sum_positive_diff("rows_after_second", "rows_after_first").alias(
                "replay_changed"
            ),
        )
        .groupBy("series_id")
        .agg(
            *totals,
            sum_positive_diff("rows_before", "rows_after_first").alias(
                "values_changed"
            ),
            F.sum("replay_changed").alias("replay_changed"),
        )
    )


def _create_working_copy(
    spark: SparkSession, data_dir: str, name: str, declaration: Declaration
) -> Table:
    table = Warehouse.scratch(spark).table(name, declaration)
    table.adopt(read_input(spark, data_dir, name))
    return table


def upsert_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a batch of revisions into the raw panel by period and country, updating or inserting all columns."""
    records, revisions = (
        read_input(spark, data_dir, name)
        for name in ("bronze_production", "production_revisions")
    )
    return revise_raw_panel(
        Warehouse.scratch(spark), revisions, inherited=records
    ).read()


def upsert_conflict_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which keys in a raw batch would cause an insert, an update or an ambiguous merge."""
    table = _create_working_copy(spark, data_dir, "bronze_production", RAW_PRODUCTION)
    return merge_if_allowed(table, read_input(spark, data_dir, "production_revisions"))


def upsert_replay_proof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the quote feed into the stored series twice to verify that the merge is idempotent."""
    table = _create_working_copy(spark, data_dir, "bronze_exchange", BARE_RATES)
    rates = read_rates(spark, data_dir).withColumnRenamed(
        "received_at", "ingestion_timestamp"
    )
    with staged(BARE_RATES.select_from(rates)) as source:
        return verify_idempotent_replay(table, source)
