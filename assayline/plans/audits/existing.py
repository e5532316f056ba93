"""Merge the output of both jobs into pre-existing catalog tables and report merge metrics."""

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayline.operators.ranges import range_partition_with_counts
from assayline.plans.bronze.tables import EXCHANGE_RATES
from assayline.plans.silver.tables import SILVER_PRODUCTION
from assayline.session import run_concurrently
from assayline.sources.catalog import CatalogTable, IncompatibleTableError
from assayline.sources.scratch import materialize
from assayline.sources.tables import Table, Warehouse

log = logging.getLogger(__name__)


def merge_and_measure(
    target: Table | CatalogTable, source: DataFrame, value: str
) -> DataFrame:
    """Merge a source with unique keys, unless the target is incompatible, and report metrics per series or country.

    The report contains the ``action`` (``merged`` or ``refused``), row counts before and after, and the post-merge
    distinct key count and mean of finite values. All metrics are computed by reading the target by its catalog name.
    """
    spark = target.spark
    entity_id = F.col(target.declaration.bucket_by).alias("entity_id")
    before_df = materialize(spark.table(target.name).groupBy(entity_id).count()).toDF(
        "entity_before", "rows_before"
    )
    try:
        target.merge(source, one_per_key=True)
        action = "merged"
    except IncompatibleTableError as error:
        log.warning("the merge is refused: %s", error)
        action = "refused"
    keys = target.declaration.keys
    row_count = F.col("copies")
    is_finite = F.abs(value) < float("inf")
    target_df = range_partition_with_counts(
        spark.table(target.name).select(*keys, value), keys
    )
    key_stats_df = target_df.groupBy(*keys).agg(
        F.sum(row_count).alias("rows"),
        F.sum(F.when(is_finite, row_count)).alias("finite_rows"),
        F.sum(F.when(is_finite, row_count * F.col(value))).alias("total"),
    )
    metrics = {
        "rows_after": F.sum("rows"),
        "distinct_keys": F.count("*"),
        "mean_value": F.sum("total") / F.sum("finite_rows"),
    }
    after_df = key_stats_df.groupBy(entity_id).agg(
        *[metric.alias(name) for name, metric in metrics.items()]
    )
    return after_df.join(
        before_df, F.col("entity_id").eqNullSafe(F.col("entity_before")), "left"
    ).select(
        F.lit(target.name.rpartition(".")[2]).alias("target"),
        "entity_id",
        F.lit(action).alias("action"),
        F.zeroifnull("rows_before").alias("rows_before"),
        *metrics,
    )


def merge_into_existing(
    warehouse: Warehouse,
    rates_df: DataFrame,
    rate_targets: list[str],
    silver_df: DataFrame,
    silver_targets: list[str],
) -> DataFrame:
    """Run ``merge_and_measure`` for each Bronze rate and Silver target. A refused merge does not stop the others."""
    merge_args = [
        *[
            (warehouse.target(name, EXCHANGE_RATES), rates_df, "valor_cambio")
            for name in rate_targets
        ],
        *[
            (warehouse.target(name, SILVER_PRODUCTION), silver_df, "production_bpd")
            for name in silver_targets
        ],
    ]
    reports = run_concurrently(
        warehouse.spark, *[partial(merge_and_measure, *args) for args in merge_args]
    )
    return reduce(DataFrame.union, reports)
