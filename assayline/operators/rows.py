"""Top-N selection, deduplication and helpers for expensive per-row computation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the per-group limit in each task before the shuffle (for ``n`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so no single task receives all of a very large group.
    """
    ranked_df = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked_df.filter(F.col(rank_col) <= n)


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], recency: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to the ``recency`` columns, treating nulls as oldest."""
    return top_n_per_group(
        df, keys, [F.desc_nulls_last(name) for name in recency], 1, "_age"
    ).drop("_age")


def get_latest_per_step(
    df: DataFrame, keys: Sequence[str], step_col: str, recency: Sequence[str]
) -> DataFrame:
    """Like ``get_latest_per_key`` on ``keys`` and a non-null ``step_col``, but shuffled by ``keys`` only.

    The result is sorted by step, so later windows and aggregations on those keys need no further shuffle or sort.
    Pass raw data through ``prune_hot_groups`` first.
    """
    next_step = F.lead(step_col).over(
        Window.partitionBy(*keys).orderBy(step_col, *recency)
    )
    return (
        df.withColumn("_is_newest", ~next_step.eqNullSafe(F.col(step_col)))
        .filter("_is_newest")
        .drop("_is_newest")
    )


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns while blocking predicate pushdown, so that later filters do not recompute them.

    Spark inlines a projected expression into every filter that references it, but does not do so through a
    generator. Filters on the other columns are still pushed down to the scan.
    """
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*[expr.alias(name) for name, expr in columns.items()]))
        ),
    )


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan to the default parallelism if it has fewer partitions. Larger scans are not shuffled."""
    min_partitions = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(min_partitions)
        if df.rdd.getNumPartitions() < min_partitions
        else df
    )
