"""Range partitioning sized by data volume, so that each task's sort or aggregation fits in memory.

Adaptive query execution cannot do this: it never exceeds the session's shuffle partition count, and it sizes
partitions by their compressed bytes.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StructType,
    TimestampType,
)

from assayline.operators.skew import prune_hot_groups

# Session config key and default for the target uncompressed bytes per task.
TASK_BYTES = "spark.assayline.taskBytes"
_DEFAULT_TASK_BYTES = str(64 << 20)
# Minimum data size that justifies using another core.
_MIN_TASK_BYTES = 1 << 20

_FIXED_WIDTH_TYPES = (BooleanType, DateType, NumericType, TimestampType)


def row_bytes(schema: StructType) -> Column:
    """Estimate the in-memory size, in bytes, of a row with this schema."""
    string_cols = [
        F.col(f.name).cast("string")
        for f in schema
        if not isinstance(f.dataType, _FIXED_WIDTH_TYPES)
    ]
    return sum(
        (F.zeroifnull(F.octet_length(column)) for column in string_cols),
        F.lit(12 * len(schema)),
    )


def estimate_num_partitions(df: DataFrame) -> int:
    """Estimate the required number of partitions by scanning the input once."""
    spark = df.sparkSession
    total_bytes = df.agg(F.sum(row_bytes(df.schema))).first()[0] or 0
    min_partitions = min(
        spark.sparkContext.defaultParallelism, total_bytes // _MIN_TASK_BYTES + 1
    )
    return max(
        min_partitions,
        math.ceil(total_bytes / int(spark.conf.get(TASK_BYTES, _DEFAULT_TASK_BYTES))),
    )


def range_partition(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition by ``keys``, so that later windows and aggregations on them need no further shuffle.

    The input should be cheap to rescan. Adjacent rows stay together and compress better than with hash partitioning.
    """
    return df.repartitionByRange(estimate_num_partitions(df), *keys)


def range_partition_with_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like ``range_partition``, but pre-aggregate identical rows of hot keys. ``copies`` holds each row's count."""

    def aggregate_duplicates(hot_df: DataFrame) -> DataFrame:
        return hot_df.groupBy(df.columns).agg(F.sum("copies").alias("copies"))

    return range_partition(
        prune_hot_groups(
            df.withColumn("copies", F.lit(1).cast("long")), keys, aggregate_duplicates
        ),
        keys,
    )
