"""Data skew handling for hot groups: keys with so many rows that their shuffle task would become a straggler."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Session config key and default for the row count above which a group is worth splitting.
HOT_GROUP_ROWS = "spark.assayline.hotGroupRows"
_DEFAULT_HOT_GROUP_ROWS = "100000"
_SAMPLED_ROWS_PER_HOT_GROUP = 100
# Pruning a group is much cheaper than splitting it, so it starts at this fraction of the threshold.
_PRUNING_SIZE_FACTOR = 0.2

MAX_BROADCAST_BYTES = 32 << 20
# Per-row overhead in a broadcast hash table, excluding the row's values.
_ROW_OVERHEAD_BYTES = 48


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def find_hot_groups(
    df: DataFrame, keys: Sequence[str], size_factor: float = 1
) -> Column | None:
    """Return a predicate matching hot keys, or None if there are none. The predicate never evaluates to null.

    A group is hot if it exceeds both the row threshold and half the average shuffle partition size, so there are
    fewer than two per partition. Sizes are estimated from a sample, which may affect the plan but never the result.
    The predicate lists string key values explicitly, so that scans can skip row groups that do not contain them.
    """
    key_hash = F.xxhash64(*keys)
    max_groups = 2 * get_shuffle_partitions(df)
    string_keys = [
        name for name, dtype in df.dtypes if name in keys and dtype == "string"
    ]
    row_threshold = size_factor * int(
        df.sparkSession.conf.get(HOT_GROUP_ROWS, _DEFAULT_HOT_GROUP_ROWS)
    )
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_GROUP / row_threshold)
    sample_df = df.select(F.struct(key_hash, *string_keys).alias("group")).sample(
        fraction, seed=0
    )
    counts_df = (
        sample_df.rollup("group")
        .count()
        .filter(F.col("count") > row_threshold * fraction)
    )
    # The rollup's grand total, whose group is null, has the highest count.
    top_groups = counts_df.orderBy(F.desc("count")).take(max_groups + 1)
    hot_groups = [
        group
        for group, count in top_groups
        if group is not None and count * max_groups > top_groups[0]["count"]
    ]
    if not hot_groups:
        return None
    value_filters = [
        _null_safe_isin(name, {group[name] for group in hot_groups})
        for name in string_keys
    ]
    hash_filters = (
        []
        if len(keys) == len(string_keys) == 1
        else [key_hash.isin([group[0] for group in hot_groups])]
    )
    return reduce(and_, value_filters + hash_filters)


def _null_safe_isin(column: str, values: set[str | None]) -> Column:
    is_listed = F.isnotnull(column) & F.col(column).isin(sorted(values - {None}))
    return is_listed | F.isnull(column) if None in values else is_listed


def prune_hot_groups(
    df: DataFrame, keys: Sequence[str], prune: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``prune`` to hot groups to reduce skew before a shuffle by ``keys``.

    ``prune`` should drop rows that the caller would discard after the shuffle anyway, without moving a whole group
    to one partition. All other groups pass through unchanged and avoid its cost.
    """
    is_hot = find_hot_groups(df, keys, _PRUNING_SIZE_FACTOR)
    return (
        df
        if is_hot is None
        else df.filter(~is_hot).union(prune(df.filter(is_hot)).select(df.columns))
    )


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join ``df`` to a lookup table of any size that has one row per join key found in ``df``.

    Hot keys use a broadcast join to avoid shuffling their rows; the partition count bounds the broadcast size.
    Adaptive query execution also splits skewed keys, but only above a byte threshold that duplicate rows are slow
    to reach because they compress very well.
    """
    keys, is_hot = list(keys), find_hot_groups(df, keys)
    if is_hot is None:
        return df.join(lookup_df, keys, how)
    hot_joined_df = df.filter(is_hot).join(
        F.broadcast(lookup_df.filter(is_hot).dropna(subset=keys)), keys, how
    )
    return df.filter(~is_hot).join(lookup_df, keys, how).union(hot_joined_df)


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the in-memory broadcast size of ``df`` from a full scan."""
    row_bytes = F.octet_length(F.to_json(F.struct("*"))) + _ROW_OVERHEAD_BYTES
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint if the estimated size is at most ``max_bytes``. The input should be cheap to read twice."""
    return F.broadcast(df) if estimate_size_bytes(df) <= max_bytes else df


def join_salted(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str,
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Join ``df`` to a narrow static lookup table without hot key detection, for inputs such as streams.

    A lookup table of at most ``max_bytes`` is broadcast. A larger one is replicated for a few salt values, and each
    key's rows in ``df`` are distributed across those salts.
    """
    if estimate_size_bytes(lookup_df) <= max_bytes:
        return df.join(F.broadcast(lookup_df), key, how)
    num_salts = max(1, int(get_shuffle_partitions(df) ** 0.5))
    salt_col = f"_salt_of_{key}"
    replicated_df = lookup_df.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    salted_df = df.withColumn(salt_col, F.spark_partition_id() % num_salts)
    return salted_df.join(replicated_df.hint("merge"), [key, salt_col], how).drop(
        salt_col
    )
