"""MERGE by key (update all columns, insert all columns), implemented with joins and windows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from assayline.operators.quality import any_null
from assayline.operators.ranges import range_partition
from assayline.operators.rows import get_latest_per_key
from assayline.operators.skew import find_hot_groups, join_lookup

LayoutTransform = Callable[[DataFrame], DataFrame]


class AmbiguousMergeError(ValueError):
    """Raised when multiple source rows match one target row, making the merge result undefined."""


def upsert(
    target: DataFrame, source: DataFrame, keys: Sequence[str], one_per_key: bool = False
) -> DataFrame:
    """Return ``target`` with ``source`` merged in. Matching source keys must be unique; see ``raise_on_conflicts``.

    Every matched target row is updated from its source row, so duplicate target keys are preserved. Unmatched
    target rows are kept and unmatched source rows are inserted. Keys containing a null never match.

    Uses a single full outer join. Spark cannot split that join for skew, so hot keys use a broadcast join instead.
    Set ``one_per_key`` if the source has unique keys, to exclude it from hot key detection.
    """
    source = source.select(*target.columns)
    is_hot = find_hot_groups(target if one_per_key else target.union(source), keys)
    if is_hot is None:
        return _apply_updates(target, _prepare_updates(source, keys), keys, "full")
    non_hot_df = _apply_updates(
        target.filter(~is_hot),
        _prepare_updates(source.filter(~is_hot), keys),
        keys,
        "full",
    )
    hot_source = source.filter(is_hot)
    return non_hot_df.union(
        _broadcast_upsert(
            target.filter(is_hot),
            hot_source,
            hot_source.dropDuplicates(list(keys)),
            keys,
        )
    )


def upsert_partitioned(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    partition_exprs: Sequence[Column],
    one_per_key: bool = False,
) -> DataFrame:
    """Like ``upsert``, but also cluster rows by output partition so that the write needs no further shuffle.

    ``partition_exprs`` define a row's output partition and must evaluate to the same values for matching rows.
    """
    source = source.select(*target.columns)
    is_hot = find_hot_groups(target if one_per_key else target.union(source), keys)
    if is_hot is None:
        return _merge_rows(
            *_union_and_partition(target, source, keys, partition_exprs),
            keys,
            target.columns,
        )
    non_hot_df = _merge_rows(
        *_union_and_partition(
            target.filter(~is_hot), source.filter(~is_hot), keys, partition_exprs
        ),
        keys,
        target.columns,
    )
    hot_source = source.filter(is_hot)
    return non_hot_df.union(
        _broadcast_upsert(
            target.filter(is_hot),
            hot_source,
            hot_source.dropDuplicates(list(keys)),
            keys,
        )
    )


def upsert_copartitioned(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert without a shuffle, for inputs partitioned by the same key column into the same number of partitions."""
    return _merge_rows(
        _union_with_source_flag(target, source.select(*target.columns)),
        Window.partitionBy(*keys),
        keys,
        target.columns,
    )


def _merge_rows(
    combined_df: DataFrame,
    key_window: WindowSpec,
    keys: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    source_first = key_window.orderBy(F.desc("_offered")).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    value_cols = [name for name in columns if name not in keys]
    is_matched = (
        F.first("_offered").over(source_first)
        & ~F.last("_offered").over(source_first)
        & ~any_null(keys)
    )
    source_values = [
        F.first(name).over(source_first).alias(f"_new_{name}") for name in value_cols
    ]
    update_exprs = {
        name: F.when(F.col("_matched"), F.col(f"_new_{name}")).otherwise(F.col(name))
        for name in value_cols
    }
    flagged_df = combined_df.select("*", is_matched.alias("_matched"), *source_values)
    return (
        flagged_df.filter(~(F.col("_matched") & F.col("_offered")))
        .withColumns(update_exprs)
        .select(*columns)
    )


def upsert_latest_partitioned(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    partition_exprs: Sequence[Column],
    recency: Sequence[str],
) -> DataFrame:
    """Return the latest row from either side for each source key (null-safe), plus all unmatched target rows.

    Rows are clustered as in ``upsert_partitioned``. Hot keys are reduced to their latest row before any shuffle.
    """
    source = source.select(*target.columns)
    is_hot = find_hot_groups(target.union(source), keys)
    if is_hot is None:
        return _upsert_latest_partitioned(
            target, source, keys, partition_exprs, recency
        )
    latest_hot_source = get_latest_per_key(source.filter(is_hot), keys, recency)
    matched_df, unmatched_df = split_by_keys(
        target.filter(is_hot), latest_hot_source, keys, is_small=True
    )
    non_hot_df = _upsert_latest_partitioned(
        target.filter(~is_hot), source.filter(~is_hot), keys, partition_exprs, recency
    )
    return non_hot_df.union(unmatched_df).union(
        get_latest_per_key(matched_df.union(latest_hot_source), keys, recency)
    )


def _upsert_latest_partitioned(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    partition_exprs: Sequence[Column],
    recency: Sequence[str],
) -> DataFrame:
    combined_df, key_window = _union_and_partition(
        target, source, keys, partition_exprs
    )
    latest_first = key_window.orderBy(*[F.desc_nulls_last(name) for name in recency])
    unbounded_window = latest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    should_keep = (F.row_number().over(latest_first) == 1) | ~F.max("_offered").over(
        unbounded_window
    )
    return (
        combined_df.withColumn("_stays", should_keep)
        .filter("_stays")
        .select(*target.columns)
    )


def _union_and_partition(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    partition_exprs: Sequence[Column],
) -> tuple[DataFrame, WindowSpec]:
    """Return the union of both inputs, range-partitioned by output partition and key, and a per-key window."""
    partition_cols = {
        f"_level_{depth}": expr for depth, expr in enumerate(partition_exprs)
    }
    return range_partition(
        _union_with_source_flag(target, source).withColumns(partition_cols),
        [*partition_cols, *keys],
    ), Window.partitionBy(*partition_cols, *keys)


def _union_with_source_flag(target: DataFrame, source: DataFrame) -> DataFrame:
    return target.withColumn("_offered", F.lit(False)).unionByName(
        source.withColumn("_offered", F.lit(True))
    )


def upsert_small_source(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    arrange: LayoutTransform | None = None,
) -> DataFrame:
    """Upsert without shuffling the target, for a source known to be small enough to broadcast.

    ``arrange`` is applied only to inserted rows, since existing rows keep the target's partitioning.
    """
    source = source.select(*target.columns)
    return _broadcast_upsert(target, source, source, keys, arrange)


def _broadcast_upsert(
    target: DataFrame,
    source: DataFrame,
    source_subset: DataFrame,
    keys: Sequence[str],
    arrange: LayoutTransform | None = None,
) -> DataFrame:
    """Upsert by broadcasting ``source_subset``, which must be small and contain every source key."""
    matched_keys_df = (
        target.select(*keys)
        .join(F.broadcast(source_subset.select(*keys)), list(keys), "left_semi")
        .distinct()
    )
    inserted_df = source.join(
        F.broadcast(matched_keys_df), list(keys), "left_anti"
    ).select(*target.columns)
    updated_df = _apply_updates(
        target, F.broadcast(_prepare_updates(source_subset, keys)), keys, "left"
    )
    return updated_df.union(arrange(inserted_df) if arrange else inserted_df)


def _prepare_updates(source: DataFrame, keys: Sequence[str]) -> DataFrame:
    source_values = [
        F.col(name).alias(f"_new_{name}") for name in source.columns if name not in keys
    ]
    return source.select(*keys, F.lit(True).alias("_offered"), *source_values)


def _apply_updates(
    target: DataFrame, updates_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    update_exprs = {
        name: F.when(F.col("_offered"), F.col(f"_new_{name}")).otherwise(F.col(name))
        for name in target.columns
        if name not in keys
    }
    return (
        target.join(updates_df, list(keys), how)
        .withColumns(update_exprs)
        .select(*target.columns)
    )


def split_by_keys(
    target: DataFrame, source: DataFrame, keys: Sequence[str], is_small: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Split the target into rows that match a source key (null-safe) and rows that do not. Keys need not be unique.

    Set ``is_small`` if the source is small enough to broadcast, which avoids shuffling the target.
    """
    join_key = F.struct(*keys).alias("_key")
    keyed_df = target.select("*", join_key)
    source_keys_df = source.select(join_key)
    if is_small:
        return tuple(
            keyed_df.join(F.broadcast(source_keys_df), "_key", how).drop("_key")
            for how in ("left_semi", "left_anti")
        )
    flagged_df = join_lookup(
        keyed_df,
        source_keys_df.distinct().withColumn("_offered", F.lit(True)),
        ["_key"],
        "left",
    )
    return tuple(
        flagged_df.filter(predicate("_offered")).select(target.columns)
        for predicate in (F.isnotnull, F.isnull)
    )


def plan_merge_actions(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``source_rows``, ``target_rows`` and ``action`` (insert, update or conflict) for each source key."""
    keys = list(keys)
    source_counts_df = source.groupBy(keys).agg(F.count("*").alias("source_rows"))
    target_counts_df = target.groupBy(keys).agg(F.count("*").alias("target_rows"))
    action = (
        F.when(F.col("target_rows") == 0, "insert")
        .when(F.col("source_rows") == 1, "update")
        .otherwise("conflict")
    )
    return (
        source_counts_df.join(target_counts_df, keys, "left")
        .fillna(0, "target_rows")
        .withColumn("action", action)
    )


def raise_on_conflicts(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> None:
    """Raise ``AmbiguousMergeError`` if a duplicate source key matches the target."""
    conflict = (
        plan_merge_actions(target, source, keys)
        .filter(F.col("action") == "conflict")
        .first()
    )
    if conflict is not None:
        formatted_key = ", ".join(f"{name}={conflict[name]}" for name in keys)
        raise AmbiguousMergeError(
            f"{conflict.source_rows} source rows match the stored key {formatted_key}"
        )
