"""Skew-tolerant window measures over groups of any size.

A Spark window processes each group in a single task, which is too slow when one country or one quote accounts for
a large share of a raw table. These hot groups are detected by sampling and split into consecutive blocks. Each
block is processed by its own task and gets its cross-block state from one summary row per block. The results
match those of a plain window, which is used for all other groups.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from assayline.operators.skew import find_hot_groups, get_shuffle_partitions
from assayline.operators.timeline import next_known, previous_known
from assayline.sources.scratch import materialize


@dataclass(frozen=True)
class WindowMeasure:
    """A window expression together with the three steps that extend it across blocks.

    ``summary`` and ``combine`` may reference ``_position`` (the row number within the block) and ``_size`` (the
    block's row count).
    """

    within: Callable[[WindowSpec], Column]
    summary: Column
    carry: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def lag(column: str, offset: int = 1) -> WindowMeasure:
    """Build a measure for the value ``offset`` rows before the current row."""
    position = F.col("_position")
    tail = F.when(
        position > F.col("_size") - offset,
        F.struct(position, F.col(column).alias("value")),
    )
    return WindowMeasure(
        within=F.lag(column, offset).over,
        summary=F.sort_array(F.collect_list(tail))["value"],
        carry=lambda tails, window: F.flatten(
            F.collect_list(tails).over(window.rowsBetween(-offset, -1))
        ),
        combine=lambda local, carried: F.when(position > offset, local).otherwise(
            F.try_element_at(carried, position - offset - 1)
        ),
    )


def lead(column: str) -> WindowMeasure:
    """Build a measure for the value in the next row."""
    return WindowMeasure(
        within=F.lead(column).over,
        summary=F.min_by(column, "_position"),
        carry=lambda first_values, window: F.lead(first_values).over(window),
        combine=lambda local, carried: F.when(
            F.col("_position") < F.col("_size"), local
        ).otherwise(carried),
    )


def previous_non_null(column: str) -> WindowMeasure:
    """Build a measure for the nearest non-null value before the current row."""
    value = F.col(column)
    last = F.max_by(value, F.when(value.isNotNull(), F.col("_position")))
    return WindowMeasure(
        lambda window: previous_known(value, window), last, previous_known, F.coalesce
    )


def next_non_null(column: str) -> WindowMeasure:
    """Build a measure for the nearest non-null value after the current row."""
    value = F.col(column)
    first = F.min_by(value, F.when(value.isNotNull(), F.col("_position")))
    return WindowMeasure(
        lambda window: next_known(value, window), first, next_known, F.coalesce
    )


def running_count(condition: Column) -> WindowMeasure:
    """Build a measure that counts rows matching ``condition``, up to and including the current row."""
    return WindowMeasure(
        within=lambda window: F.count_if(condition).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        summary=F.count_if(condition),
        carry=lambda counts, window: F.sum(counts).over(window) - counts,
        combine=lambda local, carried: local + carried,
    )


def total_count(condition: Column) -> WindowMeasure:
    """Build a measure that counts rows matching ``condition`` across the whole group."""
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return WindowMeasure(
        within=lambda window: F.count_if(condition).over(
            window.rowsBetween(*unbounded_frame)
        ),
        summary=F.count_if(condition),
        carry=lambda counts, window: F.sum(counts).over(
            window.rowsBetween(*unbounded_frame)
        ),
        combine=lambda _, total: total,
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` (null counts as a value) and ordered by ``order`` (nulls first).

    Rows that tie on both must have identical values in the measured columns. Use the constructor for groups known
    to be small (``short``), and ``of_any_size`` otherwise.
    """

    short: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    blocks: DataFrame | None = None

    @classmethod
    def of_any_size(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "OrderedGroups":
        """Detect hot groups and range-partition them into blocks."""
        is_hot = find_hot_groups(df, keys)
        if is_hot is None:
            return cls(df, keys, order)
        # Break ties by input partition ID so that even identical rows are spread across blocks.
        blocks_df = (
            df.filter(is_hot)
            .withColumn("_block", F.spark_partition_id())
            .repartitionByRange(get_shuffle_partitions(df), *keys, *order, "_block")
            .withColumn("_block", F.spark_partition_id())
        )
        return cls(df.filter(~is_hot), keys, order, blocks_df)

    def measure(self, **measures: WindowMeasure) -> "OrderedGroups":
        """Add one column per measure."""
        window = Window.partitionBy(*self.keys).orderBy(*self.order)
        short_df = self.short.withColumns(
            {name: measure.within(window) for name, measure in measures.items()}
        )
        return replace(
            self,
            short=short_df,
            blocks=None if self.blocks is None else self._measure_blocks(measures),
        )

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "OrderedGroups":
        """Apply a row-wise transformation. ``func`` must pass through any columns it does not recognise."""
        return replace(
            self,
            short=func(self.short),
            blocks=None if self.blocks is None else func(self.blocks),
        )

    def rows(self) -> DataFrame:
        """Return all rows with the columns added so far."""
        return (
            self.short
            if self.blocks is None
            else self.short.unionByName(self.blocks.drop("_block"))
        )

    def _measure_blocks(self, measures: dict[str, WindowMeasure]) -> DataFrame:
        block_window = Window.partitionBy(*self.keys, "_block")
        within_block = block_window.orderBy(*self.order)
        across_blocks = Window.partitionBy(*self.keys).orderBy("_block")
        local_exprs = {
            name: measure.within(within_block) for name, measure in measures.items()
        }
        # Materialize the blocks: they are read twice, and range boundaries are resampled each time a plan runs.
        measured_df = materialize(
            self.blocks.repartitionById(
                get_shuffle_partitions(self.blocks), "_block"
            ).withColumns(
                {
                    "_position": F.row_number().over(within_block),
                    "_size": F.count("*").over(block_window),
                    **local_exprs,
                }
            )
        )
        block_key = F.struct(*self.keys, "_block")
        carry_df = (
            measured_df.groupBy(*self.keys, "_block")
            .agg(*[measure.summary.alias(name) for name, measure in measures.items()])
            .withColumns(
                {
                    name: measure.carry(F.col(name), across_blocks)
                    for name, measure in measures.items()
                }
            )
            .select(block_key.alias("_address"), F.struct(*measures).alias("_carried"))
        )
        results = {
            name: measure.combine(F.col(name), F.col("_carried")[name])
            for name, measure in measures.items()
        }
        # The broadcast is bounded: there are at most two hot groups and one range boundary per shuffle partition.
        return (
            measured_df.withColumn("_address", block_key)
            .join(F.broadcast(carry_df), "_address")
            .withColumns(results)
            .drop("_address", "_carried", "_position", "_size")
        )
