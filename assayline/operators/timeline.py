"""Operators on timelines: DataFrames with at most one row per entity and integer time step (a month or a day).

A timeline's length is bounded by the calendar regardless of table size, so plain windows are safe here, and
several of them share one shuffle. For raw data with unbounded group sizes, see ``ordered``.

Spark evaluates a window expression once per occurrence. Assign it to its own column before passing it to a
function that references it several times.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from assayline.functions.measures import interpolate, midpoint
from assayline.operators.rows import get_latest_per_step


def previous_known(value: Column, window: WindowSpec) -> Column:
    """Return the nearest non-null value before the current row."""
    return F.last(value, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )


def next_known(value: Column, window: WindowSpec) -> Column:
    """Return the nearest non-null value after the current row.

    Uses ``lead`` ignoring nulls, which takes a single pass. An unbounded following frame would be rescanned for
    every row.
    """
    return F.call_function("lead", value, F.lit(1), F.lit(None), F.lit(True)).over(
        window
    )


def estimate_from_neighbours(neighbours: Column, method: str = "midpoint") -> Column:
    """Estimate a value from a ``Timeline.neighbours`` struct, or return null if a required neighbour is missing.

    ``midpoint`` averages the neighbours, ``linear`` interpolates by distance and ``carry_forward`` forward-fills.
    """
    before = neighbours["before"]
    after = neighbours["after"]
    if method == "midpoint":
        return midpoint(before, after)
    if method == "linear":
        return interpolate(before, after, neighbours["since"], neighbours["until"])
    if method == "carry_forward":
        return before
    raise ValueError(f"unknown fill method {method!r}")


@dataclass(frozen=True)
class Timeline:
    """A time series defined by its entity key columns and an integer time step column."""

    keys: tuple[str, ...]
    step: str

    @property
    def whole(self) -> WindowSpec:
        """A window over all rows of an entity."""
        return Window.partitionBy(*self.keys)

    @property
    def ordered(self) -> WindowSpec:
        """A window over an entity's rows, ordered by time step."""
        return self.whole.orderBy(self.step)

    def newest(self, df: DataFrame, recency: Sequence[str]) -> DataFrame:
        """Deduplicate to the latest row per entity and step using ``get_latest_per_step``."""
        return get_latest_per_step(df, self.keys, self.step, recency)

    def steps(self, start: int, end: int) -> WindowSpec:
        """Return a range window from ``start`` to ``end`` calendar steps relative to the current row."""
        return self.ordered.rangeBetween(start, end)

    def rows_back(self, value: str, offset: int = 1) -> Column:
        """Return the value ``offset`` rows earlier, regardless of gaps between steps."""
        return F.lag(value, offset).over(self.ordered)

    def steps_back(self, value: str, offset: int = 1) -> Column:
        """Return the value exactly ``offset`` steps earlier, or null if that step has no row."""
        return F.first(value).over(self.steps(-offset, -offset))

    def neighbours(self, value: str) -> Column:
        """Build the ``estimate_from_neighbours`` struct: previous and next non-null values and their step distances."""
        value_col, step = F.col(value), F.col(self.step)
        known_step = F.when(value_col.isNotNull(), step)
        return F.struct(
            previous_known(value_col, self.ordered).alias("before"),
            next_known(value_col, self.ordered).alias("after"),
            (step - previous_known(known_step, self.ordered)).alias("since"),
            (next_known(known_step, self.ordered) - step).alias("until"),
        )

    def densify(
        self,
        df: DataFrame,
        source_step_col: str,
        step_range: tuple[int, int] | None = None,
    ) -> DataFrame:
        """Return one row for every step from each entity's first to its last, or for every step in ``step_range``.

        Missing steps are forward-filled, or backfilled from the entity's first row if there is no previous one.
        ``source_step_col`` holds the step each row was copied from, so it equals the step only on original rows.
        """
        first_step = step = F.col(self.step)
        gap_end = F.lead(step).over(self.ordered) - 1
        last_step = F.coalesce(gap_end, step)
        if step_range is not None:
            start = F.lit(step_range[0])
            end = F.lit(step_range[1])
            first_step = F.when(self.rows_back(self.step).isNull(), start).otherwise(
                F.greatest(step, start)
            )
            last_step = F.least(gap_end, end)
        covered_steps = F.when(
            F.col("_first") <= F.col("_last"), F.sequence("_first", "_last")
        )
        return (
            df.withColumns(
                {source_step_col: step, "_first": first_step, "_last": last_step}
            )
            .withColumn(self.step, F.explode(covered_steps))
            .drop("_first", "_last")
        )

    def number_runs(self, df: DataFrame, value: Column, run_id_col: str) -> DataFrame:
        """Number each entity's runs of consecutive equal values, storing the result in ``run_id_col``."""
        is_run_start = ~value.eqNullSafe(F.lag(value).over(self.ordered))
        running_window = self.ordered.rowsBetween(Window.unboundedPreceding, 0)
        return df.withColumn(run_id_col, is_run_start).withColumn(
            run_id_col, F.count_if(run_id_col).over(running_window)
        )

    def join_as_of(
        self, df: DataFrame, events_df: DataFrame, columns: Sequence[str]
    ) -> DataFrame:
        """Add ``columns`` from the entity's latest event at or before each row's step, or nulls if there is none.

        Both sides are unioned and sorted together, so a row never matches more than one event.
        """
        event_structs_df = events_df.select(
            *self.keys, self.step, F.struct(*columns).alias("_event")
        )
        is_left_row = F.col("_event").isNull()
        events_first_window = self.whole.orderBy(self.step, is_left_row).rowsBetween(
            Window.unboundedPreceding, 0
        )
        return (
            df.unionByName(event_structs_df, allowMissingColumns=True)
            .withColumn(
                "_latest", F.last("_event", ignorenulls=True).over(events_first_window)
            )
            .filter(is_left_row)
            .select(*df.columns, "_latest.*")
        )
