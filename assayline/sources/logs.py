"""Append-only tables, deduplicated by key.

These are plain Parquet tables. Appends are idempotent, so they need not be atomic: a retry adds only the missing rows.
"""

from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.operators.rows import get_latest_per_key
from assayline.sources.catalog import IncompatibleTableError, to_sql_literal
from assayline.sources.declarations import Declaration
from assayline.sources.files import Folder


class LogTable:
    """An append-only table with an ``arrival`` timestamp column. Duplicates of a row must share the same timestamp."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        declaration: Declaration,
        folder: Folder,
        arrival: str,
    ) -> None:
        self.spark = spark
        self.name = name
        self.declaration = declaration
        self._arrival = arrival
        self._levels = declaration.folder_levels(buckets=1)
        if not spark.catalog.tableExists(name):
            self._create(folder)
        elif spark.table(name).columns != [*declaration.schema.names, *self._levels]:
            raise IncompatibleTableError(
                f"{name} exists, but not as a log of {declaration.layout}"
            )

    def read(self) -> DataFrame:
        """Refresh and read the table, including rows appended by other sessions."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name).select(self.declaration.schema.names)

    def read_around(self, df: DataFrame, hours: int) -> DataFrame:
        """Read the stored rows that arrived in the same ``hours``-long tumbling window as any row in ``df``.

        Other partitions are pruned, and other files are skipped using their Parquet statistics.
        """
        return self.read().filter(self._same_slots(df, hours) or "false")

    def append_unseen(self, source_df: DataFrame) -> None:
        """Append one row per key not already in the table, scanning only the arrival days present in the source."""
        keys = list(self.declaration.keys)
        day_filter = self._same_slots(source_df, hours=24)
        if not day_filter:
            return
        deduped_df = get_latest_per_key(
            self.declaration.enforce_on(source_df), keys, recency=keys
        )
        new_df = deduped_df.join(
            self.read().filter(day_filter).select(keys), keys, "left_anti"
        )
        part_cols = [F.expr(expr).alias(name) for name, expr in self._levels.items()]
        output_df = new_df.select(*self.declaration.schema.names, *part_cols).hint(
            "rebalance", *self._levels
        )
        output_df.sortWithinPartitions(*self._levels, self._arrival).write.insertInto(
            self.name
        )

    def _same_slots(self, df: DataFrame, hours: int) -> str:
        """Build a SQL predicate with one range per run of consecutive arrival windows; empty if ``df`` has no rows."""
        window_secs = 3600 * hours
        window_id = F.floor(F.unix_seconds(self._arrival) / window_secs)
        window_ids = sorted(
            idx
            for (idx,) in self.declaration.enforce_on(df)
            .select(window_id)
            .distinct()
            .collect()
        )
        runs = [
            [idx for _, idx in run]
            for _, run in groupby(enumerate(window_ids), lambda pair: pair[1] - pair[0])
        ]
        return " OR ".join(
            self._arrived_between(run[0] * window_secs, (run[-1] + 1) * window_secs)
            for run in runs
        )

    def _arrived_between(self, start: int, end: int) -> str:
        """Build an arrival-time predicate with partition filters. Partition values must increase with arrival time."""
        start_ts = f"timestamp_seconds({start})"
        end_ts = f"timestamp_seconds({end})"
        partition_filters = [
            f"{name} BETWEEN {expr.replace(self._arrival, start_ts)} AND {expr.replace(self._arrival, end_ts)}"
            for name, expr in self._levels.items()
        ]
        return " AND ".join(
            [
                f"{self._arrival} >= {start_ts}",
                f"{self._arrival} < {end_ts}",
                *partition_filters,
            ]
        )

    def _create(self, folder: Folder) -> None:
        """Create the table, recovering any existing files written by a session with a different catalog."""
        folder.create()
        columns_ddl = ", ".join(
            [self.declaration.columns, *[f"{name} INT" for name in self._levels]]
        )
        partition_clause = (
            f"PARTITIONED BY ({', '.join(self._levels)})" if self._levels else ""
        )
        self.spark.sql(
            f"CREATE TABLE {self.name} ({columns_ddl}) USING parquet {partition_clause} "
            f"COMMENT {to_sql_literal(self.declaration.comment)} LOCATION {to_sql_literal(folder.uri)}"
        )
        if self._levels:
            self.spark.catalog.recoverPartitions(self.name)
