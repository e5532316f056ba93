"""Table declarations and the schema checks enforced on write."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from assayline.operators.ranges import row_bytes

NOT_NULL_ERROR_MESSAGE = "null in the NOT NULL column"


class SchemaViolationError(ValueError):
    """The data violates the table's declared schema. The table is left unchanged."""


@dataclass(frozen=True)
class Partitioning:
    """An integer partition column. Rows with the same key must have the same partition value.

    It is either a declared column, or is derived from the SQL ``expression`` and hidden from readers. It should
    have low cardinality (dozens of values at most), such as years or quarters.
    """

    name: str
    expression: str | None = None


@dataclass(frozen=True)
class Declaration:
    """A table's schema (as DDL, with ``NOT NULL`` and ``COMMENT``), merge key and storage layout.

    If ``bucket_by`` is set to a key column, each partition is also hash-bucketed by that column. A batch for a few
    countries or series then touches only a few buckets, however many years it spans.
    """

    comment: str
    columns: str
    keys: tuple[str, ...] = ()
    partitioning: Partitioning | None = None
    sort_by: tuple[str, ...] = ()
    bucket_by: str | None = None

    @cached_property
    def schema(self) -> StructType:
        """The schema parsed from the column DDL."""
        return StructType.fromDDL(self.columns)

    @property
    def required(self) -> list[str]:
        """The names of the ``NOT NULL`` columns."""
        return [field.name for field in self.schema if not field.nullable]

    @property
    def row_bytes(self) -> Column:
        """The estimated in-memory size, in bytes, of a row with the declared schema."""
        return row_bytes(self.schema)

    @property
    def layout(self) -> str:
        """A description of the schema, partitioning and bucketing that stored files must match."""
        return f"{self.schema.simpleString()} by {self.partitioning} and buckets of {self.bucket_by}"

    @property
    def empty_query(self) -> str:
        """A SQL query that returns an empty result with the declared columns."""
        null_exprs = [
            f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}"
            for f in self.schema
        ]
        return f"SELECT {', '.join(null_exprs)} WHERE false"

    @property
    def stored_columns(self) -> list[str]:
        """SQL select expressions for the stored files. The partition column is cast because Spark infers its type."""
        part_col = self.partitioning and self.partitioning.name
        return [
            f"int({name}) AS {name}" if name == part_col else name
            for name in self.schema.names
        ]

    def folder_levels(self, buckets: int) -> dict[str, str]:
        """Map each partition directory level to the SQL expression that computes its value."""
        levels = {}
        if self.partitioning:
            levels[self.partitioning.name] = (
                self.partitioning.expression or self.partitioning.name
            )
        if self.bucket_by:
            levels["bucket"] = f"pmod(hash({self.bucket_by}), {buckets})"
        return levels

    def commented(self, df: DataFrame) -> DataFrame:
        """Select the declared columns and attach their comments as metadata, which Parquet preserves."""
        return df.select(
            [F.col(f.name).alias(f.name, metadata=f.metadata) for f in self.schema]
        )

    def nullable(self, comment: str) -> "Declaration":
        """Return a declaration for a rejected-rows table: the same columns without constraints, key or layout."""
        return Declaration(comment, self.columns.replace(" NOT NULL", ""))

    def row(self, spark: SparkSession, values: Sequence[object]) -> DataFrame:
        """Create a single-row DataFrame from values in schema order."""
        pairs = zip(values, self.schema, strict=True)
        return spark.range(1, numPartitions=1).select(
            *[F.lit(v).cast(f.dataType).alias(f.name) for v, f in pairs]
        )

    def select_from(self, df: DataFrame) -> DataFrame:
        """Select the declared columns in order. Raise ``SchemaViolationError`` on a missing column or type mismatch."""
        actual_types = dict(df.dtypes)
        mismatches = [
            f"{field.name} must be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
            for field in self.schema
            if actual_types.get(field.name) != field.dataType.simpleString()
        ]
        if mismatches:
            raise SchemaViolationError("; ".join(mismatches))
        return df.select(*self.schema.names)

    def enforce_on(self, df: DataFrame) -> DataFrame:
        """Apply ``select_from`` and add checks that fail the Spark job on the first ``NOT NULL`` violation.

        Parquet tables do not enforce ``NOT NULL``. Checking rows inline as they are written avoids an extra pass.
        """
        checks = {
            name: F.coalesce(name, F.raise_error(f"{NOT_NULL_ERROR_MESSAGE} {name}"))
            for name in self.required
        }
        return self.select_from(df).withColumns(checks)
