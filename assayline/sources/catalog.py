"""Upserts into an externally created catalog table, preserving its name, column order and partitioning."""

from collections.abc import Sequence
from functools import reduce
from operator import and_
from urllib.parse import unquote
from uuid import uuid4

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.operators.skew import join_lookup
from assayline.operators.upsert import raise_on_conflicts, upsert, upsert_partitioned
from assayline.sources.declarations import Declaration
from assayline.sources.files import Folder
from assayline.sources.scratch import materialize, staged

_MERGE_UNSUPPORTED_ERROR = "UNSUPPORTED_FEATURE.TABLE_OPERATION"
# These formats embed all the metadata needed to read them, so new files are compatible regardless of table options.
_SELF_DESCRIBING_FORMATS = ("parquet", "orc")


class IncompatibleTableError(ValueError):
    """The existing table has an incompatible schema or does not support merges. It is left unchanged."""


def to_sql_literal(text: str) -> str:
    """Quote and escape ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class CatalogTable:
    """A merge target, identified only by its catalog name, for rows that conform to a declaration.

    Uses native MERGE if the catalog supports it. Otherwise the affected partitions are rewritten under ``folder``
    and their locations are updated one at a time, leaving the old files in place. This fallback is not atomic: an
    interruption may leave only some partitions merged, and rerunning the merge completes the rest.
    """

    is_new = False

    def __init__(
        self, spark: SparkSession, name: str, declaration: Declaration, folder: Folder
    ) -> None:
        self.spark = spark
        self.name = name
        self.declaration = declaration
        self._folder = folder

    def read(self) -> DataFrame:
        """Read the table from the catalog."""
        return self.spark.table(self.name)

    def snapshot(self) -> DataFrame:
        """Return a materialized copy of the table that is unaffected by later writes."""
        return materialize(self.read())

    def adopt(self, df: DataFrame) -> None:
        """Do nothing: only new tables are seeded with existing data."""

    def merge(self, source_df: DataFrame, one_per_key: bool = False) -> None:
        """MERGE on the declared key, matching columns by name. ``IncompatibleTableError`` lists any mismatches."""
        aligned_df = self._fitted(self.declaration.enforce_on(source_df))
        keys = self.declaration.keys
        if not one_per_key:
            raise_on_conflicts(self.read(), aligned_df, keys)
        merge_condition = reduce(
            and_,
            [F.col(f"{self.name}.{key}") == F.col(f"offered.{key}") for key in keys],
        )
        merge_writer = aligned_df.alias("offered").mergeInto(self.name, merge_condition)
        try:
            merge_writer.whenMatched().updateAll().whenNotMatched().insertAll().merge()
        except PySparkException as error:
            if error.getCondition() != _MERGE_UNSUPPORTED_ERROR:
                raise
            self._merge_by_rewriting(aligned_df)

    def history_shuffle(self, records_df: DataFrame, entities_df: DataFrame) -> None:
        """Return None: the table has no buckets to shuffle histories by."""

    def merge_histories(self, source_df: DataFrame, shuffle: None = None) -> None:
        """Stage and ``merge`` a source that has unique keys and is too expensive to compute twice."""
        self._fitted(source_df)
        with staged(self.declaration.select_from(source_df)) as staged_df:
            self.merge(staged_df, one_per_key=True)

    def _fitted(self, source_df: DataFrame) -> DataFrame:
        if self.spark.catalog.getTable(self.name).tableType == "VIEW":
            raise IncompatibleTableError(f"{self.name} is a view")
        source_types = dict(source_df.dtypes)
        target_types = {name.lower(): dtype for name, dtype in self.read().dtypes}
        mismatches = [
            f"it lacks the key {key}"
            for key in self.declaration.keys
            if key not in target_types
        ] + [
            f"its column {name} is {dtype}, but {source_types.get(name, 'missing')} in the source"
            for name, dtype in target_types.items()
            if source_types.get(name) != dtype
        ]
        if mismatches:
            raise IncompatibleTableError(f"{self.name}: {'; '.join(mismatches)}")
        return source_df.select(*target_types)

    def _merge_by_rewriting(self, source_df: DataFrame) -> None:
        table_info = {
            row[0]: row[1]
            for row in self.spark.sql(f"DESCRIBE EXTENDED {self.name}").collect()
        }
        provider = table_info.get("Provider", "").lower()
        keys = list(self.declaration.keys)
        if provider not in _SELF_DESCRIBING_FORMATS or "Num Buckets" in table_info:
            raise IncompatibleTableError(
                f"{self.name} cannot MERGE, and is not a plain Parquet or ORC table"
            )
        part_cols = [
            column.name.lower()
            for column in self.spark.catalog.listColumns(self.name)
            if column.isPartition
        ]
        target_df = self.read().toDF(*source_df.columns)
        output_path = f"{self._folder.uri}/{uuid4().hex}"
        if not part_cols:
            upsert_partitioned(target_df, source_df, keys, []).write.save(
                output_path, provider
            )
            self.spark.sql(
                f"ALTER TABLE {self.name} SET LOCATION {to_sql_literal(output_path)}"
            )
            return

        # An update may move a row between partitions, so both its old and new partitions must be rewritten.
        matched_df = join_lookup(
            target_df,
            source_df.select(*keys, F.struct(*part_cols).alias("_entered")),
            keys,
            "inner",
        )
        moved_from_specs = _collect_partition_specs(
            matched_df.filter(F.struct(*part_cols) != F.col("_entered")), part_cols
        )
        affected_specs = sorted(
            moved_from_specs | _collect_partition_specs(source_df, part_cols)
        )
        target_df = target_df.filter(_partition_spec(part_cols).isin(affected_specs))
        if moved_from_specs:
            merged_df = upsert(target_df, source_df, keys).hint("rebalance", *part_cols)
        else:
            merged_df = upsert_partitioned(
                target_df, source_df, keys, [F.col(name) for name in part_cols]
            )
        merged_df.write.partitionBy(*part_cols).save(output_path, provider)

        written_df = self.spark.read.load(output_path, provider, merged_df.schema)
        file_by_spec = dict(
            written_df.groupBy(_partition_spec(part_cols))
            .agg(F.min("_metadata.file_path"))
            .collect()
        )
        for spec in affected_specs:
            location = (
                unquote(file_by_spec[spec].rpartition("/")[0])
                if spec in file_by_spec
                else self._empty_folder()
            )
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS PARTITION ({spec}) LOCATION {to_sql_literal(location)}"
            )
            self.spark.sql(
                f"ALTER TABLE {self.name} PARTITION ({spec}) SET LOCATION {to_sql_literal(location)}"
            )

    def _empty_folder(self) -> str:
        self._folder.create(name := uuid4().hex)
        return f"{self._folder.uri}/{name}"


def _collect_partition_specs(df: DataFrame, part_cols: Sequence[str]) -> set[str]:
    return {
        spec for (spec,) in df.select(_partition_spec(part_cols)).distinct().collect()
    }


def _partition_spec(part_cols: Sequence[str]) -> Column:
    """Build each row's partition spec in ALTER TABLE syntax."""

    def quote_value(name: str) -> Column:
        escaped = F.replace(F.col(name).cast("string"), F.lit("\\"), F.lit("\\\\"))
        return F.nvl(F.quote(escaped), F.lit("NULL"))

    return F.concat_ws(
        ", ", *[F.concat(F.lit(f"{name} = "), quote_value(name)) for name in part_cols]
    )
