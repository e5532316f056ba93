"""Parquet-backed tables with atomic commits.

Parquet tables do not support MERGE and cannot be overwritten while being read. Writes are therefore copy-on-write:
each affected partition and bucket goes to a new directory, and the commit swaps a small manifest file listing the
active directories. Readers query a catalog view over those directories. A single writer per table is assumed, and
superseded directories are not deleted.
"""

import json
import logging
import math
import re
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.operators.ranges import estimate_num_partitions
from assayline.operators.rows import get_latest_per_key
from assayline.operators.skew import find_hot_groups
from assayline.operators.upsert import (
    upsert_latest_partitioned,
    raise_on_conflicts,
    split_by_keys,
    upsert_partitioned,
    upsert_small_source,
    upsert_copartitioned,
)
from assayline.sources.catalog import (
    CatalogTable,
    IncompatibleTableError,
    to_sql_literal,
)
from assayline.sources.declarations import (
    NOT_NULL_ERROR_MESSAGE,
    Declaration,
    SchemaViolationError,
)
from assayline.sources.files import Folder
from assayline.sources.logs import LogTable
from assayline.sources.scratch import new_scratch_path, staged

log = logging.getLogger(__name__)

# Sources up to this size are broadcast to avoid shuffling the target.
SMALL_SOURCE_BYTES = 16 * 2**20

_POINTER_FILE = "_in_force.json"
_FOLDER_PROPERTY = "assayline.folder"
_VERSION_PROPERTY = "assayline.version"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Warehouse:
    """A root directory for tables, with a default schema for unqualified names and a bucket count for new tables."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str = "assayline",
        buckets: int = 8,
    ) -> None:
        self.spark = spark
        self.root = Folder(spark, root).uri
        self.schema = schema
        self.buckets = buckets

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared scratch directory."""
        return cls(
            spark, new_scratch_path(spark, "warehouse"), f"scratch_{uuid4().hex}"
        )

    def target(self, name: str, declaration: Declaration) -> "Table | CatalogTable":
        """Open ``[[catalog.]schema.]table`` from the catalog without modifying it.

        Returns a ``Table`` if any ``Warehouse`` created it with the declared layout, otherwise a ``CatalogTable``.
        The table and its schema are created only if they do not exist.
        """
        table = self._find(name, declaration)
        if table.is_foreign:
            return CatalogTable(
                self.spark, table.name, declaration, self._folder(table.name, "merged")
            )
        table.register()
        return table

    def table(self, name: str, declaration: Declaration) -> "Table":
        """Like ``target``, but raise unless the table is warehouse-managed and has the declared layout."""
        table = self.target(name, declaration)
        if not isinstance(table, Table):
            raise IncompatibleTableError(
                f"{table.name} exists, but not as a table of {declaration.layout}"
            )
        return table

    def replace(self, name: str, declaration: Declaration, df: DataFrame) -> "Table":
        """Create or replace a table from ``df``. An unmanaged or incompatible table is renamed after the write."""
        table = self._find(name, declaration)
        table.overwrite(df)
        return table

    def log(self, name: str, declaration: Declaration, arrival_column: str) -> LogTable:
        """Open an append-only table, creating it and its schema if they do not exist."""
        name = self.qualified(name)
        return LogTable(
            self.spark, name, declaration, self._folder(name, "log"), arrival_column
        )

    def qualified(self, name: str) -> str:
        """Return the schema-qualified table name, creating the schema if it does not exist."""
        if not re.fullmatch(r"\w+(\.\w+){0,2}", name, re.ASCII):
            raise ValueError(f"not a table name: {name!r}")
        schema, _, short_name = name.lower().rpartition(".")
        schema = schema or self.schema
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {to_sql_literal(f'{self.root}/{schema}')}"
        )
        return f"{schema}.{short_name}"

    def _find(self, name: str, declaration: Declaration) -> "Table":
        name = self.qualified(name)
        return Table(
            self.spark, name, declaration, self._folder(name, "versions"), self.buckets
        )

    def _folder(self, name: str, suffix: str) -> Folder:
        return Folder(
            self.spark, f"{self.root}/{'/'.join(name.rsplit('.', 1))}.{suffix}"
        )


@dataclass(frozen=True)
class BucketPartitioner:
    """Repartitions rows so that each task holds complete entity histories from a single bucket.

    ``places`` lists the table partitions that contain the existing histories.
    """

    owner: str
    tasks: int
    places: Collection[str]

    def __call__(self, df: DataFrame) -> DataFrame:
        return df.repartition(self.tasks, self.owner)


class Table:
    """A versioned Parquet table, opened through a ``Warehouse``.

    ``places`` are partition paths such as ``year=2020/bucket=3``, each with one active version. Most methods that
    combine a source with existing rows evaluate the source more than once, so ``materialize`` an expensive one first.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        declaration: Declaration,
        folder: Folder,
        buckets: int,
    ) -> None:
        self.spark = spark
        self.name = name
        self.declaration = declaration
        in_catalog = spark.catalog.tableExists(name)
        properties = (
            dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect())
            if in_catalog
            else {}
        )
        self._folder = Folder(spark, properties.get(_FOLDER_PROPERTY, folder.uri))
        self._shown = int(properties.get(_VERSION_PROPERTY, -1))
        manifest = {
            "version": 0,
            "layout": declaration.layout,
            "buckets": buckets,
            "places": {},
        } | self._pointer()
        if manifest["version"] < self._shown:
            raise FileNotFoundError(
                f"{self._folder.uri}/{_POINTER_FILE} is missing, or older than the view {name}"
            )
        self.version = manifest["version"]
        self._buckets = manifest["buckets"]
        self._places = manifest["places"]
        self.is_foreign = (
            in_catalog
            and _FOLDER_PROPERTY not in properties
            or manifest["layout"] != declaration.layout
        )
        self._levels = declaration.folder_levels(self._buckets)
        self._last_read = {}

    @property
    def is_new(self) -> bool:
        """Whether the table has no active data files, so a merge has nothing to match."""
        return not self._places

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later writes do not affect the result."""
        return self._rows_in(self._places)

    snapshot = read

    def read_buckets_of(self, df: DataFrame) -> DataFrame:
        """Read the buckets that ``df`` hashes to, which include all existing rows for its countries or series."""
        return self._rows_in(self._bucket_places(df))

    def adopt(self, df: DataFrame) -> None:
        """Seed the table with another loader's rows, allowing nulls. Does nothing if the table already has data."""
        if self.is_new:
            self.overwrite(df, allow_nulls=True)

    def overwrite(self, df: DataFrame, allow_nulls: bool = False) -> None:
        """Replace all rows. ``allow_nulls`` skips ``NOT NULL`` checks, for data that predates the constraint."""
        conform = (
            self.declaration.select_from if allow_nulls else self.declaration.enforce_on
        )
        self._rewrite(self._places, self._gathered(conform(df)))

    def merge(self, source: DataFrame, one_per_key: bool = False) -> None:
        """MERGE by key, as described in ``upsert``. An ambiguous source is rejected before anything is written.

        Set ``one_per_key`` to skip the conflict check when the source keys are known to be unique.
        """
        if self.is_new:
            return self.overwrite(source)
        keys = self.declaration.keys
        updates = self.declaration.enforce_on(source)
        partitions, is_small = self._measure(source)
        if not partitions:
            return None
        target = self._rows_in(partitions)
        if not one_per_key:
            raise_on_conflicts(target, source, keys)
        if is_small:
            return self._rewrite(
                partitions,
                upsert_small_source(target, updates, keys, arrange=self._gathered),
            )
        return self._rewrite(
            partitions,
            upsert_partitioned(
                target, updates, keys, self._level_values(), one_per_key
            ),
        )

    def history_shuffle(
        self, records: DataFrame, entity_keys: DataFrame
    ) -> BucketPartitioner | None:
        """Return a partitioner for computing, merging and writing the histories of ``entity_keys`` in one shuffle.

        Returns None if an existing history is too large for one task, or if a non-empty table has no matching buckets.
        """
        bucket_column = self.declaration.bucket_by
        num_tasks = estimate_num_partitions(records)
        partitions = []
        if not self.is_new:
            target = self._rows_in(partitions := self._bucket_places(entity_keys))
            if not partitions or find_hot_groups(target, [bucket_column]) is not None:
                return None
            num_tasks = max(num_tasks, estimate_num_partitions(target))
        # Shuffling and bucketing use the same hash, so a multiple of the bucket count keeps each task in one bucket.
        return BucketPartitioner(
            bucket_column,
            self._buckets * math.ceil(num_tasks / self._buckets),
            partitions,
        )

    def merge_histories(
        self, source: DataFrame, partitioner: BucketPartitioner | None = None
    ) -> None:
        """Merge a source that has unique keys and is too expensive to recompute, such as full entity histories.

        Histories computed with a ``history_shuffle`` partitioner are not reshuffled; the target is co-partitioned.
        """
        if partitioner:
            df = self.declaration.enforce_on(source)
            if partitioner.places:
                df = upsert_copartitioned(
                    partitioner(self._rows_in(partitioner.places)),
                    df,
                    self.declaration.keys,
                )
            return self._rewrite(partitioner.places, df)
        if self.is_new:
            return self.overwrite(source)
        with staged(self.declaration.select_from(source)) as df:
            return self.merge(df, one_per_key=True)

    def merge_newest(self, source: DataFrame, recency: Sequence[str]) -> None:
        """Upsert the source, keeping the source or target row with the greatest ``recency`` values for each key.

        The merge is idempotent and independent of the order of sources. Only target rows whose key appears in the
        source are compared.
        """
        keys = self.declaration.keys
        with staged(self.declaration.select_from(source)) as updates:
            partitions, is_small = self._measure(updates)
            if not partitions:
                return None
            target = self._rows_in(partitions)
            if not is_small:
                merged = upsert_latest_partitioned(
                    target, updates, keys, self._level_values(), recency
                )
                return self._rewrite(partitions, self.declaration.enforce_on(merged))
            matched, retained = split_by_keys(target, updates, keys, is_small)
            latest = self.declaration.enforce_on(
                get_latest_per_key(matched.union(updates), keys, recency)
            )
            return self._rewrite(partitions, retained.union(self._gathered(latest)))

    def replace_keys(self, source: DataFrame) -> None:
        """Delete target rows that match a source key and insert the source. Keys may be duplicated or contain nulls."""
        if self.is_new:
            return self.overwrite(source)
        with staged(self.declaration.select_from(source)) as updates:
            return self._settle(updates)

    def replace_histories(self, entity_keys: DataFrame, source: DataFrame) -> None:
        """Replace all rows for ``entity_keys``, which are values of the bucketing column, with the source."""
        if partitions := self._bucket_places(entity_keys):
            _, retained = split_by_keys(
                self._rows_in(partitions), entity_keys, [self.declaration.bucket_by]
            )
            self._rewrite(
                partitions,
                self._gathered(retained.union(self.declaration.enforce_on(source))),
            )
        else:
            self.merge(source)

    def delete(self, condition: Column) -> None:
        """Delete rows where the condition is true, rewriting only the affected partitions."""
        if partitions := self._measure(self.read().filter(condition))[0]:
            self._rewrite(
                partitions,
                self._rows_in(partitions).filter(~condition.eqNullSafe(True)),
            )

    def pin(self, view: str) -> None:
        """Pin a view to the current snapshot, so that later writes do not affect it."""
        if self.is_new:
            query = self.declaration.empty_query
        else:
            paths = (
                f"{self._folder.uri}/{{{','.join(self._paths(self._places))}}}".replace(
                    "`", "``"
                )
            )
            relation = f"parquet.`{paths}` WITH ('basePath' = {to_sql_literal(self._folder.uri)})"
            query = f"SELECT {', '.join(self.declaration.stored_columns)} FROM {relation} WHERE {self._bucket_rule()}"
        # CREATE OR REPLACE would drop the view first, so a concurrent reader could find it missing.
        if self.spark.catalog.tableExists(view):
            self.spark.sql(f"ALTER VIEW {view} AS {query}")
        else:
            columns = [
                f"{f.name} COMMENT {to_sql_literal(f.metadata.get('comment', ''))}"
                for f in self.declaration.schema
            ]
            props = (
                f"TBLPROPERTIES ('{_FOLDER_PROPERTY}' = {to_sql_literal(self._folder.uri)})"
                if view == self.name
                else ""
            )
            comment = to_sql_literal(self.declaration.comment)
            self.spark.sql(
                f"CREATE VIEW {view} ({', '.join(columns)}) COMMENT {comment} {props} AS {query}"
            )

    def register(self) -> None:
        """Create or refresh the table's view if it is out of date, as in a new catalog or after an interrupted write."""
        if self._shown != self.version:
            self._show()

    def _settle(self, source: DataFrame) -> None:
        """Delete target rows that match a source key, using null-safe equality, and insert the source rows."""
        partitions, is_small = self._measure(source)
        if partitions:
            _, retained = split_by_keys(
                self._rows_in(partitions), source, self.declaration.keys, is_small
            )
            updates = self.declaration.enforce_on(source)
            self._rewrite(
                partitions,
                (
                    retained.union(self._gathered(updates))
                    if is_small
                    else self._gathered(retained.union(updates))
                ),
            )

    def _measure(self, df: DataFrame) -> tuple[Collection[str], bool]:
        """Return the partition paths that ``df`` maps to, and whether it is small enough to broadcast."""
        segments = [
            f"'{name}=' || nvl(string({expr}), '{_NULL_PARTITION}')"
            for name, expr in self._levels.items()
        ]
        partition_path = F.concat_ws("/", *map(F.expr, segments))
        sizes = dict(
            df.groupBy(partition_path).agg(F.sum(self.declaration.row_bytes)).collect()
        )
        return sizes.keys(), sum(sizes.values()) <= SMALL_SOURCE_BYTES

    def _bucket_places(self, df: DataFrame) -> list[str]:
        buckets = {
            f"bucket={bucket}"
            for (bucket,) in df.selectExpr(self._levels["bucket"]).distinct().collect()
        }
        return [path for path in self._places if path.rpartition("/")[2] in buckets]

    def _bucket_rule(self) -> str:
        """Return an always-true predicate that lets Spark prune to one bucket when filtering on a country or series."""
        return (
            f"bucket = {self._levels['bucket']}"
            if self.declaration.bucket_by
            else "true"
        )

    def _paths(self, places: Iterable[str]) -> list[str]:
        """Resolve partitions to active directories, using the latest version's root if all of it is requested."""
        requested = self._places.keys() & places
        latest = {
            path for path, version in self._places.items() if version == self.version
        }
        collapsed = latest if latest <= requested else set()
        paths = {
            f"version={self._places[path]}/{'' if path in collapsed else path}".rstrip(
                "/"
            )
            for path in requested
        }
        return sorted(paths)

    def _rows_in(self, places: Iterable[str]) -> DataFrame:
        if not (
            paths := tuple(f"{self._folder.uri}/{path}" for path in self._paths(places))
        ):
            return self.spark.sql(self.declaration.empty_query)
        if paths not in self._last_read:
            df = self.spark.read.load(
                list(paths),
                "parquet",
                self.declaration.schema,
                basePath=self._folder.uri,
            )
            self._last_read = {
                paths: df.filter(self._bucket_rule()).select(
                    self.declaration.schema.names
                )
            }
        return self._last_read[paths]

    def _level_values(self) -> list[Column]:
        return [F.expr(expr) for expr in self._levels.values()]

    def _with_levels(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {name: F.expr(expr) for name, expr in self._levels.items() if name != expr}
        )

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance by partition columns to avoid small files. Large partitions are split across tasks."""
        return (
            self._with_levels(df).hint("rebalance", *self._levels).select(df.columns)
            if self._levels
            else df
        )

    def _rewrite(self, partitions: Collection[str], df: DataFrame) -> None:
        version = self.version + 1
        while self._folder.has(f"version={version}"):
            version += 1
        retained = self._places.keys() - partitions
        written = self._write(df, f"version={version}")
        if retained.intersection(written):
            raise RuntimeError(
                f"the source changed while it was merged into {self.name}; materialize it first"
            )
        self._publish(
            version,
            {path: self._places[path] for path in retained}
            | dict.fromkeys(written, version),
        )

    def _write(self, df: DataFrame, name: str) -> list[str]:
        """Write ``df`` to a new subdirectory and return the partition paths written."""
        df = self._with_levels(self.declaration.commented(df))
        sort_keys = [*self._levels, *self.declaration.sort_by]
        writer = (
            df.sortWithinPartitions(*sort_keys) if sort_keys else df
        ).write.partitionBy(*self._levels)
        try:
            writer.parquet(f"{self._folder.uri}/{name}")
        except (PySparkException, Py4JJavaError) as error:
            if violation := re.search(
                rf"USER_RAISED_EXCEPTION\] ({NOT_NULL_ERROR_MESSAGE} \w+)", str(error)
            ):
                raise SchemaViolationError(f"{self.name}: {violation[1]}") from error
            raise
        return self._folder.partitions_in(name, len(self._levels))

    def _pointer(self) -> dict:
        return (
            json.loads(self._folder.read_text(_POINTER_FILE))
            if self._folder.has(_POINTER_FILE)
            else {}
        )

    def _publish(self, version: int, places: dict[str, int]) -> None:
        if self._pointer().get("version", 0) != self.version:
            raise FileExistsError(
                f"another writer has published a newer version of {self.name}"
            )
        manifest = {
            "version": version,
            "layout": self.declaration.layout,
            "buckets": self._buckets,
            "places": places,
        }
        self._folder.write_text(_POINTER_FILE, json.dumps(manifest))
        self.version, self._places = version, places
        self._show()

    def _show(self) -> None:
        if self.is_foreign and self.spark.catalog.tableExists(self.name):
            object_type = (
                "VIEW"
                if self.spark.catalog.getTable(self.name).tableType == "VIEW"
                else "TABLE"
            )
            new_name = f"{self.name}_replaced_{uuid4().hex[:8]}"
            self.spark.sql(
                f"ALTER {object_type} {self.name} RENAME TO {'.'.join(new_name.split('.')[-2:])}"
            )
            log.warning(
                "%s is replaced; the former table is now called %s", self.name, new_name
            )
        self.pin(self.name)
        self.spark.sql(
            f"ALTER VIEW {self.name} SET TBLPROPERTIES ('{_VERSION_PROPERTY}' = '{self.version}')"
        )
        self.is_foreign, self._shown = False, self.version
