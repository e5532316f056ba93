"""Scratch storage under the shared directory configured by ``spark.checkpoint.dir``.

Each scratch directory is deleted when its scope ends: the enclosing ``working_copies`` block if there is one,
otherwise the Spark application.
"""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

_scoped_folders: ContextVar[list | None] = ContextVar("made_in_block", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. If unset, create a temporary one in local mode and raise otherwise."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="assayline-"))
    return sc.getCheckpointDir()


class _ScratchFolder:
    """A uniquely named scratch directory. These are the only directories that this package deletes."""

    def __init__(self, spark: SparkSession, prefix: str) -> None:
        self.uri = f"{get_checkpoint_folder(spark)}/assayline/{prefix}-{uuid4().hex}"
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.uri)
        self._fs = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_on_exit(self) -> None:
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)


@contextmanager
def working_copies() -> Iterator[None]:
    """Delete the scratch directories created in this block on exit. Consume lazy results before the block ends."""
    folders = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a scratch path that does not exist yet and register it for cleanup."""
    folder = _ScratchFolder(spark, prefix)
    scope_folders = _scoped_folders.get()
    if scope_folders is None:
        folder.remove_on_exit()
    else:
        scope_folders.append(folder)
    return f"{folder.uri}/files"


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to scratch storage and read it back, so that it is computed only once.

    Unlike caching, this survives executor loss, truncates the lineage and gives Spark accurate size statistics.
    """
    return materialize_to(new_scratch_path(rows.sparkSession, "rows"), rows)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize the DataFrame for the duration of a ``with`` block, then delete the staged copy."""
    folder = _ScratchFolder(rows.sparkSession, "staged")
    try:
        yield materialize_to(folder.uri, rows)
    finally:
        folder.remove()


def materialize_to(path: str, rows: DataFrame) -> DataFrame:
    """Write the DataFrame to a new directory as Parquet and read it back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
