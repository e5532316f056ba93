"""Shared utilities for starting, draining and replaying streaming jobs."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from assayline.session import run_concurrently
from assayline.sources.files import Folder
from assayline.sources.inputs import SCHEMAS, read_input
from assayline.sources.logs import LogTable
from assayline.sources.scratch import new_scratch_path
from assayline.sources.tables import Table

# Maximum input size per micro-batch, to bound the work per batch when catching up after downtime.
BATCH_BYTES = 64 * 2**30


@dataclass(frozen=True)
class StreamJob:
    """Incrementally updates ``table`` as Parquet files for input table ``input_name`` land in an inbox directory.

    ``write`` builds an unstarted writer from any stream with the input schema, so it also supports non-file sources.
    Every job's result is independent of arrival order and micro-batch boundaries, and reprocessing a batch after a
    restart is idempotent.
    """

    input_name: str
    table: Table | LogTable
    write: Callable[[DataFrame], DataStreamWriter]

    def start(
        self, input_dir: str, checkpoint: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume from ``checkpoint``, triggering every ``interval`` or, if unset, running until caught up."""
        stream = (
            self.table.spark.readStream.schema(SCHEMAS[self.input_name])
            .options(recursiveFileLookup=True, maxBytesPerTrigger=BATCH_BYTES)
            .parquet(input_dir)
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.write(stream)
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger)
            .start()
        )

    def drain(self, input_dir: str, checkpoint: str) -> None:
        """Process all files that have arrived since the last run, then stop."""
        self.start(input_dir, checkpoint).awaitTermination()

    def replay(self, data_dir: str, deliveries: int = 3) -> DataFrame:
        """Replay the input table in ``data_dir`` as a stream and return the target table's rows.

        The input is split into ``deliveries`` chunks in arrival order (its first column). The job stops after each
        chunk and restarts from its checkpoint for the next.
        """
        spark = self.table.spark
        folder = Folder(spark, new_scratch_path(spark, "replay"))
        folder.create("inbox")
        for name in _write_slices(
            read_input(spark, data_dir, self.input_name), deliveries, folder
        ):
            folder.move(name, f"inbox/{name}")
            self.drain(f"{folder.uri}/inbox", f"{folder.uri}/checkpoint")
        return self.table.read()


def _write_slices(df: DataFrame, num_slices: int, folder: Folder) -> list[str]:
    """Write ``df`` in roughly equal slices by its first column and return the subdirectory names.

    File sizes are capped to target at least one file per core in each slice.
    """
    spark = df.sparkSession
    arrival_column = F.col(df.columns[0])
    quantiles = [(index + 1) / num_slices for index in range(num_slices)]
    row_count, bounds = df.select(
        F.count("*"), F.percentile_approx(arrival_column, quantiles, 100)
    ).first()
    bound_filters = [
        F.lit(False),
        *[arrival_column <= bound for bound in (bounds or [])[:-1]],
        F.lit(True),
    ]
    slices = {
        f"slice-{index}": df.filter(curr & ~prev)
        for index, (prev, curr) in enumerate(pairwise(bound_filters))
    }
    rows_per_file = (
        row_count // (num_slices * spark.sparkContext.defaultParallelism) + 1
    )

    def write_slice(name: str) -> None:
        slices[name].write.option("maxRecordsPerFile", rows_per_file).parquet(
            f"{folder.uri}/{name}"
        )

    run_concurrently(spark, *[partial(write_slice, name) for name in slices])
    return list(slices)


def make_foreach_batch_writer(
    process_batch: Callable[[DataFrame], None],
) -> Callable[[DataFrame], DataStreamWriter]:
    """Return a ``foreachBatch``-based ``StreamJob.write`` function for a job that keeps all its state in tables."""
    return lambda stream: stream.writeStream.foreachBatch(
        lambda batch, _: process_batch(batch)
    )
