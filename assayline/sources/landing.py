"""Landing zone for CSV exports, with one file per download."""

import re
from collections.abc import Iterator
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.functions.csv_text import parse_csv_rows
from assayline.sources.files import Folder

# The header is skipped, so these names apply to the first two columns by position.
EXPORT_SCHEMA = "data_referencia date, valor_cambio double"


def land_exports(exports_df: DataFrame, landing_path: str) -> int:
    """Write each ``body`` unchanged to ``<download_id>.csv`` from the executors and return the file count."""
    landing_folder = Folder(exports_df.sparkSession, landing_path)
    landing_folder.create()
    uri = re.sub(r"\As3[an]:", "s3:", landing_folder.uri).removeprefix("file:")

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        for batch in batches:
            for download_id, body in zip(
                batch["download_id"].to_pylist(), batch["body"]
            ):
                # Spark ignores dot-prefixed files, so readers never see a partial file from a failed task.
                tmp_path = f"{root}/.{uuid4().hex}"
                with filesystem.open_output_stream(tmp_path) as stream:
                    stream.write(body.as_py().encode())
                filesystem.move(tmp_path, f"{root}/{download_id}.csv")
            yield pa.record_batch({"files": [batch.num_rows]})

    file_counts_df = exports_df.select("download_id", "body").mapInArrow(
        write_files, "files bigint"
    )
    return file_counts_df.agg(F.sum("files")).first()[0] or 0


def read_exports(spark: SparkSession, landing_path: str) -> DataFrame:
    """Return one typed row per CSV data line, with the ``download_id`` of its file. Malformed fields become null.

    Each file is read whole and uses the same parser as response bodies stored in a table, so results are consistent.
    """
    download_id = (
        F.substring_index("_metadata.file_name", ".", 1)
        .try_cast("bigint")
        .alias("download_id")
    )
    raw_df = spark.read.text(landing_path, wholetext=True).select(download_id, "value")
    parsed_df = raw_df.select(
        "download_id", F.inline(parse_csv_rows(F.col("value"), EXPORT_SCHEMA))
    )
    return parsed_df.withColumn("is_gap", F.isnull("valor_cambio"))
