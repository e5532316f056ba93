"""Write pages to WARC archives, and read archives of any size in parallel using byte-range splits.

Spark cannot read a byte range of a binary file, so tasks access the archives through PyArrow file systems. These take
their credentials from the executors' environment, not from the session's Hadoop configuration.
"""

import re
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from assayline.llm.corpus import null_to_empty
from assayline.llm.frames import with_group_aggregates
from assayline.llm.warc_records import (
    ArchiveScanner,
    CorruptArchiveError,
    encode_record,
)
from assayline.llm.words import SLICE_BYTES, iter_text_slices
from assayline.sources.files import Folder
from assayline.sources.scratch import materialize

_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7F]")

# Headers exposed as columns. Page-ID is an extension header that other readers ignore.
_HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "declared_digest": "WARC-Payload-Digest",
    "refers_to_record": "WARC-Refers-To",
    "page_id": "Page-ID",
}
_RECORD_SCHEMA = f"path string, offset bigint, {', '.join(f'{name} string' for name in _HEADERS)}, payload binary"


def write_warc(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    min_revisit_bytes: int = 1000,
    gzip_level: int = 3,
) -> DataFrame:
    """Write one record per (page_id, url, html) row and return the ``path`` and ``length`` of each archive.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: rows with the highest page id, including
    ties, become responses. The rest, including null ids, become revisits that reference a response and omit the
    payload. Null html becomes an empty payload, a null url becomes ``about:blank``, and spaces and control characters
    in a url are percent-encoded. Rows identical in all three columns share a record id. Other columns are ignored, and
    empty input produces no archives.

    Each task writes one archive to a temporary path and then renames it, so task retries do not create duplicates.
    """
    target = Folder(pages.sparkSession, output_dir)
    target.create()
    prefix = f"{target.uri}/{uuid4().hex}"
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for part in iter_text_slices(batch["payload"])
            for row in batch[part].to_pylist()
        )
        if (first_row := next(rows, None)) is None:
            return
        task = TaskContext.get()
        uri = f"{prefix}-{task.partitionId():05}.warc.gz"
        fs, path = _resolve_file_system(uri)
        temp_path = f"{path}.{task.taskAttemptId()}.open"
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=SLICE_BYTES
        ) as archive:
            length = sum(
                archive.write(_encode_page(row, gzip_level))
                for row in chain([first_row], rows)
            )
        fs.move(temp_path, path)
        yield pa.record_batch({"path": [uri], "length": [length]})

    records = _plan_records(pages, min_revisit_bytes).withColumn("date", F.lit(date))
    return materialize(
        records.mapInArrow(write_partition, "path string, length bigint")
    )


def list_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively list the ``path`` and ``length`` of each ``.warc.gz`` file in a directory, without opening any."""
    files = spark.read.load(
        input_dir, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    return files.select("path", "length")


def read_warc(archives: DataFrame, split_bytes: int = 32 << 20) -> DataFrame:
    """Read each record exactly once, returning its ``path``, ``offset``, main headers as strings, and ``payload``.

    Each task scans a split of ``split_bytes`` for the first gzip member that decodes to a record, then reads all
    records that start within the split. Missing headers are null, and revisits have an empty payload. Empty files
    produce no records. A corrupt archive fails the job rather than silently dropping records.
    """
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (row for batch in batches for row in batch.to_pylist()):
            for rows in _read_range(
                split["path"], split["start"], split["start"] + split_bytes
            ):
                yield pa.record_batch(list(map(list, zip(*rows))), schema=schema)

    starts = F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))
    splits = archives.where(F.col("length") > 0).select(
        "path", F.explode(starts).alias("start")
    )
    return splits.repartitionByRange(
        max(1, splits.count()), "path", "start"
    ).mapInArrow(read_partition, _RECORD_SCHEMA)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per record, resolving each revisit to the size and SHA-1 of the payload it references.

    The columns are ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to`` (the page a
    revisit references). Sizes and digests are computed from the stored bytes, and are null if the response is missing.
    """
    is_revisit = F.col("record_type") == "revisit"
    page_id = F.col("page_id").try_cast("long").alias("page_id")
    payload_info = F.struct(
        page_id,
        F.length("payload").cast("long").alias("bytes"),
        F.sha1("payload").alias("digest"),
    )
    key = F.coalesce(
        F.when(is_revisit, F.col("refers_to_record")),
        "record_id",
        F.concat_ws("@", "path", "offset"),
    )
    hashed = records.select(
        page_id,
        "record_type",
        key.alias("holder"),
        F.when(~is_revisit, payload_info).alias("stored"),
    )
    resolved = with_group_aggregates(
        materialize(hashed),
        "holder",
        F.col("page_id"),
        [F.max("stored").alias("original")],
    )
    return resolved.select(
        "page_id",
        F.col("original.bytes").alias("payload_bytes"),
        F.col("original.digest").alias("payload_digest"),
        "record_type",
        F.when(is_revisit, F.col("original.page_id")).alias("refers_to"),
    )


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return the WARC header values and full payload for each page."""
    payloads = pages.select(
        "page_id", "url", null_to_empty("html").cast("binary").alias("payload")
    )
    hashed = payloads.withColumn("digest", F.sha1("payload"))
    page = F.struct("page_id", "url")
    grouped = with_group_aggregates(hashed, "digest", page, [F.max(page).alias("last")])
    is_revisit = (F.length("payload") >= min_revisit_bytes) & ~F.col(
        "page_id"
    ).eqNullSafe(F.col("last.page_id"))
    return grouped.select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id(page).alias("record_id"),
        "url",
        F.concat(F.lit("sha1:"), "digest").alias("declared_digest"),
        F.when(is_revisit, _record_id(F.col("last"))).alias("refers_to_record"),
        "page_id",
        "payload",
    )


def _record_id(page: Column) -> Column:
    """Build a name-based UUID from the page and its digest, so a revisit can derive its response's id directly."""
    name_hash = F.md5(F.concat_ws(" ", "digest", page.page_id, page.url))
    return F.regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _encode_page(row: dict, level: int) -> bytes:
    is_revisit = row["record_type"] == "revisit"
    headers = {header: row[name] for name, header in _HEADERS.items()} | {
        "WARC-Target-URI": _UNSAFE_IN_HEADER.sub(
            lambda match: quote(match[0]), row["url"] or "about:blank"
        ),
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "Content-Type": "application/http; msgtype=response",
    }
    return encode_record(
        headers,
        _HTTP_HEAD % len(row["payload"]) + (b"" if is_revisit else row["payload"]),
        level,
    )


def _read_range(uri: str, start: int, end: int) -> Iterator[list[tuple]]:
    """Yield the records that start in a byte range as size-bounded batches of rows."""
    fs, path = _resolve_file_system(uri)
    header_names = [header.lower() for header in _HEADERS.values()]
    rows = []
    batch_bytes = 0
    with fs.open_input_file(path) as file:
        try:
            for record in ArchiveScanner(file).records_starting_in(start, end):
                rows.append(
                    (
                        uri,
                        record.offset,
                        *map(record.headers.get, header_names),
                        record.payload,
                    )
                )
                batch_bytes += len(record.block) + record.end - record.offset
                if batch_bytes >= SLICE_BYTES:
                    yield rows
                    rows, batch_bytes = [], 0
        except CorruptArchiveError as error:
            raise CorruptArchiveError(f"{uri}: {error}") from error
    if rows:
        yield rows


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and path for a Hadoop path, which is unescaped and may use s3a or s3n."""
    return FileSystem.from_uri(
        uri
        if uri.startswith("/")
        else quote(re.sub("^s3[an]:", "s3:", uri), safe="/:@")
    )
