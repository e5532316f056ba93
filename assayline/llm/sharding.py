"""Split rows into key-ordered shards of nearly equal byte size using histogram sort (Kale and Krishnan, 1993).

Keys and sizes are staged once. Each pass over that narrow projection computes exact cumulative byte and row counts for
256 buckets in every key range that still contains an unresolved splitter. The full rows are then shuffled only once.
"""

import math
from bisect import bisect_right
from dataclasses import dataclass
from os.path import commonprefix

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayline.llm.frames import (
    constant_array,
    unique_column_name,
    create_local_dataframe,
)
from assayline.operators.skew import get_shuffle_partitions
from assayline.sources.scratch import staged

# Keys are compared as hex strings. Appending this suffix gives a bound that sorts immediately after the key.
_SUCCESSOR_SUFFIX = "!"
_DIGITS_PER_PASS = 2
# Splitters within a shard only balance tasks, so they may be off by this fraction of a task's bytes.
_PIECE_TOLERANCE = 0.25


@dataclass(frozen=True, order=True)
class _Boundary:
    """A key with the exact row count and byte size of all rows that sort before it."""

    key: str
    rows: int
    size: int


@dataclass(frozen=True, order=True)
class _KeyRange:
    """A range of keys, bounded immediately below its minimum key and immediately above its maximum."""

    low: _Boundary
    high: _Boundary


def assign_shards(
    df: DataFrame, num_shards: int, key: Column, size: Column, tolerance: float = 0.002
) -> DataFrame:
    """Add zero-based ``shard`` and ``slot`` columns, ordering rows by a string or binary ``key``.

    Each shard's starting byte offset, measured by ``size``, is within ``tolerance`` (a fraction of one shard) of its
    target, or as close as the keys allow. Rows with equal keys get the same shard and consecutive slots, so the key
    should end in an id. A null key sorts as empty, and a null or negative size counts as 0. Shards can be empty when
    there are too few rows, or next to a row that is larger than a shard. Empty input produces empty output.

    Each shard is sorted in enough pieces to fill the session's shuffle partitions, so a low shard count does not limit
    parallelism. The number of pieces does not affect the result.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    pieces_per_shard = math.ceil(get_shuffle_partitions(df) / num_shards)
    hex_key = F.coalesce(F.hex(key), F.lit(""))
    with staged(
        df.select(
            hex_key.alias("key"), F.greatest(size, F.lit(0)).cast("long").alias("size")
        )
    ) as keys:
        boundaries = _find_piece_boundaries(
            keys, num_shards, pieces_per_shard, tolerance
        )

    order_col = unique_column_name(df, "order")
    piece_col = unique_column_name(df, "piece")
    slot_offsets = [
        boundary.rows - boundaries[i - i % pieces_per_shard].rows
        for i, boundary in enumerate(boundaries)
    ]
    row_index = (
        F.row_number().over(Window.partitionBy(piece_col).orderBy(order_col)) - 1
    )
    return (
        df.withColumn(order_col, hex_key)
        .withColumn(
            piece_col,
            _search_sorted_bounds(
                [boundary.key for boundary in boundaries], F.col(order_col)
            ),
        )
        .repartitionById(len(boundaries), piece_col)
        .withColumn("shard", F.floor(F.col(piece_col) / pieces_per_shard).cast("int"))
        .withColumn(
            "slot", constant_array(slot_offsets, "long")[F.col(piece_col)] + row_index
        )
        .drop(order_col, piece_col)
    )


def shard_documents(
    documents: DataFrame, num_shards: int = 40, record_overhead: int = 16
) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` columns that shuffle documents into shards of nearly equal byte size.

    The size is the text's UTF-8 byte length (0 if null) plus ``record_overhead``. Documents are ordered by text hash,
    which spreads each source across all shards, and then by id hash. Duplicate texts are therefore adjacent and span
    shards only when balancing requires it. Rows with the same text and id, including nulls, always share a shard.
    """
    sized = documents.withColumn(
        "size", F.nvl(F.octet_length("text"), F.lit(0)).cast("long") + record_overhead
    )
    key = F.unhex(
        F.concat(
            *[F.lpad(F.hex(F.xxhash64(name)), 16, "0") for name in ("text", "doc_id")]
        )
    )
    return assign_shards(sized, num_shards, key, F.col("size"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write sharded rows as Parquet to a new directory, partitioned by shard with each file sorted by slot."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _find_piece_boundaries(
    keys: DataFrame, num_shards: int, num_pieces: int, tolerance: float
) -> list[_Boundary]:
    """Return the start boundary of every piece, with ``num_pieces`` pieces per shard."""
    total_pieces = num_shards * num_pieces
    ranges = _split_ranges(keys, 0, {"": _Boundary("", 0, 0)})
    if not ranges:
        return [_Boundary("", 0, 0)]
    shard_bytes = ranges[-1].high.size / num_shards
    resolved = {0: ranges[0].low}
    while ranges:
        range_offsets = [key_range.low.size for key_range in ranges]
        to_refine = set()
        for piece in set(range(total_pieces)) - resolved.keys():
            target = shard_bytes * (piece / num_pieces)
            max_error = shard_bytes * (
                _PIECE_TOLERANCE / num_pieces if piece % num_pieces else tolerance
            )
            bucket = ranges[bisect_right(range_offsets, target) - 1]
            nearest = (
                bucket.low
                if target - bucket.low.size <= bucket.high.size - target
                else bucket.high
            )
            if (
                abs(nearest.size - target) <= max_error
                or bucket.high.key == bucket.low.key + _SUCCESSOR_SUFFIX
            ):
                resolved[piece] = nearest
            else:
                to_refine.add(bucket)
        ranges = _refine_ranges(keys, to_refine)

    # Splitters resolved in different passes may be out of order, so clamp each piece to its shard's bounds.
    bounds = [
        *sorted(resolved[shard * num_pieces] for shard in range(num_shards)),
        max(resolved.values()),
    ]
    interior = [
        (resolved[piece], piece // num_pieces)
        for piece in range(total_pieces)
        if piece % num_pieces
    ]
    return sorted(
        bounds[:-1]
        + [
            min(max(start, bounds[shard]), bounds[shard + 1])
            for start, shard in interior
        ]
    )


def _refine_ranges(keys: DataFrame, ranges: set[_KeyRange]) -> list[_KeyRange]:
    """Split the ranges into finer buckets, skipping leading digits that are constant within each range."""
    if not ranges:
        return []
    common_len = min(
        len(commonprefix([key_range.low.key, key_range.high.key]))
        for key_range in ranges
    )
    prefix_len = common_len - common_len % _DIGITS_PER_PASS
    return _split_ranges(
        keys,
        prefix_len,
        {key_range.low.key[:prefix_len]: key_range.low for key_range in ranges},
    )


def _split_ranges(
    keys: DataFrame, prefix_len: int, prefix_starts: dict[str, _Boundary]
) -> list[_KeyRange]:
    """Bucket the keys matching each prefix by their next byte, collecting at most 256 rows per prefix."""
    prefixes = create_local_dataframe(
        keys.sparkSession, [(prefix,) for prefix in prefix_starts], "prefix string"
    )
    histogram = (
        keys.withColumn("prefix", F.substring("key", 1, prefix_len))
        .join(F.broadcast(prefixes), "prefix", "left_semi")
        .groupBy(F.substring("key", 1, prefix_len + _DIGITS_PER_PASS))
        .agg(F.min("key"), F.max("key"), F.count("*"), F.sum("size"))
    )
    cumulative, ranges = dict(prefix_starts), []
    for bucket, min_key, max_key, num_rows, size in sorted(histogram.collect()):
        prev = cumulative[bucket[:prefix_len]]
        cumulative[bucket[:prefix_len]] = _Boundary(
            max_key + _SUCCESSOR_SUFFIX, prev.rows + num_rows, prev.size + size
        )
        ranges.append(
            _KeyRange(
                _Boundary(min_key, prev.rows, prev.size),
                cumulative[bucket[:prefix_len]],
            )
        )
    return ranges


def _search_sorted_bounds(bounds: list[str], key: Column) -> Column:
    """Binary search the sorted bounds for the index of the last one less than or equal to the key."""
    bounds_array = constant_array(bounds, "string")
    strides = F.lit([1 << power for power in reversed(range(len(bounds).bit_length()))])
    return F.aggregate(
        strides,
        F.lit(0),
        lambda i, stride: F.when(
            F.get(bounds_array, i + stride) <= key, i + stride
        ).otherwise(i),
    )
