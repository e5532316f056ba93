"""Detect and remove benchmark contamination in training documents.

Each task splits its documents into shards, builds an FM-index per shard and searches it for benchmark n-grams. The
corpus is never shuffled. The benchmark is broadcast as word ids, and tasks expand it into n-grams one block at a time.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayline.llm.fm_index import PADDING, FmIndex
from assayline.llm.frames import let, with_struct_fields
from assayline.llm.words import (
    TokenizedTexts,
    expand_ranges,
    lengths_to_offsets,
    iter_text_slices,
    split_words,
)
from assayline.sources.scratch import materialize

_SPAN_FIELDS = ("first_word", "end_word", "first_byte", "end_byte")
_SPANS = f"array<struct<{', '.join(f'{name}: bigint' for name in _SPAN_FIELDS)}>>"

# Terminates each document in a shard so that matches cannot cross documents. Word symbols start above this value.
_DOCUMENT_END = 1


@dataclass(frozen=True)
class _BenchmarkBlock:
    """A block of encoded benchmark items. The word ids of item ``i`` are ``words[offsets[i]:offsets[i + 1]]``."""

    item_ids: pa.Array
    vocabulary: pa.Array
    words: np.ndarray
    offsets: np.ndarray


def find_contamination(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = 10,
    shard_bytes: int = 2 << 20,
    block_bytes: int = 2 << 20,
    blocks_per_pass: int = 32,
) -> DataFrame:
    """Match documents against a benchmark (item_id, text), adding ``n_words``, ``spans``, ``item_ids`` and ``n_hit``.

    An n-gram is any ``window`` consecutive words of an item, or the entire item if it is shorter. Overlapping or
    adjacent matches are merged into ``spans`` of word and UTF-8 byte offsets with exclusive ends; ``n_hit`` counts
    their words. ``item_ids`` holds the distinct ids of the matched items, sorted as strings.

    Null or empty text has no words in either input. An item with a null id produces spans but is not listed. An empty
    benchmark matches nothing. A text longer than ``shard_bytes`` is indexed without splitting. The benchmark is split
    into blocks of up to ``block_bytes`` plus one item. Every ``blocks_per_pass`` blocks take one broadcast and one
    pass over the documents.
    """
    if window < 1 or blocks_per_pass < 1:
        raise ValueError(
            "a window needs at least one word, and a pass at least one block"
        )
    spans = F.array().cast(_SPANS)
    item_ids = F.array().cast("array<string>")
    blocks = (
        vars(_encode_benchmark_block(items))
        for items in _blocks(benchmark_df, block_bytes)
    )
    for pass_index, pass_blocks in enumerate(
        iter(lambda: list(islice(blocks, blocks_per_pass)), [])
    ):
        broadcast_blocks = documents_df.sparkSession.sparkContext.broadcast(pass_blocks)
        input_df = materialize(documents_df) if pass_index else documents_df
        documents_df = with_struct_fields(
            input_df,
            _search_benchmark_blocks(
                broadcast_blocks, window, shard_bytes, spans, item_ids
            ),
        )
        spans = F.col("spans")
        item_ids = F.col("item_ids")
    num_matched_words = F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span.end_word - span.first_word,
    )
    return documents_df.withColumn("n_hit", num_matched_words)


def remove_spans(contamination_df: DataFrame, placeholder: str = " … ") -> DataFrame:
    """Remove the spans reported by ``find_contamination`` from each text, and drop documents with no words left.

    Each span is replaced with ``placeholder``. The default counts as a word, which prevents the surrounding words from
    forming a new n-gram. Documents without spans are unchanged, even if their text is null or empty.
    """
    spans = F.col("spans")

    def extract_clean_segments(text_bytes: Column) -> Column:
        starts = F.array_prepend(spans.end_byte, 0)
        ends = F.array_append(spans.first_byte, F.length(text_bytes))
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(text_bytes, start + 1, end - start).cast(
                "string"
            ),
        )

    cleaned_text = F.array_join(
        let(F.col("text").cast("binary"), extract_clean_segments), placeholder
    )
    is_clean = F.col("n_hit") == 0
    retained_df = contamination_df.filter(
        is_clean | (F.col("n_hit") < F.col("n_words"))
    )
    return retained_df.withColumn(
        "text", F.when(is_clean, F.col("text")).otherwise(cleaned_text)
    )


def _blocks(
    benchmark_df: DataFrame, block_bytes: int
) -> Iterator[list[tuple[str | None, bytes]]]:
    """Yield blocks of ``(item_id, text)`` pairs. Always yields at least one block, which may be empty."""
    items_df = benchmark_df.filter(F.col("text") != "").select(
        F.col("item_id").cast("string"), F.col("text").cast("binary")
    )
    block, size = [], 0
    for item_id, text in items_df.toLocalIterator():
        if size >= block_bytes:
            yield block
            block, size = [], 0
        block.append((item_id, text))
        size += len(text)
    yield block


def _encode_benchmark_block(items: list[tuple[str | None, bytes]]) -> _BenchmarkBlock:
    words = split_words(pa.array([text for _, text in items], pa.binary()))
    return _BenchmarkBlock(
        pa.array([item_id for item_id, _ in items], pa.string()),
        words.vocabulary,
        words.ids,
        words.offsets,
    )


def _search_benchmark_blocks(
    broadcast_blocks: Broadcast,
    window: int,
    shard_bytes: int,
    prev_spans: Column,
    prev_item_ids: Column,
) -> Column:
    """Search each document for one pass's benchmark blocks and merge the matches with those of previous passes."""

    @F.arrow_udf(f"n_words bigint, spans {_SPANS}, item_ids array<string>")
    def search(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        blocks = [_BenchmarkBlock(**block) for block in broadcast_blocks.value]
        for texts, spans in batches:
            for shard in iter_text_slices(texts, shard_bytes):
                yield _search_shard(texts[shard], spans[shard], blocks, window)

    return let(
        search("text", prev_spans),
        lambda result: result.withField(
            "item_ids",
            F.sort_array(
                F.array_compact(F.array_union(result.item_ids, prev_item_ids))
            ),
        ),
    )


def _search_shard(
    texts: pa.Array,
    prev_spans: pa.ListArray,
    blocks: list[_BenchmarkBlock],
    window: int,
) -> pa.StructArray:
    words = split_words(texts)
    index = FmIndex(
        np.insert(words.ids + _DOCUMENT_END + 1, words.offsets[1:], _DOCUMENT_END)
    )
    # Shift each document's offset by the number of terminators inserted before it.
    doc_offsets = words.offsets + np.arange(len(words.offsets))
    flat_spans = prev_spans.flatten()
    shift = np.repeat(doc_offsets[:-1], prev_spans.value_lengths().to_numpy())
    starts, ends = (
        flat_spans.field(name).to_numpy() + shift for name in ("first_word", "end_word")
    )

    match_tables = []
    for block in blocks:
        # Words missing from the shard's vocabulary map to symbol 0.
        symbols = (
            pc.add(pc.index_in(block.vocabulary, words.vocabulary), _DOCUMENT_END + 1)
            .fill_null(0)
            .to_numpy()
        )
        items, widths, rows, counts = _find_matching_windows(
            index, symbols[block.words], block.offsets, window
        )
        # Windows with the same width and suffix array rows are the same n-gram, so deduplicate before locating them.
        _, unique_indices, item_ngrams = np.unique(
            rows << 32 | widths, return_index=True, return_inverse=True
        )
        ngrams, suffixes = expand_ranges(rows[unique_indices], counts[unique_indices])
        positions = index.locate(suffixes)
        starts, ends = _merge_intervals(
            np.append(starts, positions),
            np.append(ends, positions + widths[unique_indices][ngrams]),
        )
        text_indices, item_indices = _match_texts_to_items(
            np.searchsorted(doc_offsets, positions, "right") - 1,
            ngrams,
            items,
            item_ngrams,
        )
        match_tables.append(
            pa.table(
                {"text": text_indices, "item_id": block.item_ids.take(item_indices)}
            )
        )

    matches = pa.concat_tables(match_tables).sort_by("text")
    list_offsets = np.searchsorted(
        matches["text"].to_numpy(), np.arange(len(texts) + 1)
    )
    item_ids = pa.ListArray.from_arrays(
        list_offsets, matches["item_id"].combine_chunks()
    )
    spans = _build_span_lists(starts, ends, words, doc_offsets)
    return pa.StructArray.from_arrays(
        [np.diff(words.offsets), spans, item_ids], ["n_words", "spans", "item_ids"]
    )


def _find_matching_windows(
    index: FmIndex, symbols: np.ndarray, offsets: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Return the item index, width, first suffix array row and occurrence count of each window found in the shard.

    Uses seed-and-extend: items are split into seeds of half a window, so each window fully contains the first seed
    that starts in it. Searching the seeds first, then only the windows of matching seeds, therefore misses no match.
    """
    seed_length = (window + 1) // 2
    lengths = np.diff(offsets)
    last_starts = np.maximum(lengths - window, 0)
    items, seed_indices = expand_ranges(
        np.zeros_like(lengths),
        (last_starts + seed_length - 1) // seed_length + (lengths > 0),
    )
    matched, _, _ = _find_matching_ngrams(
        index,
        symbols,
        offsets[items] + seed_indices * seed_length,
        np.minimum(lengths, seed_length)[items],
    )

    items = items[matched]
    seed_starts = seed_indices[matched] * seed_length
    min_starts = np.maximum(seed_starts - seed_length + 1, 0)
    seeds, starts = expand_ranges(
        min_starts, np.minimum(seed_starts, last_starts[items]) - min_starts + 1
    )
    items, widths = items[seeds], np.minimum(lengths, window)[items[seeds]]
    matched, rows, counts = _find_matching_ngrams(
        index, symbols, offsets[items] + starts, widths
    )
    return items[matched], widths[matched], rows, counts


def _find_matching_ngrams(
    index: FmIndex, symbols: np.ndarray, starts: np.ndarray, widths: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the input index, first suffix array row and occurrence count of each n-gram found in the shard."""
    positions = np.arange(widths.max(initial=0))
    ngrams = np.where(
        positions < widths[:, None],
        symbols.take(starts[:, None] + positions, mode="clip"),
        PADDING,
    )
    candidates = np.flatnonzero(ngrams.all(axis=1))
    rows, counts = index.search(ngrams[candidates])
    return candidates[counts > 0], rows[counts > 0], counts[counts > 0]


def _merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and merge overlapping or adjacent intervals. A gap occurs wherever every started interval has ended."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    return np.concatenate([starts[:1], starts[gaps + 1]]), np.concatenate(
        [ends[gaps], ends[-1:]]
    )


def _build_span_lists(
    starts: np.ndarray, ends: np.ndarray, words: TokenizedTexts, doc_offsets: np.ndarray
) -> pa.ListArray:
    text_indices = np.searchsorted(doc_offsets, starts, "right") - 1
    word_bounds = np.stack([starts, ends]) - doc_offsets[text_indices]
    byte_bounds = (
        np.stack(
            [words.starts[starts - text_indices], words.ends[ends - text_indices - 1]]
        )
        - words.text_starts[text_indices]
    )
    spans = pa.StructArray.from_arrays([*word_bounds, *byte_bounds], _SPAN_FIELDS)
    return pa.ListArray.from_arrays(np.searchsorted(starts, doc_offsets), spans)


def _match_texts_to_items(
    text_indices: np.ndarray,
    text_ngrams: np.ndarray,
    item_indices: np.ndarray,
    item_ngrams: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Join texts to items on shared n-grams and return the distinct (text, item) index pairs."""
    text_indices, text_ngrams = _distinct_pairs(text_indices, text_ngrams)
    item_ngrams, item_indices = _distinct_pairs(item_ngrams, item_indices)
    starts, ends = (
        np.searchsorted(item_ngrams, text_ngrams, side) for side in ("left", "right")
    )
    text_rows, item_rows = expand_ranges(starts, ends - starts)
    return _distinct_pairs(text_indices[text_rows], item_indices[item_rows])


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(first << 32 | second), 1 << 32)
