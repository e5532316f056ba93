"""Tokenize text, either with column expressions or on whole Arrow batches within a task."""

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of digits, lowercase letters and non-ASCII characters. A token is a run of non-whitespace characters.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
TOKEN = r"[^\x20\x09-\x0D]+"

SLICE_BYTES = 1 << 20

# Maps each UTF-8 byte to its lowercase form, or to 0 for non-word bytes.
_CASE_FOLD_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0 for byte in range(256)
).lower()


def extract_words(text: Column) -> Column:
    """Lowercase the text's ASCII letters and return its words."""
    return F.regexp_extract_all(lower_ascii(text), F.lit(WORD), 0)


def extract_tokens(text: Column) -> Column:
    """Split the text on whitespace without normalizing the tokens."""
    return F.regexp_extract_all(text, F.lit(TOKEN), 0)


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts, stored in flat arrays.

    The words of text ``i`` span ``offsets[i]:offsets[i + 1]``, and its bytes begin at ``text_starts[i]`` in ``data``,
    where each text is newline-terminated. Word ``j`` is ``vocabulary[ids[j]]`` and spans bytes ``starts[j]:ends[j]``.
    """

    data: np.ndarray
    text_starts: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    ids: np.ndarray
    vocabulary: pa.Array


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into the same words as ``extract_words`` and dictionary-encode them. Null texts have no words."""
    empty, newline = (pa.scalar(value, pa.large_binary()) for value in (b"", b"\n"))
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.large_binary()).fill_null(empty), empty, newline
    )
    text_starts = lengths_to_offsets(pc.binary_length(terminated).to_numpy())
    data = terminated.buffers()[2].to_pybytes()[: text_starts[-1]]
    case_folded = np.frombuffer(data.translate(_CASE_FOLD_TABLE), np.uint8)
    in_word = case_folded > 0
    starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(ends - starts)),
        pa.py_buffer(case_folded[in_word]),
    ]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()
    offsets = np.searchsorted(starts, text_starts)
    ids = encoded.indices.to_numpy()
    return TokenizedTexts(
        np.frombuffer(data, np.uint8),
        text_starts,
        offsets,
        starts,
        ends,
        ids,
        encoded.dictionary,
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive segments to their start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand integer ranges into two flat arrays: each element's range index and its value."""
    range_indices = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - lengths_to_offsets(lengths)[:-1])[range_indices],
    )


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Split a batch at text boundaries into slices of at most ``slice_bytes`` plus one text, to bound task memory."""
    text_starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[
        :-1
    ]
    slice_starts = np.flatnonzero(
        np.diff(text_starts // slice_bytes, prepend=-1)
    ).tolist()
    return map(slice, slice_starts, [*slice_starts[1:], len(texts)])


def map_texts(
    text: Column, schema: str, func: Callable[[pa.Array], pa.Array]
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, one size-bounded slice at a time."""

    @F.arrow_udf(schema)
    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            func(texts[text_slice])
            for texts in batches
            for text_slice in iter_text_slices(texts)
        )

    return map_batches(text)
