"""Per-line features for a batch of texts, scaled to roughly 0 to 1."""

import string
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from assayline.llm.words import TokenizedTexts, split_words

# Character classes whose proportions are used as features. Characters are classified by their first UTF-8 byte.
_CHAR_CLASSES = {
    "blank": string.whitespace.encode(),
    "lower": string.ascii_lowercase.encode(),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "stop": b".?",
    "pause": b",;:'\"()-",
    "exclamation": b"!",
    "divider": b"|/\\_=~",
    "symbol": b"#$%&*+<>@[]^`{}",
    "beyond_ascii": bytes(range(0xC0, 0x100)),
    "control": bytes([*range(0x09), *range(0x0E, 0x20), 0x7F]),
}
_CONTINUATION = len(_CHAR_CLASSES)
_BYTE_TO_CLASS = np.array(
    [
        next(
            (
                idx
                for idx, members in enumerate(_CHAR_CLASSES.values())
                if byte in members
            ),
            _CONTINUATION,
        )
        for byte in range(256)
    ],
    np.uint8,
)

FEATURES = (
    *_CHAR_CLASSES,
    "same_as_last_word",
    "repeated_words",
    "repeated_triples",
    "length",
    "word_length",
    "constant",
)


@dataclass(frozen=True)
class LineFeatures:
    """A ``FEATURES`` vector and visible character count for each line in a batch, plus the line count of each text."""

    features: np.ndarray
    visible: np.ndarray
    per_text: np.ndarray


def extract_line_features(texts: pa.Array) -> LineFeatures:
    """Split texts on newlines and compute features for each line. A null text is treated as one empty line."""
    words = split_words(texts)
    line_ends = np.flatnonzero(words.data == ord("\n")) + 1
    bin_ids = np.repeat(
        np.arange(len(line_ends)) * (_CONTINUATION + 1), np.diff(line_ends, prepend=0)
    ) + _BYTE_TO_CLASS.take(words.data)
    class_counts = np.bincount(
        bin_ids, minlength=len(line_ends) * (_CONTINUATION + 1)
    ).reshape(len(line_ends), -1)[:, :_CONTINUATION]
    char_counts = class_counts.sum(axis=1)
    visible_counts = char_counts - class_counts[:, 0]
    word_counts = np.diff(np.searchsorted(words.starts, line_ends), prepend=0)

    line_ids = np.repeat(np.arange(len(line_ends)), word_counts)
    repeat_ratios = [
        np.bincount(line_ids, flags, len(line_ends)) / (word_counts + 1)
        for flags in _repetition_flags(words, line_ids)
    ]
    size_features = [
        np.log1p(visible_counts) / 6,
        np.log1p(visible_counts / np.maximum(word_counts, 1)) / 3,
        np.ones(len(line_ends)),
    ]
    # The square root spreads out small proportions, where prose and low-quality text differ.
    features = np.column_stack(
        [np.sqrt(class_counts / char_counts[:, None]), *repeat_ratios, *size_features]
    ).astype(np.float32)
    return LineFeatures(
        features,
        visible_counts,
        np.diff(np.searchsorted(line_ends, words.text_starts, "right")),
    )


def _repetition_flags(words: TokenizedTexts, line_ids: np.ndarray) -> list[np.ndarray]:
    """Return per-word flags: equals the previous word, already seen in its line, ends a trigram seen in its text."""
    word_ids = words.ids.astype(np.int64) + 1
    lengths = np.diff(words.offsets)
    text_ids = np.repeat(np.arange(len(lengths)), lengths)
    positions = np.arange(len(word_ids)) - words.offsets[text_ids]
    lag1_ids, lag2_ids = (np.roll(word_ids, lag) * (positions >= lag) for lag in (1, 2))
    trigram_ids = text_ids
    for ids in (lag2_ids, lag1_ids, word_ids):
        trigram_ids = pd.factorize(trigram_ids << 32 | ids)[0]
    return [
        word_ids == lag1_ids,
        _seen_before(pd.factorize(line_ids << 32 | word_ids)[0]),
        _seen_before(trigram_ids),
    ]


def _seen_before(codes: np.ndarray) -> np.ndarray:
    """Flag duplicate codes. Codes are assigned in first-seen order, so only a new one raises the running maximum."""
    return np.diff(np.maximum.accumulate(codes), prepend=-1) == 0
