"""Compute weighted MinHash signatures and exact similarity for bags of word shingles within a task."""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from assayline.llm.words import expand_ranges, lengths_to_offsets, split_words

SAMPLE_BYTES = 2

# An odd multiplier derived from the golden ratio (Fibonacci hashing).
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_VARIATE_BITS = 13
# Shingles are sampled in chunks of this size so that the working arrays fit in the CPU cache.
_RUN = 256


@dataclass(frozen=True)
class Bags:
    """The distinct hashed shingles of each text in a batch. Text ``i`` spans ``offsets[i]:offsets[i + 1]``."""

    shingles: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def features(self, num_features: int) -> np.ndarray:
        """Map each shingle to one of ``num_features`` hashed feature indices."""
        return ((self.shingles >> 32) * num_features >> 32).astype(np.int64)

    def scaled(self, feature_weights: np.ndarray) -> "Bags":
        """Return a copy with each shingle's weight multiplied by its feature weight."""
        return replace(
            self,
            weights=self.weights * feature_weights[self.features(len(feature_weights))],
        )


def count_shingles(texts: pa.Array, width: int) -> Bags:
    """Count each shingle of ``width`` words in each text. A text with 1 to ``width`` words produces one shingle."""
    words = split_words(texts)
    word_hashes = pd.util.hash_array(
        words.vocabulary.to_numpy(zero_copy_only=False), categorize=False
    )
    padded = np.insert(
        word_hashes[words.ids], np.repeat(words.offsets[1:], width - 1), 0
    )
    window_hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for i in range(width):
        window_hashes = _mix_hash(window_hashes + padded[i : i + len(window_hashes)])

    word_counts = np.diff(words.offsets)
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    text_indices, starts = expand_ranges(
        lengths_to_offsets(word_counts + width - 1)[:-1], shingle_counts
    )
    shingles = window_hashes[starts]
    offsets = lengths_to_offsets(shingle_counts)
    for start, end in pairwise(offsets):
        shingles[start:end].sort()
    run_starts = np.flatnonzero(
        (np.diff(text_indices, prepend=-1) != 0) | (shingles != np.roll(shingles, 1))
    )
    return Bags(
        shingles[run_starts],
        np.diff(run_starts, append=len(shingles)),
        np.searchsorted(run_starts, offsets),
    )


@dataclass(frozen=True)
class WeightedMinHashSampler:
    """Improved consistent weighted sampling (Ioffe, 2010).

    The probability that two bags collide on a sample equals their weighted Jaccard similarity. The paper's variates
    r, c and beta are looked up in three seeded tables, each indexed by different bits of the shingle hash, which is far
    cheaper than generating them per shingle.
    """

    samples: int
    seed: int = 0

    @cached_property
    def _variates(self) -> list[np.ndarray]:
        rng = np.random.default_rng(self.seed)
        shape = (1 << _VARIATE_BITS, self.samples)
        tables = (
            rng.standard_gamma(2, shape),
            np.log(rng.standard_gamma(2, shape)),
            rng.random(shape),
        )
        return [table.astype(np.float32) for table in tables]

    def signatures(self, bags: Bags) -> pa.Array:
        """Return each bag's signature, with each sample hashed to ``SAMPLE_BYTES`` bytes, or null for an empty bag."""
        rows = np.stack(
            [
                bags.shingles >> i * _VARIATE_BITS & (1 << _VARIATE_BITS) - 1
                for i in range(3)
            ]
        )
        rows, log_weights = rows.astype(np.intp), np.log(bags.weights).astype(
            np.float32
        )
        bag_slices = (slice(start, end) for start, end in pairwise(bags.offsets))
        return pa.array(
            [
                self._sign(bags.shingles[s], log_weights[s], rows[:, s])
                for s in bag_slices
            ],
            pa.binary(),
        )

    def _sign(
        self, shingles: np.ndarray, log_weights: np.ndarray, table_rows: np.ndarray
    ) -> bytes | None:
        if not len(shingles):
            return None
        minima = np.full(self.samples, np.inf)
        hashes = np.zeros(self.samples, np.uint64)
        cols = np.arange(self.samples)
        for start in range(0, len(shingles), _RUN):
            chunk = slice(start, start + _RUN)
            r, log_c, beta = (
                table.take(rows, axis=0)
                for table, rows in zip(self._variates, table_rows[:, chunk])
            )
            t = np.floor(log_weights[chunk, None] / r + beta)
            log_a = log_c - r * (t - beta + 1)
            best = log_a.argmin(axis=0)
            sample = shingles[chunk][best] + t[best, cols].astype(np.int64).view(
                np.uint64
            )
            hashes = np.where(log_a[best, cols] < minima, sample, hashes)
            minima = np.minimum(log_a[best, cols], minima)
        return _mix_hash(hashes).astype(f"<u{SAMPLE_BYTES}").tobytes()


def find_spanning_edges(
    bags: Bags, labels: np.ndarray, probes: np.ndarray, threshold: float
) -> Iterator[tuple[int, int]]:
    """Compare each bag in ``probes`` with all bags by weighted Jaccard similarity. Bags must not be empty.

    Starting from the component ``labels``, yield only the pairs that meet the threshold and merge two components. This
    produces fewer edges than there are bags, but the same connected components as yielding every matching pair.
    """
    shingle_ids, unique_shingles = pd.factorize(bags.shingles)
    total_weights = np.add.reduceat(bags.weights, bags.offsets[:-1])
    labels = labels.copy()
    for probe in probes:
        probe_slice = slice(*bags.offsets[probe : probe + 2])
        probe_weights = np.zeros(len(unique_shingles))
        probe_weights[shingle_ids[probe_slice]] = bags.weights[probe_slice]
        intersection = np.add.reduceat(
            np.minimum(probe_weights[shingle_ids], bags.weights), bags.offsets[:-1]
        )
        similarity = np.round(
            intersection / (total_weights + total_weights[probe] - intersection), 9
        )
        for match in np.flatnonzero(
            (similarity >= threshold) & (labels != labels[probe])
        ):
            if labels[match] != labels[probe]:
                labels[labels == labels[match]] = labels[probe]
                yield probe, match


def _mix_hash(values: np.ndarray) -> np.ndarray:
    mixed = values * _HASH_MULTIPLIER
    return mixed ^ mixed >> 32
