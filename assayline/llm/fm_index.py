"""A word-level FM-index for a single shard (Ferragina and Manzini, 2000). All queries are vectorised over batches."""

import numpy as np

# Right-pads shorter phrases so that all phrases in a batch have the same length.
PADDING = -1

_PACKED_BITS = 21


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in sorted order. The last symbol must be the unique minimum.

    Uses prefix doubling, re-sorting only the suffixes that are still tied.
    """
    last = len(symbols) - 1
    suffix_array = np.arange(last + 1)
    ranks = symbols.astype(np.int64)
    tied_rows = np.arange(last + 1)
    prefix_len = 1
    n_bits = max(last, int(symbols.max())).bit_length()
    while len(tied_rows):
        suffixes = suffix_array[tied_rows]
        rank_pairs = (
            ranks[suffixes] << n_bits | ranks[np.minimum(suffixes + prefix_len, last)]
        )
        keys, suffixes = _sort_pairs(rank_pairs, suffixes, n_bits)
        is_group_start = np.diff(keys, prepend=-1) != 0
        suffix_array[tied_rows] = suffixes
        ranks[suffixes] = np.maximum.accumulate(tied_rows * is_group_start)
        tied_rows = tied_rows[~(is_group_start & np.append(is_group_start[1:], True))]
        prefix_len = 2 * prefix_len
    return suffix_array


def _sort_pairs(
    keys: np.ndarray, suffixes: np.ndarray, n_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort both arrays by key. Pairs that fit in one integer are packed, which sorts several times faster."""
    if n_bits <= _PACKED_BITS:
        packed = np.sort(keys << n_bits | suffixes)
        return packed >> n_bits, packed & (1 << n_bits) - 1
    sort_order = np.argsort(keys)
    return keys[sort_order], suffixes[sort_order]


class _RankBitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, flags: np.ndarray) -> None:
        packed = np.packbits(flags, bitorder="little")
        self._blocks = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        self._through = np.cumsum(np.bitwise_count(self._blocks), dtype=np.int64)

    def probe(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bit at each position and the number of set bits before it."""
        block_idx = positions >> 6
        remaining_bits = self._blocks[block_idx] >> (positions & 63).astype(np.uint64)
        return (remaining_bits & 1).astype(bool), self._through[
            block_idx
        ] - np.bitwise_count(remaining_bits)


class WaveletTree:
    """A wavelet tree with a level-wise layout (Claude and Navarro, 2012).

    Levels partition on the least significant bit first, so the leaves are sorted by symbol. A traversal therefore ends
    at the number of smaller symbols plus the symbol's rank, which is the LF mapping used by backward search.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            is_one = symbols & 1 << level > 0
            zero_symbols = symbols.compress(~is_one)
            self._levels.append((_RankBitVector(is_one), len(zero_symbols)))
            symbols = np.concatenate([zero_symbols, symbols.compress(is_one)])

    def descend(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Count all smaller symbols plus equal ones before each position. ``symbols`` defaults to those stored there."""
        for level, (bit_vector, n_zeros) in enumerate(self._levels):
            stored_bits, ones_before = bit_vector.probe(positions)
            is_one = stored_bits if symbols is None else symbols >> level & 1
            positions = np.where(is_one, n_zeros + ones_before, positions - ones_before)
        return positions


class FmIndex:
    """The Burrows-Wheeler transform of positive symbols, with a suffix array sampled every ``sample_rate`` positions."""

    def __init__(self, symbols: np.ndarray, sample_rate: int = 8) -> None:
        terminated = np.append(symbols, 0).astype(np.int32)
        suffix_array = build_suffix_array(terminated)
        is_sampled = suffix_array % sample_rate == 0
        self._rows = len(terminated)
        self._transform = WaveletTree(terminated[suffix_array - 1])
        self._sampled = _RankBitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first matching suffix array row and the match count for each phrase (a row of indexed symbols)."""
        bounds = np.tile(np.array([0, self._rows]), (len(phrases), 1))
        for symbols in phrases.T[::-1]:
            active = np.flatnonzero(
                (bounds[:, 0] < bounds[:, 1]) & (symbols != PADDING)
            )
            bounds[active] = self._transform.descend(
                bounds[active], symbols[active, None]
            )
        return bounds[:, 0], bounds[:, 1] - bounds[:, 0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Map suffix array rows to text positions by stepping back to the nearest sampled suffix."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled, sample_idx = self._sampled.probe(rows)
            positions[pending[is_sampled]] = (
                self._samples[sample_idx[is_sampled]] + steps
            )
            rows = self._transform.descend(rows[~is_sampled])
            pending = pending[~is_sampled]
            steps = steps + 1
        return positions
