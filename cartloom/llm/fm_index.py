"""Word-level FM-index (Ferragina and Manzini, 2000), built per shard within a single task.

All methods are vectorized over arrays of phrases or rows.
"""

import numpy as np

from cartloom.llm.words import lengths_to_offsets
from cartloom.session import pickle_module_by_value

pickle_module_by_value(__name__)


class RankBitVector:
    """Bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self.ones_before = lengths_to_offsets(
            np.bitwise_count(self.words).astype(np.int64)
        )

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.words[positions >> 6] >> (positions & 63).astype(np.uint64)
            & np.uint64(1)
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        low_bits_mask = (
            np.uint64(1) << (positions & 63).astype(np.uint64)
        ) - np.uint64(1)
        return self.ones_before[positions >> 6] + np.bitwise_count(
            self.words[positions >> 6] & low_bits_mask
        )


class WaveletTree:
    """Pointerless wavelet tree for symbol rank queries, with one bit vector per level (Claude and Navarro, 2012)."""

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        self.levels = []
        for shift in reversed(range((alphabet_size - 1).bit_length())):
            bits = symbols & (1 << shift) != 0
            left = np.compress(~bits, symbols)
            right = np.compress(bits, symbols)
            self.levels.append((shift, RankBitVector(bits), len(left)))
            symbols = np.concatenate([left, right])
        run_starts = np.flatnonzero(np.diff(symbols, prepend=-1))
        self.leaf_starts = np.zeros(alphabet_size, np.int64)
        self.leaf_starts[symbols[run_starts]] = run_starts

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before its given position. Every symbol must exist in the sequence."""
        for shift, bits, n_left in self.levels:
            n_ones = bits.rank(positions)
            positions = np.where(
                symbols >> shift & 1, n_left + n_ones, positions - n_ones
            )
        return positions - self.leaf_starts[symbols]

    def symbol_and_rank(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its number of earlier occurrences."""
        symbols = np.zeros(len(positions), np.int64)
        for _, bits, n_left in self.levels:
            n_ones = bits.rank(positions)
            is_right_child = bits[positions]
            symbols = symbols << 1 | is_right_child
            positions = np.where(is_right_child, n_left + n_ones, positions - n_ones)
        return symbols, positions - self.leaf_starts[symbols]


class FMIndex:
    """FM-index over positive integer symbols. The suffix array is sampled every `sample_step` text positions."""

    def __init__(self, symbols: np.ndarray, sample_step: int = 16):
        text = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(text)
        self.frequencies = np.bincount(text)
        self.first_rows = lengths_to_offsets(self.frequencies)
        self.last_column = WaveletTree(text[suffixes - 1], len(self.frequencies))
        is_sampled = suffixes % sample_step == 0
        self.is_sampled = RankBitVector(is_sampled)
        self.samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the suffix array range `low:high` of each phrase `symbols[end - length:end]` by backward search."""
        low = np.zeros(len(ends), np.int64)
        high = np.full(len(ends), self.first_rows[-1])
        is_known = (symbols > 0) & (symbols < len(self.frequencies))
        is_known[is_known] = self.frequencies[symbols[is_known]] > 0
        n_unknown = lengths_to_offsets((~is_known).astype(np.int64))
        high[n_unknown[ends] > n_unknown[ends - lengths]] = 0

        active = np.arange(len(ends))
        for step in range(lengths.max(initial=0)):
            active = active[(low[active] < high[active]) & (step < lengths[active])]
            symbol = symbols[ends[active] - 1 - step]
            ranks = self.last_column.rank(symbol, np.stack([low[active], high[active]]))
            low[active], high[active] = self.first_rows[symbol] + ranks
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row's suffix by following the LF-mapping to a sampled position."""
        positions = np.zeros(len(rows), np.int64)
        pending = np.arange(len(rows))
        n_steps = 0
        while len(pending):
            is_sampled = self.is_sampled[rows]
            positions[pending[is_sampled]] = (
                self.samples[self.is_sampled.rank(rows[is_sampled])] + n_steps
            )
            symbols, ranks = self.last_column.symbol_and_rank(rows[~is_sampled])
            rows = self.first_rows[symbols] + ranks
            pending = pending[~is_sampled]
            n_steps = n_steps + 1
        return positions


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only tied suffixes. `text` must end with a unique 0."""
    n = len(text)
    suffixes = np.arange(n)
    rank = lengths_to_offsets(np.bincount(text))[text]
    tied_rows, prefix_len = np.arange(n), 1
    while len(tied_rows):
        tied = suffixes[tied_rows]
        keys, tied = _sort_pairs(
            rank[tied] * n + rank[np.minimum(tied + prefix_len, n - 1)], tied, n
        )
        is_group_start = np.diff(keys, prepend=-1, append=-1) != 0
        suffixes[tied_rows] = tied
        rank[tied] = np.maximum.accumulate(tied_rows * is_group_start[:-1])
        tied_rows = np.compress(~(is_group_start[:-1] & is_group_start[1:]), tied_rows)
        prefix_len = 2 * prefix_len
    return suffixes


def _sort_pairs(
    keys: np.ndarray, values: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort keys (< n * n) and values (< n) by key. Pairs that fit in one integer are packed for a much faster sort."""
    value_bits = n.bit_length()
    if 3 * value_bits > 63:
        order = np.argsort(keys)
        return keys[order], values[order]
    packed = np.sort(keys << value_bits | values)
    return packed >> value_bits, packed & (1 << value_bits) - 1
