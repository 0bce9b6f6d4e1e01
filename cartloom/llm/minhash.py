"""Executor-side routines for near-duplicate detection: shingling, MinHash LSH, odd sketches and exact Jaccard."""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa

from cartloom.llm.words import (
    to_list_array,
    hash_words,
    iter_text_chunks,
    lengths_to_offsets,
    positions_within_runs,
    splitmix64,
    split_words,
)
from cartloom.session import pickle_module_by_value

pickle_module_by_value(__name__)

N_SAMPLES = 200
SKETCH_BITS = 1024
MAX_MISS_PROBABILITY = 1e-6
SIGNATURE_SCHEMA = "n_shingles long, digest binary, buckets array<long>, sketch binary"

_MULTIPLIERS = splitmix64(np.arange(N_SAMPLES, dtype=np.uint64)).astype(
    np.uint32
) | np.uint32(1)
_CACHED_BYTES = 1 << 20
_OVERLAP_COLUMNS = 4096


class JaccardMatcher:
    """Match sets of word shingles where `intersection >= threshold * union`, with sketches for prefiltering.

    Text is split on ASCII whitespace and A-Z is lowercased. A text with fewer than `shingle_words` words produces a
    single shingle. Shingles are represented by their 64-bit hashes.
    """

    def __init__(self, shingle_words: int, threshold: float):
        self.shingle_words = shingle_words
        self.threshold = Fraction(threshold).limit_denominator(10_000)
        valid_widths = [
            width
            for width in range(1, 21)
            if 0 < threshold <= 1
            and (1 - threshold**width) ** (N_SAMPLES // width) <= MAX_MISS_PROBABILITY
        ]
        if not valid_widths:
            raise ValueError(
                f"{N_SAMPLES} MinHash samples cannot find the pairs of similarity {threshold}."
            )
        self.band_width = max(valid_widths)
        # Allow six standard deviations of sampling error, plus a margin for bit collisions in the sketch.
        self.least_estimate = (
            threshold
            - 6 * math.sqrt(threshold * (1 - threshold) / N_SAMPLES)
            - (1 - threshold) / 20
        )

    def shingles(self, texts: pa.Array) -> pa.ListArray:
        """Return the list of distinct shingle hashes for each text."""
        shingle_sets = map(self._sets, iter_text_chunks(texts))
        return pa.concat_arrays(
            [
                to_list_array(hashes.view(np.int64), _parent_indices(sizes), len(sizes))
                for hashes, sizes in shingle_sets
            ]
        )

    def signatures(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's shingle count, 128-bit shingle set digest, LSH bucket per band, and odd sketch."""
        return pa.concat_arrays(
            [
                self._sign(*self._sets(chunk))
                for chunk in iter_text_chunks(texts, _CACHED_BYTES)
            ]
        )

    def may_resemble(self, tile: pa.Table) -> np.ndarray:
        """Return a boolean matrix of row pairs that could meet the threshold, based on `sketch` and `n_shingles`."""
        sketches = np.frombuffer(
            b"".join(tile["sketch"].to_pylist()), np.uint64
        ).reshape(len(tile), -1)
        sizes = tile["n_shingles"].to_numpy()
        passes_size_filter = self._passes(
            np.minimum.outer(sizes, sizes), np.maximum.outer(sizes, sizes)
        )
        return passes_size_filter & (
            estimate_similarities(sketches) >= self.least_estimate
        )

    def resemble(self, tile: pa.Table) -> np.ndarray:
        """Return a boolean matrix of row pairs whose exact Jaccard similarity on `text` meets the threshold."""
        hashes, sizes = self._sets(
            tile["text"].cast(pa.large_binary()).combine_chunks()
        )
        order = np.argsort(hashes)
        is_run_start = np.concatenate([[True], np.diff(hashes[order]) != 0, [True]])
        is_shared = ~(is_run_start[:-1] & is_run_start[1:])
        rows = _parent_indices(sizes)[order[is_shared]]
        columns = np.cumsum(is_run_start[:-1][is_shared]) - 1

        # Multiply the incidence matrix (rows by shared shingles) by its transpose to get the intersection sizes.
        intersections = np.zeros((len(sizes), len(sizes)), np.int64)
        n_columns = columns.max(initial=-1) + 1
        for start in range(0, n_columns, _OVERLAP_COLUMNS):
            chunk = slice(*np.searchsorted(columns, [start, start + _OVERLAP_COLUMNS]))
            incidence = np.zeros(
                (len(sizes), min(_OVERLAP_COLUMNS, n_columns - start)), np.float32
            )
            incidence[rows[chunk], columns[chunk] - start] = 1
            intersections += (incidence @ incidence.T).astype(np.int64)
        return self._passes(intersections, np.add.outer(sizes, sizes) - intersections)

    def _passes(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        return (
            self.threshold.denominator * intersection
            >= self.threshold.numerator * union
        )

    def _sets(self, texts: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes in one flat array, along with the number of hashes per text."""
        words = split_words(texts)
        pad_width = self.shingle_words - 1
        padded = np.insert(
            hash_words(words.vocabulary)[0][words.codes],
            np.repeat(words.offsets[1:], pad_width),
            0,
        )
        window_hashes = np.zeros(max(0, len(padded) - pad_width), np.uint64)
        for shift in range(self.shingle_words):
            window_hashes *= np.uint64(0x9E3779B97F4A7C15)
            window_hashes += padded[shift : shift + len(window_hashes)]
        counts = np.where(words.counts > 0, np.maximum(words.counts - pad_width, 1), 0)
        hashes = splitmix64(
            window_hashes[
                np.repeat(lengths_to_offsets(words.counts + pad_width)[:-1], counts)
                + positions_within_runs(counts)
            ]
        )

        offsets = lengths_to_offsets(counts)
        for start, end in zip(offsets, offsets[1:]):
            hashes[start:end].sort()
        is_run_start = hashes != np.roll(hashes, 1)
        is_run_start[offsets[:-1][counts > 0]] = True
        return hashes[is_run_start], np.diff(
            lengths_to_offsets(is_run_start.astype(np.int64))[offsets]
        )

    def _sign(self, hashes: np.ndarray, sizes: np.ndarray) -> pa.StructArray:
        n_texts, is_nonempty = len(sizes), sizes > 0
        starts = lengths_to_offsets(sizes)[:-1][is_nonempty]
        digests = np.zeros((n_texts, 2), np.uint64)
        digests[is_nonempty] = np.column_stack(
            [np.add.reduceat(values, starts) for values in (hashes, splitmix64(hashes))]
        )

        hashes32 = hashes.astype(np.uint32) | np.uint32(1)
        minhashes = np.zeros((n_texts, N_SAMPLES), np.uint64)
        minhashes[is_nonempty] = np.column_stack(
            [
                np.minimum.reduceat(hashes32 * multiplier, starts)
                for multiplier in _MULTIPLIERS
            ]
        )
        samples = splitmix64(
            minhashes * np.uint64(N_SAMPLES) + np.arange(N_SAMPLES, dtype=np.uint64)
        )

        n_bands = N_SAMPLES // self.band_width
        buckets = (
            samples[:, : n_bands * self.band_width]
            .reshape(-1, self.band_width)
            .sum(axis=1)
            .view(np.int64)
        )
        bit_indices = (samples % np.uint64(SKETCH_BITS)).astype(np.int64)
        parities = np.zeros((n_texts, SKETCH_BITS), bool)
        for column in bit_indices.T:
            parities[np.arange(n_texts), column] ^= True
        fields = {
            "n_shingles": sizes,
            "digest": pa.array(map(bytes, digests), pa.binary()),
            "buckets": to_list_array(
                buckets, np.repeat(np.arange(n_texts), n_bands), n_texts
            ),
            "sketch": pa.array(map(bytes, np.packbits(parities, axis=1)), pa.binary()),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def estimate_similarities(sketches: np.ndarray) -> np.ndarray:
    """Estimate pairwise Jaccard similarity from odd sketches (Mitzenmacher, Pagh and Pham, 2014).

    Each row of `sketches` is one sketch packed into machine words, and each MinHash sample flips one bit. Samples
    shared by two sets cancel in the XOR of their sketches, so for similar sets the popcount gives the number of
    differing samples almost exactly.
    """
    hamming_distances = np.zeros((len(sketches), len(sketches)), np.int32)
    for word in sketches.T:
        hamming_distances += np.bitwise_count(word[:, None] ^ word)
    return 1 + SKETCH_BITS / (4 * N_SAMPLES) * np.log(
        np.maximum(1 - 2 * hamming_distances / SKETCH_BITS, 1e-9)
    )


def _parent_indices(sizes: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(sizes)), sizes)
