"""Executor-side routines for random forests: feature binning, split selection and tree traversal.

A tree's root is node 1, and node i has children 2i and 2i + 1. Binned rows are stored as one array per feature.
"""

import io
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cartloom.session import pickle_module_by_value

pickle_module_by_value(__name__)

LEAF = -1

# Left and right means within this relative tolerance differ only by floating-point error.
_TIE_TOLERANCE = 1e-12


class BootstrapSample(NamedTuple):
    """Binned rows, with the number of times each appears in a tree's bootstrap sample."""

    bins: np.ndarray
    draws: np.ndarray
    labels: np.ndarray


class Subtree(NamedTuple):
    """A subtree in level order: each node's feature (or `LEAF`) and last bin that goes left, plus the leaf values."""

    features: np.ndarray
    cuts: np.ndarray
    values: np.ndarray

    def predict(self, bins: np.ndarray, rows: np.ndarray) -> np.ndarray:
        is_split = self.features != LEAF
        n_splits = np.cumsum(is_split)
        positions = np.zeros(len(rows), int)
        active = np.arange(len(rows))
        while len(active := active[is_split[positions[active]]]):
            nodes = positions[active]
            positions[active] = 2 * n_splits[nodes] - (
                bins[self.features[nodes], rows[active]] <= self.cuts[nodes]
            )
        return self.values[positions - n_splits[positions]]


@dataclass(frozen=True)
class SplitRule:
    """How nodes are split. For labels of 0 and 1, the least squared error is also the least Gini impurity."""

    n_features: int
    n_tried: int
    n_bins: int
    max_depth: int
    min_leaf_rows: int
    seed: int
    # The class weight of label 1 relative to label 0.
    positive_weight: float = 1.0

    def bootstrap(self, tree_id: int, block_id: int, n_rows: int) -> np.ndarray:
        """Return the number of times each row of a block appears in a tree's bootstrap sample."""
        indices = np.random.default_rng(
            [self.seed % 2**64, tree_id, block_id, 1]
        ).integers(n_rows, size=n_rows)
        return np.bincount(indices, minlength=n_rows).astype(np.uint8)

    def tried(self, tree_id: int, nodes: np.ndarray) -> np.ndarray:
        """Return candidate features, one column per node. Selection is hash-based, so it is the same in every task."""
        if self.n_tried == self.n_features:
            return np.arange(self.n_features)[:, None].repeat(len(nodes), axis=1)
        salts = np.random.default_rng(
            [self.seed % 2**64, tree_id]
        ).bit_generator.random_raw(self.n_features)
        hashes = salts[:, None] + nodes.astype(np.uint64)
        for factor in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
            hashes = (hashes ^ (hashes >> 31)) * np.uint64(factor)
        return hashes.argsort(axis=0)[: self.n_tried]

    def histograms(
        self,
        sample: BootstrapSample,
        rows: np.ndarray,
        node_idx: np.ndarray,
        candidates: np.ndarray,
    ) -> Iterator[list]:
        """Yield sample counts and label sums by node and bin for each row of `candidates`.

        `node_idx` gives the node index of each entry in `rows`.
        """
        n_nodes = candidates.shape[1]
        weights = sample.draws[rows].astype(float)
        terms = (weights, weights * sample.labels[rows])
        node_offsets = node_idx * self.n_bins
        for feature_offsets in candidates * len(sample.draws):
            keys = sample.bins.take(feature_offsets[node_idx] + rows) + node_offsets
            yield [
                np.bincount(keys, term, self.n_bins * n_nodes).reshape(
                    n_nodes, self.n_bins
                )
                for term in terms
            ]

    def best(
        self, histograms: Iterable, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's best feature and split bin. The feature is `LEAF` if no valid split has positive gain."""
        n_nodes = candidates.shape[1]
        features = np.full(n_nodes, LEAF)
        split_bins = np.zeros(n_nodes, int)
        best_gains = np.zeros(n_nodes)
        for node_features, histogram in zip(candidates, histograms, strict=True):
            # Most bins of a deep node are empty, so only accumulate the non-empty ones.
            nonempty = np.flatnonzero(histogram[0] > 0)
            node_idx = nonempty // self.n_bins
            bounds, inner = np.append(
                0, np.bincount(node_idx).cumsum()
            ), np.flatnonzero(node_idx[:-1] == node_idx[1:])
            cumsums, node_idx = [
                np.append(0, term.take(nonempty).cumsum()) for term in histogram
            ], node_idx[inner]
            n_left, left_sum = (
                totals[1:][inner] - totals[bounds][node_idx] for totals in cumsums
            )
            n_right, right_sum = (
                totals[bounds[1:]][node_idx] - totals[1:][inner] for totals in cumsums
            )
            (w_left, left_mean), (w_right, right_mean) = self.weigh(
                n_left, left_sum
            ), self.weigh(n_right, right_sum)
            mean_diff = np.abs(left_mean - right_mean)
            is_valid = np.minimum(n_left, n_right) >= self.min_leaf_rows
            gains = (
                w_left
                * w_right
                * mean_diff**2
                * (is_valid & (mean_diff > _TIE_TOLERANCE * np.abs(left_mean)))
            )

            improved = np.flatnonzero(gains > best_gains[node_idx])
            np.maximum.at(best_gains, node_idx[improved], gains[improved])
            best = improved[gains[improved] == best_gains[node_idx[improved]]]
            best = best[np.diff(node_idx[best], prepend=-1) > 0]
            # Place the split at the midpoint of any empty bins between the left and right children.
            features[node_idx[best]] = node_features[node_idx[best]]
            split_bins[node_idx[best]] = (
                (nonempty[inner[best]] + nonempty[inner[best] + 1] - 1)
                // 2
                % self.n_bins
            )
        return features, split_bins

    def weigh(
        self, counts: np.ndarray, sums: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return class-weighted counts and mean labels from unweighted counts and label sums."""
        if self.positive_weight != 1:
            counts = counts - sums + self.positive_weight * sums
            sums = self.positive_weight * sums
        return counts, sums / counts

    def grow(self, tree_id: int, root: int, sample: BootstrapSample) -> Subtree:
        """Build the subtree at `root`. `sample` must contain all rows that reach that node."""
        nodes = np.array([root])
        rows = np.arange(len(sample.draws))
        node_idx = np.zeros(len(sample.draws), int)
        levels = []
        while len(nodes):
            weights = sample.draws[rows]
            labels = sample.labels[rows]
            ref_labels = np.zeros(len(nodes))
            counts = np.bincount(node_idx, weights)
            sums = np.bincount(node_idx, weights * labels)
            ref_labels[node_idx] = labels
            can_split = (np.bincount(node_idx, labels != ref_labels[node_idx]) > 0) & (
                counts >= 2 * self.min_leaf_rows
            )
            features = np.full(len(nodes), LEAF)
            split_bins = np.zeros(len(nodes), sample.bins.dtype)
            if self.may_split(int(nodes[0])) and can_split.any():
                candidates = self.tried(tree_id, nodes[can_split])
                mask = can_split[node_idx]
                histograms = self.histograms(
                    sample,
                    rows[mask],
                    (can_split.cumsum() - 1)[node_idx[mask]],
                    candidates,
                )
                features[can_split], split_bins[can_split] = self.best(
                    histograms, candidates
                )
            is_split = features != LEAF
            leaf_values = self.weigh(counts, sums)[1][~is_split]
            levels.append(
                (
                    features.astype(np.min_scalar_type(-self.n_features)),
                    split_bins,
                    leaf_values,
                )
            )

            mask = is_split[node_idx]
            rows, node_idx = rows[mask], node_idx[mask]
            goes_right = (
                sample.bins.take((features * len(sample.draws))[node_idx] + rows)
                > split_bins[node_idx]
            )
            node_idx = (2 * is_split.cumsum() - 2)[node_idx] + goes_right
            nodes = (2 * nodes[is_split, None] + [0, 1]).ravel()
        return Subtree(*map(np.concatenate, zip(*levels, strict=True)))

    def may_split(self, node: int) -> bool:
        return node.bit_length() <= self.max_depth


def compute_bin_thresholds(values: np.ndarray, max_bins: int) -> list[float]:
    """Return midpoints between distinct values that define at most `max_bins` approximately equal-frequency bins."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) <= max_bins:
        return midpoints.tolist()
    thresholds = []
    for midpoint, next_midrank in zip(
        midpoints.tolist(), (counts.cumsum() - counts / 2)[1:], strict=True
    ):
        if next_midrank > (len(thresholds) + 1) * len(values) / max_bins:
            thresholds.append(midpoint)
    return thresholds


def bin_type(thresholds: Sequence[Sequence[float]]) -> np.dtype:
    return np.min_scalar_type(max(map(len, thresholds)))


def to_bins(matrix: np.ndarray, thresholds: Sequence[Sequence[float]]) -> np.ndarray:
    bins = [
        np.searchsorted(edges, values)
        for edges, values in zip(thresholds, matrix.T, strict=True)
    ]
    return np.array(bins, bin_type(thresholds))


def group_by_tree(entries: Iterable[Sequence]) -> dict[int, dict[int, list]]:
    """Group `(tree_id, node, *rest)` entries into `{tree_id: {node: rest}}`."""
    trees = defaultdict(dict)
    for tree_id, node, *rest in entries:
        trees[tree_id][node] = rest
    return trees


def route_rows_to_nodes(
    splits: Mapping[int, Sequence[int]],
    bins: np.ndarray,
    rows: np.ndarray,
    nodes: Collection[int],
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield `(node, rows)` for each non-empty node in `nodes`. `splits` maps ancestors to a feature and split bin."""
    ancestors = {
        node >> shift for node in nodes for shift in range(1, node.bit_length())
    }
    stack = [(1, rows)]
    while stack:
        node, rows = stack.pop()
        if len(rows) and node in ancestors:
            feature, split_bin = splits[node]
            goes_left = bins[feature].take(rows) <= split_bin
            stack += [
                (2 * node, rows.compress(goes_left)),
                (2 * node + 1, rows.compress(~goes_left)),
            ]
        elif len(rows) and node in nodes:
            yield node, rows


def compress_arrays(*arrays: np.ndarray) -> bytes:
    """Serialize arrays to one zstd blob. Bin indices use few bits, which Spark's default codecs fail to exploit."""
    buffer = io.BytesIO()
    for array in arrays:
        np.save(buffer, array)
    return buffer.tell().to_bytes(8) + pa.compress(
        buffer.getvalue(), "zstd", asbytes=True
    )


def unpack(data: bytes) -> list[np.ndarray]:
    size, arrays = int.from_bytes(data[:8]), []
    buffer = io.BytesIO(pa.decompress(data[8:], size, "zstd", asbytes=True))
    while buffer.tell() < size:
        arrays.append(np.load(buffer))
    return arrays
