"""Binned training data and running predictions for gradient boosting, with residual histograms by node and bin.

A fit makes thousands of short passes, so the data is an RDD with one element per partition, holding its bins, labels
and outputs as arrays. Each pass is then a single stage with no query planning. Creating an RDD also costs more than
running a small pass, so all passes for a tree reuse one RDD and send their parameters through a local property.
"""

import gc
import json
import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.sql import Row

from cartloom.models.blocks import FAN_IN, Block, Blocks
from cartloom.models.splits import route_rows_to_nodes
from cartloom.session import pickle_module_by_value
from cartloom.sources.store import checkpointed

pickle_module_by_value(__name__)

# A worker's socket delays writes smaller than a packet by about 40 ms, so small blocks are padded to this size.
MIN_BLOCK_BYTES = 2**17

# Threshold for `gc.freeze()`: more objects than a pass allocates, but fewer than a library import does.
MAX_UNFROZEN_OBJECTS = 5_000

# The local property that tells a job's tasks which nodes to compute histograms for.
_REQUEST_KEY = "cartloom.boosting.request"

# Maps each split node of a tree to its feature and the last bin that goes left.
Splits = Mapping[int, Sequence[int]]

# Computes a tree's regression target from the labels and the current outputs.
Target = Callable[[np.ndarray, np.ndarray], np.ndarray]


def plain_labels(labels: np.ndarray, outputs: np.ndarray) -> np.ndarray:
    return labels.astype(float)


def squared_error_residuals(labels: np.ndarray, outputs: np.ndarray) -> np.ndarray:
    return 2 * (labels - outputs)


def log_loss_residuals(labels: np.ndarray, outputs: np.ndarray) -> np.ndarray:
    """Return the negative gradient of MLlib's log loss, where labels are -1 or 1 and outputs are half the log-odds."""
    return 2 * (labels - np.tanh(outputs))


class Residuals:
    """Cached blocks of binned rows, with outputs initialised to 0. Use as a context manager to unpersist them."""

    def __init__(self, blocks: Blocks, n_bins: int, label_type: type):
        bin_type = np.min_scalar_type(n_bins - 1)

        def to_batch(block: Block) -> Iterator[pa.RecordBatch]:
            arrays = {
                "bins": block.features.astype(bin_type),
                "labels": block.labels.astype(label_type),
            }
            yield pa.record_batch(
                {name: [array.tobytes()] for name, array in arrays.items()}
            )

        def to_arrays(row: Row) -> tuple:
            labels = np.frombuffer(row.labels, label_type)
            arrays = (
                np.frombuffer(row.bins, bin_type).reshape(-1, len(labels)),
                labels,
                np.zeros(len(labels)),
            )
            return *arrays, bytes(
                max(MIN_BLOCK_BYTES - sum(array.nbytes for array in arrays), 0)
            )

        packed_df = blocks.flat_map(to_batch, "bins binary, labels binary")
        self._spark = packed_df.sparkSession
        self._n_bins = n_bins
        self._earlier_caches = ExitStack()
        self._checkpoint = ExitStack()
        self._hold(packed_df.rdd.map(to_arrays))
        self._n_partitions = self._rows.getNumPartitions()

    def _hold(self, rows: RDD) -> None:
        # A serialized cache would have to be decompressed in every pass.
        self._rows, self._counters = (
            rows.persist(StorageLevel.MEMORY_AND_DISK_DESER),
            {},
        )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        with self._checkpoint, self._earlier_caches:
            self._rows.unpersist()

    def histograms(
        self, target: Target, splits: Splits, nodes: Sequence[int]
    ) -> np.ndarray:
        """Return the row counts and target sums for `nodes`, each indexed by node, feature and bin."""
        partials = self._counter(target)
        sc = self._spark.sparkContext
        n_partials = self._n_partitions
        while n_partials > FAN_IN:
            n_partials = math.ceil(n_partials / FAN_IN)
            partials = partials.groupBy(
                lambda partial: partial[0] // FAN_IN, n_partials
            ).mapValues(_sum_partials)
        sc.setLocalProperty(
            _REQUEST_KEY,
            json.dumps([list(splits.items()), list(nodes)], separators=(",", ":")),
        )
        try:
            total = _sum_partials(partials.collect())
        finally:
            sc.setLocalProperty(_REQUEST_KEY, None)
        self._earlier_caches.close()
        return np.stack(total)

    def _counter(self, target: Target) -> RDD:
        """Return an RDD of per-partition histograms. Never cache it: it depends on the running job's local property."""
        n_bins = self._n_bins

        def compute_histograms(
            partition_id: int, blocks: Iterable[tuple]
        ) -> list[tuple]:
            _reduce_worker_overhead()
            splits, nodes = json.loads(TaskContext.get().getLocalProperty(_REQUEST_KEY))
            return [
                (partition_id, _count(block, target, dict(splits), nodes, n_bins))
                for block in blocks
            ]

        if target not in self._counters:
            self._counters[target] = self._rows.mapPartitionsWithIndex(
                compute_histograms
            )
        return self._counters[target]

    def add_tree(self, splits: Splits, steps: Mapping[int, float]) -> None:
        """Add each leaf's value in `steps` to the outputs of its rows. Evaluated lazily in the next pass."""

        def update_outputs(block: tuple) -> tuple:
            bins, labels, outputs, padding = block
            delta = np.zeros(len(labels))
            for leaf, rows in route_rows_to_nodes(
                splits, bins, np.arange(len(labels)), steps
            ):
                delta[rows] = steps[leaf]
            return bins, labels, outputs + delta, padding

        self._earlier_caches.callback(self._rows.unpersist)
        self._hold(self._rows.map(update_outputs))

    def checkpoint(self) -> None:
        """Checkpoint the outputs in the next pass to truncate their lineage, then delete the previous checkpoint."""
        self._earlier_caches.push(self._checkpoint.pop_all())
        self._checkpoint.enter_context(checkpointed(self._spark, self._rows))


def _reduce_worker_overhead() -> None:
    """Reduce a reused worker's per-task GC and allocation costs, which together exceed the compute time of a pass."""
    # Garbage collection runs after every task and would otherwise traverse all imported modules each time.
    # Querying the number of frozen objects would do the same traversal.
    if len(gc.get_objects()) > MAX_UNFROZEN_OBJECTS:
        gc.freeze()
    # After freeing a buffer this large, the C allocator reuses smaller ones instead of calling mmap for each.
    np.empty(30_000_000, np.uint8)


def _assign_rows_to_nodes(
    splits: Splits, bins: np.ndarray, nodes: Sequence[int]
) -> np.ndarray:
    """Return each row's 1-based index into `nodes`, or 0 if it reaches none of them. Row sets are stored as bitmaps."""
    codes = {node: code for code, node in enumerate(nodes, 1)}
    n_rows = bins.shape[1]
    ancestors = {
        node >> shift for node in nodes for shift in range(1, node.bit_length())
    }
    all_rows = np.packbits(np.ones(n_rows, bool))
    left_masks = {}
    stack = [(1, all_rows)]
    bit_planes = [np.zeros_like(all_rows) for _ in range(len(nodes).bit_length())]
    while stack:
        node, row_mask = stack.pop()
        if node in ancestors:
            feature, split_bin = splits[node]
            if (feature, split_bin) not in left_masks:
                left_masks[feature, split_bin] = np.packbits(bins[feature] <= split_bin)
            left = row_mask & left_masks[feature, split_bin]
            stack += [(2 * node, left), (2 * node + 1, row_mask ^ left)]
        elif node in codes:
            for bit, bit_plane in enumerate(bit_planes):
                if codes[node] >> bit & 1:
                    bit_plane |= row_mask
    row_codes = np.zeros(n_rows, np.min_scalar_type(len(nodes)))
    for bit_plane in reversed(bit_planes):
        row_codes += row_codes + np.unpackbits(bit_plane, count=n_rows)
    return row_codes


def _count(
    block: tuple, target: Target, splits: Splits, nodes: Sequence[int], n_bins: int
) -> list[np.ndarray]:
    (bins, labels, outputs, _), node_offsets = block, np.intp(0)
    if splits:
        codes = _assign_rows_to_nodes(splits, bins, nodes)
        rows = np.flatnonzero(codes > 0)
        codes, bins, labels, outputs = (
            array.take(rows, axis=-1) for array in (codes, bins, labels, outputs)
        )
        node_offsets = (codes.astype(np.intp) - 1) * n_bins
    # The imaginary part accumulates the row count, so one scan per feature produces both histograms.
    terms = target(labels, outputs) + 1j
    totals = np.zeros((len(bins), len(nodes) * n_bins), complex)
    for total, feature_bins in zip(totals, bins, strict=True):
        np.add.at(total, node_offsets + feature_bins, terms)
    totals = totals.reshape(len(bins), len(nodes), n_bins).swapaxes(0, 1)
    return [totals.imag.astype(np.int32, order="C"), totals.real.copy()]


def _sum_partials(partials: Iterable[tuple]) -> list[np.ndarray]:
    """Sum partial histograms in partition order, so floating-point rounding does not depend on arrival order."""
    counts, sums = zip(
        *[terms for _, terms in sorted(partials, key=lambda partial: partial[0])],
        strict=True,
    )
    return [sum(counts, np.int64(0)), sum(sums)]
