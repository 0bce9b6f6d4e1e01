"""Training data cached on the executors as dense arrays, for iterative algorithms.

Converting Spark rows to Arrow costs far more than the computation in one pass, so it is done once: each partition
is packed into one or a few DataFrame rows, whose columns hold the serialized arrays of a `Block`.
"""

import io
import math
import pickle
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack
from functools import cached_property
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from cartloom.functions.vectors import to_matrix, assemble_feature_array
from cartloom.models.base import (
    SINGLE_PARTITION_ROWS,
    Learner,
    TrainingSet,
    deal_rows,
    partition_count,
)
from cartloom.session import pickle_module_by_value
from cartloom.sources.store import cached

pickle_module_by_value(__name__)

# Maximum number of partial sums combined by a single task or by the driver.
FAN_IN = 64

# Without repartitioning, partitions can be any size, so they are split into blocks of about this many rows.
BLOCK_ROWS = 100_000


class Block(NamedTuple):
    """A batch of up to about `MAX_PARTITION_ROWS` training rows."""

    number: int
    features: np.ndarray
    labels: np.ndarray


_BLOCK_SCHEMA = "number long, features binary, labels binary"


class Blocks:
    """The cached blocks of a training set. Use as a context manager to release the cache on exit.

    `encode` converts a block's feature matrix to its cached representation. If `deal` is set, rows are first
    repartitioned into evenly sized, deterministic blocks. Cheap passes that only compute sums can skip that shuffle.
    """

    def __init__(
        self,
        training: TrainingSet,
        learner: Learner,
        encode: Callable = np.asarray,
        deal: bool = True,
        single_partition_rows: int = SINGLE_PARTITION_ROWS,
    ):
        settings, df, block_rows = learner.settings, training.rows, BLOCK_ROWS
        if deal:
            n_partitions = partition_count(training.n_rows, single_partition_rows)
            df, block_rows = (
                deal_rows(df, n_partitions, settings.keys, settings.seed),
                math.inf,
            )
        df = df.select(
            assemble_feature_array([*settings.features, settings.label]).alias("row")
        )
        packed = df.mapInArrow(
            lambda batches: _pack_partition(batches, encode, block_rows), _BLOCK_SCHEMA
        )
        self._hold(packed, training.n_rows)

    def _hold(self, df: DataFrame, n_rows: int) -> None:
        self.n_rows = n_rows
        self._cache, self._earlier_caches = ExitStack(), ExitStack()
        self._frame = self._cache.enter_context(cached(df))

    @cached_property
    def n_blocks(self) -> int:
        return self._frame.count()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._cache.close()
        self._earlier_caches.close()

    def total(
        self, measure: Callable[[Block], Sequence[np.ndarray | float]]
    ) -> list[np.ndarray]:
        """Sum each array returned by `measure` across all blocks, using tree aggregation."""
        partials = _map_blocks(self._frame, measure)
        n_partials = self.n_blocks
        while n_partials > FAN_IN:
            n_partials = math.ceil(n_partials / FAN_IN)
            partials = partials.repartition(n_partials, "number").mapInArrow(
                _sum_partition, partials.schema
            )
        return _sum_partials(self._collect(partials))

    def flat_map(
        self, func: Callable[[Block], Iterator[pa.RecordBatch]], schema: str
    ) -> DataFrame:
        """Apply `func` to each block and flatten the resulting record batches into a DataFrame."""

        def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in _from_batches(batches):
                yield from func(block)

        return self._frame.mapInArrow(apply, schema)

    def update(self, func: Callable[[Block], Block]) -> None:
        """Replace each block with `func(block)`, evaluated lazily during the next pass."""

        def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (_to_batch(func(block)) for block in _from_batches(batches))

        df = self._frame.mapInArrow(apply, _BLOCK_SCHEMA)
        # Keep the old blocks cached until a pass has materialized the new ones from them.
        self._earlier_caches.push(self._cache.pop_all())
        self._frame = self._cache.enter_context(cached(df))

    def _collect(self, results: DataFrame) -> list:
        rows = sorted(results.collect())
        self._earlier_caches.close()
        return [pickle.loads(row.result) for row in rows]


class SampledBlocks(Blocks):
    """A deterministic sample of one in `factor` rows from `blocks`, merged into fewer blocks and cached separately."""

    def __init__(self, blocks: Blocks, factor: int):
        def sample_block(block: Block) -> Iterator[pa.RecordBatch]:
            indices = np.random.default_rng(block.number).permutation(
                len(block.labels)
            )[::factor]
            yield _to_batch(
                Block(block.number, block.features[indices], block.labels[indices])
            )

        n_rows = blocks.n_rows // factor
        sampled = blocks.flat_map(sample_block, _BLOCK_SCHEMA).repartition(
            partition_count(n_rows), "number"
        )
        self._hold(
            sampled.sortWithinPartitions("number").mapInArrow(
                _merge_partition, _BLOCK_SCHEMA
            ),
            n_rows,
        )


def _merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    matrices = (
        np.column_stack([block.features, block.labels])
        for block in _from_batches(batches)
    )
    return _pack(matrices, np.asarray, BLOCK_ROWS)


def _pack_partition(
    batches: Iterator[pa.RecordBatch], encode: Callable, block_rows: float
) -> Iterator[pa.RecordBatch]:
    return _pack(
        (to_matrix(batch.column(0)) for batch in filter(len, batches)),
        encode,
        block_rows,
    )


def _pack(
    matrices: Iterator[np.ndarray], encode: Callable, block_rows: float
) -> Iterator[pa.RecordBatch]:
    for index, rows in enumerate(_rebatch_matrices(matrices, block_rows)):
        yield _to_batch(
            Block(
                TaskContext.get().partitionId() + (index << 32),
                encode(rows[:, :-1]),
                rows[:, -1],
            )
        )


def _rebatch_matrices(
    matrices: Iterator[np.ndarray], n_rows: float
) -> Iterator[np.ndarray]:
    pending = []
    for matrix in matrices:
        pending.append(matrix)
        if sum(map(len, pending)) >= n_rows:
            yield np.concatenate(pending)
            pending = []
    if pending:
        yield np.concatenate(pending)


def _to_batch(block: Block) -> pa.RecordBatch:
    def to_bytes(array: np.ndarray) -> bytes:
        buffer = io.BytesIO()
        np.save(buffer, array)
        return buffer.getvalue()

    return pa.record_batch(
        [[block.number], *[[to_bytes(array)] for array in block[1:]]],
        names=Block._fields,
    )


def _from_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    for batch in batches:
        for number, *arrays in zip(*batch.columns, strict=True):
            yield Block(
                number.as_py(),
                *[np.load(pa.BufferReader(data.as_buffer())) for data in arrays],
            )


def _map_blocks(blocks: DataFrame, func: Callable[[Block], object]) -> DataFrame:
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _result_batch(block.number, func(block)) for block in _from_batches(batches)
        )

    return blocks.mapInArrow(apply, "number long, result binary")


def _result_batch(number: int, result: object) -> pa.RecordBatch:
    return pa.record_batch({"number": [number], "result": [pickle.dumps(result)]})


def _sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if partials := [
        pickle.loads(data) for batch in batches for data in batch["result"].to_pylist()
    ]:
        yield _result_batch(TaskContext.get().partitionId(), _sum_partials(partials))


def _sum_partials(partials: list[Sequence[np.ndarray]]) -> list[np.ndarray]:
    return [sum(terms) for terms in zip(*partials, strict=True)]
