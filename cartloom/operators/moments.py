"""Means and scatter for each pair of columns, using pairwise-complete observations.

As Spark aggregates, 18 columns would need over a thousand buffer fields, exceeding code generation limits. Instead each
task reduces its Arrow batches with a few matrix products, and Spark merges one row per partition and column pair.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartloom.functions.columns import column
from cartloom.session import pickle_module_by_value

pickle_module_by_value(__name__)

_SIDE_STATISTICS = [
    f"{name}_{side}" for name in ("mean", "scatter", "low", "high") for side in "ab"
]
_PARTIAL_SCHEMA = "a int, b int, n bigint, scatter_ab double" + "".join(
    f", {name} double" for name in _SIDE_STATISTICS
)


def pairwise_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute moments in one pass, returning a row per pair of column indices `a` <= `b` with complete observations.

    `n` counts the rows where neither value is missing. Over those rows, `mean_a` and `mean_b` are the means,
    `scatter_a` and `scatter_b` the sums of squared deviations (exactly 0 for a constant column), and `scatter_ab` the
    sum of products of deviations.
    """
    values = df.select(
        *[
            column(name).cast("double").alias(f"value_{index}")
            for index, name in enumerate(columns)
        ]
    )
    partials = values.mapInArrow(_partition_moments, _PARTIAL_SCHEMA)

    n = F.col("n")
    pair_window = Window.partitionBy("a", "b")
    n_total = F.sum(n).over(pair_window)
    global_means = {
        f"overall_{side}": F.sum(n * F.col(f"mean_{side}")).over(pair_window) / n_total
        for side in "ab"
    }

    def mean_delta(side: str) -> Column:
        return F.col(f"mean_{side}") - F.col(f"overall_{side}")

    def merge_scatter(name: str, left: str, right: str) -> Column:
        has_variance = [
            F.min(f"low_{side}") < F.max(f"high_{side}") for side in (left, right)
        ]
        merged = F.sum(F.col(name) + n * mean_delta(left) * mean_delta(right))
        return (
            F.when(has_variance[0] & has_variance[1], merged).otherwise(0.0).alias(name)
        )

    pairs = partials.withColumns(global_means).groupBy("a", "b")
    return pairs.agg(
        F.sum(n).alias("n"),
        F.first("overall_a").alias("mean_a"),
        F.first("overall_b").alias("mean_b"),
        merge_scatter("scatter_a", "a", "a"),
        merge_scatter("scatter_b", "b", "b"),
        merge_scatter("scatter_ab", "a", "b"),
    )


def _partition_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    accumulator = None
    for batch in batches:
        accumulator = accumulator or _MomentAccumulator(batch.num_columns)
        if batch.num_rows and batch.num_columns:
            accumulator.add(
                np.stack(
                    [values.to_numpy(zero_copy_only=False) for values in batch.columns]
                )
            )
    if accumulator:
        yield accumulator.to_batch()


class _MomentAccumulator:
    """Running sums where entry [i, j] aggregates column i over the rows in which neither i nor j is missing."""

    def __init__(self, n_columns: int):
        # Shift each column by a typical value to avoid catastrophic cancellation with a large mean and small variance.
        self.origin = np.full(n_columns, np.nan)
        self.counts, self.sums, self.squares, self.products = np.zeros(
            (4, n_columns, n_columns)
        )
        self.low, self.high = np.full((2, n_columns, n_columns), np.nan)

    def add(self, columns: np.ndarray) -> None:
        is_valid = ~np.isnan(columns)
        for index in np.flatnonzero(np.isnan(self.origin) & is_valid.any(axis=1)):
            self.origin[index] = np.nanmedian(columns[index])
        shifted = np.where(is_valid, columns - self.origin[:, None], 0.0)
        mask = is_valid.astype(float)
        self.counts += mask @ mask.T
        self.sums += shifted @ mask.T
        self.squares += shifted**2 @ mask.T
        self.products += shifted @ shifted.T

        for extrema, ufunc in ((self.low, np.fmin), (self.high, np.fmax)):
            overall = ufunc.reduce(columns, axis=1)
            for index, row_mask in enumerate(is_valid):
                pairwise = (
                    overall
                    if row_mask.all()
                    else ufunc.reduce(columns, axis=1, where=row_mask, initial=np.nan)
                )
                extrema[:, index] = ufunc(extrema[:, index], pairwise)

    def to_batch(self) -> pa.RecordBatch:
        a, b = np.nonzero(np.triu(self.counts))
        shifted_means = self.sums / np.maximum(self.counts, 1)
        stats = (
            self.origin[:, None] + shifted_means,
            self.squares - self.sums * shifted_means,
            self.low,
            self.high,
        )
        scatter_ab = self.products - self.sums * shifted_means.T
        columns = [
            a.astype(np.int32),
            b.astype(np.int32),
            self.counts[a, b].astype(np.int64),
            scatter_ab[a, b],
        ]
        columns += [values for stat in stats for values in (stat[a, b], stat[b, a])]
        return pa.record_batch(
            columns, names=["a", "b", "n", "scatter_ab", *_SIDE_STATISTICS]
        )
