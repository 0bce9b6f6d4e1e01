"""Quantiles for columns of any size and cardinality.

Spark's exact `percentile` collects every distinct value in one task. `exact_quantiles` instead counts values in a
bounded number of ordered buckets, and refines only the buckets that contain a target rank. One pass resolves small
integers and heavily repeated values; each further pass narrows the remaining buckets by a factor of 4,096.
"""

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartloom.functions.columns import number, explode_numeric_columns
from cartloom.functions.rows import create_small_dataframe

# The value range is unknown on the first pass, so use a log scale, which covers all doubles in under 400,000 buckets.
LOG_BUCKETS_PER_UNIT = 256
REFINEMENT_BUCKETS = 4096


class _Bucket(NamedTuple):
    """The values from `low` to `high`, covering `count` consecutive ranks starting at `first_rank`."""

    first_rank: int
    count: int
    low: float
    high: float


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float | None]]:
    """Compute per-column quantiles, interpolated linearly at zero-based position p * (n - 1) of the sorted values.

    Missing values are ignored, and the quantiles are None for a column with no values. All columns share each pass;
    materialize `df` first if it is expensive to compute.
    """
    if not all(0 <= probability <= 1 for probability in probabilities):
        raise ValueError(
            f"Probabilities must lie between 0 and 1, but got {probabilities}."
        )
    if not columns:
        return {}
    values = {name: number(name) for name in columns}
    counts = dict(
        zip(
            values,
            _count_buckets(
                df, [(value, _log_bucket(value)) for value in values.values()]
            ),
        )
    )

    positions, target_buckets = {}, {}
    for name, rows in counts.items():
        buckets = _rank_buckets(rows, first_rank=0)
        n_values = sum(bucket.count for bucket in buckets)
        # Fractions keep positions such as 0.05 * 60 exact; floating-point error would shift them toward the next value.
        positions[name] = [
            Fraction(p).limit_denominator(10**12) * (n_values - 1)
            for p in probabilities
            if n_values
        ]
        for position in positions[name]:
            target_buckets |= {
                (name, rank): _find_bucket_for_rank(buckets, rank)
                for rank in (math.floor(position), math.ceil(position))
            }
    value_by_rank = _refine_buckets(df, values, target_buckets)

    def interpolate(name: str, position: Fraction) -> float:
        lower = value_by_rank[name, math.floor(position)]
        upper = value_by_rank[name, math.ceil(position)]
        return (
            lower
            if lower == upper or math.isinf(lower)
            else lower + (upper - lower) * float(position % 1)
        )

    return {
        name: [interpolate(name, pos) for pos in positions[name]]
        or [None] * len(probabilities)
        for name in values
    }


def approximate_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int],
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate percentiles in one sketch pass. Each is a column value within `rank_error` * n of the target rank."""
    # Reserve half of the error budget for rounding the target rank to an integer.
    accuracy = math.ceil(2 / rank_error)
    sketch = F.percentile_approx(
        "value", [pct / 100 for pct in percentiles], accuracy
    ).alias("estimates")
    sketches = (
        df.select(explode_numeric_columns(columns))
        .groupBy("index")
        .agg(F.count("value").alias("n_values"), sketch)
    )
    targets = [
        (index, name, pos, pct)
        for index, name in enumerate(columns)
        for pos, pct in enumerate(percentiles)
    ]
    targets_df = create_small_dataframe(
        df.sparkSession, targets, "index int, column_name string, place int, pct int"
    )
    return targets_df.join(sketches, "index", "left").select(
        "column_name",
        "pct",
        F.zeroifnull("n_values").alias("n_values"),
        F.get("estimates", "place").alias("estimate"),
    )


def _refine_buckets(
    df: DataFrame,
    values: dict[str, Column],
    target_buckets: dict[tuple[str, int], _Bucket],
) -> dict[tuple[str, int], float]:
    """Find the value at each (column, rank) by splitting its bucket until it holds a single distinct value."""
    while unresolved := sorted(
        {
            (name, bucket)
            for (name, _), bucket in target_buckets.items()
            if bucket.low < bucket.high
        }
    ):
        counts = _count_buckets(
            df, [_sub_bucket_exprs(values[name], bucket) for name, bucket in unresolved]
        )
        sub_buckets = {
            key: _rank_buckets(rows, key[1].first_rank)
            for key, rows in zip(unresolved, counts, strict=True)
        }
        target_buckets = {
            (name, rank): _find_bucket_for_rank(
                sub_buckets.get((name, bucket), [bucket]), rank
            )
            for (name, rank), bucket in target_buckets.items()
        }
    return {key: bucket.low for key, bucket in target_buckets.items()}


def _log_bucket(value: Column) -> Column:
    return F.rint(F.signum(value) * F.log1p(F.abs(value)) * LOG_BUCKETS_PER_UNIT)


def _sub_bucket_exprs(value: Column, bucket: _Bucket) -> tuple[Column, Column]:
    value_in_bucket = F.when(value.between(bucket.low, bucket.high), value)
    return value_in_bucket, F.rint(
        (value_in_bucket - bucket.low) / (bucket.high - bucket.low) * REFINEMENT_BUCKETS
    )


def _count_buckets(
    df: DataFrame, series: Sequence[tuple[Column, Column]]
) -> list[list[tuple[float, float, int]]]:
    """Collect the minimum, maximum and count per bucket for each (value, bucket) pair of expressions."""
    stacked = F.stack(
        F.lit(len(series)),
        *[expr for index, pair in enumerate(series) for expr in (F.lit(index), *pair)],
    )
    buckets = (
        df.select(stacked.alias("series", "value", "bucket"))
        .filter("value IS NOT NULL")
        .groupBy("series", "bucket")
    )
    counts = defaultdict(list)
    for index, _, *statistics in buckets.agg(
        F.min("value"), F.max("value"), F.count("*")
    ).collect():
        counts[index].append(tuple(statistics))
    return [counts[index] for index in range(len(series))]


def _rank_buckets(
    counts: list[tuple[float, float, int]], first_rank: int
) -> list[_Bucket]:
    buckets = []
    for low, high, count in sorted(counts):
        buckets.append(_Bucket(first_rank, count, low, high))
        first_rank += count
    return buckets


def _find_bucket_for_rank(buckets: list[_Bucket], rank: int) -> _Bucket:
    return buckets[
        bisect_right(buckets, rank, key=lambda bucket: bucket.first_rank) - 1
    ]
