"""Deterministic sampling and splits. Rows are selected by key hash, independent of row order and partitioning."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartloom.functions.columns import column
from cartloom.sources.store import cached

SEED = 42
TRAIN, TEST = "train", "test"

# Pre-filtering a sample is only worth the extra pass if it keeps less than this fraction of the rows.
MAX_SORTED_SHARE = 0.02

# Each pass of the split threshold search resolves three hex digits, so it collects at most 4,096 counts.
DIGITS_PER_PASS = 3
DIGEST_LENGTH = 32


def sample_rows(
    df: DataFrame, n: int | None, keys: Sequence[str] | None = None, seed: int = SEED
) -> DataFrame:
    """Sample exactly `n` rows without replacement. Return all rows if there are at most `n`, or if `n` is None or 0.

    `keys` should uniquely identify a row, and default to all columns. Rows with equal keys are sampled together. `df`
    is read up to three times, so materialize it first if it is expensive to compute.
    """
    if not n:
        return df
    key_columns = list(map(column, keys or df.columns))
    key_hash = F.xxhash64(F.lit(seed), *key_columns)
    # A top-n alone would send n rows from every partition to one task, so pre-filter to about 2n rows.
    fraction = 2 * (n + 50) / max(df.count(), 1)
    while fraction < MAX_SORTED_SHARE:
        candidates = df.filter(key_hash < int((fraction - 0.5) * 2**64))
        if candidates.count() >= n:
            return candidates.orderBy(key_hash, *key_columns).limit(n)
        fraction *= 4
    return df.orderBy(key_hash, *key_columns).limit(n)


def holdout_split(
    df: DataFrame, test_fraction: float = 0.25, seed: int = SEED, group: str = "user_id"
) -> DataFrame:
    """Add a `split` column: 'test' for `test_fraction` of the groups, rounded up, and 'train' for the rest.

    The test groups are those with the lowest MD5 digest of '<seed>:<group>'. Only the threshold between the splits is
    computed; each row's digest is then compared with it, which avoids a sort or join. Finding the threshold scans the
    group column, so materialize `df` first if it is expensive to compute.
    """
    if not 0 <= test_fraction <= 1:
        raise ValueError(
            f"The test share must lie between 0 and 1, but got {test_fraction}."
        )
    digest = _group_digest(group, seed)
    with cached(df.select(group).distinct().select(digest.alias("digest"))) as digests:
        threshold = _find_digest_threshold(
            digests, Fraction(test_fraction).limit_denominator(10**12)
        )
    return df.withColumn("split", F.when(digest <= threshold, TEST).otherwise(TRAIN))


def assign_fold(n_folds: int, seed: int = SEED, group: str = "user_id") -> Column:
    """Assign each group a fold from the last digits of its digest, independently of its `holdout_split` assignment."""
    return (
        F.conv(F.right(_group_digest(group, seed), F.lit(8)), 16, 10).cast("long")
        % n_folds
    ).cast("int")


def in_split(split: str) -> Column:
    return F.col("split") == split


def class_counts(df: DataFrame, label: str) -> dict[int, int]:
    """Count the rows for each observed label. Raise `ValueError` for any label other than 0 or 1."""
    *counts, n_rows = df.agg(
        F.count_if(F.col(label) == 0), F.count_if(F.col(label) == 1), F.count("*")
    ).first()
    if sum(counts) != n_rows:
        raise ValueError(
            f"{label} must be 0 or 1, but {n_rows - sum(counts)} rows hold something else."
        )
    return {value: count for value, count in enumerate(counts) if count}


def balanced_weights(counts: dict[int, int]) -> dict[int, float]:
    """Compute class weights as n_rows / (n_classes * class_count), so that all classes have the same total weight."""
    return {
        value: sum(counts.values()) / (len(counts) * count)
        for value, count in counts.items()
    }


def class_weight(weights: dict[int, float], label: str) -> Column:
    """Look up each row's class weight in the output of `balanced_weights`."""
    return F.when(F.col(label) == 1, weights.get(1, 1.0)).otherwise(weights.get(0, 1.0))


def _group_digest(group: str, seed: int) -> Column:
    return F.md5(F.concat_ws(":", F.lit(str(seed)), F.col(group).cast("string")))


def _find_digest_threshold(digests: DataFrame, fraction: Fraction) -> str:
    """Find an inclusive upper bound that selects exactly the lowest `fraction` of the digests, rounded up.

    Each pass filters to the threshold's known prefix and counts the digests by their next few digits.
    """

    def count_by_extended_prefix(prefix: str) -> list[tuple[str, int]]:
        extended_prefix = F.substring("digest", 1, len(prefix) + DIGITS_PER_PASS)
        return sorted(
            digests.filter(F.col("digest").startswith(prefix))
            .groupBy(extended_prefix)
            .count()
            .collect()
        )

    counts = count_by_extended_prefix("")
    n_remaining = math.ceil(fraction * sum(count for _, count in counts))
    while n_remaining:
        for prefix, count in counts:
            if n_remaining <= count:
                break
            n_remaining -= count
        if n_remaining == count or len(prefix) == DIGEST_LENGTH:
            return prefix.ljust(DIGEST_LENGTH, "f")
        counts = count_by_extended_prefix(prefix)
    return ""
