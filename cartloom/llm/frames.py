"""DataFrame utilities that preserve parallelism under heavy key skew."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartloom.sources.store import materialize

MAX_BROADCAST_BYTES = 8 << 20
NARROW_ROWS_PER_FILE = 100_000


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it no longer collides with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def document_key() -> Column:
    """Build a composite key, since IDs may be null or duplicated. Rows with the same ID and text share a key."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def materialize_narrow(df: DataFrame, max_rows: int) -> DataFrame:
    """Materialize a DataFrame of a few ID columns, sizing files by row count rather than corpus partitioning."""
    return materialize(df.coalesce(max(1, math.ceil(max_rows / NARROW_ROWS_PER_FILE))))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the size of `df` as text is at most `MAX_BROADCAST_BYTES`. Triggers one scan."""
    row_bytes = F.octet_length(F.struct("*").cast("string"))
    n_bytes = df.agg(F.zeroifnull(F.sum(row_bytes))).first()[0]
    return F.broadcast(df) if n_bytes <= MAX_BROADCAST_BYTES else df


def most_frequent(
    counts_df: DataFrame, limit: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return up to `limit` rows per group with the highest count `n`. Ties that straddle the limit are all excluded.

    The threshold comes from a histogram of the counts, which has at most sqrt(2N) rows for N occurrences. This avoids
    a large sort.
    """
    keyed_df = counts_df.withColumn("_group", F.struct(*by, F.lit(0).alias("_all")))
    rank_window = Window.partitionBy("_group").orderBy(F.desc("n"))
    thresholds_df = (
        keyed_df.groupBy("_group", "n")
        .count()
        .withColumn("rank", F.sum("count").over(rank_window))
        .filter(F.col("rank") <= limit)
        .groupBy("_group")
        .agg(F.min("n").alias("_least"))
    )
    if not by:
        return counts_df.filter(
            F.col("n") >= F.lit(thresholds_df.agg(F.min("_least")).first()[0])
        )
    joined_df = keyed_df.join(broadcast_if_small(materialize(thresholds_df)), "_group")
    return joined_df.filter("n >= _least").select(counts_df.columns)


def with_prefix_sums(
    rows: DataFrame,
    order: Sequence[Column | str],
    sums: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a column for each entry in `sums` with the exclusive prefix sum of its expression within the group.

    A window over an entire group would run in a single task. Instead, rows are range-partitioned by sort order, and
    each partition's running sums are offset by the totals of the preceding partitions. Null keys form their own group.
    """
    # Range boundaries are sampled, so materialize to ensure both reads below see the same partitioning.
    ranges_df = materialize(
        rows.repartitionByRange(*by, *order).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    ranges_df = ranges_df.withColumn("_part", F.struct(*by, "_range"))

    range_window = (
        Window.partitionBy(*by)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        ranges_df.groupBy("_part", *by, "_range")
        .agg(*[F.sum(expr).alias(name) for name, expr in sums.items()])
        .select("_part", *[F.sum(name).over(range_window).alias(name) for name in sums])
    )
    row_window = (
        Window.partitionBy("_part")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_sums = {
        name: F.zeroifnull(name) + F.zeroifnull(F.sum(expr).over(row_window))
        for name, expr in sums.items()
    }
    return (
        ranges_df.join(offsets_df, "_part")
        .withColumns(prefix_sums)
        .select(*rows.columns, *sums)
    )
