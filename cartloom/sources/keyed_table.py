"""A persistent table with one row per key, updated through batch upserts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartloom.functions.rows import union_all
from cartloom.sources.store import SNAPSHOT, Store


class KeyedTable:
    """Merge-on-read upserts on plain Parquet: each batch writes only changed rows, and reads deduplicate by key.

    Reads keep the row with the highest `precedence` values (nulls rank lowest), breaking ties by the latest write.
    When more than `max_versions` versions are live, they are compacted into a snapshot to bound read amplification.
    Assumes a single writer at a time, which a streaming checkpoint guarantees.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        keys: Sequence[str],
        precedence: Sequence[str] = (),
        max_versions: int = 16,
    ):
        self.store = store
        self.name = name
        self.keys = list(keys)
        self.precedence = list(precedence)
        self.max_versions = max_versions

    def exists(self) -> bool:
        return bool(self.store.versions(self.name))

    def has_batch(self, batch_id: int | str) -> bool:
        return self.store.has(self.name, f"batch-{batch_id}")

    def upsert(self, df: DataFrame, batch_id: int | str) -> bool:
        """Upsert `df`, which must have unique keys. Return False without writing if the batch was already applied."""
        if self.has_batch(batch_id):
            return False
        self.store.write(self.name, df, f"batch-{batch_id}")
        if len(self.store.live_versions(self.name)) > self.max_versions:
            self.compact()
        return True

    def compact(self) -> DataFrame:
        """Write the current rows as one snapshot, which supersedes all earlier versions."""
        return self.store.write(self.name, self.read(), SNAPSHOT)

    def read(self) -> DataFrame:
        latest_df = self.store.read(self.name)
        versions = self.store.live_versions(self.name)
        if len(versions) == 1:
            return latest_df
        reader = self.store.spark.read.schema(latest_df.schema)
        df = union_all(
            reader.parquet(path).withColumn("_version", F.lit(number))
            for number, _, path in versions
        )
        dedup_window = Window.partitionBy(*self.keys).orderBy(
            *[F.desc(name) for name in (*self.precedence, "_version")]
        )
        return (
            df.withColumn("_rank", F.row_number().over(dedup_window))
            .filter("_rank = 1")
            .drop("_rank", "_version")
        )
