"""A bucketed Parquet table for batch key lookups."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from cartloom.session import get_shuffle_partitions
from cartloom.sources.store import SNAPSHOT, Store, create_scratch_folder


class BucketedTable:
    """An append-only Parquet table bucketed by `keys`, so that a lookup shuffles only the requested keys.

    Once more than `max_versions` batches are live, they are compacted into a snapshot to bound the files per bucket.
    """

    def __init__(
        self, store: Store, name: str, keys: Sequence[str], max_versions: int = 16
    ):
        self.store = store
        self.name = name
        self.keys = list(keys)
        self.max_versions = max_versions
        self._schema = None
        self._schema_table = f"{name}/schema"

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> "BucketedTable":
        """Create a temporary bucketed copy of a static table, so that it is shuffled only once."""
        table = cls(
            Store(df.sparkSession, create_scratch_folder(df.sparkSession)), "rows", keys
        )
        table.append(df, "all")
        return table

    def append(self, df: DataFrame, batch_id: int | str) -> None:
        """Append `df` idempotently, skipping the write if `batch_id` has already been added."""
        if not self.store.has(self.name, f"batch-{batch_id}.{self._n_buckets()}"):
            self._write(df, f"batch-{batch_id}")
        if len(self.store.live_versions(self.name)) > self.max_versions:
            self._write(self.read(), SNAPSHOT)

    def read(self) -> DataFrame:
        spark = self.store.spark
        schema = self._schema or self._stored_schema()
        bucket_spec = (
            f"CLUSTERED BY ({', '.join(self.keys)}) INTO {self._n_buckets()} BUCKETS"
        )
        sql_params = {
            "folders": self.store.pattern(
                self.name, self.store.live_versions(self.name)
            )
        }
        with self._catalog_entry() as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet {bucket_spec} LOCATION :folders",
                sql_params,
            )
            return spark.table(table_name)

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the stored rows whose keys occur in `df`. Lookup keys are deduplicated to avoid skew."""
        lookup_keys = (
            df.select(self.keys).distinct().repartition(self._n_buckets(), *self.keys)
        )
        return self.read().join(
            lookup_keys.hint("shuffle_hash"), self.keys, "left_semi"
        )

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the distinct keys of `df` that are not in the table."""
        keys = df.select(self.keys).distinct()
        return (
            keys.join(self.matching(keys), self.keys, "left_anti")
            if self.store.versions(self.name)
            else keys
        )

    def _n_buckets(self) -> int:
        """Return the shuffle partition count at the first write, which is stored as a suffix of each version label."""
        versions = self.store.versions(self.name)
        return (
            int(versions[0].label.split(".")[-1])
            if versions
            else get_shuffle_partitions(self.store.spark)
        )

    def _stored_schema(self) -> StructType:
        """Read the schema, which is saved in an empty unbucketed table because empty bucketed writes create no files."""
        return self.store.read(
            self._schema_table if self.store.versions(self._schema_table) else self.name
        ).schema

    def _write(self, df: DataFrame, label: str) -> None:
        n_buckets, self._schema = self._n_buckets(), df.schema.toNullable()
        if not self.store.versions(self._schema_table):
            self.store.write(self._schema_table, df.limit(0))
        writer = df.repartition(n_buckets, *self.keys).write.bucketBy(
            n_buckets, *self.keys
        )
        with self._catalog_entry() as table_name:
            writer.saveAsTable(
                table_name,
                "parquet",
                path=self.store.next_path(self.name, f"{label}.{n_buckets}"),
            )

    @contextmanager
    def _catalog_entry(self) -> Iterator[str]:
        """Yield a unique catalog table name, and drop the table on exit.

        Spark reads bucketing metadata only from the catalog. The tables are external, so dropping one keeps its files.
        """
        table_name = f"cartloom_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self.store.spark.sql(f"DROP TABLE IF EXISTS {table_name}")
