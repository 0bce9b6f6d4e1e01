"""Read the six basket tables from a folder of Parquet or CSV data."""

import logging
from collections.abc import Callable, Mapping
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartloom.functions.columns import nan_to_null
from cartloom.functions.rows import union_all
from cartloom.operators.compaction import (
    COMPACT_FOLDER,
    DICTIONARY,
    categories_by_table,
    decode,
)
from cartloom.session import tune_partitions_by_bytes
from cartloom.sources.csv_files import read_csv_lines
from cartloom.sources.deliveries import (
    QUARANTINE_TABLE,
    load_deliveries,
    with_header_layouts,
)
from cartloom.sources.schemas import (
    BASKET_SCHEMAS,
    GAP_COLUMN,
    REQUIRED_IDS,
    SCHEMAS,
    UNIQUE_IDS,
)
from cartloom.sources.store import Store, describe_files, list_paths, total_bytes

log = logging.getLogger(__name__)

# File names commonly used in shop exports, accepted in addition to `<table>.csv`.
EXPORT_FILE_NAMES = {
    "basket_orders": "orders.csv",
    "prior_lines": "order_products__prior.csv",
    "train_lines": "order_products__train.csv",
}

_TABLE_NAME_GLOB = "{" + ",".join(BASKET_SCHEMAS) + "}"


def table_path(folder: str, table: str) -> str:
    return f"{folder}/{table}.parquet"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read the Parquet file or folder `<table>.parquet` with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(folder, table))


def read_delivered_lines(
    spark: SparkSession, folder: str, by_header: bool = True
) -> DataFrame:
    """Read raw CSV lines from the folder's `csv_lines` table if it exists, otherwise from its CSV files.

    Fields in `csv_lines` are in schema order. Fields in CSV files are matched by header name if `by_header` is set.
    """
    if list_paths(spark, folder, "csv_lines.parquet"):
        return read_table(spark, folder, "csv_lines")
    lines = read_csv_lines(
        spark, {table: _find_csv_path(spark, folder, table) for table in BASKET_SCHEMAS}
    )
    return with_header_layouts(lines) if by_header else lines


def list_input_files(spark: SparkSession, folder: str) -> list[tuple[str, int, int]]:
    """List the path, size and modification time of each input file for `BasketTables.read`.

    Any change to the tables changes this list.
    """
    return next(
        filter(
            None,
            (describe_files(spark, folder, pattern) for pattern in _input_patterns()),
        ),
        [],
    )


def estimate_input_bytes(spark: SparkSession, folder: str) -> int:
    """Estimate the input size in bytes for `BasketTables.read`, counting all versions of stored tables."""
    patterns = (pattern.removesuffix("/_SUCCESS") for pattern in _input_patterns())
    return next(
        filter(None, (total_bytes(spark, folder, pattern) for pattern in patterns)), 0
    )


def _input_patterns() -> list[str]:
    file_names = [
        f"{table}.{suffix}" for table in BASKET_SCHEMAS for suffix in ("parquet", "csv")
    ]
    source_glob = "{" + ",".join([*file_names, *EXPORT_FILE_NAMES.values()]) + "}"
    store_glob = f"{_TABLE_NAME_GLOB}/v*/_SUCCESS"
    return [
        source_glob,
        store_glob,
        f"{COMPACT_FOLDER}/{store_glob}",
        "csv_lines.parquet",
    ]


class BasketTables:
    """The catalog, orders and order lines of one shop. Each table is loaded lazily on first access."""

    def __init__(self, load_table: Callable[[str], DataFrame]):
        self._open = cache(load_table)

    @classmethod
    def of(cls, tables: Mapping[str, DataFrame]) -> "BasketTables":
        """Wrap DataFrames keyed by table name. They can come from any source, such as a metastore."""
        return cls(tables.__getitem__)

    @classmethod
    def read(
        cls, spark: SparkSession, folder: str, store: Store | None = None
    ) -> "BasketTables":
        """Read the tables from a folder containing `<table>.parquet`, load or compaction output, or CSV files.

        Compacted tables are decoded and upcast on read. `<table>.csv` can be a file or a folder of files, with columns
        matched by header name. CSV data is first loaded into `store`, where malformed lines are quarantined.
        Also tunes the session's partitioning to the input size; see `tune_partitions_by_bytes`.
        """
        tune_partitions_by_bytes(spark, estimate_input_bytes(spark, folder))
        if list_paths(spark, folder, f"{_TABLE_NAME_GLOB}.parquet"):
            return cls(lambda table: read_table(spark, folder, table))
        for root in (folder, f"{folder}/{COMPACT_FOLDER}"):
            if list_paths(spark, root, _TABLE_NAME_GLOB):
                return cls._stored(Store(spark, root))
        store = store or Store(spark)
        loaded = load_deliveries(read_delivered_lines(spark, folder), store)
        if n_rejected := loaded.rejected.count():
            log.warning(
                "Set %d unreadable lines aside in %s",
                n_rejected,
                store.path(QUARANTINE_TABLE),
            )
        return cls.of(loaded.tables)

    @classmethod
    def _stored(cls, store: Store) -> "BasketTables":
        categories = (
            categories_by_table(store.read(DICTIONARY))
            if store.versions(DICTIONARY)
            else {}
        )
        return cls(
            lambda table: decode(store.read(table), categories.get(table, {})).to(
                BASKET_SCHEMAS[table]
            )
        )

    @property
    def departments(self) -> DataFrame:
        return self["departments"]

    @property
    def aisles(self) -> DataFrame:
        return self["aisles"]

    @property
    def products(self) -> DataFrame:
        return self["products"]

    @property
    def orders(self) -> DataFrame:
        return self["basket_orders"]

    @property
    def prior_lines(self) -> DataFrame:
        return self["prior_lines"]

    @property
    def train_lines(self) -> DataFrame:
        return self["train_lines"]

    def __getitem__(self, table: str) -> DataFrame:
        """Return a table by name, converting NaN to null in `GAP_COLUMN`."""
        df = self._open(table)
        return (
            df.withColumn(GAP_COLUMN, nan_to_null(df, GAP_COLUMN))
            if GAP_COLUMN in df.columns
            else df
        )

    def named(self, *tables: str) -> dict[str, DataFrame]:
        """Return the given tables keyed by name, defaulting to all six."""
        return {table: self[table] for table in tables or BASKET_SCHEMAS}

    def integrity(self) -> DataFrame:
        """Count each table's total rows, rows with a null required ID, and duplicates of its unique key."""
        return union_all(
            _compute_integrity_counts(table, df) for table, df in self.named().items()
        )

    def check(self) -> None:
        """Raise `ValueError` for null or duplicate IDs, which would make joins silently drop or duplicate lines."""
        errors = [
            f"{row.table_name} has {row.n_null_ids} rows with a null id and {row.n_repeated_ids} with a repeated id"
            for row in self.integrity()
            .filter("n_null_ids + n_repeated_ids > 0")
            .collect()
        ]
        if errors:
            raise ValueError("; ".join(sorted(errors)))


def _compute_integrity_counts(table: str, df: DataFrame) -> DataFrame:
    has_null_id = F.expr(" OR ".join(f"{name} IS NULL" for name in REQUIRED_IDS[table]))
    unique_key = UNIQUE_IDS.get(table)
    n_duplicates = (
        F.count(unique_key) - F.count_distinct(unique_key)
        if unique_key
        else F.lit(0).cast("long")
    )
    return df.agg(
        F.lit(table).alias("table_name"),
        F.count("*").alias("n_rows"),
        F.count_if(has_null_id).alias("n_null_ids"),
        n_duplicates.alias("n_repeated_ids"),
    )


def _find_csv_path(spark: SparkSession, folder: str, table: str) -> str:
    for file_name in filter(None, (f"{table}.csv", EXPORT_FILE_NAMES.get(table))):
        if list_paths(spark, folder, file_name):
            return f"{folder}/{file_name}"
    raise FileNotFoundError(f"{folder} holds neither {table}.parquet nor {table}.csv.")
