"""Table compaction: numeric downcasting and dictionary encoding of low-cardinality string columns."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    StructField,
)

from cartloom.functions.arithmetic import percent, total
from cartloom.functions.columns import column, numeric_columns
from cartloom.functions.rows import (
    explode_structs,
    make_struct,
    create_small_dataframe,
    union_all,
)
from cartloom.sources.store import Store, materialize

# Bytes per value of each downcast type. Numeric values are assumed to be 8 bytes wide before downcasting.
NARROW_INTEGERS = {"tinyint": 1, "smallint": 2, "int": 4}
FLOAT_BYTES = 4
WIDE_BYTES = 8

# A string column is encoded if it has fewer distinct values than this. Null counts as one value.
CATEGORY_LIMIT = 10
NULL_CODE = -1

# Output subfolder for the compacted tables, and the name of the dictionary table stored with them.
COMPACT_FOLDER = "compact"
DICTIONARY = "category_dictionary"

Categories = dict[str, list[str]]


class CompactionResult(NamedTuple):
    tables: dict[str, DataFrame]
    dictionary: DataFrame
    report: DataFrame


def column_profile(
    tables: Mapping[str, DataFrame], numeric_only: bool = False
) -> DataFrame:
    """Return one row per column with its size, min, max and `narrow_type`, scanning each table once.

    Integers are downcast to the smallest type whose bounds strictly contain their values, and doubles are always
    downcast to float. `narrow_type` is null for all other types.
    """
    if numeric_only:
        tables = {
            table: df.select(*map(column, numeric_columns(df)))
            for table, df in tables.items()
        }
    column_stats = union_all(
        df.select(
            explode_structs(_column_statistics(table, field) for field in df.schema)
        )
        for table, df in tables.items()
        if df.columns
    )
    kind = F.col("kind")
    narrow_type = F.when(kind == "integer", _narrowest_integer()).when(
        kind == "fraction", "float"
    )
    return column_stats.withColumn("narrow_type", narrow_type).drop("kind")


def category_dictionary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the code and row count of each value in each low-cardinality string column.

    Codes start at 0 and follow code point order. An approximate distinct count first filters out high-cardinality
    columns, so free text is never shuffled.
    """
    spark = next(iter(tables.values())).sparkSession
    string_columns = {
        (table, field.name): df.select(
            F.lit(table), F.lit(field.name), column(field.name)
        )
        for table, df in tables.items()
        for field in df.schema
        if isinstance(field.dataType, StringType)
    }
    empty_df = create_small_dataframe(
        spark, [], "table_name string, column_name string, category string"
    )
    group_keys = ["table_name", "column_name"]

    def unpivot(keys: list[tuple[str, str]]) -> DataFrame:
        return union_all(
            [empty_df, *[string_columns[key].toDF(*empty_df.columns) for key in keys]]
        )

    estimates = (
        unpivot(list(string_columns))
        .groupBy(group_keys)
        .agg(F.approx_count_distinct("category", 0.1).alias("estimate"))
    )
    candidates = (
        estimates.filter(F.col("estimate") < 10 * CATEGORY_LIMIT)
        .select(group_keys)
        .collect()
    )
    counts = (
        unpivot(list(map(tuple, candidates)))
        .groupBy(*group_keys, "category")
        .agg(F.count("*").alias("n_rows"))
    )

    column_window = Window.partitionBy(group_keys)
    # Null sorts first and is not counted, which gives it the code -1.
    code = F.count("category").over(column_window.orderBy("category")) + NULL_CODE
    encoded = counts.withColumns(
        {"code": code.cast("int"), "n_categories": F.count("*").over(column_window)}
    )
    return encoded.filter(F.col("n_categories") < CATEGORY_LIMIT).select(
        *group_keys, "code", "category", "n_rows"
    )


def categories_by_table(dictionary: DataFrame) -> dict[str, Categories]:
    """Collect a `category_dictionary` into lists of non-null values in code order, keyed by table and column."""
    tables: dict[str, Categories] = {}
    for row in sorted(dictionary.collect(), key=lambda row: row.code):
        values = tables.setdefault(row.table_name, {}).setdefault(row.column_name, [])
        if row.code != NULL_CODE:
            values.append(row.category)
    return tables


def encode(df: DataFrame, categories: Categories) -> DataFrame:
    """Encode strings as one-byte codes. Values missing from the dictionary raise, as they could not be decoded."""

    def encode_column(name: str, values: list[str]) -> Column:
        code = F.when(column(name).isNull(), NULL_CODE)
        for index, value in enumerate(values):
            code = code.when(column(name) == value, index)
        return code.otherwise(
            F.raise_error(F.lit(f"{name} has a value that is not in its dictionary."))
        ).cast("byte")

    return df.withColumns(
        {name: encode_column(name, values) for name, values in categories.items()}
    )


def decode(df: DataFrame, categories: Categories) -> DataFrame:
    """Map the codes produced by `encode` back to their string values."""
    return df.withColumns(
        {
            name: F.get(F.lit(values).cast("array<string>"), column(name))
            for name, values in categories.items()
        }
    )


def downcast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    return df.withColumns(
        {name: column(name).cast(narrow_type) for name, narrow_type in types.items()}
    )


def encode_tables(
    tables: Mapping[str, DataFrame], store: Store
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Encode low-cardinality string columns, write the tables and their dictionary, and return both as stored."""
    compact_store = Store(store.spark, store.path(COMPACT_FOLDER))
    dictionary = compact_store.write(DICTIONARY, category_dictionary(tables))
    categories = categories_by_table(dictionary)
    encoded_tables = {
        table: encode(df, categories.get(table, {})) for table, df in tables.items()
    }
    return compact_store.write_all(encoded_tables), dictionary


def compact_tables(tables: Mapping[str, DataFrame], store: Store) -> CompactionResult:
    """Downcast, dictionary-encode and write the tables. Only the cast from double to float is lossy."""
    profile = materialize(column_profile(tables))
    downcasts = profile.filter(F.col("narrow_type").isNotNull()).collect()
    downcast_tables = {
        table: downcast_columns(
            df,
            {
                row.column_name: row.narrow_type
                for row in downcasts
                if row.table_name == table
            },
        )
        for table, df in tables.items()
    }
    stored_tables, dictionary = encode_tables(downcast_tables, store)
    return CompactionResult(
        stored_tables, dictionary, footprint_report(profile, dictionary)
    )


def footprint_report(profile: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return each table's uncompressed size in bytes before and after compaction, plus a 'total' row."""
    dictionary_sizes = dictionary.groupBy("table_name", "column_name").agg(
        total(F.octet_length("category")).alias("dictionary_bytes")
    )
    width = F.when(F.col("narrow_type") == "float", FLOAT_BYTES)
    for narrow_type, n_bytes in NARROW_INTEGERS.items():
        width = width.when(F.col("narrow_type") == narrow_type, n_bytes)
    n_rows = F.col("n_rows")
    before = F.coalesce("text_bytes", n_rows * WIDE_BYTES)
    after = F.coalesce(n_rows + F.col("dictionary_bytes"), n_rows * width, before)

    sizes = (
        profile.join(dictionary_sizes, ["table_name", "column_name"], "left")
        .groupBy("table_name")
        .agg(
            F.max(n_rows).alias("n_rows"),
            F.sum(before).alias("bytes_before"),
            F.sum(after).alias("bytes_after"),
        )
    )
    with_total = sizes.rollup("table_name").agg(
        *[F.sum(name).alias(name) for name in sizes.columns[1:]]
    )
    pct_saved = percent(
        F.col("bytes_before") - F.col("bytes_after"), F.col("bytes_before")
    )
    return with_total.fillna("total", ["table_name"]).withColumn("pct_saved", pct_saved)


def _column_statistics(table: str, field: StructField) -> Column:
    value, kind = column(field.name), "other"
    min_value = max_value = text_bytes = F.expr("bigint(NULL)")
    if isinstance(field.dataType, IntegralType):
        kind = "integer"
        min_value = F.min(value).cast("long")
        max_value = F.max(value).cast("long")
    elif isinstance(field.dataType, FloatType | DoubleType):
        kind = "fraction"
    elif isinstance(field.dataType, StringType):
        text_bytes = total(F.octet_length(value))
    return make_struct(
        table_name=table,
        column_name=field.name,
        kind=kind,
        n_rows=F.count("*"),
        min_value=min_value,
        max_value=max_value,
        text_bytes=text_bytes,
    )


def _narrowest_integer() -> Column:
    low, high = F.col("min_value"), F.col("max_value")
    limits = {
        narrow_type: 2 ** (8 * n_bytes - 1)
        for narrow_type, n_bytes in NARROW_INTEGERS.items()
    }
    candidates = [
        F.when((low > -limit) & (high < limit - 1), narrow_type)
        for narrow_type, limit in limits.items()
    ]
    return F.coalesce(*candidates, F.lit("bigint"))
