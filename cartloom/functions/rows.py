"""Helpers for building report rows from column expressions and fitted values."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def make_struct(**fields: Column | str | int | float) -> Column:
    """Build a struct from the given fields, converting Python values to literals."""
    return F.named_struct(
        *[F.lit(name_or_value) for field in fields.items() for name_or_value in field]
    )


def explode_structs(structs: Iterable[Column]) -> Column:
    """Explode the structs into one row each."""
    return F.inline(F.array(*structs))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    result_df, *remaining_dfs = dfs
    for df in remaining_dfs:
        result_df = result_df.unionByName(df, allowMissingColumns=True)
    return result_df


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from fitted values or report rows, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def join_counts(df: DataFrame, counts_df: DataFrame, keys: list[str]) -> DataFrame:
    """Left join `counts_df` onto `df`, filling missing counts with 0."""
    return df.join(counts_df, keys, "left").fillna(
        0, [name for name in counts_df.columns if name not in keys]
    )


def reindex_by_names(key: str, names: Iterable[str], stats_df: DataFrame) -> DataFrame:
    """Return the row of `stats_df` for each name, with nulls for unmatched names (e.g. after an empty input)."""
    return create_small_dataframe(
        stats_df.sparkSession, [[name] for name in names], f"{key} string"
    ).join(stats_df, key, "left")
