"""Column profiling: missing value counts and summary statistics."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cartloom.functions.arithmetic import percent
from cartloom.functions.columns import column, nan_to_null
from cartloom.functions.rows import explode_structs, make_struct, union_all


def missing_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return one row per column with its count and percentage of null or NaN values, computed in a single scan."""
    counts = [
        make_struct(
            column_name=name,
            n_rows=F.count("*"),
            n_missing=F.count("*") - F.count(nan_to_null(df, name)),
        )
        for name in columns or df.columns
    ]
    return df.select(explode_structs(counts)).withColumns(
        {
            "pct_missing": percent(F.col("n_missing"), F.col("n_rows")),
            "needs_filling": F.col("n_missing") > 0,
        }
    )


def value_profile(tables: Mapping[str, DataFrame], metrics: Sequence[str]) -> DataFrame:
    """Compute `n_rows`, `n_missing` and `metrics` per `table_name` and `column_name`, scanning each table once.

    Supported metrics are `n_distinct`, `min_value`, `max_value` and `mean_value`. For string columns, the last three
    use the string length.
    """

    def profile_column(table: str, df: DataFrame, name: str) -> Column:
        value = nan_to_null(df, name)
        numeric = (
            F.length(column(name))
            if isinstance(df.schema[name].dataType, StringType)
            else value
        ).cast("double")
        metric_exprs = {
            "n_distinct": F.count_distinct(value),
            "min_value": F.min(numeric),
            "max_value": F.max(numeric),
            "mean_value": F.avg(numeric),
        }
        counts = {"n_rows": F.count("*"), "n_missing": F.count("*") - F.count(value)}
        return make_struct(
            table_name=table,
            column_name=name,
            **counts,
            **{key: metric_exprs[key] for key in metrics}
        )

    return union_all(
        df.select(
            explode_structs(profile_column(table, df, name) for name in df.columns)
        )
        for table, df in tables.items()
    )


def columns_with_missing(df: DataFrame) -> list[str]:
    """Return the names of the columns with missing values, in schema order."""
    names = {
        row.column_name for row in missing_profile(df).filter("needs_filling").collect()
    }
    return [name for name in df.columns if name in names]


def fill_report(
    before: DataFrame, after: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Count the missing values per column before and after imputation."""
    counts_before, counts_after = (
        missing_profile(df, columns).select(
            "column_name", F.col("n_missing").alias(name)
        )
        for df, name in ((before, "n_missing_before"), (after, "n_missing_after"))
    )
    return counts_before.join(counts_after, "column_name")
