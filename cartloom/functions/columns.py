"""Helpers for selecting columns and normalizing missing values to SQL null."""

from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, FloatType, NumericType

# ID columns and the reorder label are never used as features.
NON_FEATURE_COLUMNS = ("user_id", "product_id", "order_id", "reordered")


def column(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return F.expr(_quote_identifier(name))


def nan_to_null(df: DataFrame, name: str) -> Column:
    """Replace NaN with null in the column. Spark otherwise treats NaN as greater than any number."""
    if isinstance(df.schema[name].dataType, FloatType | DoubleType):
        return F.expr(f"nanvl({_quote_identifier(name)}, NULL)")
    return column(name)


def number(name: str) -> Column:
    """Cast the column to double and replace NaN with null."""
    return F.expr(f"nanvl(double({_quote_identifier(name)}), NULL)")


def explode_numeric_columns(names: Iterable[str]) -> Column:
    """Unpivot the columns into rows of `index` (column position) and `value` (converted with `number`).

    Grouping by `index` stays within Spark's codegen limits, which an aggregation over many columns would exceed.
    """
    return F.posexplode(F.array(*map(number, names)).cast("array<double>")).alias(
        "index", "value"
    )


def feature_columns(
    df: DataFrame, excluded: Collection[str] = NON_FEATURE_COLUMNS
) -> list[str]:
    """Return the column names not in `excluded`, in schema order."""
    return [name for name in df.columns if name not in excluded]


def numeric_columns(
    df: DataFrame, subset: Iterable[str] | None = None, booleans: bool = False
) -> list[str]:
    """Return the columns in `subset` (default: all) that exist and are numeric, preserving their order."""
    numeric_types = (NumericType, BooleanType) if booleans else NumericType
    numeric_names = {
        field.name for field in df.schema if isinstance(field.dataType, numeric_types)
    }
    return [
        name
        for name in (df.columns if subset is None else subset)
        if name in numeric_names
    ]


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
