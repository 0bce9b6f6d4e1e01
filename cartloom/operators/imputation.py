"""Imputation of missing (null or NaN) values."""

from collections.abc import Sequence
from typing import Any

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartloom.functions.columns import number, numeric_columns, nan_to_null
from cartloom.operators.quantiles import exact_quantiles
from cartloom.operators.stage import Setting, Stage

# Default fill values for the "sentinel" strategy.
NUMBER_SENTINEL = -999
TEXT_SENTINEL = "MISSING"


class ImputerModel(Stage, Model):
    """Replaces missing values with constants. A floating-point constant widens an integer column to double."""

    fills = Setting(
        "The constant for each column; None leaves its missing values null."
    )
    count_col = Setting(
        "If set, a column to add that counts the values filled in each row."
    )

    def _transform(self, df: DataFrame) -> DataFrame:
        fills = {
            name: fill
            for name, fill in self.settings.fills.items()
            if name in df.columns
        }
        columns = {
            name: F.coalesce(nan_to_null(df, name), F.lit(fill))
            for name, fill in fills.items()
        }
        if self.settings.count_col:
            imputed_flags = [
                nan_to_null(df, name).isNull().cast("int")
                for name, fill in fills.items()
                if fill is not None
            ]
            columns[self.settings.count_col] = sum(imputed_flags, F.lit(0))
        return df.withColumns(columns)


class Imputer(Stage, Estimator):
    """Learns one fill value per column. Unlike MLlib's imputer, it computes exact medians and supports strings.

    Columns missing from the DataFrame are ignored, and an all-null column stays null.
    """

    columns = Setting("The columns to fill by the strategy.", ())
    strategy = Setting(
        "'mean', 'median', 'most_frequent' (the smallest value wins ties) or 'sentinel'.",
        "median",
    )
    constants = Setting(
        "Fixed fill values by column, which take precedence over the strategy."
    )
    count_col = Setting(
        "If set, a column to add that counts the values filled in each row."
    )

    def _fit(self, df: DataFrame) -> ImputerModel:
        settings = self.settings
        if settings.strategy not in _STRATEGIES:
            raise ValueError(
                f"Unknown strategy {settings.strategy!r}; expected one of {list(_STRATEGIES)}."
            )
        constants = settings.constants or {}
        names = [
            name
            for name in settings.columns
            if name in df.columns and name not in constants
        ]
        fills = (
            dict(zip(names, _STRATEGIES[settings.strategy](df, names), strict=True))
            if names
            else {}
        )
        return ImputerModel(fills=fills | constants, count_col=settings.count_col)


def _means(df: DataFrame, names: list[str]) -> Sequence[float | None]:
    return df.agg(*[F.avg(number(name)) for name in names]).first()


def _medians(df: DataFrame, names: list[str]) -> Sequence[float | None]:
    quantiles = exact_quantiles(df, names, [0.5])
    return [quantiles[name][0] for name in names]


def _most_frequent(df: DataFrame, names: list[str]) -> Sequence[Any]:
    """Return each column's mode. Uses a shuffle because `F.mode` would hold all of a column's counts in one task."""
    values = df.select(
        *[
            nan_to_null(df, name).alias(f"value_{index}")
            for index, name in enumerate(names)
        ]
    )
    counts = values.groupingSets(
        [[name] for name in values.columns], *values.columns
    ).count()

    def mode_expr(name: str) -> Column:
        return F.min_by(
            name, F.when(F.col(name).isNotNull(), F.struct(-F.col("count"), name))
        )

    return counts.agg(*map(mode_expr, values.columns)).first()


def _sentinels(df: DataFrame, names: list[str]) -> Sequence[int | str]:
    numeric_names = numeric_columns(df)
    return [
        NUMBER_SENTINEL if name in numeric_names else TEXT_SENTINEL for name in names
    ]


_STRATEGIES = {
    "mean": _means,
    "median": _medians,
    "most_frequent": _most_frequent,
    "sentinel": _sentinels,
}
