"""Estimator and model for scaling numeric columns with fitted statistics."""

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartloom.functions.arithmetic import double
from cartloom.functions.columns import number, explode_numeric_columns, numeric_columns
from cartloom.operators.stage import Setting, Stage

METHODS = ("standard", "minmax")


class ScalerModel(Stage, Model):
    """Scales each column as (value - offset) / divisor, without clipping."""

    statistics = Setting(
        "The offset and divisor of each column; a column fitted without values has no offset."
    )
    fill_value = Setting(
        "What a missing value becomes after scaling; by default it stays null."
    )

    def _transform(self, df: DataFrame) -> DataFrame:
        settings = self.settings
        return df.withColumns(
            {
                name: F.coalesce(
                    (number(name) - double(offset)) / divisor,
                    double(settings.fill_value),
                )
                for name, (offset, divisor) in settings.statistics.items()
            }
        )


class Scaler(Stage, Estimator):
    """Computes scaling statistics for all columns in one pass. Constant columns use a divisor of 1 and scale to 0.

    MLlib's scalers differ: they use the sample standard deviation, and min-max scaling maps constants to 0.5.
    """

    columns = Setting("The columns to scale; by default all numeric ones.")
    excluded = Setting("Columns to leave alone, such as ids and labels.", ())
    method = Setting(
        "'standard' (mean and population standard deviation) or 'minmax'.", "standard"
    )
    fill_value = Setting(
        "What a missing value becomes after scaling; by default it stays null."
    )

    def _fit(self, df: DataFrame) -> ScalerModel:
        settings = self.settings
        if settings.method not in METHODS:
            raise ValueError(
                f"Unknown scaling method {settings.method!r}; expected one of {METHODS}."
            )
        columns = [
            name
            for name in numeric_columns(df, settings.columns)
            if name not in settings.excluded
        ]
        value = F.col("value")
        min_value, max_value = F.min(value), F.max(value)
        scaling_exprs = (
            (F.avg(value), F.stddev_pop(value))
            if settings.method == "standard"
            else (min_value, max_value - min_value)
        )
        offset_and_divisor = F.when(
            min_value < max_value, F.array(*scaling_exprs)
        ).otherwise(F.array(min_value, F.lit(1.0)))
        stats_by_index = dict(
            df.select(explode_numeric_columns(columns))
            .groupBy("index")
            .agg(offset_and_divisor)
            .collect()
        )
        statistics = {
            name: stats_by_index.get(index, [None, 1.0])
            for index, name in enumerate(columns)
        }
        return ScalerModel(statistics=statistics, fill_value=settings.fill_value)
