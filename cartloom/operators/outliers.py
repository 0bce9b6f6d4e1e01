"""Outlier clipping and filtering. Missing and non-numeric columns are skipped."""

from collections.abc import Mapping

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartloom.functions.arithmetic import clip, double, percent
from cartloom.functions.columns import (
    column,
    number,
    explode_numeric_columns,
    numeric_columns,
)
from cartloom.functions.rows import create_small_dataframe, join_counts
from cartloom.operators.quantiles import exact_quantiles
from cartloom.operators.stage import Setting, Stage
from cartloom.sources.store import materialize, scratch_scope

HISTOGRAM_BINS = 30

# Materialize the filtered rows at this interval, so that later steps need not read and filter earlier columns again.
_STEPS_PER_CHECKPOINT = 5


class WinsorizerModel(Stage, Model):
    """Clips columns to fixed bounds, as doubles. Preserves all rows and null values."""

    bounds = Setting("The lower and upper bound of each column.")

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                name: clip(number(name), *bounds)
                for name, bounds in self.settings.bounds.items()
            }
        )

    def report(self, df: DataFrame) -> DataFrame:
        """For each column of the unclipped `df`, count the values that get clipped and those that end up at a bound."""
        rows = [
            (index, name, *bounds)
            for index, (name, bounds) in enumerate(self.settings.bounds.items())
        ]
        schema = "index int, column_name string, lower_bound double, upper_bound double"
        bounds_df = create_small_dataframe(df.sparkSession, rows, schema)
        unpivoted = df.select(explode_numeric_columns(self.settings.bounds)).join(
            bounds_df, "index"
        )
        value = F.col("value")
        lower = F.col("lower_bound")
        upper = F.col("upper_bound")
        counts = unpivoted.groupBy("index").agg(
            F.count("*").alias("n_rows"),
            F.count_if((value < lower) | (value > upper)).alias("n_clipped"),
            F.count_if((value <= lower) | (value >= upper)).alias("n_at_bound"),
        )
        return join_counts(bounds_df, counts, ["index"]).select(
            "column_name",
            "n_rows",
            "lower_bound",
            "upper_bound",
            "n_clipped",
            "n_at_bound",
            percent(F.col("n_clipped"), F.col("n_rows")).alias("pct_clipped"),
            percent(F.col("n_at_bound"), F.col("n_rows")).alias("pct_at_bound"),
        )

    def histogram(self, df: DataFrame, n_bins: int = HISTOGRAM_BINS) -> DataFrame:
        """Compute per-column histograms of the unclipped `df`: all values ('before') and in-bounds values ('after')."""
        series = {}
        for name, bounds in self.settings.bounds.items():
            series[name, "before"] = number(name)
            series[name, "after"] = F.when(
                number(name).between(*map(double, bounds)), number(name)
            )
        return _histograms(df, series, n_bins)


class Winsorizer(Stage, Estimator):
    """Learns each column's clipping bounds from its exact quantiles."""

    columns = Setting("The columns to clip.", ())
    limits = Setting(
        "The shares of values to clip at the low and at the high end.", (0.05, 0.05)
    )

    def _fit(self, df: DataFrame) -> WinsorizerModel:
        lower_fraction, upper_fraction = self.settings.limits
        names = numeric_columns(df, self.settings.columns)
        return WinsorizerModel(
            bounds=exact_quantiles(df, names, [lower_fraction, 1 - upper_fraction])
        )


class IqrFilterModel(Stage, Model):
    """Keeps the rows that lie within every column's IQR fences."""

    steps = Setting(
        "Per column, in order: its name, q1, q3, and its fences or None if it drops nothing.",
        (),
    )

    def _transform(self, df: DataFrame) -> DataFrame:
        for step in self.settings.steps:
            df = df.filter(_passes(step))
        return df

    def report(self, df: DataFrame) -> DataFrame:
        """Report each filter step's input row count and the count and percentage of those rows that it removes."""
        steps = dict(enumerate(self.settings.steps, start=1))
        failures = [
            F.when(_passes(step), None).otherwise(step_no)
            for step_no, step in steps.items()
        ]
        last_step_counts = df.groupBy(
            F.coalesce(*failures, F.lit(len(steps) + 1)).alias("ends_at")
        ).count()
        exploded = last_step_counts.withColumn(
            "step_no", F.explode(F.sequence(F.lit(1), "ends_at"))
        )
        counts = exploded.groupBy("step_no").agg(
            F.sum("count").alias("n_before"),
            F.sum(F.when(F.col("ends_at") == F.col("step_no"), F.col("count"))).alias(
                "n_removed"
            ),
        )
        rows = [
            (step_no, step["column"], step["q1"], step["q3"])
            for step_no, step in steps.items()
        ]
        quartiles = create_small_dataframe(
            df.sparkSession,
            rows,
            "step_no int, column_name string, q1 double, q3 double",
        )
        pct_removed = percent(F.col("n_removed"), F.col("n_before")).alias(
            "pct_removed"
        )
        report = join_counts(quartiles, counts, ["step_no"])
        return report.select(
            "step_no", "column_name", "n_before", "q1", "q3", "n_removed", pct_removed
        )

    def histogram(self, df: DataFrame, n_bins: int = HISTOGRAM_BINS) -> DataFrame:
        """Compute each column's histograms over the input ('before') and output ('after') of its filter step."""
        series, is_retained = {}, F.lit(True)
        for step in self.settings.steps:
            series[step["column"], "before"] = F.when(
                is_retained, number(step["column"])
            )
            is_retained &= _passes(step)
            series[step["column"], "after"] = F.when(
                is_retained, number(step["column"])
            )
        return _histograms(df, series, n_bins)


class IqrFilter(Stage, Estimator):
    """Learns IQR fences column by column, each from the rows that pass the preceding columns' filters.

    Rows with nulls are dropped as outliers. A column whose quartiles are equal is not filtered, even for nulls.
    """

    columns = Setting("The columns to filter on, in order.", ())
    reach = Setting(
        "How many interquartile ranges the fences lie outside the quartiles.", 1.5
    )
    tolerance = Setting(
        "How far outside a fence a value may lie, to allow for rounding in computed columns.",
        0.0,
    )

    def _fit(self, df: DataFrame) -> IqrFilterModel:
        names = numeric_columns(df, self.settings.columns)
        steps = []
        with scratch_scope():
            for index, name in enumerate(names):
                if index and index % _STEPS_PER_CHECKPOINT == 0:
                    df = materialize(
                        df.select(*map(column, dict.fromkeys(names[index:])))
                    )
                q1, q3 = exact_quantiles(df, [name], [0.25, 0.75])[name]
                steps.append(
                    {"column": name, "q1": q1, "q3": q3, "fences": self._fences(q1, q3)}
                )
                df = df.filter(_passes(steps[-1]))
        return IqrFilterModel(steps=steps)

    def _fences(self, q1: float | None, q3: float | None) -> list[float | None] | None:
        if q1 is None:
            return [None, None]
        margin = self.settings.reach * (q3 - q1)
        tolerance = self.settings.tolerance
        return None if q1 == q3 else [q1 - margin - tolerance, q3 + margin + tolerance]


def _histograms(
    df: DataFrame, series: Mapping[tuple[str, str], Column], n_bins: int
) -> DataFrame:
    """Compute equal-width histograms of the non-null values of each (column name, stage) series.

    Each histogram spans its series' minimum to maximum and includes empty bins. A constant series has a single bin.
    """
    ranges = (
        df.agg(
            *[F.array(F.min(value), F.max(value)) for value in series.values()]
        ).first()
        if series
        else ()
    )

    bins, bin_exprs = [], []
    for index, ((key, value), (low, high)) in enumerate(
        zip(series.items(), ranges, strict=True)
    ):
        n_series_bins = 0 if low is None else 1 if low == high else n_bins
        edges = [low + i * (high - low) / n_bins for i in range(n_series_bins)] + [high]
        bins += [(index, *key, i, edges[i], edges[i + 1]) for i in range(n_series_bins)]
        bin_no = (
            F.floor(n_bins * (value - low) / (high - low))
            if n_series_bins > 1
            else F.lit(0)
        )
        bin_exprs.append(
            F.when(value.isNotNull(), F.least(bin_no, F.lit(n_bins - 1)).cast("int"))
        )

    binned = df.select(F.posexplode(F.array(*bin_exprs)).alias("series", "bin_no"))
    counts = binned.groupBy("series", "bin_no").agg(F.count("*").alias("n_values"))
    schema = "series int, column_name string, stage string, bin_no int, bin_start double, bin_end double"
    histogram = join_counts(
        create_small_dataframe(df.sparkSession, bins, schema),
        counts,
        ["series", "bin_no"],
    )
    return histogram.select(
        "column_name", "stage", "bin_no", "bin_start", "bin_end", "n_values"
    )


def _passes(step: Mapping) -> Column:
    """Check if a row is within a step's fences. Null gives null; NaN fails, as Spark orders it above any fence."""
    if step["fences"] is None:
        return F.lit(True)
    return column(step["column"]).between(*map(double, step["fences"]))
