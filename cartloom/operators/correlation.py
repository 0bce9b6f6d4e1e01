"""Pairwise feature correlations and pruning of collinear features.

Booleans are treated as numeric, and other non-numeric columns are skipped. Ties are broken by input column order.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartloom.functions.arithmetic import TIE_DECIMALS
from cartloom.functions.columns import feature_columns, numeric_columns
from cartloom.functions.rows import create_small_dataframe
from cartloom.operators.moments import pairwise_moments
from cartloom.operators.sampling import SEED, sample_rows
from cartloom.operators.stage import Setting, Stage

COLLINEARITY_THRESHOLD = 0.85
NOTABLE_CORRELATION_THRESHOLD = 0.1

# Correlation that a collinear pair must exceed for each severity band; weaker pairs are yellow.
RED_ABOVE, ORANGE_ABOVE = 0.9, 0.8

# Relative tolerance for variance ties, which absorbs floating-point differences caused by summation order.
_VARIANCE_TIE_TOLERANCE = 1e-11


def pair_statistics(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column pair at positions `a` <= `b`. Every report in this module uses this small table.

    `abs_corr` is the absolute Pearson correlation over the `n_rows` rows with both present, null where undefined.
    `variance_a` and `variance_b` are each column's sample variance over all of its own values.
    """
    names = numeric_columns(df, columns, booleans=True)
    pairs = [
        (a, b, names[a], names[b])
        for a, b in combinations_with_replacement(range(len(names)), 2)
    ]
    all_pairs = create_small_dataframe(
        df.sparkSession, pairs, "a int, b int, feature_a string, feature_b string"
    )

    abs_corr = F.abs(
        F.try_divide("scatter_ab", F.sqrt("scatter_a") * F.sqrt("scatter_b"))
    )
    column_variance = F.when(
        F.col("a") == F.col("b"), F.try_divide("scatter_a", F.col("n") - 1)
    )
    return all_pairs.join(pairwise_moments(df, names), ["a", "b"], "left").select(
        *all_pairs.columns,
        F.coalesce("n", F.lit(0)).alias("n_rows"),
        F.when(
            abs_corr.isNotNull() & ~F.isnan(abs_corr), F.least(abs_corr, F.lit(1.0))
        ).alias("abs_corr"),
        F.max(column_variance).over(Window.partitionBy("a")).alias("variance_a"),
        F.max(column_variance).over(Window.partitionBy("b")).alias("variance_b"),
    )


def correlation_matrix(statistics: DataFrame) -> DataFrame:
    """Return the absolute correlations in long format, with one row per pair of distinct columns."""
    return statistics.filter("a < b").select(
        "feature_a", "feature_b", "n_rows", "abs_corr"
    )


def top_correlations(
    statistics: DataFrame,
    top_n: int = 10,
    threshold: float = NOTABLE_CORRELATION_THRESHOLD,
) -> DataFrame:
    """Return the `top_n` most correlated pairs strictly above `threshold`, ranked from 1."""
    return _rank_top_pairs(_pairs_above(statistics, threshold), top_n).select(
        "pair_rank", "feature_a", "feature_b", "abs_corr"
    )


def collinear_ranking(
    statistics: DataFrame, top_n: int = 10, threshold: float = COLLINEARITY_THRESHOLD
) -> DataFrame:
    """Return the `top_n` most collinear pairs, each with its severity band and the feature to remove."""
    abs_corr = F.col("abs_corr")
    band = (
        F.when(abs_corr > RED_ABOVE, "red")
        .when(abs_corr > ORANGE_ABOVE, "orange")
        .otherwise("yellow")
    )
    ranked = _rank_top_pairs(_pairs_above(statistics, threshold), top_n)
    return ranked.select(
        "pair_rank",
        "feature_a",
        "feature_b",
        "abs_corr",
        band.alias("band"),
        _lower_variance_feature().alias("removed_feature"),
    )


def pruning_decisions(
    statistics: DataFrame, threshold: float = COLLINEARITY_THRESHOLD
) -> DataFrame:
    """Return each feature's variance, the number of features it is collinear with, and whether it is removed.

    The lower-variance feature of every collinear pair is removed, even if the other feature is also removed.
    """
    is_collinear = (F.col("a") < F.col("b")) & (F.col("abs_corr") > threshold)
    exploded = statistics.withColumn(
        "feature", F.explode(F.array("feature_a", "feature_b"))
    )
    return exploded.groupBy("feature").agg(
        F.max(F.when(F.col("a") == F.col("b"), F.col("variance_a"))).alias(
            "sample_variance"
        ),
        F.count_if(is_collinear).cast("int").alias("n_collinear"),
        (
            F.count_if(is_collinear & (_lower_variance_feature() == F.col("feature")))
            > 0
        ).alias("removed"),
    )


class PrunerModel(Stage, Model):
    """Drops the features marked for removal."""

    kept = Setting("The features that stay, in their original order.", ())
    removed = Setting("The features to drop, in their original order.", ())

    @classmethod
    def from_decisions(
        cls, decisions: DataFrame, columns: Sequence[str]
    ) -> "PrunerModel":
        removed = {row.feature for row in decisions.filter("removed").collect()}
        return cls(
            kept=[name for name in columns if name not in removed],
            removed=[name for name in columns if name in removed],
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.drop(*self.settings.removed)


class CollinearityPruner(Stage, Estimator):
    """Selects features to drop using `pruning_decisions`. Constant and non-numeric features are always kept."""

    columns = Setting(
        "The features to examine; by default all columns but the ids and the label."
    )
    threshold = Setting(
        "The absolute correlation above which two features are collinear.",
        COLLINEARITY_THRESHOLD,
    )
    sample_size = Setting(
        "If set, decide from a repeatable sample of this many rows instead of from all."
    )
    seed = Setting("The seed of that sample.", SEED)

    def _fit(self, df: DataFrame) -> PrunerModel:
        settings = self.settings
        columns = feature_columns(df) if settings.columns is None else settings.columns
        statistics = pair_statistics(
            sample_rows(df, settings.sample_size, seed=settings.seed), columns
        )
        return PrunerModel.from_decisions(
            pruning_decisions(statistics, settings.threshold), columns
        )


def _pairs_above(statistics: DataFrame, threshold: float) -> DataFrame:
    return statistics.filter(
        (F.col("a") < F.col("b")) & (F.col("abs_corr") > threshold)
    )


def _lower_variance_feature() -> Column:
    """Return the lower-variance feature of a pair, or `feature_b` on a tie."""
    a_has_lower_variance = F.col("variance_a") < F.col("variance_b") * (
        1 - _VARIANCE_TIE_TOLERANCE
    )
    return F.when(a_has_lower_variance, F.col("feature_a")).otherwise(
        F.col("feature_b")
    )


def _rank_top_pairs(pairs: DataFrame, top_n: int) -> DataFrame:
    """Rank pairs by correlation. The limit is applied first, so the unpartitioned window sees only `top_n` rows."""
    order = [F.round("abs_corr", TIE_DECIMALS).desc(), "a", "b"]
    return (
        pairs.orderBy(*order)
        .limit(top_n)
        .withColumn("pair_rank", F.row_number().over(Window.orderBy(*order)))
    )
