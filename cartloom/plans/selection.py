"""Feature profiling and selection jobs: quantiles, correlations and pruning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartloom.operators import correlation
from cartloom.operators.features import REORDER_FEATURES, feature_matrix
from cartloom.operators.joins import build_order_history
from cartloom.operators.labels import PAIR_KEYS
from cartloom.operators.quantiles import approximate_quantiles
from cartloom.operators.sampling import TRAIN, holdout_split, in_split, sample_rows
from cartloom.plans.cleaning import LINE_NUMERIC_COLUMNS
from cartloom.plans.workspace import Settings, Workspace
from cartloom.sources.store import materialize
from cartloom.sources.tables import BasketTables

SAMPLE_ROWS = 5000
N_TOP_CORRELATIONS = 5


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the clipping bounds, quartiles and median of every reorder feature in one pass, with 0.1% rank error."""
    quantiles = approximate_quantiles(
        _load_feature_matrix(spark, data_dir),
        REORDER_FEATURES,
        [5, 25, 50, 75, 95],
        rank_error=0.001,
    )
    return quantiles.withColumnRenamed("column_name", "feature")


def feature_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the absolute correlation of every pair of reorder features."""
    return correlation.correlation_matrix(
        correlation.pair_statistics(
            _load_feature_matrix(spark, data_dir), REORDER_FEATURES
        )
    )


def sampled_feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate `feature_correlation_matrix` from a reproducible random sample of 5,000 rows."""
    sample_df = materialize(
        sample_rows(
            materialize(_load_feature_matrix(spark, data_dir)), SAMPLE_ROWS, PAIR_KEYS
        )
    )
    correlations = correlation.correlation_matrix(
        correlation.pair_statistics(sample_df, REORDER_FEATURES)
    )
    return correlations.select(
        "feature_a",
        "feature_b",
        F.lit(sample_df.count()).cast("long").alias("n_sampled"),
        "abs_corr",
    )


def top_feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the five most strongly correlated pairs of reorder features."""
    return strongest_correlations(_load_feature_matrix(spark, data_dir))


def line_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the numeric columns of raw order lines, using pairwise-complete rows."""
    tables = BasketTables.read(spark, data_dir)
    statistics = correlation.pair_statistics(
        build_order_history(tables.prior_lines, tables.orders), LINE_NUMERIC_COLUMNS
    )
    return correlation.correlation_matrix(statistics).toDF(
        "column_a", "column_b", "n_rows", "abs_corr"
    )


def prune_collinear_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **settings
) -> DataFrame:
    """Identify collinear reorder features on the training split, and write the pruned feature table."""
    workspace = Workspace(spark, data_dir, output_dir, **settings)
    features_df = workspace.reorder_matrix()
    store = workspace.store
    decisions = correlation.pruning_decisions(
        _training_statistics(features_df, workspace.settings),
        workspace.settings.corr_threshold,
    )
    decisions = store.write("pruning_decisions", decisions)
    pruner = correlation.PrunerModel.from_decisions(decisions, REORDER_FEATURES)
    store.write("pruned_reorder_features", pruner.transform(features_df))
    return decisions


def sampled_pruning_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feature's pruning decision on the full training split and on a 5,000-row sample of it."""
    train_df = holdout_split(materialize(_load_feature_matrix(spark, data_dir))).filter(
        in_split(TRAIN)
    )
    exact_decisions, sampled_decisions = (
        correlation.pruning_decisions(
            correlation.pair_statistics(df, REORDER_FEATURES)
        ).select("feature", "removed")
        for df in (train_df, sample_rows(train_df, SAMPLE_ROWS, PAIR_KEYS))
    )
    return exact_decisions.join(
        sampled_decisions.withColumnRenamed("removed", "removed_by_sample"), "feature"
    )


def collinear_pair_ranking(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Rank the top ten collinear pairs found by `prune_collinear_features`, with the feature dropped from each."""
    config = Settings(**settings)
    statistics = _training_statistics(
        materialize(_load_feature_matrix(spark, data_dir)), config
    )
    return correlation.collinear_ranking(statistics, threshold=config.corr_threshold)


def kept_feature_correlations(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Compute training-split correlations among the features retained after pruning."""
    config = Settings(**settings)
    statistics = materialize(
        _training_statistics(materialize(_load_feature_matrix(spark, data_dir)), config)
    )
    decisions = correlation.pruning_decisions(statistics, config.corr_threshold)
    pruner = correlation.PrunerModel.from_decisions(decisions, REORDER_FEATURES)
    both_retained = F.col("feature_a").isin(pruner.settings.kept) & F.col(
        "feature_b"
    ).isin(pruner.settings.kept)
    return correlation.correlation_matrix(statistics.filter(both_retained))


def strongest_correlations(features_df: DataFrame) -> DataFrame:
    return correlation.top_correlations(
        correlation.pair_statistics(features_df, REORDER_FEATURES), N_TOP_CORRELATIONS
    )


def _load_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_matrix(BasketTables.read(spark, data_dir))


def _training_statistics(materialized_df: DataFrame, settings: Settings) -> DataFrame:
    train_df = holdout_split(
        materialized_df, settings.test_share, settings.seed
    ).filter(in_split(TRAIN))
    return correlation.pair_statistics(train_df, REORDER_FEATURES)
