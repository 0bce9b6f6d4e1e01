"""Jobs that evaluate simple rules and individual features as baselines for trained models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartloom.functions.rows import explode_structs, reindex_by_names, make_struct
from cartloom.operators import metrics
from cartloom.operators.features import (
    REORDER_FEATURES,
    feature_matrix,
    gap_training_rows,
    purchase_share_rule,
)
from cartloom.operators.sampling import holdout_split
from cartloom.plans.workspace import Settings
from cartloom.sources.schemas import GAP_COLUMN
from cartloom.sources.store import materialize
from cartloom.sources.tables import BasketTables

# The feature that each gap baseline uses as its forecast.
GAP_BASELINE_COLUMNS = {
    "mean_gap": "mean_days_between_orders",
    "last_gap": "last_days_since_prior",
}


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts and metrics for predicting reorders of products in over half of a user's orders."""
    return metrics.classification_metrics(
        purchase_share_rule(BasketTables.read(spark, data_dir)), "reordered"
    )


def average_precision_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact average precision per department, using purchases per order as the reorder score."""
    tables = BasketTables.read(spark, data_dir)
    scored_df = purchase_share_rule(tables).join(tables.products, "product_id")
    metrics_df = metrics.ranking_metrics(scored_df, "reordered", by=["department_id"])
    n_pairs = (F.col("n_positive") + F.col("n_negative")).alias("n_pairs")
    return metrics_df.select("department_id", n_pairs, "n_positive", "avg_precision")


def roc_auc_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of each feature as a standalone reorder predictor."""
    return metrics.feature_auc(
        feature_matrix(BasketTables.read(spark, data_dir)),
        REORDER_FEATURES,
        "reordered",
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a user's mean and last order gap as forecasts of the next gap, using MSE, RMSE, MAE and R-squared."""
    forecasts_df = _gap_forecasts(gap_training_rows(BasketTables.read(spark, data_dir)))
    metrics_df = metrics.regression_metrics(forecasts_df, GAP_COLUMN, by=["baseline"])
    all_baselines_df = reindex_by_names(
        "baseline", GAP_BASELINE_COLUMNS, metrics_df
    ).fillna(0, ["n_rows"])
    return all_baselines_df.select("baseline", "n_rows", *metrics.ERROR_METRICS)


def tolerance_accuracy(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Report each gap baseline's accuracy within a tolerance (default three days) for training and holdout users."""
    config = Settings(**settings)
    rows = materialize(gap_training_rows(BasketTables.read(spark, data_dir)))
    forecasts_df = _gap_forecasts(holdout_split(rows, config.test_share, config.seed))
    metrics_df = metrics.regression_metrics(
        forecasts_df, GAP_COLUMN, ["baseline", "split"], config.tolerance_days
    )
    return metrics_df.select("baseline", "split", "n_rows", "n_within", "accuracy")


def _gap_forecasts(rows: DataFrame) -> DataFrame:
    forecasts = [
        make_struct(baseline=name, prediction=F.col(feature))
        for name, feature in GAP_BASELINE_COLUMNS.items()
    ]
    return rows.select("*", explode_structs(forecasts))
