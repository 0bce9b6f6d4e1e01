"""Jobs that build labels and feature tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartloom.operators import features, labels
from cartloom.operators.joins import build_order_history
from cartloom.plans.workspace import Workspace
from cartloom.session import tune_partitions_by_rows
from cartloom.sources.tables import BasketTables

# Relative standard error for approximate distinct counts. Estimates depend only on the set of values.
DISTINCT_COUNT_ERROR = 0.02


def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-user features: order and item counts, reorder rate, basket size and days between orders."""
    tables = BasketTables.read(spark, data_dir)
    return features.user_features(tables.prior_lines, tables.orders)


def product_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-product features: order and user counts, reorder rate, cart position and order number statistics."""
    tables = BasketTables.read(spark, data_dir)
    return features.product_features(tables.prior_lines, tables.orders)


def user_product_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute purchase frequency and recency features for each user-product pair."""
    tables = BasketTables.read(spark, data_dir)
    tune_partitions_by_rows(tables.prior_lines)
    return features.pair_features(tables.prior_lines, tables.orders)


def approx_product_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders and users per product with HyperLogLog++, avoiding the shuffles of exact counts."""
    tables = BasketTables.read(spark, data_dir)
    entities = ("order", "user")
    approx_counts = [
        F.approx_count_distinct(f"{entity}_id", DISTINCT_COUNT_ERROR).alias(
            f"approx_{entity}s"
        )
        for entity in entities
    ]
    by_product = build_order_history(tables.prior_lines, tables.orders).groupBy(
        "product_id"
    )
    return by_product.agg(F.count("*").alias("n_lines"), *approx_counts)


def next_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add `user_id` to the lines of known next orders, which are the ground truth for the reorder labels."""
    tables = BasketTables.read(spark, data_dir)
    return labels.with_user_id(tables.train_lines, tables.orders)


def reorder_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each catalog product a user has bought by whether it appears in their next order."""
    tables = BasketTables.read(spark, data_dir)
    tune_partitions_by_rows(tables.prior_lines, tables.train_lines)
    return labels.label_pairs(*_candidates_and_next_products(tables))


def label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per user how much of the next order the candidate pairs cover, and whether the outcome is known."""
    return labels.label_coverage(
        *_candidates_and_next_products(BasketTables.read(spark, data_dir))
    )


def reorder_feature_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the labelled table of 18 user, product and user-product features used to train the reorder models."""
    return Workspace(spark, data_dir, output_dir).reorder_matrix()


def gap_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each user's unscaled features to the regression target: the number of days until their next order."""
    return features.gap_training_rows(BasketTables.read(spark, data_dir))


def _candidates_and_next_products(tables: BasketTables) -> tuple[DataFrame, DataFrame]:
    return labels.candidate_pairs(tables), labels.get_next_order_products(
        tables.train_lines, tables.orders
    )
