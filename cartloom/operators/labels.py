"""Training labels: reorders per (user, product), and days until a user's next order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartloom.operators.joins import in_catalog
from cartloom.sources.schemas import GAP_COLUMN
from cartloom.sources.tables import BasketTables

PAIR_KEYS = ["user_id", "product_id"]
LABEL = "reordered"


def with_user_id(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Add `user_id` to each line, dropping lines with no matching order."""
    return lines.join(orders.select("order_id", "user_id"), "order_id")


def candidate_pairs(tables: BasketTables) -> DataFrame:
    """Return the distinct (user, catalog product) pairs from prior orders. Only these can be reordered."""
    return (
        with_user_id(in_catalog(tables.prior_lines, tables), tables.orders)
        .select(PAIR_KEYS)
        .distinct()
    )


def get_next_order_products(next_lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Return one row per (user, product) in the next orders. `reordered` is 1 if any line is a reorder, else 0."""
    reorder_flag = F.when(F.col("reordered") == 1, 1).otherwise(0)
    return (
        with_user_id(next_lines, orders)
        .groupBy(PAIR_KEYS)
        .agg(F.max(reorder_flag).alias("reordered"))
    )


def label_pairs(pairs: DataFrame, next_products: DataFrame) -> DataFrame:
    """Add the `reordered` label. A user whose next order is unknown gets 0 on every pair; see `label_coverage`."""
    return pairs.join(next_products, PAIR_KEYS, "left").fillna(0, ["reordered"])


def label_coverage(candidates: DataFrame, next_products: DataFrame) -> DataFrame:
    """For each user with candidates, report how much of the next order they cover and whether that order is known."""
    pairs = candidates.withColumn("candidate", F.lit(True)).join(
        next_products, PAIR_KEYS, "full"
    )
    coverage = pairs.groupBy("user_id").agg(
        F.count("candidate").alias("n_candidates"),
        F.count_if(F.col("candidate") & (F.col("reordered") == 1)).alias("n_positive"),
        F.count("reordered").alias("n_next_products"),
        F.count_if(F.col("candidate").isNull()).alias("n_unreachable"),
    )
    return coverage.filter(F.col("n_candidates") > 0).withColumn(
        "outcome_known", F.col("n_next_products") > 0
    )


def get_gap_targets(orders: DataFrame) -> DataFrame:
    """Return the next orders with a non-null gap, which is the target of the gap regressors."""
    return orders.filter(
        (F.col("eval_set") == "train") & F.col(GAP_COLUMN).isNotNull()
    ).select("order_id", "user_id", GAP_COLUMN)
