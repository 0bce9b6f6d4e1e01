"""Jobs that join the source tables for exploration and report unmatched rows and missing values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartloom.operators import joins
from cartloom.operators.profiling import missing_profile
from cartloom.sources.store import Store
from cartloom.sources.tables import BasketTables


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join products to their aisle and department names, dropping unmatched products."""
    return joins.product_catalog(BasketTables.read(spark, data_dir))


def order_lines_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join raw prior order lines to orders and the product catalog, dropping lines that lack either match."""
    tables = BasketTables.read(spark, data_dir)
    return joins.denormalize_lines(tables.prior_lines, tables)


def order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add user, order number, timing and gap to prior order lines, keeping lines with no matching order."""
    tables = BasketTables.read(spark, data_dir)
    return joins.build_order_history(tables.prior_lines, tables.orders)


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column of `order_lines_wide` to identify columns that need imputation."""
    return missing_profile(order_lines_wide(spark, data_dir))


def join_loss_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count order lines with no matching order, product, aisle or department, and write them out with the reason."""
    tables = BasketTables.read(spark, data_dir)
    outcomes_df = joins.classify_join_outcomes(
        tables.named("prior_lines", "train_lines"), tables
    )
    Store(spark, output_dir).write(
        "unmatched_lines", outcomes_df.filter(F.col("outcome") != "matched")
    )
    return joins.summarise_join_outcomes(outcomes_df)
