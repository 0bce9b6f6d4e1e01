"""Joins from order lines to their orders and to the product catalog.

No join uses a broadcast hint. Spark broadcasts a side whose measured size is under its threshold. Otherwise it
shuffles, and adaptive query execution splits the partitions skewed by a hot order or product.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartloom.functions.rows import union_all
from cartloom.sources.schemas import GAP_COLUMN
from cartloom.sources.store import materialize
from cartloom.sources.tables import BasketTables


def product_catalog(tables: BasketTables) -> DataFrame:
    """Return the products with a known aisle and department, including the names of both."""
    return _with_aisle_and_department(tables.products, tables)


def in_catalog(rows: DataFrame, tables: BasketTables) -> DataFrame:
    """Filter to rows whose product is in the catalog (see `product_catalog`)."""
    valid_products = tables.products.join(tables.aisles, "aisle_id", "semi").join(
        tables.departments, "department_id", "semi"
    )
    return rows.join(valid_products, "product_id", "semi").select(rows.columns)


def with_catalog(rows: DataFrame, tables: BasketTables) -> DataFrame:
    """Append the `product_catalog` columns, dropping rows whose product is not in the catalog.

    The three tables are joined one at a time. Spark knows the size of each table but not of their join, so it would
    shuffle all rows by product before discovering that a pre-joined catalog is small.
    """
    return _with_aisle_and_department(
        _join_lookup(rows, tables.products, "product_id"), tables
    )


def get_matched_lines(lines: DataFrame, tables: BasketTables) -> DataFrame:
    """Return the `denormalize_lines` rows without catalog columns, as long strings are costly to store or shuffle."""
    return in_catalog(lines, tables).join(tables.orders, "order_id")


def denormalize_lines(lines: DataFrame, tables: BasketTables) -> DataFrame:
    """Join lines to their order and catalog entry, dropping unmatched lines. The name columns are joined last."""
    return with_catalog(lines.join(tables.orders, "order_id"), tables)


def build_order_history(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Add the order's user, sequence number and timing columns to each line. These are null for unknown orders."""
    attributes = orders.select(
        "order_id",
        "user_id",
        "order_number",
        GAP_COLUMN,
        "order_dow",
        "order_hour_of_day",
    )
    return lines.join(attributes, "order_id", "left")


def classify_join_outcomes(
    line_tables: Mapping[str, DataFrame], tables: BasketTables
) -> DataFrame:
    """Tag each line with its `table_name` and an `outcome`: the first lookup that fails, or 'matched'.

    Only distinct order ids are joined to the orders table. The lines are then joined to the unmatched ids, which are
    usually few enough to broadcast, so the lines are not shuffled.
    """
    lines = union_all(
        df.withColumn("table_name", F.lit(name)) for name, df in line_tables.items()
    )
    unknown_orders = materialize(
        lines.select("order_id").distinct().join(tables.orders, "order_id", "left_anti")
    )
    flagged = lines.join(
        unknown_orders.withColumn("no_order", F.lit(True)), "order_id", "left"
    )
    outcome = F.when(F.col("no_order"), "no_order")
    for entity, table in (
        ("product", tables.products),
        ("aisle", tables.aisles),
        ("department", tables.departments),
    ):
        flagged = flagged.join(
            table.withColumn(f"has_{entity}", F.lit(True)), f"{entity}_id", "left"
        )
        outcome = outcome.when(F.col(f"has_{entity}").isNull(), f"no_{entity}")
    return flagged.select(*lines.columns, outcome.otherwise("matched").alias("outcome"))


def summarise_join_outcomes(outcomes: DataFrame) -> DataFrame:
    """Count lines, distinct orders, distinct products and duplicate (order, product) pairs per table and outcome."""
    pair_counts = outcomes.groupBy(
        "table_name", "outcome", "order_id", "product_id"
    ).count()
    return pair_counts.groupBy("table_name", "outcome").agg(
        F.sum("count").alias("n_lines"),
        F.count_distinct("order_id").alias("n_orders"),
        F.count_distinct("product_id").alias("n_products"),
        F.sum(F.col("count") - 1).alias("n_repeats"),
    )


def _with_aisle_and_department(rows: DataFrame, tables: BasketTables) -> DataFrame:
    return _join_lookup(
        _join_lookup(rows, tables.aisles, "aisle_id"),
        tables.departments,
        "department_id",
    )


def _join_lookup(rows: DataFrame, lookup: DataFrame, join_key: str) -> DataFrame:
    return rows.join(lookup, join_key).select(
        *rows.columns, *[name for name in lookup.columns if name != join_key]
    )
