"""Ingestion jobs that parse incoming CSV files and compact tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartloom.operators import compaction
from cartloom.operators.profiling import value_profile
from cartloom.sources import deliveries
from cartloom.sources.schemas import BASKET_SCHEMAS
from cartloom.sources.store import Store
from cartloom.sources.tables import BasketTables, read_delivered_lines


def load_basket_csv_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load raw CSV lines into the six typed tables, quarantine malformed lines, and return a reconciliation report.

    Orders and products are not deduplicated on load. Other jobs can use `output_dir` as their `data_dir`, provided
    that `check_basket_tables` finds no duplicate ids there.
    """
    lines = read_delivered_lines(spark, data_dir)
    return deliveries.load_report(
        lines, deliveries.load_deliveries(lines, Store(spark, output_dir))
    )


def profile_basket_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count missing and distinct values per input column. CSV files are loaded first, matching columns by header."""
    tables = BasketTables.read(spark, data_dir, Store(spark, output_dir))
    return value_profile(tables.named(), ["n_distinct", "mean_value"])


def infer_csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column names and types of each incoming file to detect schema drift."""
    return deliveries.infer_column_types(
        read_delivered_lines(spark, data_dir, by_header=False)
    )


def parse_product_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each product CSV line into a typed row. Malformed lines have `accepted` set to false and null fields."""
    parsed = deliveries.parse_lines(read_delivered_lines(spark, data_dir), "products")
    is_accepted = F.col("rejection").isNull()
    fields = [
        F.when(is_accepted, F.col(name)).alias(name)
        for name in BASKET_SCHEMAS["products"].names
    ]
    return parsed.select("line_id", is_accepted.alias("accepted"), *fields)


def check_basket_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each input table's rows, and the null or duplicate ids that would make joins drop or duplicate rows."""
    return BasketTables.read(spark, data_dir).integrity()


def narrow_numeric_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the narrowest type for every numeric column of the six tables."""
    profile = compaction.column_profile(
        BasketTables.read(spark, data_dir).named(), numeric_only=True
    )
    return profile.select(
        "table_name", "column_name", "min_value", "max_value", "narrow_type"
    )


def encode_low_cardinality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Dictionary-encode low-cardinality string columns, write the encoded tables, and return the dictionary."""
    tables = BasketTables.read(spark, data_dir).named(
        "basket_orders", "products", "aisles", "departments"
    )
    _, dictionary = compaction.encode_tables(tables, Store(spark, output_dir))
    return dictionary


def compact_basket_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the six tables with downcast numeric types and dictionary-encoded strings, and report the bytes saved.

    Other jobs can use `output_dir` as their `data_dir`.
    """
    return compaction.compact_tables(
        BasketTables.read(spark, data_dir).named(), Store(spark, output_dir)
    ).report
