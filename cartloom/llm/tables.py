"""Schemas and reader for the Parquet tables in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession

from cartloom.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}


def read_table(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    """Read `<table_name>.parquet` with its stored schema, which must include at least the columns in `SCHEMAS`."""
    return spark.read.parquet(table_path(corpus_dir, table_name))
