"""CSV file readers."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from cartloom.functions import csv_fields
from cartloom.functions.columns import column
from cartloom.functions.rows import union_all
from cartloom.sources.schemas import CSV_LINES_SCHEMA
from cartloom.sources.store import materialize


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or directory with a header, inferring the schema from all values and failing on malformed lines.

    Spark's built-in inference supports only one null marker, so a single `NA` would make a numeric column a string.
    """
    raw_df = spark.read.csv(
        path, header=True, escape='"', mode="FAILFAST", enforceSchema=False
    )
    type_ranks = [F.max(csv_fields.type_rank(column(name))) for name in raw_df.columns]
    type_names = raw_df.agg(*map(csv_fields.type_name, type_ranks)).first()
    return raw_df.select(
        *[
            csv_fields.parse_value(column(name), DataType.fromDDL(type_name)).alias(
                name
            )
            for name, type_name in zip(raw_df.columns, type_names, strict=True)
        ]
    )


def read_csv_lines(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read each table's CSV file or directory as raw delivery lines, with per-file line numbers.

    Large files are read in parallel blocks. A line's number is its position in its block plus the line counts of the
    file's preceding blocks.
    """
    lines = materialize(
        union_all(
            spark.read.text(path).select(
                F.col("_metadata.file_path").alias("file_name"),
                F.col("_metadata.file_block_start").alias("block"),
                F.lit(table).alias("source_table"),
                F.col("_metadata.file_modification_time")
                .cast("timestamp_ntz")
                .alias("exported_at"),
                F.col("value").alias("line_text"),
            )
            for table, path in paths.items()
        ).withColumn("line_id", F.monotonically_increasing_id())
    )
    block_keys = ["source_table", "file_name", "block"]
    block_stats = lines.groupBy(block_keys).agg(
        F.count("*").alias("n_lines"), F.max("line_id").alias("last_id")
    )
    last_line_no = F.sum("n_lines").over(
        Window.partitionBy("source_table", "file_name").orderBy("block")
    )
    offsets = block_stats.select(
        *block_keys, (last_line_no - F.col("last_id")).alias("offset")
    )
    return (
        lines.join(offsets, block_keys)
        .withColumn("line_no", F.col("line_id") + F.col("offset"))
        .select(CSV_LINES_SCHEMA.names)
    )
