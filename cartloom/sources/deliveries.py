"""Parse raw CSV deliveries into typed rows and rejected lines.

A delivery is a DataFrame matching `schemas.CSV_LINES_SCHEMA`, with one row per line of text. Lines are parsed
independently, so even a single large file is processed in parallel, and the same code works for batch and streaming.
"""

import operator
from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cartloom.functions import csv_fields
from cartloom.functions.arithmetic import total
from cartloom.functions.rows import union_all
from cartloom.sources.schemas import BASKET_SCHEMAS, REQUIRED_IDS, UNIQUE_IDS
from cartloom.sources.store import Store, materialize

QUARANTINE_TABLE = "rejected_lines"
_QUARANTINE_COLUMNS = [
    "source_table",
    "file_name",
    "line_no",
    "line_id",
    "line_text",
    "rejection",
]


class LoadedDeliveries(NamedTuple):
    tables: dict[str, DataFrame]
    rejected: DataFrame


def filter_data_lines(lines: DataFrame) -> DataFrame:
    """Filter out header lines and empty lines."""
    return lines.filter((F.col("line_no") != 1) & (F.col("line_text") != ""))


def with_header_layouts(lines: DataFrame) -> DataFrame:
    """Add a `layout` column with the field count and column positions from each file's header.

    Column names must match exactly, and unknown columns are ignored. Raises `ValueError` if an expected column is
    missing or duplicated.
    """
    header_names = F.coalesce("fields", F.array())
    expected_names = _lookup_by_source_table(
        {table: F.lit(schema.names) for table, schema in BASKET_SCHEMAS.items()}
    )
    positions = F.transform(
        expected_names,
        lambda name: (F.array_position(header_names, name) - 1).cast("int"),
    )
    invalid_names = F.filter(
        expected_names,
        lambda name: F.size(header_names) - F.size(F.array_remove(header_names, name))
        != 1,
    )
    layout = F.struct(
        F.size(header_names).alias("n_fields"), positions.alias("places")
    ).alias("layout")
    join_keys = ["source_table", "file_name"]
    headers = materialize(
        _with_fields(lines.filter("line_no = 1")).select(
            *join_keys, layout, invalid_names.alias("faults")
        )
    )
    if bad_header := headers.filter(F.size("faults") > 0).orderBy("file_name").first():
        raise ValueError(
            f"The header of {bad_header.file_name} must name {', '.join(bad_header.faults)} exactly once."
        )
    return lines.join(headers.drop("faults"), join_keys).select(
        *lines.columns, "layout"
    )


def parse_lines(lines: DataFrame, *tables: str) -> DataFrame:
    """Parse the data lines for the given tables, adding their typed columns and a `rejection` column.

    Columns outside a line's table schema are null. `rejection` is null for valid lines. Otherwise it is the first
    failed check of 'unclosed_quote', 'field_count', 'bad_number' and 'missing_id', and the typed values are
    unreliable. Fields must be in schema order unless the input comes from `with_header_layouts`.
    """
    schemas = {table: BASKET_SCHEMAS[table] for table in tables}
    column_types = {
        field.name: field.dataType for schema in schemas.values() for field in schema
    }
    raw_columns = {}
    typed_columns = {}
    parse_error_checks = []
    missing_id_checks = []
    for name, data_type in column_types.items():
        positions = {
            table: schema.names.index(name)
            for table, schema in schemas.items()
            if name in schema.names
        }
        raw_columns[f"{name}_text"] = F.get(
            "fields", _lookup_by_source_table(positions)
        )
        raw_value = F.col(f"{name}_text")
        is_null = F.col(name).isNull()
        typed_columns[name] = csv_fields.parse_value(raw_value, data_type)
        parse_error_checks.append(is_null & ~csv_fields.is_missing(raw_value))
        if required_by := [table for table in tables if name in REQUIRED_IDS[table]]:
            missing_id_checks.append(is_null & F.col("source_table").isin(required_by))
    rejection_reason = (
        F.when(F.col("fields").isNull(), "unclosed_quote")
        .when(
            F.size("fields")
            != _lookup_by_source_table(
                {table: len(schema) for table, schema in schemas.items()}
            ),
            "field_count",
        )
        .when(reduce(operator.or_, parse_error_checks), "bad_number")
        .when(reduce(operator.or_, missing_id_checks), "missing_id")
    )
    table_lines = _with_fields(
        filter_data_lines(lines).filter(F.col("source_table").isin(*tables))
    )
    if "layout" in lines.columns:
        table_lines = table_lines.withColumn(
            "fields", _align_fields_to_schema(F.col("fields"), F.col("layout"))
        )
    parsed = table_lines.withColumns(raw_columns).withColumns(typed_columns)
    return parsed.select(
        *lines.columns,
        *column_types,
        _with_optimizer_barrier(rejection_reason).alias("rejection"),
    )


def filter_accepted_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("rejection").isNull())


def filter_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the rejected lines with their source metadata and rejection reason."""
    return parsed.filter(F.col("rejection").isNotNull()).select(_QUARANTINE_COLUMNS)


def load_deliveries(lines: DataFrame, store: Store) -> LoadedDeliveries:
    """Write the six typed tables and the quarantine table, without deduplicating lines or keys.

    The input is read and parsed once into a scratch table partitioned by destination.
    """
    is_rejected = F.col("rejection").isNotNull()
    routed = parse_lines(lines, *BASKET_SCHEMAS).withColumns(
        {
            "destination": F.when(is_rejected, QUARANTINE_TABLE).otherwise(
                F.col("source_table")
            )
        }
        | {name: F.when(is_rejected, F.col(name)) for name in lines.columns}
    )
    staged = materialize(routed, partition_by="destination")
    columns_by_table = {
        table: schema.names for table, schema in BASKET_SCHEMAS.items()
    } | {QUARANTINE_TABLE: _QUARANTINE_COLUMNS}
    outputs = {
        table: staged.filter(F.col("destination") == table).select(columns)
        for table, columns in columns_by_table.items()
    }
    stored = store.write_all(outputs)
    return LoadedDeliveries(
        {table: stored[table] for table in BASKET_SCHEMAS}, stored[QUARANTINE_TABLE]
    )


def apply_deliveries(
    tables: Mapping[str, DataFrame], lines: DataFrame, store: Store
) -> LoadedDeliveries:
    """Merge deliveries into the six tables, then write them and the quarantine table.

    Order line tables are appended to with every valid line. The other tables are upserted by ID, replacing whole rows
    with the latest line by `exported_at`, with ties broken by the highest `line_id`. The result is independent of
    input order, and rerunning with the same inputs produces the same output.
    """
    parsed = materialize(
        parse_lines(lines, *BASKET_SCHEMAS), partition_by="source_table"
    )

    def merge_table(table: str) -> DataFrame:
        existing = tables[table]
        incoming = filter_accepted_lines(parsed).filter(F.col("source_table") == table)
        if key := UNIQUE_IDS.get(table):
            latest_record = F.max_by(
                F.struct(*existing.columns), F.struct("exported_at", "line_id")
            )
            incoming = (
                incoming.groupBy(key)
                .agg(latest_record.alias("newest"))
                .select("newest.*")
            )
            existing = existing.join(incoming, key, "left_anti")
        return existing.unionByName(incoming.select(existing.columns))

    stored = store.write_all(
        {table: merge_table(table) for table in BASKET_SCHEMAS}
        | {QUARANTINE_TABLE: filter_rejected_lines(parsed)}
    )
    return LoadedDeliveries(
        {table: stored[table] for table in BASKET_SCHEMAS}, stored[QUARANTINE_TABLE]
    )


def load_report(lines: DataFrame, loaded: LoadedDeliveries) -> DataFrame:
    """Return the file count, loaded and rejected line counts, and output control totals for each table."""
    basket_lines = lines.filter(F.col("source_table").isin(*BASKET_SCHEMAS))
    counts = union_all(
        [
            basket_lines.groupBy("source_table").agg(
                F.count_distinct("file_name").alias("n_files")
            ),
            loaded.rejected.groupBy("source_table").agg(
                F.count("*").alias("n_rejected")
            ),
            *[_control_totals(table, df) for table, df in loaded.tables.items()],
        ]
    )
    measures = (
        "n_files",
        "n_loaded",
        "n_rejected",
        "n_null_cells",
        "n_ids",
        "n_text_chars",
    )
    return counts.groupBy("source_table").agg(
        *[total(name).alias(name) for name in measures]
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer each file's column names and types from its header and all lines with a matching field count.

    A column is 'bigint' if all its values are 64-bit integers, 'double' if all are decimal numbers or it has no
    values, and 'string' otherwise. Values are aggregated by file, field count and position before the join with the
    headers, which avoids shuffling the data lines.
    """
    headers_by_file = lines.filter(F.col("line_no") == 1).groupBy("file_name")
    headers = _explode_fields(
        headers_by_file.agg(F.min_by("line_text", "line_id").alias("line_text"))
    )
    field_keys = ["file_name", "n_fields", "field_index"]
    field_stats = (
        _explode_fields(filter_data_lines(lines))
        .withColumn("rank", csv_fields.type_rank(F.col("text")))
        .groupBy(field_keys)
        .agg(
            F.count("*").alias("n_cells"),
            F.count("rank").alias("n_values"),
            F.max("rank").alias("rank"),
        )
    )
    column_stats = headers.join(field_stats, field_keys, "left").fillna(
        0, ["n_cells", "n_values"]
    )
    return column_stats.select(
        "file_name",
        (F.col("field_index") + 1).alias("field_no"),
        F.col("text").alias("column_name"),
        (F.col("n_cells") - F.col("n_values")).alias("n_missing"),
        "n_values",
        csv_fields.type_name(F.col("rank")).alias("inferred_type"),
    )


def _lookup_by_source_table(values_by_table: dict[str, int | Column]) -> Column:
    """Look up the value for each row's `source_table`, returning null if there is none."""
    return F.coalesce(
        *[
            F.when(F.col("source_table") == table, value)
            for table, value in values_by_table.items()
        ]
    )


def _align_fields_to_schema(fields: Column, layout: Column) -> Column:
    """Select the table's fields in schema order.

    Returns an empty array if the field count differs from the header's, so that the line is rejected.
    """
    aligned_fields = F.transform(
        layout.places, lambda position: F.get(fields, position)
    )
    return F.when(F.size(fields) == layout.n_fields, aligned_fields).when(
        fields.isNotNull(), F.array()
    )


def _with_optimizer_barrier(expr: Column) -> Column:
    """Wrap `expr` in a single-row generator to stop Catalyst from inlining it into every downstream filter."""
    return F.explode(F.array(expr))


def _with_fields(lines: DataFrame) -> DataFrame:
    return lines.withColumn("fields", csv_fields.split_fields(F.col("line_text")))


def _explode_fields(lines: DataFrame) -> DataFrame:
    """Explode lines into one row per field, skipping lines with unclosed quotes."""
    split_lines = _with_fields(lines).withColumn("n_fields", F.size("fields"))
    cells = split_lines.select(
        "file_name",
        "n_fields",
        F.posexplode_outer("fields").alias("field_index", "text"),
    )
    return cells.filter(F.col("field_index").isNotNull())


def _control_totals(table: str, df: DataFrame) -> DataFrame:
    string_columns = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return df.agg(
        F.lit(table).alias("source_table"),
        F.count("*").alias("n_loaded"),
        total(sum(F.col(name).isNull().cast("int") for name in df.columns)).alias(
            "n_null_cells"
        ),
        F.count_distinct(df.columns[0]).alias("n_ids"),
        sum((total(F.length(name)) for name in string_columns), F.lit(0)).alias(
            "n_text_chars"
        ),
    )
