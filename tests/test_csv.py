import csv
import io
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cartloom.functions import csv_fields
from cartloom.plans import features, ingest
from cartloom.sources import deliveries
from cartloom.sources.csv_files import read_csv, read_csv_lines
from cartloom.sources.schemas import BASKET_SCHEMAS
from cartloom.sources.store import Store
from cartloom.sources.tables import EXPORT_FILE_NAMES, BasketTables, read_table
from tests import shops
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    session_settings,
    create_indexed_df,
    collect_column,
)


def parse_csv_fields(spark, lines):
    fields = csv_fields.split_fields(F.col("line"))
    return collect_column(
        create_indexed_df(spark, line=lines).withColumn("fields", fields), "fields"
    )


@settings(max_examples=10, deadline=None)
@given(
    st.lists(
        st.lists(st.text('a ,"\\\té🍎', max_size=6), min_size=1, max_size=4),
        min_size=20,
        max_size=40,
    )
)
def test_csv_round_trip_preserves_fields(spark, rows):
    buffer = io.StringIO()
    for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL):
        csv.writer(buffer, quoting=quoting, lineterminator="\n").writerows(rows)
    assert parse_csv_fields(spark, buffer.getvalue().splitlines()) == rows + rows


def test_stray_and_unclosed_quotes(spark):
    # Synthetic lines, intentionally malformed.
    expected = {
        '9" round,a\\': ['9" round', "a\\"],
        ' "a", b ': [' "a"', " b "],
        '"a"b,c': ['"a"b', "c"],
        ",,": ["", "", ""],
        'a,"b,c': None,
        'a,"b""': None,
        '"': None,
    }
    assert parse_csv_fields(spark, list(expected)) == list(expected.values())


def test_parses_long_field_with_many_escaped_quotes(spark):
    long_field = 'x",' * 200_000
    assert parse_csv_fields(spark, ['1,"' + long_field.replace('"', '""') + '"']) == [
        ["1", long_field]
    ]


def test_parse_lines_reports_rejection_reasons(spark):
    # Synthetic lines, intentionally malformed.
    expected = {
        "1,2,prior,3,4,5,6.5": None,
        '"1",2,"NA",N/A,NULL,null,NaN': None,
        '1,2,"prior,3,4,5,6': "unclosed_quote",
        "1,2,prior,3,4,5": "field_count",
        "1,2,prior,3,4,5,6,": "field_count",
        "1,2,prior,2147483648,4,5,6": "bad_number",
        "1,2,prior,3 ,4,5,6": "bad_number",
        "1,2,prior,3,4,5,6d": "bad_number",
        "1,2,prior,3,4,5,1e999": "bad_number",
        "1,NA,prior,3,4,5,6": "missing_id",
    }
    rows = [
        (index, "f.csv", "basket_orders", datetime(2025, 1, 1), index + 2, text)
        for index, text in enumerate(expected)
    ]
    parsed_df = deliveries.parse_lines(
        shops.create_table_df(spark, "csv_lines", rows), "basket_orders"
    )
    assert dict(parsed_df.select("line_text", "rejection").collect()) == expected


def test_load_is_idempotent_and_accounts_for_every_line(spark, odd_shop, store):
    def collect_stored_tables():
        return {
            name: collect_sorted_rows(store.read(name))
            for name in (*BASKET_SCHEMAS, deliveries.QUARANTINE_TABLE)
        }

    ingest.load_basket_csv_files(spark, odd_shop, store.root)
    first_load = collect_stored_tables()
    ingest.load_basket_csv_files(spark, odd_shop, store.root)
    assert collect_stored_tables() == first_load

    lines_df = deliveries.filter_data_lines(
        read_table(spark, odd_shop, "csv_lines")
    ).filter("source_table != 'unknown_table'")
    assert sum(map(len, first_load.values())) == lines_df.count()
    assert ("products", "damaged/products.csv", 3) in [
        row[:3] for row in first_load[deliveries.QUARANTINE_TABLE]
    ]


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    for name, n_lines in (("a.csv", 3000), ("b.csv", 5)):
        (tmp_path / name).write_text(
            "".join(f"line {line_no}\r\n" for line_no in range(1, n_lines + 1))
        )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        lines = read_csv_lines(spark, {"aisles": str(tmp_path)}).collect()
    assert len({line.line_id for line in lines}) == 3005
    assert all(line.line_text == f"line {line.line_no}" for line in lines)


def test_csv_and_store_inputs_match_parquet_input(spark, tmp_path):
    for table, rows in shops.TINY_TABLES.items():
        text = "\n".join(shops.to_csv_lines(table, rows))
        (tmp_path / EXPORT_FILE_NAMES.get(table, f"{table}.csv")).write_text(text)
    loaded_store = Store(spark, str(tmp_path / "loaded"))
    tables = BasketTables.read(spark, str(tmp_path), loaded_store)
    for table, rows in shops.TINY_TABLES.items():
        assert_same_rows(tables[table], shops.create_table_df(spark, table, rows))

    expected_df = features.user_features(
        spark, shops.write_parquet(shops.TINY_TABLES, tmp_path / "parquet")
    )
    assert_same_rows(features.user_features(spark, loaded_store.root), expected_df)


def write_in_two_layouts(output_dir):
    """Write each table as two CSV files: one with reversed columns, one with an unknown column and a short row."""
    for table, rows in shops.TINY_TABLES.items():
        header, *lines = shops.to_csv_lines(table, rows)
        (output_dir / f"{table}.csv").mkdir()
        with_reversed_columns = [
            ",".join(line.split(",")[::-1]) for line in [header, *lines[::2]]
        ]
        (output_dir / f"{table}.csv" / "a.csv").write_text(
            "\n".join(with_reversed_columns), encoding="utf-8-sig"
        )
        with_extra_column = [f'"no,te",{line}' for line in [header, *lines[1::2]]]
        (output_dir / f"{table}.csv" / "b.csv").write_text(
            "\n".join([*with_extra_column, lines[0]])
        )


def test_each_file_is_parsed_using_its_own_header(spark, tmp_path, store):
    write_in_two_layouts(tmp_path)
    tables = BasketTables.read(spark, str(tmp_path), store)
    for table, rows in shops.TINY_TABLES.items():
        assert_same_rows(tables[table], shops.create_table_df(spark, table, rows))
    assert [
        row.rejection for row in store.read(deliveries.QUARANTINE_TABLE).collect()
    ] == ["field_count"] * 6


@pytest.mark.parametrize("header", ["aisle_id,Aisle", "aisle,aisle_id,aisle"])
def test_read_raises_on_missing_or_duplicate_header_column(spark, tmp_path, header):
    write_in_two_layouts(tmp_path)
    (tmp_path / "aisles.csv" / "c.csv").write_text(header)
    with pytest.raises(
        ValueError, match="aisles.csv/c.csv must name aisle exactly once"
    ):
        BasketTables.read(spark, str(tmp_path))


def test_read_raises_on_directory_without_tables(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="departments"):
        BasketTables.read(spark, str(tmp_path))


def test_read_csv_infers_schema(spark, tmp_path):
    (tmp_path / "any.csv").write_text(
        'id,price.eur,name,unused\n1,2,"a, ""b""",\nNA,2.5,c\\d,N/A\n'
    )
    df = read_csv(spark, str(tmp_path / "any.csv"))
    assert df.dtypes == [
        ("id", "bigint"),
        ("price.eur", "double"),
        ("name", "string"),
        ("unused", "double"),
    ]
    assert collect_sorted_rows(df) == [
        (1, 2.0, 'a, "b"', None),
        (None, 2.5, "c\\d", None),
    ]
