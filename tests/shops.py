"""Small synthetic retail datasets for tests."""

import csv
import io
import math
import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from cartloom.functions.rows import create_small_dataframe
from cartloom.sources.schemas import BASKET_SCHEMAS, SCHEMAS
from cartloom.sources.tables import BasketTables

# Small enough to verify by hand. User 1's order IDs are in reverse chronological order.
TINY_TABLES = {
    "departments": [(1, "pantry")],
    "aisles": [(1, "tins")],
    "products": [
        (product_id, f"product {product_id}", 1, 1)
        for product_id in (100, 101, 102, 103)
    ],
    "basket_orders": [
        (13, 1, "prior", 1, 1, 8, None),
        (12, 1, "prior", 2, 1, 9, 7.0),
        (11, 1, "prior", 3, 1, 18, 0.0),
        (14, 1, "train", 4, 4, 10, 10.0),
        (21, 2, "prior", 1, 0, 12, None),
        (22, 2, "prior", 2, 2, 13, 30.0),
        (23, 2, "test", 3, 0, 14, 5.0),
        (31, 3, "prior", 1, 6, 7, None),
        (32, 3, "train", 2, 2, 7, 3.0),
    ],
    "prior_lines": [
        (11, 100, 1, 1),
        (12, 100, 1, 1),
        (12, 102, 2, 0),
        (13, 100, 1, 0),
        (13, 101, 2, 0),
        (21, 101, 1, 0),
        (22, 101, 1, 1),
        (22, 100, 2, 0),
        (31, 102, 1, 0),
    ],
    "train_lines": [(14, 100, 1, 1), (14, 103, 2, 0), (32, 102, 1, 1)],
}

# Synthetic CSV lines that are intentionally malformed.
MALFORMED_CSV_LINES = {
    "products": [
        '7,"cut off, quoted',
        "8,short,1",
        "9,long,1,1,1",
        ",no id,1,1",
        "10,words,one,1",
        "",
        '11,"NA","",',
    ],
    "basket_orders": [
        "1,,prior,1,1,1,",
        "2,5,prior,3000000000,1,1,",
        "3,5,prior,1,1,7pm,",
        "4,5,prior, 1,1,1,",
        "5,5,prior,1.0,1,1,",
        "6,5,NULL,1,1,1,1e1",
        "006,5,train,NA,N/A,null,NaN",
    ],
    "prior_lines": [
        "1,NULL,1,1",
        "1,2,first,1",
        "99999999999999999999,1,1,1",
        '"1","2","3","0"',
    ],
    "unknown_table": ["1,2"],
}


def create_table_df(spark, table, rows):
    return create_small_dataframe(spark, rows, SCHEMAS[table].toDDL())


def create_basket_tables(spark, tables):
    return BasketTables.of(
        {
            table: create_table_df(spark, table, tables.get(table, []))
            for table in BASKET_SCHEMAS
        }
    )


def write_parquet(tables, output_dir: Path) -> str:
    for table in SCHEMAS:
        write_parquet_file(
            table, tables.get(table, []), output_dir / f"{table}.parquet"
        )
    return str(output_dir)


def write_parquet_file(table, rows, path: Path) -> None:
    schema = SCHEMAS[table]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
        ),
        path,
    )


def to_csv_lines(table, rows) -> list[str]:
    """Serialize rows as CSV lines, starting with a header."""
    buffer = io.StringIO()
    csv_rows = [["NaN" if value != value else value for value in row] for row in rows]
    csv.writer(buffer, lineterminator="\n").writerows([SCHEMAS[table].names, *csv_rows])
    return buffer.getvalue().splitlines()


def generate_edge_case_tables(
    seed: int = 7, n_users: int = 60
) -> dict[str, list[tuple]]:
    """Generate tables with nulls, NaNs, duplicates, orphan rows, 64-bit IDs, edge-case text and user/product skew."""
    rng = random.Random(seed)

    def inject_null(value):
        return None if rng.random() < 0.08 else value

    product_names = [
        'Tea, "green"',
        " padded ",
        "back\\slash",
        "Crème 🍮",
        "éclair",
        'long "' * 3000,
        None,
        "tab\there",
    ]
    tables = {
        "departments": [(1, "café"), (2, "Zoo, pets"), (3, None), (4, "🍎"), (5, "Ａ")],
        "aisles": [
            (aisle_id, f"aisle {aisle_id % 11}") for aisle_id in (*range(1, 13), 127)
        ],
        "products": [
            (
                product_id,
                rng.choice(product_names),
                inject_null(rng.randint(1, 13)),
                inject_null(rng.randint(1, 6)),
            )
            for product_id in range(2, 40)
        ]
        + [(1, "carrier bag", 1, 1)],
        "basket_orders": [],
        "prior_lines": [(-5, 1, 1, 1), (-5, 777, None, None)],
        "train_lines": [(-6, 1, 1, 1)],
    }
    order_ids = iter(rng.sample(range(1, 5000), 4000) if n_users else [])
    for user in range(1, n_users + 1):
        user_id = user * 2**33 if user % 7 == 0 else user
        n_prior_orders = 150 if user == 1 else rng.randint(0, 8)
        next_eval_sets = rng.choice(
            [["train"]] * 5 + [["test"], ["train", "train"], ["Train"], []]
        )
        favorite_products = rng.sample(range(2, 42), 6)
        mean_gap_days = rng.uniform(2, 25)
        for order_index, eval_set in enumerate(
            ["prior"] * n_prior_orders + next_eval_sets
        ):
            order_id = next(order_ids) + (2**40 if user % 9 == 0 else 0)
            gap_days = rng.choice(
                [
                    None,
                    math.nan,
                    0.0,
                    *[round(rng.gammavariate(8, mean_gap_days / 8), 1)] * 12,
                ]
            )
            order_number = (
                None
                if user == 5
                else (
                    0
                    if user == 6
                    else inject_null(order_index + rng.choice([1, 1, 1, 2]))
                )
            )
            dow_and_hour = inject_null(rng.randint(0, 6)), inject_null(
                rng.randint(0, 23)
            )
            tables["basket_orders"].append(
                (
                    order_id,
                    user_id,
                    inject_null(eval_set),
                    order_number,
                    *dow_and_hour,
                    gap_days,
                )
            )
            for position in range(1, 1 if eval_set == "test" else rng.randint(1, 8)):
                product_id = (
                    1 if rng.random() < 1 / 3 else rng.choice(favorite_products)
                )
                reordered = None if user == 4 else inject_null(int(rng.random() < 0.7))
                lines = tables["prior_lines" if eval_set == "prior" else "train_lines"]
                lines += [
                    (order_id, product_id, inject_null(position), reordered)
                ] * rng.choice([1] * 9 + [2])
    return tables | {"csv_lines": _generate_csv_deliveries(tables, rng)}


def generate_null_heavy_tables() -> dict[str, list[tuple]]:
    """Generate edge-case tables with numeric order and prior-line fields null, except IDs and train-order gaps."""
    tables = generate_edge_case_tables()
    orders = [
        (*row[:3], None, None, None, row[6] if row[2] == "train" else None)
        for row in tables["basket_orders"]
    ]
    return tables | {
        "basket_orders": orders,
        "prior_lines": [(*row[:2], None, None) for row in tables["prior_lines"]],
    }


def _generate_csv_deliveries(tables, rng) -> list[tuple]:
    """Generate three CSV batches that arrive out of export order, followed by malformed and headerless files."""
    files = []
    for batch_index, export_day in enumerate((2, 9, 5)):
        for table, rows in tables.items():
            batch_rows = rng.choices(
                rows[:40], k=0 if (table, export_day) == ("aisles", 9) else 30
            )
            if table == "basket_orders":
                batch_rows = [
                    (*row[:5], rng.choice([None, 3, 4, 5]), row[6])
                    for row in batch_rows
                ]
            files.append(
                (
                    f"drop_{batch_index}/{table}.csv",
                    table,
                    export_day,
                    1,
                    to_csv_lines(table, batch_rows),
                )
            )
    for table, lines in MALFORMED_CSV_LINES.items():
        header = ",".join(SCHEMAS[table].names) if table in SCHEMAS else '"a,1",NA'
        files.append((f"damaged/{table}.csv", table, 3, 1, [header, *lines]))
    files.append(("headless/aisles.csv", "aisles", 3, 2, ["50,fifty"]))
    files.append(("damaged/products.csv", "products", 4, 1, ["a,second,header"]))
    rows = [
        (filename, table, datetime(2025, 3, export_day), line_no, text)
        for filename, table, export_day, first_line_no, lines in files
        for line_no, text in enumerate(lines, start=first_line_no)
    ]
    return [(line_id, *row) for line_id, row in enumerate(rows, start=1)]
