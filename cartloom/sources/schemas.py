"""Schema definitions for the six basket tables and raw CSV deliveries."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The order gap is the number of days since the user's previous order.
GAP_COLUMN = "days_since_prior_order"


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


ORDER_LINES_SCHEMA = _schema(
    order_id=LongType(),
    product_id=LongType(),
    add_to_cart_order=IntegerType(),
    reordered=IntegerType(),
)

BASKET_SCHEMAS = {
    "departments": _schema(department_id=LongType(), department=StringType()),
    "aisles": _schema(aisle_id=LongType(), aisle=StringType()),
    "products": _schema(
        product_id=LongType(),
        product_name=StringType(),
        aisle_id=LongType(),
        department_id=LongType(),
    ),
    "basket_orders": _schema(
        order_id=LongType(),
        user_id=LongType(),
        eval_set=StringType(),
        order_number=IntegerType(),
        order_dow=IntegerType(),
        order_hour_of_day=IntegerType(),
        days_since_prior_order=DoubleType(),
    ),
    "prior_lines": ORDER_LINES_SCHEMA,
    "train_lines": ORDER_LINES_SCHEMA,
}

CSV_LINES_SCHEMA = _schema(
    line_id=LongType(),
    file_name=StringType(),
    source_table=StringType(),
    exported_at=TimestampNTZType(),
    line_no=LongType(),
    line_text=StringType(),
)

SCHEMAS = BASKET_SCHEMAS | {"csv_lines": CSV_LINES_SCHEMA}

# ID columns that must be non-null in each table.
REQUIRED_IDS = {
    "departments": ("department_id",),
    "aisles": ("aisle_id",),
    "products": ("product_id",),
    "basket_orders": ("order_id", "user_id"),
    "prior_lines": ("order_id", "product_id"),
    "train_lines": ("order_id", "product_id"),
}

# Lookup tables and their join keys, which must be unique.
UNIQUE_IDS = {
    "departments": "department_id",
    "aisles": "aisle_id",
    "products": "product_id",
    "basket_orders": "order_id",
}
