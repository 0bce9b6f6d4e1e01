"""Streaming upserts from CSV deliveries into the orders table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartloom.sources.deliveries import (
    filter_accepted_lines,
    parse_lines,
    filter_rejected_lines,
)
from cartloom.sources.keyed_table import KeyedTable
from cartloom.sources.schemas import BASKET_SCHEMAS
from cartloom.sources.store import Store, cached
from cartloom.streaming.runner import Batch

ORDER_COLUMNS = BASKET_SCHEMAS["basket_orders"].names

# Names and types of the columns that determine the latest version of an order.
PRECEDENCE_COLUMNS = {"exported_at": "timestamp_ntz", "source_line_id": "long"}


class CurrentOrders:
    """The latest record for each order by export time, regardless of arrival order."""

    def __init__(self, store: Store):
        self.table = KeyedTable(
            store, "current_orders", ["order_id"], precedence=list(PRECEDENCE_COLUMNS)
        )
        self.quarantine = KeyedTable(store, "rejected_order_lines", ["line_id"])

    def start_from(self, orders: DataFrame) -> None:
        """Seed the table with initial orders, which any delivered line overrides. Subsequent calls are no-ops."""
        null_precedence = [
            F.lit(None).cast(data_type).alias(name)
            for name, data_type in PRECEDENCE_COLUMNS.items()
        ]
        self.table.upsert(orders.select(*ORDER_COLUMNS, *null_precedence), "initial")

    def apply(self, lines: DataFrame, batch: Batch) -> None:
        """Upsert valid order records and quarantine rejected lines. Idempotent per `batch`."""
        with cached(parse_lines(lines, "basket_orders")) as parsed:
            self.quarantine.upsert(filter_rejected_lines(parsed), batch.label)
            incoming = filter_accepted_lines(parsed).withColumnRenamed(
                "line_id", "source_line_id"
            )
            latest_record = F.max_by(
                F.struct(*ORDER_COLUMNS, *PRECEDENCE_COLUMNS),
                F.struct(*PRECEDENCE_COLUMNS),
            )
            latest_orders = (
                incoming.groupBy("order_id")
                .agg(latest_record.alias("newest"))
                .select("newest.*")
            )
            self.table.upsert(latest_orders, batch.label)

    def read(self) -> DataFrame:
        return self.table.read().select(*ORDER_COLUMNS, "source_line_id")
