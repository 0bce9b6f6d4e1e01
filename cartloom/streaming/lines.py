"""An append-only table of denormalized order lines, updated as lines arrive."""

from pyspark.sql import DataFrame

from cartloom.operators.joins import product_catalog
from cartloom.sources.bucketed_table import BucketedTable
from cartloom.sources.store import Store, materialize_all
from cartloom.sources.tables import BasketTables
from cartloom.streaming.runner import Batch


class DenormalizedLines:
    """Incremental `joins.denormalize_lines`, stored as one version per batch."""

    name = "order_lines_wide"

    def __init__(self, tables: BasketTables, store: Store):
        self.store = store
        self.orders = BucketedTable.of(tables.orders, ["order_id"])
        self.catalog = BucketedTable.of(product_catalog(tables), ["product_id"])

    def apply(self, lines: DataFrame, batch: Batch) -> None:
        """Join a batch to only the orders and products it references, using joins that Spark can split on skew."""
        if not self.store.has(self.name, batch.label):
            orders, catalog = materialize_all(
                self.orders.matching(lines), self.catalog.matching(lines)
            )
            columns = dict.fromkeys([*lines.columns, *orders.columns, *catalog.columns])
            denormalized = lines.join(orders, "order_id").join(catalog, "product_id")
            self.store.write(self.name, denormalized.select(*columns), batch.label)

    def read(self) -> DataFrame:
        """Read all batches written by the latest query. A query restarted from scratch supersedes earlier ones."""
        versions = self.store.versions(self.name)
        query_id, _ = versions[-1].label.split(".")
        return self.store.spark.read.parquet(
            *[path for _, label, path in versions if label.startswith(query_id)]
        )
