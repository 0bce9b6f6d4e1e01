"""Feature tables updated incrementally from a stream of order lines.

Micro-batches are aggregated with the same operators as the batch jobs, so skewed keys are pre-aggregated and split
in the same way. State lives in storage rather than on the heap, in two bucketed tables: one for per-batch totals and
one for previously seen keys, which keeps distinct counts exact for arbitrarily late data. Micro-batches never shuffle
the state tables or the orders table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartloom.functions.rows import union_all
from cartloom.operators import features
from cartloom.operators.labels import PAIR_KEYS
from cartloom.sources.bucketed_table import BucketedTable
from cartloom.sources.keyed_table import KeyedTable
from cartloom.sources.store import Store, materialize
from cartloom.streaming.runner import Batch


class RunningUserFeatures:
    """Incremental `features.user_features`. Each order and its gap are counted once, when its first line arrives."""

    def __init__(self, orders: DataFrame, store: Store):
        self.orders = BucketedTable.of(features.order_sequence(orders), ["order_id"])
        self.table = KeyedTable(store, "current_user_features", ["user_id"])

    def apply(self, lines: DataFrame, batch: Batch) -> None:
        state = batch.state(self.table.store)
        seen_orders = BucketedTable(state, "orders", ["order_id"])
        totals_table = BucketedTable(state, "totals", ["user_id"])
        totals = materialize(features.order_totals(lines, self.orders.matching(lines)))
        new_orders = seen_orders.unseen(totals)
        order_level_columns = ["n_orders", "gap_sum", "gap_count"]
        new_order_totals = totals.join(new_orders, "order_id").select(
            "user_id", *order_level_columns
        )
        deltas = union_all(
            [totals.drop("order_id", *order_level_columns), new_order_totals]
        )
        # Write totals before marking orders as seen, so a retry still treats them as new if the totals write failed.
        totals_table.append(features.merge_totals(deltas, ["user_id"]), batch.number)
        seen_orders.append(new_orders, batch.number)
        user_features = features.summarise_users(totals_table.matching(totals))
        self.table.upsert(
            user_features.select("user_id", *features.USER_FEATURES), batch.label
        )


class RunningProductFeatures:
    """Incremental `features.product_features`, with exact distinct counts."""

    def __init__(self, orders: DataFrame, store: Store):
        self.orders = BucketedTable.of(features.order_sequence(orders), ["order_id"])
        self.table = KeyedTable(store, "current_product_features", ["product_id"])

    def apply(self, lines: DataFrame, batch: Batch) -> None:
        state = batch.state(self.table.store)
        seen_keys = BucketedTable(state, "buyers", ["product_id", "id", "n_users"])
        totals_table = BucketedTable(state, "totals", ["product_id"])
        totals = materialize(
            features.purchase_totals(lines, materialize(self.orders.matching(lines)))
        )
        # Orders and users share one table of seen keys, with `n_users` as the discriminator (0 = order, 1 = user).
        user_keys = totals.filter("n_users = 1").select(
            "product_id", F.col("user_id").alias("id"), "n_users"
        )
        new_keys = materialize(
            seen_keys.unseen(
                user_keys.union(lines.select("product_id", "order_id", F.lit(0)))
            )
        )
        count_deltas = new_keys.select(
            "product_id", "n_users", (1 - F.col("n_users")).alias("n_orders")
        )
        deltas = union_all([totals.drop("user_id", "n_users"), count_deltas])
        totals_table.append(features.merge_totals(deltas, ["product_id"]), batch.number)
        seen_keys.append(new_keys, batch.number)
        self.table.upsert(
            features.summarise_products(totals_table.matching(totals)), batch.label
        )


def merge_pair_features(
    table: KeyedTable, lines: DataFrame, orders: DataFrame, batch_id: int | str
) -> None:
    """Merge order lines into the user-product feature table, creating it if needed. Idempotent per `batch_id`.

    The table stores the totals that its features are derived from, so earlier lines are never reprocessed. Only users
    in the batch are updated, but all their pairs are rewritten, because a new order also changes the recency of
    products that it does not contain.
    """
    if table.has_batch(batch_id):
        return
    totals = materialize(features.pair_totals(lines, orders))
    if table.exists():
        existing = table.read().join(
            totals.select("user_id").distinct(), "user_id", "left_semi"
        )
        totals = materialize(
            features.merge_totals(
                existing.select(totals.columns).unionByName(totals), PAIR_KEYS
            )
        )
    user_last_orders = materialize(
        totals.groupBy("user_id").agg(
            F.max("last_order_number").alias("user_last_order_number")
        )
    )
    table.upsert(
        features.summarise_pairs(totals, user_last_orders).select(
            *totals.columns, *features.PAIR_FEATURES
        ),
        batch_id,
    )
