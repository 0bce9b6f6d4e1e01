"""Evaluate a fixed set of reorder predictions incrementally as users' next orders arrive."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartloom.functions.arithmetic import total
from cartloom.functions.rows import union_all
from cartloom.operators.labels import PAIR_KEYS, with_user_id
from cartloom.operators.metrics import with_confusion_rates
from cartloom.sources.bucketed_table import BucketedTable
from cartloom.sources.store import Store, materialize
from cartloom.streaming.runner import Batch

_COUNT_COLUMNS = ["n_users", "tp", "fp", "fn", "tn"]
# An event is either an arrival (a user's first line in the stream) or a reorder of one of that user's products.
_EVENT_KEYS = [*PAIR_KEYS, "is_arrival"]


class RunningReorderMetrics:
    """Running user count, confusion matrix and derived rates, stored as one version per batch.

    Metrics cover all user-product pairs of the users seen so far. `predict` returns a `prediction` per pair. It is
    called only on the first run, because a resumed run must evaluate the same predictions as the original.
    """

    name = "running_reorder_metrics"

    def __init__(
        self, predict: Callable[[], DataFrame], orders: DataFrame, store: Store
    ):
        self.store = store
        self.orders = BucketedTable.of(
            orders.select("order_id", "user_id"), ["order_id"]
        )
        self.effects = BucketedTable(store, "standing_predictions", _EVENT_KEYS)
        if not store.versions(self.effects.name):
            self.effects.append(
                _compute_confusion_deltas(materialize(predict())), "all"
            )

    def apply(self, next_order_lines: DataFrame, batch: Batch) -> None:
        state = batch.state(self.store)
        label = f"batch-{batch.number}"
        seen_events = BucketedTable(state, "events", _EVENT_KEYS)
        lines = with_user_id(
            next_order_lines, materialize(self.orders.matching(next_order_lines))
        )
        new_events = materialize(
            seen_events.unseen(
                union_all(
                    [
                        _as_arrival_events(lines),
                        _as_reorder_events(lines.filter("reordered = 1")),
                    ]
                )
            )
        )
        if not state.has("counts", label):
            previous_counts = [state.read("counts")] if state.versions("counts") else []
            combined_counts = union_all(
                [*previous_counts, self.effects.matching(new_events)]
            )
            state.write(
                "counts",
                combined_counts.agg(
                    *[total(name).alias(name) for name in _COUNT_COLUMNS]
                ),
                label,
            )
        seen_events.append(new_events, batch.number)
        self.store.write(
            self.name, with_confusion_rates(state.read("counts")), batch.label
        )


def _compute_confusion_deltas(predictions: DataFrame) -> DataFrame:
    """Compute the confusion matrix deltas for each event. Each event is applied at most once.

    A user's first line adds all their pairs as actual negatives (FP or TN). A pair's first reordered line then
    reclassifies it as an actual positive (FP to TP, or TN to FN).
    """
    predicted_positive = F.col("prediction").cast("long")
    predicted_negative = 1 - F.col("prediction").cast("long")
    user_deltas = predictions.groupBy("user_id").agg(
        F.lit(1).alias("n_users"),
        F.sum(predicted_positive).alias("fp"),
        F.sum(predicted_negative).alias("tn"),
    )
    pair_deltas = predictions.select(
        *PAIR_KEYS,
        predicted_positive.alias("tp"),
        (-predicted_positive).alias("fp"),
        predicted_negative.alias("fn"),
        (-predicted_negative).alias("tn"),
    )
    return union_all([_as_arrival_events(user_deltas), _as_reorder_events(pair_deltas)])


def _as_arrival_events(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"product_id": F.lit(0).cast("long"), "is_arrival": F.lit(True)}
    )


def _as_reorder_events(df: DataFrame) -> DataFrame:
    return df.withColumn("is_arrival", F.lit(False))
