"""Jobs that update stored tables incrementally.

Each streaming job replays a stored table as a stream, processes all available data, and returns its target table.
Rerunning with the same `output_dir` processes only new files, without losing or duplicating rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartloom.operators.features import PAIR_FEATURES, purchase_share_rule
from cartloom.operators.labels import PAIR_KEYS
from cartloom.session import tune_partitions_by_rows
from cartloom.sources.keyed_table import KeyedTable
from cartloom.sources.store import Store, digest_label
from cartloom.sources.tables import BasketTables
from cartloom.streaming.features import (
    RunningProductFeatures,
    RunningUserFeatures,
    merge_pair_features,
)
from cartloom.streaming.lines import DenormalizedLines
from cartloom.streaming.monitoring import RunningReorderMetrics
from cartloom.streaming.orders import CurrentOrders
from cartloom.streaming.runner import replay, start


def stream_order_upserts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert orders from incoming CSV files. Late-arriving files do not overwrite newer records."""
    store = Store(spark, output_dir)
    orders = CurrentOrders(store)
    orders.start_from(BasketTables.read(spark, data_dir).orders)
    start(
        replay(data_dir, "csv_lines", store), orders.apply, store, orders.table.name
    ).awaitTermination()
    return orders.read()


def stream_order_lines_wide(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich incoming order lines with order and catalog data, and append them to the exploration table."""
    store = Store(spark, output_dir)
    wide_lines = DenormalizedLines(BasketTables.read(spark, data_dir), store)
    start(
        replay(data_dir, "prior_lines", store), wide_lines.apply, store, wide_lines.name
    ).awaitTermination()
    return wide_lines.read()


def stream_user_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each user's order history features from incoming order lines, which may arrive out of order."""
    store = Store(spark, output_dir)
    features = RunningUserFeatures(BasketTables.read(spark, data_dir).orders, store)
    start(
        replay(data_dir, "prior_lines", store),
        features.apply,
        store,
        features.table.name,
    ).awaitTermination()
    return features.table.read()


def stream_product_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each product's customer reach, reorder rate and trend from incoming order lines."""
    store = Store(spark, output_dir)
    features = RunningProductFeatures(BasketTables.read(spark, data_dir).orders, store)
    start(
        replay(data_dir, "prior_lines", store),
        features.apply,
        store,
        features.table.name,
    ).awaitTermination()
    return features.table.read()


def stream_reorder_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update evaluation metrics for the purchase-share rule's existing predictions as users' next orders arrive."""
    tables = BasketTables.read(spark, data_dir)
    store = Store(spark, output_dir)
    metrics = RunningReorderMetrics(
        lambda: purchase_share_rule(tables), tables.orders, store
    )
    start(
        replay(data_dir, "train_lines", store), metrics.apply, store, metrics.name
    ).awaitTermination()
    return store.read(metrics.name)


def refresh_user_product_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Initialise the user-product feature table from `prior_lines`, then merge in `train_lines` as new history.

    Batches are identified by content hash, so reruns with the same `output_dir` are idempotent: changed `train_lines`
    are merged as a new batch, and already merged ones are skipped. Raises `ValueError` if `prior_lines` has changed
    since the table was initialised.
    """
    tables = BasketTables.read(spark, data_dir)
    tune_partitions_by_rows(tables.prior_lines, tables.train_lines)
    feature_table = KeyedTable(
        Store(spark, output_dir), "current_user_product_features", PAIR_KEYS
    )
    history_batch_id = f"history-{_hash_rows(tables.prior_lines)}"
    if feature_table.exists() and not feature_table.has_batch(history_batch_id):
        raise ValueError(
            "prior_lines has changed since the features were stored; use a new output folder."
        )
    merge_pair_features(
        feature_table, tables.prior_lines, tables.orders, history_batch_id
    )
    merge_pair_features(
        feature_table, tables.train_lines, tables.orders, _hash_rows(tables.train_lines)
    )
    return feature_table.read().select(*PAIR_KEYS, *PAIR_FEATURES)


def _hash_rows(rows: DataFrame) -> str:
    """Return a content hash that is independent of row order and file layout."""
    row_hash = F.xxhash64(*rows.columns, *map(F.isnull, rows.columns)).cast(
        "decimal(19)"
    )
    return digest_label(*rows.agg(F.count("*"), F.sum(row_hash)).first())
