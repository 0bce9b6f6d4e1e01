"""Tests that the feature matrix limits order line shuffles and is independent of the aggregation strategy."""

import pytest

from cartloom.operators import features
from cartloom.operators.joins import in_catalog
from cartloom.operators.labels import (
    candidate_pairs,
    label_pairs,
    get_next_order_products,
)
from cartloom.sources import store as store_module
from cartloom.sources.schemas import GAP_COLUMN
from cartloom.sources.store import materialize
from cartloom.sources.tables import BasketTables
from tests import shops
from tests.support import assert_same_rows, session_settings

# Synthetic edge cases: an order with two users, a duplicate order, a null user, and lines with duplicates and nulls.
EDGE_CASE_TABLES = shops.TINY_TABLES | {
    "basket_orders": [
        *shops.TINY_TABLES["basket_orders"],
        (31, 4, "prior", 5, 6, 7, None),
        *[(51, 5, "prior", 1, 0, 9, None)] * 2,
        (61, None, "prior", 9, 0, 9, None),
    ],
    "prior_lines": [
        *shops.TINY_TABLES["prior_lines"],
        (22, 101, None, None),
        (22, None, 3, 0),
        *[(order_id, 100, 4, 1) for order_id in (51, 61, 99, 99, None)],
    ],
    "train_lines": [
        *shops.TINY_TABLES["train_lines"],
        (14, 100, 3, 1),
        (14, 103, 4, 1),
    ],
}


@pytest.mark.parametrize(("max_lines", "gathered_users"), [(0, set()), (5, {1, 2})])
def test_feature_matrix_is_invariant_to_aggregation_strategy(
    spark, monkeypatch, max_lines, gathered_users
):
    tables = shops.create_basket_tables(spark, EDGE_CASE_TABLES)
    totals_dfs = []
    original_aggregate = features._gathered_totals
    monkeypatch.setattr(features, "MAX_GATHERED_LINES", max_lines)
    monkeypatch.setattr(
        features,
        "_gathered_totals",
        lambda *dfs: totals_dfs.append(original_aggregate(*dfs)) or totals_dfs[0],
    )
    labelled_df = label_pairs(
        candidate_pairs(tables),
        get_next_order_products(tables.train_lines, tables.orders),
    ).dropna()
    expected_df = features.attach_features(
        labelled_df, tables.prior_lines, tables.orders.drop(GAP_COLUMN)
    )
    assert_same_rows(features.feature_matrix(tables), in_catalog(expected_df, tables))
    assert {row.user_id for row in totals_dfs[0].collect()} == gathered_users


def test_pairs_labels_and_distinct_orders_share_one_order_line_shuffle(
    spark, monkeypatch
):
    orders_df = spark.range(50).selectExpr(
        "id AS order_id", "id % 10 AS user_id", "int(id) AS order_number"
    )
    columns = [
        "id div 100 AS order_id",
        "id % 199 AS product_id",
        "1 AS add_to_cart_order",
        "0 AS reordered",
    ]
    large_tables = {
        "basket_orders": orders_df,
        "prior_lines": spark.range(5000, numPartitions=1).selectExpr(*columns),
    }
    tables = BasketTables.of(
        shops.create_basket_tables(spark, shops.TINY_TABLES).named() | large_tables
    )
    records_by_exchange = {}
    original_write = store_module._write_and_reopen

    def collect_shuffle_metrics(node):
        if node.nodeName() == "Exchange":
            records_by_exchange[node.id()] = (
                node.metrics().apply("shuffleRecordsWritten").value()
            )
        if node.nodeName().endswith("QueryStage"):
            collect_shuffle_metrics(node.plan())
        for index in range(node.children().size()):
            collect_shuffle_metrics(node.children().apply(index))

    def capture_metrics_and_write(df, *args):
        df.toArrow()
        plan = df._jdf.queryExecution().executedPlan()
        collect_shuffle_metrics(
            plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
        )
        return original_write(df, *args)

    monkeypatch.setattr(store_module, "_write_and_reopen", capture_metrics_and_write)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        assert materialize(features.feature_matrix(tables)).count() > 0
    assert 5000 <= sum(records_by_exchange.values()) < 6000


def test_stored_tables_use_zstd_unless_a_codec_is_configured(spark):
    new_session = spark.newSession()
    assert all(
        ".zstd." in path for path in materialize(new_session.range(3)).inputFiles()
    )
    new_session.conf.set("spark.sql.parquet.compression.codec", "gzip")
    assert all(
        ".gz." in path for path in materialize(new_session.range(3)).inputFiles()
    )
