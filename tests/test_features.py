import math

import pytest
from pytest import approx

from cartloom.functions.columns import feature_columns
from cartloom.functions.rows import create_small_dataframe
from cartloom.operators import features
from cartloom.plans import features as feature_jobs
from cartloom.plans import features_sql
from cartloom.sources.schemas import GAP_COLUMN
from cartloom.sources.tables import BasketTables
from tests import shops
from tests.support import assert_same_rows, collect_sorted_rows, run_sql


@pytest.fixture(scope="module")
def tiny(spark):
    return shops.create_basket_tables(spark, shops.TINY_TABLES)


@pytest.fixture(scope="module")
def matrix(tiny):
    return features.feature_matrix(tiny)


def test_mean_gap_excludes_zeros_and_last_gap_uses_order_number(tiny):
    assert collect_sorted_rows(
        features.user_features(tiny.prior_lines, tiny.orders)
    ) == [
        (1, 3, 5, 0.4, 5 / 3, 7, 0),
        (2, 2, 3, 1 / 3, 1.5, 30, 30),
        (3, 1, 1, 0, 1, 0, 0),
    ]


def test_product_features(tiny):
    assert collect_sorted_rows(
        features.product_features(tiny.prior_lines, tiny.orders)
    ) == [
        (100, 4, 2, 0.5, 1.25, 2, 3, 2 / 3),
        (101, 3, 2, 1 / 3, 4 / 3, 4 / 3, 2, 2 / 3),
        (102, 2, 2, 0, 1.5, 1.5, 2, 0.75),
    ]


def test_only_pairs_with_purchase_history_are_labelled(matrix):
    assert feature_columns(matrix) == features.REORDER_FEATURES
    pairs_df = matrix.select(
        "user_id",
        "product_id",
        "reordered",
        *features.PAIR_FEATURES,
        *features.DERIVED_FEATURES,
    )
    assert collect_sorted_rows(pairs_df) == [
        approx((1, 100, 1, 3, 2 / 3, 3, 0, math.log(4), 9, 12)),
        approx((1, 101, 0, 1, 0, 1, 2, math.log(2), 3, 9)),
        approx((1, 102, 0, 1, 0, 2, 1, math.log(2), 3, 6)),
        approx((2, 100, 0, 1, 0, 2, 0, math.log(2), 2, 8)),
        approx((2, 101, 0, 2, 0.5, 2, 0, math.log(3), 4, 6)),
        approx((3, 102, 1, 1, 0, 1, 0, math.log(2), 1, 2)),
    ]


def test_attach_features_supports_arbitrary_pairs(spark, tiny, matrix):
    labelled_df = matrix.select("user_id", "product_id", "reordered")
    assert_same_rows(
        features.attach_features(
            labelled_df, tiny.prior_lines, tiny.orders.drop(GAP_COLUMN)
        ),
        matrix,
    )

    unseen_pair_df = create_small_dataframe(
        spark, [(3, 100)], "user_id long, product_id long"
    )
    row = features.attach_features(
        unseen_pair_df, tiny.prior_lines, tiny.orders
    ).first()
    assert (row.user_total_orders, row.last_days_since_prior, row.product_orders) == (
        1,
        0,
        4,
    )
    assert row.up_purchase_count is None and row.up_orders_since_last_purchase is None


def test_omits_features_when_required_order_columns_are_missing(tiny):
    order_keys_df = tiny.orders.select("order_id", "user_id")
    for build_features, expected in (
        (features.user_features, features.USER_BASKET_FEATURES),
        (features.product_features, features.PRODUCT_SALES_FEATURES),
        (features.pair_features, features.PAIR_PURCHASE_FEATURES),
    ):
        reduced_df = build_features(tiny.prior_lines, order_keys_df)
        assert feature_columns(reduced_df) == expected
        assert_same_rows(
            reduced_df,
            build_features(tiny.prior_lines, tiny.orders).select(reduced_df.columns),
        )


@pytest.mark.parametrize("shop", ["odd_shop", "large_shop"])
def test_approx_reach_is_within_tolerance(spark, request, shop):
    data_dir = request.getfixturevalue(shop)
    exact = (
        run_sql(features_sql.PRODUCT_FEATURES, data_dir)
        .to_pandas()
        .set_index("product_id")
        .sort_index()
    )
    reach = (
        feature_jobs.approx_product_reach(spark, data_dir)
        .toPandas()
        .set_index("product_id")
        .sort_index()
    )
    assert reach.index.equals(exact.index) and reach.notna().all(axis=None)
    assert reach.n_lines.sum() == run_sql("FROM prior_lines", data_dir).num_rows
    for entity in ("orders", "users"):
        exact_counts = exact[f"product_{entity}"]
        error = (reach[f"approx_{entity}"] - exact_counts).abs()
        assert (error <= (0.05 * exact_counts).clip(lower=2)).mean() >= 0.99
        assert (error <= (0.15 * exact_counts).clip(lower=5)).all()


def test_approx_reach_is_invariant_to_duplicates_and_partitioning(
    spark, large_shop, tmp_path
):
    tables = BasketTables.read(spark, large_shop)
    tables.orders.write.parquet(str(tmp_path / "basket_orders.parquet"))
    tables.prior_lines.union(tables.prior_lines).repartition(7).write.parquet(
        str(tmp_path / "prior_lines.parquet")
    )
    original_reach_df, duplicated_reach_df = (
        feature_jobs.approx_product_reach(spark, data_dir)
        for data_dir in (large_shop, str(tmp_path))
    )
    assert_same_rows(
        original_reach_df.drop("n_lines"), duplicated_reach_df.drop("n_lines")
    )
