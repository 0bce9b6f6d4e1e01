"""Test physical plan properties that matter at scale but are not visible in the results on small inputs."""

import re

import pytest
from pyspark.sql import functions as F

from cartloom.operators import features, joins
from cartloom.plans import features as feature_jobs
from cartloom.sources import store as store_module
from cartloom.sources.store import materialize
from cartloom.sources.tables import BasketTables
from cartloom.streaming.features import RunningProductFeatures, RunningUserFeatures
from cartloom.streaming.lines import DenormalizedLines
from cartloom.streaming.monitoring import RunningReorderMetrics
from cartloom.streaming.runner import Batch
from tests import shops
from tests.support import session_settings

# Make Spark plan queries over a few hundred kilobytes as it would over terabytes.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def get_final_plan(df) -> str:
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def skewed_key_column(seed, n_values):
    return F.when(F.hash("id", F.lit(seed)) % 3 == 0, 0).otherwise(
        F.pmod(F.xxhash64("id", F.lit(seed)), n_values)
    )


def skewed_tables(spark):
    orders = spark.range(20_000).select(
        F.col("id").alias("order_id"), skewed_key_column(1, 2000).alias("user_id")
    )
    lines = spark.range(300_000).select(
        skewed_key_column(2, 20_000).alias("order_id"),
        skewed_key_column(3, 10**6).alias("product_id"),
        F.hash("id").alias("add_to_cart_order"),
        F.lit(1).alias("reordered"),
    )
    products = spark.range(20_000).selectExpr(
        "id AS product_id", "1L AS aisle_id", "1L AS department_id"
    )
    large_tables = {"basket_orders": orders, "prior_lines": lines, "products": products}
    dimension_tables = shops.create_basket_tables(spark, shops.TINY_TABLES).named(
        "aisles", "departments"
    )
    return BasketTables.of(
        dimension_tables | {name: materialize(df) for name, df in large_tables.items()}
    )


def predict_all_positive(tables):
    return features.pair_totals(tables.prior_lines, tables.orders).withColumn(
        "prediction", F.lit(1)
    )


@pytest.mark.parametrize(
    ("build", "n_split_joins"),
    [(features.pair_features, 2), (features.product_features, 1)],
    ids=["pairs", "products"],
)
def test_hot_order_and_user_keys_use_skew_joins(spark, build, n_split_joins):
    tables = skewed_tables(spark)
    with session_settings(spark, LARGE_SCALE_CONF):
        plan = get_final_plan(build(tables.prior_lines, tables.orders))
    assert plan.count("Join(skew=true)") == plan.count("MergeJoin") == n_split_joins


def test_small_catalog_join_does_not_shuffle_order_lines(spark, medium_shop):
    tables = BasketTables.read(spark, medium_shop)
    for join in (joins.with_catalog, joins.in_catalog):
        assert "hashpartitioning" not in get_final_plan(
            join(tables.prior_lines, tables)
        )


def test_reorder_labels_prunes_unused_columns(spark, small_shop):
    read_schemas = re.findall(
        r"ReadSchema: struct<(.*)>",
        get_final_plan(feature_jobs.reorder_labels(spark, small_shop)),
    )
    scanned_columns = {
        name for schema in read_schemas for name in re.findall(r"(\w+):", schema)
    }
    assert scanned_columns == {
        "order_id",
        "user_id",
        "product_id",
        "aisle_id",
        "department_id",
        "reordered",
    }


@pytest.mark.parametrize(
    ("start", "n_split_joins"),
    [
        (lambda tables, store: RunningUserFeatures(tables.orders, store), 0),
        (lambda tables, store: RunningProductFeatures(tables.orders, store), 1),
        (
            lambda tables, store: RunningReorderMetrics(
                lambda: predict_all_positive(tables), tables.orders, store
            ),
            1,
        ),
        (DenormalizedLines, 2),
    ],
    ids=["users", "products", "metrics", "wide lines"],
)
def test_micro_batch_avoids_shuffling_bucketed_tables_and_handles_skew(
    spark, store, monkeypatch, start, n_split_joins
):
    plans = []
    original_write = store_module._write_and_reopen

    def capture_plan_and_write(df, *args, **kwargs):
        plans.append(get_final_plan(df))
        return original_write(df, *args, **kwargs)

    tables = skewed_tables(spark)
    with session_settings(spark, LARGE_SCALE_CONF):
        job = start(tables, store)
        job.apply(tables.prior_lines.limit(10), Batch("query", 0))
        monkeypatch.setattr(store_module, "_write_and_reopen", capture_plan_and_write)
        job.apply(tables.prior_lines, Batch("query", 1))

    plan_lines = "\n".join(plans).splitlines()
    scan_indices = [
        index for index, line in enumerate(plan_lines) if "default.cartloom_" in line
    ]
    assert scan_indices and all(
        "Bucketed: true" in plan_lines[index] for index in scan_indices
    )
    for index in scan_indices:
        assert "ShuffledHashJoin" in next(
            line for line in plan_lines[index::-1] if re.search("Join|Exchange", line)
        )
    assert "".join(plans).count("Join(skew=true)") >= n_split_joins
