"""Tests that jobs and model training avoid unnecessary shuffles and materialization."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from cartloom import session
from cartloom.models import blocks
from cartloom.models.boosting import BoostedRegressor
from cartloom.models.linear import LogisticClassifier
from cartloom.models.svm import LinearSvmClassifier
from cartloom.operators import neighbours
from cartloom.plans import (
    exploration,
    features,
    incremental,
    preparation,
    scoring,
    study,
    workspace,
)
from cartloom.sources import store as store_module
from cartloom.sources.bucketed_table import BucketedTable
from cartloom.sources.store import Store
from cartloom.sources.tables import BasketTables, estimate_input_bytes
from tests import brute_force
from tests.support import assert_same_rows, session_settings
from tests.test_models import COLUMN_PARAMS, SyntheticDataset, plane, rare_class, terms
from tests.test_neighbours import search


def test_shallow_boosted_trees_are_checkpointed_less_often_than_deep_ones(spark):
    df = SyntheticDataset(spark, plane, 12_000).table
    shallow, deep = (
        BoostedRegressor(n_trees=1, max_depth=depth, **COLUMN_PARAMS).fit(df).stages[1]
        for depth in (2, 10)
    )
    assert (shallow.getCheckpointInterval(), deep.getCheckpointInterval()) == (10, 1)


def test_holdout_orders_are_joined_to_scores_not_features(
    spark, odd_shop, store, monkeypatch
):
    plans, original_write = {}, Store.write

    def capture_plan_and_write(self, name, df, *args, **kwargs):
        plans[name] = df._jdf.queryExecution().optimizedPlan().toString()
        return original_write(self, name, df, *args, **kwargs)

    monkeypatch.setattr(Store, "write", capture_plan_and_write)
    scoring.score_withheld_baskets(spark, odd_shop, store.root)
    joined_columns = set(
        re.findall(r"(\w+)#", plans["withheld_predictions"].split("Join Inner")[0])
    )
    assert joined_columns == {
        "order_id",
        "product_id",
        "user_id",
        "score",
        "prediction",
    }


def test_neighbour_join_materializes_no_duplicate_matches_or_query_vectors(
    spark, monkeypatch
):
    materialized_dfs = []
    original_materialize = neighbours.materialize
    monkeypatch.setattr(
        neighbours,
        "materialize",
        lambda df: materialized_dfs.append(original_materialize(df))
        or materialized_dfs[-1],
    )
    queries, points = np.split(np.random.default_rng(0).random((550, 3)), [50])
    indices, _ = search(
        spark,
        queries,
        points,
        9,
        layout=neighbours.PartitionConfig(min_cell_rows=70, max_cell_rows=70),
    )
    assert (indices == brute_force.find_neighbours(queries, points, 9)[0]).all()

    matches = [
        df.select("query", F.explode("found.point.id"))
        for df in materialized_dfs
        if "found" in df.columns
    ]
    matches = [row for df in matches for row in df.collect()]
    assert len(matches) == len(set(matches)) >= indices.size
    assert all(
        df.toPandas()["query"].is_unique
        for df in materialized_dfs
        if "vector" in df.columns
    )


def test_sweep_builds_feature_matrix_once(spark, odd_shop, monkeypatch):
    calls = []
    original_build = workspace.feature_matrix
    monkeypatch.setattr(
        workspace,
        "feature_matrix",
        lambda tables: calls.append(tables) or original_build(tables),
    )
    runs = {name: study.SWEEP_SETTINGS[name] for name in ("strict", "loose")}
    assert (
        study.study_settings_sweep(spark, odd_shop, runs=runs).count() == 2
        and len(calls) == 1
    )


@pytest.fixture
def outgrown(spark, odd_shop, monkeypatch):
    """Return a new session with 8 shuffle partitions, lowering the partition size so that odd_shop needs 20."""
    monkeypatch.setattr(
        session,
        "INPUT_BYTES_PER_PARTITION",
        estimate_input_bytes(spark, odd_shop) // 20,
    )
    return spark.newSession()


@pytest.mark.parametrize(
    "job",
    [
        exploration.join_loss_audit,
        features.user_product_features,
        incremental.refresh_user_product_features,
        preparation.scale_minmax,
        preparation.balanced_class_weights,
        features.reorder_labels,
        preparation.sample_labelled_pairs,
    ],
)
def test_shuffle_partition_count_scales_with_input_size(
    outgrown, odd_shop, monkeypatch, job
):
    dfs = []
    original_write = store_module._write_and_reopen
    monkeypatch.setattr(
        store_module,
        "_write_and_reopen",
        lambda df, *args: dfs.append(df) or original_write(df, *args),
    )
    dfs.append(job(outgrown, odd_shop))
    plans = "".join(df._jdf.queryExecution().executedPlan().toString() for df in dfs)
    assert set(re.findall(r"hashpartitioning\(.*, (\d+)\)", plans)) == {"20"}
    assert {
        key: outgrown.conf.get(key) for key in session.PARTITION_SIZE_DEFAULTS
    } == session.PARTITION_SIZE_DEFAULTS


def test_stream_state_bucket_count_scales_with_input_size(outgrown, odd_shop):
    orders_df = BasketTables.read(outgrown, odd_shop).orders
    table = BucketedTable.of(orders_df, ["order_id"])
    assert (
        len(table.read().inputFiles()) == 20
        and table.matching(orders_df).count() == orders_df.count()
    )


def test_user_configured_partition_sizes_are_preserved(spark, odd_shop):
    new_session = spark.newSession()
    overrides = dict.fromkeys(session.PARTITION_SIZE_DEFAULTS, "100m")
    with session_settings(new_session, overrides):
        BasketTables.read(new_session, odd_shop)
        assert {key: new_session.conf.get(key) for key in overrides} == overrides
        assert new_session.conf.get(session.INITIAL_PARTITIONS_KEY, None) is None


@pytest.mark.parametrize(
    ("learner", "solve"),
    [
        (LinearSvmClassifier, brute_force.squared_hinge),
        (LogisticClassifier, lambda x, y: brute_force.fit_logistic(x, y, l2=1)),
    ],
    ids=["svm", "logistic"],
)
def test_linear_classifiers_fit_in_small_blocks_without_a_shuffle(
    spark, monkeypatch, learner, solve
):
    data = SyntheticDataset(spark, rare_class)
    block_counts = set()
    original_total = blocks.Blocks.total
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 500)
    monkeypatch.setattr(
        blocks, "deal_rows", lambda *_: pytest.fail("The rows were shuffled.")
    )
    monkeypatch.setattr(
        blocks.Blocks,
        "total",
        lambda self, block_fn: block_counts.add(self.n_blocks)
        or original_total(self, block_fn),
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}
    ):
        model = learner(**COLUMN_PARAMS).fit(data.table.coalesce(1))
    assert block_counts == {3} and terms(model) == approx(
        solve(data.features, data.labels), abs=1e-4
    )


def test_detects_new_pairs_from_stored_matrix_without_rejoining_old_lines(
    spark, odd_shop, store, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(
            scoring,
            "candidate_pairs",
            lambda _: pytest.fail("The old lines were joined again."),
        )
        scored_df = scoring.score_after_deliveries(spark, odd_shop, store.root)
    assert_same_rows(
        scored_df,
        scoring.score_after_deliveries(
            spark, odd_shop, store.path("other"), model_dir=store.root
        ),
    )
