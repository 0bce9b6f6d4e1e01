"""Tests for training, persisting and scoring random forests partitioned into subtrees."""

import numpy as np
import pytest
from pytest import approx

from cartloom.models import forests
from cartloom.models.forest_imputer import impute_with_forest
from cartloom.models.splits import BootstrapSample, SplitRule, compute_bin_thresholds
from cartloom.models.trees import ForestClassifier, ForestRegressor
from cartloom.sources.store import list_paths, get_shared_folder
from tests.support import create_indexed_df, collect_column
from tests.test_models import COLUMN_PARAMS, SyntheticDataset


def steps(x, y, error):
    return np.where(x > 0, 9.0, np.round(3 * y + error))


def test_forest_is_stored_as_subtrees_and_invariant_to_partitioning(
    spark, store, monkeypatch
):
    train_data = SyntheticDataset(spark, steps, 6000, n_copies=2000)
    test_data = SyntheticDataset(spark, steps, 300, seed=1)
    estimator = ForestRegressor(
        n_trees=3, max_depth=7, min_leaf_rows=2, **COLUMN_PARAMS
    )
    expected = test_data.outputs(estimator.fit(train_data.table))

    for name, limit in {
        "SUBTREE_ROWS": 1500,
        "GROVE_NODES": 100,
        "SHARD_ROWS": 150,
    }.items():
        monkeypatch.setattr(forests, name, limit)
    model = estimator.fit(train_data.table)
    assert model.table.count() == len(model.settings.crowns) + 3 > 9
    store.save_model("forest", model)
    assert test_data.outputs(store.load_model("forest")) == approx(expected, abs=1e-12)
    assert model.transform(test_data.table.limit(0)).count() == 0


@pytest.mark.parametrize(
    ("n_labels", "positive_weight"),
    [(2, 3.7), (1000, 1.0)],
    ids=["gini", "squared error"],
)
def test_subtree_matches_exhaustive_search(n_labels, positive_weight):
    rng = np.random.default_rng(0)
    rule = SplitRule(4, 2, 8, 4, 5, 42, positive_weight)
    bins = rng.integers(0, 8, (4, 900), np.uint8)
    sample_counts = rng.integers(1, 4, 900, np.uint8)
    labels = rng.integers(0, n_labels, 900) * 1.0
    weights = sample_counts * np.where(labels == 1, positive_weight, 1)
    expected = np.zeros(900)

    def weighted_squared_error(rows):
        return (
            weights[rows]
            @ (labels[rows] - np.average(labels[rows], weights=weights[rows])) ** 2
        )

    def search_splits(node, rows):
        expected[rows] = np.average(labels[rows], weights=weights[rows])
        masks = [
            bins[feature, rows] <= threshold
            for (feature,) in rule.tried(0, np.array([node]))
            for threshold in range(8)
        ]
        splits = [(rows[mask], rows[~mask]) for mask in masks]
        splits = [
            split
            for split in splits
            if min(sample_counts[child_rows].sum() for child_rows in split) >= 5
        ]
        if splits and node < 2**4:
            for offset, child_rows in enumerate(
                min(splits, key=lambda split: sum(map(weighted_squared_error, split)))
            ):
                search_splits(2 * node + offset, child_rows)

    search_splits(1, np.arange(900))
    assert rule.grow(0, 1, BootstrapSample(bins, sample_counts, labels)).predict(
        bins, np.arange(900)
    ) == approx(expected)


def test_bin_thresholds_use_midpoints_or_quantiles_depending_on_cardinality():
    assert compute_bin_thresholds(np.array([1.0] * 99 + [2.0, 4.0]), 32) == [1.5, 3]
    assert compute_bin_thresholds(np.arange(100.0), 4) == [24.5, 49.5, 74.5]
    assert compute_bin_thresholds(np.zeros(5), 32) == []


def test_imputer_trains_full_trees_as_subtrees_and_persists_only_imputed_values(
    spark, monkeypatch
):
    node_counts = []
    original_transform = forests.ForestModel._transform

    def capture_node_counts_and_transform(model, df):
        node_counts.extend(
            row.n_nodes for row in model.table.select("n_nodes").collect()
        )
        return original_transform(model, df)

    def list_scratch_tables():
        return set(list_paths(spark, get_shared_folder(spark), "cartloom-scratch-*"))

    monkeypatch.setattr(forests, "SUBTREE_ROWS", 700)
    monkeypatch.setattr(
        forests.ForestModel, "_transform", capture_node_counts_and_transform
    )
    expected = np.arange(1000.0)
    existing_tables = list_scratch_tables()
    imputed_df = impute_with_forest(
        create_indexed_df(spark, y=np.where(expected % 10 == 0, np.nan, expected)),
        "y",
        ["id"],
        n_trees=2,
    )
    assert (
        collect_column(imputed_df, "y") == approx(expected, abs=32)
        and len(list_scratch_tables() - existing_tables) == 1
    )
    assert (
        len(node_counts) == 4
        and sum((n_nodes + 1) // 2 for n_nodes in node_counts) == 2 * 32
    )


@pytest.mark.parametrize(
    "subtree_rows", [500, 10_000], ids=["in the crown", "in a subtree"]
)
def test_class_weights_are_balanced_in_leaf_with_identical_features(
    spark, monkeypatch, subtree_rows
):
    monkeypatch.setattr(forests, "SUBTREE_ROWS", subtree_rows)
    df = create_indexed_df(
        spark, x=np.zeros(4000), label=(np.arange(4000) % 10 == 0) * 1
    )
    scores = collect_column(
        ForestClassifier(features=["x"], keys=["id"], n_trees=8).fit(df).transform(df),
        "score",
    )
    assert len(scores) == 4000 and list(set(scores)) == approx([0.5], abs=0.02)
