"""Tests that gradient boosting produces the same trees as MLlib with less computation."""

import pickle
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.regression import GBTRegressor
from pytest import approx

from cartloom.models import boosting, residuals
from cartloom.models.base import TrainingSet
from cartloom.models.boosting import BoostedClassifier, BoostedRegressor
from cartloom.plans import gaps, reorders
from tests.support import tasks_by_stage
from tests.test_models import COLUMN_PARAMS, SyntheticDataset, plane, rare_class


def noisy_class(x, y, error):
    return x - y + 5 * error > 0


@pytest.mark.parametrize(
    ("kind", "grower", "step_size", "rule", "output"),
    [
        (BoostedClassifier, GBTClassifier, 0.1, noisy_class, "score"),
        (BoostedRegressor, GBTRegressor, 0.05, plane, "prediction"),
    ],
)
def test_trees_match_mllib(spark, kind, grower, step_size, rule, output):
    data = SyntheticDataset(spark, rule)
    estimator = kind(n_trees=4, max_depth=4, **COLUMN_PARAMS)
    model = estimator.fit(data.table)
    mllib_model = estimator._grow(
        grower(maxIter=4, stepSize=step_size), TrainingSet(data.table, len(data.labels))
    )
    assert data.outputs(model, output) == approx(
        data.outputs(mllib_model, output), abs=1e-9
    )
    assert model.stages[1].featureImportances.toArray() == approx(
        mllib_model.stages[1].featureImportances.toArray()
    )


def test_histogram_passes_below_root_aggregate_at_most_half_of_rows(spark, monkeypatch):
    row_counts = []
    original_histograms = residuals.Residuals.histograms

    def record_row_counts(self, *args):
        histograms = original_histograms(self, *args)
        row_counts.append(histograms[0, :, 0].sum())
        return histograms

    monkeypatch.setattr(residuals.Residuals, "histograms", record_row_counts)
    BoostedClassifier(n_trees=2, max_depth=4, **COLUMN_PARAMS).fit(
        SyntheticDataset(spark, rare_class, 1500).table
    )
    counts_by_level = np.reshape(row_counts, (2, 4)).T
    assert (counts_by_level[0] == 1500).all() and counts_by_level[1:].max() <= 750


def test_trees_are_independent_of_partitioning_and_nodes_per_pass(spark, monkeypatch):
    data = SyntheticDataset(spark, plane)
    estimator = BoostedRegressor(n_trees=2, max_depth=3, **COLUMN_PARAMS)
    expected = data.outputs(estimator.fit(data.table))
    monkeypatch.setattr(BoostedRegressor, "_single_partition_rows", 60)
    monkeypatch.setattr(residuals, "FAN_IN", 3)
    monkeypatch.setattr(boosting, "NODES_PER_PASS", 1)
    assert data.outputs(estimator.fit(data.table)) == approx(expected, abs=1e-9)


def test_fit_recovers_from_cache_eviction_and_cleans_up_checkpoints(spark, monkeypatch):
    data = SyntheticDataset(spark, plane)
    estimator = BoostedRegressor(n_trees=6, max_depth=2, **COLUMN_PARAMS)
    expected = data.outputs(estimator.fit(data.table))
    original_histograms = residuals.Residuals.histograms
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    existing_checkpoints = set(checkpoint_dir.glob("rdd-*"))
    checkpoint_counts = set()

    def compute_histograms_after_eviction(self, *args):
        checkpoint_counts.add(
            len(set(checkpoint_dir.glob("rdd-*")) - existing_checkpoints)
        )
        for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            cached_rdd.unpersist(True)
        return original_histograms(self, *args)

    monkeypatch.setattr(
        residuals.Residuals, "histograms", compute_histograms_after_eviction
    )
    monkeypatch.setattr(boosting, "_MAX_CHECKPOINT_INTERVAL", 2)
    assert (data.outputs(estimator.fit(data.table)) == expected).all()
    assert (
        checkpoint_counts == {0, 1}
        and set(checkpoint_dir.glob("rdd-*")) <= existing_checkpoints
    )


def count_stages_per_extra_tree(spark, estimator, label_fn) -> int:
    """Count the Spark stages that a third tree adds to a fit, keeping the estimator's other settings fixed."""
    df = SyntheticDataset(spark, label_fn).table
    stage_counts = []
    for n_trees in (2, 3):
        with tasks_by_stage(spark) as task_counts:
            type(estimator)(
                **vars(estimator.settings) | COLUMN_PARAMS | {"n_trees": n_trees}
            ).fit(df)
        stage_counts.append(len(task_counts))
    return stage_counts[1] - stage_counts[0]


def test_reorder_tree_runs_one_stage_per_level_plus_checkpoint(spark):
    assert (
        0
        < count_stages_per_extra_tree(
            spark, reorders.CLASSIFIERS["reorder_boosted_trees"], noisy_class
        )
        <= 11
    )


def test_gap_tree_runs_one_stage_per_level_plus_checkpoint(spark):
    assert (
        0
        < count_stages_per_extra_tree(
            spark, gaps.REGRESSORS["gap_boosted_trees"], plane
        )
        <= 11
    )


def test_small_block_serializes_to_more_than_one_network_packet(spark, monkeypatch):
    block_sizes = []
    original_histograms = residuals.Residuals.histograms

    def record_block_sizes(self, *args):
        block_sizes.extend(len(pickle.dumps(block)) for block in self._rows.collect())
        return original_histograms(self, *args)

    monkeypatch.setattr(residuals.Residuals, "histograms", record_block_sizes)
    BoostedRegressor(n_trees=2, max_depth=1, **COLUMN_PARAMS).fit(
        SyntheticDataset(spark, plane, 100).table
    )
    assert len(block_sizes) == 2 and min(block_sizes) > 2**16
