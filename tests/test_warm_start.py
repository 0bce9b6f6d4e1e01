"""Tests that warm-started kernel SVMs converge to the full-dataset optimum in few passes over the data."""

import numpy as np
import pytest
from pytest import approx

from cartloom.models import blocks, newton, svm
from cartloom.models.base import TrainingSet
from cartloom.models.kernels import LandmarkKernel
from cartloom.models.svm import KernelSvmClassifier
from tests.test_models import COLUMN_PARAMS, SyntheticDataset, ring


def compute_objective(model, data):
    settings = model.settings
    weights = np.array(model.settings.weights)
    kernel = LandmarkKernel(
        settings.kernel, settings.gamma, np.array(settings.landmarks)
    )
    margins = (2 * data.labels - 1) * (
        kernel.weighted_sum(data.features, weights) + settings.intercept
    )
    sample_weights = len(data.labels) / (2 * np.bincount(data.labels))[data.labels]
    return weights @ kernel.weighted_sum(
        kernel.landmarks, weights
    ) / 2 + sample_weights @ np.maximum(1 - margins, 0)


def test_warm_start_reaches_same_optimum_in_fewer_full_passes(spark, monkeypatch):
    data = SyntheticDataset(spark, ring, 40_000)
    rows_per_pass = []
    original_total = blocks.Blocks.total
    estimator = KernelSvmClassifier(n_landmarks=16, **COLUMN_PARAMS)
    monkeypatch.setattr(
        blocks.Blocks,
        "total",
        lambda self, block_fn: rows_per_pass.append(self.n_rows)
        or original_total(self, block_fn),
    )
    cold_model = estimator.fit(data.table)
    n_cold_passes = len(rows_per_pass)

    rows_per_pass.clear()
    monkeypatch.setattr(newton, "MIN_WARM_START_ROWS", 5_000)
    monkeypatch.setattr(svm, "MAX_DEALT_ROWS", 5_000)
    monkeypatch.setattr(
        blocks, "deal_rows", lambda *_: pytest.fail("The rows were shuffled.")
    )
    warm_model = estimator.fit(data.table)
    assert (
        rows_per_pass[-1] == 40_000 and rows_per_pass.count(40_000) <= n_cold_passes / 2
    )
    assert compute_objective(warm_model, data) == approx(
        compute_objective(cold_model, data), rel=estimator.settings.tolerance
    )


def test_warm_start_reaches_full_dataset_optimum_when_sample_is_missing_a_class(
    spark, monkeypatch
):
    data = SyntheticDataset(spark, lambda x, y, error: x == x.max(), 800)
    estimator = KernelSvmClassifier(n_landmarks=8, **COLUMN_PARAMS)
    with blocks.Blocks(
        TrainingSet(data.table, 800), estimator
    ) as all_blocks, blocks.SampledBlocks(all_blocks, 8) as sampled_blocks:
        assert sampled_blocks.total(
            lambda block: (len(block.labels), block.labels.sum())
        ) == [100, 0]
    cold_model = estimator.fit(data.table)
    monkeypatch.setattr(newton, "MIN_WARM_START_ROWS", 100)
    warm_model = estimator.fit(data.table)
    assert compute_objective(warm_model, data) == approx(
        compute_objective(cold_model, data), rel=estimator.settings.tolerance
    )
    assert data.outputs(warm_model, "score") == approx(
        data.outputs(cold_model, "score"), abs=0.005
    )
