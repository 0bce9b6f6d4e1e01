"""Test that a boosting pass adds little overhead beyond computing histograms."""

from unittest.mock import Mock

import numpy as np
import pytest
from pyspark import RDD

from cartloom.models import datasets, residuals
from cartloom.models.boosting import BoostedRegressor
from cartloom.plans import reorders
from cartloom.session import map_concurrently
from tests.test_models import COLUMN_PARAMS, SyntheticDataset, plane


@pytest.mark.parametrize(("n_objects", "n_freezes"), [(100, 0), (100_000, 1)])
def test_worker_gc_tuning_does_not_traverse_frozen_objects(
    monkeypatch, n_objects, n_freezes
):
    mock_gc = Mock(
        get_objects=lambda: range(n_objects),
        get_freeze_count=lambda: pytest.fail("They were walked."),
    )
    monkeypatch.setattr(residuals, "gc", mock_gc)
    residuals._reduce_worker_overhead()
    assert mock_gc.freeze.call_count == n_freezes


def test_histograms_use_one_bitmap_per_distinct_split_and_none_for_root(monkeypatch):
    rng = np.random.default_rng(0)
    packbits_spy = Mock(wraps=np.packbits)
    bins = rng.integers(4, size=(3, 500), dtype=np.uint8)
    labels = rng.normal(size=500)
    monkeypatch.setattr(np, "packbits", packbits_spy)
    leaf_masks = {4: (bins[0] <= 1) & (bins[1] <= 2), 7: (bins[0] > 1) & (bins[1] > 2)}
    for splits, node_masks, n_bitmaps in (
        ({}, {1: slice(None)}, 0),
        ({1: (0, 1), 2: (1, 2), 3: (1, 2)}, leaf_masks, 3),
    ):
        counts, sums = residuals._count(
            (bins, labels, labels, b""),
            residuals.plain_labels,
            splits,
            list(node_masks),
            4,
        )
        assert packbits_spy.call_count == n_bitmaps
        for index, mask in enumerate(node_masks.values()):
            assert (
                counts[index] == [np.bincount(values[mask], None, 4) for values in bins]
            ).all()
            assert (
                sums[index]
                == [np.bincount(values[mask], labels[mask], 4) for values in bins]
            ).all()


def test_model_comparison_submits_boosted_model_first(spark, monkeypatch):
    submitted, df = [], spark.range(1)
    monkeypatch.setattr(
        datasets,
        "map_concurrently",
        lambda _, fit, names: submitted.extend(names) or [df],
    )
    datasets.Dataset(df, ["id"], "label", None).predictions(
        reorders.COMPARED_CLASSIFIERS, df
    )
    assert submitted[0] == "reorder_boosted_trees" and sorted(submitted) == sorted(
        reorders.COMPARED_CLASSIFIERS
    )


def test_passes_reuse_one_rdd_per_tree_and_clear_request_property(spark, monkeypatch):
    df = SyntheticDataset(spark, plane).table
    collected_rdd_ids = []
    original_collect = RDD.collect
    monkeypatch.setattr(
        RDD,
        "collect",
        lambda rdd: collected_rdd_ids.append(rdd.id()) or original_collect(rdd),
    )
    BoostedRegressor(n_trees=2, max_depth=3, **COLUMN_PARAMS).fit(df)
    assert len(collected_rdd_ids) == 6 and len(set(collected_rdd_ids)) == 2
    assert spark.sparkContext.getLocalProperty(residuals._REQUEST_KEY) is None


def test_requests_are_isolated_between_concurrent_fits(spark):
    data = SyntheticDataset(spark, plane)
    learners = [
        BoostedRegressor(n_trees=3, max_depth=depth, **COLUMN_PARAMS)
        for depth in (3, 5)
    ]
    for learner, model in zip(
        learners,
        map_concurrently(spark, lambda estimator: estimator.fit(data.table), learners),
    ):
        assert (data.outputs(model) == data.outputs(learner.fit(data.table))).all()
