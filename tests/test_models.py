"""Test the estimators on small synthetic datasets with a known signal."""

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from pytest import approx

from cartloom.models import base, blocks
from cartloom.models.boosting import BoostedClassifier, BoostedRegressor
from cartloom.models.knn import NeighboursClassifier, NeighboursRegressor
from cartloom.models.linear import (
    ElasticNetRegressor,
    LeastSquaresRegressor,
    LogisticClassifier,
    RidgeClassifier,
)
from cartloom.models.svm import (
    KernelSvmClassifier,
    KernelSvmRegressor,
    LinearSvmClassifier,
    LinearSvmRegressor,
)
from cartloom.models.trees import (
    ForestClassifier,
    ForestRegressor,
    TreeClassifier,
    TreeRegressor,
)
from tests import brute_force
from tests.support import collect_sorted_rows, create_indexed_df, collect_column

FEATURES = ["x", "y", "noise"]
COLUMN_PARAMS = {"features": FEATURES, "keys": ["id"]}


class SyntheticDataset:
    """Random features with labels derived from them. Up to a third of the rows can share one feature vector."""

    def __init__(self, spark, rule, n_rows=1500, seed=0, n_copies=0):
        rng = np.random.default_rng(seed)
        self.features = rng.normal(size=(n_rows, 3))
        self.features[:n_copies] = 0.25
        self.labels = rule(*self.features.T[:2], rng.normal(size=n_rows)) * 1
        self.table = create_indexed_df(
            spark, **dict(zip(FEATURES, self.features.T)), label=self.labels
        )

    def outputs(self, model, column="prediction"):
        return np.array(collect_column(model.transform(self.table), column))


def plane(x, y, error):
    return 5 + 3 * x - 2 * y + error**3


def rare_class(x, y, error):
    return x - y + error > 2


def ring(x, y, error):
    return x**2 + y**2 + 0.1 * error > 1.4


def wave(x, y, error):
    return np.sin(2.5 * x) + 0.1 * error


def terms(model):
    return np.array(list(model.terms.values()))


def patch_default_parallelism(monkeypatch, parallelism):
    monkeypatch.setattr(SparkContext, "defaultParallelism", parallelism)


def class_name(value):
    return type(value).__name__


@pytest.mark.parametrize(
    ("learner", "rule", "solve"),
    [
        (
            LeastSquaresRegressor(**COLUMN_PARAMS),
            plane,
            lambda x, y: brute_force.fit_ridge(x, y, 0),
        ),
        (
            LeastSquaresRegressor(alpha=300, **COLUMN_PARAMS),
            plane,
            lambda x, y: brute_force.fit_ridge(x, y, 300),
        ),
        (
            ElasticNetRegressor(l1_ratio=1, **COLUMN_PARAMS),
            plane,
            lambda x, y: brute_force.fit_elastic_net(x, y, 1, 1),
        ),
        (
            ElasticNetRegressor(l1_ratio=0.3, **COLUMN_PARAMS),
            plane,
            lambda x, y: brute_force.fit_elastic_net(x, y, 1, 0.3),
        ),
        (
            RidgeClassifier(alpha=300, **COLUMN_PARAMS),
            rare_class,
            lambda x, y: brute_force.fit_ridge(x, 2 * y - 1, 300),
        ),
        (
            LogisticClassifier(C=0.1, **COLUMN_PARAMS),
            rare_class,
            lambda x, y: brute_force.fit_logistic(x, y, l2=10),
        ),
        (
            LogisticClassifier.lasso(60, **COLUMN_PARAMS),
            rare_class,
            lambda x, y: brute_force.fit_logistic(x, y, l1=60),
        ),
        (LinearSvmClassifier(**COLUMN_PARAMS), rare_class, brute_force.squared_hinge),
    ],
    ids=class_name,
)
def test_linear_models_match_reference_solvers(spark, learner, rule, solve):
    data = SyntheticDataset(spark, rule, n_copies=500)
    actual = terms(learner.fit(data.table))
    expected = solve(data.features, data.labels)
    assert actual == approx(expected, abs=1e-4)
    assert ((actual == 0) == (expected == 0)).all()


def test_collinear_and_constant_features(spark):
    data = SyntheticDataset(spark, lambda x, y, error: 4 * x + 1)
    df = data.table.withColumns({"y": F.col("x"), "noise": F.lit(0.3)})
    assert terms(LeastSquaresRegressor(**COLUMN_PARAMS).fit(df)) == approx(
        [1, 2, 2, 0], abs=1e-9
    )
    _, x_coef, y_coef, constant_coef = terms(
        ElasticNetRegressor(alpha=0.01, l1_ratio=1, **COLUMN_PARAMS).fit(df)
    )
    assert (
        abs(x_coef) + abs(y_coef) == approx(4 - 0.01 / data.features[:, 0].var())
        and constant_coef == 0
    )


@pytest.mark.parametrize(
    "rule", [plane, lambda x, y, error: np.where(error > 2.5, 1e6, (x > 1) * 7.0)]
)
def test_linear_svr_minimizes_objective(spark, rule):
    data = SyntheticDataset(spark, rule, n_copies=500)
    model = LinearSvmRegressor(**COLUMN_PARAMS).fit(data.table)
    solutions = terms(model), brute_force.fit_linear_svr(
        data.features, data.labels, 0.05
    )
    actual_loss, optimal_loss = (
        brute_force.svr_objective(data.features, data.labels, coef, 0.05)
        for coef in solutions
    )
    assert actual_loss == approx(optimal_loss, rel=3e-4)


def test_tree_aggregation_over_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(base, "MAX_PARTITION_ROWS", 100)
    monkeypatch.setattr(blocks, "FAN_IN", 3)
    data = SyntheticDataset(spark, rare_class)
    model = LinearSvmClassifier(features=FEATURES).fit(data.table)
    assert terms(model) == approx(
        brute_force.squared_hinge(data.features, data.labels), abs=1e-4
    )


@pytest.mark.parametrize(
    "learner",
    [
        KernelSvmClassifier(n_landmarks=64, **COLUMN_PARAMS),
        NeighboursClassifier(k=9, **COLUMN_PARAMS),
        TreeClassifier(**COLUMN_PARAMS),
        ForestClassifier(n_trees=11, max_depth=8, **COLUMN_PARAMS),
        BoostedClassifier(n_trees=45, **COLUMN_PARAMS),
    ],
    ids=class_name,
)
def test_nonlinear_classifiers_fit_circular_boundary_and_round_trip(
    spark, store, learner
):
    model = learner.fit(SyntheticDataset(spark, ring, n_copies=500).table)
    test_data = SyntheticDataset(spark, ring, 400, seed=1)
    scores = test_data.outputs(model, "score")
    assert (
        0 <= scores.min()
        and scores.max() <= 1
        and brute_force.roc_auc(test_data.labels, scores) > 0.92
    )
    assert (test_data.outputs(model) == test_data.labels).mean() > 0.88

    store.save_model("model", model)
    assert model.transform(test_data.table).columns == [
        *test_data.table.columns,
        "score",
        "prediction",
    ]
    assert (test_data.outputs(store.load_model("model"), "score") == scores).all()


@pytest.mark.parametrize(
    "learner",
    [
        KernelSvmRegressor(max_samples=1000, **COLUMN_PARAMS),
        NeighboursRegressor(k=3, **COLUMN_PARAMS),
        TreeRegressor(max_depth=6, **COLUMN_PARAMS),
        ForestRegressor(n_trees=11, **COLUMN_PARAMS),
        BoostedRegressor(n_trees=40, max_leaves=8, **COLUMN_PARAMS),
    ],
    ids=class_name,
)
def test_nonlinear_regressors_fit_sine_wave_and_round_trip(spark, tmp_path, learner):
    model = learner.fit(SyntheticDataset(spark, wave).table)
    test_data = SyntheticDataset(spark, wave, 400, seed=1, n_copies=37)
    predictions = test_data.outputs(model)
    assert brute_force.r_squared(test_data.labels, predictions) > 0.8
    assert len(set(predictions[:37])) == 1

    PipelineModel([model]).save(str(tmp_path / "model"))
    assert (
        test_data.outputs(PipelineModel.load(str(tmp_path / "model"))) == predictions
    ).all()


@pytest.mark.parametrize(
    ("kernel", "gamma", "rule"),
    [
        ("linear", None, lambda x, y, error: x - y),
        ("poly", None, lambda x, y, error: x * x * y),
        ("sigmoid", 0.02, lambda x, y, error: x - y),
    ],
)
def test_each_kernel_fits_representable_function(spark, kernel, gamma, rule):
    model = KernelSvmRegressor(
        kernel=kernel, gamma=gamma, n_landmarks=32, **COLUMN_PARAMS
    ).fit(SyntheticDataset(spark, rule).table)
    test_data = SyntheticDataset(spark, rule, 300, seed=1)
    assert brute_force.r_squared(test_data.labels, test_data.outputs(model)) > 0.95


def test_tree_predicts_mean_label_per_leaf(spark):
    data = SyntheticDataset(spark, plane)
    predictions = data.outputs(
        TreeRegressor(max_depth=3, **COLUMN_PARAMS).fit(data.table)
    )
    assert len(set(predictions)) <= 8
    assert all(
        value == approx(data.labels[predictions == value].mean())
        for value in set(predictions)
    )


@pytest.mark.parametrize("n_slots", [1, 4, 16])
def test_boosting_learns_rare_signal_at_any_parallelism(spark, monkeypatch, n_slots):
    patch_default_parallelism(monkeypatch, n_slots)
    flag = (F.col("id") % 400 == 0).cast("double")
    df = spark.range(48_000).withColumns(
        {"x": flag, "y": F.sin("id"), "noise": F.cos("id"), "label": 100 * flag}
    )
    model = BoostedRegressor(n_trees=4, max_depth=3, **COLUMN_PARAMS).fit(df)
    assert dict(model.transform(df).groupBy("x").avg("prediction").collect()) == approx(
        {0: 0, 1: 100}
    )


def test_each_boosted_tree_fits_residuals_of_all_rows(spark):
    data = SyntheticDataset(spark, plane, 12_000)
    one_tree, two_trees = (
        BoostedRegressor(n_trees=n, max_depth=2, learning_rate=0.5, **COLUMN_PARAMS)
        for n in (1, 2)
    )
    before, after = (
        data.outputs(learner.fit(data.table)) for learner in (one_tree, two_trees)
    )
    updates = (after - before).round(9)
    assert len(set(updates)) == 4
    assert all(
        update == approx(0.5 * (data.labels - before)[updates == update].mean())
        for update in set(updates)
    )


@pytest.mark.parametrize(
    ("max_depth", "max_leaves", "n_leaves"), [(10, 30, 16), (10, 8, 8), (2, 30, 4)]
)
def test_boosted_trees_respect_max_leaves(spark, max_depth, max_leaves, n_leaves):
    learner = BoostedRegressor(
        n_trees=2,
        max_depth=max_depth,
        max_leaves=max_leaves,
        min_leaf_rows=1,
        **COLUMN_PARAMS,
    )
    trees = (
        learner.fit(SyntheticDataset(spark, lambda x, y, error: x + y).table)
        .stages[1]
        .trees
    )
    assert max((tree.numNodes + 1) // 2 for tree in trees) == n_leaves


@pytest.mark.parametrize(
    "learner",
    [
        ForestRegressor(n_trees=6, max_depth=4, **COLUMN_PARAMS),
        BoostedRegressor(n_trees=3, max_depth=3, **COLUMN_PARAMS),
        NeighboursRegressor(reach=0.3, **COLUMN_PARAMS),
    ],
    ids=class_name,
)
def test_fit_is_independent_of_parallelism_and_partitioning(
    spark, monkeypatch, learner
):
    train_df = SyntheticDataset(spark, wave, 12_000).table
    test_data = SyntheticDataset(spark, wave, 300, seed=1)
    outputs = []
    for parallelism in (1, 4, 16):
        patch_default_parallelism(monkeypatch, parallelism)
        outputs.append(
            test_data.outputs(
                learner.fit(train_df.orderBy("noise").repartition(parallelism))
            )
        )
    assert outputs[0] == approx(outputs[1]) and outputs[0] == approx(outputs[2])


@pytest.mark.parametrize("label", [0, 1])
@pytest.mark.parametrize(
    "learner",
    [LogisticClassifier, LinearSvmClassifier, ForestClassifier, BoostedClassifier],
)
def test_single_class_training_data_gives_constant_prediction(spark, learner, label):
    df = create_indexed_df(spark, x=[1.0, 2.0], label=[label, label])
    assert collect_column(
        learner(features=["x"]).fit(df).transform(df), "prediction"
    ) == [label, label]


@pytest.mark.parametrize(
    "learner",
    [
        ElasticNetRegressor,
        LinearSvmRegressor,
        KernelSvmRegressor,
        NeighboursRegressor,
        TreeRegressor,
        BoostedRegressor,
    ],
)
def test_regressors_fit_single_training_row(spark, learner):
    df = create_indexed_df(spark, x=[0.0], label=[7.0])
    assert collect_sorted_rows(learner(features=["x"]).fit(df).transform(df)) == [
        (0, 0, 7, 7)
    ]


def test_knn_predicts_null_with_empty_training_set(spark):
    df = create_indexed_df(spark, x=[0.0], label=[7.0])
    assert collect_column(
        NeighboursRegressor(features=["x"]).fit(df.limit(0)).transform(df), "prediction"
    ) == [None]


def test_fit_is_unaffected_by_cache_eviction(spark, monkeypatch):
    data = SyntheticDataset(spark, ring, 7000)
    learner = KernelSvmClassifier(n_landmarks=16, **COLUMN_PARAMS)
    expected_scores = data.outputs(learner.fit(data.table), "score")
    original_total = blocks.Blocks.total

    def total_after_eviction(self, measure):
        for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            cached_rdd.unpersist(True)
        return original_total(self, measure)

    monkeypatch.setattr(blocks.Blocks, "total", total_after_eviction)
    assert (data.outputs(learner.fit(data.table), "score") == expected_scores).all()


def test_fit_unpersists_cached_dataframes(spark):
    df = SyntheticDataset(spark, ring, 600).table
    spark.catalog.clearCache()
    for learner in (
        BoostedClassifier(n_trees=30, **COLUMN_PARAMS),
        TreeClassifier(max_depth=2, **COLUMN_PARAMS),
    ):
        learner.fit(df)
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()
