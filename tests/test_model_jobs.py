"""Test the study's models with full hyperparameters against brute-force references or on held-out users."""

from hashlib import md5

import numpy as np
import pytest
from pytest import approx

from cartloom.operators.features import USER_FEATURES
from cartloom.operators.labels import PAIR_KEYS
from cartloom.plans import features_sql, gaps, gaps_sql, reorders, reorders_sql, scoring
from cartloom.session import map_concurrently
from cartloom.sources.schemas import GAP_COLUMN
from cartloom.sources.store import Store
from tests import brute_force
from tests.support import run_sql

REFERENCE_CLASSIFIERS = {
    "reorder_logistic": lambda x, y: brute_force.fit_logistic(x, y, l2=1.0),
    "reorder_lasso": lambda x, y: brute_force.fit_logistic(x, y, l1=0.1),
    "reorder_ridge": lambda x, y: brute_force.fit_ridge(x, 2 * y - 1, 10),
    "reorder_linear_svm": brute_force.squared_hinge,
}
REFERENCE_REGRESSORS = {
    "gap_least_squares": lambda x, y: brute_force.fit_ridge(x, y, 0),
    "gap_lasso": lambda x, y: brute_force.fit_elastic_net(x, y, 0.01, 1),
    "gap_ridge": lambda x, y: brute_force.fit_ridge(x, y, 10),
    "gap_elastic_net": lambda x, y: brute_force.fit_elastic_net(x, y, 0.01, 0.5),
}


class Expected:
    """Reference dataset built with DuckDB and sorted by key."""

    def __init__(self, statement, data_dir, keys, label):
        self.rows = (
            run_sql(statement, data_dir)
            .to_pandas()
            .dropna(axis=1)
            .sort_values(keys, ignore_index=True)
        )
        self.features = [
            name
            for name in self.rows
            if name not in (*PAIR_KEYS, *keys, "split", label)
        ]
        self.train, self.test = (
            self.rows[self.rows.split == split] for split in ("train", "test")
        )
        self.x, self.y = self.matrix(self.train), self.train[label].to_numpy()

    def matrix(self, pdf):
        return np.ascontiguousarray(pdf[self.features])

    def linear_outputs(self, solver, pdf):
        return brute_force.with_intercept(self.matrix(pdf)) @ solver(self.x, self.y)


def expected_pairs(data_dir):
    return Expected(reorders_sql.REORDER_DATASET, data_dir, PAIR_KEYS, "reordered")


def expected_gaps(data_dir):
    return Expected(gaps_sql.GAP_DATASET, data_dir, ["order_id"], GAP_COLUMN)


@pytest.fixture(scope="module")
def shared_store(spark):
    """Share one output directory across jobs so that each dataset is built only once."""
    return Store(spark)


@pytest.mark.parametrize("shop", ["medium_shop", "odd_shop"])
@pytest.mark.parametrize(
    ("job", "expect", "solvers"),
    [
        (reorders.reorder_model_coefficients, expected_pairs, REFERENCE_CLASSIFIERS),
        (gaps.gap_model_coefficients, expected_gaps, REFERENCE_REGRESSORS),
    ],
)
def test_coefficients_match_reference_solvers(
    spark, request, shop, job, expect, solvers
):
    data_dir = request.getfixturevalue(shop)
    data = expect(data_dir)
    expected = {
        (model, term): value
        for model, solver in solvers.items()
        for term, value in zip(
            ["intercept", *data.features], solver(data.x, data.y), strict=True
        )
    }
    assert {row[:2]: row[2] for row in job(spark, data_dir).collect()} == approx(
        expected, abs=1e-3
    )


@pytest.mark.parametrize(
    ("name", "min_auc", "min_recall"),
    [
        ("reorder_kernel_svm", 0.83, 0.7),
        ("reorder_decision_tree", 0.77, 0.65),
        ("reorder_random_forest", 0.85, 0.55),
    ],
)
def test_balanced_classifiers_meet_min_auc_and_recall(
    spark, medium_shop, shared_store, name, min_auc, min_recall
):
    scored = getattr(reorders, name)(spark, medium_shop, shared_store.root).toPandas()
    assert scored.score.between(0, 1).all()
    assert (
        scored[scored.prediction == 0].score.max()
        <= scored[scored.prediction == 1].score.min()
    )
    assert brute_force.roc_auc(scored.reordered, scored.score) >= min_auc
    assert scored[scored.reordered == 1].prediction.mean() >= min_recall


def meets_r2_thresholds(predictions, min_test_r2):
    r2 = {
        split: brute_force.r_squared(pdf[GAP_COLUMN], pdf.prediction)
        for split, pdf in predictions.groupby("split")
    }
    return r2["train"] >= 0.55 and r2["test"] >= min_test_r2


@pytest.fixture(scope="module")
def boosted(spark, medium_shop, large_shop, shared_store):
    """Run the four boosting jobs with full hyperparameters, concurrently as each takes thousands of short passes."""
    data_dirs = {
        reorders.reorder_boosted_trees: medium_shop,
        reorders.reorder_leaf_limited_boosting: medium_shop,
    }
    data_dirs |= {
        gaps.gap_boosted_trees: large_shop,
        gaps.gap_leaf_limited_boosting: large_shop,
    }
    results = map_concurrently(
        spark,
        lambda job: job(spark, data_dirs[job], shared_store.root).toPandas(),
        data_dirs,
    )
    return {
        job.__name__: result for job, result in zip(data_dirs, results, strict=True)
    }


@pytest.mark.parametrize(
    "name", ["reorder_boosted_trees", "reorder_leaf_limited_boosting"]
)
def test_boosted_classifiers_meet_min_auc_and_are_calibrated(
    boosted, shared_store, name
):
    settings = reorders.CLASSIFIERS[name].settings
    scored = boosted[name]
    leaf_counts = [
        (tree.numNodes + 1) // 2
        for tree in shared_store.load_model(f"models/{name}").stages[-2].trees
    ]
    assert len(leaf_counts) == settings.n_trees and max(leaf_counts) <= (
        settings.max_leaves or 1024
    )
    assert brute_force.roc_auc(scored.reordered, scored.score) >= 0.85
    assert scored.score.mean() == approx(scored.reordered.mean(), abs=0.04)


@pytest.mark.parametrize("name", ["gap_boosted_trees", "gap_leaf_limited_boosting"])
def test_boosted_gap_regressors_meet_r2_thresholds(boosted, name):
    assert meets_r2_thresholds(boosted[name], 0.45)


@pytest.mark.parametrize(
    ("name", "min_test_r2"),
    [
        ("gap_kernel_svm", 0.45),
        ("gap_decision_tree", 0.22),
        ("gap_random_forest", 0.52),
    ],
)
def test_gap_regressors_meet_r2_thresholds(
    spark, large_shop, shared_store, name, min_test_r2
):
    assert meets_r2_thresholds(
        getattr(gaps, name)(spark, large_shop, shared_store.root).toPandas(),
        min_test_r2,
    )


@pytest.mark.parametrize("name", REFERENCE_CLASSIFIERS)
def test_linear_classifier_job_scores_match_reference(
    spark, odd_shop, shared_store, name
):
    data = expected_pairs(odd_shop)
    margins = data.linear_outputs(REFERENCE_CLASSIFIERS[name], data.test)
    expected = (
        brute_force.sigmoid(margins)
        if name in ("reorder_logistic", "reorder_lasso")
        else margins
    )
    scored = (
        getattr(reorders, name)(spark, odd_shop, shared_store.root)
        .orderBy(PAIR_KEYS)
        .toPandas()
    )
    assert scored.score.to_numpy() == approx(
        expected, abs=1e-3
    ) and shared_store.versions(f"models/{name}")


@pytest.mark.parametrize("name", REFERENCE_REGRESSORS)
def test_linear_regressor_job_predictions_match_reference(
    spark, odd_shop, shared_store, name
):
    data = expected_gaps(odd_shop)
    actual = (
        getattr(gaps, name)(spark, odd_shop, shared_store.root)
        .orderBy("order_id")
        .toPandas()
    )
    assert actual.prediction.to_numpy() == approx(
        data.linear_outputs(REFERENCE_REGRESSORS[name], data.rows), abs=1e-3
    )


@pytest.mark.parametrize("shop", ["medium_shop", "odd_shop"])
def test_gap_linear_svm_minimizes_objective(spark, request, shop, store):
    data_dir = request.getfixturevalue(shop)
    data = expected_gaps(data_dir)
    actual = (
        gaps.gap_linear_svm(spark, data_dir, store.root).orderBy("order_id").toPandas()
    )
    coefficients = np.array(
        list(store.load_model("models/gap_linear_svm").stages[-1].terms.values())
    )
    assert actual.prediction.to_numpy() == approx(
        data.linear_outputs(lambda x, y: coefficients, data.rows)
    )

    solutions = coefficients, brute_force.fit_linear_svr(data.x, data.y, 0.05)
    actual_loss, optimal_loss = (
        brute_force.svr_objective(data.x, data.y, solution, 0.05)
        for solution in solutions
    )
    assert actual_loss == approx(optimal_loss, rel=3e-4)


def test_knn_scores_match_brute_force(spark, odd_shop):
    data = expected_pairs(odd_shop)
    indices, _ = brute_force.find_neighbours(data.matrix(data.test), data.x, 9)
    scored = reorders.reorder_knn(spark, odd_shop).orderBy(PAIR_KEYS).toPandas()
    assert scored.score.tolist() == approx(data.y[indices].mean(axis=1).tolist())
    assert (scored.prediction == (scored.score > 0.5)).all()


def test_approximate_neighbours_have_high_recall(spark, medium_shop):
    data = expected_pairs(medium_shop)
    actual = (
        reorders.approx_nearest_neighbours(spark, medium_shop)
        .orderBy(*PAIR_KEYS, "neighbour_rank")
        .toPandas()
    )
    assert actual.neighbour_rank.tolist() == [*range(1, 10)] * len(data.test)
    assert not actual.drop(columns="neighbour_rank").duplicated().any()

    matches = data.train.set_index(PAIR_KEYS).loc[
        list(zip(actual.neighbour_user_id, actual.neighbour_product_id))
    ]
    true_distances = np.linalg.norm(
        data.matrix(matches) - data.matrix(data.test).repeat(9, axis=0), axis=1
    )
    assert (
        np.allclose(actual.distance, true_distances)
        and (actual.neighbour_reordered == matches.reordered.values).all()
    )

    distances = actual.distance.to_numpy().reshape(-1, 9)
    kth_distances = brute_force.find_neighbours(data.matrix(data.test), data.x, 9)[1][
        :, -1:
    ]
    assert (np.diff(distances) >= 0).all() and (
        distances <= kth_distances + 1e-9
    ).mean() >= 0.9


def test_withheld_baskets_are_scored_by_saved_model(spark, odd_shop):
    data = expected_pairs(odd_shop)
    test_orders = run_sql(
        "SELECT order_id, user_id FROM basket_orders WHERE eval_set = 'test'", odd_shop
    ).to_pandas()
    expected = data.rows.merge(test_orders).sort_values(
        ["order_id", "product_id"], ignore_index=True
    )
    scored = (
        scoring.score_withheld_baskets(spark, odd_shop)
        .orderBy("order_id", "product_id")
        .toPandas()
    )
    assert len(scored) and scored[["order_id", *PAIR_KEYS]].equals(
        expected[["order_id", *PAIR_KEYS]]
    )
    log_odds = data.linear_outputs(REFERENCE_CLASSIFIERS["reorder_logistic"], expected)
    assert scored.score.to_numpy() == approx(brute_force.sigmoid(log_odds), abs=1e-4)


def test_forecasts_cover_all_users_with_order_history(spark, odd_shop):
    data = expected_gaps(odd_shop)
    users = (
        run_sql(features_sql.USER_FEATURES, odd_shop)
        .to_pandas()
        .set_index("user_id")
        .sort_index()
    )
    train_features = users.loc[data.train.user_id, USER_FEATURES]
    scaled = ((users - train_features.mean()) / train_features.std(ddof=0)).fillna(0)
    split_by_user = dict(zip(data.rows.user_id, data.rows.split))

    forecasts = (
        scoring.forecast_next_order_gap(spark, odd_shop).orderBy("user_id").toPandas()
    )
    assert forecasts.split.tolist() == [
        split_by_user.get(user_id, "unlabelled") for user_id in users.index
    ]
    assert forecasts.predicted_days.to_numpy() == approx(
        data.linear_outputs(REFERENCE_REGRESSORS["gap_ridge"], scaled)
    )


def test_model_selection_matches_reference_cross_validation(spark, odd_shop, store):
    data = expected_gaps(odd_shop)
    pdf = (
        run_sql(features_sql.GAP_TRAINING_ROWS, odd_shop)
        .to_pandas()
        .sort_values("order_id", ignore_index=True)
    )
    train, test = (pdf[data.rows.split == split] for split in ("train", "test"))
    folds = np.array(
        [
            int(md5(f"42:{user_id}".encode()).hexdigest()[-8:], 16) % 5
            for user_id in train.user_id
        ]
    )

    def compute_errors(model, hyperparameter, train_pdf, eval_pdf):
        mean = train_pdf[USER_FEATURES].mean()
        std = train_pdf[USER_FEATURES].std(ddof=0)
        x, x_eval = (
            ((subset[USER_FEATURES] - mean) / std).fillna(0).to_numpy()
            for subset in (train_pdf, eval_pdf)
        )
        y = train_pdf[GAP_COLUMN].to_numpy()
        if model == "gap_ridge":
            return (
                brute_force.with_intercept(x_eval)
                @ brute_force.fit_ridge(x, y, hyperparameter)
                - eval_pdf[GAP_COLUMN]
            )
        return (
            y[brute_force.find_neighbours(x_eval, x, hyperparameter)[0]].mean(axis=1)
            - eval_pdf[GAP_COLUMN]
        )

    def compute_rmse(errors):
        return np.sqrt(np.mean(np.concatenate(errors) ** 2))

    splits = [(train[folds != fold], train[folds == fold]) for fold in set(folds)]
    expected = {
        key: compute_rmse([compute_errors(*key, *split) for split in splits])
        for key in gaps.CANDIDATES
    }
    best = min(expected, key=expected.get)
    report = gaps.gap_model_selection(spark, odd_shop, store.root).collect()
    assert {row[:2]: row.cv_rmse for row in report} == approx(expected)
    (selected,) = (row for row in report if row.chosen)
    assert selected[:2] == best and selected.test_rmse == approx(
        compute_rmse([compute_errors(*best, train, test)])
    )
    assert store.versions("models/gap_selected")


def test_no_model_is_selected_with_fewer_than_two_folds(spark, empty_shop):
    assert [
        row[2:] for row in gaps.gap_model_selection(spark, empty_shop).collect()
    ] == [(None, False, None)] * 6


def test_kernels_are_compared_on_held_out_users(spark, medium_shop):
    r2 = {
        row.model: row.r2
        for row in gaps.gap_kernel_comparison(spark, medium_shop).collect()
    }
    assert (
        set(r2) == {"rbf", "linear", "poly", "sigmoid"}
        and min(r2["rbf"], r2["linear"]) >= 0.2
    )


def test_comparisons_list_every_model_on_empty_input(spark, empty_shop):
    assert [
        row.n_train
        for row in gaps.gap_regressor_comparison(spark, empty_shop).collect()
    ] == [0] * 10
    assert [
        row.f1
        for row in reorders.reorder_classifier_comparison(spark, empty_shop).collect()
    ] == [0] * 9
