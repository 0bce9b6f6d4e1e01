"""Jobs that predict the order gap: the number of days until a user's next order.

Each single-model job fits on the training users, saves the model and its scaler under `models/<job name>`, and returns
predictions for all labelled orders in both the training and test sets. All jobs accept the fields of
`workspace.Settings` as keyword arguments, and reuse the dataset cached in `output_dir` if the input and settings match.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartloom.functions.arithmetic import TIE_DECIMALS
from cartloom.functions.rows import reindex_by_names, create_small_dataframe
from cartloom.models.base import Regressor
from cartloom.models.boosting import BoostedRegressor
from cartloom.models.datasets import cross_validated_predictions
from cartloom.models.kernels import KERNELS
from cartloom.models.knn import NeighboursRegressor
from cartloom.models.linear import ElasticNetRegressor, LeastSquaresRegressor
from cartloom.models.svm import KernelSvmRegressor, LinearSvmRegressor
from cartloom.models.trees import ForestRegressor, TreeRegressor
from cartloom.operators.features import USER_FEATURES
from cartloom.operators.metrics import ERROR_METRICS, regression_metrics
from cartloom.operators.sampling import TEST, TRAIN, assign_fold, in_split
from cartloom.plans.workspace import Workspace
from cartloom.sources.schemas import GAP_COLUMN
from cartloom.sources.store import materialize

SQUARED_ERROR_REGRESSORS = {
    "gap_least_squares": LeastSquaresRegressor(),
    "gap_lasso": ElasticNetRegressor(alpha=0.01, l1_ratio=1.0),
    "gap_ridge": LeastSquaresRegressor(alpha=10.0),
    "gap_elastic_net": ElasticNetRegressor(alpha=0.01, l1_ratio=0.5),
}
COMPARED_REGRESSORS = SQUARED_ERROR_REGRESSORS | {
    "gap_linear_svm": LinearSvmRegressor(C=1.0, epsilon=0.05, max_iter=1000),
    "gap_kernel_svm": KernelSvmRegressor(
        C=1.0, epsilon=0.1, kernel="rbf", max_iter=5000
    ),
    "gap_knn": NeighboursRegressor(k=9),
    "gap_decision_tree": TreeRegressor(max_depth=10),
    "gap_random_forest": ForestRegressor(n_trees=150, max_depth=15, min_leaf_rows=10),
    "gap_boosted_trees": BoostedRegressor(n_trees=500, max_depth=10, learning_rate=0.1),
}
REGRESSORS = COMPARED_REGRESSORS | {
    "gap_leaf_limited_boosting": BoostedRegressor(
        n_trees=300, max_depth=10, max_leaves=30, learning_rate=0.05
    ),
}

# Cross-validation candidates, keyed by model name and hyperparameter value.
CANDIDATES = {
    ("gap_ridge", alpha): LeastSquaresRegressor(alpha=alpha) for alpha in (1, 10, 100)
}
CANDIDATES |= {("gap_knn", k): NeighboursRegressor(k=k) for k in (3, 9, 27)}
N_FOLDS = 5

REGRESSOR_METRICS = [*ERROR_METRICS, "train_accuracy", "test_accuracy"]


def gap_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **settings
) -> DataFrame:
    """Write the training and test sets, holding out 25% of users, and save the fitted scaler."""
    dataset = Workspace(spark, data_dir, output_dir, **settings).gap_dataset()
    return dataset.rows.select(
        "order_id", "user_id", "split", *USER_FEATURES, GAP_COLUMN
    )


def gap_regressor_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **settings
) -> DataFrame:
    """Train ten regressors on the same dataset and write their error metrics and accuracy within three days."""
    return compare_regressors(Workspace(spark, data_dir, output_dir, **settings))


def gap_kernel_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **settings
) -> DataFrame:
    """Train an SVM regressor with each of the four kernels and write error metrics and accuracy within three days."""
    estimator = REGRESSORS["gap_kernel_svm"]
    estimators = {
        kernel: estimator.copy({estimator.kernel: kernel}) for kernel in KERNELS
    }
    return compare_regressors(
        Workspace(spark, data_dir, output_dir, **settings),
        estimators,
        "kernel_comparison",
    )


def gap_model_coefficients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **settings
) -> DataFrame:
    """Return the coefficients of the four squared-error models, in days, to show the effect of regularisation."""
    dataset = Workspace(spark, data_dir, output_dir, **settings).gap_dataset()
    return dataset.coefficients(SQUARED_ERROR_REGRESSORS)


def gap_least_squares(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **settings
) -> DataFrame:
    """Predict the order gap with ordinary least squares."""
    return _predict_labelled_orders(
        Workspace(spark, data_dir, output_dir, **settings), "gap_least_squares"
    )


def gap_lasso(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **settings
) -> DataFrame:
    """Predict the order gap with lasso (L1-regularised) regression."""
    return _predict_labelled_orders(
        Workspace(spark, data_dir, output_dir, **settings), "gap_lasso"
    )


def gap_ridge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **settings
) -> DataFrame:
    """Predict the order gap with ridge regression."""
    return _predict_labelled_orders(
        Workspace(spark, data_dir, output_dir, **settings), "gap_ridge"
    )


def gap_elastic_net(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **settings
) -> DataFrame:
    """Predict the order gap with elastic net regression, which combines L1 and L2 penalties."""
    return _predict_labelled_orders(
        Workspace(spark, data_dir, output_dir, **settings), "gap_elastic_net"
    )


def gap_linear_svm(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **settings
) -> DataFrame:
    """Predict the order gap with linear support vector regression, which is robust to very long gaps."""
    return _predict_labelled_orders(
        Workspace(spark, data_dir, output_dir, **settings), "gap_linear_svm"
    )


def gap_kernel_svm(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **settings
) -> DataFrame:
    """Predict the order gap with RBF-kernel support vector regression."""
    return _predict_labelled_orders(
        Workspace(spark, data_dir, output_dir, **settings), "gap_kernel_svm"
    )


def gap_knn(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **settings
) -> DataFrame:
    """Predict the order gap as the mean over the nine nearest training rows, using exact k-NN search."""
    return _predict_labelled_orders(
        Workspace(spark, data_dir, output_dir, **settings), "gap_knn"
    )


def gap_decision_tree(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **settings
) -> DataFrame:
    """Predict the order gap with a single regression tree."""
    return _predict_labelled_orders(
        Workspace(spark, data_dir, output_dir, **settings), "gap_decision_tree"
    )


def gap_random_forest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **settings
) -> DataFrame:
    """Predict the order gap with a random forest of 150 trees."""
    return _predict_labelled_orders(
        Workspace(spark, data_dir, output_dir, **settings), "gap_random_forest"
    )


def gap_boosted_trees(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **settings
) -> DataFrame:
    """Predict the order gap with 500 gradient-boosted trees."""
    return _predict_labelled_orders(
        Workspace(spark, data_dir, output_dir, **settings), "gap_boosted_trees"
    )


def gap_leaf_limited_boosting(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **settings
) -> DataFrame:
    """Predict the order gap with 300 gradient-boosted trees of at most 30 leaves each."""
    return _predict_labelled_orders(
        Workspace(spark, data_dir, output_dir, **settings), "gap_leaf_limited_boosting"
    )


def gap_model_selection(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **settings
) -> DataFrame:
    """Cross-validate ridge and k-NN models on the training users, then evaluate the best one once on the test set.

    RMSE is compared to nine decimal places, with ties broken by candidate order. The best model is refitted on the full
    training set and saved as `models/gap_selected`. With fewer than two non-empty folds, no model is evaluated or
    selected.
    """
    workspace = Workspace(spark, data_dir, output_dir, **settings)
    dataset = workspace.gap_dataset()
    train_df = workspace.gap_rows().join(dataset.train, "order_id", "left_semi")
    train_df = materialize(
        train_df.withColumn("fold", assign_fold(N_FOLDS, workspace.settings.seed))
    )
    estimators = {
        f"{model} {param_value}": estimator
        for (model, param_value), estimator in CANDIDATES.items()
    }

    cv_rmse, test_rmse = {}, {}
    if train_df.select("fold").distinct().count() > 1:
        predictions = cross_validated_predictions(
            train_df, dataset.keys, USER_FEATURES, GAP_COLUMN, estimators
        )
        cv_rmse = dict(
            regression_metrics(predictions, GAP_COLUMN, by=["model"])
            .select("model", "rmse")
            .collect()
        )
        best_name = min(estimators, key=lambda name: round(cv_rmse[name], TIE_DECIMALS))
        best_model = workspace.fit("gap_selected", estimators[best_name], dataset)
        test_rmse[best_name] = (
            regression_metrics(best_model.transform(dataset.test), GAP_COLUMN)
            .first()
            .rmse
        )
    rows = [
        (*candidate, cv_rmse.get(name), name in test_rmse, test_rmse.get(name))
        for candidate, name in zip(CANDIDATES, estimators, strict=True)
    ]
    report = create_small_dataframe(
        spark,
        rows,
        "model string, setting int, cv_rmse double, chosen boolean, test_rmse double",
    )
    return workspace.store.write("gap_model_selection", report)


def compare_regressors(
    workspace: Workspace,
    estimators: Mapping[str, Regressor] = COMPARED_REGRESSORS,
    table: str = "regressor_comparison",
) -> DataFrame:
    """Write one row per regressor with the dataset sizes, test error metrics, and training and test accuracy."""
    dataset = workspace.gap_dataset()
    predictions = dataset.predictions(estimators, dataset.rows)
    by_split = regression_metrics(
        predictions,
        dataset.label,
        ["model", "split"],
        workspace.settings.tolerance_days,
    )
    metrics = by_split.groupBy("model").agg(
        *[
            F.max(F.when(in_split(TEST), F.col(name))).alias(name)
            for name in ERROR_METRICS
        ],
        *[
            F.max(F.when(in_split(split), F.col("accuracy"))).alias(f"{split}_accuracy")
            for split in (TRAIN, TEST)
        ],
    )
    comparison = reindex_by_names("model", estimators, metrics)
    return workspace.store.write(
        table, comparison.select("model", *dataset.size_columns(), *REGRESSOR_METRICS)
    )


def _predict_labelled_orders(workspace: Workspace, model_name: str) -> DataFrame:
    dataset = workspace.gap_dataset()
    model = workspace.fit(model_name, REGRESSORS[model_name], dataset)
    return model.transform(dataset.rows).select(
        "order_id", "user_id", "split", GAP_COLUMN, "prediction"
    )
