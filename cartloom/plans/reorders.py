"""Jobs that predict which products a user will reorder.

Each single-model job fits on the training users, saves the model with its feature selection and scaling stages under
`models/<job name>`, and returns a score and prediction for every user-product pair in the test set. All jobs accept the
fields of `workspace.Settings` as keyword arguments, and reuse the dataset cached in `output_dir` if the input and
settings match.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartloom.functions.arithmetic import double
from cartloom.functions.rows import (
    reindex_by_names,
    make_struct,
    create_small_dataframe,
)
from cartloom.models.base import Classifier
from cartloom.models.boosting import BoostedClassifier
from cartloom.models.knn import APPROXIMATE_RADIUS_FACTOR, NeighboursClassifier
from cartloom.models.linear import LogisticClassifier, RidgeClassifier
from cartloom.models.svm import KernelSvmClassifier, LinearSvmClassifier
from cartloom.models.trees import ForestClassifier, TreeClassifier
from cartloom.operators.features import REORDER_FEATURES
from cartloom.operators.labels import LABEL, PAIR_KEYS
from cartloom.operators.metrics import (
    CLASSIFICATION_METRICS,
    CONFUSION_RATES,
    classification_metrics,
)
from cartloom.operators.neighbours import nearest_neighbours
from cartloom.plans.workspace import Workspace

N_NEIGHBOURS = 9

LINEAR_CLASSIFIERS = {
    "reorder_logistic": LogisticClassifier(C=1.0, max_iter=200),
    "reorder_lasso": LogisticClassifier.lasso(alpha=0.1),
    "reorder_ridge": RidgeClassifier(alpha=10.0),
    "reorder_linear_svm": LinearSvmClassifier(C=1.0, max_iter=1000),
}
CLASSIFIERS = LINEAR_CLASSIFIERS | {
    "reorder_kernel_svm": KernelSvmClassifier(C=1.0, kernel="rbf", max_iter=5000),
    "reorder_knn": NeighboursClassifier(k=N_NEIGHBOURS),
    "reorder_decision_tree": TreeClassifier(max_depth=10),
    "reorder_random_forest": ForestClassifier(
        n_trees=100, max_depth=15, min_leaf_rows=5
    ),
    "reorder_boosted_trees": BoostedClassifier(
        n_trees=500, max_depth=10, learning_rate=0.1
    ),
    "reorder_leaf_limited_boosting": BoostedClassifier(
        n_trees=300, max_depth=10, max_leaves=30, learning_rate=0.05
    ),
}

# One boosting variant and approximate k-NN are sufficient for the comparison.
COMPARED_CLASSIFIERS = {
    name: model
    for name, model in CLASSIFIERS.items()
    if name != "reorder_leaf_limited_boosting"
}
COMPARED_CLASSIFIERS["reorder_knn"] = NeighboursClassifier(
    k=N_NEIGHBOURS, reach=APPROXIMATE_RADIUS_FACTOR
)


def reorder_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **settings
) -> DataFrame:
    """Write the training and test sets: hold out 25% of users, drop collinear features, and standardise the rest.

    Also saves the fitted preprocessing stages and the feature selection results. Dropped features are returned as null
    columns so that the output schema does not depend on the data.
    """
    workspace = Workspace(spark, data_dir, output_dir, **settings)
    dataset = workspace.reorder_dataset()
    selection = [(name, name in dataset.features) for name in REORDER_FEATURES]
    workspace.store.write(
        "reorder_feature_selection",
        create_small_dataframe(spark, selection, "feature string, kept boolean"),
    )
    features = [
        name if is_selected else double(None).alias(name)
        for name, is_selected in selection
    ]
    return dataset.rows.select(*PAIR_KEYS, "split", LABEL, *features)


def reorder_classifier_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **settings
) -> DataFrame:
    """Train nine classifiers on the same dataset and write their test set metrics."""
    return compare_classifiers(Workspace(spark, data_dir, output_dir, **settings))


def reorder_model_coefficients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **settings
) -> DataFrame:
    """Return the four linear classifiers' coefficients on the scaled features. Positive values favour a reorder."""
    dataset = Workspace(spark, data_dir, output_dir, **settings).reorder_dataset()
    return dataset.coefficients(LINEAR_CLASSIFIERS)


def reorder_logistic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **settings
) -> DataFrame:
    """Predict reorders with class-balanced logistic regression."""
    return _score_test_users(
        Workspace(spark, data_dir, output_dir, **settings), "reorder_logistic"
    )


def reorder_lasso(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **settings
) -> DataFrame:
    """Predict reorders with class-balanced, L1-regularised logistic regression."""
    return _score_test_users(
        Workspace(spark, data_dir, output_dir, **settings), "reorder_lasso"
    )


def reorder_ridge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **settings
) -> DataFrame:
    """Predict reorders with ridge regression on labels encoded as +1 and -1."""
    return _score_test_users(
        Workspace(spark, data_dir, output_dir, **settings), "reorder_ridge"
    )


def reorder_linear_svm(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **settings
) -> DataFrame:
    """Predict reorders with a class-balanced linear support vector machine."""
    return _score_test_users(
        Workspace(spark, data_dir, output_dir, **settings), "reorder_linear_svm"
    )


def reorder_kernel_svm(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **settings
) -> DataFrame:
    """Predict reorders and their probabilities with a class-balanced RBF-kernel support vector machine."""
    return _score_test_users(
        Workspace(spark, data_dir, output_dir, **settings), "reorder_kernel_svm"
    )


def reorder_knn(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **settings
) -> DataFrame:
    """Predict reorders by majority vote of the nine nearest training pairs, using exact k-NN search."""
    return _score_test_users(
        Workspace(spark, data_dir, output_dir, **settings), "reorder_knn"
    )


def reorder_decision_tree(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **settings
) -> DataFrame:
    """Predict reorders with a single class-balanced decision tree."""
    return _score_test_users(
        Workspace(spark, data_dir, output_dir, **settings), "reorder_decision_tree"
    )


def reorder_random_forest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **settings
) -> DataFrame:
    """Predict reorders with a class-balanced random forest of 100 trees."""
    return _score_test_users(
        Workspace(spark, data_dir, output_dir, **settings), "reorder_random_forest"
    )


def reorder_boosted_trees(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **settings
) -> DataFrame:
    """Predict reorders with 500 gradient-boosted trees."""
    return _score_test_users(
        Workspace(spark, data_dir, output_dir, **settings), "reorder_boosted_trees"
    )


def reorder_leaf_limited_boosting(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **settings
) -> DataFrame:
    """Predict reorders with 300 gradient-boosted trees of at most 30 leaves each."""
    return _score_test_users(
        Workspace(spark, data_dir, output_dir, **settings),
        "reorder_leaf_limited_boosting",
    )


def approx_nearest_neighbours(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **settings
) -> DataFrame:
    """Find each test pair's nine approximate nearest neighbours in the training set, trading some recall for speed."""
    dataset = Workspace(spark, data_dir, output_dir, **settings).reorder_dataset()
    candidates = dataset.train.select(*PAIR_KEYS, LABEL, *dataset.features)
    knn_df = nearest_neighbours(
        dataset.test,
        candidates,
        dataset.features,
        N_NEIGHBOURS,
        APPROXIMATE_RADIUS_FACTOR,
    )
    distance_first = F.transform(
        "neighbours", lambda x: make_struct(distance=x["distance"], point=x["point"])
    )
    return knn_df.select(
        *PAIR_KEYS,
        F.posexplode(F.sort_array(distance_first)).alias("position", "neighbour"),
    ).select(
        *PAIR_KEYS,
        (F.col("position") + 1).alias("neighbour_rank"),
        *[
            F.col(f"neighbour.point.{name}").alias(f"neighbour_{name}")
            for name in (*PAIR_KEYS, LABEL)
        ],
        "neighbour.distance",
    )


def compare_classifiers(
    workspace: Workspace, estimators: Mapping[str, Classifier] = COMPARED_CLASSIFIERS
) -> DataFrame:
    """Write one row per classifier with the dataset sizes and test set metrics."""
    dataset = workspace.reorder_dataset()
    metrics = classification_metrics(
        dataset.predictions(estimators, dataset.test), dataset.label, by=["model"]
    )
    all_model_metrics = reindex_by_names("model", estimators, metrics).fillna(
        0, ["tp", "fn", *CONFUSION_RATES]
    )
    comparison = all_model_metrics.select(
        "model",
        *dataset.size_columns(),
        (F.col("tp") + F.col("fn")).alias("n_test_positive"),
        F.lit(len(dataset.features)).alias("n_features"),
        *CLASSIFICATION_METRICS,
    )
    return workspace.store.write("classifier_comparison", comparison)


def _score_test_users(workspace: Workspace, model_name: str) -> DataFrame:
    dataset = workspace.reorder_dataset()
    model = workspace.fit(model_name, CLASSIFIERS[model_name], dataset)
    return model.transform(dataset.test).select(
        *PAIR_KEYS, LABEL, "score", "prediction"
    )
