"""Batch scoring and model evaluation jobs.

Each job loads the model saved in `output_dir` for the current input and settings, and fits one only if none exists. If
`model_dir` is given, the latest model in that output directory is used instead, regardless of its training data.
"""

from collections.abc import Mapping, Sequence

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartloom.functions.rows import reindex_by_names, union_all
from cartloom.operators import metrics
from cartloom.operators.features import feature_matrix, user_features
from cartloom.operators.labels import LABEL, PAIR_KEYS, candidate_pairs
from cartloom.plans.gaps import REGRESSORS
from cartloom.plans.reorders import CLASSIFIERS
from cartloom.plans.workspace import Workspace
from cartloom.sources.deliveries import apply_deliveries
from cartloom.sources.schemas import GAP_COLUMN
from cartloom.sources.store import Store, materialize
from cartloom.sources.tables import BasketTables, read_delivered_lines


def score_withheld_baskets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    **settings,
) -> DataFrame:
    """Write the saved logistic model's predictions for the test orders, whose lines are withheld."""
    workspace = Workspace.lasting(spark, data_dir, output_dir, **settings)
    # Materialize so Spark knows the size and can broadcast if small. Otherwise the join shuffles scores, not features.
    test_orders = materialize(
        workspace.tables.orders.filter(F.col("eval_set") == "test").select(
            "order_id", "user_id"
        )
    )
    scored_df = _model(workspace, "reorder_logistic", model_dir).transform(
        workspace.reorder_matrix()
    )
    predictions = scored_df.join(test_orders, "user_id").select(
        "order_id", "product_id", "user_id", "score", "prediction"
    )
    return workspace.store.write("withheld_predictions", predictions)


def score_after_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    **settings,
) -> DataFrame:
    """Apply the CSV deliveries to the six tables, then score all user-product pairs with the pre-update model.

    Updated tables and quarantined rows are written to `<output_dir>/updated`, which other jobs can use as `data_dir`.
    """
    workspace = Workspace.lasting(spark, data_dir, output_dir, **settings)
    updated_store = Store(spark, workspace.store.path("updated"))
    tables = apply_deliveries(
        workspace.tables.named(), read_delivered_lines(spark, data_dir), updated_store
    ).tables
    features_df = updated_store.write(
        "reorder_features", feature_matrix(BasketTables.of(tables))
    )

    unscaled = F.struct(
        LABEL, "user_total_orders", "product_users", "up_purchase_count"
    )
    scored_df = _model(workspace, "reorder_logistic", model_dir).transform(
        features_df.withColumn("unscaled", unscaled)
    )
    # If the model was fitted on these tables, its stored feature matrix already contains their pairs.
    existing_pairs = (
        candidate_pairs(workspace.tables)
        if model_dir
        else workspace.reorder_matrix().select(PAIR_KEYS)
    )
    flagged_df = scored_df.join(
        existing_pairs.withColumn("new_pair", F.lit(False)), PAIR_KEYS, "left"
    ).fillna(True, ["new_pair"])
    predictions = flagged_df.select(
        *PAIR_KEYS, "new_pair", "unscaled.*", "score", "prediction"
    )
    return workspace.store.write("predictions_after_deliveries", predictions)


def forecast_next_order_gap(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    **settings,
) -> DataFrame:
    """Write the saved ridge model's forecast for every user with an order history, labelled or not."""
    workspace = Workspace.lasting(spark, data_dir, output_dir, **settings)
    features_df = user_features(workspace.tables.prior_lines, workspace.tables.orders)
    forecasts = (
        _model(workspace, "gap_ridge", model_dir)
        .transform(features_df)
        .withColumnRenamed("prediction", "predicted_days")
    )
    user_splits = workspace.gap_dataset().rows.select("user_id", "split").distinct()
    forecasts = forecasts.join(user_splits, "user_id", "left").fillna(
        "unlabelled", ["split"]
    )
    return workspace.store.write(
        "gap_forecasts", forecasts.select("user_id", "split", "predicted_days")
    )


def evaluate_stored_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    classifiers: Mapping[str, Transformer] | None = None,
    regressors: Mapping[str, Transformer] | None = None,
    **settings,
) -> DataFrame:
    """Evaluate the two saved ridge models, and any external models, on the test split of the stored datasets.

    `classifiers` and `regressors` accept any transformers that add a `prediction` column to preprocessed rows.
    `classifiers` defaults to three rule-based baselines. Each model's predictions are written to `predictions/<model>`.
    """
    workspace = Workspace.lasting(spark, data_dir, output_dir, **settings)
    reorder_dataset = workspace.reorder_dataset()
    gap_dataset = workspace.gap_dataset()
    ridge_models = {
        name: {name: _model(workspace, name).stages[-1]}
        for name in ("reorder_ridge", "gap_ridge")
    }
    classifiers = ridge_models["reorder_ridge"] | dict(
        _build_rule_based_models(reorder_dataset.features)
        if classifiers is None
        else classifiers
    )
    regressors = ridge_models["gap_ridge"] | dict(regressors or {})

    def write_predictions(
        outputs: Mapping[str, DataFrame], columns: Sequence[str]
    ) -> DataFrame:
        written = workspace.store.write_all(
            {f"predictions/{name}": df.select(*columns) for name, df in outputs.items()}
        )
        return union_all(
            df.withColumn("model", F.lit(name))
            for name, df in zip(outputs, written.values())
        )

    classifier_outputs = {
        name: metrics.score_predictions(model, reorder_dataset.test)
        for name, model in classifiers.items()
    }
    classifier_metrics = metrics.classification_metrics(
        write_predictions(
            classifier_outputs, [*PAIR_KEYS, LABEL, "score", "prediction"]
        ),
        LABEL,
        ["model"],
    )
    regressor_outputs = {
        name: model.transform(gap_dataset.test) for name, model in regressors.items()
    }
    regressor_metrics = metrics.regression_metrics(
        write_predictions(regressor_outputs, ["order_id", GAP_COLUMN, "prediction"]),
        GAP_COLUMN,
        ["model"],
        workspace.settings.tolerance_days,
    )
    classifier_metrics = reindex_by_names(
        "model", classifiers, classifier_metrics
    ).fillna(0, metrics.CONFUSION_RATES)
    regressor_metrics = reindex_by_names(
        "model", regressors, regressor_metrics
    ).withColumnRenamed("accuracy", "test_accuracy")
    metric_dfs = [
        classifier_metrics.unpivot(
            "model", metrics.CLASSIFICATION_METRICS, "measure", "figure"
        ),
        regressor_metrics.unpivot(
            "model", [*metrics.ERROR_METRICS, "test_accuracy"], "measure", "figure"
        ),
    ]
    return workspace.store.write("model_evaluation", union_all(metric_dfs))


def _model(
    workspace: Workspace, name: str, model_dir: str | None = None
) -> PipelineModel:
    if model_dir:
        return Store(workspace.spark, model_dir).load_model(f"models/{name}")
    if name in CLASSIFIERS:
        return workspace.stored_model(
            name, CLASSIFIERS[name], workspace.reorder_dataset
        )
    return workspace.stored_model(name, REGRESSORS[name], workspace.gap_dataset)


def _build_rule_based_models(features: Sequence[str]) -> dict[str, Transformer]:
    """Build three frequency/recency baselines: label only, label and margin, and label, margin and probability."""
    rule_features = ("up_purchase_count", "up_orders_since_last_purchase")
    frequency, recency = (name if name in features else "0" for name in rule_features)
    margin_sql = f"({frequency} - {recency} - 1D)"
    label_sql = f"int({margin_sql} > 0) AS prediction"
    label_and_margin_sql = f"{label_sql}, {margin_sql} AS rawPrediction"
    projections = {
        "outside_label": label_sql,
        "outside_margin": label_and_margin_sql,
        "outside_probability": f"{label_and_margin_sql}, least(greatest(({margin_sql} + 1) / 2, 0), 1) AS probability",
    }
    return {
        name: SQLTransformer(statement=f"SELECT *, {projection} FROM __THIS__")
        for name, projection in projections.items()
    }
