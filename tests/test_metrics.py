import numpy as np
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pytest import approx

from cartloom.operators import metrics
from tests import brute_force
from tests.support import (
    collect_sorted_rows,
    session_settings,
    create_indexed_df,
    collect_column,
)


def test_tied_scores_share_a_threshold(spark):
    scored_df = create_indexed_df(
        spark,
        score=[0.9, 0.8, 0.8, 0.4, 0.3, 0.1],
        y=[1, 0, 1, 0, 1, 0],
        prediction=[1, 1, 1, 0, 0, 0],
    )
    (actual,) = collect_sorted_rows(metrics.classification_metrics(scored_df, "y"))
    assert actual == approx((2, 1, 1, 2, *[2 / 3] * 4, 13 / 18, 34 / 45))


def test_single_class_gives_null_ranking_metrics_and_zero_division_gives_zero(spark):
    scored_df = create_indexed_df(spark, score=[0.1, 0.2], y=[0, 0], prediction=[0, 0])
    assert collect_sorted_rows(metrics.classification_metrics(scored_df, "y")) == [
        (0, 0, 0, 2, 1, 0, 0, 0, None, None)
    ]


def test_cumulative_sums_span_range_partitions_including_null_group(spark):
    rng = np.random.default_rng(0)
    groups = rng.choice(np.array(["hot", "hot", "hot", "rare", None]), 6000)
    scores = np.where(rng.random(6000) < 1 / 3, 0.5, rng.normal(size=6000).round(3))
    labels = (rng.random(6000) < brute_force.sigmoid(scores - 1)).astype(int)
    scored_df = create_indexed_df(spark, group=groups, score=scores, y=labels)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result = metrics.ranking_metrics(scored_df, "y", ["group"]).collect()
    assert len(result) == 3
    for row in result:
        mask = groups == row.group
        assert row.roc_auc == approx(
            brute_force.roc_auc(labels[mask], scores[mask]), abs=1e-12
        )
        assert row.avg_precision == approx(
            brute_force.average_precision(labels[mask], scores[mask]), abs=1e-12
        )


def test_external_classifier_score_falls_back_from_probability_to_margin_to_prediction(
    spark,
):
    df = VectorAssembler(inputCols=["id"], outputCol="features").transform(
        create_indexed_df(spark, label=[0, 0, 1, 0, 1, 1])
    )
    rule_model = SQLTransformer(
        statement="SELECT *, int(id > 2) AS prediction FROM __THIS__"
    )
    probabilities, margins, predictions = (
        collect_column(
            metrics.score_predictions(model, df).select("id", "score"), "score"
        )
        for model in (
            LogisticRegression(maxIter=3).fit(df),
            LinearSVC(maxIter=3).fit(df),
            rule_model,
        )
    )
    assert (
        probabilities == sorted(probabilities)
        and 0 < probabilities[0] < 0.5 < probabilities[-1] < 1
    )
    assert margins == sorted(margins) and margins[0] < 0 < margins[-1]
    assert predictions == [0, 0, 0, 1, 1, 1]


def test_error_equal_to_tolerance_counts_as_hit(spark):
    predictions_df = create_indexed_df(
        spark, y=[10, 3, 7, 20], prediction=[7, 4, 7, 14]
    )
    assert collect_sorted_rows(metrics.regression_metrics(predictions_df, "y")) == [
        approx((4, 11.5, 11.5**0.5, 2.5, 56 / 79, 3, 0.75))
    ]


def test_r2_of_a_constant_label(spark):
    predictions_df = create_indexed_df(
        spark, model=list("aaabbb"), y=[0.1] * 6, prediction=[0.1] * 5 + [0.2]
    )
    assert collect_sorted_rows(
        metrics.regression_metrics(predictions_df, "y", ["model"]).select("model", "r2")
    ) == [("a", 1), ("b", 0)]
