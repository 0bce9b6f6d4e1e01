"""Exact evaluation metrics for predictions, over a whole table or per group.

MLlib's evaluators bin the scores, interpolate the precision curve and evaluate one model at a time. These metrics are
plain aggregates over the `score` and `prediction` columns, so many models or segments can be evaluated in one pass.
"""

from collections.abc import Sequence

from pyspark.ml import Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartloom.functions.arithmetic import TIE_DECIMALS, ratio_or_zero, total
from cartloom.functions.columns import explode_numeric_columns
from cartloom.functions.rows import create_small_dataframe
from cartloom.sources.store import materialize

CONFUSION_RATES = ["accuracy", "precision", "recall", "f1"]
CLASSIFICATION_METRICS = [*CONFUSION_RATES, "roc_auc", "avg_precision"]
ERROR_METRICS = ["mse", "rmse", "mae", "r2"]
TOLERANCE_DAYS = 3


def score_predictions(model: Transformer, df: DataFrame) -> DataFrame:
    """Apply a classifier, adding `score` if absent from the probability of label 1, else the margin or prediction."""
    predictions = model.transform(df)
    if "score" in predictions.columns:
        return predictions
    score_col = next(
        name
        for name in ("probability", "rawPrediction", "prediction")
        if name in predictions.columns
    )
    is_vector = isinstance(predictions.schema[score_col].dataType, VectorUDT)
    return predictions.withColumn(
        "score",
        (
            vector_to_array(F.col(score_col))[1]
            if is_vector
            else F.col(score_col).cast("double")
        ),
    )


def classification_metrics(
    scored: DataFrame, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the confusion matrix counts and `CLASSIFICATION_METRICS`, with label 1 as the positive class."""
    actual = F.col(label) == 1
    predicted = F.col("prediction") == 1
    outcomes = {
        "tp": actual & predicted,
        "fp": ~actual & predicted,
        "fn": actual & ~predicted,
        "tn": ~actual & ~predicted,
    }
    curve = _cumulative_counts_by_score(
        scored,
        label,
        by,
        [F.count_if(cond).alias(name) for name, cond in outcomes.items()],
    )
    summary = curve.groupBy(*by).agg(
        *[total(name).alias(name) for name in outcomes], *_ranking_metric_exprs()
    )
    return with_confusion_rates(summary).select(*by, *outcomes, *CLASSIFICATION_METRICS)


def ranking_metrics(scored: DataFrame, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute class counts, `roc_auc` (ties count half) and `avg_precision`. Metrics are null if a class is absent."""
    counts = [
        total("positives").alias("n_positive"),
        total("negatives").alias("n_negative"),
    ]
    return (
        _cumulative_counts_by_score(scored, label, by)
        .groupBy(*by)
        .agg(*counts, *_ranking_metric_exprs())
    )


def feature_auc(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Compute class counts and `roc_auc` per feature, using its value as the score and skipping missing values."""
    # Avoid `round`, which converts every value to BigDecimal. Integers are not scaled: large ones could lose precision.
    value, scale = F.col("value"), 10.0**TIE_DECIMALS
    score = F.when(value == F.rint(value), value).otherwise(
        F.rint(value * scale) / scale
    )
    unpivoted = df.select(label, explode_numeric_columns(features))
    metrics = ranking_metrics(
        unpivoted.filter(value.isNotNull()).withColumn("score", score),
        label,
        by=["index"],
    )
    feature_names = create_small_dataframe(
        df.sparkSession, enumerate(features), "index int, feature string"
    )
    feature_metrics = feature_names.join(metrics, "index", "left").fillna(
        0, ["n_positive", "n_negative"]
    )
    return feature_metrics.select("feature", "n_positive", "n_negative", "roc_auc")


def with_confusion_rates(counts: DataFrame) -> DataFrame:
    """Add accuracy, precision, recall and f1, computed from tp, fp, fn and tn. A zero denominator gives 0."""
    tp, fp, fn, tn = map(F.col, ("tp", "fp", "fn", "tn"))
    return counts.withColumns(
        {
            "accuracy": ratio_or_zero(tp + tn, tp + fp + fn + tn),
            "precision": ratio_or_zero(tp, tp + fp),
            "recall": ratio_or_zero(tp, tp + fn),
            "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
        }
    )


def regression_metrics(
    predictions: DataFrame,
    label: str,
    by: Sequence[str] = (),
    tolerance: float = TOLERANCE_DAYS,
) -> DataFrame:
    """Compute `n_rows`, `ERROR_METRICS`, and the count (`n_within`) and rate (`accuracy`) of errors up to `tolerance`.

    With a constant label, r2 is 1 for a perfect fit and 0 otherwise. The metrics are null for empty input.
    """
    error = F.abs(F.col("prediction").cast("double") - F.col(label))
    mse = F.avg(error * error)
    n_within = F.count_if(error <= tolerance)
    raw_r2 = 1 - F.try_divide(mse, F.var_pop(label))
    r2 = F.when(F.min(label) < F.max(label), raw_r2).otherwise(
        (mse == 0).cast("double")
    )
    return predictions.groupBy(*by).agg(
        F.count("*").alias("n_rows"),
        mse.alias("mse"),
        F.sqrt(mse).alias("rmse"),
        F.avg(error).alias("mae"),
        r2.alias("r2"),
        n_within.alias("n_within"),
        F.try_divide(n_within, F.count("*")).alias("accuracy"),
    )


def _cumulative_counts_by_score(
    scored: DataFrame, label: str, by: Sequence[str], extra_aggs: Sequence[Column] = ()
) -> DataFrame:
    """Count positives and negatives per distinct score, with cumulative counts (`*_so_far`) at or above that score.

    A cumulative sum over a whole group would run in a single task. Instead, the distinct scores are range-partitioned,
    summed within each partition, and offset by the totals of the preceding partitions.
    """
    classes = {"positives": F.col(label) == 1, "negatives": F.col(label) != 1}
    class_counts = [F.count_if(cond).alias(name) for name, cond in classes.items()]
    counts = scored.groupBy(*by, "score").agg(*class_counts, *extra_aggs)
    # Range boundaries are sampled, so materialize to ensure both sides of the join below see the same partitions.
    ranges = materialize(
        counts.repartitionByRange(*by, F.desc("score")).withColumn(
            "range", F.spark_partition_id()
        )
    )
    ranges = ranges.withColumn("range_key", F.struct(*by, "range"))

    # This window processes only one row per range, regardless of the number of scores.
    preceding_ranges = (
        Window.partitionBy(*by)
        .orderBy("range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        ranges.groupBy("range_key", *by, "range")
        .agg(*[F.sum(name).alias(name) for name in classes])
        .select(
            "range_key",
            *[
                F.sum(name).over(preceding_ranges).alias(f"{name}_before")
                for name in classes
            ],
        )
    )
    within_range = (
        Window.partitionBy("range_key")
        .orderBy(F.desc("score"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumulative = {
        f"{name}_so_far": F.zeroifnull(f"{name}_before")
        + F.sum(name).over(within_range)
        for name in classes
    }
    return ranges.join(offsets, "range_key").withColumns(cumulative)


def _ranking_metric_exprs() -> list[Column]:
    positives = F.col("positives").cast("double")
    negatives = F.col("negatives").cast("double")
    tp = F.col("positives_so_far")
    fp = F.col("negatives_so_far")
    n_positive = F.sum(positives)
    n_negative = F.sum(negatives)
    has_both_classes = (n_positive > 0) & (n_negative > 0)
    return [
        F.when(
            has_both_classes,
            F.sum(negatives * (tp - positives / 2)) / (n_positive * n_negative),
        ).alias("roc_auc"),
        F.when(has_both_classes, F.sum(positives * tp / (tp + fp)) / n_positive).alias(
            "avg_precision"
        ),
    ]
