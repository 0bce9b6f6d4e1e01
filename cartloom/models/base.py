"""Base classes and helpers shared by all models.

An estimator reads named feature columns, which must have no missing values, and a label. A fitted regressor adds
`prediction`. A fitted classifier adds a `score`, where higher values favour label 1, and a binary `prediction`.
"""

import logging
import math
from abc import abstractmethod
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import Estimator, Model, Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartloom.functions.columns import number
from cartloom.operators.sampling import SEED, balanced_weights, class_counts
from cartloom.operators.stage import Setting, Stage

log = logging.getLogger(__name__)

# Raw output types: a regressor's value, or a classifier's margin, log-odds or positive-class fraction.
VALUE = "value"
MARGIN = "margin"
LOG_ODDS = "log_odds"
SHARE = "share"

# Raw outputs for always predicting 0 or 1. Log-odds of 30 give a probability of 1 to twelve decimal places.
_SINGLE_CLASS_OUTPUTS = {
    MARGIN: (-1.0, 1.0),
    LOG_ODDS: (-30.0, 30.0),
    SHARE: (0.0, 1.0),
}

SINGLE_PARTITION_ROWS = 5_000
MAX_PARTITION_ROWS = 500_000


class TrainingSet(NamedTuple):
    """Training data with its row count and, for classifiers, balanced class weights."""

    rows: DataFrame
    n_rows: int
    class_weights: dict[int, float] | None = None


class Learner(Stage, Estimator):
    features = Setting("The feature columns.", ())
    label = Setting("The label column.", "label")
    keys = Setting(
        "Columns that identify a row. With them, a fit does not depend on how its input is laid out.",
        (),
    )
    seed = Setting("The seed of any random draw.", SEED)

    # Whether fitting runs many short jobs in sequence, and so gains little from more cores.
    is_sequential = False

    @abstractmethod
    def _learn(self, training: TrainingSet) -> Transformer:
        """Fit on a non-empty training set that, for classifiers, contains both classes."""


class Regressor(Learner):
    def _fit(self, df: DataFrame) -> Transformer:
        if n_rows := df.count():
            return self._learn(TrainingSet(df, n_rows))
        log.warning("%s has no training rows, and will predict 0.", type(self).__name__)
        return LinearModel.constant(self.settings.features, 0.0, VALUE)


class Classifier(Learner):
    output = SHARE

    def _fit(self, df: DataFrame) -> Transformer:
        counts = class_counts(df, self.settings.label)
        if len(counts) == 2:
            return self._learn(
                TrainingSet(df, sum(counts.values()), balanced_weights(counts))
            )
        log.warning(
            "%s was not given both classes, and will predict a constant.",
            type(self).__name__,
        )
        return LinearModel.constant(
            self.settings.features,
            _SINGLE_CLASS_OUTPUTS[self.output][1 in counts],
            self.output,
        )


class LinearModel(Stage, Model):
    """An intercept plus a weighted sum of columns, evaluated as a native Spark expression."""

    coefficients = Setting("The weight of each feature.")
    intercept = Setting("The output when every feature is 0.", 0.0)
    output = Setting(
        "What the sum is: 'value', 'margin', 'log_odds' or 'share'.", VALUE
    )

    @classmethod
    def of(
        cls,
        features: Sequence[str],
        weights: Sequence[float],
        intercept: float,
        output: str,
    ) -> "LinearModel":
        coefficients = dict(zip(features, map(float, weights), strict=True))
        return cls(coefficients=coefficients, intercept=float(intercept), output=output)

    @classmethod
    def constant(
        cls, features: Sequence[str], value: float, output: str
    ) -> "LinearModel":
        return cls.of(features, [0.0] * len(features), value, output)

    @property
    def terms(self) -> dict[str, float]:
        return {"intercept": self.settings.intercept} | self.settings.coefficients

    def _transform(self, df: DataFrame) -> DataFrame:
        settings = self.settings
        weighted = (
            number(name) * weight for name, weight in settings.coefficients.items()
        )
        return with_outputs(
            df, sum(weighted, F.lit(settings.intercept)), settings.output
        )


def with_outputs(df: DataFrame, raw_prediction: Column, output: str) -> DataFrame:
    """Add `prediction` and, for classifiers, `score`, derived from the model's raw output."""
    if output == VALUE:
        return df.withColumn("prediction", raw_prediction)
    score = probability(raw_prediction) if output == LOG_ODDS else raw_prediction
    threshold = 0.0 if output == MARGIN else 0.5
    return df.withColumn("score", score).withColumn(
        "prediction", (F.col("score") > threshold).cast("int")
    )


def probability(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def partition_count(
    n_rows: int, single_partition_rows: int = SINGLE_PARTITION_ROWS
) -> int:
    """Return the number of training partitions. It ignores cluster size because sampling depends on the partitioning.

    Each partition sends its statistics regardless of its size, so partition count and size both grow with the square
    root of the row count, until partitions reach `MAX_PARTITION_ROWS`.
    """
    return math.ceil(
        max(math.sqrt(n_rows / single_partition_rows), n_rows / MAX_PARTITION_ROWS)
    )


def deal_rows(
    df: DataFrame, n_partitions: int, keys: Sequence[str], seed: int
) -> DataFrame:
    """Repartition rows evenly and at random. The result is deterministic if `keys` are given."""
    if not keys:
        return df.repartition(n_partitions)
    return df.repartition(
        n_partitions, F.xxhash64(F.lit(seed), *keys)
    ).sortWithinPartitions(*keys)
