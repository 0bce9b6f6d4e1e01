"""K-nearest-neighbour models that keep the training rows in a distributed table and predict by joining against it."""

from pyspark.ml import Model
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartloom.models.base import (
    SHARE,
    VALUE,
    Classifier,
    Learner,
    Regressor,
    TrainingSet,
    with_outputs,
)
from cartloom.operators.neighbours import nearest_neighbours
from cartloom.operators.stage import Setting, TableStage

# The `reach` value for approximate search. It probes far fewer cells than exact search, with nearly full recall.
APPROXIMATE_RADIUS_FACTOR = 0.5


class NeighboursModel(TableStage, Model):
    """Predicts the unweighted mean label of the `k` nearest rows in `table`. Distance ties are broken by lowest key."""

    features = Setting("The feature columns.", ())
    k = Setting("The number of neighbours.", 5)
    reach = Setting(
        "1 for an exact search, or less for a cheaper, approximate one.", 1.0
    )
    classify = Setting(
        "Whether the mean is a classifier's score rather than a regressor's prediction.",
        False,
    )

    def _transform(self, df: DataFrame) -> DataFrame:
        settings = self.settings
        neighbours_df = nearest_neighbours(
            df, self.table, settings.features, settings.k, settings.reach
        )
        label_sum = F.aggregate(
            "neighbours",
            F.lit(0.0),
            lambda acc, neighbour: acc + neighbour["point"]["_label"],
        )
        mean = F.try_divide(label_sum, F.size("neighbours"))
        return with_outputs(
            neighbours_df, mean, SHARE if settings.classify else VALUE
        ).drop("neighbours")


class _NeighboursLearner(Learner):
    k = Setting("The number of neighbours.", 5)
    reach = Setting(
        "1 for an exact search, or less for a cheaper, approximate one.", 1.0
    )

    def _fit(self, df: DataFrame) -> NeighboursModel:
        """Fit without the constant-model fallback for degenerate data. With no neighbours, the mean is null."""
        return self._learn(TrainingSet(df, df.count()))

    def _learn(self, training: TrainingSet) -> NeighboursModel:
        settings = self.settings
        return NeighboursModel(
            training.rows.select(
                *settings.keys,
                F.col(settings.label).alias("_label"),
                *settings.features
            ),
            features=settings.features,
            k=settings.k,
            reach=settings.reach,
            classify=isinstance(self, Classifier),
        )


class NeighboursClassifier(_NeighboursLearner, Classifier):
    """K-nearest-neighbour classifier. The score is the fraction of neighbours with label 1."""


class NeighboursRegressor(_NeighboursLearner, Regressor):
    """K-nearest-neighbour regressor that predicts the mean label of the nearest training rows."""
