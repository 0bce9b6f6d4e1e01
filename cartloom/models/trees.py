"""Decision trees and random forests. Only single trees use MLlib; forests are too large for its in-driver storage."""

from pyspark.ml import Estimator, PipelineModel, Transformer, classification, regression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartloom.models.base import (
    SHARE,
    SINGLE_PARTITION_ROWS,
    VALUE,
    Classifier,
    Learner,
    Regressor,
    TrainingSet,
    deal_rows,
    partition_count,
    with_outputs,
)
from cartloom.models.forests import ForestModel, grow_forest
from cartloom.operators.sampling import class_weight
from cartloom.operators.stage import Setting, Stage
from cartloom.sources.store import cached, get_shared_folder

MLLIB_MAX_DEPTH = 30

_FEATURES = "_features"
_WEIGHT = "_weight"
_OUTPUT = "_output"


class TreeOutputs(Stage, Transformer):
    """Converts the output of the preceding MLlib stage to this package's output columns."""

    classify = Setting(
        "Whether that output holds class probabilities rather than a value.", False
    )

    def _transform(self, df: DataFrame) -> DataFrame:
        raw, output = (
            (vector_to_array(F.col(_OUTPUT))[1], SHARE)
            if self.settings.classify
            else (F.col(_OUTPUT), VALUE)
        )
        return with_outputs(df, raw, output).drop(_FEATURES, _OUTPUT)


class TreeLearner(Learner):
    """Base class for decision trees, forests and boosting, with shared hyperparameters and MLlib training helpers."""

    max_depth = Setting(
        f"The deepest level of a tree; by default MLlib's limit of {MLLIB_MAX_DEPTH}."
    )
    min_leaf_rows = Setting("The fewest training rows in a leaf.", 1)
    max_bins = Setting("The most candidate thresholds per feature, plus one.", 64)

    _single_partition_rows = SINGLE_PARTITION_ROWS

    def _depth(self) -> int:
        return (
            MLLIB_MAX_DEPTH
            if self.settings.max_depth is None
            else self.settings.max_depth
        )

    def _assembler(self) -> VectorAssembler:
        return VectorAssembler(
            inputCols=list(self.settings.features), outputCol=_FEATURES
        )

    def _mllib_params(self) -> dict:
        settings = self.settings
        return {
            "featuresCol": _FEATURES,
            "labelCol": settings.label,
            "predictionCol": _OUTPUT,
            "maxDepth": self._depth(),
            "minInstancesPerNode": settings.min_leaf_rows,
            "maxBins": settings.max_bins,
            "seed": settings.seed,
        }

    def _grow(self, estimator: Estimator, training: TrainingSet) -> PipelineModel:
        settings = self.settings
        n_partitions = partition_count(training.n_rows, self._single_partition_rows)
        partitioned_df = deal_rows(
            training.rows, n_partitions, settings.keys, settings.seed
        )
        train_df = (
            self._assembler()
            .transform(partitioned_df)
            .select(_FEATURES, settings.label)
        )
        estimator.setParams(**self._mllib_params())
        if training.class_weights:
            train_df = train_df.withColumn(
                _WEIGHT, class_weight(training.class_weights, settings.label)
            )
            estimator.setWeightCol(_WEIGHT)
        # MLlib checkpoints to the shared folder to truncate the lineage of long fits.
        get_shared_folder(partitioned_df.sparkSession)
        with cached(train_df):
            return self._as_pipeline(estimator.fit(train_df))

    def _as_pipeline(self, model: Transformer) -> PipelineModel:
        if is_classifier := isinstance(self, Classifier):
            # Output only probabilities, so each row traverses the trees once.
            model.setProbabilityCol(_OUTPUT).setRawPredictionCol("").setPredictionCol(
                ""
            )
        return PipelineModel(
            [self._assembler(), model, TreeOutputs(classify=is_classifier)]
        )


class _ForestLearner(TreeLearner):
    n_trees = Setting(
        "The number of trees, each grown on a bootstrap draw of all training rows.", 100
    )
    features_per_split = Setting(
        "How many features a split tries: 'sqrt', 'all' or another MLlib strategy.",
        "sqrt",
    )
    max_bins = Setting("The most candidate thresholds per feature, plus one.", 32)

    def _learn(self, training: TrainingSet) -> ForestModel:
        return grow_forest(self, training, self._depth())


class TreeClassifier(TreeLearner, Classifier):
    """A class-balanced decision tree using Gini impurity. Its score is the weighted fraction of label 1 in the leaf."""

    def _learn(self, training: TrainingSet) -> PipelineModel:
        return self._grow(classification.DecisionTreeClassifier(), training)


class TreeRegressor(TreeLearner, Regressor):
    """A regression tree using squared error. It predicts the mean training label in the row's leaf."""

    def _learn(self, training: TrainingSet) -> PipelineModel:
        return self._grow(regression.DecisionTreeRegressor(), training)


class ForestClassifier(_ForestLearner, Classifier):
    """A class-balanced random forest using Gini impurity. Its score is the trees' mean probability of label 1.

    Class weights apply to impurities and leaf probabilities. `min_leaf_rows` counts bootstrap-sampled rows, including
    repeats, and ignores class weights.
    """

    min_leaf_rows = Setting("The fewest training rows in a leaf.", 5)


class ForestRegressor(_ForestLearner, Regressor):
    """A random forest of regression trees using squared error."""

    min_leaf_rows = Setting("The fewest training rows in a leaf.", 10)
