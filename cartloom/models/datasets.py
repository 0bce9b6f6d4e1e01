"""Model-ready datasets, split by user and preprocessed with statistics from the training set only."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartloom.functions.rows import create_small_dataframe, union_all
from cartloom.models.base import Learner
from cartloom.operators.correlation import CollinearityPruner
from cartloom.operators.sampling import SEED, TEST, TRAIN, holdout_split, in_split
from cartloom.operators.scaling import Scaler
from cartloom.session import map_concurrently
from cartloom.sources.store import Store, materialize


@dataclass(frozen=True)
class Dataset:
    """Materialized rows with a `split` column and scaled `features`, plus their fitted preprocessing pipeline."""

    rows: DataFrame
    keys: list[str]
    label: str
    preparation: PipelineModel
    seed: int = SEED

    @property
    def features(self) -> list[str]:
        return list(self.preparation.stages[-1].settings.statistics)

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(in_split(TRAIN))

    @property
    def test(self) -> DataFrame:
        return self.rows.filter(in_split(TEST))

    def size_columns(self) -> list[Column]:
        """Return the train and test row counts as the literal columns `n_train` and `n_test`."""
        row_counts = dict(self.rows.groupBy("split").count().collect())
        return [
            F.lit(row_counts.get(split, 0)).cast("long").alias(f"n_{split}")
            for split in (TRAIN, TEST)
        ]

    def fit(self, learner: Learner) -> Transformer:
        """Fit the learner on the training set. The model expects preprocessed rows; see `with_preparation`."""
        column_params = {
            learner.features: self.features,
            learner.label: self.label,
            learner.keys: self.keys,
        }
        seed_param = {} if learner.isSet(learner.seed) else {learner.seed: self.seed}
        return learner.fit(self.train, column_params | seed_param)

    def with_preparation(self, model: Transformer) -> PipelineModel:
        """Prepend the preprocessing stages to the model so that it can score unscaled rows."""
        return PipelineModel([*self.preparation.stages, model])

    def predictions(
        self, learners: Mapping[str, Learner], rows: DataFrame
    ) -> DataFrame:
        """Fit the learners concurrently and union their predictions for `rows`, identified by a `model` column.

        Concurrency is limited, so sequential learners, which take longest, are started first.
        """

        def fit_and_predict(name: str) -> DataFrame:
            scored_df = (
                self.fit(learners[name])
                .transform(rows)
                .drop(*self.keys, *self.features)
            )
            return materialize(scored_df).withColumn("model", F.lit(name))

        names = sorted(learners, key=lambda name: not learners[name].is_sequential)
        return union_all(map_concurrently(rows.sparkSession, fit_and_predict, names))

    def coefficients(self, learners: Mapping[str, Learner]) -> DataFrame:
        """Fit linear learners concurrently and return each model's intercept and feature coefficients."""
        spark = self.rows.sparkSession
        models = zip(
            learners, map_concurrently(spark, self.fit, learners.values()), strict=True
        )
        terms = [
            (name, term, weight)
            for name, model in models
            for term, weight in model.terms.items()
        ]
        return create_small_dataframe(
            spark, terms, "model string, term string, coefficient double"
        )


def fit_preprocessing_pipeline(
    train_df: DataFrame,
    features: Sequence[str],
    pruner: CollinearityPruner | None = None,
) -> PipelineModel:
    """Fit a pipeline that optionally prunes features, then standardises them. Missing values become 0, the mean."""
    stages, features = [], list(features)
    if pruner:
        stages.append(pruner.fit(train_df, {pruner.columns: features}))
        features = stages[0].settings.kept
    return PipelineModel(
        [*stages, Scaler(columns=features, fill_value=0.0).fit(train_df)]
    )


def prepare_dataset(
    rows: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    label: str,
    store: Store,
    table_name: str,
    pruner: CollinearityPruner | None = None,
    test_share: float = 0.25,
    seed: int = SEED,
    version: str = "full",
) -> Dataset:
    """Split by user, fit preprocessing on the training set, and write both transformed sets as partitions of one table.

    `rows` is scanned several times, so pass a materialized table.
    """
    split_df = holdout_split(rows, test_share, seed)
    preprocessor = fit_preprocessing_pipeline(
        split_df.filter(in_split(TRAIN)), features, pruner
    )
    preprocessed_df = store.write(
        table_name, preprocessor.transform(split_df), version, partition_by="split"
    )
    return Dataset(preprocessed_df, list(keys), label, preprocessor, seed)


def cross_validated_predictions(
    rows: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    label: str,
    learners: Mapping[str, Learner],
) -> DataFrame:
    """Return out-of-fold predictions for each `model`. Both the scaler and the model are fitted on the other folds.

    `rows` must be a materialized table with unscaled features and a `fold` column with at least two distinct values.
    """

    def predict_fold(fold: int) -> DataFrame:
        split_df = rows.withColumn(
            "split", F.when(F.col("fold") == fold, TEST).otherwise(TRAIN)
        )
        preprocessor = fit_preprocessing_pipeline(
            split_df.filter(in_split(TRAIN)), features
        )
        dataset = Dataset(
            preprocessor.transform(split_df), list(keys), label, preprocessor
        )
        return dataset.predictions(learners, dataset.test)

    folds = [row.fold for row in rows.select("fold").distinct().collect()]
    return union_all(map_concurrently(rows.sparkSession, predict_fold, folds))
