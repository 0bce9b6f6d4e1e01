"""Shared context for study jobs: input tables, settings, output directory and cached artifacts."""

from collections.abc import Callable, Sequence
from copy import copy
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import DataFrame, SparkSession

from cartloom.models.base import Learner
from cartloom.models.datasets import Dataset, prepare_dataset
from cartloom.operators.correlation import COLLINEARITY_THRESHOLD, CollinearityPruner
from cartloom.operators.features import (
    REORDER_FEATURES,
    USER_FEATURES,
    feature_matrix,
    gap_training_rows,
)
from cartloom.operators.labels import LABEL, PAIR_KEYS
from cartloom.operators.metrics import TOLERANCE_DAYS
from cartloom.operators.sampling import SEED
from cartloom.sources.schemas import GAP_COLUMN
from cartloom.sources.store import Store, digest_label, scratch_scope, get_shared_folder
from cartloom.sources.tables import BasketTables, list_input_files


def _setting_field(default: float, meaning: str):
    return field(default=default, metadata={"meaning": meaning})


@dataclass(frozen=True)
class Settings:
    """Study configuration, passed to jobs as keyword arguments or to the CLI as options."""

    test_share: float = _setting_field(0.25, "the share of users that is held out")
    seed: int = _setting_field(SEED, "the seed of the split and of the models")
    corr_threshold: float = _setting_field(
        COLLINEARITY_THRESHOLD,
        "the absolute correlation above which a feature is pruned",
    )
    clip_lower: float = _setting_field(
        0.05, "the share of values that cleaning clips at the low end"
    )
    clip_upper: float = _setting_field(
        0.05, "the share of values that cleaning clips at the high end"
    )
    tolerance_days: float = _setting_field(
        TOLERANCE_DAYS, "the error up to which a forecast of the gap counts as a hit"
    )

    def __post_init__(self):
        fractions = (
            self.test_share,
            self.corr_threshold,
            self.clip_lower,
            self.clip_upper,
        )
        if not all(
            0 <= fraction <= 1
            for fraction in (*fractions, self.clip_lower + self.clip_upper)
        ):
            raise ValueError(
                f"Shares and the threshold must lie between 0 and 1, but got {self}."
            )


class Workspace:
    """Builds feature tables, datasets and models, or loads them from the output directory if already cached.

    Each artifact is labelled with a hash of the input file names, sizes and timestamps, and of the settings it depends
    on. Cache lookups therefore never scan the input, and artifacts are never reused for different data or settings.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None = None,
        **settings,
    ):
        self.spark, self.data_dir = spark, data_dir
        self.store = Store(spark, output_dir)
        self.settings = Settings(**settings)
        self._feature_store = self.store

    @classmethod
    def lasting(
        cls,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None = None,
        **settings,
    ) -> "Workspace":
        """Create a workspace whose default output directory is stable across calls with the same `data_dir`."""
        default = f"{get_shared_folder(spark)}/cartloom-output-{digest_label(data_dir)}"
        return cls(spark, data_dir, output_dir or default, **settings)

    def branch(self, subdir: str, settings: Settings) -> "Workspace":
        """Create a workspace in `subdir` with its own settings, sharing the settings-independent feature tables."""
        child = copy(self)
        child.store, child.settings = (
            Store(self.spark, self.store.path(subdir)),
            settings,
        )
        return child

    @cached_property
    def tables(self) -> BasketTables:
        return BasketTables.read(self.spark, self.data_dir, self.store)

    def reorder_matrix(self) -> DataFrame:
        return self._table("reorder_features", feature_matrix)

    def gap_rows(self) -> DataFrame:
        return self._table("gap_training_rows", gap_training_rows)

    def reorder_dataset(self) -> Dataset:
        pruner = CollinearityPruner(threshold=self.settings.corr_threshold)
        return self._dataset(
            "reorder", self.reorder_matrix(), PAIR_KEYS, REORDER_FEATURES, LABEL, pruner
        )

    def gap_dataset(self) -> Dataset:
        return self._dataset(
            "gap", self.gap_rows(), ["order_id"], USER_FEATURES, GAP_COLUMN
        )

    def fit(self, name: str, learner: Learner, dataset: Dataset) -> Transformer:
        """Fit a model on preprocessed rows, and save it with the preprocessing stages as `models/<name>`."""
        model = dataset.fit(learner)
        self.store.save_model(
            f"models/{name}",
            dataset.with_preparation(model),
            self._model_label(learner),
        )
        return model

    def stored_model(
        self, name: str, learner: Learner, get_dataset: Callable[[], Dataset]
    ) -> PipelineModel:
        """Load the pipeline `models/<name>`, fitting it first if it is not cached. It expects unscaled rows."""
        if not self.store.has(f"models/{name}", self._model_label(learner)):
            self.fit(name, learner, get_dataset())
        return self.store.load_model(f"models/{name}", self._model_label(learner))

    @cached_property
    def _input_label(self) -> str:
        return digest_label(list_input_files(self.spark, self.data_dir))

    @property
    def _dataset_label(self) -> str:
        settings = self.settings
        return digest_label(
            self._input_label,
            settings.test_share,
            settings.seed,
            settings.corr_threshold,
        )

    def _model_label(self, learner: Learner) -> str:
        return digest_label(
            self._dataset_label, type(learner).__name__, learner.settings
        )

    def _table(
        self, name: str, build: Callable[[BasketTables], DataFrame]
    ) -> DataFrame:
        if self._feature_store.has(name, self._input_label):
            return self._feature_store.read(name, self._input_label)
        tables = self.tables
        with scratch_scope():
            return self._feature_store.write(name, build(tables), self._input_label)

    def _dataset(
        self,
        task: str,
        rows: DataFrame,
        keys: list[str],
        features: Sequence[str],
        label: str,
        pruner: CollinearityPruner | None = None,
    ) -> Dataset:
        """Split by user, fit preprocessing on the training split, and store both splits as partitions of one table."""
        table_name = f"{task}_dataset"
        preprocessor_name = f"models/{task}_preparation"
        version = self._dataset_label
        store = self.store
        test_share = self.settings.test_share
        seed = self.settings.seed
        if store.has(preprocessor_name, version) and not rows.isEmpty():
            return Dataset(
                store.read(table_name, version),
                keys,
                label,
                store.load_model(preprocessor_name, version),
                seed,
            )
        dataset = prepare_dataset(
            rows,
            keys,
            features,
            label,
            store,
            table_name,
            pruner,
            test_share,
            seed,
            version,
        )
        store.save_model(preprocessor_name, dataset.preparation, version)
        return dataset
