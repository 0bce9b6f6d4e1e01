"""Linear and kernel support vector machines.

A kernel model is linear in each row's similarity to a few hundred landmark rows. Its cost therefore scales linearly
with the data, so it can train on the full dataset rather than on a sample.
"""

from functools import partial

import numpy as np
from pyspark.ml import Model, Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartloom.functions.vectors import (
    apply_to_matrix,
    to_matrix,
    assemble_feature_array,
)
from cartloom.models.base import (
    MARGIN,
    VALUE,
    Classifier,
    Learner,
    LinearModel,
    Regressor,
    TrainingSet,
    probability,
    with_outputs,
)
from cartloom.models.blocks import Block, Blocks
from cartloom.models.kernels import LandmarkKernel
from cartloom.models.newton import (
    Basis,
    Loss,
    class_weighted,
    hinge_loss,
    insensitive_loss,
    log_loss,
    minimise,
)
from cartloom.operators.sampling import sample_rows
from cartloom.operators.stage import Setting, Stage
from cartloom.sources.store import materialize

MAX_DEALT_ROWS = 2_000_000

_MIN_CALIBRATION_SLOPE = 1e-6


class KernelModel(Stage, Model):
    """Scores each row as an intercept plus a weighted sum of its similarities to the landmarks."""

    features = Setting("The feature columns.", ())
    kernel = Setting("The name of the kernel.")
    gamma = Setting("The scale of the kernel.")
    landmarks = Setting("The landmark rows.")
    weights = Setting("The weight of each landmark.")
    intercept = Setting("The constant term.", 0.0)
    calibration = Setting(
        "For a classifier, the slope and offset that turn a margin into log-odds."
    )

    def _transform(self, df: DataFrame) -> DataFrame:
        settings = self.settings
        kernel = LandmarkKernel(
            settings.kernel, settings.gamma, np.array(settings.landmarks)
        )
        weighted_sum = partial(kernel.weighted_sum, weights=np.array(settings.weights))
        raw = (
            apply_to_matrix(
                weighted_sum, assemble_feature_array(settings.features), "double"
            )
            + settings.intercept
        )
        if settings.calibration is None:
            return with_outputs(df, raw, VALUE)
        slope, offset = settings.calibration
        return with_outputs(df, raw, MARGIN).withColumn(
            "score", probability(slope * F.col("score") + offset)
        )


class _SvmLearner(Learner):
    C = Setting("The weight of the losses against the penalty |w|² / 2.", 1.0)
    max_iter = Setting("The most passes over the training rows.", 1000)
    tolerance = Setting(
        "How close to its minimum the objective must come, relatively.", 1e-4
    )

    _warm_start = False

    def _minimise(
        self,
        blocks: Blocks,
        basis: Basis,
        loss: Loss,
        start: float = 0.0,
        band: float = 1.0,
    ) -> tuple[np.ndarray, float]:
        settings = self.settings
        stop_criteria = (settings.max_iter, settings.tolerance)
        return minimise(
            blocks,
            basis,
            loss,
            settings.C,
            *stop_criteria,
            start,
            band,
            warm_start=self._warm_start,
        )


class _KernelSvmLearner(_SvmLearner):
    kernel = Setting("'rbf', 'linear', 'poly' or 'sigmoid'.", "rbf")
    gamma = Setting(
        "The scale of the kernel; by default 1 / (feature count * variance of all feature values)."
    )
    n_landmarks = Setting(
        "How many training rows the kernel is approximated with.", 256
    )
    max_samples = Setting(
        "If set, train on a repeatable sample of this many rows instead of on all."
    )
    tolerance = Setting(
        "How close to its minimum the objective must come, relatively.", 1e-3
    )

    # Full passes are expensive: each one recomputes every row's similarity to every landmark.
    _warm_start = True

    def _fit(self, df: DataFrame) -> Transformer:
        settings = self.settings
        if settings.max_samples:
            df = materialize(
                sample_rows(df, settings.max_samples, settings.keys, settings.seed)
            )
        return super()._fit(df)

    def _choose_kernel(self, training: TrainingSet, blocks: Blocks) -> LandmarkKernel:
        settings = self.settings
        sample_df = sample_rows(
            training.rows, settings.n_landmarks, settings.keys, settings.seed
        )
        landmarks = to_matrix(
            sample_df.select(assemble_feature_array(settings.features))
            .toArrow()
            .column(0)
        )
        gamma = settings.gamma
        if gamma is None:
            _, variance = _mean_and_variance(blocks, "features")
            gamma = 1 / (len(settings.features) * variance) if variance else 1.0
        return LandmarkKernel(settings.kernel, gamma, landmarks)

    def _model(
        self, kernel: LandmarkKernel, weights: np.ndarray, intercept: float, **kwargs
    ) -> KernelModel:
        return KernelModel(
            features=self.settings.features,
            kernel=kernel.name,
            gamma=kernel.gamma,
            landmarks=kernel.landmarks.tolist(),
            weights=weights.tolist(),
            intercept=intercept,
            **kwargs,
        )


class LinearSvmClassifier(_SvmLearner, Classifier):
    """Minimises |w|² / 2 + C * class-balanced sum of squared hinge losses. Its score is the margin."""

    output = MARGIN
    tolerance = Setting(
        "How close to its minimum the objective must come, relatively.", 1e-10
    )

    def _learn(self, training: TrainingSet) -> LinearModel:
        features = self.settings.features
        loss = class_weighted(hinge_loss(squared=True), training.class_weights)
        with Blocks(training, self, deal=False) as blocks:
            return LinearModel.of(
                features,
                *self._minimise(blocks, Basis.identity(len(features)), loss),
                MARGIN,
            )


class LinearSvmRegressor(_SvmLearner, Regressor):
    """Minimises |w|² / 2 + C * sum of epsilon-insensitive losses."""

    epsilon = Setting("The error that costs nothing.", 0.05)

    def _learn(self, training: TrainingSet) -> LinearModel:
        features = self.settings.features
        loss = insensitive_loss(self.settings.epsilon)
        with Blocks(training, self) as blocks:
            solution = self._minimise(
                blocks, Basis.identity(len(features)), loss, *_label_scale(blocks)
            )
        return LinearModel.of(features, *solution, VALUE)


class KernelSvmClassifier(_KernelSvmLearner, Classifier):
    """A class-balanced kernel SVM with hinge loss. It predicts by the sign of the margin; its score is a probability.

    Probabilities are calibrated by Platt scaling on the margins of the unweighted training rows (Platt, 1999). They
    reflect the true class priors, so a minority class can be predicted at a score well below 0.5.
    """

    def _learn(self, training: TrainingSet) -> KernelModel:
        loss = class_weighted(hinge_loss(squared=False), training.class_weights)
        # Repartition a small table to use all cores. A large one is already distributed, so skip the shuffle.
        with Blocks(training, self, deal=training.n_rows <= MAX_DEALT_ROWS) as blocks:
            kernel = self._choose_kernel(training, blocks)
            weights, intercept = self._minimise(
                blocks, Basis(kernel.similarities, kernel.whitening()), loss
            )

            def to_margins(block: Block) -> Block:
                return block._replace(
                    features=kernel.quick_sum(block.features, weights)[:, None]
                    + intercept
                )

            blocks.update(to_margins)
            (slope,), offset = minimise(
                blocks,
                Basis.identity(1),
                log_loss,
                C=1.0,
                max_iter=50,
                tolerance=1e-6,
                warm_start=True,
            )
        return self._model(
            kernel,
            weights,
            intercept,
            calibration=[max(float(slope), _MIN_CALIBRATION_SLOPE), offset],
        )


class KernelSvmRegressor(_KernelSvmLearner, Regressor):
    """Support vector regression with a kernel."""

    epsilon = Setting("The error that costs nothing.", 0.1)

    def _learn(self, training: TrainingSet) -> KernelModel:
        loss = insensitive_loss(self.settings.epsilon)
        with Blocks(training, self) as blocks:
            kernel = self._choose_kernel(training, blocks)
            basis = Basis(kernel.similarities, kernel.whitening())
            return self._model(
                kernel, *self._minimise(blocks, basis, loss, *_label_scale(blocks))
            )


def _label_scale(blocks: Blocks) -> tuple[float, float]:
    """Return the label mean and standard deviation, used as a regression's initial intercept and smoothing band."""
    mean, variance = _mean_and_variance(blocks, "labels")
    return mean, variance**0.5 or 1.0


def _mean_and_variance(blocks: Blocks, field: str) -> tuple[float, float]:
    def compute_moments(block: Block) -> tuple[float, float, float]:
        values = getattr(block, field)
        return values.size, values.sum(), (values**2).sum()

    count, total, sum_squares = map(float, blocks.total(compute_moments))
    return total / count, max(sum_squares / count - (total / count) ** 2, 0.0)
