"""Least-squares and logistic regression models. The intercept is not regularised, and features are not rescaled."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartloom.functions.vectors import require_double
from cartloom.models.base import (
    LOG_ODDS,
    MARGIN,
    VALUE,
    Classifier,
    LinearModel,
    Regressor,
    TrainingSet,
)
from cartloom.models.blocks import Blocks
from cartloom.models.newton import (
    Basis,
    class_weighted,
    log_loss,
    minimise,
    minimise_quadratic,
)
from cartloom.operators.moments import pairwise_moments
from cartloom.operators.stage import Setting

# Directions with variance below this fraction of the largest are treated as exactly collinear.
_SINGULARITY_TOLERANCE = 1e-12


class LeastSquaresRegressor(Regressor):
    """Minimises SSE + alpha * ||w||^2: ridge regression, or minimum-norm least squares when `alpha` is 0."""

    alpha = Setting(
        "The weight of the squared coefficients against the sum of squared errors.", 0.0
    )

    def _learn(self, training: TrainingSet) -> LinearModel:
        settings = self.settings
        l2_penalty = settings.alpha / training.n_rows
        return _fit_squared_error(
            training.rows, settings.features, settings.label, 0.0, l2_penalty, VALUE
        )


class ElasticNetRegressor(Regressor):
    """Minimises MSE / 2 + alpha * (l1_ratio * ||w||_1 + (1 - l1_ratio) * ||w||^2 / 2). `l1_ratio=1` gives the lasso."""

    alpha = Setting("The overall weight of the penalty.", 1.0)
    l1_ratio = Setting(
        "The share of the penalty that falls on absolute coefficients.", 0.5
    )

    def _learn(self, training: TrainingSet) -> LinearModel:
        settings = self.settings
        l1_penalty = settings.alpha * settings.l1_ratio
        l2_penalty = settings.alpha * (1 - settings.l1_ratio)
        return _fit_squared_error(
            training.rows,
            settings.features,
            settings.label,
            l1_penalty,
            l2_penalty,
            VALUE,
        )


class RidgeClassifier(Classifier):
    """Unweighted ridge regression on labels encoded as +1 and -1. The score is a margin, not a probability."""

    output = MARGIN
    alpha = Setting(
        "The weight of the squared coefficients against the sum of squared errors.", 1.0
    )

    def _learn(self, training: TrainingSet) -> LinearModel:
        settings = self.settings
        signed_df = training.rows.withColumn(
            settings.label, 2.0 * F.col(settings.label) - 1
        )
        l2_penalty = settings.alpha / training.n_rows
        return _fit_squared_error(
            signed_df, settings.features, settings.label, 0.0, l2_penalty, MARGIN
        )


class LogisticClassifier(Classifier):
    """Minimises penalty + C * class-balanced sum of log losses, with penalty ||w||^2 / 2 ('l2') or ||w||_1 ('l1')."""

    output = LOG_ODDS
    C = Setting("The weight of the losses against the penalty.", 1.0)
    penalty = Setting("'l2', or 'l1', which can switch features off.", "l2")
    max_iter = Setting("The most passes over the training rows.", 200)
    tolerance = Setting(
        "How close to its minimum the objective must come, relatively.", 1e-11
    )

    @classmethod
    def lasso(cls, alpha: float, **settings) -> "LogisticClassifier":
        """Create an L1-regularised classifier with `C = 1 / alpha`. A non-positive `alpha` is treated as 1."""
        return cls(penalty="l1", C=1 / alpha if alpha > 0 else 1.0, **settings)

    def _learn(self, training: TrainingSet) -> LinearModel:
        settings = self.settings
        if settings.penalty not in ("l1", "l2"):
            raise ValueError(
                f"Unknown penalty {settings.penalty!r}; expected 'l1' or 'l2'."
            )
        basis = Basis.identity(len(settings.features))
        loss = class_weighted(log_loss, training.class_weights)
        with Blocks(training, self, deal=False) as blocks:
            solution = minimise(
                blocks,
                basis,
                loss,
                settings.C,
                settings.max_iter,
                settings.tolerance,
                l1=settings.penalty == "l1",
            )
        return LinearModel.of(settings.features, *solution, LOG_ODDS)


def _fit_squared_error(
    df: DataFrame,
    features: list[str],
    label: str,
    l1_penalty: float,
    l2_penalty: float,
    output: str,
) -> LinearModel:
    """Minimise MSE / 2 + l1_penalty * ||w||_1 + l2_penalty * ||w||^2 / 2 exactly, using single-pass covariances.

    MLlib's solver rescales the label, which changes the meaning of the L2 penalty, and does not guarantee the
    minimum-norm solution when features are collinear.
    """
    columns = [*features, label]
    means = np.zeros(len(columns))
    covariance = np.zeros((len(columns), len(columns)))
    for pair in pairwise_moments(
        df.select([require_double(name).alias(name) for name in columns]), columns
    ).collect():
        means[pair.a] = pair.mean_a
        covariance[pair.a, pair.b] = covariance[pair.b, pair.a] = (
            pair.scatter_ab / pair.n
        )

    hessian = covariance[:-1, :-1] + l2_penalty * np.eye(len(features))
    label_covariance = covariance[:-1, -1]
    weights = np.linalg.lstsq(hessian, label_covariance, rcond=_SINGULARITY_TOLERANCE)[
        0
    ]
    if l1_penalty:
        weights = minimise_quadratic(
            hessian, label_covariance, np.full(len(features), l1_penalty), weights
        )
    weights[covariance.diagonal()[:-1] == 0] = 0.0
    return LinearModel.of(features, weights, means[-1] - means[:-1] @ weights, output)
