"""Regularised linear models fitted by Newton's method: each pass over the data aggregates a gradient and a Hessian.

With a few dozen features this converges in ten to twenty passes, where MLlib's quasi-Newton solvers take hundreds, and
it supports losses that MLlib lacks. A non-smooth loss is smoothed within a band around its non-differentiable point,
and the band shrinks until the duality gap shows that the smoothing error is negligible (Chapelle, 2007).
"""

import logging
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from cartloom.models.blocks import Block, Blocks, SampledBlocks
from cartloom.session import pickle_module_by_value

pickle_module_by_value(__name__)

log = logging.getLogger(__name__)

# Line search step sizes. Every pass evaluates all of them, so an overshoot costs at most one extra pass.
_STEP_FRACTIONS = np.array([1, 2**-1, 2**-2, 2**-3, 2**-5, 2**-8, 2**-12, 2**-18, 0])
_BAND_SHRINK = 4
_CHUNK_ROWS = 4096
_MAX_SWEEPS = 1000

# A warm start samples one in `_SUBSAMPLE_FACTOR` rows, provided that leaves at least `MIN_WARM_START_ROWS`.
MIN_WARM_START_ROWS = 40_000
_SUBSAMPLE_FACTOR = 8
_MAX_WARM_START_PASSES = 50


class RowLoss(NamedTuple):
    """Per-row loss, its first and second derivatives with respect to the output, and the duality gap from smoothing."""

    value: np.ndarray
    slope: np.ndarray
    curvature: np.ndarray
    gap: np.ndarray


# A loss maps labels, outputs and the half-width of the smoothing band to a `RowLoss`.
Loss = Callable[[np.ndarray, np.ndarray, float], RowLoss]


class Basis(NamedTuple):
    """The feature map `expand(features) @ mixing`. Tasks only expand; the driver applies `mixing` to their sums."""

    expand: Callable[[np.ndarray], np.ndarray]
    mixing: np.ndarray

    @classmethod
    def identity(cls, n_features: int) -> "Basis":
        return cls(np.asarray, np.eye(n_features))


def hinge_loss(squared: bool) -> Loss:
    def loss(labels: np.ndarray, outputs: np.ndarray, band: float) -> RowLoss:
        signs = 2 * labels - 1
        slack = 1 - signs * outputs
        value, slope, curvature, gap = (
            _squared_hinge(slack) if squared else _smoothed_hinge(slack, band)
        )
        return RowLoss(value, -signs * slope, curvature, gap)

    return loss


def insensitive_loss(epsilon: float) -> Loss:
    def loss(labels: np.ndarray, outputs: np.ndarray, band: float) -> RowLoss:
        over, under = (
            _smoothed_hinge(sign * (outputs - labels) - epsilon, band)
            for sign in (1, -1)
        )
        return RowLoss(
            over.value + under.value,
            over.slope - under.slope,
            over.curvature + under.curvature,
            over.gap + under.gap,
        )

    return loss


def log_loss(labels: np.ndarray, outputs: np.ndarray, band: float) -> RowLoss:
    probs = (1 + np.tanh(outputs / 2)) / 2
    return RowLoss(
        np.logaddexp(0, outputs) - labels * outputs,
        probs - labels,
        probs * (1 - probs),
        np.zeros(1),
    )


def class_weighted(loss: Loss, class_weights: dict[int, float]) -> Loss:
    def weighted_loss(labels: np.ndarray, outputs: np.ndarray, band: float) -> RowLoss:
        weights = np.where(labels == 1, class_weights[1], class_weights[0])
        return RowLoss(*[weights * term for term in loss(labels, outputs, band)])

    return weighted_loss


def minimise(
    blocks: Blocks,
    basis: Basis,
    loss: Loss,
    C: float,
    max_iter: int,
    tolerance: float,
    start: float = 0.0,
    band: float = 1.0,
    l1: bool = False,
    warm_start: bool = False,
) -> tuple[np.ndarray, float]:
    """Minimise penalty + C * sum of losses to a relative `tolerance`, with `start` as the initial intercept.

    The penalty is |w|² / 2, or |w|₁ if `l1` is set. Returns the weights of the expanded features, and the intercept,
    which is not penalised.

    With `warm_start`, the first step moves to the solution for a subsample, which is fitted recursively. This avoids
    most passes over the full dataset, which still determines all later steps and convergence.
    """
    n_expanded, n_weights = basis.mixing.shape
    mixing = np.block(
        [[basis.mixing, np.zeros((n_expanded, 1))], [np.zeros(n_weights), 1]]
    )
    penalty_mask = np.append(np.ones(n_weights), 0)
    lasso = penalty_mask * l1
    ridge = penalty_mask * (not l1)

    def run_newton(
        blocks: Blocks, C: float, band: float, max_passes: int
    ) -> tuple[np.ndarray, float, bool]:
        """Run Newton iterations and return the final coefficients, the smoothing band and whether the fit converged."""
        point = np.append(np.zeros(n_weights), start)
        step = np.zeros(n_weights + 1)
        if warm_start and blocks.n_rows >= _SUBSAMPLE_FACTOR * MIN_WARM_START_ROWS:
            with SampledBlocks(blocks, _SUBSAMPLE_FACTOR) as sample:
                x0, band, _ = run_newton(
                    sample,
                    C * _SUBSAMPLE_FACTOR,
                    band,
                    min(max_passes, _MAX_WARM_START_PASSES),
                )
            step = x0 - point

        for _ in range(max_passes):
            evaluate_block = _make_block_evaluator(
                basis.expand, loss, mixing @ point, mixing @ step, band
            )
            losses, gradient, hessian, gap = (
                C * total for total in blocks.total(evaluate_block)
            )
            trials = point + _STEP_FRACTIONS[:, None] * step
            objectives = losses + trials**2 @ ridge / 2 + np.abs(trials) @ lasso
            if objectives[0] > objectives[-1]:
                step = step * _STEP_FRACTIONS[objectives[:-1].argmin()]
                continue

            point = point + step
            gradient = mixing.T @ gradient + ridge * point
            hessian = mixing.T @ hessian @ mixing + np.diag(ridge)
            # If no row is in the smoothing band, the intercept has zero curvature, so fall back to that of one row.
            hessian[-1, -1] = hessian[-1, -1] or C / band
            if l1:
                step = (
                    minimise_quadratic(
                        hessian, hessian @ point - gradient, lasso, point
                    )
                    - point
                )
            else:
                step = -np.linalg.solve(hessian, gradient)
            expected_gain = (
                -(gradient + hessian @ step / 2) @ step
                - (np.abs(point + step) - np.abs(point)) @ lasso
            )
            if expected_gain + gap <= tolerance * objectives[0]:
                return point, band, True
            if expected_gain <= gap:
                band = band / _BAND_SHRINK
                step = np.zeros_like(step)
        return point, band, False

    point, _, converged = run_newton(blocks, C, band, max_iter)
    if not converged:
        log.warning(
            "The fit stopped after %d passes without reaching its tolerance.", max_iter
        )
    solution = mixing @ point
    return solution[:-1], float(solution[-1])


def minimise_quadratic(
    hessian: np.ndarray, linear: np.ndarray, lasso: np.ndarray, start: np.ndarray
) -> np.ndarray:
    """Minimise w'Aw / 2 - b'w + lasso'|w|, where A is `hessian` and b is `linear`.

    A coordinate descent sweep with soft thresholding selects the active set. Coordinate descent alone converges slowly
    on nearly collinear features, so the active weights are then solved for jointly (Lee, Battle, Raina and Ng, 2007).
    """
    weights = start.copy()
    nonconstant = np.flatnonzero(hessian.diagonal())
    for _ in range(_MAX_SWEEPS):
        previous = weights.copy()
        for index in nonconstant:
            diagonal = hessian[index, index]
            residual = (
                linear[index] - hessian[index] @ weights + diagonal * weights[index]
            )
            weights[index] = (
                residual - np.clip(residual, -lasso[index], lasso[index])
            ) / diagonal
        if np.allclose(weights, previous, rtol=1e-12, atol=1e-12):
            break
        while len(active := nonconstant[weights[nonconstant] != 0]):
            residual = (linear - hessian @ weights - lasso * np.sign(weights))[active]
            step = np.linalg.solve(
                hessian[np.ix_(active, active)] * (1 + 1e-12 * np.eye(len(active))),
                residual,
            )
            # A penalised weight must not change sign, so truncate the step at the first zero crossing.
            crossing = np.flatnonzero(
                (lasso[active] > 0) & (weights[active] * (weights[active] + step) < 0)
            )
            fractions = -weights[active[crossing]] / step[crossing]
            weights[active] += step * fractions.min(initial=1)
            if len(crossing) == 0:
                break
            weights[active[crossing[fractions.argmin()]]] = 0
    return weights


def _make_block_evaluator(
    expand: Callable, loss: Loss, point: np.ndarray, step: np.ndarray, band: float
) -> Callable:
    """Build a function returning a block's line search losses and its full-step gradient, Hessian and duality gap."""

    def evaluate_block(
        block: Block,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
        losses = 0.0
        gradient = 0.0
        hessian = 0.0
        gap = 0.0
        for offset in range(0, len(block.labels), _CHUNK_ROWS):
            labels = block.labels[offset : offset + _CHUNK_ROWS]
            design = expand(block.features[offset : offset + _CHUNK_ROWS])
            outputs, delta = (
                design @ point[:-1] + point[-1],
                design @ step[:-1] + step[-1],
            )
            trials = [
                loss(labels, outputs + fraction * delta, band)
                for fraction in _STEP_FRACTIONS
            ]
            active_rows = np.flatnonzero(trials[0].curvature)
            weighted_design = np.column_stack(
                [design[active_rows], np.ones(len(active_rows))]
            )
            weighted_design *= np.sqrt(trials[0].curvature[active_rows])[:, None]
            losses += np.array([trial.value.sum() for trial in trials])
            gradient += np.append(trials[0].slope @ design, trials[0].slope.sum())
            hessian += weighted_design.T @ weighted_design
            gap += trials[0].gap.sum()
        return losses, gradient, hessian, gap

    return evaluate_block


def _squared_hinge(slack: np.ndarray) -> RowLoss:
    hinge = np.maximum(slack, 0)
    return RowLoss(hinge**2, 2 * hinge, 2.0 * (slack > 0), np.zeros_like(hinge))


def _smoothed_hinge(slack: np.ndarray, band: float) -> RowLoss:
    """Compute max(slack, 0) with quadratic smoothing between -band and band."""
    slope = np.clip((slack + band) / (2 * band), 0, 1)
    value = np.where(slack > band, slack, band * slope**2)
    return RowLoss(
        value,
        slope,
        (np.abs(slack) <= band) / (2 * band),
        np.maximum(slack, 0) - slope * slack,
    )
