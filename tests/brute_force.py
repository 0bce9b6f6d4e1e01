"""Slow, simple NumPy reference implementations that validate the library's models using different algorithms."""

import numpy as np


def with_intercept(features):
    return np.column_stack([np.ones(len(features)), features])


def balanced_sample_weights(labels):
    return len(labels) / (2 * np.bincount(labels.astype(int)))[labels.astype(int)]


def fit_ridge(features, targets, alpha):
    """Return the ridge intercept and coefficients by solving the augmented least-squares problem."""
    centred = features - features.mean(axis=0)
    n_features = features.shape[1]
    design = np.vstack([centred, np.sqrt(alpha) * np.eye(n_features)])
    weights = np.linalg.lstsq(
        design, np.append(targets - targets.mean(), np.zeros(n_features)), rcond=1e-9
    )[0]
    return np.append(targets.mean() - features.mean(axis=0) @ weights, weights)


def proximal_descent(features, loss_gradient, max_curvature, l1=0.0, l2=0.0):
    """Minimise a sum of smooth losses + l1 * |w|_1 + l2 * |w|^2 / 2 by restarted FISTA; return intercept and coefficients."""
    design = with_intercept(features)
    penalty_mask = np.arange(design.shape[1]) > 0
    step_size = 1 / (np.linalg.eigvalsh((design.T * max_curvature) @ design)[-1] + l2)
    params = lookahead = np.zeros(design.shape[1])
    momentum_steps = 0
    for _ in range(50_000):
        updated = lookahead - step_size * (
            loss_gradient(design @ lookahead) @ design + l2 * penalty_mask * lookahead
        )
        updated = np.sign(updated) * np.maximum(
            np.abs(updated) - step_size * l1 * penalty_mask, 0
        )
        if np.abs(updated - lookahead).max() < 1e-11:
            return updated
        momentum_steps = (
            0 if (lookahead - updated) @ (updated - params) > 0 else momentum_steps + 1
        )
        params, lookahead = updated, updated + momentum_steps / (momentum_steps + 3) * (
            updated - params
        )
    raise AssertionError("The brute-force solver did not converge.")


def fit_elastic_net(features, targets, alpha, l1_ratio):
    n_rows = len(targets)
    penalties = {"l1": alpha * l1_ratio, "l2": alpha * (1 - l1_ratio)}
    return proximal_descent(
        features,
        lambda predictions: (predictions - targets) / n_rows,
        1 / n_rows,
        **penalties,
    )


def sigmoid(logits):
    return (1 + np.tanh(logits / 2)) / 2


def fit_logistic(features, labels, **penalties):
    weights = balanced_sample_weights(labels)
    return proximal_descent(
        features,
        lambda logits: weights * (sigmoid(logits) - labels),
        weights / 4,
        **penalties,
    )


def squared_hinge(features, labels):
    weights = balanced_sample_weights(labels)
    signs = 2 * labels - 1
    return proximal_descent(
        features,
        lambda scores: -2 * weights * signs * np.maximum(1 - signs * scores, 0),
        2 * weights,
        l2=1.0,
    )


def svr_objective(features, targets, params, epsilon):
    errors = np.abs(with_intercept(features) @ params - targets)
    return params[1:] @ params[1:] / 2 + np.maximum(errors - epsilon, 0).sum()


def fit_linear_svr(features, targets, epsilon):
    """Return the intercept and coefficients of linear SVR with C = 1, using iteratively reweighted ridge regression."""
    design = with_intercept(features)
    params = fit_ridge(features, targets, 1.0)
    for _ in range(1000):
        residuals = targets - design @ params
        w_upper, w_lower = (
            1 / (2 * np.maximum(np.abs(residuals - bound), 1e-7))
            for bound in (epsilon, -epsilon)
        )
        hessian = (design.T * (w_upper + w_lower)) @ design + np.diag(
            np.arange(len(params)) > 0
        )
        params = np.linalg.solve(
            hessian,
            (w_upper * (targets - epsilon) + w_lower * (targets + epsilon)) @ design,
        )
    return params


def find_neighbours(queries, points, k):
    """Return indices and distances of each query's k nearest neighbours. Ties at nine decimals go to the lower index."""
    k = min(k, len(points))
    indices = []
    distances = []
    columns = np.ascontiguousarray(points.T)
    for query in queries:
        all_distances = np.sqrt(
            sum(np.square(column - value) for column, value in zip(columns, query))
        )
        candidates = np.flatnonzero(
            all_distances <= np.partition(all_distances, k - 1)[k - 1] + 1e-8
        )
        indices.append(
            candidates[
                np.argsort(all_distances[candidates].round(9), kind="stable")[:k]
            ]
        )
        distances.append(all_distances[indices[-1]])
    return np.array(indices), np.array(distances)


def roc_auc(labels, scores):
    negatives = np.sort(scores[labels == 0])
    positives = scores[labels == 1]
    n_concordant = (
        np.searchsorted(negatives, positives, "left")
        + np.searchsorted(negatives, positives, "right")
    ) / 2
    return n_concordant.mean() / len(negatives)


def average_precision(labels, scores):
    return np.mean([labels[scores >= score].mean() for score in scores[labels == 1]])


def r_squared(targets, predictions):
    return 1 - np.mean((targets - predictions) ** 2) / np.var(targets)
