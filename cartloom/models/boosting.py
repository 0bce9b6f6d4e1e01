"""Gradient-boosted trees with MLlib semantics. Splits are chosen from statistics aggregated over all training rows.

Training takes one pass over the cached rows per tree level, so 5,000 passes for 500 trees of depth 10. MLlib aggregates
every row in each pass and shuffles the histograms. This implementation aggregates only the smaller child of each split
and derives its sibling from the parent by histogram subtraction. The result is a standard MLlib model.
"""

import math
from collections.abc import Callable
from functools import partial

import numpy as np
from pyspark.ml import Model, PipelineModel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.regression import GBTRegressionModel

from cartloom.functions.columns import number
from cartloom.models.base import Classifier, Regressor, TrainingSet, partition_count
from cartloom.models.blocks import Blocks
from cartloom.models.ensembles import Tree, to_mllib
from cartloom.models.forests import candidate_thresholds
from cartloom.models.residuals import (
    Residuals,
    Target,
    log_loss_residuals,
    plain_labels,
    squared_error_residuals,
)
from cartloom.models.splits import to_bins
from cartloom.models.trees import TreeLearner
from cartloom.operators.stage import Setting

_MAX_CHECKPOINT_INTERVAL = 10

# Maximum nodes aggregated per pass, which bounds the task result size. Enough for any level of a tree of depth 10.
NODES_PER_PASS = 256

# Differences between sums below this tolerance, relative to the root's sums, are treated as rounding error.
_TIE_TOLERANCE = 1e-13


class _Booster(TreeLearner):
    n_trees = Setting("The number of trees.", 100)
    max_depth = Setting("The deepest level of a tree.", 6)
    max_leaves = Setting(
        "If set, the most leaves of a tree. Trees grow by whole levels, so it limits their depth."
    )
    learning_rate = Setting("The weight of each tree after the first.", 0.1)
    min_leaf_rows = Setting("The fewest training rows in a leaf.", 20)
    max_bins = Setting("The most candidate thresholds per feature, plus one.", 32)

    is_sequential = True

    # Each pass covers one level of one tree, which is too little work per row to justify small partitions.
    _single_partition_rows = 30_000

    def _depth(self) -> int:
        max_leaves = self.settings.max_leaves
        return (
            min(super()._depth(), max_leaves.bit_length() - 1)
            if max_leaves
            else super()._depth()
        )

    def _checkpoint_interval(self, n_rows: int) -> int:
        """Choose an interval that balances checkpoint cost against sending all uncheckpointed trees to every task.

        Assumes that receiving one leaf costs a task as much as checkpointing one row.
        """
        partition_rows = n_rows // partition_count(n_rows, self._single_partition_rows)
        depth = max(self._depth(), 1)
        return min(
            math.isqrt(partition_rows // (depth * 2**depth)) or 1,
            _MAX_CHECKPOINT_INTERVAL,
        )

    def _boost(
        self,
        kind: type[Model],
        training: TrainingSet,
        residual_fn: Target,
        step_size: float,
        label_type: type = float,
    ) -> PipelineModel:
        settings = self.settings
        interval = self._checkpoint_interval(training.n_rows)
        thresholds = candidate_thresholds(self, training)
        trees = []
        encode = partial(to_bins, thresholds=thresholds)
        n_bins = max(map(len, thresholds)) + 1
        with (
            Blocks(
                training,
                self,
                encode,
                single_partition_rows=self._single_partition_rows,
            ) as blocks,
            Residuals(blocks, n_bins, label_type) as residuals,
        ):
            trees.append(
                self._grow_tree(partial(residuals.histograms, plain_labels), 1.0)
            )
            while len(trees) < settings.n_trees:
                residuals.add_tree(trees[-1].splits, trees[-1].steps())
                if len(trees) % interval == 0:
                    residuals.checkpoint()
                trees.append(
                    self._grow_tree(
                        partial(residuals.histograms, residual_fn), step_size
                    )
                )
        params = {
            "maxIter": len(trees),
            "stepSize": float(step_size),
            "checkpointInterval": interval,
        }
        params |= self._mllib_params()
        return self._as_pipeline(
            to_mllib(
                training.rows.sparkSession, kind, self.uid, trees, thresholds, params
            )
        )

    def _grow_tree(self, measure: Callable[..., np.ndarray], weight: float) -> Tree:
        min_leaf_rows = self.settings.min_leaf_rows
        root_histograms = measure({}, [1])
        tree = Tree(weight, {}, {}, {1: root_histograms[:, 0, 0].sum(axis=1).tolist()})
        tolerance = _TIE_TOLERANCE * np.abs(root_histograms[1]).max()
        pending = [(np.array([1]), root_histograms)] if self._depth() else []
        while pending:
            nodes, histograms = pending.pop()
            indices, features, split_bins, gains, left, right = _find_best_splits(
                histograms, min_leaf_rows, tolerance
            )
            nodes, children = nodes[indices], np.append(
                2 * nodes[indices], 2 * nodes[indices] + 1
            )
            tree.splits.update(
                zip(
                    nodes.tolist(),
                    zip(features.tolist(), split_bins.tolist(), strict=True),
                    strict=True,
                )
            )
            tree.gains.update(zip(nodes.tolist(), gains.tolist(), strict=True))
            tree.totals.update(
                zip(children.tolist(), np.hstack([left, right]).T.tolist(), strict=True)
            )

            can_expand = (2 * nodes < 2 ** self._depth()) & (
                np.maximum(left[0], right[0]) >= 2 * min_leaf_rows
            )
            smaller_children = (2 * nodes + (right[0] < left[0]))[can_expand]
            parent_indices = indices[can_expand]
            for start in range(0, len(smaller_children), NODES_PER_PASS):
                batch = slice(start, start + NODES_PER_PASS)
                smaller_hists = measure(tree.splits, smaller_children[batch].tolist())
                child_hists = np.hstack(
                    [
                        smaller_hists,
                        histograms[:, parent_indices[batch]] - smaller_hists,
                    ]
                )
                pending.append(
                    (
                        np.append(smaller_children[batch], smaller_children[batch] ^ 1),
                        child_hists,
                    )
                )
        return tree


def _find_best_splits(
    histograms: np.ndarray, min_leaf_rows: int, tolerance: float
) -> tuple[np.ndarray, ...]:
    """Return the indices of nodes with positive gain, and each best split's feature, bin, gain and child totals."""
    left = histograms.cumsum(axis=-1)
    (n_left, left_sum), (n_rows, total) = left, left[..., -1:]
    n_right = n_rows - n_left
    deviation = np.abs(left_sum - n_left * (total / n_rows))
    valid = (
        (histograms[0] > 0)
        & (np.minimum(n_left, n_right) >= max(min_leaf_rows, 1))
        & (deviation > tolerance)
    )
    gains = np.divide(
        deviation**2, n_left * n_right, out=np.zeros(valid.shape), where=valid
    ).reshape(len(total), -1)
    indices = np.flatnonzero(gains.any(axis=1))
    best = gains.argmax(axis=1)[indices]
    features, split_bins = np.divmod(best, left.shape[-1])
    best_left = left[:, indices, features, split_bins]
    return (
        indices,
        features,
        split_bins,
        gains[indices, best],
        best_left,
        left[:, indices, features, -1] - best_left,
    )


class BoostedClassifier(_Booster, Classifier):
    """Gradient-boosted tree classifier with unweighted log loss. The score is the probability of label 1."""

    def _learn(self, training: TrainingSet) -> PipelineModel:
        label = self.settings.label
        signed = training._replace(
            rows=training.rows.withColumn(label, 2 * number(label) - 1)
        )
        return self._boost(
            GBTClassificationModel,
            signed,
            log_loss_residuals,
            self.settings.learning_rate,
            np.int8,
        )


class BoostedRegressor(_Booster, Regressor):
    """Boosted trees for squared error."""

    def _learn(self, training: TrainingSet) -> PipelineModel:
        # MLlib fits each tree to the gradient of the squared error, which is twice the residual.
        return self._boost(
            GBTRegressionModel,
            training,
            squared_error_residuals,
            self.settings.learning_rate / 2,
        )
