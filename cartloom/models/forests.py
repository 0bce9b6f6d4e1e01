"""Random forests stored as a distributed table, so no single process holds an entire forest or its training rows.

1. The top levels of each tree (`crowns`: nodes with more than `SUBTREE_ROWS` rows) grow one level per pass over the
   cached rows. Each block builds per-node histograms, which are merged in a shuffle (Panda et al., 2009).
2. Below the top levels, rows are grouped by tree and node, and one subtree is trained and stored per group.
3. Rows are scored by joining them with the subtrees they are routed to.

Both training phases choose each split with the same rule, using all rows in the node.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartloom.functions.rows import create_small_dataframe
from cartloom.functions.vectors import (
    apply_to_matrix,
    to_matrix,
    assemble_feature_array,
)
from cartloom.models.base import (
    SHARE,
    VALUE,
    Classifier,
    Learner,
    TrainingSet,
    with_outputs,
)
from cartloom.models.blocks import Block, Blocks
from cartloom.models.splits import (
    LEAF,
    BootstrapSample,
    SplitRule,
    Subtree,
    bin_type,
    group_by_tree,
    route_rows_to_nodes,
    compress_arrays,
    compute_bin_thresholds,
    to_bins,
    unpack,
)
from cartloom.operators.sampling import sample_rows
from cartloom.operators.stage import Setting, TableStage
from cartloom.sources.store import materialize

# Approximate per-task limits: training rows per subtree, nodes per subtree group (`grove`), and rows to score.
SUBTREE_ROWS = 500_000
GROVE_NODES = 4_000_000
SHARD_ROWS = 100_000

_TREES_PER_TASK = 8

# As in MLlib, candidate thresholds are quantiles of a sample of this many rows, or `max_bins` squared if larger.
_THRESHOLD_ROWS = 10_000

_SUBTREE_SCHEMA = "tree long, node long, n_nodes long, subtree binary"


class ForestModel(TableStage, Model):
    """Averages the predictions of trees stored as top-level splits in `crowns` and one subtree per row of `table`."""

    features = Setting("The feature columns.", ())
    thresholds = Setting("Each feature's bin boundaries.", ())
    n_trees = Setting("The number of trees.", 1)
    crowns = Setting(
        "The tree, node, feature and last left bin of each split above the subtrees.",
        (),
    )
    classify = Setting(
        "Whether the mean is a classifier's score rather than a regressor's prediction.",
        False,
    )

    def _transform(self, df: DataFrame) -> DataFrame:
        """Score each distinct binned feature vector (`_cell`) once and join the results back to the input rows."""
        settings = self.settings
        thresholds = self.settings.thresholds

        def to_cell_keys(matrix: np.ndarray) -> list[bytes]:
            bins = np.ascontiguousarray(to_bins(matrix, thresholds).T)
            return bins.view(f"V{bins[0].nbytes}").ravel().tolist()

        binned_df = materialize(
            df.withColumn(
                "_cell",
                apply_to_matrix(
                    to_cell_keys, assemble_feature_array(settings.features), "binary"
                ),
            )
        )
        totals_df = materialize(self._leaf_totals(binned_df.select("_cell").distinct()))
        scored_df = binned_df.join(totals_df, "_cell")
        mean = F.col("_total") / settings.n_trees
        return with_outputs(
            scored_df, mean, SHARE if settings.classify else VALUE
        ).drop("_cell", "_total")

    def _leaf_totals(self, cells_df: DataFrame) -> DataFrame:
        """Sum the leaf values for each cell, routing it only to the subtree groups it reaches: at most one per tree."""
        spark = cells_df.sparkSession
        top_splits = group_by_tree(self.settings.crowns)
        dtype = bin_type(self.settings.thresholds)
        subtree_groups, n_nodes = defaultdict(dict), 0
        for tree, node, size in sorted(
            self.table.select("tree", "node", "n_nodes").collect()
        ):
            subtree_groups[tree][node], n_nodes = n_nodes // GROVE_NODES, n_nodes + size

        def decode_bins(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
            return (
                np.frombuffer(b"".join(rows["_cell"].to_pylist()), dtype)
                .reshape(len(rows), -1)
                .T.copy()
            )

        def route_to_groups(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                bins = decode_bins(batch)
                rows_by_group = defaultdict(list)
                for tree, roots in subtree_groups.items():
                    for node, rows in route_rows_to_nodes(
                        top_splits[tree], bins, np.arange(len(batch)), roots
                    ):
                        rows_by_group[roots[node]].append(rows)
                for group_id, index_arrays in rows_by_group.items():
                    rows = np.flatnonzero(np.bincount(np.concatenate(index_arrays)))
                    yield batch.take(rows).append_column(
                        "grove", np.full(len(rows), group_id)
                    )

        def sum_leaf_values(cells: pa.Table, subtrees: pa.Table) -> pa.Table:
            totals = np.zeros(len(cells))
            if len(cells):
                bins = decode_bins(cells)
                subtree_columns = subtrees.select(
                    ["tree", "node", "subtree"]
                ).to_pydict()
                for tree, roots in sorted(
                    group_by_tree(zip(*subtree_columns.values(), strict=True)).items()
                ):
                    for node, rows in route_rows_to_nodes(
                        top_splits[tree], bins, np.arange(len(totals)), roots
                    ):
                        totals[rows] += Subtree(*unpack(*roots[node])).predict(
                            bins, rows
                        )
            return cells.select(["_cell"]).append_column("total", pa.array(totals))

        routed_df = materialize(
            cells_df.mapInArrow(route_to_groups, "_cell binary, grove long")
        )
        n_shards = {
            group_id: math.ceil(count / SHARD_ROWS)
            for group_id, count in routed_df.groupBy("grove").count().collect()
        }
        shard_counts_df = F.broadcast(
            create_small_dataframe(spark, n_shards.items(), "grove long, n_shards int")
        )
        # Small enough to broadcast: one row per subtree, so a few per tree for every `SUBTREE_ROWS` training rows.
        group_lookup = [
            (tree, *root, n_shards.get(root[1]))
            for tree, roots in subtree_groups.items()
            for root in roots.items()
        ]
        group_lookup = F.broadcast(
            create_small_dataframe(
                spark, group_lookup, "tree long, node long, grove long, n_shards int"
            )
        )
        sharded_dfs = (
            routed_df.join(shard_counts_df, "grove").withColumn(
                "shard", F.pmod(F.hash("_cell", "grove"), "n_shards")
            ),
            self.table.join(group_lookup, ["tree", "node"]).withColumn(
                "shard", F.expr("explode(sequence(0, n_shards - 1))")
            ),
        )
        keys = ["grove", "shard"]
        n_partitions = 2 * sum(n_shards.values()) or 1
        grouped_cells, grouped_subtrees = (
            df.repartition(n_partitions, *keys).groupBy(keys) for df in sharded_dfs
        )
        partials_df = grouped_cells.cogroup(grouped_subtrees).applyInArrow(
            sum_leaf_values, "_cell binary, total double"
        )
        # Sum in sorted order so that floating-point rounding does not depend on the order the partial sums arrive in.
        total = F.aggregate(
            F.sort_array(F.collect_list("total")), F.lit(0.0), lambda acc, x: acc + x
        )
        return partials_df.groupBy("_cell").agg(total.alias("_total"))


def grow_forest(learner: Learner, training: TrainingSet, max_depth: int) -> ForestModel:
    """Fit a forest with the learner's settings. The subtree table stays in scratch storage until the model is saved."""
    settings = learner.settings
    classify = isinstance(learner, Classifier)
    weights = training.class_weights
    thresholds = candidate_thresholds(learner, training)
    rule = SplitRule(
        n_features=len(thresholds),
        n_tried=_feature_subset_size(
            settings.features_per_split, len(thresholds), classify
        ),
        n_bins=max(map(len, thresholds)) + 1,
        max_depth=max_depth,
        min_leaf_rows=settings.min_leaf_rows,
        seed=settings.seed,
        positive_weight=weights[1] / weights[0] if weights else 1.0,
    )
    with Blocks(
        training, learner, lambda features: to_bins(features, thresholds)
    ) as blocks:
        top_splits, roots, leaves = _grow_top_levels(blocks, rule, settings.n_trees)
        n_partitions = math.ceil(settings.n_trees / _TREES_PER_TASK) * math.ceil(
            training.n_rows / SUBTREE_ROWS
        )
        subtrees_df = _grow_subtrees(blocks, rule, top_splits, roots, n_partitions)
        forest_df = materialize(
            subtrees_df.union(_build_leaf_subtrees(subtrees_df.sparkSession, leaves))
        )
    fitted_params = {
        "thresholds": thresholds,
        "crowns": top_splits,
        "classify": classify,
    }
    return ForestModel(
        forest_df, features=settings.features, n_trees=settings.n_trees, **fitted_params
    )


def candidate_thresholds(learner: Learner, training: TrainingSet) -> list[list[float]]:
    """Compute each feature's bin boundaries from a sample of the training rows."""
    settings = learner.settings
    sample = sample_rows(
        training.rows,
        max(_THRESHOLD_ROWS, settings.max_bins**2),
        settings.keys,
        settings.seed,
    )
    sample = to_matrix(
        sample.select(assemble_feature_array(settings.features)).toArrow().column(0)
    )
    return [compute_bin_thresholds(values, settings.max_bins) for values in sample.T]


def _feature_subset_size(strategy: str, n_features: int, classify: bool) -> int:
    presets = {
        "all": n_features,
        "sqrt": n_features**0.5,
        "log2": math.log2(n_features),
        "onethird": n_features / 3,
    }
    presets["auto"] = presets["sqrt" if classify else "onethird"]
    if (count := presets.get(strategy.lower())) is None:
        count = int(strategy) if strategy.isdigit() else float(strategy) * n_features
    return min(max(math.ceil(count), 1), n_features)


def _grow_top_levels(
    blocks: Blocks, rule: SplitRule, n_trees: int
) -> tuple[list, list, list]:
    """Split nodes larger than `SUBTREE_ROWS`. Return the splits, the subtree roots below them and any large leaves."""

    def build_histograms(
        tree: int, node: int, sample: BootstrapSample, rows: np.ndarray
    ) -> bytes:
        feature_subset = rule.tried(tree, np.array([node]))
        return np.array(
            list(rule.histograms(sample, rows, np.zeros(1, int), feature_subset))
        ).tobytes()

    def find_best_split(group: pa.Table) -> pa.Table:
        tree = group["tree"][0].as_py()
        node = group["node"][0].as_py()
        histograms = sum(map(np.frombuffer, group["data"].to_pylist())).reshape(
            -1, 2, 1, rule.n_bins
        )
        feature_subset, (n_rows, label_sum) = rule.tried(
            tree, np.array([node])
        ), histograms[0].sum(axis=(1, 2))
        (feature,), (split_bin,) = rule.best(histograms, feature_subset)
        n_left = histograms[
            feature_subset[:, 0] == feature, 0, 0, : split_bin + 1
        ].sum()
        split = {
            "tree": tree,
            "node": node,
            "feature": feature,
            "cut": split_bin,
            "sizes": [n_left, n_rows - n_left],
        }
        return pa.Table.from_pylist(
            [split | {"value": rule.weigh(n_rows, label_sum)[1]}]
        )

    top_splits, roots, leaves = [], [], []
    sizes = {(tree, 1): blocks.n_rows for tree in range(n_trees)}
    while True:
        roots += [node_key for node_key, size in sizes.items() if size <= SUBTREE_ROWS]
        large_nodes, sizes = [
            node_key for node_key, size in sizes.items() if size > SUBTREE_ROWS
        ], {}
        if not large_nodes:
            return top_splits, roots, leaves
        grouped = _summarise_per_node(
            blocks, rule, top_splits, large_nodes, build_histograms
        ).groupBy("tree", "node")
        schema = "tree long, node long, feature long, cut long, sizes array<double>, value double"
        for tree, node, feature, split_bin, (n_left, n_right), value in sorted(
            grouped.applyInArrow(find_best_split, schema).collect()
        ):
            if feature != LEAF and rule.may_split(node):
                top_splits.append((tree, node, feature, split_bin))
                sizes |= {(tree, 2 * node): n_left, (tree, 2 * node + 1): n_right}
            else:
                leaves.append((tree, node, value))


def _grow_subtrees(
    blocks: Blocks, rule: SplitRule, crowns: list, roots: list, n_partitions: int
) -> DataFrame:
    def compress_rows(
        tree: int, node: int, sample: BootstrapSample, rows: np.ndarray
    ) -> bytes:
        return compress_arrays(*[array.take(rows, axis=-1) for array in sample])

    def grow_subtree(group: pa.Table) -> pa.Table:
        tree = group["tree"][0].as_py()
        node = group["node"][0].as_py()
        parts = zip(
            *map(unpack, group.sort_by("block")["data"].to_pylist()), strict=True
        )
        subtree = rule.grow(
            tree,
            node,
            BootstrapSample(
                *[np.ascontiguousarray(np.hstack(arrays)) for arrays in parts]
            ),
        )
        row = {
            "tree": tree,
            "node": node,
            "n_nodes": len(subtree.features),
            "subtree": compress_arrays(*subtree),
        }
        return pa.Table.from_pylist([row])

    samples_df = _summarise_per_node(
        blocks, rule, crowns, roots, compress_rows
    ).repartition(n_partitions, "tree", "node")
    return samples_df.groupBy("tree", "node").applyInArrow(
        grow_subtree, _SUBTREE_SCHEMA
    )


def _build_leaf_subtrees(spark: SparkSession, leaves: list) -> DataFrame:
    rows = [
        (
            tree,
            node,
            1,
            compress_arrays(np.array([LEAF]), np.array([0]), np.array([value])),
        )
        for tree, node, value in leaves
    ]
    return create_small_dataframe(spark, rows, _SUBTREE_SCHEMA)


def _summarise_per_node(
    blocks: Blocks, rule: SplitRule, crowns: list, node_keys: list, summarise: Callable
) -> DataFrame:
    """Apply `summarise` to each block's bootstrap rows at each (tree, node) in `node_keys`, giving a `data` column."""
    crowns, nodes_by_tree = group_by_tree(crowns), group_by_tree(node_keys)

    def summarise_block(block: Block) -> Iterator[pa.RecordBatch]:
        for tree, nodes in nodes_by_tree.items():
            sample = BootstrapSample(
                block.features,
                rule.bootstrap(tree, block.number, len(block.labels)),
                block.labels,
            )
            summaries = [
                {
                    "tree": tree,
                    "node": node,
                    "block": block.number,
                    "data": summarise(tree, node, sample, rows),
                }
                for node, rows in route_rows_to_nodes(
                    crowns[tree], sample.bins, np.flatnonzero(sample.draws > 0), nodes
                )
            ]
            if summaries:
                yield pa.RecordBatch.from_pylist(summaries)

    return blocks.flat_map(
        summarise_block, "tree long, node long, block long, data binary"
    )
