"""Boosted trees as an MLlib model, which scores rows without Python, and which any Spark application can load."""

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartloom.functions.rows import make_struct, create_small_dataframe
from cartloom.models.splits import LEAF
from cartloom.sources.store import create_scratch_folder, scratch_scope

_TREE_SCHEMA = """treeID int, n_rows array<double>, total array<double>, gain array<double>, feature array<int>,
    threshold array<double>, left array<int>, right array<int>"""


class Tree(NamedTuple):
    """By node: the feature and cut of each split, the variance that it removes, and all row counts and target sums."""

    weight: float
    splits: dict[int, tuple[int, int]]
    gains: dict[int, float]
    totals: dict[int, list[float]]

    def steps(self) -> dict[int, float]:
        """What each leaf adds to the model's output."""
        return {
            node: self.weight * (total / n)
            for node, (n, total) in self.totals.items()
            if node not in self.splits
        }


def to_mllib(
    spark: SparkSession,
    kind: type[Model],
    uid: str,
    trees: Sequence[Tree],
    thresholds: list,
    params: dict,
) -> Model:
    """A GBT model of the given class and params. MLlib takes finished trees only in the form of a saved model."""

    def metadata(name: str, values: dict, **more) -> str:
        header = {
            "class": f"org.apache.spark.ml.{name}",
            "timestamp": 0,
            "sparkVersion": spark.version,
            "uid": uid,
        }
        return json.dumps(
            header
            | {"paramMap": values, "defaultParamMap": {"impurity": "variance"}}
            | more
        )

    name = f"{kind.__module__.removeprefix('pyspark.ml.')}.{kind.__name__}"
    of_model = metadata(name, params, numFeatures=len(thresholds), numTrees=len(trees))
    of_tree = metadata(
        "regression.DecisionTreeRegressionModel", {"featuresCol": params["featuresCol"]}
    )
    weights = [(index, of_tree, tree.weight) for index, tree in enumerate(trees)]
    with scratch_scope():
        folder = create_scratch_folder(spark)
        create_small_dataframe(spark, [[of_model]], "value string").write.text(
            f"{folder}/metadata"
        )
        create_small_dataframe(
            spark, weights, "_1 int, _2 string, _3 double"
        ).write.parquet(f"{folder}/treesMetadata")
        _build_node_table(spark, trees, thresholds).write.parquet(f"{folder}/data")
        return kind.read().session(spark).load(folder)


def _build_node_table(
    spark: SparkSession, trees: Sequence[Tree], thresholds: list
) -> DataFrame:
    table = create_small_dataframe(
        spark,
        [(index, *_flatten_tree(tree, thresholds)) for index, tree in enumerate(trees)],
        _TREE_SCHEMA,
    )
    nodes = table.select(
        "treeID", F.posexplode(F.arrays_zip(*table.columns[1:]))
    ).select("treeID", "pos", "col.*")
    # Neither choosing splits nor scoring needs the squares of the targets, so they are never summed.
    unknown = F.lit(float("nan"))
    node = make_struct(
        id=F.col("pos"),
        prediction=F.col("total") / F.col("n_rows"),
        impurity=unknown,
        impurityStats=F.array("n_rows", "total", unknown),
        rawCount=F.col("n_rows").cast("long"),
        gain=F.col("gain"),
        leftChild=F.col("left"),
        rightChild=F.col("right"),
        split=make_struct(
            featureIndex=F.col("feature"),
            leftCategoriesOrThreshold=F.array_compact(F.array("threshold")),
            numCategories=-1,
        ),
    )
    return nodes.select("treeID", node.alias("nodeData"))


def _flatten_tree(tree: Tree, thresholds: list) -> list[tuple]:
    """MLlib numbers nodes depth first, which is the order of their binary digits."""
    places = {node: place for place, node in enumerate(sorted(tree.totals, key=bin))}
    rows = []
    for node in places:
        split = (-1.0, LEAF, None, LEAF, LEAF)
        if node in tree.splits:
            feature, cut = tree.splits[node]
            split = (
                tree.gains[node],
                feature,
                thresholds[feature][cut],
                places[2 * node],
                places[2 * node + 1],
            )
        rows.append((*tree.totals[node], *split))
    return list(zip(*rows, strict=True))
