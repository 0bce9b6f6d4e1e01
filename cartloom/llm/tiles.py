"""Find connected components within groups by pairwise comparison, without one row per pair or one task per group.

Each group is partitioned into blocks of bounded load. A tile is a pair of blocks that one task compares in memory. The
task returns only a spanning forest, so it emits fewer edges than the tile has nodes.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartloom.llm.components import connected_components
from cartloom.llm.frames import materialize_narrow
from cartloom.session import pickle_module_by_value

pickle_module_by_value(__name__)

PairTest = Callable[[pa.Table], np.ndarray]

_ANCHOR_LOAD = 1 / 8


def connect_within_groups(
    members: DataFrame, features: DataFrame, predicate: PairTest
) -> DataFrame:
    """Link all pairs that share a group and satisfy `predicate`, and return the connected components (`node`, `root`).

    `members` has the columns `group`, `node` and `load` (the fraction of a block that the node occupies). `features`
    has one row per `node`. `predicate` takes rows of `features` and returns a symmetric adjacency matrix.

    A group that fits in one block is processed in a single tile. In larger groups, a few random anchors are first
    compared with every block, which connects a large cluster of similar members at linear cost. Pairs within the
    group's largest component are then redundant, so only members outside it are compared with all others. No pair that
    could affect the result is skipped.
    """
    n_members = members.count()
    checkpoint = partial(materialize_narrow, max_rows=n_members)
    group_loads = checkpoint(members.groupBy("group").agg(F.sum("load").alias("total")))
    is_anchor = (F.col("total") <= 1) | (
        F.pmod(F.xxhash64("node"), F.ceil(F.col("total") / _ANCHOR_LOAD)) == 0
    )
    members = checkpoint(
        members.join(group_loads, "group").select(
            "group", "node", "load", is_anchor.alias("meets_all")
        )
    )
    components = connected_components(
        _find_links(
            members, checkpoint(_compute_tile_layouts(members)), features, predicate
        ),
        n_members,
    )

    non_anchors = members.filter("NOT meets_all")
    if not non_anchors.count():
        return components
    non_anchors = checkpoint(
        non_anchors.join(components, "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        )
    )
    component_sizes = non_anchors.groupBy("group", "root").count()
    largest_components = checkpoint(
        component_sizes.groupBy("group").agg(
            F.max(F.struct("count", "root")).root.alias("largest")
        )
    )
    non_anchors = checkpoint(
        non_anchors.join(largest_components, "group").withColumn(
            "meets_all", F.col("root") != F.col("largest")
        )
    )
    if not non_anchors.filter("meets_all").count():
        return components
    return connected_components(
        components.union(
            _find_links(
                non_anchors,
                checkpoint(_compute_tile_layouts(non_anchors)),
                features,
                predicate,
            )
        ),
        n_members,
    )


def _compute_tile_layouts(members: DataFrame) -> DataFrame:
    """Count the blocks each group needs for its `meets_all` members (`n_front`) and its other members (`n_back`).

    Groups with no `meets_all` members are omitted.
    """
    compare_all = F.col("meets_all")
    load = F.col("load")
    n_front = F.sum(F.when(compare_all, load))
    n_back = F.sum(F.when(compare_all, 0.0).otherwise(load))
    layouts = members.groupBy("group").agg(
        F.ceil(n_front).alias("n_front"), F.ceil(n_back).alias("n_back")
    )
    return layouts.filter("n_front > 0")


def _find_links(
    members: DataFrame, layouts: DataFrame, features: DataFrame, predicate: PairTest
) -> DataFrame:
    """Compare each `meets_all` member with the rest of its group, and return each tile's spanning forest edges."""
    compare_all, n_front, n_back = map(F.col, ("meets_all", "n_front", "n_back"))
    member_hash = F.xxhash64("node", "group")
    paired_blocks = F.sequence(
        F.lit(0), F.when(compare_all, n_front + n_back).otherwise(n_front) - 1
    )
    tile_rows = (
        members.join(layouts, "group")
        .withColumn(
            "block",
            F.when(compare_all, F.pmod(member_hash, n_front)).otherwise(
                n_front + F.pmod(member_hash, n_back)
            ),
        )
        .join(features, "node")
        .withColumn("partner", F.explode(paired_blocks))
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .select("group", "low", "high", *features.columns)
    )
    return tile_rows.groupBy("group", "low", "high").applyInArrow(
        lambda tile: _build_spanning_forest(tile, predicate), "node long, root long"
    )


def _build_spanning_forest(tile: pa.Table, predicate: PairTest) -> pa.Table:
    nodes = tile["node"].to_numpy()
    adjacency = predicate(tile)
    roots = nodes.copy()
    unvisited = np.ones(len(nodes), bool)
    for root_index in np.argsort(nodes):
        frontier = [root_index] if unvisited[root_index] else []
        while len(frontier):
            roots[frontier], unvisited[frontier] = nodes[root_index], False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return pa.table({"node": nodes[roots != nodes], "root": roots[roots != nodes]})
