"""Distributed connected components on DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartloom.llm.frames import materialize_narrow


def connected_components(pairs_df: DataFrame, max_edges: int) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the smallest node in its component.

    Roots have no output row of their own. `max_edges` only sizes the intermediate files, so an estimate is enough.

    Each iteration picks every node's smallest neighbour as its parent. The edge to the parent is redirected to the
    grandparent, and every other edge to the parents of its endpoints (Liu and Tarjan, 2019). The edge count never
    grows, and paths shrink geometrically until the graph is a star forest. Each iteration is materialized to truncate
    the lineage and let adaptive query execution split joins that are skewed by high-degree nodes.
    """
    src_col, dst_col = pairs_df.columns
    edges_df = pairs_df.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    edges_df = materialize_narrow(edges_df.filter("node > root").distinct(), max_edges)
    while not _is_star_forest(edges_df):
        parents_df = materialize_narrow(
            edges_df.groupBy("node").agg(F.min("root").alias("parent")), max_edges
        )
        parent = F.col("parent")
        root_parent = F.coalesce("other", "root")
        is_parent_edge = F.col("root") == parent
        rewired_df = (
            edges_df.join(parents_df, "node")
            .join(parents_df.toDF("root", "other"), "root", "left")
            .select(
                F.when(is_parent_edge, F.col("node"))
                .otherwise(F.greatest(parent, root_parent))
                .alias("node"),
                F.least(parent, root_parent).alias("root"),
            )
        )
        edges_df = materialize_narrow(
            rewired_df.filter("node > root").distinct(), max_edges
        )
    return edges_df


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints_df = edges_df.select("node", F.lit(True).alias("is_leaf")).union(
        edges_df.select("root", F.lit(False))
    )
    is_invalid_leaf = (F.count("*") > 1) & F.bool_or("is_leaf")
    return (
        endpoints_df.groupBy("node")
        .agg(is_invalid_leaf.alias("tangled"))
        .filter("tangled")
        .count()
        == 0
    )
