"""A k-nearest-neighbour join that needs neither a cross join nor a broadcast of either side.

1. Partition the feature space into cells with roughly equal point counts, and group both sides by cell.
2. Search each query's home cell (the one containing it). The k-th distance there is its initial search radius.
3. Probe the few nearest other cells to tighten that radius.
4. Probe the remaining cells whose bounding box is still within the radius.

Duplicate vectors are first capped at the k points that could be selected. Cells that are still oversized are split into
slabs (parallel slices). A query probes only the slabs within its radius, which bounds task input without losing
candidates. The cells depend only on the points, so approximate results are also reproducible on any cluster.
"""

import math
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from cartloom.functions.arithmetic import TIE_DECIMALS
from cartloom.functions.rows import make_struct, create_small_dataframe, union_all
from cartloom.functions.vectors import (
    apply_to_matrix,
    to_matrix,
    assemble_feature_array,
)
from cartloom.operators.cells import TIE_MARGIN, Cells, compute_tree_depth, search
from cartloom.operators.sampling import sample_rows
from cartloom.sources.store import materialize, materialize_all


@dataclass(frozen=True)
class PartitionConfig:
    """Partitioning settings for the join. They affect speed and memory, but never the result of an exact search."""

    min_cell_rows: int = 4_000
    max_cell_rows: int = 100_000
    # Maximum rows per task from either side of the join.
    shard_rows: int = 200_000
    # Limit the data collected and broadcast: 2 ** max_depth bounding boxes, and a few sampled vectors per cell.
    max_depth: int = 15
    samples_per_cell: int = 32
    # Number of nearby cells a query probes before fixing its search radius for the remaining cells.
    nearest_cells: int = 3
    # Maximum number of hashes of heavily duplicated vectors to broadcast.
    max_copied_vectors: int = 500_000


class _CellSplits(NamedTuple):
    """A cell's split points along the unit vector `direction`. `cuts` is empty if the cell fits in one task."""

    direction: list[float]
    cuts: list[float]


def nearest_neighbours(
    queries: DataFrame,
    points: DataFrame,
    features: Sequence[str],
    k: int,
    reach: float = 1.0,
    layout: PartitionConfig = PartitionConfig(),
) -> DataFrame:
    """Add `neighbours` to `queries`: an array of each row's `k` nearest `points`, or all points if there are fewer.

    Each element is a struct of the Euclidean `distance` and the `point`, which holds the non-feature columns of
    `points`. Elements are ordered by distance rounded to nine decimals, with ties broken by those columns.

    The result is exact when `reach` is 1. With a lower value, a query probes only the cells within that fraction of its
    radius; it still gets `k` neighbours, none further away than its true k-th distance divided by `reach`.

    `points` is read several times, so materialize it first.
    """
    if k < 1 or not 0 < reach <= 1:
        raise ValueError(
            f"k must be at least 1 and reach within (0, 1], but got {k} and {reach}."
        )
    points = points.select(
        assemble_feature_array(features).alias("vector"),
        F.struct(*points.drop(*features)).alias("point"),
    )
    cells = _build_cells(points, layout)
    home_cell = apply_to_matrix(cells.locate, F.col("vector"), "long")
    # These IDs are nondeterministic, so materialize them right away to keep them stable across task retries.
    queries_with_id = queries.select(
        F.monotonically_increasing_id().alias("query"),
        assemble_feature_array(features).alias("vector"),
        F.struct("*").alias("row"),
    )
    capped_points = _cap_duplicate_vectors(points, k, layout)
    queries, points = materialize_all(
        *[df.withColumn("cell", home_cell) for df in (queries_with_id, capped_points)]
    )
    boxes = _bounding_boxes(points, len(features)).toArrow()
    splits = _compute_cell_splits(points, boxes, layout)

    home_probes = queries.select(
        "query",
        "vector",
        "cell",
        F.lit(math.inf).alias("radius"),
        F.lit(True).alias("is_home"),
    )
    candidates = [_search_cells(home_probes, points, splits, range(1), k, layout)]
    oversized_cells = [cell for cell, split in splits.items() if split.cuts]
    bounded_cells = cells.boxed(
        boxes["cell"].to_numpy(), to_matrix(boxes["low"]), to_matrix(boxes["high"])
    )
    for ranks in (
        range(1, layout.nearest_cells + 1),
        range(layout.nearest_cells + 1, sys.maxsize),
    ):
        if ranks.start < 2**cells.depth or oversized_cells:
            candidates[-1] = materialize(candidates[-1])
            queries_with_radius = _with_search_radius(queries, union_all(candidates), k)
            probes = materialize(
                _with_candidate_cells(
                    queries_with_radius, bounded_cells, oversized_cells, reach, ranks
                )
            )
            probes = probes.select("query", "vector", "radius", F.inline("visits"))
            candidates.append(_search_cells(probes, points, splits, ranks, k, layout))

    top_k = _merge_top_k(union_all(candidates), k)
    neighbours = F.coalesce(
        F.transform("found", lambda entry: entry.dropFields("rounded")), F.array()
    )
    return queries.join(top_k, "query", "left").select(
        "row.*", neighbours.alias("neighbours")
    )


def _cap_duplicate_vectors(
    points: DataFrame, k: int, layout: PartitionConfig
) -> DataFrame:
    """Keep at most `k` points per distinct vector. Hashes are counted first to avoid shuffling infrequent vectors."""
    counts = points.groupBy(F.xxhash64("vector").alias("hash")).count()
    frequent_hashes = materialize(counts.where(F.col("count") > k).select("hash"))
    if frequent_hashes.count() > layout.max_copied_vectors:
        return _first_copies(points, k)
    join_cond = F.xxhash64("vector") == F.col("hash")
    rare, frequent = (
        points.join(F.broadcast(frequent_hashes), join_cond, how)
        for how in ("left_anti", "left_semi")
    )
    return rare.union(_first_copies(frequent, k))


def _first_copies(points: DataFrame, k: int) -> DataFrame:
    """Keep the first `k` points per vector. Spark also applies this limit on the map side, before the shuffle."""
    # Adding the hash does not change the groups, but it is much faster to sort by than an array.
    row_number = F.row_number().over(
        Window.partitionBy(F.xxhash64("vector"), "vector").orderBy("point")
    )
    return (
        points.withColumn("copy_no", row_number)
        .where(F.col("copy_no") <= k)
        .drop("copy_no")
    )


def _build_cells(points: DataFrame, layout: PartitionConfig) -> Cells:
    """Build cells from a sample. Cell count and size both grow with sqrt(n_points), until cells hit `max_cell_rows`."""
    n_points = points.count()
    cell_rows = min(
        max(math.isqrt(n_points * layout.min_cell_rows), layout.min_cell_rows),
        layout.max_cell_rows,
    )
    depth = min(compute_tree_depth(n_points, cell_rows), layout.max_depth)
    sample = sample_rows(points, layout.samples_per_cell * 2**depth).select("vector")
    return Cells.around(np.unique(to_matrix(sample.toArrow()["vector"]), axis=0), depth)


def _bounding_boxes(points: DataFrame, n_features: int) -> DataFrame:
    coordinates = [F.col("vector")[axis] for axis in range(n_features)]
    return points.groupBy("cell").agg(
        F.count("*").alias("n_points"),
        F.array(*map(F.min, coordinates)).alias("low"),
        F.array(*map(F.max, coordinates)).alias("high"),
    )


def _compute_cell_splits(
    points: DataFrame, boxes: pa.Table, layout: PartitionConfig
) -> dict[int, _CellSplits]:
    """Split each non-empty cell along its bounding box diagonal into slabs of up to roughly `shard_rows` points."""
    splits, n_slabs = {}, {}
    for cell, n_points, low, high in zip(*boxes.to_pydict().values(), strict=True):
        # Scale each axis differently so that points on a grid do not project onto the same value.
        diagonal = np.subtract(high, low) * np.sqrt(np.linspace(2, 3, len(low)))
        if n_points > layout.shard_rows and diagonal.any():
            n_slabs[cell] = math.ceil(n_points / layout.shard_rows)
        splits[cell] = _CellSplits(
            (diagonal / np.linalg.norm(diagonal)).tolist() if cell in n_slabs else [],
            [],
        )
    if n_slabs:
        directions = [(cell, splits[cell].direction) for cell in n_slabs]
        directions = create_small_dataframe(
            points.sparkSession, directions, "cell long, direction array<double>"
        )
        n_steps = 4 * max(n_slabs.values())
        quantiles_expr = F.percentile_approx(
            _scalar_projection(), [step / n_steps for step in range(n_steps)]
        )
        for cell, quantiles in (
            points.join(directions, "cell")
            .groupBy("cell")
            .agg(quantiles_expr)
            .collect()
        ):
            splits[cell].cuts.extend(
                quantiles[slab * n_steps // n_slabs[cell]]
                for slab in range(1, n_slabs[cell])
            )
    return splits


def _scalar_projection() -> Column:
    """Project `vector` onto `direction`. The gap between two projections is a lower bound on the vectors' distance."""
    terms = F.transform(
        "direction", lambda weight, axis: weight * F.col("vector")[axis]
    )
    return F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)


def _with_search_radius(queries: DataFrame, found: DataFrame, k: int) -> DataFrame:
    """Return each query's vector and current k-th distance. Only the candidates' distances are read and shuffled."""
    distances = F.sort_array(F.flatten(F.collect_list("distance")))
    radii = (
        found.select("query", "found.distance")
        .groupBy("query")
        .agg(F.get(distances, k - 1).alias("radius"))
    )
    radius = F.coalesce("radius", F.lit(math.inf)).alias("radius")
    return queries.join(radii, "query", "left").select("query", "vector", radius)


def _with_candidate_cells(
    queries: DataFrame,
    cells: Cells,
    oversized_cells: list[int],
    reach: float,
    ranks: range,
) -> DataFrame:
    """Add `visits`: the cells that could hold a nearer point and whose distance rank is in `ranks`.

    Rank 0 is the home cell, which is probed again if it has multiple slabs. Queries with no cells to probe are dropped.
    """

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, cell_ids, rank = cells.ranked_visits(
                to_matrix(batch["vector"]), batch["radius"].to_numpy() * reach
            )
            mask = (ranks.start <= rank) & (rank < ranks.stop) | (rank == 0) & np.isin(
                cell_ids, oversized_cells
            )
            probes = pa.StructArray.from_arrays(
                [cell_ids[mask], rank[mask] == 0], ["cell", "is_home"]
            )
            query_indices, offsets = np.unique(rows[mask], return_index=True)
            probes = pa.ListArray.from_arrays(np.append(offsets, len(probes)), probes)
            yield batch.take(query_indices).append_column("visits", probes)

    schema = "query long, vector array<double>, radius double, visits array<struct<cell long, is_home boolean>>"
    return queries.mapInArrow(route_queries, schema)


def _search_cells(
    probes: DataFrame,
    points: DataFrame,
    splits: dict[int, _CellSplits],
    ranks: range,
    k: int,
    layout: PartitionConfig,
) -> DataFrame:
    """Return up to `k` points within the search radius as `found`, for each probe and slab that has any.

    In its home cell, a query probes only slabs ranked in `ranks`: its own is 0, the two adjacent ones 2, and so on.
    Each cell's probes are split into shards of bounded size, and each (shard, slab) pair runs as a separate task.
    """
    plan, n_tasks = [], 0
    for cell, n_probes in probes.groupBy("cell").count().collect():
        if cell in splits:
            n_shards = math.ceil(n_probes / layout.shard_rows)
            plan.append((cell, n_tasks, n_shards, *splits[cell]))
            n_tasks += n_shards * (len(splits[cell].cuts) + 1)
    # Small enough to broadcast: one row per cell (at most 2 ** max_depth) and at most one split point per task.
    plan_schema = "cell long, first_task int, n_shards int, direction array<double>, cuts array<double>"
    plan_df = F.broadcast(
        create_small_dataframe(probes.sparkSession, plan, plan_schema)
    )

    def locate_slab(offset: Column | int) -> Column:
        return F.size(
            F.filter("cuts", lambda boundary: boundary < F.col("height") + offset)
        )

    def group_by_task(
        df: DataFrame, columns: list[str], slab_ids: Column, shard_ids: Column
    ) -> GroupedData:
        projected = (
            df.join(plan_df, "cell")
            .withColumn("height", _scalar_projection())
            .withColumn("own_slab", locate_slab(0))
        )
        replicated = projected.withColumn("slab", F.explode(slab_ids)).withColumn(
            "shard", F.explode(shard_ids)
        )
        routed = replicated.select(
            F.expr("first_task + slab * n_shards + shard").alias("task"), *columns
        )
        return routed.repartitionById(max(n_tasks, 1), "task").groupBy("task")

    def search_shard(query_table: pa.Table, point_table: pa.Table) -> pa.Table:
        if not len(query_table) or not len(point_table):
            return to_arrow_schema(schema).empty_table()
        sort_keys = [(field.name, "ascending") for field in point_table["point"].type]
        point_table = point_table.take(
            pc.sort_indices(pa.Table.from_struct_array(point_table["point"]), sort_keys)
        )
        query_vectors = to_matrix(query_table["vector"])
        point_vectors = to_matrix(point_table["vector"])
        query_indices, point_indices = search(
            query_vectors, query_table["radius"].to_numpy(), point_vectors, k
        )
        distances = np.linalg.norm(
            query_vectors[query_indices] - point_vectors[point_indices], axis=1
        )
        fields = [point_table["point"].take(point_indices).combine_chunks(), distances]
        entries = pa.StructArray.from_arrays(fields, ["point", "distance"])
        matched_queries, offsets = np.unique(query_indices, return_index=True)
        candidates = pa.ListArray.from_arrays(
            np.append(offsets, len(query_indices)), entries
        )
        return pa.table(
            {"query": query_table["query"].take(matched_queries), "found": candidates}
        )

    entry = F.struct("point", F.lit(0.0).alias("distance"))
    schema = points.select(
        F.col("cell").alias("query"), F.array(entry).alias("found")
    ).schema.toNullable()
    radius = F.col("radius") + TIE_MARGIN
    own_slab = F.col("own_slab")
    slabs_in_radius = F.sequence(locate_slab(-radius), locate_slab(radius))
    target_slabs = F.filter(
        slabs_in_radius,
        lambda slab: ~F.col("is_home")
        | (2 * F.abs(slab - own_slab)).between(ranks[0], ranks[-1]),
    )
    query_groups = group_by_task(
        probes,
        ["query", "vector", "radius"],
        target_slabs,
        F.array(F.pmod(F.hash("query"), "n_shards")),
    )
    point_groups = group_by_task(
        points,
        ["vector", "point"],
        F.array(own_slab),
        F.sequence(F.lit(0), F.col("n_shards") - 1),
    )
    return query_groups.cogroup(point_groups).applyInArrow(search_shard, schema)


def _merge_top_k(found: DataFrame, k: int) -> DataFrame:
    """Merge each query's candidates (one short list per shard searched) into its top `k`, breaking ties by point."""

    def to_sortable_struct(entry: Column) -> Column:
        # Match NumPy's rounding exactly, since it determines the ties within a task.
        rounded = F.rint(entry["distance"] * 10.0**TIE_DECIMALS) / 10.0**TIE_DECIMALS
        return make_struct(
            rounded=rounded, point=entry["point"], distance=entry["distance"]
        )

    nearest = F.slice(
        F.sort_array(
            F.transform(F.flatten(F.collect_list("found")), to_sortable_struct)
        ),
        1,
        k,
    )
    return found.groupBy("query").agg(nearest.alias("found"))
