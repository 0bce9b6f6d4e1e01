import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from cartloom.operators import cells, neighbours
from cartloom.operators.neighbours import PartitionConfig, nearest_neighbours
from tests import brute_force
from tests.support import create_indexed_df, collect_column

FEATURES = ["x", "y", "z"]

LAYOUTS = {
    "one cell": PartitionConfig(),
    "cells smaller than k": PartitionConfig(
        min_cell_rows=4, max_cell_rows=4, max_depth=5, samples_per_cell=1
    ),
    "crowded cells": PartitionConfig(min_cell_rows=10, max_depth=2, shard_rows=60),
    "one crowded cell": PartitionConfig(max_depth=0, shard_rows=50),
}


def generate_edge_case_points(n_rows, seed):
    """Generate an even mix of duplicates, grid points with tied distances, and heavy-tailed points with outliers."""
    rng = np.random.default_rng(seed)
    components = [
        np.zeros((n_rows, 3)),
        rng.integers(-2, 3, (n_rows, 3)) * 0.1,
        rng.standard_cauchy((n_rows, 3)),
    ]
    return np.choose(rng.integers(0, 3, (n_rows, 1)), components)


def search(spark, queries, points, k, **options):
    dfs = [
        create_indexed_df(spark, **dict(zip(FEATURES, matrix.T)))
        for matrix in (queries, points)
    ]
    results = collect_column(
        nearest_neighbours(*dfs, FEATURES, k, **options), "neighbours"
    )
    indices = [[match["point"]["id"] for match in matches] for matches in results]
    return np.array(indices), np.array(
        [[match["distance"] for match in matches] for matches in results]
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_knn_join_matches_brute_force(spark, layout):
    queries = generate_edge_case_points(200, seed=1)
    points = generate_edge_case_points(500, seed=2)
    indices, distances = search(spark, queries, points, 9, layout=LAYOUTS[layout])
    expected_indices, expected_distances = brute_force.find_neighbours(
        queries, points, 9
    )
    assert (indices == expected_indices).all() and np.allclose(
        distances, expected_distances, rtol=1e-12
    )


def test_approximate_search_respects_distance_bound(spark):
    queries = generate_edge_case_points(200, seed=3)
    points = generate_edge_case_points(300, seed=4)
    indices, distances = search(
        spark, queries, points, 9, reach=0.5, layout=LAYOUTS["cells smaller than k"]
    )
    assert all(len(set(row)) == 9 for row in indices)
    assert (
        distances[:, -1]
        <= brute_force.find_neighbours(queries, points, 9)[1][:, -1] / 0.5 + 1e-8
    ).all()


@pytest.mark.parametrize(
    ("layout", "most_visits"),
    [
        (PartitionConfig(min_cell_rows=125, max_cell_rows=125), 3.5),
        (PartitionConfig(max_depth=0, shard_rows=250), 7),
    ],
    ids=["64 cells", "32 slabs"],
)
def test_search_prunes_most_cells_and_shards(spark, monkeypatch, layout, most_visits):
    n_visits = spark.sparkContext.accumulator(0)
    original_search = cells.search

    def search_and_count_visits(queries, *args):
        n_visits.add(len(queries))
        return original_search(queries, *args)

    monkeypatch.setattr(neighbours, "search", search_and_count_visits)
    queries, points = np.split(np.random.default_rng(0).random((8200, 3)), [200])
    assert (
        search(spark, queries, points, 9, layout=layout)[0]
        == brute_force.find_neighbours(queries, points, 9)[0]
    ).all()
    assert n_visits.value / len(queries) <= most_visits


@pytest.mark.parametrize("n_points", [0, 4])
def test_returns_all_points_when_fewer_than_k(spark, n_points):
    indices, _ = search(
        spark,
        generate_edge_case_points(5, seed=1),
        generate_edge_case_points(n_points, seed=2),
        9,
    )
    assert [sorted(row) for row in indices] == [list(range(n_points))] * 5


def test_missing_feature_value_raises(spark):
    with pytest.raises(PySparkException, match="x has missing values"):
        search(
            spark, np.array([[np.nan, 0, 0]]), generate_edge_case_points(5, seed=2), 3
        )


@settings(max_examples=25, deadline=None)
@given(
    st.integers(0, 10**6),
    st.integers(1, 5000),
    st.integers(1, 12),
    st.sampled_from([0, 1e6]),
)
def test_task_local_search_matches_brute_force(seed, n_points, k, offset):
    queries = generate_edge_case_points(60, seed) + offset
    points = generate_edge_case_points(n_points, seed + 1) + offset
    _, matches = cells.search(queries, np.full(60, np.inf), points, k)
    assert (
        matches.reshape(60, -1) == brute_force.find_neighbours(queries, points, k)[0]
    ).all()
