"""Tests for pruning duplicate points in the nearest-neighbour join."""

import numpy as np
import pytest

from cartloom.operators import neighbours
from tests import brute_force
from tests.test_neighbours import search


@pytest.mark.parametrize(("max_copied_vectors", "n_shuffled"), [(1, 30), (0, 200)])
def test_shuffles_only_heavily_duplicated_vectors_when_within_limit(
    spark, monkeypatch, max_copied_vectors, n_shuffled
):
    queries, points = np.split(np.random.default_rng(0).random((220, 3)), [20])
    points[:30], points[30:33], queries[0] = 0.5, 0.25, 0.5
    row_counts = []
    prune_duplicates = neighbours._first_copies
    monkeypatch.setattr(
        neighbours,
        "_first_copies",
        lambda df, k: row_counts.append(df.count()) or prune_duplicates(df, k),
    )
    indices, _ = search(
        spark,
        queries,
        points,
        3,
        layout=neighbours.PartitionConfig(max_copied_vectors=max_copied_vectors),
    )
    assert (
        row_counts == [n_shuffled]
        and (indices == brute_force.find_neighbours(queries, points, 3)[0]).all()
    )
