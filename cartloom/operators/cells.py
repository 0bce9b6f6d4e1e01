"""k-d tree partitioning and local nearest-neighbour search, run inside the tasks of the neighbour join."""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

from cartloom.functions.arithmetic import TIE_DECIMALS
from cartloom.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Tolerance added to every search radius so that a point tied with the furthest neighbour is never pruned.
TIE_MARGIN = 2 * 10.0**-TIE_DECIMALS
_LEAF_POINTS = 512
_QUERIES_PER_STEP = 512


@dataclass(frozen=True)
class Cells:
    """A fixed-depth k-d tree whose leaves are the cells.

    Each node splits at the median of its highest-variance axis. Node i has children 2i and 2i + 1.
    """

    depth: int
    axes: np.ndarray
    cuts: np.ndarray
    low: np.ndarray | None = None
    high: np.ndarray | None = None

    @classmethod
    def around(cls, points: np.ndarray, depth: int) -> "Cells":
        axes = np.zeros(2**depth, int)
        cuts = np.full(2**depth, np.inf)
        stack = [(1, points)]
        while stack:
            node, subset = stack.pop()
            if node < 2 ** depth and len(subset) > 1:
                axes[node] = subset.var(axis=0).argmax()
                values = subset[:, axes[node]]
                # If the median equals the maximum, split just below it so that the right child is not empty.
                cuts[node] = min(np.median(values), np.nextafter(values.max(), -np.inf))
                stack += [
                    (2 * node, subset[values <= cuts[node]]),
                    (2 * node + 1, subset[values > cuts[node]]),
                ]
        return cls(depth, axes, cuts)

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the id of the cell containing each point."""
        nodes = np.ones(len(points), int)
        rows = np.arange(len(points))
        for _ in range(self.depth):
            nodes = 2 * nodes + (points[rows, self.axes[nodes]] > self.cuts[nodes])
        return nodes - 2**self.depth

    def boxed(self, cell_ids: np.ndarray, low: np.ndarray, high: np.ndarray) -> "Cells":
        """Return a copy with a bounding box at every node, built from boxes (or points) in the given cells."""
        shape = (2 ** (self.depth + 1), low.shape[1])
        lows = np.full(shape, np.inf)
        highs = np.full(shape, -np.inf)
        for bounds, corners, ufunc in (
            (lows, low, np.minimum),
            (highs, high, np.maximum),
        ):
            ufunc.at(bounds, cell_ids + 2**self.depth, corners)
            for level in reversed(range(self.depth)):
                parents = np.arange(2**level, 2 ** (level + 1))
                bounds[parents] = ufunc(bounds[2 * parents], bounds[2 * parents + 1])
        return replace(self, low=lows, high=highs)

    def within_reach(
        self, points: np.ndarray, radii: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each cell with the indices of the points outside it whose search radius overlaps its bounding box.

        The caller may shrink `radii` in place between iterations.
        """
        point_cells = self.locate(points)
        stack = [(1, np.arange(len(points)))]
        while stack:
            node, rows = stack.pop()
            if len(rows) == 0 or self.low[node, 0] > self.high[node, 0]:
                continue
            deltas = points[rows]
            deltas -= deltas.clip(self.low[node], self.high[node])
            rows = rows[
                np.einsum("ij,ij->i", deltas, deltas) <= (radii[rows] + TIE_MARGIN) ** 2
            ]
            cell = node - 2**self.depth
            if cell < 0:
                stack += [(2 * node, rows), (2 * node + 1, rows)]
            else:
                yield cell, rows[point_cells[rows] != cell]

    def ranked_visits(
        self, points: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return parallel arrays of point index, cell id and distance rank for the cells within each point's radius.

        The cell containing the point has rank 0.
        """
        visits = [
            (np.arange(len(points)), self.locate(points), np.full(len(points), -1.0))
        ]
        for cell, rows in self.within_reach(points, radii):
            deltas = points[rows] - points[rows].clip(
                self.low[cell + 2**self.depth], self.high[cell + 2**self.depth]
            )
            visits.append(
                (rows, np.full(len(rows), cell), np.einsum("ij,ij->i", deltas, deltas))
            )
        rows, cell_ids, distances = map(np.concatenate, zip(*visits, strict=True))
        order = np.lexsort((distances, rows))
        return (
            rows[order],
            cell_ids[order],
            np.arange(len(rows)) - np.searchsorted(rows[order], rows[order]),
        )


def compute_tree_depth(n_points: int, points_per_cell: int) -> int:
    """Return the minimum tree depth at which cells average at most `points_per_cell` points."""
    return (max(n_points - 1, 0) // points_per_cell).bit_length()


def search(
    queries: np.ndarray, radii: np.ndarray, points: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's `k` nearest points within its radius, as parallel arrays of query and point indices.

    Distances that are equal after rounding are ties, broken by the lower point index. The points are indexed in a
    local k-d tree, so a query is compared only with those that could be closer than its current neighbours.
    """
    tree = Cells.around(points, compute_tree_depth(len(points), _LEAF_POINTS))
    point_cells = tree.locate(points)
    point_ids_by_cell = _indices_by_cell(point_cells, tree.depth)
    nearest = _NearestCandidates(queries, radii, points, k)
    for cell, query_ids in enumerate(
        _indices_by_cell(tree.locate(queries), tree.depth)
    ):
        nearest.offer(query_ids, point_ids_by_cell[cell])
    for cell, query_ids in tree.boxed(point_cells, points, points).within_reach(
        queries, nearest.radii
    ):
        nearest.offer(query_ids, point_ids_by_cell[cell])
    found = nearest.indices >= 0
    return np.nonzero(found)[0], nearest.indices[found]


def _indices_by_cell(cell_ids: np.ndarray, depth: int) -> list[np.ndarray]:
    order = np.argsort(cell_ids, kind="stable")
    return np.split(order, np.searchsorted(cell_ids[order], np.arange(1, 2**depth)))


class _NearestCandidates:
    """Tracks each query's `k` nearest candidates so far and the search radius that bounds any closer point."""

    def __init__(
        self, queries: np.ndarray, radii: np.ndarray, points: np.ndarray, k: int
    ):
        self.queries = queries
        self.points = points
        self.k = k
        self.radii = radii.copy()
        self.indices = np.full((len(queries), k), -1)
        self.distances = np.full((len(queries), k), np.inf)

    def offer(self, query_ids: np.ndarray, point_ids: np.ndarray) -> None:
        for start in range(
            0, len(query_ids) if len(point_ids) else 0, _QUERIES_PER_STEP
        ):
            self._merge(
                *self._shortlist(
                    query_ids[start : start + _QUERIES_PER_STEP], point_ids
                )
            )

    def _shortlist(
        self, query_ids: np.ndarray, point_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate (query, point) pairs using a fast matrix product that is only accurate to `tolerance`."""
        queries = self.queries[query_ids]
        points = self.points[point_ids]
        query_norms = (queries**2).sum(axis=1)
        point_norms = (points**2).sum(axis=1)
        partial_sq_dists = queries @ (-2 * points.T)
        partial_sq_dists += point_norms
        radii = self.radii[query_ids]
        tolerance = 1e-13 * (query_norms + point_norms.max())
        if len(point_ids) > self.k and np.isinf(radii).any():
            kth_sq_dist = (
                np.partition(partial_sq_dists, self.k - 1, axis=1)[:, self.k - 1]
                + query_norms
            )
            radii = np.minimum(radii, np.sqrt(np.maximum(kth_sq_dist + tolerance, 0)))
        candidates = np.flatnonzero(
            partial_sq_dists
            <= ((radii + TIE_MARGIN) ** 2 + tolerance - query_norms)[:, None]
        )
        return (
            query_ids[candidates // len(point_ids)],
            point_ids[candidates % len(point_ids)],
        )

    def _merge(self, query_ids: np.ndarray, point_ids: np.ndarray) -> None:
        distances = np.linalg.norm(
            self.queries[query_ids] - self.points[point_ids], axis=1
        ).round(TIE_DECIMALS)
        updated_ids = np.unique(query_ids)
        query_ids = np.concatenate([updated_ids.repeat(self.k), query_ids])
        point_ids = np.concatenate([self.indices[updated_ids].ravel(), point_ids])
        distances = np.concatenate([self.distances[updated_ids].ravel(), distances])
        order = np.lexsort((point_ids, distances, query_ids))
        top_k = order[
            np.searchsorted(query_ids[order], updated_ids)[:, None] + np.arange(self.k)
        ]
        self.indices[updated_ids], self.distances[updated_ids] = (
            point_ids[top_k],
            distances[top_k],
        )
        self.radii[updated_ids] = np.minimum(
            self.radii[updated_ids], self.distances[updated_ids, -1]
        )
