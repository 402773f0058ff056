"""One shard of the nearest-neighbour index: a robust-pruned directed graph (Subramanya et al., 2019).

Nodes are inserted in batches of increasing size. A greedy search finds each node's candidate neighbours. Pruning drops
a candidate if an already selected neighbour is much closer to it, which keeps edges diverse in direction and length.
Search and pruning are vectorised across each batch.

The nearest vectors are those with the largest inner product. The graph is built on the vectors inverted in the unit
sphere (Zhou et al., 2019), which brings together the high-norm vectors that dominate such searches.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from dealsift.llm.arrays import concat_ranges, find_run_bounds
from dealsift.llm.vectors import rescale_matrix

NO_NODE = -1
_NUM_ENTRY_POINTS = 32
_EXPANSIONS_PER_STEP = 4
_VALUES_PER_BATCH = 1 << 14
_MIN_NORM = 1e-6


@dataclass(frozen=True)
class GraphSettings:
    """`degree` is the maximum out-degree and `build_beam` the build-time beam width. Higher `relaxation` prunes less."""

    degree: int = 40
    build_beam: int = 64
    relaxation: float = 1.2
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.degree, self.build_beam, self.relaxation) < 1:
            raise ValueError(
                "The degree, the beam and the relaxation must be at least 1"
            )


def build_graph(
    vectors: np.ndarray, settings: GraphSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Build a graph over distinct non-zero vectors and return its adjacency lists and entry points.

    Each adjacency list is a row padded with `NO_NODE`. Searches start at the entry points, which reach every node.
    """
    scaled = rescale_matrix(vectors, axis=None)
    points = (
        scaled / np.maximum(_squared_norms(scaled), _MIN_NORM**2)[:, None]
    ).astype(np.float32)
    order = np.random.default_rng(settings.seed).permutation(len(points))
    builder = _GraphBuilder(points, settings)
    num_inserted = 1
    while num_inserted < len(order):
        batch = order[
            num_inserted : num_inserted
            + min(1 + num_inserted // 4, _compute_batch_size(points))
        ]
        builder.insert(batch, order[: min(num_inserted, _NUM_ENTRY_POINTS)])
        num_inserted += len(batch)
    edges = builder.finish()
    return edges, _extend_entry_points(
        edges,
        np.union1d(
            order[:_NUM_ENTRY_POINTS],
            np.argsort(_squared_norms(points))[:_NUM_ENTRY_POINTS],
        ),
    )


def search_graph(
    vectors: np.ndarray,
    edges: np.ndarray,
    entry_points: np.ndarray,
    queries: np.ndarray,
    beam: int,
) -> np.ndarray:
    """Return up to `beam` nodes with high inner products for each query, padded with `NO_NODE`."""
    points = rescale_matrix(vectors, axis=None).astype(np.float32)
    targets = rescale_matrix(queries).astype(np.float32)
    no_penalty = np.zeros(len(points), np.float32)
    batch_size = _compute_batch_size(points)
    batches = (
        targets[start : start + batch_size]
        for start in range(0, len(targets), batch_size)
    )
    return np.vstack(
        [
            _beam_search(points, no_penalty, edges, entry_points, batch, beam)[0]
            for batch in batches
        ]
    )


def _squared_norms(points: np.ndarray) -> np.ndarray:
    return np.einsum("...j,...j->...", points, points)


def _compute_batch_size(points: np.ndarray) -> int:
    return int(np.clip(_VALUES_PER_BATCH // points.shape[1], 8, 256))


def _padded(
    rows: np.ndarray, values: np.ndarray, num_rows: int, fill_value: float
) -> np.ndarray:
    """Pack values into a matrix padded with `fill_value`. The row indices must be in ascending order."""
    counts = np.bincount(rows, minlength=num_rows)
    matrix = np.full((num_rows, counts.max(initial=0)), fill_value, values.dtype)
    matrix[rows, concat_ranges(0, counts)] = values
    return matrix


def _beam_search(
    points: np.ndarray,
    penalty: np.ndarray,
    edges: np.ndarray,
    entry_points: np.ndarray,
    targets: np.ndarray,
    beam: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Search for nodes minimising `penalty - dot(point, target)`. Return the final beams and all expanded nodes."""
    num_targets = len(targets)
    row_indices = np.arange(len(targets))[:, None]
    # The extra sentinel column marks `NO_NODE` as already visited.
    visited = np.zeros((num_targets, len(points) + 1), bool)
    visited[:, np.append(entry_points, NO_NODE)] = True
    nodes = np.full((num_targets, beam), NO_NODE, np.int32)
    costs = np.full((num_targets, beam), np.inf, np.float32)
    is_open = np.zeros((num_targets, beam), bool)
    new_nodes = np.tile(entry_points.astype(np.int32), (num_targets, 1))
    new_costs = penalty[entry_points] - targets @ points[entry_points].T
    expanded = []
    while True:
        costs = np.hstack([costs, new_costs])
        best = np.argsort(costs, axis=1)[:, :beam] + costs.shape[1] * row_indices
        costs = costs.take(best)
        nodes = np.hstack([nodes, new_nodes]).take(best)
        is_open = np.hstack([is_open, new_nodes != NO_NODE]).take(best)
        rows, columns = np.nonzero(
            is_open & (is_open.cumsum(axis=1, dtype=np.int32) <= _EXPANSIONS_PER_STEP)
        )
        if not len(rows):
            return nodes, np.hstack(expanded)
        is_open[rows, columns] = False
        expanded.append(_padded(rows, nodes[rows, columns], num_targets, NO_NODE))
        flat_indices = (
            edges[nodes[rows, columns]] + visited.shape[1] * rows[:, None]
        ).ravel()
        flat_indices = np.sort(flat_indices[~visited.take(flat_indices)])
        flat_indices = flat_indices[find_run_bounds(flat_indices)[:-1]]
        visited.put(flat_indices, True)
        rows, neighbours = np.divmod(flat_indices, visited.shape[1])
        new_nodes = _padded(rows, neighbours.astype(np.int32), num_targets, NO_NODE)
        products = (points.take(new_nodes, axis=0) @ targets[:, :, None])[:, :, 0]
        new_costs = np.where(
            new_nodes == NO_NODE, np.float32(np.inf), penalty[new_nodes] - products
        )


class _GraphBuilder:
    """Incremental graph builder. Adjacency lists have spare capacity to amortise the cost of pruning."""

    def __init__(self, points: np.ndarray, settings: GraphSettings) -> None:
        self._points = points
        self._settings = settings
        self._half_squares = _squared_norms(points) / 2
        self._edges = np.full(
            (len(points), settings.degree * 3 // 2 + 1), NO_NODE, np.int32
        )

    def insert(self, batch: np.ndarray, entry_points: np.ndarray) -> None:
        """Connect each node in the batch to neighbours found by beam search, then add the reverse edges."""
        targets = self._points[batch]
        beam = self._settings.build_beam
        self._prune(
            batch,
            _beam_search(
                self._points,
                self._half_squares,
                self._edges,
                entry_points,
                targets,
                beam,
            )[1],
        )
        sources, columns = np.nonzero(self._edges[batch] != NO_NODE)
        destinations, rows = np.unique(
            self._edges[batch[sources], columns], return_inverse=True
        )
        order = np.argsort(rows, kind="stable")
        incoming = _padded(
            rows[order],
            batch[sources[order]].astype(np.int32),
            len(destinations),
            NO_NODE,
        )
        merged_edges = -np.sort(
            -np.hstack([self._edges[destinations], incoming]), axis=1
        )
        capacity = self._edges.shape[1]
        self._edges[destinations] = merged_edges[:, :capacity]
        over_capacity = merged_edges[:, capacity] != NO_NODE
        self._prune(destinations[over_capacity], merged_edges[over_capacity])

    def finish(self) -> np.ndarray:
        """Return the adjacency lists, pruned to the maximum degree."""
        nodes_to_prune = np.flatnonzero(
            self._edges[:, self._settings.degree] != NO_NODE
        )
        self._prune(nodes_to_prune, self._edges[nodes_to_prune])
        return self._edges[:, : self._settings.degree]

    def _prune(self, nodes: np.ndarray, candidates: np.ndarray) -> None:
        batch_size = _compute_batch_size(self._points) // 2
        for start in range(0, len(nodes), batch_size):
            batch = slice(start, start + batch_size)
            neighbours = robust_prune(
                self._points, nodes[batch], candidates[batch], self._settings
            )
            self._edges[nodes[batch]] = NO_NODE
            self._edges[nodes[batch], : neighbours.shape[1]] = neighbours


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    settings: GraphSettings,
) -> np.ndarray:
    """Select each node's neighbours from its row of distinct candidates.

    Candidates are selected nearest first unless occluded, meaning a selected neighbour is closer to them than the node
    is. If slots remain, a second pass adds those to which no selected neighbour is closer by a factor of `relaxation`.
    """
    offsets = points.take(candidates, axis=0) - points[nodes, None]
    distances = np.where(
        candidates == NO_NODE, np.float32(np.inf), _squared_norms(offsets)
    )
    order = np.argsort(distances, axis=1, kind="stable")[
        :, : (candidates != NO_NODE).sum(axis=1).max()
    ]
    row_indices = np.arange(len(nodes))[:, None]
    candidates, offsets, distances = (
        array[row_indices, order] for array in (candidates, offsets, distances)
    )
    pairwise_distances = (
        distances[:, :, None]
        + distances[:, None, :]
        - 2 * offsets @ offsets.transpose(0, 2, 1)
    )
    selected = np.zeros(candidates.shape, bool)
    free_slots = np.full(len(nodes), settings.degree)
    for relaxation in (1.0, settings.relaxation):
        thresholds = distances / np.float32(relaxation**2)
        occluded = candidates == NO_NODE
        for column in range(candidates.shape[1]):
            accepted = ~(occluded[:, column] | selected[:, column]) & (free_slots > 0)
            selected[:, column] |= accepted
            free_slots -= accepted
            occluded |= selected[:, column, None] & (
                pairwise_distances[:, column] <= thresholds
            )
    return _padded(np.nonzero(selected)[0], candidates[selected], len(nodes), NO_NODE)


def _extend_entry_points(edges: np.ndarray, entry_points: np.ndarray) -> np.ndarray:
    """Return the entry points, adding unreachable nodes one at a time until the whole graph is reachable."""
    visited = np.zeros(len(edges) + 1, bool)
    visited[NO_NODE] = True
    frontier = entry_points
    while True:
        while len(frontier):
            visited[frontier] = True
            frontier = np.unique(edges[frontier])
            frontier = frontier[~visited[frontier]]
        if visited.all():
            return entry_points
        frontier = np.array([visited.argmin()])
        entry_points = np.append(entry_points, frontier)
