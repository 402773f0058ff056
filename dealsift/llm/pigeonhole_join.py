"""Near-duplicate embedding detection using a subspace pigeonhole join, with no false negatives.

Unit vectors with a cosine similarity of at least t lie within a squared distance of 2 - 2t. They are randomly rotated
to balance the coordinates, then split into low-dimensional blocks, each with a proportional share of that distance
budget. A matching pair (a link) cannot exceed the budget in every block, so the per-block range joins together find
all links. Candidates are verified by the cosine similarity of the original vectors, and each link is counted only by
the first block that finds it.

Each block's range join is partitioned by a k-d tree. A vector is on the build side of its own (home) cell and is
replicated to the probe side of higher-numbered cells within range. A task holds a bounded build side in memory and
streams the probe side against it. It emits link counts and a spanning forest rather than the pairs. Exact duplicates
are collapsed into one vector before the join.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dealsift.frames import (
    aggregate,
    repartition_small_input,
    create_report_df,
    compute_task_count,
)
from dealsift.llm.arrays import iter_key_groups
from dealsift.llm.components import connected_components, union_sets
from dealsift.llm.groups import with_group_aggregates
from dealsift.llm.staging import workspace
from dealsift.llm.vectors import as_matrix, clean_vectors, rescale_matrix

_Rows = TypeVar("_Rows", pa.RecordBatch, np.ndarray)
_JOIN_RESULT_SCHEMA = "node long, root long, links long"
_CELL_KEYS = ("block", "cell", "slice")
# Rotated coordinates are quantised to integers on this scale, so squared distances are exact in single precision and
# all tasks agree on which block finds a pair first.
_GRID = 1 << 10
_EXACT = 1 << 24
# Soft limit on the number of scalar values in the sample or in a cell, regardless of vector dimension.
_MAX_VALUES = 1 << 21
_SAMPLE_ROWS_PER_CELL = 8
_LEAF_ROWS = 256
_PROBE_BATCH_SIZE = 4096


@dataclass(frozen=True)
class JoinSettings:
    """Similarity join settings. Only `threshold` affects the result; the others tune performance."""

    threshold: float = 0.9
    block_dimensions: int = 8
    cell_rows: int = 32_768
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not -1 <= self.threshold <= 1
            or min(self.block_dimensions, self.cell_rows) < 1
        ):
            raise ValueError(
                "The threshold must be a cosine, and blocks and cells must have a positive size"
            )


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    settings: JoinSettings = JoinSettings(),
    id_col: str = "vec_id",
    embedding_col: str = "embedding",
) -> DataFrame:
    """Return one row per id: `vec_id`, `n_links`, `component_id` (smallest id in its connected component) and `kept`.

    The cosine threshold is inclusive. Null vectors, zero vectors and vectors with a null or non-finite component have
    no links, and vectors of different dimensions never match. Rows with a null id are dropped, and the rest are
    deduplicated by id. Empty input produces an empty result.
    """
    spark = embeddings.sparkSession
    with workspace(spark, "pigeonhole") as staging:
        cleaned = staging.table(clean_vectors(embeddings, id_col, embedding_col))
        digest_expr = "struct(xxhash64(vector), xxhash64(1, vector)) AS digest"
        digests = cleaned.filter("vector IS NOT NULL").selectExpr("id", digest_expr)
        duplicate_groups = with_group_aggregates(
            digests, "digest", "id", node=("min", "id"), copies=("sum", "1")
        )
        duplicate_groups = staging.table(duplicate_groups.drop("digest"))
        points = staging.table(
            cleaned.join(duplicate_groups.filter("id = node"), "id").select(
                "id", "copies", "vector"
            )
        )
        length_counts = aggregate(
            points.selectExpr("size(vector) AS length"), ["length"], rows="count(*)"
        ).filter("rows > 1")
        joins = [
            _run_similarity_join(points, dim, count, settings)
            for dim, count in length_counts.collect()
        ]
        join_results = staging.table(
            reduce(
                lambda acc, df: acc.union(df),
                joins,
                create_report_df(spark, [], _JOIN_RESULT_SCHEMA),
            )
        )
        roots = connected_components(join_results.select("node", "root"), staging)
        link_counts = staging.table(
            aggregate(join_results, ["node"], links="sum(links)").join(
                roots, "node", "left"
            )
        )
        result = cleaned.select("id").join(
            duplicate_groups.join(link_counts, "node", "left"), "id", "left"
        )
        result = result.selectExpr(
            "id AS vec_id",
            "coalesce(links, 0) + coalesce(copies - 1, 0) AS n_links",
            "coalesce(root, node, id) AS component_id",
        )
        return result.selectExpr("*", "vec_id = component_id AS kept").checkpoint()


class Subspaces:
    """A random rotation for vectors of one dimension, with its coordinate blocks and their squared-distance budgets."""

    def __init__(self, dim: int, settings: JoinSettings) -> None:
        rotation, _ = np.linalg.qr(
            np.random.default_rng(settings.seed).normal(size=(dim, dim))
        )
        self._rotation = np.rint(rotation * _EXACT)
        self.blocks = np.array_split(
            np.arange(dim), math.ceil(dim / settings.block_dimensions)
        )
        # Per-dimension radius, with a margin for the quantisation error of both vectors.
        radius = _GRID * math.sqrt((2 - 2 * settings.threshold) / dim) + 1.1
        self.budgets = [math.ceil(len(block) * radius**2) for block in self.blocks]

    def project(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Normalise, rotate and quantise the vectors, returning one coordinate matrix per block."""
        scaled = rescale_matrix(vectors)
        directions = np.rint(
            scaled / np.linalg.norm(scaled, axis=1, keepdims=True) * _EXACT
        )
        grid = np.rint(directions @ self._rotation * (_GRID / _EXACT**2)).astype(
            np.float32
        )
        return [grid.take(block, axis=1) for block in self.blocks]


class KdTree:
    """A k-d tree built by median splits of a sample on its highest-variance axis. Node n has children 2n, 2n + 1."""

    def __init__(self, sample: np.ndarray, depth: int) -> None:
        self.depth, self.cells = depth, 1 << depth
        self._axes, self._splits = np.zeros(self.cells, int), np.zeros(
            self.cells, np.float32
        )
        self._low = np.full((2 * self.cells, sample.shape[1]), -np.inf, np.float32)
        self._high = -self._low
        node_points = {1: sample}
        for node in range(1, self.cells):
            points = node_points.pop(node)
            axis = self._axes[node] = points.var(axis=0).argmax()
            sorted_points = points[np.argsort(points[:, axis], kind="stable")]
            node_points[2 * node], node_points[2 * node + 1] = np.array_split(
                sorted_points, 2
            )
            self._low[2 * node : 2 * node + 2], self._high[2 * node : 2 * node + 2] = (
                self._low[node],
                self._high[node],
            )
            self._splits[node] = self._high[2 * node, axis] = self._low[
                2 * node + 1, axis
            ] = node_points[2 * node][-1, axis]

    def cell_of(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the cell containing each point."""
        nodes = np.ones(len(points), np.int64)
        for _ in range(self.depth):
            nodes = 2 * nodes + (
                points[np.arange(len(points)), self._axes[nodes]] > self._splits[nodes]
            )
        return nodes - self.cells

    def cells_within(
        self, points: np.ndarray, max_sq_distance: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the point and cell indices of all point-cell pairs within the given squared distance."""
        rows = np.arange(len(points))
        nodes = np.ones(len(points), np.int64)
        for _ in range(self.depth):
            rows = np.tile(rows, 2)
            nodes = np.append(2 * nodes, 2 * nodes + 1)
            coords = points.take(rows, axis=0)
            offsets = coords - coords.clip(
                self._low.take(nodes, axis=0), self._high.take(nodes, axis=0)
            )
            in_range = np.einsum("ij,ij->i", offsets, offsets) <= max_sq_distance
            rows, nodes = rows[in_range], nodes[in_range]
        return rows, nodes - self.cells


def _run_similarity_join(
    points: DataFrame, dim: int, count: int, settings: JoinSettings
) -> DataFrame:
    """Self-join `count` distinct vectors of size `dim` into `_JOIN_RESULT_SCHEMA`. Trees use a bounded sample."""
    points = points.filter(F.size("vector") == dim)
    subspaces = Subspaces(dim, settings)
    target_rows = max(_MAX_VALUES // dim, 1)
    cell_rows = min(settings.cell_rows, target_rows)
    sample = (
        points.filter(f"xxhash64(id) / pow(2, 64) + 0.5 <= {target_rows / count}")
        .select("vector")
        .limit(2 * target_rows)
    )
    sample = as_matrix(
        sample.union(points.select("vector").limit(1)).toArrow()["vector"]
    )
    max_depth = (len(sample) // (2 * _SAMPLE_ROWS_PER_CELL)).bit_length()
    depth = min(((count - 1) // cell_rows).bit_length(), max_depth)
    trees = [KdTree(block, depth) for block in subspaces.project(sample)]

    def route_to_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches, max(_PROBE_BATCH_SIZE >> depth // 2, 1)):
            for block, (tree, grid) in enumerate(
                zip(trees, subspaces.project(as_matrix(batch["vector"])))
            ):
                rows, cells = tree.cells_within(grid, subspaces.budgets[block])
                home_cells = tree.cell_of(grid)[rows]
                rows, cells, home_cells = (
                    column[cells >= home_cells] for column in (rows, cells, home_cells)
                )
                routing_columns = [np.full(len(rows), block), cells, cells > home_cells]
                yield pa.record_batch(
                    [*routing_columns, *batch.take(rows).columns], routed_schema.names
                )

    routed_schema = StructType(
        [*StructType.fromDDL("block long, cell long, away boolean"), *points.schema]
    )
    routed = repartition_small_input(points).mapInArrow(route_to_cells, routed_schema)
    # Hash-split oversized cells into slices. The broadcast is small: there are no more cells than sample rows.
    cell_sizes = aggregate(
        routed,
        _CELL_KEYS[:2],
        slices=f"ceil(count_if(NOT away) / {2 * cell_rows})",
        rows="count(*)",
    )
    cell_sizes = cell_sizes.filter("slices > 0").checkpoint()
    sliced = routed.join(F.broadcast(cell_sizes), list(_CELL_KEYS[:2])).selectExpr(
        "*", "pmod(xxhash64(1, id), slices) AS own"
    )
    sliced = sliced.selectExpr(
        "*", "explode(sequence(if(away, 0, own), slices - 1)) AS slice"
    )
    sliced = sliced.selectExpr(
        *_CELL_KEYS, "int(away OR slice != own) AS visiting", *points.columns
    )
    estimated_rows = aggregate(cell_sizes, [], rows="sum(rows * slices)").first().rows
    num_tasks = compute_task_count(
        points.sparkSession, estimated_rows, _PROBE_BATCH_SIZE, 2 * target_rows
    )
    partition_id = F.expr(
        f"int(((slice * {1 << depth} + cell) * {len(trees)} + block) % {num_tasks})"
    )
    partitioned = sliced.repartitionById(num_tasks, partition_id).sortWithinPartitions(
        *_CELL_KEYS, "visiting"
    )
    return partitioned.mapInArrow(
        partial(_join_cells, subspaces, settings.threshold), _JOIN_RESULT_SCHEMA
    )


def _split_batches(batches: Iterable[_Rows], rows: int) -> Iterator[_Rows]:
    return (
        batch[start : start + rows]
        for batch in batches
        for start in range(0, len(batch), rows)
    )


class _Points:
    """A batch of vectors with their ids, duplicate counts, norms and subspace projections."""

    def __init__(self, rows: pa.RecordBatch, subspaces: Subspaces) -> None:
        self.ids = rows["id"].to_numpy()
        self.copies = rows["copies"].to_numpy()
        self.vectors = rescale_matrix(as_matrix(rows["vector"]))
        self.norms = np.linalg.norm(self.vectors, axis=1)
        self.grids = subspaces.project(self.vectors)


def _join_cells(
    subspaces: Subspaces, threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for (block, *_), group in iter_key_groups(batches, *_CELL_KEYS):
        sides = iter_key_groups(group, "visiting")
        (probe_only,), first_side = next(sides)
        if probe_only:
            continue
        build_batch = pa.concat_batches(first_side)
        cell = _Cell(_Points(build_batch, subspaces), block, subspaces, threshold)
        for batch in _split_batches([build_batch], _PROBE_BATCH_SIZE):
            yield cell.meet(_Points(batch, subspaces), among_themselves=True)
        for batch in _split_batches(
            chain.from_iterable(side for _, side in sides), _PROBE_BATCH_SIZE
        ):
            yield cell.meet(_Points(batch, subspaces), among_themselves=False)
        yield cell.findings()


class _Cell:
    """A cell's build-side vectors, indexed by a local k-d tree, with their running link counts and component roots."""

    def __init__(
        self, build: _Points, block: int, subspaces: Subspaces, threshold: float
    ) -> None:
        self._home = build
        self._block = block
        self._budgets = subspaces.budgets
        self._threshold = threshold
        self._tree = KdTree(
            build.grids[block], ((len(build.ids) - 1) // _LEAF_ROWS).bit_length()
        )
        leaves = self._tree.cell_of(build.grids[block])
        # The tree cannot separate vectors that share a grid point, so oversized leaves are processed in chunks.
        self._leaves = [
            (leaf, chunk)
            for leaf in range(self._tree.cells)
            for chunk in _split_batches(
                [np.flatnonzero(leaves == leaf)], _LEAF_ROWS * 3 // 2
            )
        ]
        self._links = np.zeros(len(build.ids), np.int64)
        self._roots = np.arange(len(build.ids))

    def meet(self, probe: _Points, among_themselves: bool) -> pa.RecordBatch:
        """Join a probe batch against the build side and return the probe-side results."""
        build = self._home
        link_counts = np.zeros(len(probe.ids), np.int64)
        representatives = np.full(len(probe.ids), -1)
        rows_in_range, leaves = self._tree.cells_within(
            probe.grids[self._block], self._budgets[self._block]
        )
        for leaf, build_rows in self._leaves:
            probe_rows = rows_in_range[leaves == leaf]
            candidates = self._in_range(self._block, probe, probe_rows, build_rows)
            if among_themselves:
                candidates &= probe.ids[probe_rows, None] < build.ids[build_rows]
            probe_rows, build_rows, matches = self._verified(
                probe, probe_rows, build_rows, candidates
            )
            for earlier_block in range(self._block if matches.size else 0):
                matches &= ~self._in_range(earlier_block, probe, probe_rows, build_rows)
            link_counts[probe_rows] += matches @ build.copies[build_rows]
            self._links[build_rows] += probe.copies[probe_rows] @ matches
            rows, columns = np.nonzero(matches)
            probe_rows = probe_rows[rows]
            build_rows = build_rows[columns]
            representatives[probe_rows] = np.where(
                representatives[probe_rows] < 0, build_rows, representatives[probe_rows]
            )
            self._roots = union_sets(
                self._roots, representatives[probe_rows], build_rows
            )
        return pa.record_batch(
            {
                "node": probe.ids,
                "root": build.ids[representatives],
                "links": link_counts,
            }
        ).filter(link_counts > 0)

    def findings(self) -> pa.RecordBatch:
        """Return the build-side results. Call this after all probe batches have been joined."""
        ids = self._home.ids
        return pa.record_batch(
            {"node": ids, "root": ids[self._roots], "links": self._links}
        ).filter(self._links > 0)

    def _in_range(
        self, block: int, probe: _Points, probe_rows: np.ndarray, build_rows: np.ndarray
    ) -> np.ndarray:
        left = probe.grids[block][probe_rows]
        right = self._home.grids[block][build_rows]
        remaining_budget = self._budgets[block] - np.einsum("ij,ij->i", left, left)
        partial_distances = left @ (-2 * right.T)
        partial_distances += np.einsum("ij,ij->i", right, right)
        return partial_distances <= remaining_budget[:, None]

    def _verified(
        self,
        probe: _Points,
        probe_rows: np.ndarray,
        build_rows: np.ndarray,
        candidates: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Verify candidates by exact cosine similarity. Return the matched probe rows, build rows and match matrix."""
        build = self._home
        flat_indices = np.flatnonzero(candidates)
        rows, columns = np.divmod(flat_indices, max(len(build_rows), 1))
        if len(flat_indices) > len(probe_rows):
            products = (probe.vectors[probe_rows] @ build.vectors[build_rows].T).take(
                flat_indices
            )
        else:
            products = np.einsum(
                "ij,ij->i",
                probe.vectors[probe_rows[rows]],
                build.vectors[build_rows[columns]],
            )
        is_match = (
            products
            / (probe.norms[probe_rows][rows] * build.norms[build_rows][columns])
            >= self._threshold
        )
        candidates.put(flat_indices, is_match)
        rows, columns = (
            np.flatnonzero(np.bincount(side[is_match])) for side in (rows, columns)
        )
        return probe_rows[rows], build_rows[columns], candidates[np.ix_(rows, columns)]
