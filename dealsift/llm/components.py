"""Distributed connected components over an edge table, without collecting edges or components on one machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dealsift.frames import aggregate
from dealsift.llm.groups import with_group_aggregates
from dealsift.llm.staging import Workspace

EDGE_SCHEMA = "node long, root long"


def connected_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each non-root node of a two-column edge table to the smallest id in its component, as `EDGE_SCHEMA` rows.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), which shorten paths geometrically. Both
    salt their groups, so the edges of a high-degree node are spread over many tasks. Edges in the same Arrow batch
    are contracted locally, which reduces the number of iterations.
    """
    edges = edges.toDF("node", "root")
    while True:
        edges = workspace.table(
            edges.distinct().mapInArrow(_contract_batches, EDGE_SCHEMA)
        )
        if _is_star_forest(edges):
            return edges
        symmetric = edges.selectExpr(
            "inline(array(struct(node, root AS other), struct(root AS node, node AS other)))"
        )
        large_star = _with_min_neighbour(symmetric).filter("other > node")
        large_star = workspace.table(
            large_star.selectExpr(
                "other AS node", "least(node, least) AS other"
            ).distinct()
        )
        edges = _with_min_neighbour(large_star).selectExpr(
            "if(other = least, node, other) AS node", "least AS root"
        )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_aggregates(edges, "node", "other", least=("min", "other"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has exactly one edge."""
    nodes = edges.selectExpr("posexplode(array(root, node)) AS (points, id)")
    return (
        aggregate(nodes, ["id"], links="count(*)", points="max(points)")
        .filter("links > 1 AND points = 1")
        .isEmpty()
    )


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes, roots = contract_edges(
            batch["node"].to_numpy(), batch["root"].to_numpy()
        )
        yield pa.record_batch({"node": nodes, "root": roots}).filter(nodes != roots)


def contract_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct node ids and the smallest id reachable from each. Runs on executors."""
    nodes, endpoint_indices = np.unique(np.append(left, right), return_inverse=True)
    return (
        nodes,
        nodes[union_sets(np.arange(len(nodes)), *endpoint_indices.reshape(2, -1))],
    )


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets of each pair and return the updated `roots` (each element's set minimum). Runs on executors."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
