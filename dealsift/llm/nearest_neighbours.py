"""Approximate nearest-neighbour search by inner product, using sharded robust-pruned graphs.

Vectors are hash-partitioned by id into shards of bounded size, so clusters of similar vectors do not cause skew. Each
shard has its own graph, and the index is a plain table of nodes. Queries are replicated to every shard in bounded
blocks, where a beam search generates candidates. These are scored exactly and merged into a global top k.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealsift.frames import aggregate, broadcast_if_small, compute_task_count
from dealsift.llm.arrays import (
    ragged_to_list_array,
    lengths_to_bounds,
    list_array_to_ragged,
    iter_key_groups,
    concat_ranges,
    bounds_to_row_indices,
    find_run_bounds,
)
from dealsift.llm.pruned_graph import NO_NODE, GraphSettings, build_graph, search_graph
from dealsift.llm.vectors import as_matrix, clean_vectors
from dealsift.sources.storage import get_shared_folder

_SHARD_KEYS = ("length", "shard")
_SEARCH_GROUP_KEYS = (*_SHARD_KEYS, "block")
_QUERY_BLOCK_ROWS = 8192
_QUERY_BATCH_SIZE = 512

# Takes a shard's rows and vectors and returns a function that maps queries to their candidate nodes.
CandidateGenerator = Callable[
    [pa.RecordBatch, np.ndarray], Callable[[np.ndarray], np.ndarray]
]


def build_index(
    embeddings: DataFrame,
    settings: GraphSettings = GraphSettings(),
    shard_rows: int = 8192,
    id_col: str = "vec_id",
    embedding_col: str = "embedding",
) -> DataFrame:
    """Build a checkpointed index of all valid vectors. It can be saved as a table, read back and searched.

    Each row is a `node` in the graph for one `length` and `shard`, with its `vector`, the `ids` that share that vector,
    its `neighbours` and an `entry` point flag. Null vectors, zero vectors, vectors with a null or non-finite component
    and rows with a null id are dropped. Rows are deduplicated by id. Empty input produces an empty index.
    """
    vectors, length_counts = _get_valid_vectors(embeddings, id_col, embedding_col)
    sharded = vectors.join(length_counts, "length").selectExpr(
        "*", f"pmod(xxhash64(id), ceil(rows / {shard_rows})) AS shard"
    )
    num_shards = (
        aggregate(
            length_counts, [], shards=f"greatest(sum(ceil(rows / {shard_rows})), 1)"
        )
        .first()
        .shards
    )
    partitioned = sharded.repartitionById(
        num_shards, F.expr(f"int((length + shard) % {num_shards})")
    )
    schema = (
        f"length int, shard long, node long, ids array<long>, vector {dict(vectors.dtypes)['vector']}, "
        "neighbours array<int>, entry boolean"
    )
    nodes = partitioned.sortWithinPartitions(*_SHARD_KEYS, "id").mapInArrow(
        partial(_build_shards, settings), schema
    )
    return nodes.checkpoint()


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 20,
    beam: int = 96,
    exclude_self: bool = True,
    id_col: str = "vec_id",
    embedding_col: str = "embedding",
) -> DataFrame:
    """Return up to `k` approximate nearest neighbours per query as `query_id`, `rank`, `vec_id` and `score`.

    The score is the double-precision inner product, with ties broken by the smaller id. With `exclude_self`, a query
    never matches its own id. Queries are compared only with vectors of the same dimension. They are cleaned like the
    indexed vectors, and a dropped query produces no rows.
    """

    def make_beam_searcher(
        shard: pa.RecordBatch, vectors: np.ndarray
    ) -> Callable[[np.ndarray], np.ndarray]:
        neighbours, bounds = list_array_to_ragged(shard["neighbours"])
        edges = np.full((len(shard), np.diff(bounds).max()), NO_NODE, np.int32)
        edges[bounds_to_row_indices(bounds), concat_ranges(0, np.diff(bounds))] = (
            neighbours
        )
        entry_points = np.flatnonzero(shard["entry"].to_numpy(zero_copy_only=False))
        return lambda query_vectors: search_graph(
            vectors, edges, entry_points, query_vectors, max(beam, k + 1)
        )

    return _find_nearest_neighbours(
        index,
        *_get_valid_vectors(queries, id_col, embedding_col),
        make_beam_searcher,
        k,
        exclude_self,
    )


def measure_recall(
    index: DataFrame,
    queries: DataFrame,
    results: DataFrame,
    k: int = 20,
    exclude_self: bool = True,
    id_col: str = "vec_id",
    embedding_col: str = "embedding",
) -> float:
    """Return the recall@k of `results` against a brute-force search, or 1 if there are no true neighbours."""

    def make_brute_force_searcher(
        _: pa.RecordBatch, vectors: np.ndarray
    ) -> Callable[[np.ndarray], np.ndarray]:
        return lambda query_vectors: np.argsort(-(query_vectors @ vectors.T), axis=1)[
            :, : 2 * k + 1
        ]

    exact = _find_nearest_neighbours(
        index,
        *_get_valid_vectors(queries, id_col, embedding_col),
        make_brute_force_searcher,
        k,
        exclude_self,
    )
    joined = exact.join(
        results.selectExpr("query_id", "vec_id", "1 AS hit"),
        ["query_id", "vec_id"],
        "left",
    )
    return (
        aggregate(joined, [], recall="coalesce(try_divide(count(hit), count(*)), 1)")
        .first()
        .recall
    )


def _get_valid_vectors(
    embeddings: DataFrame, id_col: str, embedding_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return the valid vectors with their `length`, and the row count (`rows`) for each length."""
    get_shared_folder(embeddings.sparkSession)
    vectors = clean_vectors(embeddings, id_col, embedding_col).filter(
        "vector IS NOT NULL"
    )
    vectors = vectors.selectExpr("*", "size(vector) AS length").checkpoint()
    return vectors, broadcast_if_small(
        aggregate(vectors, ["length"], rows="count(*)").checkpoint()
    )


def _build_shards(
    settings: GraphSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, shard_batches in iter_key_groups(batches, *_SHARD_KEYS):
        rows = pa.concat_batches(shard_batches)
        # Duplicate vectors share a node. Otherwise they would use up each other's edges and fill the search beams.
        vectors, first_indices, nodes = np.unique(
            as_matrix(rows["vector"]), axis=0, return_index=True, return_inverse=True
        )
        edges, entry_points = build_graph(vectors, settings)
        index = {
            **{name: rows[name].take(first_indices) for name in _SHARD_KEYS},
            "node": np.arange(len(vectors)),
            "ids": ragged_to_list_array(
                rows["id"].take(np.argsort(nodes, kind="stable")),
                lengths_to_bounds(np.bincount(nodes)),
            ),
            "vector": rows["vector"].take(first_indices),
            "neighbours": ragged_to_list_array(
                edges[edges != NO_NODE],
                lengths_to_bounds((edges != NO_NODE).sum(axis=1)),
            ),
            "entry": np.isin(np.arange(len(vectors)), entry_points),
        }
        yield pa.record_batch(index)


def _find_nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    length_counts: DataFrame,
    candidate_generator: CandidateGenerator,
    k: int,
    exclude_self: bool,
) -> DataFrame:
    if k < 1:
        raise ValueError("At least one neighbour must be asked for")
    layout = aggregate(index, ["length"], shards="max(shard) + 1").join(
        length_counts, "length"
    )
    layout = layout.selectExpr(
        "length", "shards", f"ceil(rows / {_QUERY_BLOCK_ROWS}) AS blocks"
    )
    layout = broadcast_if_small(layout.checkpoint())
    num_groups = (
        aggregate(layout, [], meetings="greatest(sum(shards * blocks), 1)")
        .first()
        .meetings
    )
    node_rows = index.join(layout, "length").selectExpr(
        "*", "0 AS asking", "explode(sequence(0, blocks - 1)) AS block"
    )
    query_rows = queries.join(layout, "length").selectExpr(
        "*",
        "1 AS asking",
        "pmod(xxhash64(id), blocks) AS block",
        "explode(sequence(0, shards - 1)) AS shard",
    )
    num_tasks = compute_task_count(index.sparkSession, num_groups, 1, 16)
    combined = node_rows.unionByName(query_rows, allowMissingColumns=True)
    combined = combined.repartitionById(
        num_tasks, F.expr(f"int((length + shard * blocks + block) % {num_tasks})")
    )
    scored = combined.sortWithinPartitions(
        *_SEARCH_GROUP_KEYS, "asking", "node", "id"
    ).mapInArrow(
        partial(_search_shards, candidate_generator, k, exclude_self),
        "query_id long, vec_id long, score double",
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return scored.selectExpr("query_id", rank_expr, "vec_id", "score").filter(
        f"rank <= {k}"
    )


def _search_shards(
    candidate_generator: CandidateGenerator,
    k: int,
    exclude_self: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for _, group in iter_key_groups(batches, *_SEARCH_GROUP_KEYS):
        sides = [
            pa.concat_batches(side) for _, side in iter_key_groups(group, "asking")
        ]
        if len(sides) < 2:
            continue
        shard, queries = sides
        vectors = as_matrix(shard["vector"])
        find_candidates = candidate_generator(shard, vectors)
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            query_batch = queries[start : start + _QUERY_BATCH_SIZE]
            query_vectors = as_matrix(query_batch["vector"])
            nodes = find_candidates(query_vectors)
            scores = np.column_stack(
                [(vectors[column] * query_vectors).sum(axis=1) for column in nodes.T]
            )
            yield _select_top_k_ids(
                shard["ids"],
                query_batch["id"].to_numpy(),
                nodes,
                scores,
                k,
                exclude_self,
            )


def _select_top_k_ids(
    node_ids: pa.Array,
    query_ids: np.ndarray,
    nodes: np.ndarray,
    scores: np.ndarray,
    k: int,
    exclude_self: bool,
) -> pa.RecordBatch:
    """Select each query's top `k` ids from its scored nodes. Only the first k + 1 sorted ids per node can qualify."""
    ids, bounds = list_array_to_ragged(node_ids)
    counts = np.where(
        nodes == NO_NODE, 0, np.minimum(np.diff(bounds), k + 1)[nodes]
    ).ravel()
    repeated_query_ids = np.repeat(np.repeat(query_ids, nodes.shape[1]), counts)
    candidate_ids = ids[concat_ranges(bounds[nodes.ravel()], counts)]
    scores = np.repeat(scores.ravel(), counts)
    order = np.lexsort((candidate_ids, -scores, repeated_query_ids))
    order = (
        order[candidate_ids[order] != repeated_query_ids[order]]
        if exclude_self
        else order
    )
    top_k = order[
        concat_ranges(0, np.diff(find_run_bounds(repeated_query_ids[order]))) < k
    ]
    return pa.record_batch(
        {
            "query_id": repeated_query_ids[top_k],
            "vec_id": candidate_ids[top_k],
            "score": scores[top_k],
        }
    )
