"""Test the graph-based approximate nearest neighbour index against brute-force search."""

import numpy as np
import pytest

from dealsift.llm.nearest_neighbours import build_index, measure_recall, search_index
from dealsift.llm.pruned_graph import (
    NO_NODE,
    GraphSettings,
    build_graph,
    robust_prune,
    search_graph,
)
from dealsift.llm.queries import embedding_neighbours
from dealsift.llm.statements import EXACT_NEIGHBOURS_SQL
from tests.comparing import assert_same_rows
from tests.helpers import create_df
from tests.llm.corpora import with_conflicting_columns
from tests.llm.database import fetch_rows


def test_pruning_keeps_diverse_neighbours_and_relaxation_keeps_long_edges():
    points = np.array([[0, 0], [1, 0], [1.5, 0], [0, 2], [9, 0]], np.float32)
    candidates = np.array([[4, 2, NO_NODE, 3, 1]])
    assert robust_prune(
        points, np.array([0]), candidates, GraphSettings(relaxation=1)
    ).tolist() == [[1, 3]]
    assert robust_prune(
        points, np.array([0]), candidates, GraphSettings(relaxation=1.2)
    ).tolist() == [[1, 3, 4]]
    assert robust_prune(
        points, np.array([0]), candidates, GraphSettings(degree=1)
    ).tolist() == [[1]]


def test_all_nodes_are_reachable_in_sparse_graph():
    vectors = np.random.default_rng(0).normal(size=(300, 16))
    edges, entry_points = build_graph(vectors, GraphSettings(degree=2))
    assert edges.shape == (300, 2) and not (edges == np.arange(300)[:, None]).any()
    assert sorted(
        search_graph(vectors, edges, entry_points, vectors[:1], beam=300)[0]
    ) == list(range(300))


@pytest.mark.parametrize("length_spread", [0, 0.7])
def test_recall_with_near_duplicate_cluster_across_shards(
    spark, tmp_path, length_spread
):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(6000, 48))
    vectors[::3] = vectors[0] + 0.1 * vectors[::3]
    vectors *= rng.lognormal(0, length_spread, (6000, 1))
    embeddings_df = create_df(
        spark, "vec_id long, embedding array<double>", enumerate(vectors.tolist())
    )
    build_index(embeddings_df, shard_rows=2500).write.parquet(f"{tmp_path}/index")
    index_df = spark.read.parquet(f"{tmp_path}/index")
    queries_df = embeddings_df.filter("vec_id < 200")
    neighbours_df = search_index(index_df, queries_df).checkpoint()

    scores = vectors[:200] @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    exact_neighbours = np.argsort(-scores, axis=1)[:, :20]
    rows = sorted(neighbours_df.collect())
    assert [row[:2] for row in rows] == [
        (query_id, rank) for query_id in range(200) for rank in range(1, 21)
    ]
    assert [row.score for row in rows] == pytest.approx(
        [scores[row.query_id, row.vec_id] for row in rows], rel=1e-12
    )
    recall = np.mean([row.vec_id in exact_neighbours[row.query_id] for row in rows])
    assert recall > 0.9
    assert measure_recall(index_df, queries_df, neighbours_df) == pytest.approx(recall)


def test_handles_invalid_vectors_ties_and_fewer_than_k_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 0.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [-1.0, 0.0]),
        (3, [7.0]),
        (4, [2.0]),
        (5, [1.0, 1.0, 1.0]),
    ]
    rows += [
        (None, [9.0, 9.0]),
        *enumerate(invalid_vectors, 10),
        *((vec_id, [2.0, vec_id % 2.0]) for vec_id in range(100, 400)),
    ]
    embeddings_df = with_conflicting_columns(
        create_df(spark, "vec_id int, embedding array<float>", rows)
    )
    index_df = build_index(embeddings_df, shard_rows=120)
    assert_same_rows(
        search_index(index_df, embeddings_df.filter("vec_id <= 100"), k=2).collect(),
        [
            *[(1, 1, 100, 2.0), (1, 2, 101, 2.0), (2, 1, 1, -1.0), (2, 2, 100, -2.0)],
            *[(3, 1, 4, 14.0), (4, 1, 3, 14.0), (100, 1, 101, 4.0), (100, 2, 102, 4.0)],
        ],
    )
    assert search_index(index_df, embeddings_df.limit(0)).collect() == []
    assert (
        search_index(build_index(embeddings_df.limit(0)), embeddings_df).collect() == []
    )


def test_full_table_recall_and_scores_against_exact_search(spark, data_dir):
    exact = {
        (row[0], row[2]): row[3] for row in fetch_rows(EXACT_NEIGHBOURS_SQL, data_dir)
    }
    actual = {
        (row.query_id, row.vec_id): row.score
        for row in embedding_neighbours(spark, data_dir).collect()
    }
    assert len(actual) == len(exact) and len(actual.keys() & exact.keys()) > 0.95 * len(
        exact
    )
    assert all(
        actual[pair] == pytest.approx(exact[pair], rel=1e-12)
        for pair in actual.keys() & exact.keys()
    )
