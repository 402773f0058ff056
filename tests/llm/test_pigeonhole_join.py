"""Test the subspace similarity join against brute-force pairwise cosine similarity."""

import numpy as np
import pytest

from dealsift.llm.pigeonhole_join import JoinSettings, find_near_duplicate_vectors
from dealsift.llm.queries import embedding_near_duplicates
from dealsift.llm.statements import COSINE_COMPONENTS_SQL
from tests.comparing import assert_same_rows
from tests.helpers import create_df
from tests.llm.corpora import with_conflicting_columns
from tests.llm.database import fetch_rows
from tests.llm.graphs import find_connected_components


def generate_clustered_vectors(dim):
    """Generate isolated points, clusters straddling the threshold, dense clusters, a chain and exact duplicates."""
    rng = np.random.default_rng(dim)
    groups = [rng.normal(size=(400, dim))]
    for size, stddev in [(300, 0.33), (300, 0.02), (500, 1e-5), *[(4, 0.33)] * 60]:
        groups.append(rng.normal(size=dim) + rng.normal(0, stddev, (size, dim)))
    angles = np.arange(0, 3, 0.4)[:, None]
    groups.append(np.cos(angles) * np.eye(dim)[0] + np.sin(angles) * np.eye(dim)[1])
    vectors = np.vstack(groups) * rng.lognormal(size=(sum(map(len, groups)), 1))
    return rng.permutation(
        np.vstack([vectors, vectors[380:450], vectors[[420] * 50]])
    ).astype(np.float32)


def brute_force_deduplicate(vectors, threshold):
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = unit_vectors @ unit_vectors.T >= threshold
    roots = find_connected_components(np.argwhere(adjacency).tolist())
    return [
        (i, int(count) - 1, roots[i], roots[i] == i)
        for i, count in enumerate(adjacency.sum(axis=1))
    ]


@pytest.mark.parametrize(
    ("length", "settings"),
    [
        (64, JoinSettings()),
        (64, JoinSettings(cell_rows=100)),
        (13, JoinSettings(0.97, block_dimensions=3, cell_rows=4)),
    ],
)
def test_counts_each_near_duplicate_pair_exactly_once(spark, length, settings):
    vectors = generate_clustered_vectors(length)
    embeddings_df = create_df(
        spark, "vec_id long, embedding array<float>", enumerate(vectors.tolist())
    )
    assert_same_rows(
        find_near_duplicate_vectors(embeddings_df, settings).collect(),
        brute_force_deduplicate(vectors, settings.threshold),
    )


def test_handles_edge_case_vectors_and_similarity_at_threshold(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 0.0],
        [float("inf"), 0.0],
    ]
    base_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (1, None),
        (2, [4.0, 3.0]),
        (3, [1e300, 1e300]),
        (4, [0.0, -1e-300]),
    ]
    rows = [
        *base_rows,
        (None, [1.0, 0.0]),
        (5, [1.0, 0.0, 0.0]),
        (6, [2.0]),
        (7, [3.0]),
        *enumerate(invalid_vectors, 10),
    ]
    embeddings_df = with_conflicting_columns(
        create_df(spark, "vec_id int, embedding array<double>", rows)
    )
    matched = [
        (1, 1, 1, True),
        (2, 2, 1, False),
        (3, 1, 1, False),
        (6, 1, 6, True),
        (7, 1, 6, False),
    ]
    unmatched = [(vec_id, 0, vec_id, True) for vec_id in (4, 5, *range(10, 18))]
    assert_same_rows(
        find_near_duplicate_vectors(
            embeddings_df, JoinSettings(threshold=0.8)
        ).collect(),
        matched + unmatched,
    )
    assert find_near_duplicate_vectors(embeddings_df.limit(0)).collect() == []


def test_full_table_matches_duckdb(spark, data_dir):
    assert_same_rows(
        embedding_near_duplicates(spark, data_dir).collect(),
        fetch_rows(COSINE_COMPONENTS_SQL, data_dir),
    )
