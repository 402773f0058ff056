"""Test the keyed permutation and the document round trip through training shards, using synthetic texts."""

import hashlib
from pathlib import Path

import numpy as np
import pytest

from dealsift.llm.queries import training_shards
from dealsift.llm.training_order import (
    FeistelPermutation,
    read_manifest,
    read_sequences,
    read_training_shards,
    write_training_shards,
)
from dealsift.sources.tables import load_with_inferred_schema
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    with_conflicting_columns,
)

LAYOUT = {"sequence_length": 100, "shard_sequences": 500}


@pytest.fixture(scope="module")
def documents(spark):
    df = with_conflicting_columns(
        create_documents_df(spark, EDGE_CASE_TEXTS).selectExpr(
            "nullif(doc_id, 3) AS doc_id", "text"
        )
    )
    return df.union(df)


@pytest.fixture(scope="module")
def shards(documents, codec, tmp_path_factory):
    path = f"{tmp_path_factory.mktemp('order')}/with space"
    return path, sorted(
        write_training_shards(documents, path, codec, **LAYOUT).collect()
    )


def read_shards(path):
    return [file.read_bytes() for file in sorted(Path(path).glob("shard-*.bin"))]


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 65_537])
def test_permutation_is_bijective_and_invertible(size):
    permutation = FeistelPermutation(size, "key")
    indices = np.arange(size)
    assert np.array_equal(np.sort(permutation.forward(indices)), indices)
    assert np.array_equal(permutation.backward(permutation.forward(indices)), indices)
    with pytest.raises(ValueError):
        permutation.forward([size])


def test_permutation_is_uniform_and_uncorrelated_across_indices_and_keys():
    indices = np.arange(20_000)
    permuted_a, permuted_b = (
        FeistelPermutation(10**13, key).forward(indices) for key in ("one", "other")
    )
    assert np.histogram(permuted_a, 10, (0, 10**13))[0].min() > 1800
    assert (
        np.abs(
            np.corrcoef([indices, permuted_a, permuted_b, np.roll(permuted_a, 1)])
            - np.eye(4)
        ).max()
        < 0.03
    )


def test_documents_round_trip_through_shards(shards, library):
    path, _ = shards
    manifest = read_manifest(path)
    shuffled_sequences = np.array(list(read_sequences(path)))
    stream = shuffled_sequences[
        manifest.order.forward(np.arange(manifest.sequences))
    ].ravel()
    assert set(stream[manifest.tokens :]) <= {library.eos_id()}
    actual = np.split(
        stream[: manifest.tokens], np.flatnonzero(stream == library.bos_id())[1:]
    )
    assert sorted(ids.tolist() for ids in actual) == sorted(
        library.encode([text or "" for text in EDGE_CASE_TEXTS] * 2)
    )


def test_index_locates_sequences_at_fixed_stride_offsets(shards):
    path, index = shards
    manifest = read_manifest(path)
    contents = read_shards(path)
    assert [row.slot for row in index] == list(range(manifest.sequences))
    assert [row.slot for row in index] == manifest.order.forward(
        [row.sequence for row in index]
    ).tolist()
    assert {len(content) for content in contents[:-1]} == {500 * 200} and len(
        contents
    ) == manifest.shards > 3
    assert all(
        hashlib.sha256(contents[row.shard][row.byte_offset :][:200]).hexdigest()
        == row.sha256
        for row in index
    )
    assert sum(row.n_tokens for row in index) == manifest.tokens
    assert {doc_id for row in index for doc_id in row.doc_ids} == {
        None,
        *range(len(EDGE_CASE_TEXTS)),
    } - {3}


def test_resumed_and_parallel_reads_match_sequential_read(spark, shards):
    path, _ = shards
    all_sequences = [ids.tolist() for ids in read_sequences(path)]
    assert [
        ids.tolist() for ids in read_sequences(path, start=777, step=3)
    ] == all_sequences[777::3]
    assert [
        row.ids for row in sorted(read_training_shards(spark, path).collect())
    ] == all_sequences


def test_shard_bytes_depend_only_on_rows_and_key(documents, codec, shards, tmp_path):
    write_training_shards(
        documents.repartition(3), f"{tmp_path}/again", codec, passes=1, **LAYOUT
    )
    write_training_shards(
        documents, f"{tmp_path}/other", codec, key="epoch-1", passes=1, **LAYOUT
    )
    assert (
        read_shards(f"{tmp_path}/again")
        == read_shards(shards[0])
        != read_shards(f"{tmp_path}/other")
    )


def test_write_accepts_empty_input_and_rejects_existing_path(
    documents, codec, tmp_path
):
    assert (
        write_training_shards(documents.limit(0), f"{tmp_path}/none", codec).collect()
        == []
    )
    assert list(read_sequences(f"{tmp_path}/none")) == []
    with pytest.raises(FileExistsError):
        write_training_shards(documents, f"{tmp_path}/none", codec)


def test_training_shards_query_preserves_token_count(spark, library, small_dir):
    texts = [
        row.text
        for row in load_with_inferred_schema(spark, small_dir, "documents").collect()
    ]
    assert sum(
        row.n_tokens for row in training_shards(spark, small_dir).collect()
    ) == sum(map(len, library.encode(texts)))
