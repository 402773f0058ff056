"""Test source mixing targets, quotas and sampling against pure-Python references, using synthetic texts."""

import heapq
from collections import Counter
from random import Random

import pytest

from dealsift.llm.mixing import (
    MixSettings,
    mix_sources,
    get_mixed_documents,
    named_weights,
    cyclic_weights,
)
from dealsift.llm.queries import source_mix
from tests.comparing import assert_same_rows
from tests.helpers import create_df
from tests.llm.corpora import EDGE_CASE_TEXTS, with_conflicting_columns

SCHEMA = "doc_id long, source string, text string"
WEIGHTS = (5, 2, 1)
SMALL_SHARD_SETTINGS = MixSettings(block_words=16, shard_words=1000)


def compute_reference_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: WEIGHTS[i % 3] for i, source in enumerate(sources)}
    targets = {}
    while True:
        words_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if words_per_weight * weight > 3 * sizes[source]
        ]
        if not capped_sources:
            return {
                **targets,
                **{
                    source: words_per_weight * weight
                    for source, weight in weights.items()
                },
            }
        for source in capped_sources:
            targets[source] = 3.0 * sizes[source]
            del weights[source]


def sum_by_source(rows, column):
    sums = Counter()
    for row in rows:
        sums[row.source] += row[column]
    return sums


def assert_near_targets(rows):
    sizes = sum_by_source(rows, "size")
    sampled_words = sum_by_source(rows, "taken")
    targets = compute_reference_targets(sizes)
    assert [(row.source_size, row.target) for row in rows] == [
        (sizes[row.source], pytest.approx(targets[row.source])) for row in rows
    ]
    assert all(
        sampled_words[source] == pytest.approx(target, rel=0.02, abs=1)
        for source, target in targets.items()
    )
    for row in rows:
        full_epochs = sampled_words[row.source] // max(row.source_size, 1)
        assert full_epochs * row.size <= row.taken <= min(full_epochs + 1, 3) * row.size


@pytest.fixture(scope="module")
def documents(spark):
    rng = Random(0)
    sources = rng.choices(
        ["Z", "a", "b", "hot", "é", "\U0001f4f6", "￿", None],
        [1, 8, 9, 60, 3, 9, 30, 5],
        k=900,
    )
    return create_df(
        spark,
        SCHEMA,
        [(i, source, "word " * rng.randrange(90)) for i, source in enumerate(sources)],
    )


@pytest.fixture(scope="module")
def mix(documents):
    return mix_sources(documents, cyclic_weights(WEIGHTS), SMALL_SHARD_SETTINGS)


def test_sources_reach_their_capped_targets(mix):
    rows = mix.documents.collect()
    assert len(rows) == 900 and any(row.target == 3 * row.source_size for row in rows)
    assert_near_targets(rows)


def test_quotas_match_sainte_lague_apportionment(mix):
    targets = dict(mix.documents.select("source", "target").collect())
    quotas = mix.quotas.collect()
    sources = sorted(targets, key=lambda source: (source is None, source))
    block_words = quotas[0].block_words
    heap = sorted((-targets[source], i, 0) for i, source in enumerate(sources))
    expected = Counter()
    for block in range(round(sum(targets.values()) / block_words)):
        _, i, allocated = heap[0]
        expected[block // (1000 // block_words), sources[i]] += 1
        heapq.heapreplace(
            heap, (-targets[sources[i]] / (2 * allocated + 3), i, allocated + 1)
        )
    assert {(row.shard, row.source): row.blocks for row in quotas} == expected


def test_passages_fill_quotas_within_repetition_limit(mix):
    word_counts, usage_counts = Counter(), Counter()
    for row in mix.passages.collect():
        word_counts[row.shard, row.source] += row.words
        usage_counts.update(
            (row.doc_id, position)
            for position in range(row.first_word, row.first_word + row.words)
        )
    assert all(
        0
        <= row.blocks * row.block_words - word_counts[row.shard, row.source]
        <= row.block_words
        for row in mix.quotas.collect()
    )
    assert max(usage_counts.values()) == 3
    assert sum(usage_counts.values()) == sum(
        row.taken for row in mix.documents.collect()
    )


def test_mix_depends_on_seed_but_not_partitioning(documents, mix):
    repartitioned = mix_sources(
        documents.repartition(5), cyclic_weights(WEIGHTS), SMALL_SHARD_SETTINGS
    )
    reseeded = mix_sources(
        documents,
        cyclic_weights(WEIGHTS),
        MixSettings(block_words=16, shard_words=1000, seed=1),
    )
    assert (
        sorted(repartitioned.documents.collect())
        == sorted(mix.documents.collect())
        != sorted(reseeded.documents.collect())
    )


def test_handles_edge_case_rows_and_emits_planned_copies(spark):
    rows = [
        (i or None, [None, "", "x"][i % 3], text)
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ] * 2
    rows += [(50, "blank", None), *[(60, "copies", "one two three")] * 30_000]
    documents_df = with_conflicting_columns(create_df(spark, SCHEMA, rows))
    mix = mix_sources(documents_df, cyclic_weights(WEIGHTS))
    plan_rows = mix.documents.collect()
    mixed_df = get_mixed_documents(documents_df, mix)
    assert len(plan_rows) == len(rows) and mixed_df.dtypes == documents_df.dtypes
    assert_near_targets(plan_rows)
    expected = Counter(row.doc_id for row in plan_rows for _ in range(row.copies))
    assert_same_rows(mixed_df.groupBy("doc_id").count().collect(), expected.items())


def test_named_weights_handle_ties_and_empty_input(spark):
    documents_df = create_df(
        spark, SCHEMA, [(1, "a", "1 2 3"), (2, None, "1 2 3"), (3, "unlisted", "1 2 3")]
    )
    weights = named_weights({"a": 1, None: 1})
    assert_same_rows(
        mix_sources(documents_df, weights)
        .documents.select("doc_id", "taken")
        .collect(),
        [(1, 5), (2, 4), (3, 0)],
    )
    empty_mix = mix_sources(documents_df.limit(0), weights)
    assert (
        empty_mix.documents.collect()
        == empty_mix.quotas.collect()
        == get_mixed_documents(documents_df.limit(0), empty_mix).collect()
        == []
    )


def test_full_table_mix_meets_targets(spark, small_dir):
    assert_near_targets(source_mix(spark, small_dir).collect())
