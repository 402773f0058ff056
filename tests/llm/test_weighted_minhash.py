"""Test near-duplicate detection against all-pairs weighted Jaccard similarity, using synthetic texts and edits."""

import math
import re
from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pytest

from dealsift.llm.queries import document_near_duplicates
from dealsift.llm.tallies import Sharding
from dealsift.llm.texts import WORD_PATTERN
from dealsift.llm.weighted_minhash import (
    MinHashSettings,
    WeightedSampler,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from dealsift.sources.tables import load_with_inferred_schema
from tests.comparing import assert_same_rows
from tests.helpers import create_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    edited,
    random_words,
    with_conflicting_columns,
)
from tests.llm.graphs import find_connected_components


def compute_reference_groups(texts, floor=0.5):
    counts, inverted_index = {}, defaultdict(list)
    for doc_id, text in texts.items():
        words = re.findall(WORD_PATTERN, (text or "").lower())
        counts[doc_id] = Counter(
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        )
        for shingle in counts[doc_id]:
            inverted_index[shingle].append(doc_id)
    totals, intersections = Counter(), Counter()
    for shingle, ids in inverted_index.items():
        idf = floor + (1 - floor) * math.log(len(texts) / len(ids)) / math.log(
            len(texts)
        )
        totals.update({doc_id: idf * counts[doc_id][shingle] for doc_id in ids})
        intersections.update(
            {
                pair: idf * min(counts[doc_id][shingle] for doc_id in pair)
                for pair in combinations(ids, 2)
            }
        )
    roots = find_connected_components(
        pair
        for pair, weight in intersections.items()
        if weight / (totals[pair[0]] + totals[pair[1]] - weight) > 0.8 - 1e-12
    )
    return [
        (doc_id, roots.get(doc_id, doc_id), roots.get(doc_id, doc_id) == doc_id)
        for doc_id in texts
    ]


def generate_near_duplicates(rng):
    """Generate copies above and below the threshold, a chain of small edits, and texts that only share passages."""
    texts, passages = [], [random_words(rng, 60) for _ in range(6)]
    for group_size in (2, 3, 5, 40, 90):
        original = random_words(rng, 150)
        texts += [edited(rng, original, rng.randint(0, 4)) for _ in range(group_size)]
    source_words = random_words(rng, 400)
    texts += [source_words[start : start + 100] for start in range(0, 300, 8)]
    texts += [sum(rng.sample(passages, 3), []) for _ in range(40)]
    texts += [passages[0] + random_words(rng, 40) for _ in range(30)]
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize("size", [30, 20_000])
def test_collision_rate_approximates_weighted_jaccard(size):
    rng = np.random.default_rng(0)
    features = np.arange(size)
    weights_a = rng.lognormal(0, 1, size)
    samplers = [WeightedSampler(1000, seed) for seed in range(5)]
    for sigma in (0.1, 0.5, 2):
        weights_b = weights_a * rng.lognormal(0, sigma, size)
        collision_rate = np.mean(
            [
                sampler.samples(features, weights_a)
                == sampler.samples(features[2:], weights_b[2:])
                for sampler in samplers
            ]
        )
        weights_b[:2] = 0
        assert collision_rate == pytest.approx(
            np.minimum(weights_a, weights_b).sum()
            / np.maximum(weights_a, weights_b).sum(),
            abs=0.02,
        )


@pytest.mark.parametrize(
    "settings",
    [
        MinHashSettings(),
        MinHashSettings(idf_floor=0.1, tile_shingles=1500, sharding=Sharding(5000, 3)),
    ],
)
def test_groups_match_all_pairs_reference(spark, settings):
    texts = generate_near_duplicates(Random(0))
    expected = compute_reference_groups(dict(enumerate(texts)), settings.idf_floor)
    assert sorted(expected) != sorted(
        compute_reference_groups(dict(enumerate(texts)), floor=1.0)
    )
    assert_same_rows(
        find_near_duplicate_groups(
            create_documents_df(spark, texts), settings
        ).collect(),
        expected,
    )


def test_near_duplicates_query_matches_reference(spark, data_dir):
    texts = dict(
        load_with_inferred_schema(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert_same_rows(
        document_near_duplicates(spark, data_dir).collect(),
        compute_reference_groups(texts),
    )


def test_handles_edge_case_texts_and_similarity_at_threshold(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        EDGE_CASE_TEXTS[-1] + "and stops",
        "SAME  words\ntwice",
        "x " * 8,
        "x " * 9,
        "y " * 7,
        "y " * 8,
    ]
    actual = find_near_duplicate_groups(
        with_conflicting_columns(create_documents_df(spark, texts))
    ).collect()
    assert_same_rows(actual, compute_reference_groups(dict(enumerate(texts))))
    assert [row.kept for row in sorted(actual)[-6:]] == [
        False,
        False,
        True,
        False,
        True,
        True,
    ]


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(spark):
    words = random_words(Random(0), 200)
    text = " ".join(words)
    near_duplicate = " ".join(words[:-2])
    rows = [
        (5, text),
        (5, text),
        (9, near_duplicate),
        (None, text),
        (None, text),
        (7, "one"),
        (7, "another"),
        (8, None),
        (-3, ""),
    ]
    documents_df = with_conflicting_columns(
        create_df(spark, "doc_id int, text string", rows)
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id", "kept").collect(),
        [(doc_id, "mine") for doc_id in (5, None, None, 7, -3)],
    )


def test_accepts_empty_input_and_rejects_invalid_threshold(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError):
        MinHashSettings(threshold=80)
