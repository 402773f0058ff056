"""Test the Kneser-Ney model against a dict-based implementation of the textbook formulas, using synthetic texts."""

import math
import re
from collections import Counter, defaultdict
from random import Random

import pyarrow as pa
import pytest

from dealsift.llm.kneser_ney import (
    FALLBACK_DISCOUNTS,
    load_ngram_model,
    score_texts,
    train_ngram_model,
)
from dealsift.llm.queries import kneser_ney_scores
from dealsift.llm.statements import ADD_ONE_SCORES_SQL
from dealsift.llm.tallies import Sharding
from dealsift.llm.texts import WORD_PATTERN
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    with_conflicting_columns,
)
from tests.llm.database import fetch_rows

BEGIN, END = 0, 1


def tokenize(text):
    return [
        *(word.encode().lower() for word in re.findall(WORD_PATTERN, text or "")),
        END,
    ]


def extract_ngrams(text, order):
    padded = [BEGIN] * (order - 1) + tokenize(text)
    return list(zip(*(padded[start:] for start in range(order))))


class ReferenceModel:
    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(
            ngram for text in texts for ngram in extract_ngrams(text, order)
        )
        for length in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            self.discounts[length - 1] = (
                0,
                *self.estimate_discounts(Counter(counts.values())),
            )
            counts = Counter(ngram[1:] for ngram in counts)

    @staticmethod
    def estimate_discounts(count_of_counts):
        if all(count_of_counts[k] for k in (1, 2, 3, 4)):
            ratio = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
            discounts = [
                k - (k + 1) * ratio * count_of_counts[k + 1] / count_of_counts[k]
                for k in (1, 2, 3)
            ]
            if min(discounts) > 0:
                return discounts
        return FALLBACK_DISCOUNTS

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.followers[()]) + 1)
        backoff_prob = self.probability(ngram[1:])
        counts = self.followers.get(ngram[:-1])
        discounts = self.discounts[len(ngram) - 1]
        if not counts:
            return backoff_prob
        count, discount_mass = counts.get(ngram[-1], 0), sum(
            discounts[min(count, 3)] for count in counts.values()
        )
        return (count - discounts[min(count, 3)] + discount_mass * backoff_prob) / sum(
            counts.values()
        )

    def score(self, text):
        return sum(
            count * math.log10(self.probability(ngram))
            for ngram, count in Counter(extract_ngrams(text, self.order)).items()
        )


def generate_skewed_texts(seed, count):
    rng = Random(seed)
    return [
        " ".join(f"W{int(rng.paretovariate(0.6))}" for _ in range(rng.randrange(60)))
        for _ in range(count)
    ]


@pytest.mark.parametrize(
    ("order", "sharding"), [(1, Sharding()), (3, Sharding(600, 4)), (5, Sharding())]
)
def test_scores_match_reference_model(spark, tmp_path, order, sharding):
    train_texts = generate_skewed_texts(0, 150)
    texts = [
        *train_texts[:20],
        *generate_skewed_texts(1, 30),
        "w1 W1 unknown unknown w2",
    ]
    reference = ReferenceModel(train_texts, order)
    assert reference.discounts[order - 1][1:] != FALLBACK_DISCOUNTS
    train_ngram_model(
        create_documents_df(spark, train_texts),
        f"{tmp_path}/model",
        order,
        sharding=sharding,
    )
    rows = sorted(
        score_texts(
            create_documents_df(spark, texts),
            load_ngram_model(spark, f"{tmp_path}/model"),
        ).collect()
    )
    assert [row.score for row in rows] == pytest.approx(
        [reference.score(text) for text in texts], rel=1e-10
    )
    assert [row.perplexity for row in rows] == pytest.approx(
        [10 ** (-row.score / row.n_tokens) for row in rows]
    )


def test_reference_probabilities_sum_to_one():
    reference = ReferenceModel(generate_skewed_texts(0, 150), 3)
    for context in [
        (BEGIN, BEGIN),
        (b"w1", b"w2"),
        (b"unknown", b"w1"),
        (b"w1", b"unknown"),
    ]:
        assert sum(
            reference.probability((*context, word))
            for word in [*reference.followers[()], b"unknown"]
        ) == pytest.approx(1)


def test_handles_edge_case_rows(spark, tmp_path):
    documents_df = with_conflicting_columns(
        create_documents_df(spark, EDGE_CASE_TEXTS).selectExpr(
            "nullif(doc_id, 0) AS doc_id", "text"
        )
    )
    model = train_ngram_model(documents_df, f"{tmp_path}/model")
    reference = ReferenceModel(EDGE_CASE_TEXTS, 3)
    actual = (
        score_texts(documents_df, model)
        .select("doc_id", "n_tokens", "n_known", "score")
        .collect()
    )
    n_tokens = [len(tokenize(text)) for text in EDGE_CASE_TEXTS]
    assert_same_rows(
        actual,
        [
            (i or None, n_tokens[i], n_tokens[i], reference.score(text))
            for i, text in enumerate(EDGE_CASE_TEXTS)
        ],
    )
    assert score_texts(documents_df.limit(0), model).collect() == []


def test_handles_empty_training_corpus(spark, tmp_path):
    model = train_ngram_model(create_documents_df(spark, []), f"{tmp_path}/model")
    assert [column.tolist() for column in model.score_chunk(pa.array(["a b"]))] == [
        [3],
        [0],
        [0],
        [0],
        [1],
    ]


def test_full_table_baseline_matches_duckdb_and_model_beats_it_on_held_out_rows(
    spark, data_dir
):
    scores = kneser_ney_scores(spark, data_dir).collect()
    assert_same_rows(
        [row[:6] for row in scores], fetch_rows(ADD_ONE_SCORES_SQL, data_dir)
    )
    held_out = [row for row in scores if row.held_out]
    assert (
        sum(row.score - row.base_score for row in held_out)
        / sum(row.n_tokens for row in held_out)
        > 0.3
    )
