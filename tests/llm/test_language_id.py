"""Test language identification codewords, decoding and held-out accuracy, using synthetic languages and texts."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from dealsift.llm.language_id import (
    TrainingSettings,
    build_code_matrix,
    identify_languages,
    filter_identified,
    train_language_model,
)
from dealsift.llm.queries import document_languages
from dealsift.sources.tables import load_with_inferred_schema
from tests.helpers import create_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_synthetic_text,
    with_conflicting_columns,
)

LANGUAGES = [f"lang{lang_id:02d}" for lang_id in range(12)]
SETTINGS = TrainingSettings(sample_rows=600)


@pytest.fixture(scope="module")
def labelled(spark):
    rng = Random(0)
    lang_ids = [0] * 2000 + [*range(1, 11)] * 80 + [11] * 8
    rows = [
        (generate_synthetic_text(rng, lang_id, 60), LANGUAGES[lang_id])
        for lang_id in lang_ids
    ]
    edge_cases = [
        (None, "none"),
        ("12 34", "digits"),
        (generate_synthetic_text(rng, 3, 50), None),
        *[rows[0]] * 500,
    ]
    return with_conflicting_columns(
        create_df(spark, "text string, lang string", rows + edge_cases)
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled, settings=SETTINGS)


@pytest.mark.parametrize(
    ("languages", "distance"), [(2, 1), (4, 4), (5, 8), (12, 9), (100, 9)]
)
def test_codewords_meet_minimum_hamming_distance(languages, distance):
    codewords = build_code_matrix(languages)
    assert (codewords[:, None] != codewords).sum(axis=2)[
        np.triu_indices(languages, 1)
    ].min() >= distance
    assert (np.abs(codewords.sum(axis=0)) < languages).all()


def test_decoding_corrects_bit_errors(model):
    margins = 3.0 * model.code
    margins[:, :3] *= -1
    assert model.decode(margins).argmax(axis=1).tolist() == list(range(12))


def test_identifies_common_and_rare_languages(spark, model):
    rng = Random(1)
    texts = [generate_synthetic_text(rng, i % 12, 12) for i in range(600)]
    rows = identify_languages(create_documents_df(spark, texts), model).collect()
    assert list(model.languages) == LANGUAGES
    assert (
        np.mean(
            [
                row.lang_pred == LANGUAGES[row.doc_id % 12] and not row.ambiguous
                for row in rows
            ]
        )
        > 0.98
    )


def test_mixed_text_gets_dominant_language_and_is_ambiguous_at_decision_boundary(
    spark, model
):
    lang1_words, lang2_words = (
        generate_synthetic_text(Random(2), lang_id, 500).split() for lang_id in (1, 2)
    )
    texts = [
        " ".join(lang1_words[:split] + lang2_words[split:]) for split in range(501)
    ]
    predictions = [
        row[1::2]
        for row in sorted(
            identify_languages(create_documents_df(spark, texts), model).collect()
        )
    ]
    assert set(predictions[:125]) == {("lang02", False)} and set(
        predictions[-125:]
    ) == {("lang01", False)}
    assert next(
        ambiguous for language, ambiguous in predictions if language == "lang01"
    )


def test_results_are_independent_of_partitioning_and_batching(labelled, model):
    assert np.array_equal(
        train_language_model(labelled.repartition(7), settings=SETTINGS).weights,
        model.weights,
    )
    texts = pa.array(
        [generate_synthetic_text(Random(seed), 4, 9000) for seed in range(3)]
    )
    assert np.array_equal(model.margins(texts)[0][2], model.margins(texts[2:])[0][0])


def test_handles_edge_case_rows(spark, model):
    documents_df = with_conflicting_columns(create_documents_df(spark, EDGE_CASE_TEXTS))
    rows = sorted(identify_languages(documents_df, model).collect())
    for row, text in zip(rows, EDGE_CASE_TEXTS, strict=True):
        assert (row[1:] == ("und", 0.0, True)) == (
            not any(map(str.isalpha, text or ""))
        )
        assert row.lang_pred in ["und", *LANGUAGES] and 0 <= row.score <= 1
    filtered_df = filter_identified(documents_df, model)
    assert filtered_df.dtypes == documents_df.dtypes
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        row.doc_id for row in rows if not row.ambiguous
    ]
    assert identify_languages(documents_df.limit(0), model).collect() == []


@pytest.mark.parametrize(
    ("rows", "expected"), [([], "und"), ([("just this", "en")], "en")]
)
def test_handles_empty_or_single_language_training_data(spark, rows, expected):
    model = train_language_model(create_df(spark, "text string, lang string", rows))
    assert identify_languages(
        create_documents_df(spark, ["anything"]), model
    ).collect() == [(0, expected, 1.0, False)]


def test_full_table_held_out_accuracy(spark, data_dir):
    rows = (
        document_languages(spark, data_dir)
        .join(load_with_inferred_schema(spark, data_dir, "documents"), "doc_id", "full")
        .collect()
    )
    assert all(row.lang_pred for row in rows)
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.98
