"""Test the corpus pipeline end to end. The languages, texts and corrupted duplicates are synthetic."""

from collections import Counter
from hashlib import sha256
from random import Random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from dealsift.sources.storage import write_table
from dealsift.sources.tables import load_with_inferred_schema
from tests.helpers import create_df
from tests.llm.corpora import generate_synthetic_text, with_conflicting_columns

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def collect_stage_results(spark, df, output_dir):
    results = []
    for name, stage in corpus_pipeline.STAGES:
        assert not results or df.dtypes == results[0].dtypes
        results.append(
            df := write_table(stage(spark, df, str(output_dir)), f"{output_dir}/{name}")
        )
    return [result.collect() for result in results]


def test_each_stage_handles_edge_case_rows(spark, library, tmp_path):
    rng = Random(0)
    clean_rows = [
        (
            i,
            generate_synthetic_text(rng, i % 3, 150),
            f"lang{i % 3}",
            ["a", "b", None][i // 3 % 3],
            None,
        )
        for i in range(270)
    ]
    clean_rows += [
        (270, generate_synthetic_text(rng, 0, 4000) + "\ufffd", None, "a", None),
        (None, generate_synthetic_text(rng, 1, 150), None, "b", None),
    ]
    duplicates = [
        clean_rows[0],
        (300, *clean_rows[1][1:]),
        (301, clean_rows[2][1].replace("a", "A") + " end", None, "b", 0),
    ]
    non_alpha_rows = [
        (400, None, "lang0", "a", None),
        (401, "", None, None, 0),
        (402, "12 + 34", "lang1", "a", 7),
    ]
    documents_df = create_df(spark, SCHEMA, clean_rows + duplicates + non_alpha_rows)
    invalid_utf8_df = documents_df.withColumn(
        "text", F.expr("replace(text, '\ufffd', string(X'FF'))")
    )
    identified, deduplicated, mixed, encoded = collect_stage_results(
        spark, with_conflicting_columns(invalid_utf8_df), tmp_path
    )

    assert Counter(row.doc_id for row in identified) == Counter(
        row[0] for row in clean_rows + duplicates
    )
    assert Counter(row[:5] for row in deduplicated) == Counter(clean_rows)
    assert {row[:5] for row in mixed} < set(clean_rows)
    word_counts = Counter(
        source for row in mixed for source in [row.source] * len(row.text.split())
    )
    assert [
        word_counts[source] / word_counts.total() for source in ("a", "b", None)
    ] == pytest.approx([5 / 8, 2 / 8, 1 / 8], abs=0.03)
    assert Counter((row.doc_id, *row.ids) for row in encoded) == Counter(
        (row.doc_id, *library.encode(row.text)) for row in mixed
    )


def test_empty_input_produces_empty_output(spark, tmp_path):
    assert (
        collect_stage_results(spark, create_df(spark, SCHEMA, []), tmp_path) == [[]] * 4
    )


def test_full_table_end_to_end(spark, library, small_dir):
    texts = dict(
        load_with_inferred_schema(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    original_conf = spark.conf.getAll
    rows = corpus_pipeline.run(spark, small_dir).collect()
    assert spark.conf.getAll == original_conf
    assert len(rows) > len(texts) / 2
    assert all(
        library.decode(row.ids) == texts[row.doc_id] and row.n_tokens == len(row.ids)
        for row in rows
    )
    assert all(
        row.decoded_sha256 == sha256(texts[row.doc_id].encode()).hexdigest()
        for row in rows
    )
    assert len({row.doc_id for row in rows}) == len({texts[row.doc_id] for row in rows})
