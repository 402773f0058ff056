"""Corpus preprocessing pipeline: language identification, near-deduplication, source mixing and tokenisation.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All stages except the
last preserve the input columns. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealsift.llm.language_id import filter_identified, train_language_model
from dealsift.llm.mixing import mix_sources, get_mixed_documents, cyclic_weights
from dealsift.llm.queries import SOURCE_WEIGHTS
from dealsift.llm.sentence_pieces import PieceCodec, encode_texts
from dealsift.llm.staging import workspace
from dealsift.llm.weighted_minhash import drop_near_duplicates
from dealsift.session import session_settings
from dealsift.sources.storage import new_scratch_path, write_table
from dealsift.sources.tables import load_with_inferred_schema

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def _get_max_batch_bytes(spark: SparkSession) -> str:
    """Return the session's Arrow batch size limit. The default is small because the stages fill the executor heap."""
    return spark.conf.get(_MAX_BATCH_BYTES_CONF, "2m")


def _use_small_batches(spark: SparkSession) -> None:
    """Set the Arrow batch size limit. Stages are evaluated lazily, so only `run` can safely restore the setting."""
    spark.conf.set(_MAX_BATCH_BYTES_CONF, _get_max_batch_bytes(spark))


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on labelled documents; drop documents with no letters or an ambiguous language."""
    _use_small_batches(spark)
    return filter_identified(docs, train_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per group. Rows with a null id are kept."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents so that word counts per source (including null) follow the weights 5, 2, 1, 5, ..."""
    return get_mixed_documents(docs, mix_sources(docs, cyclic_weights(SOURCE_WEIGHTS)))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's SentencePiece ids and the SHA-256 hash of the decoded text. Null text is treated as empty."""
    _use_small_batches(spark)
    output_columns = ["n_tokens", "ids", "decoded"]
    encoded_df = encode_texts(
        docs, PieceCodec(), keep=["doc_id", "lang", "source"], outputs=output_columns
    )
    return encoded_df.selectExpr(
        "* EXCEPT (decoded)", "sha2(decoded, 256) AS decoded_sha256"
    )


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", remove_near_duplicates),
    ("mix_sources", mix),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in a data directory.

    Each stage's output is materialised as Parquet in the shared directory. Intermediate outputs are deleted and the
    session configuration is restored on exit.
    """
    docs = load_with_inferred_schema(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    batch_settings = session_settings(
        spark, {_MAX_BATCH_BYTES_CONF: _get_max_batch_bytes(spark)}
    )
    with batch_settings, workspace(spark, "corpus-stages") as staging:
        for _, stage in intermediate_stages:
            docs = staging.table(stage(spark, docs, sf_dir))
        return write_table(
            final_stage(spark, docs, sf_dir), new_scratch_path(spark, "corpus")
        )
