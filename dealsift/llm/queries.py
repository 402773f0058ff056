"""Queries that apply each operator to a full table in a data directory. Each takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealsift.llm.kneser_ney import score_texts, train_ngram_model
from dealsift.llm.language_id import identify_languages, train_language_model
from dealsift.llm.main_text import extract_main_text, train_extractor
from dealsift.llm.mixing import mix_sources, cyclic_weights
from dealsift.llm.nearest_neighbours import build_index, search_index
from dealsift.llm.page_layouts import generate_layout_examples
from dealsift.llm.pigeonhole_join import find_near_duplicate_vectors
from dealsift.llm.sentence_pieces import (
    DEFAULT_MODEL,
    PieceCodec,
    encode_texts,
    get_tokenizer_path,
)
from dealsift.llm.training_order import write_training_shards
from dealsift.llm.weighted_minhash import find_near_duplicate_groups
from dealsift.llm.word_pieces import WordPieceAutomaton, count_tokens
from dealsift.sources.storage import new_scratch_path
from dealsift.sources.tables import load_with_inferred_schema

SOURCE_WEIGHTS = (5, 2, 1)


def _load_documents_with_holdout(
    spark: SparkSession, data_dir: str, num_folds: int, holdout_fold: int, *columns: str
) -> DataFrame:
    held_out_expr = (
        f"crc32(string(doc_id)) % {num_folds} <=> {holdout_fold} AS held_out"
    )
    return load_with_inferred_schema(spark, data_dir, "documents").selectExpr(
        "doc_id", held_out_expr, *columns
    )


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to shared storage as shuffled binary shards and return one row per sequence."""
    documents_df = load_with_inferred_schema(spark, data_dir, "documents")
    return write_training_shards(
        documents_df, new_scratch_path(spark, "training-shards"), PieceCodec()
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group (weighted Jaccard similarity >= 0.8 on five-word shingles)."""
    return find_near_duplicate_groups(
        load_with_inferred_schema(spark, data_dir, "documents")
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's degree and connected component in the graph of pairs with cosine similarity >= 0.9."""
    return find_near_duplicate_vectors(
        load_with_inferred_schema(spark, data_dir, "embeddings")
    )


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words, longest-match tokens and unknown words of every document."""
    automaton = WordPieceAutomaton.from_file(get_tokenizer_path(DEFAULT_MODEL))
    return count_tokens(
        load_with_inferred_schema(spark, data_dir, "documents"), automaton
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a corpus-sized mix with source weights 5, 2, 1, 5, ..."""
    mix = mix_sources(
        load_with_inferred_schema(spark, data_dir, "documents"),
        cyclic_weights(SOURCE_WEIGHTS),
    )
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing site boilerplate."""
    return extract_main_text(
        load_with_inferred_schema(spark, data_dir, "pages"),
        train_extractor(generate_layout_examples(spark)),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the graph index for every twentieth vector's 20 approximate nearest neighbours by inner product."""
    embeddings_df = load_with_inferred_schema(spark, data_dir, "embeddings")
    return search_index(
        build_index(embeddings_df), embeddings_df.filter("vec_id % 20 = 0"), k=20
    )


def kneser_ney_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a trigram model trained on six of seven folds."""
    documents_df = _load_documents_with_holdout(spark, data_dir, 7, 2, "text")
    model = train_ngram_model(
        documents_df.filter("NOT held_out"), new_scratch_path(spark, "ngram-model")
    )
    scores_df = score_texts(documents_df, model, keep=["doc_id", "held_out"])
    train_tokens_expr = f"{model.train_tokens}L AS train_tokens"
    return scores_df.selectExpr(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens_expr,
        "base_score",
        "score",
        "perplexity",
    )


def sentence_piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, and return SHA-256 digests of the token ids and the decoded text."""
    documents_df = load_with_inferred_schema(spark, data_dir, "documents")
    return encode_texts(
        documents_df, PieceCodec(), outputs=["n_tokens", "id_bytes", "decoded"]
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(id_bytes, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language with a model trained on four of five folds."""
    documents_df = _load_documents_with_holdout(spark, data_dir, 5, 0, "text", "lang")
    model = train_language_model(documents_df.filter("NOT held_out"))
    return identify_languages(documents_df, model, keep=["doc_id", "held_out"])
