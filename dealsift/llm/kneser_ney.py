"""Perplexity under an interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998).

Spark counts every n-gram in the training texts without pruning. Counting is a chain of sum aggregations: the distinct
n-grams of one order provide both the continuation counts and the context totals of the next lower order. There are no
joins and no grouping by context, so frequent words and phrases do not cause skew. The counts are stored as sorted
hash arrays that the scoring tasks memory-map, so scoring needs no shuffle.

A text is tokenized into ASCII-lowercased words followed by one end-of-sequence (EOS) token. Null is treated as empty
text, which has only the EOS token. Duplicate rows are counted each time. All out-of-vocabulary words share one
probability.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from dealsift.frames import aggregate, repartition_small_input, compute_task_count
from dealsift.llm.arrays import (
    lengths_to_bounds,
    hash_columns,
    mix,
    concat_ranges,
    row_sums,
)
from dealsift.llm.hash_arrays import HashArrays
from dealsift.llm.staging import low_resource_settings
from dealsift.llm.tallies import PAYLOAD_SCHEMA, Sharding, HashAggregator
from dealsift.llm.texts import (
    hash_strings,
    map_texts,
    select_as,
    split_words,
    iter_text_chunks,
)
from dealsift.sources.shared_files import qualify_path, to_local_path, create_folder
from dealsift.sources.storage import read_bytes, write_bytes

SCORE_SCHEMA = (
    "n_tokens long, n_known long, base_score double, score double, perplexity double"
)
# Discounts for counts of 1, 2 and 3+, used when the corpus is too small to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
_MODEL_CARD_FILE = "model.json"
_END_HASH = np.uint64(0)
# ID 0 is reserved: lookups return it for out-of-vocabulary words.
_BEGIN_ID, _FIRST_WORD_ID = 1, 2
_BYTES_PER_NEW_WORD = 64
_SCORING_CHUNK_SIZE = 4 << 20


@dataclass(frozen=True)
class NgramLevel:
    """The n-gram table for one order, with its counts of counts (1, 2, 3, 4 and 5+) and the sum of all counts.

    Each table row holds the n-gram's count. Below the highest order, it also holds context statistics: the total count
    of the n-gram's extensions and how many have a count of 1, 2 and 3+. Counts below the highest order are continuation
    counts, i.e. the number of distinct words that precede the n-gram.
    """

    table: HashArrays
    spectrum: Sequence[int]
    total: int

    def discounts(self) -> np.ndarray:
        """Return the discounts for counts of 0, 1, 2 and 3+."""
        n = np.array(self.spectrum[:4], float)
        counts = np.arange(1, 4)
        if n.all():
            estimates = (
                counts - (counts + 1) * n[0] / (n[0] + 2 * n[1]) * n[1:] / n[:-1]
            )
            if (estimates > 0).all():
                return np.append(0.0, estimates)
        return np.append(0.0, FALLBACK_DISCOUNTS)


@dataclass(frozen=True)
class NgramModel:
    """A saved n-gram model. `vocabulary` maps a word's hash to its count and ID; `levels` starts with unigrams."""

    vocabulary: HashArrays
    levels: Sequence[NgramLevel]
    train_tokens: int
    distinct_tokens: int

    def score_chunk(self, texts: pa.Array) -> list[np.ndarray]:
        """Compute the `SCORE_SCHEMA` columns for a chunk of texts. Runs on executors."""
        hashes, bounds = _hash_tokens(texts)
        counts, token_ids = self.vocabulary.lookup(mix(hashes))
        base_score = row_sums(
            np.log10((counts + 1) / (self.train_tokens + self.distinct_tokens + 1)),
            bounds,
        )
        score = row_sums(np.log10(self._probabilities(token_ids, bounds)), bounds)
        return [
            np.diff(bounds),
            row_sums(counts > 0, bounds),
            base_score,
            score,
            10 ** (-score / np.diff(bounds)),
        ]

    def _probabilities(self, token_ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Compute token probabilities, interpolating each order with the next lower, down to a uniform distribution."""
        padded_ids, positions = _pad_with_bos(token_ids, bounds, len(self.levels))
        probabilities = np.full(len(token_ids), 1 / (self.distinct_tokens + 1))
        unigrams = self.levels[0]
        context_stats = np.array(
            [[unigrams.total, *unigrams.spectrum[:2], sum(unigrams.spectrum[2:])]]
        ).T
        hashes = np.zeros(len(padded_ids), np.uint64)
        for level in self.levels:
            hashes = mix(np.roll(hashes, 1) ^ padded_ids.view(np.uint64))
            rows = level.table.lookup(hashes)
            discounts = level.discounts()
            counts = rows[0, positions]
            backoff_mass = sum(map(np.multiply, discounts[1:], context_stats[1:]))
            smoothed_counts = (
                counts - discounts[np.minimum(counts, 3)] + backoff_mass * probabilities
            )
            np.divide(
                smoothed_counts,
                context_stats[0],
                out=probabilities,
                where=context_stats[0] > 0,
            )
            context_stats = rows[1:].take(positions - 1, axis=1)
        return probabilities


def train_ngram_model(
    documents: DataFrame,
    path: str,
    order: int = 3,
    text_col: str = "text",
    sharding: Sharding = Sharding(),
) -> NgramModel:
    """Count all n-grams up to `order` and save the model to `path`, which must not already exist.

    Empty input produces a model with an empty vocabulary that assigns probability 1 to every text.
    """
    if order < 1:
        raise ValueError("The order must be at least 1")
    spark = documents.sparkSession
    texts = select_as(documents, text=(text_col, "string"))
    arrays_suffix = f"arrays-{uuid.uuid4().hex}"
    model_dir = create_folder(spark, path)
    vocab_dir, ngram_dir = (
        create_folder(spark, f"{model_dir}/{kind}-{arrays_suffix}")
        for kind in ("word", "gram")
    )
    with low_resource_settings(spark):
        vocabulary, train_tokens, distinct_tokens = _count_words(
            texts, vocab_dir, sharding
        )
        _distribute_model_files(spark, vocab_dir)
        aggregators = [
            sharding.tally(
                n,
                1 if n == order else 5,
                _estimate_ngram_count(n, train_tokens, distinct_tokens),
            )
            for n in range(1, order + 1)
        ]
        tables = [
            HashArrays(ngram_dir, f"{agg.keys}-grams", agg.shards, agg.values)
            for agg in aggregators
        ]
        _count_ngrams(texts, vocabulary, aggregators, tables)
        _distribute_model_files(spark, ngram_dir)
    metadata = {
        "arrays": arrays_suffix,
        "train_tokens": train_tokens,
        "distinct_tokens": distinct_tokens,
        "word_shards": vocabulary.shards,
        "levels": _describe_levels(spark, tables),
    }
    write_bytes(
        spark,
        f"{model_dir}/{_MODEL_CARD_FILE}",
        json.dumps(metadata, indent=2).encode(),
    )
    return load_ngram_model(spark, model_dir)


def load_ngram_model(spark: SparkSession, path: str) -> NgramModel:
    """Load a model, reading only its metadata file. That file is written last, so an incomplete model fails to load."""
    metadata = json.loads(read_bytes(spark, f"{path}/{_MODEL_CARD_FILE}"))
    vocab_dir, ngram_dir = (
        f"{qualify_path(spark, path)}/{kind}-{metadata['arrays']}"
        for kind in ("word", "gram")
    )
    _distribute_model_files(spark, vocab_dir)
    _distribute_model_files(spark, ngram_dir)
    levels = [
        NgramLevel(
            HashArrays(ngram_dir, level["name"], level["shards"], level["width"]),
            level["spectrum"],
            level["total"],
        )
        for level in metadata["levels"]
    ]
    vocabulary = HashArrays(vocab_dir, "words", metadata["word_shards"], 2)
    return NgramModel(
        vocabulary, levels, metadata["train_tokens"], metadata["distinct_tokens"]
    )


def score_texts(
    documents: DataFrame,
    model: NgramModel,
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Score the full text of each row, including duplicates, and return the `keep` and `SCORE_SCHEMA` columns.

    `n_known` counts the in-vocabulary tokens. `score` is the log10 probability under the model, and `base_score` is the
    log10 probability under an add-one smoothed unigram baseline. Empty input returns an empty DataFrame.
    """
    return map_texts(
        documents, text_col, keep, model.score_chunk, SCORE_SCHEMA, _SCORING_CHUNK_SIZE
    )


def _distribute_model_files(spark: SparkSession, directory: str) -> None:
    """Distribute files in remote storage to every executor. Files on a mounted file system are mapped in place."""
    if to_local_path(directory) is None:
        spark.sparkContext.addFile(directory, recursive=True)


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words, bounds = split_words(pc.ascii_lower(texts))
    return np.insert(hash_strings(words), bounds[1:], _END_HASH), bounds + np.arange(
        len(bounds)
    )


def _pad_with_bos(
    token_ids: np.ndarray, bounds: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Prepend `order` - 1 BOS tokens to each text; return the padded IDs and the positions of the original tokens."""
    lengths = np.diff(bounds)
    padded_bounds = lengths_to_bounds(lengths + order - 1)
    positions = concat_ranges(padded_bounds[:-1] + order - 1, lengths)
    padded_ids = np.full(padded_bounds[-1], _BEGIN_ID)
    padded_ids[positions] = token_ids
    return padded_ids, positions


def _estimate_ngram_count(order: int, train_tokens: int, distinct_tokens: int) -> int:
    """Estimate an upper bound on distinct n-grams. Unigrams get extra shards, as each receives many partial sums."""
    return min(train_tokens, max(distinct_tokens**order, train_tokens // 8))


def _count_words(
    texts: DataFrame, vocab_dir: str, sharding: Sharding
) -> tuple[HashArrays, int, int]:
    """Write each word's count and ID; return the vocabulary table and the total and distinct token counts."""
    total_bytes = (
        aggregate(texts, [], size="coalesce(sum(octet_length(text)), 0)").first().size
    )
    aggregator = sharding.tally(1, 1, total_bytes / _BYTES_PER_NEW_WORD)
    table = HashArrays(vocab_dir, "words", aggregator.shards, 2)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            hashes, counts = np.unique(
                _hash_tokens(chunk["text"])[0], return_counts=True
            )
            yield aggregator.parcels(np.stack([hashes.view(np.int64), counts]))

    def write_shard(shard: int, sums: np.ndarray) -> Iterator[pa.RecordBatch]:
        hashes, counts = sums
        # Assign small IDs to frequent words so the n-grams compress well during the shuffle.
        ids = np.empty_like(counts)
        ids[np.argsort(-counts, kind="stable")] = (
            _FIRST_WORD_ID + shard + aggregator.shards * np.arange(len(counts))
        )
        table.write(shard, mix(hashes), np.stack([counts, ids]), np.uint64)
        yield pa.record_batch({"tokens": [int(counts.sum())], "words": [len(counts)]})

    shard_stats = aggregator.total(
        repartition_small_input(texts).mapInArrow(count_partition, PAYLOAD_SCHEMA),
        write_shard,
        "tokens long, words long",
    )
    return (
        table,
        *aggregate(shard_stats, [], tokens="sum(tokens)", words="sum(words)").first(),
    )


def _count_ngrams(
    texts: DataFrame,
    vocabulary: HashArrays,
    aggregators: Sequence[HashAggregator],
    tables: Sequence[HashArrays],
) -> None:
    order = len(aggregators)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            hashes, bounds = _hash_tokens(chunk["text"])
            padded_ids, positions = _pad_with_bos(
                vocabulary.lookup(mix(hashes))[1], bounds, order
            )
            ngrams = [padded_ids[positions - lag] for lag in reversed(range(order))]
            yield aggregators[-1].parcels(np.stack([*ngrams, np.ones_like(positions)]))

    def write_shard(n: int, shard: int, sums: np.ndarray) -> Iterator[pa.RecordBatch]:
        tables[n - 1].write(shard, hash_columns(sums[:n]), sums[n:])
        if n > 1:
            observed = sums[: n + 1, sums[n] > 0]
            yield from map(
                aggregators[n - 2].parcels,
                _iter_lower_order_counts(observed[:n], observed[n]),
            )

    partial_counts = repartition_small_input(texts).mapInArrow(
        count_partition, PAYLOAD_SCHEMA
    )
    for aggregator in reversed(aggregators):
        partial_counts = aggregator.total(
            partial_counts, partial(write_shard, aggregator.keys), PAYLOAD_SCHEMA
        )
    partial_counts.write.format("noop").mode("append").save()


def _iter_lower_order_counts(
    ngrams: np.ndarray, counts: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield continuation counts for the suffixes of distinct n-grams, then context statistics for their prefixes."""
    zeros = np.zeros_like(counts)
    yield np.vstack([ngrams[1:], np.ones_like(counts), zeros, zeros, zeros, zeros])
    yield np.vstack([ngrams[:-1], zeros, counts, counts == 1, counts == 2, counts > 2])


def _describe_levels(spark: SparkSession, tables: Sequence[HashArrays]) -> list[dict]:
    """Build the metadata entry for each table, including the counts of counts used to estimate its discounts."""

    def read_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_id in (
            shard_id for batch in batches for shard_id in batch["id"].to_pylist()
        ):
            for table in (table for table in tables if shard_id < table.shards):
                shard = table.open(shard_id)
                counts = shard.rows[0].astype(np.int64)
                names = pa.repeat(table.name, len(counts))
                yield pa.record_batch(
                    {"name": names, "seen": counts, "grams": np.bincount(shard.codes)}
                )

    num_shards = max(table.shards for table in tables)
    shard_ids = spark.range(
        0, num_shards, 1, compute_task_count(spark, num_shards, 16, 256)
    )
    histograms = shard_ids.mapInArrow(
        read_histograms, "name string, seen long, grams long"
    ).selectExpr("*", "least(seen, 5) AS band")
    levels = {
        table.name: {
            "name": table.name,
            "shards": table.shards,
            "width": table.width,
            "spectrum": [0] * 5,
            "total": 0,
        }
        for table in tables
    }
    bins = aggregate(
        histograms.filter("seen > 0"),
        ["name", "band"],
        grams="sum(grams)",
        total="sum(seen * grams)",
    )
    for row in bins.collect():
        levels[row.name]["spectrum"][row.band - 1] = row.grams
        levels[row.name]["total"] += row.total
    return list(levels.values())
