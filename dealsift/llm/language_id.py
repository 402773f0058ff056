"""Language identification using error-correcting output codes.

Each language is assigned a binary codeword that is well separated from the others. For each bit, a logistic classifier
over hashed character n-grams predicts whether that bit is set. A text is assigned the language with the nearest
codeword under loss-weighted decoding (Escalera, Pujol and Radeva, 2010): each bit contributes its classifier's loss,
weighted by that classifier's reliability for the language. This lets decoding recover from a misclassified bit. A text
that is almost as close to a second codeword is flagged as ambiguous.

Features use lowercased letters only; all other characters are word separators.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealsift.frames import aggregate, collect_if_small, require_columns
from dealsift.llm.arrays import (
    lengths_to_bounds,
    mix,
    concat_ranges,
    bounds_to_row_indices,
    row_sums,
    iter_slices_by_size,
)
from dealsift.llm.texts import (
    code_points,
    distinct_strings,
    map_texts,
    select_as,
    split_words,
)

UNDETERMINED = "und"
PREDICTION_SCHEMA = "lang_pred string, score double, ambiguous boolean"
MAX_LANGUAGES = 1000
_MAX_NGRAM_LENGTH = 5
_BUCKET_BITS = 18
_SPACE_CODE_POINT = np.uint64(ord(" "))
# Margins scale with the square root of a text's n-gram count up to this cap. Above it, only the language mix matters.
_SATURATION = 600
_NGRAMS_PER_EXAMPLE = 160
_CHUNK_SIZE = 1 << 16
_CHUNK_BYTES = 2 << 20


@dataclass(frozen=True)
class TrainingSettings:
    """Settings for training on a sample of at most `sample_rows` excerpts, each up to `excerpt_chars` characters.

    The sample is stratified with an equal quota per language. A seeded hash selects the rows and excerpt offsets.
    """

    sample_rows: int = 8000
    excerpt_chars: int = 250
    epochs: int = 3
    learning_rate: float = 0.3
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier.

    `code` and `reliability` have shape (languages, bits); `weights` has shape (n-gram buckets, bits).
    """

    languages: Sequence[str]
    code: np.ndarray
    reliability: np.ndarray
    weights: np.ndarray

    def margins(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-bit classifier margins for each full text, and a mask of the texts that contain a letter."""
        words, word_bounds = split_words(texts)
        unique_words, inverse = distinct_strings(words)
        buckets, bounds = _hash_ngrams(unique_words)
        word_margins = np.zeros((len(unique_words), self.code.shape[1]), np.float32)
        for start in range(0, len(buckets), _CHUNK_SIZE):
            end = min(start + _CHUNK_SIZE, len(buckets))
            first = np.searchsorted(bounds, start, side="right") - 1
            last = np.searchsorted(bounds, end)
            chunk_bounds = np.clip(bounds[first : last + 1], start, end) - start
            word_margins[first:last] += row_sums(
                self.weights.take(buckets[start:end], axis=0), chunk_bounds
            )
        ngram_counts = row_sums(np.diff(bounds)[inverse], word_bounds)
        return (
            row_sums(word_margins.astype(float).take(inverse, axis=0), word_bounds)
            * _compute_length_scale(ngram_counts),
            ngram_counts > 0,
        )

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert margins to language probabilities; closer codewords get higher probability."""
        distances = sum(
            np.logaddexp(0, -sign * margins)
            @ (self.reliability * (self.code == sign)).T
            for sign in (-1, 1)
        )
        # Two codewords differ in about half of their bits, so twice the difference in distance acts as log odds.
        likelihoods = np.exp(-2 * (distances - distances.min(axis=1, keepdims=True)))
        return likelihoods / likelihoods.sum(axis=1, keepdims=True)


def build_code_matrix(num_languages: int, seed: int = 0) -> np.ndarray:
    """Build a -1/+1 code matrix: exhaustive for up to five languages, else the best-separated of many random codes."""
    if num_languages <= 5:
        splits = np.arange(1, 2 ** max(num_languages - 1, 1))
        return 2 * (splits >> np.arange(num_languages)[:, None] & 1) - 1
    rng = np.random.default_rng(seed)
    balanced_code = np.tile(
        np.resize([-1, 1], (num_languages, 1)), math.ceil(6 * math.log2(num_languages))
    )
    candidates = (rng.permuted(balanced_code, axis=0).astype(float) for _ in range(200))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(num_languages, 1)].max(),
    ).astype(int)


def train_language_model(
    documents: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    settings: TrainingSettings = TrainingSettings(),
) -> LanguageModel:
    """Train on the rows that have a language label and contain at least one letter. Duplicate texts count once.

    If no rows qualify, the model predicts `UNDETERMINED` for every text.
    """
    sample = _sample_training_data(
        select_as(documents, text=(text_col, "string"), lang=(lang_col, "string")),
        settings,
    )
    languages = sorted(set(sample["lang"].to_pylist())) or [UNDETERMINED]
    code = build_code_matrix(len(languages), settings.seed)
    buckets, excerpt_bounds = _hash_ngrams(sample["excerpt"].combine_chunks())
    # Split excerpts into short examples so the classifiers also handle short texts.
    example_counts = -(-np.diff(excerpt_bounds) // _NGRAMS_PER_EXAMPLE)
    bounds = np.append(
        np.repeat(excerpt_bounds[:-1], example_counts)
        + _NGRAMS_PER_EXAMPLE * concat_ranges(0, example_counts),
        len(buckets),
    )
    labels = np.repeat(
        pc.index_in(sample["lang"], pa.array(languages)).to_numpy(), example_counts
    )
    weights, accuracy = _fit_bit_classifiers(buckets, bounds, labels, code, settings)
    return LanguageModel(
        languages, code, accuracy / accuracy.sum(axis=1, keepdims=True), weights
    )


def identify_languages(
    documents: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
    min_score_gap: float = 0.2,
) -> DataFrame:
    """Classify the full text of each row, including duplicates, and return the `keep` and `PREDICTION_SCHEMA` columns.

    `score` is the probability of the predicted language. A text is ambiguous if that exceeds the runner-up by less than
    `min_score_gap`. Ties are broken by language sort order. Texts that are null or contain no letters are
    `UNDETERMINED` and ambiguous, with score 0. Empty input returns an empty DataFrame.
    """

    def predict(texts: pa.Array) -> list[np.ndarray | pa.Array]:
        margins, has_letter = model.margins(texts)
        probabilities = model.decode(margins) * has_letter[:, None]
        *_, second_score, top_score = np.sort(
            np.pad(probabilities, [(0, 0), (1, 0)]), axis=1
        ).T
        labels = pa.array([*model.languages, UNDETERMINED])
        top_indices = np.where(
            has_letter, probabilities.argmax(axis=1), len(model.languages)
        )
        return [
            labels.take(top_indices),
            top_score,
            (top_score - second_score < min_score_gap) | ~has_letter,
        ]

    return map_texts(
        documents, text_col, keep, predict, PREDICTION_SCHEMA, _CHUNK_BYTES
    )


def filter_identified(
    documents: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Drop ambiguous rows, preserving all columns. A model without languages only drops texts with no letters."""
    require_columns(documents, [text_col])
    aliases = [f"column_{i}" for i in range(len(documents.columns))]
    text_alias = aliases[
        [name.lower() for name in documents.columns].index(text_col.lower())
    ]
    predictions = identify_languages(
        documents.toDF(*aliases), model, text_alias, aliases
    )
    return predictions.filter("NOT ambiguous").select(*aliases).toDF(*documents.columns)


def _sample_training_data(df: DataFrame, settings: TrainingSettings) -> pa.Table:
    """Collect the training sample as `lang` and `excerpt` columns, ordered deterministically by content."""
    candidates = df.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    ).selectExpr("*", f"xxhash64(text, {settings.seed}) AS lot")
    candidates = candidates.selectExpr("*", "lot / pow(2, 64) + 0.5 AS draw")
    # Rank relative to each language's minimum `draw` so that even the rarest language is sampled.
    stats_query = aggregate(
        candidates, ["lang"], size="approx_count_distinct(lot)", low="min(draw)"
    )
    lang_stats = collect_if_small(stats_query, MAX_LANGUAGES)
    if lang_stats is None:
        raise ValueError(f"There are more than {MAX_LANGUAGES} languages")
    lang_stats_df = df.sparkSession.createDataFrame(lang_stats)
    ranked = candidates.join(F.broadcast(lang_stats_df), "lang").selectExpr(
        "*", "(draw - low) * size AS rank"
    )
    start_expr = (
        f"1 + pmod(lot, greatest(length(text) - {settings.excerpt_chars}, 0) + 1)"
    )
    sample = ranked.filter(
        F.col("rank") < settings.sample_rows / max(len(lang_stats), 1)
    ).selectExpr(
        "rank",
        "lang",
        f"substring(text, int({start_expr}), {settings.excerpt_chars}) AS excerpt",
    )
    return (
        sample.distinct().orderBy(*sample.columns).limit(settings.sample_rows).toArrow()
    )


def _hash_ngrams(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return n-gram hash buckets and per-string bounds. N-grams may include word boundaries but never span words."""
    sizes = pc.binary_length(strings).to_numpy()
    chunks = [
        _hash_ngrams_chunk(strings[row_slice])
        for row_slice in iter_slices_by_size(sizes, _CHUNK_SIZE)
    ]
    buckets, counts = zip(*chunks, (np.empty(0, np.int32), np.empty(0, np.int64)))
    return np.concatenate(buckets), lengths_to_bounds(np.concatenate(counts))


def _hash_ngrams_chunk(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    chars, bounds = code_points(pc.utf8_lower(strings))
    padded = np.insert(
        np.where(np.char.isalpha(chars.view("U1")), chars, _SPACE_CODE_POINT),
        bounds[:-1],
        _SPACE_CODE_POINT,
    )
    size = len(padded)
    padded = np.append(padded, np.full(_MAX_NGRAM_LENGTH, _SPACE_CODE_POINT))
    is_letter = padded != _SPACE_CODE_POINT
    buckets = np.empty((size, _MAX_NGRAM_LENGTH), np.int32)
    valid = np.empty((size, _MAX_NGRAM_LENGTH), bool)
    hashes = np.zeros(size, np.uint64)
    has_letter = np.zeros(size, bool)
    within_word = np.ones(size, bool)
    for offset in range(_MAX_NGRAM_LENGTH):
        hashes = mix(hashes ^ padded[offset : offset + size])
        has_letter |= is_letter[offset : offset + size]
        buckets[:, offset], valid[:, offset] = (
            hashes >> np.uint64(64 - _BUCKET_BITS),
            has_letter & within_word,
        )
        if offset:
            within_word &= is_letter[offset : offset + size]
    return buckets[valid], row_sums(
        valid.ravel(), _MAX_NGRAM_LENGTH * (bounds + np.arange(len(bounds)))
    )


def _compute_length_scale(ngram_counts: np.ndarray) -> np.ndarray:
    return (
        np.sqrt(np.minimum(ngram_counts, _SATURATION)) / np.maximum(ngram_counts, 1)
    )[:, None]


def _fit_bit_classifiers(
    buckets: np.ndarray,
    bounds: np.ndarray,
    labels: np.ndarray,
    code: np.ndarray,
    settings: TrainingSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit one logistic classifier per bit with AdaGrad; return the weights and each bit's accuracy per language.

    Accuracy uses progressive validation: it is measured in the first epoch, before training on each example.
    """
    weights = np.zeros((1 << _BUCKET_BITS, code.shape[1]), np.float32)
    squared_grad_sums = np.full_like(weights, 1e-2)
    correct_counts = np.ones(code.shape)
    class_counts = np.bincount(labels, minlength=len(code))
    lengths = np.diff(bounds)
    class_weights = np.sqrt(class_counts.mean() / np.maximum(class_counts, 1))
    for epoch, batch in _mini_batches(len(labels), settings):
        batch_bounds = lengths_to_bounds(lengths[batch])
        active_buckets, inverse = np.unique(
            buckets[concat_ranges(bounds[batch], lengths[batch])], return_inverse=True
        )
        scale = _compute_length_scale(lengths[batch])
        target_bits = code[labels[batch]]
        signed_margins = (
            target_bits
            * row_sums(weights.take(active_buckets[inverse], axis=0), batch_bounds)
            * scale
        )
        if epoch == 0:
            np.add.at(correct_counts, labels[batch], signed_margins > 0)
        errors = (
            target_bits
            * np.exp(-np.logaddexp(0, signed_margins))
            * scale
            * class_weights[labels[batch], None]
        )
        neg_grads = np.column_stack(
            [
                np.bincount(inverse, error[bounds_to_row_indices(batch_bounds)])
                for error in errors.T
            ]
        )
        squared_grad_sums[active_buckets] += neg_grads**2
        weights[active_buckets] += (
            settings.learning_rate
            * neg_grads
            / np.sqrt(squared_grad_sums[active_buckets])
        )
    # Quantize the weights so their sums are exact and predictions do not depend on how rows are batched.
    return np.round(weights * 1024) / 1024, correct_counts / (class_counts[:, None] + 2)


def _mini_batches(
    num_examples: int, settings: TrainingSettings
) -> Iterator[tuple[int, np.ndarray]]:
    rng = np.random.default_rng(settings.seed)
    for epoch in range(settings.epochs):
        yield from (
            (epoch, batch)
            for batch in np.array_split(rng.permutation(num_examples), 100)
            if len(batch)
        )
