"""Tokenise text into lowercase alphanumeric sequences.

Training, scoring and reports all use this tokeniser. The JVM's Unicode tables differ from Python's, so a separate SQL
implementation would disagree on newly added letters. Each distinct word in an Arrow batch is tokenised only once.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from dealsift.functions.arrow import make_arrow_udf

_TOKEN = re.compile(r"[^\W_]+")


def tokens(text: Column | str, limit: int | None = None) -> Column:
    """Split text into an array of tokens, optionally truncated to `limit`. Null text yields an empty array."""

    def tokenize_batch(texts: pa.Array) -> pa.Array:
        return encode_tokens(texts, lambda x: x, limit)

    return make_arrow_udf(tokenize_batch, "array<string>")(text)


def encode_tokens(
    texts: pa.Array, encoder: Callable[[pa.Array], pa.Array], limit: int | None
) -> pa.Array:
    """Encode the first `limit` tokens of each text (all if None). `encoder` maps an array of tokens to their ids."""
    words = pc.ascii_split_whitespace(texts.fill_null(""))
    dict_encoded = words.flatten().dictionary_encode()
    distinct_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
    word_tokens = pa.array(
        [_TOKEN.findall(word.lower()) for word in distinct_words], pa.list_(pa.string())
    )
    ids_per_word = pa.ListArray.from_arrays(
        word_tokens.offsets, encoder(word_tokens.values)
    ).take(dict_encoded.indices)
    ids_per_text = pa.ListArray.from_arrays(
        ids_per_word.offsets.take(words.offsets), ids_per_word.values
    )
    return ids_per_text if limit is None else pc.list_slice(ids_per_text, 0, limit)


def deduplicate_lists(id_lists: pa.Array) -> pa.Array:
    """Sort and deduplicate each list. Values must be non-negative int32."""
    packed_pairs = np.sort(
        pc.list_parent_indices(id_lists).to_numpy() << 32
        | id_lists.flatten().to_numpy()
    )
    packed_pairs = packed_pairs[np.diff(packed_pairs, prepend=-1) != 0]
    offsets = np.searchsorted(packed_pairs >> 32, np.arange(len(id_lists) + 1))
    return pa.ListArray.from_arrays(
        offsets, (packed_pairs & 0xFFFFFFFF).astype(np.int32)
    )


def sum_weights(id_lists: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Sum the rows of `weights` indexed by each list of ids."""
    ids = id_lists.flatten().to_numpy().astype(np.intp)
    lengths = id_lists.value_lengths().to_numpy()
    non_empty_rows = np.flatnonzero(lengths)
    offsets = (lengths.cumsum() - lengths)[non_empty_rows]
    sums = np.zeros((len(id_lists), weights.shape[1]))
    for label_index, column in enumerate(weights.T):
        sums[non_empty_rows, label_index] = np.add.reduceat(
            np.ascontiguousarray(column, np.float64).take(ids), offsets
        )
    return sums
