"""The log loss of a token model and its derivatives, summed over a batch of examples inside a task."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dealsift.functions.arrow import to_matrix
from dealsift.functions.tokens import sum_weights
from dealsift.models.base import confidences

Scales = Sequence[np.ndarray | float]


class LossAndGradient(NamedTuple):
    """Per label the mean log loss, and its derivatives by the weights (a vector) and by the bias."""

    loss: np.ndarray
    weights: Any
    biases: np.ndarray


def to_vocabulary_indices(token_lists: pa.Array, vocabulary: pa.Array) -> pa.Array:
    """Per list of tokens, the places of those that are in the vocabulary."""
    rows = pc.index_in(token_lists.flatten(), vocabulary)
    owners = pc.list_parent_indices(token_lists).filter(rows.is_valid())
    return pa.ListArray.from_arrays(
        np.searchsorted(owners, np.arange(len(token_lists) + 1)), rows.drop_null()
    )


def sum_gradients_and_losses(
    row_lists: pa.Array, truth_lists: pa.Array, weights: np.ndarray, biases: np.ndarray
) -> np.ndarray:
    """Summed over some examples: the derivatives by each row of the weights, then by the biases, then the losses."""
    truth = to_matrix(truth_lists, len(biases))
    logits = biases + sum_weights(row_lists, weights)
    errors = confidences(logits) - truth
    rows = row_lists.flatten().to_numpy().astype(np.intp)
    sizes = row_lists.value_lengths().to_numpy()
    sums = np.empty((len(weights) + 2, len(biases)), order="F")
    for label, label_errors in enumerate(errors.T):
        sums[:-2, label] = np.bincount(rows, label_errors.repeat(sizes), len(weights))
    sums[-2], sums[-1] = errors.sum(axis=0), (
        np.logaddexp(0, logits) - truth * logits
    ).sum(axis=0)
    return sums
