"""Fixed-size network architectures that can be broadcast regardless of the training set size."""

from __future__ import annotations

import zlib
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dealsift.functions.text import MAX_TOKENS
from dealsift.functions.tokens import sum_weights, encode_tokens, deduplicate_lists
from dealsift.models.base import confidences

Parameters = dict[str, np.ndarray]

# Sparse gradients: maps each parameter name to the row indices a batch updates and their gradients.
Gradients = dict[str, tuple[np.ndarray | slice, np.ndarray]]


class Network(Protocol):
    """A network architecture: a dataclass of hyperparameters with no learned state."""

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of int32 inputs."""

    def initial_parameters(self, biases: np.ndarray) -> Parameters:
        """Return the initial parameters for training."""

    def logits(self, parameters: Parameters, inputs: pa.Array) -> np.ndarray:
        """Compute one row of logits per input list."""

    def gradients(
        self, parameters: Parameters, inputs: pa.Array, targets: np.ndarray
    ) -> Gradients:
        """Compute the gradients of the log loss summed over a mini-batch."""


@dataclass(frozen=True)
class HashedLinear:
    """Logistic regression on binary token features. Uses feature hashing, so no vocabulary is needed."""

    buckets: int = 1 << 16
    max_tokens: int | None = MAX_TOKENS

    def encode(self, texts: pa.Array) -> pa.Array:
        return deduplicate_lists(
            encode_tokens(texts, self._buckets_of, self.max_tokens)
        )

    def initial_parameters(self, biases: np.ndarray) -> Parameters:
        return {
            "weights": np.zeros((self.buckets, len(biases)), np.float32),
            "biases": biases.astype(np.float32),
        }

    def logits(self, parameters: Parameters, inputs: pa.Array) -> np.ndarray:
        return parameters["biases"] + sum_weights(inputs, parameters["weights"])

    def gradients(
        self, parameters: Parameters, inputs: pa.Array, targets: np.ndarray
    ) -> Gradients:
        active_buckets, column_indices = np.unique(
            inputs.flatten().to_numpy(), return_inverse=True
        )
        features = np.zeros((len(inputs), len(active_buckets)), np.float32)
        features[pc.list_parent_indices(inputs).to_numpy(), column_indices] = 1
        errors = (
            confidences(
                parameters["biases"] + features @ parameters["weights"][active_buckets]
            )
            - targets
        )
        return {
            "weights": (active_buckets, features.T @ errors),
            "biases": (slice(None), errors.sum(axis=0)),
        }

    def _buckets_of(self, tokens: pa.Array) -> pa.Array:
        token_bytes = tokens.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return pa.array(
            [zlib.crc32(token) % self.buckets for token in token_bytes], pa.int32()
        )


ARCHITECTURES = {HashedLinear.__name__: HashedLinear}
