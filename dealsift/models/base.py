"""Common interface and helpers for all model types."""

from __future__ import annotations

from typing import Any, ClassVar, Protocol

import numpy as np
from pyspark.sql import DataFrame, SparkSession

# Models with at most this many weights (40 MB as doubles) are broadcast to every executor.
MAX_BROADCAST_WEIGHTS = 5_000_000

# Logit for a label that is constant in the training data: its confidence is 0 or 1 to 17 decimal places.
SATURATED_LOGIT = 40.0


class ModelNotFoundError(FileNotFoundError):
    """There is no complete model to load."""


class LabelModel(Protocol):
    """A model that scores text with one logit per label. `path` is the location it was loaded from."""

    kind: ClassVar[str]
    name: str
    path: str
    labels: tuple[str, ...]

    def with_logits(self, df: DataFrame, text: str) -> DataFrame:
        """Add `logits`, an array of doubles in label order, for the text column. Null text is treated as empty."""

    def write(self, spark: SparkSession, folder: str) -> dict[str, Any]:
        """Write the learned parameters to `folder` and return the associated settings."""


def prior_logits(positive_counts: np.ndarray, num_examples: int) -> np.ndarray:
    """Return the logit of each label's positive rate, used to initialise training.

    A single-class label gets a saturated logit with a vanishing gradient, so it is always predicted as that class.
    """
    positive_rate = np.asarray(positive_counts, float) / max(num_examples, 1)
    with np.errstate(divide="ignore"):
        return np.clip(
            np.log(positive_rate) - np.log1p(-positive_rate),
            -SATURATED_LOGIT,
            SATURATED_LOGIT,
        )


def confidences(logits: np.ndarray) -> np.ndarray:
    """Apply a numerically stable sigmoid that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
