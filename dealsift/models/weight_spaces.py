"""Compute the exact log loss and gradient of a token model for a vocabulary of any size.

A vector holds one value per token and label. Vectors are broadcast as matrices if the vocabulary is small enough, and
stored in a `TableSpace` otherwise. In both cases the examples (entry_id, tokens, truth) are shuffled once and cached,
so later passes do not reshuffle them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dealsift.frames import collect_if_small, compute_task_count
from dealsift.functions.arrow import make_arrow_udf, to_list_array, to_matrix
from dealsift.models.partition_sums import MAX_FETCHED_NUMBERS, sum_over_partitions
from dealsift.models.table_space import TableSpace
from dealsift.models.token_loss import (
    LossAndGradient,
    Scales,
    sum_gradients_and_losses,
    to_vocabulary_indices,
)
from dealsift.models.token_model import WEIGHTS_SCHEMA
from dealsift.sources.storage import scratch_folder, write_table

_MIN_BLOCK_ROWS = 1_000
_MAX_STREAMED_ROWS = 2_000_000


class MatrixSpace:
    """Weight space that stores vectors as column-major matrices with one row per token and one column per label."""

    def __init__(
        self,
        examples: DataFrame,
        example_count: int,
        label_count: int,
        vocabulary: pa.Array,
    ) -> None:
        self._spark = examples.sparkSession
        self._count = example_count
        self._labels = label_count
        self._vocabulary, vocabulary_bc = (
            vocabulary,
            self._spark.sparkContext.broadcast(vocabulary),
        )
        self._blocks = compute_task_count(
            self._spark, example_count, _MIN_BLOCK_ROWS, _MAX_STREAMED_ROWS
        )
        encode_udf = make_arrow_udf(
            lambda tokens: to_vocabulary_indices(tokens, vocabulary_bc.value),
            "array<int>",
        )
        encoded = examples.select(
            "entry_id", encode_udf("tokens").alias("rows"), "truth"
        )
        self.cached = (
            encoded.repartition(self._blocks, "entry_id").drop("entry_id").persist()
        )

    def loss_and_gradient(
        self, weights: np.ndarray, biases: np.ndarray
    ) -> LossAndGradient:
        """Compute the mean loss and its gradient in one pass over the examples."""
        weights_bc = self._spark.sparkContext.broadcast(weights)
        size = weights.size + 2 * len(biases)

        def sum_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            batch_sums = (
                sum_gradients_and_losses(
                    b["rows"], b["truth"], weights_bc.value, biases
                )
                for b in batches
            )
            return sum(
                (batch_sum.ravel(order="F") for batch_sum in batch_sums), np.zeros(size)
            )

        try:
            total = sum_over_partitions(self.cached, self._blocks, size, sum_partition)
        finally:
            weights_bc.destroy()
        means = total.reshape(-1, self._labels, order="F") / self._count
        return LossAndGradient(loss=means[-1], weights=means[:-2], biases=means[-2])

    def combine(self, vectors: Sequence[np.ndarray], scales: Scales) -> np.ndarray:
        """Return a linear combination of the vectors, each scaled per label."""
        return sum(
            vector * scale for vector, scale in zip(vectors, scales, strict=True)
        )

    def inner_products(self, vectors: Sequence[np.ndarray]) -> np.ndarray:
        """Return the pairwise inner products, indexed by (vector, vector, label)."""
        per_label = (
            np.array([vector[:, label] for vector in vectors])
            for label in range(self._labels)
        )
        return np.dstack([matrix @ matrix.T for matrix in per_label])

    def table(self, vector: np.ndarray) -> DataFrame:
        """Convert the vector to a DataFrame with token and weights columns."""
        arrow_table = pa.table(
            {"token": self._vocabulary, "weights": to_list_array(vector)}
        )
        return self._spark.createDataFrame(arrow_table, WEIGHTS_SCHEMA)


WeightSpace = MatrixSpace | TableSpace


@contextmanager
def weight_space(
    examples: DataFrame,
    example_count: int,
    label_count: int,
    weights: DataFrame,
    max_broadcast_weights: int,
) -> Iterator[tuple[WeightSpace, np.ndarray]]:
    """Yield a weight space suited to the vocabulary size of `weights`, along with `weights` as a vector in that space.

    `MatrixSpace` is used only if a matrix is small enough both to broadcast and to collect as a gradient on every pass.
    """
    table = collect_if_small(
        weights, min(max_broadcast_weights, MAX_FETCHED_NUMBERS) // label_count
    )
    with ExitStack() as cleanup:
        if table is not None:
            vector = np.asfortranarray(
                to_matrix(table["weights"].combine_chunks(), label_count)
            )
            space = MatrixSpace(
                examples, example_count, label_count, table["token"].combine_chunks()
            )
        else:
            folder = cleanup.enter_context(
                scratch_folder(examples.sparkSession, "weight-space")
            )
            space = TableSpace(
                examples,
                example_count,
                label_count,
                write_table(weights, f"{folder}/start"),
                folder,
            )
            vector = space.start
        cleanup.callback(space.cached.unpersist)
        yield space, vector
