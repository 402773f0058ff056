"""Compute the exact log loss and gradient of a token model whose vocabulary is too large to broadcast.

The vocabulary is hash-partitioned by token into slices. Only the initial vector and each pass's gradient are
materialised, in a history table with one row per slice. Every other vector is a linear combination of those,
represented by a few coefficients per label. Adding vectors therefore triggers no Spark job, and each pass is a single
query that computes inner products only for its new gradient.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from dealsift.frames import aggregate, compute_task_count
from dealsift.functions.arrow import to_list_array
from dealsift.models.token_loss import (
    LossAndGradient,
    Scales,
    sum_gradients_and_losses,
    to_vocabulary_indices,
)
from dealsift.models.token_model import WEIGHTS_SCHEMA
from dealsift.sources.storage import write_table
from dealsift.sources.versions import Versions

_BLOCK_ROWS = (2_000, 50_000)
_SLICE_TOKENS = 4_096
_SLICES_PER_TASK = 32

_BLOCKS_ARROW_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "needs": pa.list_(pa.struct({"slice": pa.int64(), "places": pa.binary()})),
        "rows": pa.list_(pa.list_(pa.int32())),
        "truth": pa.list_(pa.list_(pa.int32())),
    }
)
# A message holds a slice's full history or, if `block` is set, the rows that block needs, indexed by `places`.
_MESSAGE_ARROW_SCHEMA = pa.schema(
    {
        "slice": pa.int64(),
        "block": pa.int64(),
        "places": pa.binary(),
        "values": pa.binary(),
    }
)
_MESSAGE_SCHEMA = from_arrow_schema(_MESSAGE_ARROW_SCHEMA)
# Slice ID reserved for partial sums: one row each for the bias gradient and the loss, then the new inner products.
_SUMS_SENTINEL = -1


class TableSpace:
    """A weight space whose vectors are coefficient matrices, with one row per stored vector and one column per label.

    The history is written to `folder`, which truncates lineage and limits recomputation on executor loss to one pass.
    """

    def __init__(
        self,
        examples: DataFrame,
        example_count: int,
        label_count: int,
        weights: DataFrame,
        folder: str,
    ) -> None:
        self._spark = examples.sparkSession
        self._count = example_count
        self._labels = label_count
        self._versions = Versions(self._spark, f"{folder}/history")
        self._products = np.zeros((0, 0, label_count))
        slice_count = weights.count() // _SLICE_TOKENS + 1
        self._slice_tasks = compute_task_count(
            self._spark, slice_count, 1, _SLICES_PER_TASK
        )
        self._blocks = compute_task_count(self._spark, example_count, *_BLOCK_ROWS)

        sliced_df = weights.selectExpr(
            "*", f"pmod(xxhash64(token), {slice_count}) AS slice"
        )
        vocabulary_df = aggregate(
            sliced_df,
            ["slice"],
            rows="sort_array(collect_list(struct(token, weights)))",
        )
        vocabulary_df = vocabulary_df.selectExpr(
            "slice", "rows.token AS tokens", "flatten(rows.weights) AS weights"
        )
        self._vocabulary = write_table(vocabulary_df, f"{folder}/vocabulary")
        blocks_df = write_table(self._numbered_blocks(examples), f"{folder}/blocks")
        self._needs = blocks_df.selectExpr("block", "inline(needs)")
        encoded_df = blocks_df.selectExpr(
            "block AS number", "rows", "truth"
        ).repartition(self._blocks, "number")
        self.cached = encoded_df.sortWithinPartitions("number").persist()
        self.start, _ = self._store(
            self._vocabulary.mapInArrow(_initialise_slices, _MESSAGE_SCHEMA)
        )

    def loss_and_gradient(
        self, weights: np.ndarray, biases: np.ndarray
    ) -> LossAndGradient:
        """Compute the loss and gradient in one pass. Each block of examples receives only its own tokens' weights."""

        def compute_block_sums(
            examples: pa.Table, weight_messages: pa.Table
        ) -> pa.Table:
            messages = weight_messages.sort_by("slice").to_pylist()
            slice_weights = [
                _decode_matrix(message, len(biases)) for message in messages
            ]
            sums = sum_gradients_and_losses(
                examples["rows"][0].values,
                examples["truth"][0].values,
                np.vstack(slice_weights),
                biases,
            )
            parts = np.split(sums, np.cumsum([len(matrix) for matrix in slice_weights]))
            messages.append({"slice": _SUMS_SENTINEL, "block": messages[0]["block"]})
            return pa.table(
                _to_record_batch(
                    *(
                        {**message, "values": part.tobytes()}
                        for message, part in zip(messages, parts)
                    )
                )
            )

        weights_df = self._with_history(self._needs).mapInArrow(
            partial(_scatter_weights, self._padded(weights)), _MESSAGE_SCHEMA
        )
        cogrouped = self.cached.groupBy("number").cogroup(
            weights_df.repartition(self._blocks, "block").groupBy("block")
        )
        gradient, sums = self._store(
            self._with_history(
                cogrouped.applyInArrow(compute_block_sums, _MESSAGE_SCHEMA)
            )
        )
        return LossAndGradient(
            loss=sums[1] / self._count,
            weights=gradient / self._count,
            biases=sums[0] / self._count,
        )

    def combine(self, vectors: Sequence[np.ndarray], scales: Scales) -> np.ndarray:
        """Return the linear combination of `vectors` with per-label `scales`."""
        return sum(
            self._padded(vector) * scale
            for vector, scale in zip(vectors, scales, strict=True)
        )

    def inner_products(self, vectors: Sequence[np.ndarray]) -> np.ndarray:
        """Return all pairwise inner products, indexed by (vector, vector, label)."""
        coefficients = np.array([self._padded(vector) for vector in vectors])
        return np.einsum(
            "ajl,bjl->abl",
            np.einsum("ail,ijl->ajl", coefficients, self._products),
            coefficients,
        )

    def table(self, vector: np.ndarray) -> DataFrame:
        """Return the vector as a (token, weights) DataFrame, checkpointed so that it outlives the weight space."""
        coefficients = self._padded(vector)

        def to_token_weights(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in _iter_rows(batches):
                yield pa.record_batch(
                    {
                        "token": row["tokens"],
                        "weights": to_list_array(_combine_history(row, coefficients)),
                    }
                )

        token_history_df = (
            self._history().join(self._vocabulary, "slice").select("tokens", "values")
        )
        return token_history_df.mapInArrow(
            to_token_weights, WEIGHTS_SCHEMA
        ).checkpoint()

    def _numbered_blocks(self, examples: DataFrame) -> DataFrame:
        """Return one row per block with its indices into each slice (`needs`), encoded examples (`rows`) and `truth`."""

        def encode_block(block: pa.Table, token_lookup: pa.Table) -> pa.Table:
            token_lookup = token_lookup.sort_by(
                [("slice", "ascending"), ("place", "ascending")]
            )
            slice_ids, offsets = np.unique(
                token_lookup["slice"].to_numpy(), return_index=True
            )
            indices = np.split(token_lookup["place"].to_numpy(), offsets[1:])
            # A block with no in-vocabulary tokens sends an empty request so that it is still included in every pass.
            requests = [
                {"slice": slice_id, "places": part.tobytes()}
                for slice_id, part in zip(
                    slice_ids.tolist() or [_SUMS_SENTINEL], indices
                )
            ]
            rows = to_vocabulary_indices(
                block["tokens"].combine_chunks(), token_lookup["token"].combine_chunks()
            )
            nested = (
                pa.ListArray.from_arrays([0, len(block)], lists)
                for lists in (rows, block["truth"].combine_chunks())
            )
            return pa.table(
                [block["block"][:1], [requests], *nested], schema=_BLOCKS_ARROW_SCHEMA
            )

        bucketed_df = examples.selectExpr(
            f"pmod(xxhash64(entry_id), {self._blocks}) AS block", "tokens", "truth"
        )
        tokens_df = bucketed_df.selectExpr(
            "block AS needed_by", "explode(tokens) AS token"
        ).distinct()
        lookup_df = tokens_df.join(
            self._vocabulary.selectExpr(
                "slice", "posexplode(tokens) AS (place, token)"
            ),
            "token",
        )
        cogrouped = bucketed_df.groupBy("block").cogroup(lookup_df.groupBy("needed_by"))
        return cogrouped.applyInArrow(
            encode_block, from_arrow_schema(_BLOCKS_ARROW_SCHEMA)
        )

    def _padded(self, vector: np.ndarray) -> np.ndarray:
        return np.pad(vector, [(0, len(self._products) - len(vector)), (0, 0)])

    def _history(self) -> DataFrame:
        return self._spark.read.schema(_MESSAGE_SCHEMA).parquet(self._versions.latest)

    def _with_history(self, messages_df: DataFrame) -> DataFrame:
        """Union the messages with the history and partition by slice, sorting each slice's history row first."""
        combined_df = self._history().unionByName(messages_df, allowMissingColumns=True)
        partition_id = F.expr(
            f"int(if(slice = {_SUMS_SENTINEL}, block, slice) % {self._slice_tasks})"
        )
        return combined_df.repartitionById(
            self._slice_tasks, partition_id
        ).sortWithinPartitions("slice", "block")

    def _store(self, messages_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        """Sum the block messages into a new stored vector and return it with the bias gradient and loss sums."""
        history_size = len(self._products) + 1
        observation = Observation()
        history_df = messages_df.mapInArrow(
            partial(_extend_history, history_size, self._labels), _MESSAGE_SCHEMA
        )
        task_sums = F.expr(
            f"collect_list(if(slice = {_SUMS_SENTINEL}, values, NULL)) AS sums"
        )
        with self._versions.new() as folder:
            history_df.observe(observation, task_sums).where(
                f"slice != {_SUMS_SENTINEL}"
            ).write.parquet(folder, compression="none")
        self._versions.keep_only(history_size)
        sums = sum(
            np.frombuffer(part) for part in sorted(observation.get["sums"])
        ).reshape(-1, self._labels)
        self._products = np.pad(self._products, [(0, 1), (0, 1), (0, 0)])
        self._products[-1] = self._products[:, -1] = sums[2:]
        return np.eye(history_size)[:, [-1] * self._labels], sums[:2]


def _to_record_batch(*messages: dict) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(list(messages), _MESSAGE_ARROW_SCHEMA)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _decode_matrix(message: dict, labels: int) -> np.ndarray:
    return np.frombuffer(message["values"]).reshape(-1, labels)


def _decode_indices(message: dict) -> np.ndarray:
    return np.frombuffer(message["places"], np.int32)


def _combine_history(history: dict, coefficients: np.ndarray) -> np.ndarray:
    history_size, labels = coefficients.shape
    return np.einsum(
        "vtl,vl->tl",
        _decode_matrix(history, labels).reshape(history_size, -1, labels),
        coefficients,
    )


def _initialise_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield an empty history and a message with the initial weights for each vocabulary slice."""
    for row in _iter_rows(batches):
        history = {
            "slice": row["slice"],
            "places": np.arange(len(row["tokens"]), dtype=np.int32).tobytes(),
            "values": b"",
        }
        yield _to_record_batch(
            history,
            {
                **history,
                "block": 0,
                "values": np.array(row["weights"], float).tobytes(),
            },
        )


def _scatter_weights(
    coefficients: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the weights that each block requests from each slice."""
    weights = np.empty(0)
    for message in _iter_rows(batches):
        if message["block"] is None:
            weights = _combine_history(message, coefficients)
        else:
            yield _to_record_batch(
                {**message, "values": weights[_decode_indices(message)].tobytes()}
            )


def _extend_history(
    size: int, labels: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each slice's history with its summed messages appended as vector `size`, then the task's partial sums."""
    sums = np.zeros((2 + size, labels))
    for slice_id, messages in groupby(_iter_rows(batches), itemgetter("slice")):
        if slice_id == _SUMS_SENTINEL:
            sums[:2] = sum(_decode_matrix(message, labels) for message in messages)
            continue
        history = next(messages)
        vector = np.zeros((len(_decode_indices(history)), labels))
        for message in messages:
            vector[_decode_indices(message)] += _decode_matrix(message, labels)
        history["values"] += vector.tobytes()
        sums[2:] += np.einsum(
            "vtl,tl->vl",
            _decode_matrix(history, labels).reshape(size, -1, labels),
            vector,
        )
        yield _to_record_batch(history)
    yield _to_record_batch({"slice": _SUMS_SENTINEL, "values": sums.tobytes()})
