"""Grouped sums for keys whose cardinality approaches the corpus word count, such as n-grams and shingles.

One Spark row per key would be several times the size of the text. Instead, tasks pre-aggregate their input and emit the
partial sums as compressed payloads, one per hash shard, which Spark then groups by shard. A key appears at most once
per payload, regardless of its frequency. Rows are stored as an int64 matrix of shape (columns, rows), with the key
columns followed by the value columns.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from dealsift.frames import compute_task_count
from dealsift.llm.arrays import (
    hash_columns,
    iter_key_groups,
    find_run_bounds,
    sort_hashes,
)

PAYLOAD_SCHEMA = "shard long, parcel binary"
_SHARDS_PER_TASK = 4
# Maximum tasks per stage. Beyond this limit, each task processes more shards sequentially.
MAX_TASKS = 1 << 17


@dataclass(frozen=True)
class Sharding:
    """Sharding settings for an aggregation. They do not affect the resulting sums.

    A task buffers about `shard_rows` rows at a time and partitions them into at most `fan_out` payloads. If there are
    more than `fan_out` shards, rows are shuffled in multiple stages to avoid small payloads.
    """

    shard_rows: int = 1 << 20
    fan_out: int = 512

    def tally(
        self, num_key_cols: int, num_value_cols: int, cardinality: float
    ) -> HashAggregator:
        """Create an aggregator with enough shards for approximately `cardinality` distinct keys."""
        return HashAggregator(
            num_key_cols,
            num_value_cols,
            max(1, math.ceil(cardinality / self.shard_rows)),
            self,
        )


def assign_shards(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Range-partition hashes into equal-width shards, so sorting by hash also sorts by shard."""
    high, low = hashes >> 32, hashes & 0xFFFFFFFF
    return ((high * num_shards + (low * num_shards >> 32)) >> 32).view(np.int64)


@dataclass(frozen=True)
class HashAggregator:
    """Sums `values` value columns grouped by `keys` key columns. Keys are compared by their 64-bit hash only."""

    keys: int
    values: int
    shards: int
    sharding: Sharding

    def parcels(self, rows: np.ndarray) -> pa.RecordBatch:
        """Pre-aggregate rows into a batch of partial sums matching `PAYLOAD_SCHEMA`. Runs on executors."""
        return self._cut(rows, self._spans()[0])

    def total(
        self,
        payloads_df: DataFrame,
        finalise: Callable[[int, np.ndarray], Iterable[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        """Merge the partial sums and return the output of `finalise(shard, sums)` for every shard.

        Empty shards are included. The sums are sorted by key hash.
        """
        spark = payloads_df.sparkSession
        num_tasks = min(
            compute_task_count(spark, self.shards, 1, _SHARDS_PER_TASK), MAX_TASKS
        )

        def shuffle_by_shard(df: DataFrame, span: int) -> DataFrame:
            # A retried task may split its payloads differently, so only its partition id is safe to use as a salt.
            task_expr = f"int((shard + spark_partition_id() % least({span}, {self.shards} - shard)) % {num_tasks}) AS task"
            return (
                df.selectExpr("*", task_expr)
                .repartitionById(num_tasks, "task")
                .sortWithinPartitions("shard")
            )

        def reshard(
            span: int, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            for _, group in iter_key_groups(batches, "shard"):
                yield from (self._cut(rows, span) for rows in self._unpacked(group))

        def aggregate_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            empty_sums = np.empty((self.keys + self.values, 0), np.int64)
            for (shard,), group in iter_key_groups(batches, "shard"):
                yield from finalise(
                    shard, reduce(self._added, self._unpacked(group), empty_sums)
                )

        for span, next_span in pairwise(self._spans()):
            payloads_df = shuffle_by_shard(payloads_df, span).mapInArrow(
                partial(reshard, next_span), PAYLOAD_SCHEMA
            )
        all_shards_df = spark.range(0, self.shards, 1, 1).selectExpr(
            "id AS shard", "binary(NULL) AS parcel"
        )
        return shuffle_by_shard(payloads_df.union(all_shards_df), 1).mapInArrow(
            aggregate_shards, schema
        )

    def _spans(self) -> list[int]:
        """Return the number of consecutive shards a payload covers at each shuffle stage, decreasing to one."""
        spans = [1]
        while spans[0] * self.sharding.fan_out < self.shards:
            spans.insert(0, spans[0] * self.sharding.fan_out)
        return spans

    def _added(self, sums: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return self._summed(np.hstack([sums, rows]) if sums.size else rows)[1]

    def _summed(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Aggregate rows by key and return the distinct key hashes in ascending order with their sums."""
        hashes, order = sort_hashes(hash_columns(rows[: self.keys]))
        last_indices = find_run_bounds(hashes)[1:] - 1
        sums = np.zeros((len(rows), len(last_indices)), np.int64)
        sums[: self.keys] = rows[: self.keys].take(order[last_indices], axis=1)
        for values, totals in zip(rows[self.keys :], sums[self.keys :]):
            if values.any():
                totals[:] = np.diff(np.cumsum(values[order])[last_indices], prepend=0)
        return hashes[last_indices], sums

    def _cut(self, rows: np.ndarray, span: int) -> pa.RecordBatch:
        hashes, sums = self._summed(rows)
        shard_ids = assign_shards(hashes, self.shards) // span * span
        bounds = find_run_bounds(shard_ids)
        compressor = zstandard.ZstdCompressor(level=1)
        payloads = [
            _compress_rows(sums[:, start:end], compressor)
            for start, end in pairwise(bounds)
        ]
        return pa.record_batch(
            {"shard": shard_ids[bounds[:-1]], "parcel": pa.array(payloads, pa.binary())}
        )

    def _unpacked(self, batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        """Decompress payloads and yield their rows in chunks of about `shard_rows`."""
        decompressor = zstandard.ZstdDecompressor()
        buffer, num_rows = [], 0
        for payload in (
            payload for batch in batches for payload in batch["parcel"].drop_null()
        ):
            buffer.append(
                _decompress_rows(payload.as_py(), self.keys + self.values, decompressor)
            )
            num_rows += buffer[-1].shape[1]
            if num_rows >= self.sharding.shard_rows:
                yield _drain_buffer(buffer)
                num_rows = 0
        if buffer:
            yield _drain_buffer(buffer)


def _drain_buffer(buffer: list[np.ndarray]) -> np.ndarray:
    rows = np.hstack(buffer)
    buffer.clear()
    return rows


def _compress_rows(rows: np.ndarray, compressor: zstandard.ZstdCompressor) -> bytes:
    """Sort by the first column and delta-encode it, then compress each byte plane of each column as its own block."""
    rows = rows.take(np.argsort(rows[0]), axis=1)
    rows[0] = np.diff(rows[0], prepend=0)
    planes = (
        rows.view(np.uint8)
        .reshape(len(rows), -1, 8)
        .transpose(0, 2, 1)
        .reshape(8 * len(rows), -1)
    )
    stream = compressor.compressobj(size=planes.size)
    blocks = [
        stream.compress(plane) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([*blocks, stream.flush()])


def _decompress_rows(
    payload: bytes, num_cols: int, decompressor: zstandard.ZstdDecompressor
) -> np.ndarray:
    planes = np.frombuffer(decompressor.decompress(payload), np.uint8).reshape(
        num_cols, 8, -1
    )
    rows = np.zeros((num_cols, planes.shape[2]), np.int64)
    byte_view = rows.view(np.uint8).reshape(num_cols, -1, 8)
    for column, byte in zip(*np.nonzero(planes.max(axis=2))):
        byte_view[column, :, byte] = planes[column, byte]
    np.cumsum(rows[0], out=rows[0])
    return rows
