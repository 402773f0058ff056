"""Sum per-partition NumPy vectors, such as gradients, without making the driver a bottleneck."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Maximum number of values (16 MB) across all partitions to collect directly; larger results are pre-aggregated on
# the executors. Training collects a sum on every pass, so this cost is incurred dozens of times.
MAX_FETCHED_NUMBERS = 2_000_000

_CHUNK_SIZE = 8192
_CHUNKS_SCHEMA = "slice_no int, filled binary, amounts binary"


def sum_over_partitions(
    df: DataFrame,
    partition_count: int,
    size: int,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    max_fetched: int = MAX_FETCHED_NUMBERS,
) -> np.ndarray:
    """Apply `partition_fn` to each partition of `df` and sum the resulting vectors of length `size`.

    Vectors are serialised as sparse chunks. With many partitions, the chunks are shuffled by index and summed on the
    executors, so only one vector is collected. Both paths sum in partition order and therefore give bitwise identical
    results.
    """
    chunks_df = df.mapInArrow(
        lambda batches: _to_sparse_chunks(partition_fn(batches)), _CHUNKS_SCHEMA
    )
    if partition_count > 1 and partition_count * size > max_fetched:
        tagged_df = chunks_df.selectExpr("*", "spark_partition_id() AS origin")
        task_count = min(partition_count, size // _CHUNK_SIZE + 1)
        shuffled_df = tagged_df.repartition(
            task_count, "slice_no"
        ).sortWithinPartitions("origin")
        chunks_df = shuffled_df.mapInArrow(
            lambda batches: _to_sparse_chunks(_sum_sparse_chunks(batches, size)),
            _CHUNKS_SCHEMA,
        )
    return _sum_sparse_chunks(chunks_df.toArrow().to_batches(), size)


def _to_sparse_chunks(vector: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Encode each chunk's non-zero entries as a bitmask (`filled`) and values (`amounts`), skipping all-zero chunks."""
    chunks = np.split(
        vector.astype(np.float64, copy=False),
        np.arange(_CHUNK_SIZE, len(vector), _CHUNK_SIZE),
    )
    nonzero_chunks = {index: chunk for index, chunk in enumerate(chunks) if chunk.any()}
    yield pa.record_batch(
        {
            "slice_no": pa.array(list(nonzero_chunks), pa.int32()),
            "filled": pa.array(
                [
                    np.packbits(chunk != 0).tobytes()
                    for chunk in nonzero_chunks.values()
                ],
                pa.binary(),
            ),
            "amounts": pa.array(
                [chunk[chunk != 0].tobytes() for chunk in nonzero_chunks.values()],
                pa.binary(),
            ),
        }
    )


def _sum_sparse_chunks(batches: Iterable[pa.RecordBatch], size: int) -> np.ndarray:
    total = np.zeros(size)
    for batch in batches:
        for row in batch.to_pylist():
            indices = np.flatnonzero(
                np.unpackbits(np.frombuffer(row["filled"], np.uint8))
            )
            total[row["slice_no"] * _CHUNK_SIZE + indices] += np.frombuffer(
                row["amounts"], np.float64
            )
    return total
