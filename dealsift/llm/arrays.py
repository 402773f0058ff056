"""NumPy utilities for ragged arrays and hashes, shared by operators running on executors.

A ragged array is a flat array of values with `bounds`: row i is `values[bounds[i]:bounds[i + 1]]`.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_CACHE_CHUNK_SIZE = 1 << 13


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to a flat array of 64-bit integers."""
    mixed = values.view(np.uint64) + GOLDEN_GAMMA
    for start in range(0, len(mixed), _CACHE_CHUNK_SIZE):
        chunk = mixed[start : start + _CACHE_CHUNK_SIZE]
        for shift, multiplier in zip((30, 27), _MULTIPLIERS):
            chunk ^= chunk >> np.uint64(shift)
            chunk *= multiplier
        chunk ^= chunk >> np.uint64(31)
    return mixed


def hash_columns(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Combine 64-bit columns into one hash per row. The result depends on column order."""
    hashes = mix(columns[0])
    for column in columns[1:]:
        hashes = mix(hashes ^ column.view(np.uint64))
    return hashes


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes in ascending order, along with their original indices.

    Sorting values is several times faster than argsort, so the index is packed into the low bits. The few hashes that
    differ only in those bits are re-sorted afterwards.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = hashes & ~index_mask
    packed |= np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    order = (packed & index_mask).view(np.int64)
    sorted_hashes = hashes[order]
    for high_bits in np.unique(
        sorted_hashes[1:][sorted_hashes[1:] < sorted_hashes[:-1]] & ~index_mask
    ):
        ties = slice(
            packed.searchsorted(high_bits),
            packed.searchsorted(high_bits | index_mask, side="right"),
        )
        tie_order = np.argsort(sorted_hashes[ties])
        sorted_hashes[ties], order[ties] = (
            sorted_hashes[ties][tie_order],
            order[ties][tie_order],
        )
    return sorted_hashes, order


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to bounds (prefix sums starting at 0)."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def bounds_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length)."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each row of a ragged array along the first axis. Empty rows sum to 0."""
    dtype = values.dtype if values.dtype.kind == "f" else np.int64
    sums = np.zeros((len(bounds) - 1, *values.shape[1:]), dtype)
    non_empty_rows = np.flatnonzero(np.diff(bounds))
    sums[non_empty_rows] = np.add.reduceat(
        values, bounds[non_empty_rows], axis=0, dtype=dtype
    )
    return sums


def find_run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the bounds of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def iter_slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into consecutive slices whose total size exceeds `limit` by at most one row."""
    return (
        slice(start, end)
        for start, end in pairwise(
            find_run_bounds(lengths_to_bounds(sizes)[:-1] // limit).tolist()
        )
    )


def list_array_to_ragged(list_array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert an Arrow list array to values and bounds, treating nulls as empty rows."""
    lengths = list_array.value_lengths().fill_null(0).to_numpy()
    return list_array.flatten().to_numpy(zero_copy_only=False), lengths_to_bounds(
        lengths
    )


def ragged_to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def iter_key_groups(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[tuple, Iterator[pa.RecordBatch]]]:
    """Yield (key, batches) for each group in a partition. The partition must be sorted by its integer keys."""

    def iter_keyed_slices() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            columns = [batch[key].to_numpy() for key in keys]
            for start, end in pairwise(find_run_bounds(*columns).tolist()):
                yield tuple(int(column[start]) for column in columns), batch[start:end]

    for key, group in groupby(iter_keyed_slices(), lambda item: item[0]):
        yield key, (batch for _, batch in group)
