"""Read-only lookup tables from 64-bit hashes to rows of counts, stored as sorted arrays that workers memory-map.

A table has one file per hash range, holding four arrays:

- `keys`: the entries' hashes in ascending order, either in full or truncated to their low 32 bits;
- `directory`: the start offset of each slot, indexed by the next high bits, with about four entries per slot. These
  bits need not be stored, and even with truncated keys the false positive rate is only about one in a billion;
- `codes` and `rows`: dictionary-encoded counts. Most entries share a few distinct rows, so each stores a row index.
"""

from __future__ import annotations

import io
import mmap
from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import SparkFiles

from dealsift.llm.arrays import (
    lengths_to_bounds,
    hash_columns,
    bounds_to_row_indices,
    find_run_bounds,
    sort_hashes,
)
from dealsift.llm.tallies import assign_shards
from dealsift.sources.shared_files import to_local_path, publish_file

_ENTRIES_PER_SLOT = 4
_ALIGNMENT = 64
# Each memory map holds a file descriptor, so cache at most this many per table for the rest of a task.
_MAX_OPEN_SHARDS = 128


class Shard(NamedTuple):
    """The arrays stored in one shard file."""

    directory: np.ndarray
    keys: np.ndarray
    codes: np.ndarray
    rows: np.ndarray


@dataclass(frozen=True)
class HashArrays:
    """A lookup table with `width` counts per hash, stored in `shards` files under `folder`."""

    folder: str
    name: str
    shards: int
    width: int
    _mapped: dict[int, Shard] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def write(
        self,
        shard_id: int,
        hashes: np.ndarray,
        values: np.ndarray,
        key_type: type = np.uint32,
    ) -> None:
        """Write one shard from ascending hashes and values of shape (width, len(hashes)). Runs on executors."""
        num_slots = len(hashes) // _ENTRIES_PER_SLOT + 1
        directory = lengths_to_bounds(
            np.bincount(self._slots(hashes, num_slots), minlength=num_slots)
        )
        codes, uniques = pd.factorize(hash_columns(values))
        rows = np.empty((self.width, len(uniques)), np.int64)
        rows[:, codes] = values
        with publish_file(f"{self.folder}/{self._file_name(shard_id)}") as stream:
            stream.write(
                _serialise_arrays(
                    Shard(
                        _downcast(directory),
                        hashes.astype(key_type),
                        _downcast(codes),
                        _downcast(rows),
                    )
                )
            )

    def open(self, shard_id: int) -> Shard:
        """Memory-map one shard on an executor. The operating system shares its pages among all workers on the host."""
        if shard_id in self._mapped:
            return self._mapped[shard_id]
        folder = to_local_path(self.folder) or SparkFiles.get(
            self.folder.rpartition("/")[2]
        )
        with open(f"{folder}/{self._file_name(shard_id)}", "rb") as file:
            mapped_file = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        shard = Shard(*(_read_next_array(mapped_file) for _ in Shard._fields))
        if len(self._mapped) < _MAX_OPEN_SHARDS:
            self._mapped[shard_id] = shard
        return shard

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """Return values of shape (width, len(hashes)), with zeros for missing hashes. Runs on executors."""
        sorted_hashes, order = sort_hashes(hashes)
        run_bounds = find_run_bounds(sorted_hashes)
        inverse = np.empty_like(order)
        unique_hashes, inverse[order] = sorted_hashes[
            run_bounds[:-1]
        ], bounds_to_row_indices(run_bounds)
        values = np.zeros((self.width, len(unique_hashes)), np.int64)
        shard_ids = assign_shards(unique_hashes, self.shards)
        for start, end in pairwise(find_run_bounds(shard_ids)):
            shard = self.open(shard_ids[start])
            found, entries = self._search(shard, unique_hashes[start:end])
            values[:, start + found] = shard.rows.take(shard.codes[entries], axis=1)
        return values.take(inverse, axis=1)

    def _search(
        self, shard: Shard, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the hashes found in the shard, and the indices of their matching entries."""
        slots = self._slots(hashes, len(shard.directory) - 1)
        entries = shard.directory[slots].astype(np.int64)
        ends = shard.directory[slots + 1]
        keys = hashes.astype(shard.keys.dtype)
        pending = np.flatnonzero(entries < ends)
        while len(pending):
            pending = pending[shard.keys[entries[pending]] != keys[pending]]
            entries[pending] += 1
            pending = pending[entries[pending] < ends[pending]]
        found = np.flatnonzero(entries < ends)
        return found, entries[found]

    def _slots(self, hashes: np.ndarray, num_slots: int) -> np.ndarray:
        """Assign hashes to slots. The multiplication wraps around, rescaling a shard's hash range to all 64 bits."""
        return assign_shards(hashes * self.shards, num_slots)

    def _file_name(self, shard_id: int) -> str:
        return f"{self.name}-{shard_id:06d}.arrays"


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def _serialise_arrays(arrays: Sequence[np.ndarray]) -> memoryview:
    """Serialise the arrays consecutively in NPY format, padding each for alignment."""
    buffer = io.BytesIO()
    for array in arrays:
        np.lib.format.write_array(buffer, np.ascontiguousarray(array), version=(1, 0))
        buffer.write(bytes(-buffer.tell() % _ALIGNMENT))
    return buffer.getbuffer()


def _read_next_array(mapped_file: mmap.mmap) -> np.ndarray:
    np.lib.format.read_magic(mapped_file)
    shape, _, dtype = np.lib.format.read_array_header_1_0(mapped_file)
    array = np.ndarray(shape, dtype, mapped_file, mapped_file.tell())
    mapped_file.seek(array.nbytes + -array.nbytes % _ALIGNMENT, io.SEEK_CUR)
    return array
