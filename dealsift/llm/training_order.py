"""Write token ids to binary shards for sequential reads, in a deterministic shuffled order seeded by a key.

Documents are tokenised, concatenated in keyed hash order and split into fixed-length sequences. A Feistel permutation
maps each sequence to a slot, its position in the training order. The slot is computed from the sequence number, so no
lookup table or global sort is needed. Consecutive slots form a shard, a file of sequences with a fixed stride.
A reader only needs the next slot to resume.

Token data is shuffled once: it is staged where it is encoded, offsets are computed by shuffling metadata only, and
each token segment is then sent directly to the task that writes its shard.
"""

from __future__ import annotations

import hashlib
import json
import math
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import chain, pairwise
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealsift.frames import aggregate, count_input_files, compute_task_count
from dealsift.functions.arrow import to_list_array
from dealsift.llm.arrays import (
    ragged_to_list_array,
    lengths_to_bounds,
    iter_key_groups,
    mix,
    concat_ranges,
    bounds_to_row_indices,
    find_run_bounds,
)
from dealsift.llm.groups import with_offsets
from dealsift.llm.sentence_pieces import PieceCodec, pack_ids
from dealsift.llm.staging import low_resource_settings, workspace
from dealsift.llm.texts import as_strings, map_texts, select_as, utf8_bytes
from dealsift.sources.shared_files import (
    qualify_path,
    create_folder,
    open_file,
    publish_file,
)
from dealsift.sources.storage import write_bytes

INDEX_SCHEMA = "slot long, sequence long, shard long, byte_offset long, n_tokens long, doc_ids array<long>, sha256 string"
_TOKEN_RUN_SCHEMA = (
    "shard long, slot long, sequence long, place long, doc_id long, tokens binary"
)
_MANIFEST_FILE = "manifest.json"
_FEISTEL_ROUNDS = 8
_SHARDS_PER_TASK = 8


@dataclass(frozen=True)
class FeistelPermutation:
    """A keyed permutation of 0 to `size` - 1, computed without a lookup table.

    The network operates on the smallest even bit width that covers `size`. Out-of-range results are mapped back into
    range by cycle walking, which takes fewer than four iterations on average.
    """

    size: int
    key: str

    def forward(self, indices: np.ndarray) -> np.ndarray:
        """Apply the permutation to `indices`."""
        return self._walk(indices, self._round_keys())

    def backward(self, indices: np.ndarray) -> np.ndarray:
        """Apply the inverse permutation to `indices`."""
        return self._walk(indices, self._round_keys()[::-1])

    def _round_keys(self) -> np.ndarray:
        return np.frombuffer(
            hashlib.shake_128(self.key.encode()).digest(8 * _FEISTEL_ROUNDS), "<u8"
        )

    def _walk(self, indices: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = np.asarray(indices, np.int64).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"Only 0 to {self.size - 1} are permuted")
        half_bits = np.uint64(max(1, math.ceil((self.size - 1).bit_length() / 2)))
        mask = (np.uint64(1) << half_bits) - np.uint64(1)
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for round_key in round_keys:
                left, right = right, left ^ (mix(right ^ round_key) & mask)
            values[pending] = right << half_bits | left
            pending = pending[values[pending] >= self.size]
        return values.view(np.int64)


@dataclass(frozen=True)
class Manifest:
    """Metadata needed to locate any slot. Token ids are little-endian unsigned integers of `token_bytes` bytes."""

    key: str
    tokens: int
    sequence_length: int
    shard_sequences: int
    token_bytes: int
    pad_id: int

    @property
    def sequences(self) -> int:
        return -(-self.tokens // self.sequence_length)

    @property
    def shards(self) -> int:
        return -(-self.sequences // self.shard_sequences)

    @property
    def stride(self) -> int:
        return self.sequence_length * self.token_bytes

    @property
    def order(self) -> FeistelPermutation:
        """The permutation that maps a sequence's index in the token stream to its slot."""
        return FeistelPermutation(self.sequences, self.key)

    def slots_of(self, shard: int) -> range:
        return range(self.sequences)[shard * self.shard_sequences :][
            : self.shard_sequences
        ]


def write_training_shards(
    documents_df: DataFrame,
    path: str,
    codec: PieceCodec,
    key: str = "epoch-0",
    sequence_length: int = 2048,
    shard_sequences: int = 8192,
    passes: int = 2,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Write the shards, the index and finally the manifest to a new `path`, and return the index (`INDEX_SCHEMA`).

    The output bytes depend only on the rows and the key. All rows are written, including duplicates and null ids. Null
    text is treated as empty and yields only the BOS and EOS ids; long texts span multiple sequences. Only the stream's
    last sequence is padded, using EOS ids that are excluded from `n_tokens`. Empty input produces no shards.

    Shards are written in `passes` jobs. Each reads the staged tokens and only needs shuffle space for its own shards.
    """
    if min(sequence_length, shard_sequences, passes) < 1:
        raise ValueError(
            "The sequence length, the shard size and the passes must be positive"
        )
    spark = documents_df.sparkSession
    input_df = select_as(documents_df, doc_id=(doc_id, "long"), text=(text, "string"))
    folder = create_folder(spark, path)
    token_bytes = 2 if codec.size <= 1 << 16 else 4

    def encode(texts: pa.Array) -> list[pa.Array]:
        sequences = codec.encode(texts, check=False)
        return [sequences.value_lengths(), pack_ids(sequences, token_bytes)]

    with workspace(spark, "training-order") as staging, low_resource_settings(spark):
        encoded_df = map_texts(
            input_df, "text", ["doc_id"], encode, "n_tokens long, tokens binary"
        )
        staged_df = staging.table(
            encoded_df.withColumn("lot", F.xxhash64(F.lit(key), "doc_id", "tokens"))
        )
        total_tokens = (
            aggregate(staged_df, [], tokens="coalesce(sum(n_tokens), 0)").first().tokens
        )
        manifest = Manifest(
            key,
            total_tokens,
            sequence_length,
            shard_sequences,
            token_bytes,
            codec.end_id,
        )
        locations_df = staged_df.selectExpr(
            "lot",
            "doc_id",
            "n_tokens",
            "_metadata.file_path AS file",
            "_metadata.row_index",
        )
        offsets_df = staging.table(
            with_offsets(locations_df, "n_tokens", ["lot", "doc_id"]).select(
                "file", "row_index", "offset"
            )
        )
        for start_shard, end_shard in pairwise(
            manifest.shards * step // passes for step in range(passes + 1)
        ):
            segments = offsets_df.repartition(
                _compute_reader_count(staged_df), "file"
            ).groupBy("file")
            segments = segments.applyInArrow(
                _make_sequence_splitter(manifest, range(start_shard, end_shard)),
                _TOKEN_RUN_SCHEMA,
            )
            num_tasks = compute_task_count(
                spark, end_shard - start_shard, 1, _SHARDS_PER_TASK
            )
            partitioned_df = segments.repartitionById(
                num_tasks,
                F.expr(
                    f"int((shard - {start_shard}) * {num_tasks} DIV {max(end_shard - start_shard, 1)})"
                ),
            )
            sorted_df = partitioned_df.sortWithinPartitions("shard", "slot", "place")
            index_df = sorted_df.mapInArrow(
                partial(_write, folder, manifest), INDEX_SCHEMA
            )
            index_df.write.mode("append").parquet(f"{folder}/index.parquet")
    write_bytes(
        spark,
        f"{folder}/{_MANIFEST_FILE}",
        json.dumps(asdict(manifest), indent=2).encode(),
    )
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index.parquet")


def read_manifest(base_uri: str) -> Manifest:
    """Read the manifest of a completed set of shards."""
    with open_file(f"{base_uri}/{_MANIFEST_FILE}") as file:
        return Manifest(**json.loads(file.read()))


def read_sequences(
    base_uri: str, start: int = 0, stop: int | None = None, step: int = 1
) -> Iterator[np.ndarray]:
    """Yield sequences in training order, starting at slot `start`. For reader i of n, pass `start=i, step=n`."""
    manifest = read_manifest(base_uri)
    slots = range(manifest.sequences)[start:stop:step]
    while slots:
        shard = slots[0] // manifest.shard_sequences
        shard_slots = manifest.slots_of(shard)
        with open_file(_get_shard_path(base_uri, shard)) as file:
            while slots and slots[0] in shard_slots:
                content = file.read_at(
                    manifest.stride, shard_slots.index(slots[0]) * manifest.stride
                )
                yield np.frombuffer(content, f"<u{manifest.token_bytes}")
                slots = slots[1:]


def read_training_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read the shards in parallel and return the `slot` and padded `ids` of every sequence."""
    base_uri = qualify_path(spark, path)
    manifest = read_manifest(base_uri)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slots in (batch["id"].to_numpy() for batch in batches):
            ids = np.stack(
                list(read_sequences(base_uri, slots[0], slots[-1] + 1))
            ).astype(np.int32)
            yield pa.record_batch({"slot": slots, "ids": to_list_array(ids)})

    return spark.range(0, manifest.sequences, 1, max(manifest.shards, 1)).mapInArrow(
        read_partition, "slot long, ids array<int>"
    )


def _get_shard_path(base_uri: str, shard: int) -> str:
    return f"{base_uri}/shard-{shard:08d}.bin"


def _compute_reader_count(staged_df: DataFrame) -> int:
    """Use one task per staged file. Spark only sees the small offset rows, so it cannot size these tasks itself."""
    return max(count_input_files(staged_df), 1)


def _make_sequence_splitter(
    manifest: Manifest, shards: range
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Return a function that takes one staged file's offsets and splits its documents at sequence boundaries."""
    sequence_length = manifest.sequence_length

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches)
        with open_file(unquote(first_batch["file"][0].as_py())) as source:
            parquet_file = pq.ParquetFile(source, buffer_size=1 << 20)
            offsets = np.empty(parquet_file.metadata.num_rows, np.int64)
            for batch in chain([first_batch], batches):
                offsets[batch["row_index"].to_numpy()] = batch["offset"].to_numpy()
            for documents in parquet_file.iter_batches(
                1024, columns=["doc_id", "tokens"], use_threads=False
            ):
                doc_starts, offsets = np.split(offsets, [len(documents)])
                data, bounds = utf8_bytes(documents["tokens"])
                segment_counts = (
                    (doc_starts + np.diff(bounds) // manifest.token_bytes - 1)
                    // sequence_length
                    - doc_starts // sequence_length
                    + 1
                )
                row_indices, sequences = bounds_to_row_indices(
                    lengths_to_bounds(segment_counts)
                ), concat_ranges(doc_starts // sequence_length, segment_counts)
                segment_starts = np.maximum(
                    sequences * sequence_length, doc_starts[row_indices]
                )
                segment_bounds = np.append(
                    bounds[row_indices]
                    + (segment_starts - doc_starts[row_indices]) * manifest.token_bytes,
                    len(data),
                )
                slots = manifest.order.forward(sequences)
                target_shards = slots // manifest.shard_sequences
                segments = {
                    "shard": target_shards,
                    "slot": slots,
                    "sequence": sequences,
                    "place": segment_starts % sequence_length,
                    "doc_id": documents["doc_id"].take(row_indices),
                    "tokens": as_strings(data, segment_bounds, pa.large_binary()).cast(
                        pa.binary()
                    ),
                }
                yield pa.record_batch(segments).filter(
                    (target_shards >= shards.start) & (target_shards < shards.stop)
                )

    return split_documents


def _write(
    folder: str, manifest: Manifest, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write token segments sorted by `slot` and `place`, one shard at a time, and yield the index rows."""
    for (shard,), shard_batches in iter_key_groups(batches, "shard"):
        segments = pa.concat_batches(shard_batches)
        data, bounds = utf8_bytes(segments["tokens"])
        slot_bounds = find_run_bounds(segments["slot"].to_numpy())
        padding = (
            manifest.pad_id.to_bytes(manifest.token_bytes, "little")
            * manifest.sequence_length
        )
        digests = []
        with publish_file(_get_shard_path(folder, shard)) as stream:
            for start, end in pairwise(bounds[slot_bounds]):
                sequence = data[start:end].tobytes() + padding[end - start :]
                stream.write(sequence)
                digests.append(hashlib.sha256(sequence).hexdigest())
        index = {
            **{
                name: segments[name].take(slot_bounds[:-1])
                for name in ("slot", "sequence", "shard")
            },
            "byte_offset": manifest.stride * np.arange(len(digests)),
            "n_tokens": np.diff(bounds[slot_bounds]) // manifest.token_bytes,
            "doc_ids": ragged_to_list_array(segments["doc_id"], slot_bounds),
            "sha256": pa.array(digests),
        }
        yield pa.record_batch(index)
