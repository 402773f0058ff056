"""Encoding and decoding with a SentencePiece byte-pair encoding (BPE) vocabulary.

Encoding starts from individual characters. Adjacent pairs that form a piece are merge candidates. The highest-scoring
candidate is merged first, with ties going to the leftmost, and the pairs on either side of it are then re-evaluated.
Out-of-vocabulary characters use byte fallback.

A merge cannot join two characters that are never adjacent in any piece. Texts are split at these boundaries into
segments, mostly words, and each distinct segment in an Arrow batch is encoded once. The `sentencepiece` library is used
only to load the vocabulary, normalise text and validate the results.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator, Sequence
from itertools import chain, groupby
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from dealsift.llm.arrays import (
    ragged_to_list_array,
    lengths_to_bounds,
    list_array_to_ragged,
    concat_ranges,
    iter_slices_by_size,
)
from dealsift.llm.texts import (
    as_strings,
    code_points,
    distinct_strings,
    map_texts,
    utf8_bytes,
)

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARK = "▁"
OUTPUT_TYPES = {
    "n_tokens": "long",
    "ids": "array<int>",
    "id_bytes": "binary",
    "decoded": "string",
}
# Appending these protobuf fields to a model file disables add_dummy_prefix and remove_extra_whitespaces and clears
# precompiled_charsmap, so the library encodes a segment without normalising it.
_IDENTITY_NORMALISER = b"\x1a\x06\x12\x00\x18\x00\x20\x00"
_MAX_VECTORISED_LENGTH = 48
_DECODE_CHUNK_SIZE = 1 << 21
_NO_PAIR = np.iinfo(np.int64).max
# A merge entry reserves the bits between the rank and the piece id for the pair's position, used as a tie-breaker.
_POSITION_SHIFT = 24


def get_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


class LibraryMismatchError(RuntimeError):
    """Raised when a result differs from the `sentencepiece` library's, for example with a non-BPE vocabulary."""


class PieceCodec:
    """BPE encoder and decoder for one model file. Its lookup tables (a few megabytes) are serialised with the tasks.

    A symbol is a piece id or, for an out-of-vocabulary character, the vocabulary size plus its code point.
    """

    def __init__(self, model_file: str | None = None) -> None:
        model_bytes = Path(model_file or get_tokenizer_path(DEFAULT_MODEL)).read_bytes()
        self._library = processor = SentencePieceProcessor(model_proto=model_bytes)
        self._verbatim = SentencePieceProcessor(
            model_proto=model_bytes + _IDENTITY_NORMALISER
        )
        self.size = len(processor)
        self.begin_id = processor.bos_id()
        self.end_id = processor.eos_id()
        all_ids = list(range(self.size))
        self._is_byte = np.array(processor.is_byte(all_ids))
        self._is_control = np.array(processor.is_control(all_ids))
        if (
            self._is_byte.sum() != 256
            or any(processor.is_unused(all_ids))
            or min(self.begin_id, self.end_id) < 0
        ):
            raise ValueError(
                "The model must have byte fallback, begin and end pieces, and no unused pieces"
            )
        self._byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        is_normal = ~(self._is_byte | self._is_control)
        is_normal[processor.unk_id()] = False
        vocab = {
            processor.id_to_piece(id_).replace(SPACE_MARK, " "): id_
            for id_ in np.flatnonzero(is_normal).tolist()
        }
        self._prepare_merging(vocab)
        self._prepare_decoding(vocab)

    def _prepare_merging(self, vocab: dict[str, int]) -> None:
        char_ids = {ord(piece): id_ for piece, id_ in vocab.items() if len(piece) == 1}
        self._characters, self._character_ids = pd.Index(list(char_ids)), np.array(
            list(char_ids.values())
        )
        merges = {
            vocab[piece[:split]] << 32 | vocab[piece[split:]]: id_
            for piece, id_ in vocab.items()
            for split in range(1, len(piece))
            if piece[:split] in vocab and piece[split:] in vocab
        }
        merged_ids = list(merges.values())
        ranks = np.unique(
            -np.array(self._library.get_score(merged_ids)), return_inverse=True
        )[1]
        self._pairs, self._entries = pd.Index(list(merges)), np.append(
            ranks << 32 | merged_ids, _NO_PAIR
        )
        data, bounds = utf8_bytes(pa.array(list(vocab)))
        self._may_cut = np.arange(1 << 16) & 0xC0 != 0x80
        self._may_cut[np.delete(_byte_pairs(data), bounds[1:-1] - 1)] = False

    def _prepare_decoding(self, vocab: dict[str, int]) -> None:
        surfaces = [b""] * self.size
        surfaces[self._library.unk_id()] = self._library.decode(
            [self._library.unk_id()]
        ).encode()
        for byte, id_ in enumerate(self._byte_ids):
            surfaces[id_] = bytes([byte])
        initial_surfaces = surfaces.copy()
        adds_space = self._library.normalize("a") != "a"
        self._trims_spaces = not self._library.normalize(" ")
        for piece, id_ in vocab.items():
            surfaces[id_] = piece.encode()
            initial_surfaces[id_] = (
                piece.removeprefix(" ") if adds_space or self._trims_spaces else piece
            ).encode()
        # Index `id` holds a piece's surface form; `id + size` holds its start-of-text form, without the dummy prefix.
        self._surfaces = pa.array(surfaces + initial_surfaces, pa.large_binary())
        self._is_silent = np.array(
            [
                not text
                for text in (initial_surfaces if self._trims_spaces else surfaces)
            ]
        )

    def encode(self, texts: pa.Array, check: bool = True) -> pa.Array:
        """Encode each text as token ids, including the BOS and EOS ids.

        If `check` is set, validate every distinct segment against the library, plus one full text to verify the splits.
        """
        normalised = [
            self._library.normalize(text).replace(SPACE_MARK, " ")
            for text in texts.to_pylist()
        ]
        data, bounds = utf8_bytes(pa.array(normalised, pa.large_string()))
        splits = np.ones(len(data) + 1, bool)
        splits[1:-1] = self._may_cut[_byte_pairs(data)]
        splits[bounds] = True
        splits = np.flatnonzero(splits)
        segments, segment_indices = distinct_strings(as_strings(data, splits))
        encoded = self._encode_segments(segments)
        ids, segment_bounds = list_array_to_ragged(encoded.take(segment_indices))
        id_bounds = segment_bounds[np.searchsorted(splits, bounds)]
        special_ids = np.tile([self.begin_id, self.end_id], len(texts))
        result = ragged_to_list_array(
            np.insert(ids, np.repeat(id_bounds, 2)[1:-1], special_ids),
            id_bounds + 2 * np.arange(len(bounds)),
        )
        if check:
            _check_matches_library(
                encoded, self._verbatim.encode(segments.to_pylist(), num_threads=1)
            )
            _check_matches_library(
                result[:1],
                self._library.encode(texts[:1].to_pylist(), add_bos=True, add_eos=True),
            )
        return result

    def _encode_segments(self, segments: pa.Array) -> pa.Array:
        char_codes, bounds = code_points(segments)
        char_indices = self._characters.get_indexer(char_codes.astype(np.int64))
        symbols = np.where(
            char_indices < 0, self.size + char_codes, self._character_ids[char_indices]
        )
        starts, lengths = bounds[:-1], np.diff(bounds)
        new_lengths = lengths.copy()
        for rows, merged in chain(
            self._merge_short(symbols, starts, lengths),
            self._merge_long(symbols, bounds),
        ):
            new_lengths[rows] = len(merged)
            symbols[starts[rows] + np.arange(len(merged))[:, None]] = merged
        return self._with_byte_fallback(
            symbols[concat_ranges(starts, new_lengths)], lengths_to_bounds(new_lengths)
        )

    def _agenda_entries(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up each symbol pair's merge entry: score rank in the high 32 bits, merged piece id in the low 32."""
        return self._entries[
            self._pairs.get_indexer((left << 32 | right).ravel())
        ].reshape(left.shape)

    def _merge_short(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Apply vectorised BPE merges to all short segments, yielding segment indices and their final symbols.

        Equal-length segments form the columns of a matrix. After one merge each, they join the next shorter group.
        """
        max_length = min(lengths.max(initial=1), _MAX_VECTORISED_LENGTH)
        active, matrix, entries = (
            np.empty(shape, np.int64)
            for shape in (0, (max_length, 0), (max_length - 1, 0))
        )
        for length in range(max_length, 1, -1):
            new_segments = np.flatnonzero(lengths == length)
            positions = np.arange(length)[:, None]
            new_symbols = symbols[starts[new_segments] + positions]
            active, matrix = np.append(active, new_segments), np.hstack(
                [matrix, new_symbols]
            )
            entries = np.hstack(
                [entries, self._agenda_entries(new_symbols[:-1], new_symbols[1:])]
            )
            best = (entries | positions[:-1] << _POSITION_SHIFT).min(axis=0)
            done, pending = np.flatnonzero(best == _NO_PAIR), np.flatnonzero(
                best != _NO_PAIR
            )
            yield active[done], matrix.take(done, axis=1)
            active, matrix, entries, best = (
                array.take(pending, axis=-1)
                for array in (active, matrix, entries, best)
            )
            merge_pos = (best & 0xFFFFFFFF) >> _POSITION_SHIFT
            before_merge = positions[:-1] < merge_pos
            matrix = matrix[1:] + before_merge * (matrix[:-1] - matrix[1:])
            entries = entries[1:] + before_merge[:-1] * (entries[:-1] - entries[1:])
            flat_indices = merge_pos * len(active) + np.arange(len(active))
            matrix.put(flat_indices, best & (1 << _POSITION_SHIFT) - 1)
            changed = np.append(
                flat_indices[merge_pos > 0] - len(active),
                flat_indices[merge_pos < length - 2],
            )
            entries.put(
                changed,
                self._agenda_entries(
                    matrix.take(changed), matrix.take(changed + len(active))
                ),
            )
        yield active, matrix

    def _merge_long(
        self, symbols: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Apply BPE merges to each long segment using a priority queue, yielding its index and final symbols."""
        long_rows = np.flatnonzero(np.diff(bounds) > _MAX_VECTORISED_LENGTH)
        merge_table = (
            dict(zip(self._pairs.tolist(), self._entries.tolist()))
            if len(long_rows)
            else {}
        )
        for row in long_rows:
            merged = _merge_by_heap(
                symbols[bounds[row] : bounds[row + 1]].tolist(), merge_table
            )
            yield np.array([row]), np.array(merged)[:, None]

    def _with_byte_fallback(self, symbols: np.ndarray, bounds: np.ndarray) -> pa.Array:
        is_unknown = symbols >= self.size
        codes = (symbols[is_unknown] - self.size).astype("<u4")
        widths = np.ones(len(symbols), np.int64)
        widths[is_unknown] = 1 + np.searchsorted(
            [0x80, 0x800, 0x10000], codes, side="right"
        )
        ids = np.repeat(symbols, widths).astype(np.int32)
        ids[ids >= self.size] = self._byte_ids[
            np.frombuffer(codes.tobytes().decode("utf-32-le").encode(), np.uint8)
        ]
        return ragged_to_list_array(ids, lengths_to_bounds(widths)[bounds])

    def decode(self, sequences: pa.Array, check: bool = True) -> pa.Array:
        """Decode each list of token ids to text. If `check` is set, validate the first against the library."""
        ids, bounds = list_array_to_ragged(sequences)
        ids = np.where(
            (ids >= 0) & (ids < self.size), ids, self._library.unk_id()
        ).astype(np.int32)
        non_empty_pos = np.append(np.flatnonzero(~self._is_silent[ids]), len(ids))
        prefix_ends = np.minimum(
            non_empty_pos[np.searchsorted(non_empty_pos, bounds[:-1])] + 1, bounds[1:]
        )
        surface_indices = ids.copy()
        surface_indices[
            concat_ranges(bounds[:-1], prefix_ends - bounds[:-1])
        ] += self.size
        surfaces = self._surfaces.take(surface_indices)
        data, byte_bounds = utf8_bytes(surfaces)
        raw_texts = as_strings(data, byte_bounds[bounds], pa.large_binary()).to_pylist()
        texts = [_decode_utf8_lenient(content) for content in raw_texts]
        # A control piece decodes to nothing, but prevents the bytes on either side from combining into one character.
        byte_breaks = np.flatnonzero(
            self._is_control[ids[:-1]] & self._is_byte[ids[1:]]
        )
        for row in np.unique(np.searchsorted(bounds, byte_breaks, side="right") - 1):
            pieces = surfaces[bounds[row] : bounds[row + 1]].to_pylist()
            texts[row] = "".join(
                _decode_utf8_lenient(b"".join(group))
                for _, group in groupby(pieces, bool)
            )
        if (
            check
            and texts
            and texts[0] != self._library.decode(ids[: bounds[1]].tolist())
        ):
            raise LibraryMismatchError(
                f"The library decodes {ids[: bounds[1]][:50].tolist()} differently"
            )
        return pa.array(texts, pa.string())


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.uint16) << 8 | data[1:]


def _merge_by_heap(symbols: list[int], merge_table: dict[int, int]) -> list[int]:
    tombstone = -1
    symbols = [*symbols, tombstone]
    next_pos = list(range(1, len(symbols) + 1))
    prev_pos = list(range(-1, len(symbols)))
    heap: list[tuple[int, int, int]] = []

    def push_candidate(pos: int) -> None:
        if (
            pos >= 0
            and (pair := symbols[pos] << 32 | symbols[next_pos[pos]]) in merge_table
        ):
            heapq.heappush(heap, (merge_table[pair] >> 32, pos, pair))

    for pos in range(len(symbols) - 1):
        push_candidate(pos)
    while heap:
        _, pos, pair = heapq.heappop(heap)
        right = next_pos[pos]
        if pair == symbols[pos] << 32 | symbols[right]:
            symbols[pos], symbols[right] = merge_table[pair] & 0xFFFFFFFF, tombstone
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            push_candidate(prev_pos[pos])
            push_candidate(pos)
    return [symbol for symbol in symbols if symbol != tombstone]


def _decode_utf8_lenient(content: bytes) -> str:
    """Decode UTF-8, substituting one replacement character for each invalid byte."""
    try:
        return content.decode()
    except UnicodeDecodeError:
        return re.sub("[\udc80-\udcff]", "�", content.decode(errors="surrogateescape"))


def _check_matches_library(encoded: pa.Array, reference: list[list[int]]) -> None:
    if not encoded.equals(pa.array(reference, encoded.type)):
        actual, expected = next(
            pair for pair in zip(encoded.to_pylist(), reference) if pair[0] != pair[1]
        )
        raise LibraryMismatchError(
            f"Merging gives {actual[:50]} where the library gives {expected[:50]}"
        )


def encode_texts(
    documents_df: DataFrame,
    codec: PieceCodec,
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
    outputs: Sequence[str] = ("ids",),
    check: bool = True,
) -> DataFrame:
    """Tokenise each row's full text and return the `keep` columns unchanged plus `outputs`, preserving duplicate rows.

    Supported outputs are `n_tokens`, `ids`, `id_bytes` (little-endian unsigned 32-bit integers) and `decoded` (the
    round-tripped text). Null is treated as an empty string, which encodes to just the BOS and EOS ids. Empty input
    produces an empty result. If `check` is set, the job fails on any mismatch with the `sentencepiece` library.
    """

    def encode_batch(texts: pa.Array) -> list[np.ndarray | pa.Array]:
        sequences = codec.encode(texts, check)
        output_builders = {
            "n_tokens": sequences.value_lengths,
            "ids": lambda: sequences,
            "id_bytes": lambda: pack_ids(sequences, 4),
            "decoded": lambda: codec.decode(sequences, check),
        }
        return [output_builders[name]() for name in outputs]

    return map_texts(
        documents_df,
        text_col,
        keep,
        encode_batch,
        ", ".join(f"{name} {OUTPUT_TYPES[name]}" for name in outputs),
    )


def pack_ids(sequences: pa.Array, width: int) -> pa.Array:
    """Pack lists of token ids as little-endian unsigned integers of `width` bytes. Runs on executors."""
    ids, bounds = list_array_to_ragged(sequences)
    return as_strings(
        ids.astype(f"<u{width}").view(np.uint8), width * bounds, pa.large_binary()
    )


def decode_ids(ids_col: Column | str, codec: PieceCodec) -> Column:
    """Decode a token id column. Null lists become empty strings; null or out-of-range ids become the unknown piece."""

    def decode_batch(sequences: pa.Array) -> pa.Array:
        slices = iter_slices_by_size(
            sequences.value_lengths().fill_null(0).to_numpy(), _DECODE_CHUNK_SIZE
        )
        return pa.chunked_array(
            [codec.decode(sequences[rows]) for rows in slices], pa.string()
        ).combine_chunks()

    return F.arrow_udf(decode_batch, "string")(ids_col)
