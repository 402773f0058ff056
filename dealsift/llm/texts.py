"""Text utilities for Arrow batches: size-bounded chunking, word splitting and hashing.

A word is a maximal run of characters other than ASCII whitespace (space and U+0009 to U+000D).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from dealsift.frames import repartition_small_input, require_columns
from dealsift.functions.sql import quoted
from dealsift.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_bounds,
    mix,
    concat_ranges,
    iter_slices_by_size,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
CHUNK_BYTES = 6 << 20
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def cast_expr(col_name: str, data_type: str) -> str:
    """Build a SQL expression that casts a column. String casts turn invalid UTF-8 into replacement characters."""
    expr = f"CAST({quoted(col_name)} AS {data_type})"
    return f"make_valid_utf8({expr})" if data_type == "string" else expr


def select_as(df: DataFrame, **columns: tuple[str, str]) -> DataFrame:
    """Select and cast columns given as `alias=(name, type)`, dropping the rest to avoid clashes with internal names."""
    require_columns(df, [name for name, _ in columns.values()])
    return df.selectExpr(
        *(f"{cast_expr(*column)} AS {alias}" for alias, column in columns.items())
    )


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about `chunk_bytes` bytes of text in the last column."""
    for batch in batches:
        sizes = pc.binary_length(batch.columns[-1]).fill_null(0).to_numpy()
        yield from (batch[rows] for rows in iter_slices_by_size(sizes, chunk_bytes))


def map_texts(
    df: DataFrame,
    text_col: str,
    keep: Sequence[str],
    kernel: Callable[[pa.Array], Sequence[np.ndarray | pa.Array]],
    result_ddl: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `kernel` to chunks of texts and return each row's `keep` columns plus the columns in `result_ddl`.

    Nulls are passed to the kernel as empty strings. A result column replaces a `keep` column with the same name.
    """
    require_columns(df, [text_col, *keep])
    result_schema = StructType.fromDDL(result_ddl)
    keep_cols = [
        quoted(name) for name in keep if name.lower() not in result_schema.names
    ]
    schema = StructType([*df.select(*keep_cols).schema, *result_schema])
    dtypes = [to_arrow_type(field.dataType) for field in result_schema]

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, chunk_bytes):
            *passthrough, texts = chunk.columns
            results = [
                pa.array(column).cast(dtype)
                for column, dtype in zip(kernel(texts.fill_null("")), dtypes)
            ]
            yield pa.record_batch([*passthrough, *results], schema.names)

    input_df = df.selectExpr(*keep_cols, cast_expr(text_col, "string"))
    return repartition_small_input(
        input_df.toDF(*(f"_{i}" for i in range(len(keep_cols) + 1)))
    ).mapInArrow(apply_kernel, schema)


def utf8_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and row offsets of a string or binary array. Nulls are treated as empty values."""
    strings = strings.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def as_strings(
    data: np.ndarray, bounds: np.ndarray, data_type: pa.DataType = pa.large_string()
) -> pa.Array:
    """Build a zero-copy `large_string` or `large_binary` array from bytes and row offsets."""
    return pa.Array.from_buffers(
        data_type, len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(data)]
    )


def code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the Unicode code points and row offsets of a string array."""
    data, _ = utf8_bytes(strings)
    char_codes = np.frombuffer(str(data.data, "utf-8").encode("utf-32-le"), np.uint32)
    return char_codes, lengths_to_bounds(pc.utf8_length(strings).to_numpy())


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on whitespace and return a flat array of words with each text's offsets into it."""
    data, bounds = utf8_bytes(texts)
    in_word = (data != 32) & (data - np.uint8(9) > 4)
    after_boundary = np.append(True, ~in_word)
    after_boundary[bounds] = True
    is_word_start = in_word & after_boundary[:-1]
    words = as_strings(
        data[in_word], np.flatnonzero(np.append(is_word_start[in_word], True))
    )
    return words, np.searchsorted(np.flatnonzero(is_word_start), bounds)


def distinct_strings(strings: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode strings, returning the distinct values and each input's index into them."""
    encoded = strings.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each full string, processing it in 8-byte blocks."""
    data, bounds = utf8_bytes(strings)
    blocks = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )

    def hash_blocks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix(
            (blocks[starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.view(np.uint64) * GOLDEN_GAMMA
        )

    lengths = np.diff(bounds)
    hashes = hash_blocks(bounds[:-1], lengths)
    long_rows = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_rows] - 1) // 8
    offsets = 8 * concat_ranges(1, tail_counts)
    tail_hashes = hash_blocks(
        np.repeat(bounds[long_rows], tail_counts) + offsets,
        np.repeat(lengths[long_rows], tail_counts) - offsets,
    )
    hashes[long_rows] += np.add.reduceat(
        tail_hashes, lengths_to_bounds(tail_counts)[:-1]
    )
    return hashes
