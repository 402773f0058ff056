"""Prepare embedding tables for the vector operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from dealsift.frames import aggregate, require_columns
from dealsift.functions.sql import quoted
from dealsift.llm.texts import select_as

_VALID_VECTOR_PREDICATE = "forall(vector, x -> coalesce(abs(x) < double('inf'), false)) AND exists(vector, x -> x != 0)"


def clean_vectors(embeddings_df: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    """Return one row per non-null `id`, with `vector` nulled if it is zero or has a null or non-finite component.

    If an id has multiple valid vectors, the lexicographically smallest is kept. Single precision is preserved.
    """
    require_columns(embeddings_df, [vec_id, embedding])
    is_float32 = embeddings_df.select(quoted(embedding)).dtypes[0][1] == "array<float>"
    vectors_df = select_as(
        embeddings_df,
        id=(vec_id, "long"),
        vector=(embedding, "array<float>" if is_float32 else "array<double>"),
    )
    return aggregate(
        vectors_df.filter("id IS NOT NULL"),
        ["id"],
        vector=f"min(if({_VALID_VECTOR_PREDICATE}, vector, NULL))",
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length vectors to the rows of a float64 matrix. Runs on executors."""
    values = pc.list_flatten(vectors).to_numpy()
    return values.reshape(len(vectors), -1).astype(np.float64)


def rescale_matrix(matrix: np.ndarray, axis: int | None = 1) -> np.ndarray:
    """Scale each row, or the whole matrix, to near 1 by a power of two so squares cannot overflow. Runs on executors."""
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=axis, keepdims=True))[1])
