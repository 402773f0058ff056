"""Conversions between Spark columns, Arrow batches and NumPy matrices."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def make_arrow_udf(
    kernel: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap a function over Arrow arrays as a UDF.

    If the result may be used in a filter, add it with `dealsift.frames.evaluate_once` or Catalyst evaluates it twice.
    """
    return F.arrow_udf(kernel, return_type)


def to_matrix(list_array: pa.Array, width: int) -> np.ndarray:
    """Convert an Arrow list array to a NumPy matrix. Every list must have `width` elements."""
    return (
        list_array.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(list_array), width)
    )


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a NumPy matrix to an Arrow list array with one list per row."""
    num_rows, width = matrix.shape
    return pa.ListArray.from_arrays(np.arange(num_rows + 1) * width, matrix.ravel())
