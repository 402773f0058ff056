"""Deterministic train/validation split with an exact validation size and no sort or shuffle of the rows."""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame

from dealsift.frames import aggregate
from dealsift.functions.sql import quoted

log = logging.getLogger(__name__)

VALIDATION_SHARE = 0.2
SEED = 42

_BITS_PER_PASS = 8


@dataclass(frozen=True)
class Split:
    """A DataFrame with a `split` column, plus the training and validation row counts."""

    rows: DataFrame
    train_rows: int
    validation_rows: int


def split_rows(
    df: DataFrame,
    key: str,
    share: float = VALIDATION_SHARE,
    seed: int = SEED,
    labelled: str = "true",
) -> Split:
    """Assign exactly ceil(share * n) of the n labelled rows to 'validation' and the remainder to 'train'.

    All other rows are marked 'unlabelled'. Each row's unique key is hashed and the lowest hashes are held out, so the
    split depends only on the keys and seed, not on input order or partitioning, and is stable across task retries.
    """
    if not 0 < share < 1:
        raise ValueError(f"The validation share must lie between 0 and 1, not {share}")
    hash_expr = f"xxhash64({seed}, {quoted(key)})"
    hashes = df.filter(labelled).selectExpr(f"{hash_expr} AS draw").persist()
    try:
        histogram = _histogram(hashes, -(1 << 63), (1 << 63) - 1)
        total = int(histogram["rows"].sum())
        validation_count = math.ceil(Fraction(str(share)) * total)
        cutoff = _nth_lowest(hashes, histogram, validation_count) if total else 0
    finally:
        hashes.unpersist()
    log.info(
        "Split into %d training and %d validation rows",
        total - validation_count,
        validation_count,
    )
    split_expr = f"if({labelled}, if({hash_expr} <= {cutoff}L, 'validation', 'train'), 'unlabelled') AS split"
    return Split(
        df.selectExpr("*", split_expr), total - validation_count, validation_count
    )


def _nth_lowest(hashes: DataFrame, histogram: dict[str, np.ndarray], rank: int) -> int:
    """Find the hash at 1-based `rank` by subdividing its bucket until it is the bucket's minimum or maximum."""
    while True:
        cumulative_counts = histogram["rows"].cumsum()
        bucket = np.searchsorted(cumulative_counts, rank)
        row_count, low, high = (
            int(histogram[name][bucket]) for name in ("rows", "low", "high")
        )
        rank -= int(cumulative_counts[bucket]) - row_count
        if rank in (1, row_count) or low == high:
            return low if rank == 1 else high
        histogram = _histogram(hashes, low, high)


def _histogram(hashes: DataFrame, low: int, high: int) -> dict[str, np.ndarray]:
    """Return the row count and min/max hash of up to 257 equal-width buckets over [low, high], in ascending order."""
    shift = max((high - low).bit_length() - _BITS_PER_PASS, 0)
    binned = hashes.filter(f"draw BETWEEN {low}L AND {high}L").selectExpr(
        "draw", f"shiftright(draw, {shift}) AS bucket"
    )
    table = (
        aggregate(
            binned, ["bucket"], rows="count(*)", low="min(draw)", high="max(draw)"
        )
        .toArrow()
        .sort_by("low")
    )
    return {name: table[name].to_numpy() for name in ("rows", "low", "high")}
