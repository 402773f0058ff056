"""SQL expressions for confidence scores, ratios and per-label sums."""

from __future__ import annotations

from dealsift.functions.sql import array


def sigmoid(logit: str) -> str:
    """Convert a logit to a double-precision probability. Extreme logits saturate to exactly 0 or 1."""
    return f"(1D / (1D + exp(-double({logit}))))"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Return numerator / denominator, or 0 if the denominator is 0."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def rounded_ratio(numerator: str, denominator: str, decimals: int) -> str:
    """Return the ratio of two counts, rounded half-even; null if the denominator is 0.

    Uses integer arithmetic, so rounding ties such as 1/8 are detected exactly at any magnitude.
    """
    scaled = f"(bigint({numerator}) * {10**decimals})"
    divisor = f"nullif({denominator}, 0)"
    quotient = f"({scaled} DIV {divisor})"
    remainder = f"({scaled} % {divisor})"
    return f"(({quotient} + int(2 * {remainder} + {quotient} % 2 > {divisor})) / {10**decimals}D)"


def vector_sum(vector: str, size: int, scale: str = "1") -> str:
    """Sum `scale` * `vector` element-wise across rows. Plain sums allow partial aggregation before the shuffle."""
    return array(f"sum({scale} * {vector}[{index}])" for index in range(size))
