"""Skew-resistant group aggregates and running totals in plain Spark SQL that spread each group across tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from dealsift.frames import aggregate, with_expressions

_NUM_SALT_BUCKETS = 256
_RANGE_BITS = 14


def with_group_aggregates(
    df: DataFrame, key: str, salt_by: str, **aggs: tuple[str, str]
) -> DataFrame:
    """Add aggregate columns per non-null key, given as {name: (function, expression)}. Supports min, max and sum.

    Each group is salted by a hash of `salt_by`. The final aggregation combines only one partial result per salt, and
    is joined back to the rows on key and salt.
    """
    salted_df = df.selectExpr(
        "*", f"pmod(xxhash64({salt_by}), {_NUM_SALT_BUCKETS}) AS _salt"
    )
    partial_exprs = {
        name: f"{function}({expression})"
        for name, (function, expression) in aggs.items()
    }
    final_exprs = {
        name: f"{function}({name}) OVER (PARTITION BY {key})"
        for name, (function, _) in aggs.items()
    }
    aggregated_df = with_expressions(
        aggregate(salted_df, [key, "_salt"], **partial_exprs), final_exprs
    )
    return salted_df.join(aggregated_df, [key, "_salt"]).select(*df.columns, *aggs)


def with_offsets(
    df: DataFrame, amount: str, order_by: Sequence[str], key: str = "0"
) -> DataFrame:
    """Add an `offset` column: the sum of `amount` over the preceding rows with the same non-null key.

    The first column of `order_by` must be a 64-bit hash. Its range is split into equal-width buckets; each bucket is
    sorted independently, and only the bucket totals are accumulated in a single task.
    """
    window_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    bucketed_df = df.selectExpr(
        "*",
        f"{key} AS _key",
        f"shiftright({order_by[0]}, {64 - _RANGE_BITS}) AS _range",
    )
    offsets_df = aggregate(
        bucketed_df, ["_key", "_range"], _total=f"sum({amount})"
    ).selectExpr(
        "_key",
        "_range",
        f"coalesce(sum(_total) OVER (PARTITION BY _key ORDER BY _range {window_frame}), 0) AS _base",
    )
    local_offset = f"sum({amount}) OVER (PARTITION BY _key, _range ORDER BY {', '.join(order_by)} {window_frame})"
    return bucketed_df.join(offsets_df, ["_key", "_range"]).selectExpr(
        *df.columns, f"_base + coalesce({local_offset}, 0) AS offset"
    )
