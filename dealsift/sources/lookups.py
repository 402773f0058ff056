"""Key lookups on large Parquet tables, using data skipping to minimise the rows scanned."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dealsift.frames import aggregate, collect_if_small
from dealsift.functions.sql import quoted

_MAX_RANGES = 64
_BITS_PER_STEP = 10
_ROWS_PER_PAGE = 500


def write_by_key(df: DataFrame, path: str, key: str) -> None:
    """Write Parquet range-partitioned and sorted by `key`, with small pages, so readers can skip files and pages."""
    sorted_df = df.repartitionByRange(quoted(key)).sortWithinPartitions(quoted(key))
    sorted_df.write.option("parquet.page.row.count.limit", _ROWS_PER_PAGE).parquet(path)


def lookup_by_key(table: DataFrame, lookup_keys: DataFrame, key: str) -> DataFrame:
    """Return the rows of a table written by `write_by_key` whose integer key appears in `lookup_keys`.

    A bounded number of range predicates is pushed down to the scan: one per key if there are few, otherwise one per
    key bucket at the finest granularity that fits the limit. `lookup_keys` is evaluated multiple times.
    """
    key_column = quoted(key)
    non_null_keys = lookup_keys.filter(f"{key_column} IS NOT NULL")
    for shift_bits in range(0, 64, _BITS_PER_STEP):
        bucketed_keys = non_null_keys.selectExpr(
            key_column, f"shiftright(bigint({key_column}), {shift_bits}) AS _block"
        )
        ranges = collect_if_small(
            aggregate(
                bucketed_keys,
                ["_block"],
                low=f"min({key_column})",
                high=f"max({key_column})",
            ),
            _MAX_RANGES,
        )
        if ranges is not None:
            break
    predicate = " OR ".join(
        f"{key_column} BETWEEN {row['low']}L AND {row['high']}L"
        for row in ranges.to_pylist()
    )
    return table.filter(predicate or "false").join(
        lookup_keys.select(key_column), key, "left_semi"
    )
