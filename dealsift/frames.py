"""Shared DataFrame utilities."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dealsift.functions.sql import quoted

MAX_BROADCAST_KEYS = 1_000_000
_SPLIT_BYTES = 128 << 20


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def has_columns(df: DataFrame, columns: Iterable[str]) -> bool:
    """Return whether all columns exist. Matching is case-insensitive, as in Spark."""
    return {name.lower() for name in columns} <= {name.lower() for name in df.columns}


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise `MissingColumnsError`, listing the available columns, if any required column is missing."""
    missing = [name for name in columns if not has_columns(df, [name])]
    if missing:
        raise MissingColumnsError(
            f"The input lacks the columns {missing}. Available columns: {df.columns}"
        )


def with_expressions(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns, given as {name: SQL expression}, in one projection."""
    return df.withColumns(
        {name: F.expr(expression) for name, expression in expressions.items()}
    )


def evaluate_once(input_df: DataFrame, **expressions: Column | str) -> DataFrame:
    """Add or replace expensive columns so that each is evaluated once per row.

    Catalyst inlines a plain projection into downstream filters and array lambdas, where it would run once per
    element. It may also collapse projections into a method too large for the JVM to compile. Wrapping the expressions
    in a generator prevents both, while still allowing predicate pushdown on the other columns.
    """
    fields = (
        (F.expr(expr) if isinstance(expr, str) else expr).alias(name)
        for name, expr in expressions.items()
    )
    replaced_columns = [
        quoted(name) for name in expressions if has_columns(input_df, [name])
    ]
    passthrough_columns = (
        F.expr(f"* EXCEPT ({', '.join(replaced_columns)})") if replaced_columns else "*"
    )
    return input_df.select(passthrough_columns, F.inline(F.array(F.struct(*fields))))


def aggregate(input_df: DataFrame, keys: Sequence[str], **aggregates: str) -> DataFrame:
    """Group by the key columns and compute aggregates given as {name: SQL expression}."""
    return input_df.groupBy(*keys).agg(
        *(F.expr(f"{expr} AS {quoted(name)}") for name, expr in aggregates.items())
    )


def with_global_aggregates(report_df: DataFrame, **aggs: str) -> DataFrame:
    """Add global aggregates to each row. Use only for reports whose size does not grow with the data."""
    return aggregate(report_df, [], _rows="collect_list(struct(*))", **aggs).selectExpr(
        "inline(_rows)", *aggs
    )


def collect_if_small(
    df: DataFrame, max_rows: int, max_bytes: int = 64 << 20
) -> pa.Table | None:
    """Collect to an Arrow table, or return None if either limit is exceeded. Fetches at most `max_rows` + 1 rows."""
    table = df.limit(max_rows + 1).toArrow()
    return table if table.num_rows <= max_rows and table.nbytes <= max_bytes else None


def create_report_df(
    spark: SparkSession, rows: Sequence[Mapping[str, object]], schema: str
) -> DataFrame:
    """Create a small DataFrame from rows computed on the driver. Keys not in the schema are ignored."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct_type)), struct_type
    )


def count_input_files(df: DataFrame) -> int:
    """Count the DataFrame's input files without fetching each path from the JVM."""
    return len(df._jdf.inputFiles())


def compute_task_count(
    spark: SparkSession, total_size: float, min_per_task: int, max_per_task: int
) -> int:
    """Return the task count for a workload: one per core, adjusted if tasks would be too small or too large."""
    parallelism = spark.sparkContext.defaultParallelism
    return max(
        min(math.ceil(total_size / min_per_task), parallelism),
        math.ceil(total_size / max_per_task),
        1,
    )


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition an input of a few small files to parallelise expensive per-row work.

    Large files are already split by the scan, so they are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if not 0 < count_input_files(df) < parallelism:
        return df
    size_bytes = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return (
        df.repartition(parallelism) if size_bytes < parallelism * _SPLIT_BYTES else df
    )


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_KEYS) -> DataFrame:
    """Add a broadcast hint if `df` has at most `max_rows` rows. Runs a count, so it should be narrow and cheap to reread.

    Broadcasting filters the other join side at the scan without shuffling its text. Larger inputs use a shuffle join.
    """
    row_count = df.count()
    return df if row_count > max_rows else F.broadcast(df if row_count else df.limit(0))


def filter_by_keys(df: DataFrame, keys_df: DataFrame, *join_keys: str) -> DataFrame:
    """Left semi join to `keys_df` on a few fixed-width key columns, using `broadcast_if_small`."""
    matched_df = df.join(
        broadcast_if_small(keys_df.select(*map(quoted, join_keys))),
        list(join_keys),
        "left_semi",
    )
    return matched_df.select(*map(quoted, df.columns))


def get_latest_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the latest row per key by `order_by` (nulls lowest). Map-side aggregation limits skew from hot keys."""
    columns, sort_columns = (
        ", ".join(map(quoted, names)) for names in (df.columns, order_by)
    )
    return aggregate(
        df, [key], _winner=f"max_by(struct({columns}), struct({sort_columns}))"
    ).select("_winner.*")
