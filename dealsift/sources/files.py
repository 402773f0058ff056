"""Read CSV, Parquet and Excel files and write CSV and Parquet, choosing the format by file extension."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dealsift.frames import aggregate, count_input_files, with_expressions
from dealsift.functions.cells import missing_as_null
from dealsift.functions.sql import quoted
from dealsift.sources.excel import read_first_sheet
from dealsift.sources.storage import staged

# Standard CSV: quotes are doubled, backslashes are literal, whitespace is preserved and timestamps keep microseconds.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX"
# Spark reads both empty fields and `nullValue` as null. The latter defaults to "", so a sentinel keeps empty strings.
_SENTINEL_VALUE = uuid.uuid4().hex

# Multiline CSV is not splittable (one task reads each file), so keep the files small.
_RECORDS_PER_CSV_FILE = 200_000
_MIN_PART_BYTES = 1 << 20
_READABLE_EXTENSIONS = (".csv", ".parquet", ".xlsx")
# Up to this many input files, broadcast the per-split row offsets to avoid shuffling the records.
_MAX_BROADCAST_FILES = 100_000


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with a header. Strings round-trip unchanged through `read_csv`."""
    options = {
        "lineSep": "\n",
        "timestampFormat": _TIMESTAMP_FORMAT,
        "maxRecordsPerFile": _RECORDS_PER_CSV_FILE,
    }
    df.write.options(**_CSV_OPTIONS, **options).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read CSV files, validating the header against `schema`. Without a schema, all columns are strings.

    Unquoted empty fields are read as null and quoted ones as empty strings.
    """
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine="true", nullValue=_SENTINEL_VALUE
    )
    return (
        reader.schema(schema).option("enforceSchema", "false") if schema else reader
    ).csv(path)


def read_file(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a *.csv or *.parquet file or directory, or the first sheet of an *.xlsx workbook as strings."""
    extension = _validate_extension(path, _READABLE_EXTENSIONS)
    if extension == ".csv":
        return read_csv(spark, path, schema)
    if extension == ".xlsx":
        return read_first_sheet(spark, path)
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)


@contextmanager
def numbered_records(spark: SparkSession, path: str) -> Iterator[DataFrame]:
    """Yield the output of `read_file` plus a 1-based `row_no` that runs across files in name order.

    An existing row_no column is renamed to input_row_no. Records are staged with their position in the input split,
    so only the split sizes need a cumulative sum. The result is only valid within the context.
    """
    if _validate_extension(path, _READABLE_EXTENSIONS) == ".xlsx":
        rows = read_first_sheet(spark, path, "struct(path, 0L) AS _split")
    else:
        rows = read_file(spark, path).selectExpr(
            "*", "struct(_metadata.file_path, _metadata.file_block_start) AS _split"
        )
    rows = rows.withColumnRenamed("row_no", "input_row_no")
    with staged(
        spark,
        rows.selectExpr("*", "monotonically_increasing_id() AS _place"),
        "records",
    ) as staged_rows:
        splits = aggregate(
            staged_rows, ["_split"], first="min(_place)", size="count(*)"
        )
        # Spark reports URL-encoded paths, which would sort differently unless decoded.
        order_by = (
            "coalesce(try_url_decode(replace(name, '+', '%2B')), name), name, start"
        )
        offsets = splits.select("*", "_split.*").toDF(*splits.columns, "name", "start")
        offsets = offsets.selectExpr(
            "_split",
            f"sum(size) OVER (ORDER BY {order_by}) - size - first + 1 AS _shift",
        )
        if count_input_files(rows) <= _MAX_BROADCAST_FILES:
            offsets = F.broadcast(offsets)
        # Every split has an offset, but a left join lets the optimizer drop the join when row_no is unused.
        rows_with_offsets = staged_rows.join(offsets, "_split", "left")
        yield rows_with_offsets.selectExpr(
            *map(quoted, rows.columns[:-1]), "_place + _shift AS row_no"
        )


def sort_by_row_number(
    rows: DataFrame, column: str, total: int, size: int
) -> DataFrame:
    """Sort `total` rows occupying `size` bytes by a 1-based row number column, avoiding the sampling pass of `orderBy`.

    Uses one range per shuffle partition: fewer if they would be tiny, more if they would exceed the CSV record limit.
    """
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(
        min(shuffle_partitions, math.ceil(size / _MIN_PART_BYTES)),
        math.ceil(total / _RECORDS_PER_CSV_FILE),
    )
    partition_id = F.expr(
        f"int(({quoted(column)} - 1) DIV {math.ceil(total / num_partitions)})"
    )
    return rows.repartitionById(num_partitions, partition_id).sortWithinPartitions(
        quoted(column)
    )


def write_file(df: DataFrame, path: str) -> None:
    """Write to a new *.csv or *.parquet directory. For CSV, arrays, maps and structs are serialised as JSON."""
    if _validate_extension(path, (".csv", ".parquet")) == ".csv":
        nested_columns = [
            name
            for name, dtype in df.dtypes
            if dtype.startswith(("array", "map", "struct"))
        ]
        write_csv(
            with_expressions(
                df, {name: f"to_json({quoted(name)})" for name in nested_columns}
            ),
            path,
        )
    else:
        df.write.parquet(path)


def normalise_missing_values(df: DataFrame) -> DataFrame:
    """Replace missing-value markers such as 'N/A' with null in every string column."""
    columns = [(quoted(name), dtype) for name, dtype in df.dtypes]
    return df.selectExpr(
        *(
            f"{missing_as_null(name)} AS {name}" if dtype == "string" else name
            for name, dtype in columns
        )
    )


def _validate_extension(path: str, supported: tuple[str, ...]) -> str:
    extension = PurePosixPath(path).suffix
    if extension not in supported:
        raise ValueError(
            f"Unsupported file type: {path} does not end in {' or '.join(supported)}"
        )
    return extension
