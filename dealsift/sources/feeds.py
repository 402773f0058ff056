"""Streaming Parquet sources for the input tables."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from dealsift.frames import count_input_files, compute_task_count
from dealsift.sources import storage
from dealsift.sources.tables import SCHEMAS, load_table, table_path

_STAGED_FILE_BYTES = (1 << 20, 128 << 20)

# By default Spark skips files modified more than a week before the newest one, which could drop late-arriving files.
_MAX_FILE_AGE = "36500d"


def read_feed(
    spark: SparkSession, input_dir: str, table_name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the files arriving in a directory, using the declared schema of the given input table."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
    )
    return reader.parquet(input_dir)


@contextmanager
def replayed(
    spark: SparkSession, data_dir: str, table_name: str, num_batches: int = 3
) -> Iterator[DataFrame]:
    """Yield a stored table as a stream of micro-batches, to backfill a streaming job within the context.

    A table with enough files is streamed in place. Otherwise it is first repartitioned into a temporary copy.
    """
    path = table_path(data_dir, table_name)
    df = load_table(spark, data_dir, table_name)
    num_files = count_input_files(df)
    if num_files >= num_batches:
        yield read_feed(spark, path, table_name, num_files // num_batches)
        return
    files_per_batch = compute_task_count(
        spark, storage.size_in_bytes(spark, path) / num_batches, *_STAGED_FILE_BYTES
    )
    with storage.scratch_folder(spark, f"{table_name}-feed") as staging_dir:
        df.repartition(num_batches * files_per_batch).write.parquet(staging_dir)
        yield read_feed(spark, staging_dir, table_name, files_per_batch)
