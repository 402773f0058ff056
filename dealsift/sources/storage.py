"""Utilities for directories, small files and staging tables on the cluster's shared file system."""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
MAX_FILE_BYTES = 1 << 30


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors.

    Only a local session may fall back to a temporary directory, which is deleted on process exit.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="dealsift-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_folder(spark)}/dealsift/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Yield a unique scratch directory path and delete it on exit."""
    scratch_dir = new_scratch_path(spark, prefix)
    try:
        yield scratch_dir
    finally:
        file_system, path = resolve_hadoop_path(spark, scratch_dir)
        file_system.delete(path, True)


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop FileSystem and Path objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Check whether any path matches a glob pattern."""
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    return bool(file_system.globStatus(hadoop_path))


def list_folders_containing(
    spark: SparkSession, parent_dir: str, file_name: str
) -> list[str]:
    """Return the sorted names of the immediate subdirectories of `parent_dir` that contain `file_name`."""
    file_system, pattern = resolve_hadoop_path(
        spark, re.sub(r"[*?\[\]{}]", r"\\\g<0>", parent_dir) + f"/*/{file_name}"
    )
    return sorted(
        status.getPath().getParent().getName()
        for status in file_system.globStatus(pattern) or []
    )


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, creating parent directories as needed. Fails if the file exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(content)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a config or model file of at most `MAX_FILE_BYTES`."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if file_system.getFileStatus(hadoop_path).getLen() > MAX_FILE_BYTES:
        raise ValueError(f"{path} is larger than {MAX_FILE_BYTES} bytes")
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_table(df: DataFrame, path: str, **options: str | int) -> DataFrame:
    """Write a new Parquet table and read it back, so downstream actions do not recompute `df`."""
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def staged(spark: SparkSession, df: DataFrame, prefix: str) -> Iterator[DataFrame]:
    """Materialise `df` as a temporary Parquet table, read it back with `spark`, and delete it on exit.

    This avoids recomputation and gives the optimizer size statistics for join planning.
    """
    with scratch_folder(spark, prefix) as staging_dir:
        df.write.parquet(staging_dir)
        yield spark.read.schema(df.schema).parquet(staging_dir)


def write_table_with_count(
    df: DataFrame, path: str, **options: str | int
) -> tuple[DataFrame, int]:
    """Call `write_table` and also return the row count observed during the write."""
    observation = Observation()
    written_df = write_table(
        df.observe(observation, F.expr("count(*) AS written")), path, **options
    )
    return written_df, observation.get["written"]
