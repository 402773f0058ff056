"""Staging tables in the cluster's shared storage. They truncate lineage and survive executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from dealsift.llm.texts import CHUNK_BYTES
from dealsift.session import session_settings
from dealsift.sources.storage import scratch_folder


def low_resource_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit the Arrow batch size and clean up shuffle files as soon as each query finishes."""
    settings = {
        "spark.sql.execution.arrow.maxBytesPerBatch": str(CHUNK_BYTES),
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    }
    return session_settings(spark, settings)


class Workspace:
    """Manages the staging tables for a single operator run."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._paths = (f"{folder}/{table_id}" for table_id in count())

    def table(self, df: DataFrame) -> DataFrame:
        """Materialise `df` as Parquet and read it back, giving the join planner accurate size statistics."""
        path = next(self._paths)
        with low_resource_settings(self._spark):
            df.write.parquet(path, compression="zstd")
        return self._spark.read.schema(df.schema).parquet(path)


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[Workspace]:
    """Yield a workspace whose tables are deleted on exit. Call `checkpoint()` on any result needed afterwards."""
    with scratch_folder(spark, purpose) as folder:
        yield Workspace(spark, folder)
