"""Checkpoint expensive results from within tasks, because Spark discards all output of an incomplete write."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dealsift.sources.shared_files import qualify_path, open_file, publish_file
from dealsift.sources.storage import exists
from dealsift.sources.versions import Versions


class Journal:
    """Manages one checkpoint directory for each table part being written. Parts are numbered from 1."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._versions = Versions(spark, root)

    @contextmanager
    def folder_for(self, part_no: int) -> Iterator[str]:
        """Yield the URI of a new directory for `load_or_compute`. It is kept on failure and deleted on success."""
        with self._versions.new(part_no) as checkpoint_dir:
            uri = qualify_path(self._spark, checkpoint_dir)
        yield uri
        self._versions.keep_only()

    def left_over(self, part_no: int, schema: StructType) -> DataFrame | None:
        """Return the results an interrupted run checkpointed for this part, or None if there was no such run."""
        checkpoint_dir = self._versions.folders.get(part_no)
        return (
            self._spark.read.schema(schema).parquet(checkpoint_dir)
            if checkpoint_dir
            else None
        )

    def is_writable(self) -> bool:
        """Check whether tasks can write to the journal. Some stores are only accessible to Spark's own writers."""

        def write_probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            with suppress(OSError, pa.ArrowException), publish_file(probe_uri):
                pass
            yield from batches

        with self.folder_for(0) as checkpoint_dir:
            probe_uri = f"{checkpoint_dir}/_probe"
            self._spark.range(1, numPartitions=1).mapInArrow(
                write_probe, "id bigint"
            ).collect()
            return exists(self._spark, probe_uri)


def load_or_compute(
    checkpoint_dir: str, keys: pa.RecordBatch, compute: Callable[[], pa.Table]
) -> pa.Table:
    """Load the checkpointed result for exactly these keys, or compute and save it. Runs inside a task."""
    uri = f"{checkpoint_dir}/{hashlib.sha256(repr(keys.to_pydict()).encode()).hexdigest()}.parquet"
    with suppress(FileNotFoundError), open_file(uri) as stream:
        return pq.ParquetFile(stream).read()
    result = compute()
    with publish_file(uri) as stream:
        pq.write_table(result, stream)
    return result
