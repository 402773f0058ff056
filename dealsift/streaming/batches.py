"""Exactly-once handling of micro-batches."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dealsift.frames import aggregate
from dealsift.functions.sql import quoted
from dealsift.session import session_settings
from dealsift.sources.versions import SnapshotTable, Versions

# State has an entry per article and never expires, so it is kept on disk rather than on the heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_STARTING = threading.Lock()


@dataclass(frozen=True)
class StreamOptions:
    """Trigger and state store options for a streaming job.

    `every` is the trigger interval, such as "1 minute". Without it, the job processes the available data and stops.
    `state_partitions` defaults to the session's shuffle partitions; it cannot change after the first start, and each
    partition adds overhead to every batch.
    """

    every: str | None = None
    state_partitions: int | None = None


RUN_ONCE = StreamOptions()


def start_batch_writer(
    stream_df: DataFrame,
    parts: Versions,
    write_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    options: StreamOptions = RUN_ONCE,
) -> StreamingQuery:
    """Start a query that calls `write_batch` with each micro-batch and its 1-based part number.

    After a restart, Spark may replay the last batch. If its part is already committed, it runs only to restore state.
    """

    def write_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id < parts.last_number:
            batch_df.write.format("noop").mode("append").save()
        else:
            write_batch(batch_df, batch_id + 1)

    writer = stream_df.writeStream.foreachBatch(write_batch_once).outputMode(
        output_mode
    )
    writer = (
        writer.trigger(processingTime=options.every)
        if options.every
        else writer.trigger(availableNow=True)
    )
    with _override_state_settings(stream_df.sparkSession, options):
        return writer.option("checkpointLocation", f"{parts.root}/progress").start()


def start_incremental_aggregation(
    stream_df: DataFrame,
    output: str,
    aggregate_batch: Callable[[DataFrame], DataFrame],
    merge_aggregates: Callable[[DataFrame], DataFrame],
    output_mode: str = "append",
    options: StreamOptions = RUN_ONCE,
) -> StreamingQuery:
    """Maintain running aggregates in the `SnapshotTable` at `output`.

    `aggregate_batch` computes a batch's partial aggregates, and `merge_aggregates` combines them with the stored ones.
    """
    totals_table = SnapshotTable(stream_df.sparkSession, output)

    def write_batch(batch_df: DataFrame, part_number: int) -> None:
        partial_df = aggregate_batch(batch_df)
        totals_table.replace(
            (
                merge_aggregates(partial_df.unionByName(totals_table.read()))
                if totals_table.parts.folders
                else partial_df
            ),
            part_number,
        )

    return start_batch_writer(
        stream_df, totals_table.parts, write_batch, output_mode, options
    )


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Emit one row per key, in the batch where it first appears, however late duplicates arrive. Requires update mode.

    Unlike a streaming `dropDuplicates`, an aggregation combines duplicates before the shuffle, so a hot key does not
    overload a single task. A key is new if its earliest and latest batch timestamps are equal.
    """
    first_value_exprs = {
        name: f"first({quoted(name)})" for name in stream_df.columns if name != key
    }
    timestamped_df = stream_df.selectExpr("*", "current_timestamp() AS _batch_time")
    aggregated_df = aggregate(
        timestamped_df,
        [key],
        **first_value_exprs,
        _is_new="min(_batch_time) = max(_batch_time)",
    )
    return aggregated_df.filter("_is_new").drop("_is_new")


@contextmanager
def _override_state_settings(
    spark: SparkSession, options: StreamOptions
) -> Iterator[None]:
    """Override the session's settings only while a query starts; the query keeps its own copy of them."""
    with _STARTING:
        overrides = {
            name: spark.conf.get(name, default)
            for name, default in _STATE_DEFAULTS.items()
        }
        if options.state_partitions:
            overrides["spark.sql.shuffle.partitions"] = str(options.state_partitions)
        with session_settings(spark, overrides):
            yield
