"""Backfills: each query replays entire stored tables through a streaming job and returns its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealsift.models.store import load_latest_model
from dealsift.plans.inputs import load_answers
from dealsift.sources.feeds import replayed
from dealsift.sources.storage import size_in_bytes, new_scratch_path
from dealsift.sources.tables import load_rules, table_path
from dealsift.sources.versions import AppendTable, SnapshotTable
from dealsift.streaming import predictions, triage
from dealsift.streaming.batches import StreamOptions

_INPUT_BYTES_PER_STATE_PARTITION = 2 << 30


def stream_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triage articles as they arrive, deduplicating repeated deliveries."""
    answers = load_answers(spark, data_dir)
    rules = load_rules(spark, data_dir)
    output_path = new_scratch_path(spark, "triage")
    options = _build_stream_options(spark, data_dir, "articles")
    with replayed(spark, data_dir, "articles") as articles:
        triage.start_triage(
            articles, answers, rules, output_path, options
        ).awaitTermination()
    return AppendTable(spark, output_path).read()


def stream_verdict_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count articles per verdict and topic, updating the counts as retries and corrections arrive."""
    output_path = new_scratch_path(spark, "verdict-counts")
    with replayed(spark, data_dir, "model_replies") as calls:
        triage.start_verdict_counts(calls, output_path).awaitTermination()
    return SnapshotTable(spark, output_path).read()


def stream_technology_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count articles per week and technology, assigning late arrivals to their event-time week."""
    rules = load_rules(spark, data_dir)
    output_path = new_scratch_path(spark, "technology-counts")
    options = _build_stream_options(spark, data_dir, "articles")
    with replayed(spark, data_dir, "articles") as articles:
        triage.start_technology_counts(
            articles, rules, output_path, options
        ).awaitTermination()
    return SnapshotTable(spark, output_path).read()


def stream_reply_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure verdict latency per article and identify articles with no verdict within a day."""
    output_path = new_scratch_path(spark, "reply-delays")
    options = _build_stream_options(spark, data_dir, "articles")
    with replayed(spark, data_dir, "articles") as articles, replayed(
        spark, data_dir, "model_replies"
    ) as calls:
        triage.start_reply_matching(
            articles, calls, output_path, options=options
        ).awaitTermination()
    return triage.reply_delays(spark, output_path)


def stream_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score descriptions with the latest model as they arrive."""
    model = load_latest_model(spark, data_dir)
    output_path = new_scratch_path(spark, "predictions")
    with replayed(spark, data_dir, "new_descriptions") as descriptions:
        predictions.start_predictions(
            descriptions, model, output_path
        ).awaitTermination()
    return AppendTable(spark, output_path).read()


def stream_label_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running prediction statistics per desk and label."""
    model = load_latest_model(spark, data_dir)
    output_path = new_scratch_path(spark, "desk-statistics")
    with replayed(spark, data_dir, "new_descriptions") as descriptions:
        predictions.start_desk_statistics(
            descriptions, model, output_path
        ).awaitTermination()
    return predictions.desk_statistics(spark, output_path)


def _build_stream_options(
    spark: SparkSession, data_dir: str, table: str
) -> StreamOptions:
    """Scale state partitions to the size of the table whose keys are held in state, with at least one per core."""
    partitions_by_size = (
        size_in_bytes(spark, table_path(data_dir, table))
        // _INPUT_BYTES_PER_STATE_PARTITION
    )
    return StreamOptions(
        state_partitions=max(partitions_by_size, spark.sparkContext.defaultParallelism)
    )
