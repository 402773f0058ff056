"""Streaming predictions and prediction statistics for incoming descriptions.

Each micro-batch is scored as a static DataFrame, so any model works, including one too large to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dealsift.models.base import LabelModel
from dealsift.operators.predictions import (
    DEFAULT_THRESHOLD,
    ROW_SUMMARY_COLUMNS,
    compute_label_aggregates,
    merge_label_aggregates,
    predict,
)
from dealsift.sources.versions import AppendTable, SnapshotTable
from dealsift.streaming.batches import (
    RUN_ONCE,
    StreamOptions,
    start_batch_writer,
    start_incremental_aggregation,
)


def start_predictions(
    descriptions: DataFrame,
    model: LabelModel,
    output: str,
    threshold: float = DEFAULT_THRESHOLD,
    options: StreamOptions = RUN_ONCE,
) -> StreamingQuery:
    """Append the prediction summary of each non-blank description to the `AppendTable` at `output`."""
    table = AppendTable(descriptions.sparkSession, output)

    def write_batch(batch_df: DataFrame, part_number: int) -> None:
        table.append(
            predict(batch_df, model, threshold).select("row_id", *ROW_SUMMARY_COLUMNS),
            part_number,
        )

    return start_batch_writer(
        descriptions.select("row_id", "description"),
        table.parts,
        write_batch,
        options=options,
    )


def start_desk_statistics(
    descriptions: DataFrame,
    model: LabelModel,
    output: str,
    threshold: float = DEFAULT_THRESHOLD,
    options: StreamOptions = RUN_ONCE,
) -> StreamingQuery:
    """Maintain running aggregates per desk and label at `output`; read them with `desk_statistics`."""

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        return compute_label_aggregates(
            predict(batch_df, model, threshold), model.labels, ["desk"], threshold
        )

    def merge_aggregates(aggregates_df: DataFrame) -> DataFrame:
        return merge_label_aggregates(aggregates_df, ["desk"])

    return start_incremental_aggregation(
        descriptions.select("desk", "description"),
        output,
        aggregate_batch,
        merge_aggregates,
        options=options,
    )


def desk_statistics(spark: SparkSession, output: str) -> DataFrame:
    """Return the current description count, prediction count and mean, max and min confidence per desk and label."""
    aggregates_df = SnapshotTable(spark, output).read()
    return aggregates_df.selectExpr(
        "desk",
        "label",
        "total_descriptions",
        "predicted_count",
        "confidence_sum / total_descriptions AS avg_confidence",
        "max_confidence",
        "min_confidence",
    )
