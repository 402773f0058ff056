"""Prediction jobs for description batches, uploaded files, individual texts and the current predictions table."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from dealsift.frames import aggregate, create_report_df
from dealsift.jobs.concurrency import run_concurrently
from dealsift.models.base import LabelModel
from dealsift.operators import predictions, uploads
from dealsift.operators.predictions import DEFAULT_THRESHOLD, ROW_SUMMARY_COLUMNS
from dealsift.sources.storage import staged, write_table
from dealsift.sources.versions import UpsertTable, Versions

log = logging.getLogger(__name__)


def default_output(run_time: datetime) -> str:
    """Return the default timestamped output name for a run."""
    return f"predictions_{run_time:%Y%m%d_%H%M%S}"


def predict_descriptions(
    descriptions: DataFrame,
    model: LabelModel,
    output: str | None = None,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Score non-blank descriptions, write Predictions, Summary_Statistics and Model_Info, and return Predictions.

    The texts are scored once. The other two tables are derived from the stored confidences.
    """
    spark = descriptions.sparkSession
    run_time = datetime.now()
    input_metrics = Observation()
    run_metrics = Observation()
    observed = descriptions.observe(input_metrics, F.expr("count(*) AS total"))
    wide_df = predictions.predict_wide(observed, model, threshold).observe(
        run_metrics,
        F.expr("count(*) AS processed"),
        F.expr("bround(avg(total_predicted_labels), 1) AS mean_labels"),
        F.expr("bround(avg(avg_confidence), 3) AS mean_confidence"),
    )
    with Versions(spark, output or default_output(run_time)).new() as folder:
        predictions_df = write_table(wide_df, f"{folder}/Predictions.parquet")
        counts = create_report_df(spark, [run_metrics.get], "processed bigint")
        reports = {
            "Summary_Statistics": _compute_statistics(predictions_df, model, threshold),
            "Model_Info": predictions.run_info(counts, model, threshold, run_time),
        }
        _write_reports(reports, folder)
    removed_count = input_metrics.get["total"] - run_metrics.get["processed"]
    log.info(
        "Predictions are in %s: %s; %d blank rows removed",
        folder,
        run_metrics.get,
        removed_count,
    )
    return predictions_df


def predict_uploads(
    files: DataFrame,
    model: LabelModel,
    output: str | None = None,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Score the records of uploaded files like `predict_descriptions`, with statistics and run metadata per file.

    Invalid files do not fail the job. The Files table lists each file's status and detected columns.
    """
    spark = files.sparkSession
    run_time = datetime.now()
    with Versions(spark, output or default_output(run_time)).new() as folder:
        predictions_df, statuses = store_upload_predictions(
            files, model, threshold, folder
        )
        accepted = statuses.filter("status = 'ok'").selectExpr("file_id", "0 AS scored")
        counts = aggregate(
            accepted.union(predictions_df.selectExpr("file_id", "1")),
            ["file_id"],
            processed="sum(scored)",
        )
        reports = {
            "Summary_Statistics": _compute_statistics(
                predictions_df, model, threshold, ["file_id"]
            ),
            "Model_Info": predictions.run_info(counts, model, threshold, run_time),
        }
        _write_reports(reports, folder)
    return predictions_df


def store_upload_predictions(
    files: DataFrame, model: LabelModel, threshold: float, folder: str
) -> list[DataFrame]:
    """Parse each upload once, write the Predictions and Files tables to `folder` and return them."""
    metrics = Observation()
    with staged(files.sparkSession, uploads.parse_files(files), "uploads") as parsed:
        wide_df = predictions.predict_wide(
            uploads.extract_records(parsed, "cells"), model, threshold
        )
        statuses = uploads.validate_files(parsed).observe(
            metrics, F.expr("count_if(status != 'ok') AS refused")
        )
        tables = _write_reports({"Predictions": wide_df, "Files": statuses}, folder)
    if metrics.get["refused"]:
        log.warning(
            "%d files were refused; see %s/Files.parquet",
            metrics.get["refused"],
            folder,
        )
    return tables


def predict_texts(
    spark: SparkSession,
    model: LabelModel,
    texts: str | Sequence[str],
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Score one or more texts and return a nested prediction record for each, with its input index as text_no."""
    indexed_texts = enumerate([texts] if isinstance(texts, str) else texts)
    rows = [{"text_no": index, "description": text} for index, text in indexed_texts]
    scored = model.with_logits(
        create_report_df(spark, rows, "text_no int, description string"), "description"
    )
    predictions_df = predictions.with_predictions(scored, model.labels, threshold)
    return predictions.to_nested_format(predictions_df, model.labels, "text_no")


def current_predictions(spark: SparkSession, output: str) -> UpsertTable:
    """Return the table of predictions for each item's latest submission. Null timestamps sort as oldest."""
    return UpsertTable(spark, output, "item_id", ["submitted_at", "row_id"])


def upsert_predictions(
    batch: DataFrame,
    model: LabelModel,
    table: UpsertTable,
    threshold: float = DEFAULT_THRESHOLD,
) -> None:
    """Score a batch of submissions and upsert it into `current_predictions`. Blank descriptions are skipped."""
    scored = predictions.predict(batch, model, threshold)
    table.upsert(
        scored.select("item_id", "row_id", "submitted_at", *ROW_SUMMARY_COLUMNS)
    )


def _compute_statistics(
    wide_df: DataFrame, model: LabelModel, threshold: float, keys: Sequence[str] = ()
) -> DataFrame:
    confidences = predictions.with_confidences_from_wide(wide_df, model.labels)
    return predictions.format_label_statistics(
        predictions.compute_label_aggregates(
            confidences, model.labels, keys, threshold
        ),
        keys,
    )


def _write_reports(tables: Mapping[str, DataFrame], folder: str) -> list[DataFrame]:
    spark = next(iter(tables.values())).sparkSession
    return run_concurrently(
        spark,
        *(
            partial(write_table, table, f"{folder}/{name}.parquet")
            for name, table in tables.items()
        ),
    )
