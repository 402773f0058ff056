"""Build the training file from workbooks or the master tracker, and load it back into Spark."""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dealsift.frames import MissingColumnsError, require_columns
from dealsift.functions.sql import literal, quoted
from dealsift.jobs.concurrency import run_concurrently
from dealsift.operators import workbooks
from dealsift.operators.tracker import normalise_tracker, prepare_ticks
from dealsift.sources import files, storage
from dealsift.sources.excel import read_sheet_rows
from dealsift.sources.versions import Versions
from dealsift.taxonomy import LABELS

log = logging.getLogger(__name__)

TRAINING_FILE = "training_data.csv"
_MANIFEST_FILE = "manifest.json"


class CorruptTrainingFileError(ValueError):
    """Raised when the training file's row count does not match its manifest."""


def prepare_file(
    spark: SparkSession, path: str, output: str, strict: bool = True
) -> None:
    """Write the training file from a tracker table (*.csv, *.parquet) or from workbooks (*.xlsx, globs supported).

    If `strict` is false, a tracker table may be missing tick columns.
    """
    if not path.endswith(".xlsx"):
        export_training_file(files.read_file(spark, path), output, strict)
        return
    with storage.staged(
        spark, read_sheet_rows(spark, path), "sheet-rows"
    ) as sheet_rows:
        checks = workbooks.validate_headings(sheet_rows)
        if checks.filter("size(absent_ticks) = 0").isEmpty():
            raise MissingColumnsError(
                f"No workbook at {path} has all tick headings; for example: {checks.first()}"
            )
        prepare_workbooks(sheet_rows, output)


def export_training_file(tracker: DataFrame, output: str, strict: bool = True) -> None:
    """Write every tracker row with 0/1 ticks and the three tick lists as CSV, replacing any previous export."""
    prepared = prepare_ticks(normalise_tracker(tracker), strict)
    with Versions(tracker.sparkSession, output).new() as folder:
        _write_training_file(prepared, folder)


def prepare_workbooks(
    sheet_rows: DataFrame,
    output: str,
    sheet_range: workbooks.SheetRange = workbooks.TRACKER_RANGE,
) -> None:
    """Combine all valid workbooks into one training file and write validation failures to the `rejected` table."""
    rejected = workbooks.validate_headings(sheet_rows, sheet_range).filter(
        "size(absent_ticks) > 0"
    )
    rejected = rejected.select("workbook_id", "has_sheet", "has_header", "absent_ticks")
    if "path" in sheet_rows.columns:
        rejected = rejected.join(
            sheet_rows.select("workbook_id", "path").distinct(), "workbook_id"
        )
    with Versions(sheet_rows.sparkSession, output).new() as folder:
        _, (_, rejected_count) = run_concurrently(
            sheet_rows.sparkSession,
            lambda: _write_training_file(
                workbooks.prepare_rows(sheet_rows, sheet_range), folder
            ),
            lambda: storage.write_table_with_count(
                rejected, f"{folder}/rejected.parquet"
            ),
        )
    if rejected_count:
        log.warning(
            "%d workbooks lack the sheet, header row or a tick heading; see %s",
            rejected_count,
            folder,
        )


def load_training_file(
    spark: SparkSession, output: str, verify: bool = False
) -> DataFrame:
    """Load the latest training file in `output` with its saved schema, converting missing-value markers to null.

    With `verify`, first check the row count against the manifest.
    """
    folder = Versions(spark, output).latest
    if folder is None:
        raise FileNotFoundError(
            f"There is no complete training file at {output}; prepare one first"
        )
    manifest = json.loads(storage.read_bytes(spark, f"{folder}/{_MANIFEST_FILE}"))
    df = files.read_file(
        spark, f"{folder}/{TRAINING_FILE}", StructType.fromJson(manifest["schema"])
    )
    require_columns(df, ["description"])
    if verify and (row_count := df.count()) != manifest["rows"]:
        raise CorruptTrainingFileError(
            f"{folder} should hold {manifest['rows']} rows, but holds {row_count}"
        )
    return files.normalise_missing_values(df)


def get_training_row_count(spark: SparkSession, output: str) -> int | None:
    """Return the row count of the latest training file in `output`, or None if no complete file exists."""
    folder = Versions(spark, output).latest
    return (
        json.loads(storage.read_bytes(spark, f"{folder}/{_MANIFEST_FILE}"))["rows"]
        if folder
        else None
    )


def load_workbook_examples(
    sheet_rows: DataFrame,
    report_path: str,
    sheet_range: workbooks.SheetRange = workbooks.TRACKER_RANGE,
) -> DataFrame:
    """Build training examples directly from workbooks. Missing columns are logged and written to `incomplete`."""
    checks = workbooks.validate_headings(sheet_rows, sheet_range).selectExpr(
        "workbook_id",
        "has_description",
        "concat(absent_labels, absent_groups) AS absent_labels",
    )
    conditions = {
        "have no Description heading and give no examples": "NOT has_description"
    }
    for label in LABELS:
        is_missing = (
            f"has_description AND array_contains(absent_labels, {literal(label)})"
        )
        conditions[
            f"have no column for the label {label}, so it is 0 in their examples"
        ] = is_missing

    metrics = Observation()
    counters = (
        F.expr(f"count_if({condition}) AS {quoted(message)}")
        for message, condition in conditions.items()
    )
    incomplete = checks.filter(
        "NOT has_description OR size(absent_labels) > 0"
    ).observe(metrics, *counters)
    with Versions(sheet_rows.sparkSession, report_path).new() as folder:
        incomplete.write.parquet(f"{folder}/incomplete.parquet")
    for message, count in metrics.get.items():
        if count:
            log.warning("%d workbooks %s; see %s", count, message, folder)
    return workbooks.build_lenient_examples(sheet_rows, sheet_range)


def _write_training_file(prepared: DataFrame, folder: str) -> None:
    metrics = Observation()
    files.write_file(
        prepared.observe(metrics, F.expr("count(*) AS rows")),
        f"{folder}/{TRAINING_FILE}",
    )
    manifest = {"rows": metrics.get["rows"], "schema": prepared.schema.jsonValue()}
    storage.write_bytes(
        prepared.sparkSession,
        f"{folder}/{_MANIFEST_FILE}",
        json.dumps(manifest).encode(),
    )
    log.info("Wrote %d prepared rows to %s", manifest["rows"], folder)
