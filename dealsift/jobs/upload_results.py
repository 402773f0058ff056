"""Export a flat CSV for every accepted upload, containing its original records with prediction columns appended.

Uploads have different schemas, so rows are serialised as text and all results are written in a single job. Each result
is the `file_id=<id>` partition under `Results.csv`. Large results are split into parts, each with a header row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealsift.frames import aggregate, evaluate_once
from dealsift.functions import csv_text
from dealsift.functions.sql import array, literal, quoted
from dealsift.jobs.concurrency import run_concurrently
from dealsift.jobs.prediction import store_upload_predictions
from dealsift.models.base import LabelModel
from dealsift.operators import predictions
from dealsift.operators.predictions import DEFAULT_THRESHOLD, ROW_SUMMARY_COLUMNS
from dealsift.sources.versions import Versions

RESULTS_FOLDER = "Results.csv"
PREVIEW_RECORDS = 3


def export_upload_results(
    files: DataFrame,
    model: LabelModel,
    output: str,
    threshold: float = DEFAULT_THRESHOLD,
    records_per_part: int = 100_000,
) -> None:
    """Write the CSV results and the Files, Predictions and Previews (first records of each result) tables.

    Records with a blank description are dropped, and a file with no remaining records produces no result. The Files
    table gives the reason for each rejected upload.
    """
    label_headings = [
        f"{label}_{suffix}"
        for label in model.labels
        for suffix in ("predicted", "confidence")
    ]
    added_headings = literal([*label_headings, *ROW_SUMMARY_COLUMNS])
    added_columns = [
        *predictions.wide_label_expressions(model.labels),
        *ROW_SUMMARY_COLUMNS,
    ]
    added_cells = array(f"string({quoted(name)})" for name in added_columns)
    with Versions(files.sparkSession, output).new() as folder:
        scored, statuses = store_upload_predictions(files, model, threshold, folder)
        part_expr = f"(record_no - 1) DIV {records_per_part} AS part"
        records = scored.selectExpr(
            "file_id", part_expr, "record_no", f"concat(cells, {added_cells}) AS cells"
        )
        headers = records.select("file_id", "part").distinct().join(statuses, "file_id")
        headers = headers.selectExpr(
            "file_id", "part", "0", f"concat(headings, {added_headings})"
        )
        lines = records.union(headers).selectExpr(
            "* EXCEPT (cells)", f"{csv_text.format_record('cells')} AS line"
        )
        num_partitions = max(
            files.sparkSession.sparkContext.defaultParallelism,
            scored.count() // records_per_part,
        )
        ordered = lines.repartition(
            num_partitions, "file_id", "part"
        ).sortWithinPartitions("file_id", "part", "record_no")
        ranked = scored.selectExpr(
            "*",
            "row_number() OVER (PARTITION BY file_id ORDER BY record_no) AS result_no",
        )
        previews = predictions.preview_predictions(
            ranked.filter(f"result_no <= {PREVIEW_RECORDS}"), "file_id", "result_no"
        )
        run_concurrently(
            files.sparkSession,
            lambda: ordered.drop("record_no")
            .write.partitionBy("file_id", "part")
            .text(f"{folder}/{RESULTS_FOLDER}"),
            lambda: previews.write.parquet(f"{folder}/Previews.parquet"),
        )


def read_upload_results(
    spark: SparkSession, output: str, label_count: int
) -> DataFrame:
    """Read the latest results, returning each record's position, full header, original cells and predictions."""
    folder = Versions(spark, output).latest
    if folder is None:
        raise FileNotFoundError(f"Nothing is stored at {output}")
    texts = spark.read.text(
        f"{folder}/{RESULTS_FOLDER}", wholetext=True, recursiveFileLookup=True
    )
    partition_expr = "bigint(regexp_extract(_metadata.file_path, '/file_id=(-?[0-9]+)/part=([0-9]+)/[^/]+$', {}))"
    parts = texts.selectExpr(
        "value",
        f"{partition_expr.format(1)} AS file_id",
        f"{partition_expr.format(2)} AS part",
    )
    parts = evaluate_once(parts, records=csv_text.records("value")).drop("value")
    part_sizes = aggregate(parts, ["file_id", "part"], size="sum(size(records) - 1)")
    offsets = part_sizes.selectExpr(
        "file_id",
        "part",
        "sum(size) OVER (PARTITION BY file_id ORDER BY part) - size AS earlier",
    )
    with_headings = evaluate_once(
        parts.join(offsets, ["file_id", "part"]), headings=csv_text.fields("records[0]")
    )
    lines = with_headings.selectExpr(
        "file_id", "earlier", "headings", "posexplode(records) AS (place, line)"
    )
    input_col_count = f"size(headings) - {2 * label_count + len(ROW_SUMMARY_COLUMNS)}"
    return evaluate_once(
        lines.filter("place > 0"), values=csv_text.fields("line"), own=input_col_count
    ).selectExpr(
        "file_id",
        "int(earlier + place) AS result_no",
        "headings",
        "transform(slice(values, 1, own), cell -> nullif(cell, '')) AS cells",
        f"transform(sequence(0, {label_count - 1}), label -> int(values[own + 2 * label])) AS predicted",
        f"transform(sequence(0, {label_count - 1}), label -> double(values[own + 2 * label + 1])) AS confidences",
        "int(element_at(values, -4)) AS total_predicted_labels",
        "double(element_at(values, -3)) AS max_confidence",
        "double(element_at(values, -2)) AS avg_confidence",
        "element_at(values, -1) AS predicted_labels_summary",
    )
