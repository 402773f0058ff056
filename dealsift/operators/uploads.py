"""Validation and record extraction for uploaded files (file_id, file_name, body)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dealsift.frames import evaluate_once, repartition_small_input
from dealsift.functions import csv_text
from dealsift.functions.cells import missing_as_null
from dealsift.functions.sql import literal
from dealsift.taxonomy import DESCRIPTION_HEADING

# File extensions accepted for prediction. The body of a workbook is its first sheet as CSV.
SUPPORTED_EXTENSIONS = (".csv", ".xlsx", ".xls")


def parse_files(files: DataFrame) -> DataFrame:
    """Return each file's status and, if it is readable, its headings and raw `records` (header first).

    The other functions accept raw uploads or this output, so a job that calls both can persist it and parse only once.
    """
    if "records" in files.columns:
        return files
    is_supported = " OR ".join(
        f"endswith(file_name, {literal(extension)})"
        for extension in SUPPORTED_EXTENSIONS
    )
    texts = evaluate_once(
        repartition_small_input(files), text=csv_text.strip_bom("body")
    )
    validated = evaluate_once(
        evaluate_once(texts, headings=csv_text.fields(csv_text.first_record("text"))),
        status=f"""CASE WHEN NOT ({is_supported}) THEN 'unsupported'
                        WHEN NOT {csv_text.has_records("text")} THEN 'empty'
                        WHEN NOT {csv_text.is_well_formed("text", "size(headings)")} THEN 'malformed'
                        WHEN NOT array_contains(headings, {literal(DESCRIPTION_HEADING)}) THEN 'no_description'
                        ELSE 'ok' END""",
    )
    is_readable = "status IN ('ok', 'no_description')"
    return validated.selectExpr(
        "file_id",
        "file_name",
        "status",
        f"if({is_readable}, headings, NULL) AS headings",
        f"if({is_readable}, {csv_text.records('text')}, NULL) AS records",
    )


def validate_files(files: DataFrame) -> DataFrame:
    """Return each file's status and, if it is readable, its headings and record count.

    The status is one of ok, unsupported, empty, malformed or no_description.
    """
    return parse_files(files).selectExpr(
        "* EXCEPT (records)", "array_size(records) - 1L AS record_count"
    )


def extract_records(files: DataFrame, *extra_columns: str) -> DataFrame:
    """Extract records from valid files: file_id, record_no, description and a `fields` map keyed by heading.

    Missing-value markers and missing trailing fields become null; duplicate headings resolve to the leftmost column.
    `extra_columns` may include `cells`, the values by position. Records are repartitioned right after the explode, so
    one large file does not skew downstream stages.
    """
    layouts = evaluate_once(
        parse_files(files).filter("status = 'ok'"),
        names="array_distinct(headings)",
        places="transform(array_distinct(headings), name -> int(array_position(headings, name)) - 1)",
    )
    records = layouts.selectExpr(
        "file_id",
        "names",
        "places",
        "size(headings) AS width",
        "posexplode(records) AS (record_no, record)",
    )
    repartitioned = records.filter("record_no > 0").repartition("file_id", "record_no")
    parsed = evaluate_once(repartitioned, raw=csv_text.fields("record"))
    cells = evaluate_once(
        parsed,
        cells=f"transform(sequence(0, width - 1), at -> {missing_as_null('get(raw, at)')})",
    )
    mapped = evaluate_once(
        cells, fields="map_from_arrays(names, transform(places, place -> cells[place]))"
    )
    description_expr = f"fields[{literal(DESCRIPTION_HEADING)}] AS description"
    return mapped.selectExpr(
        "file_id", "record_no", description_expr, "fields", *extra_columns
    )
