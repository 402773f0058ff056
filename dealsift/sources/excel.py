"""Read Excel workbooks (.xlsx) as rows of string cells. Each Spark task parses its assigned files sequentially."""

from __future__ import annotations

import io
import logging
import re
import zlib
from collections.abc import Iterator
from functools import reduce
from itertools import islice
from posixpath import join, normpath
from xml.etree import ElementTree
from zipfile import BadZipFile, ZipFile

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from dealsift.functions.sql import quoted

log = logging.getLogger(__name__)

_SHEET_ROWS_ARROW_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "sheet_no": pa.int32(),
        "sheet_name": pa.string(),
        "row_no": pa.int32(),
        "cells": pa.list_(pa.string()),
    }
)
_ROWS_PER_BATCH = 2000
# Raised for corrupt or encrypted archives, malformed XML, and missing parts or attributes.
_CORRUPT_WORKBOOK_ERRORS = (
    BadZipFile,
    zlib.error,
    EOFError,
    RuntimeError,
    SyntaxError,
    LookupError,
    ValueError,
    AttributeError,
    TypeError,
)
_ESCAPED_CHARACTER = re.compile(r"_x(00[0-9A-Fa-f]{2})_")


def read_sheet_rows(spark: SparkSession, path: str) -> DataFrame:
    """Read the workbooks at a path or glob into the sheet_rows schema, plus path and sheet_no columns.

    Cells hold their stored values: cached results for formulas, serial numbers for dates, 'TRUE'/'FALSE' for booleans.
    A truncated or invalid file yields one empty row with an empty sheet name, so that validation can report it.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for file in batch.to_pylist()
            for row in _safe_parse_workbook(file["path"], file["content"])
        )
        while chunk := list(islice(rows, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, _SHEET_ROWS_ARROW_SCHEMA)

    binary_files = spark.read.format("binaryFile").load(path).select("path", "content")
    return binary_files.mapInArrow(
        parse_batches, from_arrow_schema(_SHEET_ROWS_ARROW_SCHEMA)
    ).selectExpr("xxhash64(path) AS workbook_id", "*")


def read_first_sheet(spark: SparkSession, path: str, *extra_exprs: str) -> DataFrame:
    """Read the first sheet as string columns, using its first row as the header.

    `extra_exprs` are evaluated against the output of `read_sheet_rows` and appended as columns.
    All workbooks must have the same header. Unreadable files are logged and skipped.
    """
    sheet_rows = read_sheet_rows(spark, path)
    first_rows = sheet_rows.where(
        "sheet_no = 0 OR sheet_no = 1 AND row_no = 1"
    ).groupBy("sheet_no", "cells")
    first_rows = (
        first_rows.agg(F.count("*").alias("files"), F.min("path").alias("path"))
        .orderBy("sheet_no")
        .take(3)
    )
    if first_rows and first_rows[0].sheet_no == 0:
        log.warning(
            "%d files are no readable workbooks, such as %s",
            first_rows[0].files,
            first_rows[0].path,
        )
    headers = [row for row in first_rows if row.sheet_no == 1]
    if len(headers) != 1:
        raise ValueError(
            f"Expected one set of headings in row 1 of {path}, found {[row.cells for row in headers]}"
        )
    column_names: list[str] = []
    for column_no, heading in enumerate(headers[0].cells, 1):
        is_unique = heading and heading.lower() not in map(str.lower, column_names)
        column_names.append(
            heading if is_unique else f"{heading or 'column'}_{column_no}"
        )
    column_exprs = (
        f"get(cells, {index}) AS {quoted(name)}"
        for index, name in enumerate(column_names)
    )
    return sheet_rows.where(
        "sheet_no = 1 AND row_no > 1 AND size(cells) > 0"
    ).selectExpr(*column_exprs, *extra_exprs)


def _safe_parse_workbook(path: str, content: bytes) -> list[dict]:
    """Return all rows of a workbook, or a single sentinel row if any part of it fails to parse."""
    try:
        return list(_iter_workbook_rows(path, content))
    except _CORRUPT_WORKBOOK_ERRORS:
        return [
            {"path": path, "sheet_no": 0, "sheet_name": "", "row_no": 0, "cells": []}
        ]


def _iter_workbook_rows(path: str, content: bytes) -> Iterator[dict]:
    with ZipFile(io.BytesIO(content)) as archive:
        relationships = ElementTree.fromstring(
            archive.read("xl/_rels/workbook.xml.rels")
        )
        part_paths = {
            rel.get("Id"): normpath(join("/xl", rel.get("Target")))[1:]
            for rel in relationships
        }
        shared_strings = [
            _text(item)
            for rel in relationships
            if rel.get("Type").endswith("/sharedStrings")
            for item in ElementTree.fromstring(archive.read(part_paths[rel.get("Id")]))
        ]
        sheets = ElementTree.fromstring(archive.read("xl/workbook.xml")).iterfind(
            "{*}sheets/{*}sheet"
        )
        for sheet_no, sheet in enumerate(sheets, 1):
            sheet_path = next(
                part_paths[value]
                for name, value in sheet.items()
                if name.endswith("}id")
            )
            sheet_metadata, row_no = {
                "path": path,
                "sheet_no": sheet_no,
                "sheet_name": sheet.get("name"),
            }, 0
            for _, element in ElementTree.iterparse(archive.open(sheet_path)):
                if element.tag.endswith("main}row"):
                    row_no = int(element.get("r", row_no + 1))
                    yield {
                        **sheet_metadata,
                        "row_no": row_no,
                        "cells": _parse_cells(element, shared_strings),
                    }
                    element.clear()


def _parse_cells(
    row: ElementTree.Element, shared_strings: list[str]
) -> list[str | None]:
    values, column_no = {}, 0
    for cell in row.iterfind("{*}c"):
        letters = cell.get("r", "").rstrip("0123456789")
        column_no = (
            reduce(
                lambda acc, letter: 26 * acc + ord(letter) - ord("A") + 1, letters, 0
            )
            or column_no + 1
        )
        cell_type = cell.get("t")
        raw_value = cell.findtext("{*}v")
        if (inline_string := cell.find("{*}is")) is not None:
            values[column_no] = _text(inline_string)
        elif raw_value and cell_type == "s":
            values[column_no] = shared_strings[int(raw_value)]
        elif raw_value and cell_type == "b":
            values[column_no] = "TRUE" if raw_value == "1" else "FALSE"
        elif raw_value:
            values[column_no] = raw_value
    return [values.get(index) for index in range(1, max(values, default=0) + 1)]


def _text(element: ElementTree.Element) -> str:
    """Extract a plain or rich text string, decoding escaped control characters such as _x000D_ (CR)."""
    text = "".join(
        run.text or ""
        for run in [*element.iterfind("{*}t"), *element.iterfind("{*}r/{*}t")]
    )
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
