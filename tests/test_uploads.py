"""Test CSV upload parsing against Python's csv module. Files are synthetic, and many are deliberately malformed."""

import csv
import io
from random import Random

from dealsift.functions.cells import MISSING_MARKERS
from dealsift.operators.uploads import validate_files, extract_records
from tests.awkward_tables import random_csv_body
from tests.comparing import assert_same_rows
from tests.helpers import create_df


def create_upload_files_df(spark, bodies):
    rows = [(file_id, "upload.csv", body) for file_id, body in enumerate(bodies)]
    return create_df(spark, "file_id bigint, file_name string, body string", rows)


def parse(body):
    """Parse a file body with the csv module and return (status, records).

    A sentinel line is appended to detect unclosed quotes, which would make it part of the quoted field.
    """
    text = body.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}") + "\nthe end"
    *records, last_record = filter(None, csv.reader(io.StringIO(text, newline="")))
    if last_record != ["the end"] or any(
        len(record) > len(records[0]) for record in records
    ):
        return "malformed", None
    if not records:
        return "empty", None
    return "ok" if "Description" in records[0] else "no_description", records


def test_upload_parsing_matches_csv_module(spark):
    bodies = [random_csv_body(Random(seed)) for seed in range(3000)]
    expected_checks, expected_rows = [], []
    for file_id, (status, records) in enumerate(map(parse, bodies)):
        expected_checks.append(
            (file_id, status, records and records[0], records and len(records) - 1)
        )
        for record_no, record in enumerate(records[1:] if status == "ok" else [], 1):
            values = [
                None if value in MISSING_MARKERS else value for value in record
            ] + [None] * len(records[0])
            fields = {column: values[records[0].index(column)] for column in records[0]}
            expected_rows.append((file_id, record_no, fields["Description"], fields))
    assert {check[1] for check in expected_checks} == {
        "ok",
        "empty",
        "malformed",
        "no_description",
    }
    assert_same_rows(
        validate_files(create_upload_files_df(spark, bodies))
        .drop("file_name")
        .collect(),
        expected_checks,
    )
    assert_same_rows(
        extract_records(create_upload_files_df(spark, bodies)).collect(), expected_rows
    )


def test_parses_large_fields_and_files(spark):
    bodies = [
        'Description\n"' + 'say ""hi"",\n' * 100_000 + '"',
        "Description,b\n" + "text,1\n" * 100_000,
    ]
    sizes_df = extract_records(create_upload_files_df(spark, bodies)).selectExpr(
        "file_id", "length(description) AS size"
    )
    assert_same_rows(
        sizes_df.groupBy("file_id", "size").count().collect(),
        [(0, 1_000_000, 1), (1, 4, 100_000)],
    )
