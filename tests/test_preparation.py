"""Tests for the training file, workbook reports and train/validation split. The deals are synthetic."""

import json
import math
from pathlib import Path

import numpy as np
import pytest

from dealsift import taxonomy
from dealsift.frames import MissingColumnsError
from dealsift.jobs import preparation
from dealsift.operators import splitting
from dealsift.operators.tracker import normalise_tracker, build_training_examples
from dealsift.plans.preparation.queries import (
    presence_labels,
    split_sizes,
    train_validation_split,
)
from dealsift.sources.tables import SCHEMAS, load_table
from dealsift.sources.versions import Versions, read_output
from tests.comparing import assert_same_rows
from tests.helpers import create_df

TICKS = list(taxonomy.FLAG_HEADINGS)


@pytest.fixture
def sheet_rows(spark):
    padding = [None] * 3
    rows = [
        (1, "Data", 5, [*padding, "Notes", "Technology", "Description", *TICKS]),
        (1, "Data", 6, [*padding, "call back", "stale", "A deal", "1", "x", "TRUE"]),
        (2, "Data", 5, [*padding, "Description", *TICKS[:-1]]),
        (3, "Data", 6, [*padding, "Description", *TICKS]),
        (4, "Sheet1", 5, [*padding, "Description", *TICKS]),
    ]
    return create_df(spark, SCHEMAS["sheet_rows"], rows)


def test_workbooks_are_prepared_or_rejected_with_reasons(spark, sheet_rows, tmp_path):
    preparation.prepare_workbooks(sheet_rows, str(tmp_path))
    (row,) = preparation.load_training_file(spark, str(tmp_path), verify=True).collect()
    assert (row.description, row.technology, row.use_cases) == (
        "A deal",
        "Private 5G, CBRS",
        None,
    )
    assert json.loads(row.other_cells) == [
        {"column_no": 4, "heading": "Notes", "cell": "call back"}
    ]
    assert_same_rows(
        read_output(spark, str(tmp_path), "rejected").collect(),
        [(2, True, True, ["Other"]), (3, True, False, TICKS), (4, False, False, TICKS)],
    )


def test_lenient_loading_reports_missing_columns(spark, sheet_rows, tmp_path, caplog):
    assert preparation.load_workbook_examples(sheet_rows, str(tmp_path)).count() == 1
    assert "2 workbooks have no Description heading" in caplog.text
    assert "2 workbooks have no column for the label Vendor" in caplog.text
    assert (
        "1 workbooks have no column for the label Additional technologies"
        in caplog.text
    )
    missing_description_df = read_output(spark, str(tmp_path), "incomplete").filter(
        "NOT has_description"
    )
    assert {row.workbook_id for row in missing_description_df.collect()} == {3, 4}


def test_builds_examples_from_export_with_sheet_headers_and_typed_columns(
    spark, caplog
):
    schema = "Description string, `Value (US$m)` double, IoT boolean, `Enterprise workforce` double, Technology string"
    export_df = create_df(
        spark,
        schema,
        [("a", 0.0, True, None, "CBRS"), ("b", math.nan, False, 2.0, None)],
    )
    positive_labels = {
        row.description: [
            label
            for label, value in zip(taxonomy.LABELS, row.truth, strict=True)
            if value
        ]
        for row in build_training_examples(normalise_tracker(export_df)).collect()
    }
    assert positive_labels == {
        "a": ["Technology", "Use cases", "Value (US$m)"],
        "b": [],
    }
    assert "no column for the label 'Vendor'" in caplog.text


def test_missing_required_columns_raise(spark, small_dir, tmp_path):
    tracker = load_table(spark, small_dir, "tracker")
    with pytest.raises(MissingColumnsError, match="cbrs"):
        preparation.export_training_file(tracker.drop("cbrs"), str(tmp_path))
    with pytest.raises(MissingColumnsError, match="Available columns.*vendor"):
        build_training_examples(tracker.drop("description"))
    preparation.export_training_file(tracker.drop("description"), str(tmp_path))
    with pytest.raises(MissingColumnsError, match="description"):
        preparation.load_training_file(spark, str(tmp_path))


def test_rerun_replaces_training_file_and_corruption_is_detected(
    spark, small_dir, tmp_path
):
    tracker = load_table(spark, small_dir, "tracker")
    output_dir = str(tmp_path)
    preparation.export_training_file(tracker, output_dir)
    preparation.export_training_file(tracker.limit(5), output_dir)
    assert preparation.load_training_file(spark, output_dir, verify=True).count() == 5

    (part_file,) = Path(Versions(spark, output_dir).latest).glob("*/*.csv")
    part_file.with_name("stray-copy.csv").write_bytes(part_file.read_bytes())
    with pytest.raises(preparation.CorruptTrainingFileError):
        preparation.load_training_file(spark, output_dir, verify=True)


def held_out(split):
    return {row[0] for row in split.rows.filter("split = 'validation'").collect()}


@pytest.mark.parametrize(
    ("rows", "expected"), [(0, 0), (1, 1), (5, 1), (6, 2), (15, 3), (200_001, 40_001)]
)
def test_split_sizes_are_exact(spark, rows, expected):
    split = splitting.split_rows(spark.range(rows), "id")
    assert (len(held_out(split)), split.validation_rows, split.train_rows) == (
        expected,
        expected,
        rows - expected,
    )


def test_split_depends_only_on_keys_and_seed(spark, monkeypatch):
    df = spark.range(3000)
    expected = held_out(splitting.split_rows(df, "id"))
    assert held_out(splitting.split_rows(df, "id", seed=1)) != expected
    monkeypatch.setattr(splitting, "_BITS_PER_PASS", 3)
    assert held_out(splitting.split_rows(df.repartition(5), "id")) == expected


def test_validation_rows_are_evenly_distributed_across_ids(spark, data_dir):
    is_validation = [
        row.split == "validation"
        for row in sorted(train_validation_split(spark, data_dir).collect())
    ]
    assert sum(is_validation) == math.ceil(len(is_validation) / 5)
    for quartile in np.array_split(is_validation, 4):
        assert abs(quartile.mean() - 0.2) <= 4 / math.sqrt(len(is_validation))


def test_split_sizes_reports_label_counts_per_split(spark, awkward_dir):
    splits = dict(train_validation_split(spark, awkward_dir).collect())
    examples = presence_labels(spark, awkward_dir)
    expected = []
    for split_name in ("train", "validation"):
        label_vectors = [
            row.truth
            for row in examples.collect()
            if splits[row.entry_id] == split_name
        ]
        for label, positives in zip(
            taxonomy.LABELS, np.sum(label_vectors, axis=0).tolist(), strict=True
        ):
            expected.append(
                (
                    split_name,
                    label,
                    len(label_vectors),
                    positives,
                    positives / len(label_vectors),
                )
            )
    assert_same_rows(split_sizes(spark, awkward_dir).collect(), expected)
