"""End-to-end CLI tests. The articles, deals, replies and corrupt file are synthetic."""

import csv

import pytest

from dealsift.cli import main
from dealsift.jobs.prediction import predict_uploads
from dealsift.models.store import load_latest_model, load_model_card
from dealsift.sources.files import read_file
from dealsift.sources.tables import load_table, table_path
from dealsift.sources.versions import read_output
from dealsift.taxonomy import FLAG_HEADINGS
from tests.comparing import assert_same_rows
from tests.excel_files import write_workbook


@pytest.fixture
def run(spark):
    return lambda *args: main([str(arg) for arg in args], spark)


def test_workbook_to_predictions_end_to_end(spark, run, tmp_path, capsys):
    deals = [
        ["Acme supplies the radios", "Acme", 1],
        ["Nothing is known yet", None, None],
    ] * 30
    rows = {
        row_number: [None] * 3 + cells
        for row_number, cells in enumerate(
            [["Description", "Vendor", *FLAG_HEADINGS], *deals], 5
        )
    }
    write_workbook(tmp_path / "tracker.xlsx", {"Data": rows})
    (tmp_path / "cut-off.xlsx").write_bytes(
        (tmp_path / "tracker.xlsx").read_bytes()[:500]
    )
    assert run("train", tmp_path / "*.xlsx", tmp_path, "--epochs", 2) == 0
    (rejected,) = read_output(spark, f"{tmp_path}/training_data", "rejected").collect()
    assert rejected.path.endswith("cut-off.xlsx")
    assert len(load_model_card(spark, f"{tmp_path}/model")["training"]["epochs"]) == 2

    (tmp_path / "new.csv").write_text(
        "Ref,Description\n01,Acme supplies masts\n02,N/A\n03,Nothing is known\n"
    )
    assert (
        run(
            "predict",
            tmp_path / "new.csv",
            tmp_path / "out",
            0.6,
            "--model",
            tmp_path / "model",
        )
        == 0
    )
    assert (
        run("export", tmp_path / "out", "Predictions", tmp_path / "labelled.csv") == 0
    )
    exported_df = read_file(spark, f"{tmp_path}/labelled.csv").select(
        "Ref", "row_no", "predicted_labels_summary"
    )
    assert_same_rows(
        exported_df.collect(), [("01", "1", "Vendor; Technology"), ("03", "3", "None")]
    )

    capsys.readouterr()
    assert run("label", "Acme supplies it", "--model", tmp_path / "model") == 0
    assert "  Vendor: 0." in capsys.readouterr().out


def test_triage_handles_duplicates_and_nulls_in_first_column(spark, run, tmp_path):
    rows = [
        ["Outlet", "Story"],
        ["a", "Relevance: Y, with drones"],
        ["a", "Relevance: N"],
        [None, "Relevance: Y"],
    ]
    articles_path = write_workbook(
        tmp_path / "articles.xlsx", {"News": dict(enumerate(rows, 1))}
    )
    (tmp_path / "prompts.csv").write_text(
        "stage,template_text\nevaluation,{content}\nsummary,In short: {content}\n"
    )
    echo_options = [
        "--responder",
        "builtins:str",
        "--pause",
        0,
        "--templates",
        tmp_path / "prompts.csv",
    ]
    assert run("triage", articles_path, tmp_path / "out", *echo_options) == 0
    assert_same_rows(
        read_output(spark, f"{tmp_path}/out", "results")
        .select("row_no", "Outlet", "summary", "tech_mentions")
        .collect(),
        [
            (1, "a", "In short: Relevance: Y, with drones", "robots/drones"),
            (2, "a", "Not relevant for summarization", "N/A"),
            (3, None, "In short: Relevance: Y", "None"),
        ],
    )


def test_triage_from_reply_log_matches_relevance_counts_query(
    spark, run, small_dir, tmp_path
):
    articles_path = table_path(small_dir, "articles")
    replies_path = table_path(small_dir, "model_replies")
    assert (
        run("triage", articles_path, tmp_path / "out", "--replies", replies_path) == 0
    )
    assert (
        run(
            "query",
            "relevance_counts",
            small_dir,
            "--output",
            tmp_path / "counts.parquet",
        )
        == 0
    )
    counts_df = (
        read_output(spark, f"{tmp_path}/out", "counts")
        .filter("breakdown = 'relevant'")
        .drop("breakdown")
    )
    assert_same_rows(
        counts_df.collect(), spark.read.parquet(f"{tmp_path}/counts.parquet").collect()
    )


def test_triage_applies_schema_to_csv_log_and_preserves_input_order(
    spark, run, tmp_path
):
    (tmp_path / "in.csv").write_text(
        'id,story\n2,"a story in\ntwo lines"\nno id,a long enough story\n1,a long enough story\n'
    )
    (tmp_path / "log.csv").write_text(
        "call_id,article_id,stage,called_at,reply_text,error_text\n"
        "10,1,evaluation,2024-01-01T00:00:00Z,Reason: ten,\n"
        "9,1,evaluation,2024-01-01T00:00:00Z,Reason: nine,\n"
        '11,2,evaluation,2024-01-01T00:00:00Z,Reason: failed,""\n'
    )
    assert (
        run(
            "triage",
            tmp_path / "in.csv",
            tmp_path / "out",
            "--replies",
            tmp_path / "log.csv",
        )
        == 0
    )
    rows = [
        row
        for part in sorted(tmp_path.glob("out/*/results.csv/*.csv"))
        for row in csv.DictReader(part.open())
    ]
    assert [
        (row["row_no"], row["id"], row["relevant"], row["reason"]) for row in rows
    ] == [
        ("1", "2", "Error", "Error: "),
        ("2", "no id", "Error", "Error: no reply"),
        ("3", "1", "N", "ten"),
    ]


def test_train_with_custom_split_and_missing_flag_columns(spark, run, tmp_path, caplog):
    (tmp_path / "deals.csv").write_text(
        "Description,Vendor\n" + "Acme supplies it,Acme\nNothing is known,\n" * 20
    )
    options = [
        "--epochs",
        1,
        "--validation-share",
        0.5,
        "--split-seed",
        7,
        "--shards",
        2,
        "--buckets",
        64,
    ]
    assert run("train", tmp_path / "deals.csv", tmp_path, *options) == 0
    card = load_model_card(spark, f"{tmp_path}/model")
    assert (
        card["training"]["validation_rows"],
        card["settings"]["network"]["buckets"],
    ) == (20, 64)
    assert "no column for the label 'Technology'" in caplog.text


def test_upload_results_can_be_exported_as_csv(spark, run, small_dir, tmp_path):
    predict_uploads(
        load_table(spark, small_dir, "upload_files"),
        load_latest_model(spark, small_dir),
        f"{tmp_path}/out",
    )
    for table in ("Predictions", "Files"):
        assert run("export", tmp_path / "out", table, tmp_path / f"{table}.csv") == 0
        assert (
            read_file(spark, f"{tmp_path}/{table}.csv").count()
            == read_output(spark, f"{tmp_path}/out", table).count()
        )


def test_header_only_file_produces_empty_predictions(spark, run, small_dir, tmp_path):
    (tmp_path / "new.csv").write_text("Ref,Description\n")
    assert (
        run("predict", tmp_path / "new.csv", tmp_path / "out", "--model", small_dir)
        == 0
    )
    assert read_output(spark, f"{tmp_path}/out", "Predictions").collect() == []


def test_failures_return_nonzero_exit_code_and_log_error(
    run, small_dir, tmp_path, caplog
):
    (tmp_path / "new.csv").write_text("Ref,Text\n1,a\n")
    missing_flags_path = write_workbook(
        tmp_path / "tracker.xlsx", {"Data": {5: [None, None, None, "Description"]}}
    )
    (tmp_path / "narrow.csv").write_text("Text\na\n")
    failure_cases = {
        "an id column and a text column": [
            "triage",
            tmp_path / "narrow.csv",
            tmp_path,
            "--responder",
            "builtins:str",
        ],
        "no complete model": ["predict", tmp_path / "new.csv", "--model", tmp_path],
        "Available columns: ['Ref', 'Text']": [
            "predict",
            tmp_path / "new.csv",
            "--model",
            small_dir,
        ],
        "Unsupported file type": [
            "predict",
            tmp_path / "new.txt",
            "--model",
            small_dir,
        ],
        "does not exist": ["train", tmp_path / "absent.csv", tmp_path],
        "has all tick headings": ["prepare", missing_flags_path, tmp_path],
    }
    for expected_message, args in failure_cases.items():
        assert run(*args) == 1
        assert expected_message in caplog.text
