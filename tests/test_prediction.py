"""Tests for saved-model scoring and the prediction jobs. The descriptions are synthetic."""

import csv
import io
import re
from dataclasses import replace
from datetime import datetime

import numpy as np
import pytest

from dealsift.frames import MissingColumnsError
from dealsift.jobs import prediction
from dealsift.jobs.drafting import draft_cells
from dealsift.jobs.upload_results import export_upload_results, read_upload_results
from dealsift.models import store
from dealsift.models.base import ModelNotFoundError
from dealsift.models.token_model import WEIGHTS_SCHEMA, TokenModel
from dealsift.operators.explanations import find_supporting_tokens
from dealsift.operators.predictions import predict, predict_wide
from dealsift.operators.tracker_reports import tokenise_with_truncation
from dealsift.plans.definitions import get_definition
from dealsift.plans.evaluation.queries import saved_model_evaluation
from dealsift.plans.prediction import queries
from dealsift.plans.streams.queries import stream_predictions
from dealsift.session import session_settings
from dealsift.sources.tables import load_table
from dealsift.sources.versions import Versions, read_output
from tests import awkward_tables
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.helpers import (
    with_read_counter,
    create_df,
    get_physical_plan,
    reference_tokenize,
    rows_moved,
)


@pytest.fixture(scope="module")
def model(spark, awkward_dir):
    return store.load_latest_model(spark, awkward_dir)


@pytest.fixture(scope="module")
def descriptions(spark, awkward_dir):
    return load_table(spark, awkward_dir, "new_descriptions")


@pytest.mark.parametrize("count_repeats", [True, False])
@pytest.mark.parametrize("broadcast", [True, False])
def test_broadcast_and_join_scoring_match_reference_logits(
    model, descriptions, broadcast, count_repeats
):
    variant = replace(
        model,
        count_repeats=count_repeats,
        max_broadcast_weights=10_000 if broadcast else 18,
    )
    scored_df = variant.with_logits(descriptions, "description")
    weights = dict(model.weights.collect())
    assert ("Join" not in get_physical_plan(scored_df)) == broadcast
    rows = scored_df.collect()
    assert len(rows) == descriptions.count()
    for row in rows:
        tokens = reference_tokenize(row.description)
        token_weights = [
            weights[token]
            for token in (tokens if count_repeats else set(tokens))
            if token in weights
        ]
        assert row.logits == np.sum([model.biases, *token_weights], axis=0).tolist()


def test_scoring_paths_and_token_report_agree_on_recent_unicode_letters(spark, model):
    texts = ["port\u0870", "port\U00031350", "port\u200b"]
    examples = create_df(spark, "entry_id long, description string", enumerate(texts))
    weights = create_df(spark, WEIGHTS_SCHEMA, [("port", [1.0])])
    for limit in (0, 100):
        variant = replace(
            model,
            labels=("a",),
            biases=(0.0,),
            weights=weights,
            max_broadcast_weights=limit,
        )
        assert [
            row.logits
            for row in sorted(variant.with_logits(examples, "description").collect())
        ] == [[0], [0], [1]]
    assert [
        row.tokens for row in sorted(tokenise_with_truncation(examples).collect())
    ] == [[texts[0]], [texts[1]], ["port"]]


def test_explanations_and_drafts_match_sql_above_broadcast_limits(
    spark, model, descriptions, awkward_dir, tmp_path
):
    explanations = find_supporting_tokens(
        descriptions, replace(model, max_broadcast_weights=18)
    )
    assert_matches_sql(explanations, get_definition("explain_predictions"), awkward_dir)
    draft_cells(
        descriptions,
        load_table(spark, awkward_dir, "tracker"),
        model,
        str(tmp_path),
        max_broadcast_bytes=0,
    )
    drafts = read_output(spark, str(tmp_path), "drafts")
    assert (
        drafts.join(descriptions, ["row_id", "description"]).count() == drafts.count()
    )
    assert_matches_sql(
        drafts.drop("description"),
        get_definition("draft_tracker_cells_job"),
        awkward_dir,
    )


def create_two_label_model(spark, weights, **kwargs):
    return TokenModel(
        "small",
        ("a", "b"),
        (0.0, -1.0),
        create_df(spark, WEIGHTS_SCHEMA, weights.items()),
        **kwargs,
    )


@pytest.mark.parametrize(
    ("batch_rows", "max_broadcast_weights"), [(2, 100), (1000, 100), (1000, 0)]
)
def test_explanations_group_duplicate_and_null_ids_for_any_batch_size(
    spark, batch_rows, max_broadcast_weights
):
    weights = {
        "port": [2.0, -1.0],
        "mast": [1.0, 1.0],
        "zone": [1.0, 0.0],
        "éole": [1.0, 0.5],
        "no": [-9.0, -9.0],
    }
    model = create_two_label_model(
        spark, weights, max_broadcast_weights=max_broadcast_weights
    )
    rows = [
        *[
            (1, "Éole zone PORT mast"),
            (2, "mast zone"),
            (2, "mast zone"),
            (None, "port"),
            (None, "mast mast MAST"),
        ],
        *[
            (3, None),
            (4, ""),
            (5, " \n"),
            (6, "?!"),
            (7, "unknown words"),
            (8, "no port"),
        ],
    ]
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)}
    ):
        input_df = create_df(spark, "row_id long, description string", rows).coalesce(1)
        explanations = find_supporting_tokens(input_df, model).collect()
    assert_same_rows(
        explanations,
        [
            (1, "a", 1, "port", 1, 2.0, False),
            (1, "a", 2, "mast", 1, 1.0, False),
            (1, "a", 3, "zone", 1, 1.0, False),
            (2, "a", 1, "mast", 1, 1.0, False),
            (2, "a", 2, "mast", 1, 1.0, False),
            (2, "a", 3, "zone", 1, 1.0, False),
            (None, "a", 1, "mast", 3, 3.0, True),
            (None, "a", 2, "port", 1, 2.0, True),
            (None, "b", 1, "mast", 3, 3.0, True),
        ],
    )


def test_explanations_skip_null_weights_and_rank_nan_first(spark):
    model = create_two_label_model(spark, {"port": [2.0, None], "zone": [np.nan, 3.0]})
    input_df = create_df(
        spark, "ref string, description string", [("x", "port zone"), ("y", "?!")]
    )
    explanations = find_supporting_tokens(input_df, model, "ref", top=1)
    assert sorted(explanations.select("ref", "label", "token").collect()) == [
        ("x", "a", "zone"),
        ("x", "b", "zone"),
    ]


@pytest.mark.parametrize("row_id", [7, None])
def test_hot_key_tokens_are_limited_before_shuffle(spark, row_id):
    model = create_two_label_model(spark, {"port": [2.0, 2.0], "mast": [1.0, 1.0]})
    skewed_df = create_df(
        spark, "row_id long, description string", [(row_id, "port mast")] * 4000
    ).coalesce(2)
    explanations = find_supporting_tokens(skewed_df, model)
    with rows_moved(spark) as metrics:
        assert [row.token for row in explanations.collect()] == ["port"] * 6
    assert metrics["shuffled"] <= 12


def test_evaluation_handles_hundreds_of_saved_models(spark, tmp_path):
    tables = awkward_tables.build_tables()
    base_model = tables["saved_models"][0]
    tables["saved_models"] += [
        {**base_model, "model_id": 1000 + i, "biases": [i % 3 - 1.0] * 18}
        for i in range(300)
    ]
    data_dir = awkward_tables.write_tables(tmp_path, tables)
    assert_matches_sql(
        saved_model_evaluation(spark, data_dir),
        get_definition("saved_model_evaluation"),
        data_dir,
    )


def test_token_model_round_trip_preserves_predictions(
    spark, model, descriptions, tmp_path
):
    store.save_model(model, Versions(spark, str(tmp_path)))
    loaded_model = store.load_model(spark, str(tmp_path))
    assert (loaded_model.name, loaded_model.labels) == (model.name, model.labels)
    assert_same_rows(
        predict(descriptions, loaded_model).collect(),
        predict(descriptions, model).collect(),
    )


def test_prediction_job_writes_three_consistent_tables(
    spark, model, descriptions, awkward_dir, tmp_path, caplog
):
    with caplog.at_level("INFO", "dealsift"):
        results = prediction.predict_descriptions(descriptions, model, str(tmp_path))
    assert results.columns[:5] == descriptions.columns
    assert f"{descriptions.count() - results.count()} blank rows removed" in caplog.text
    statistics, info = (
        read_output(spark, str(tmp_path), name)
        for name in ("Summary_Statistics", "Model_Info")
    )
    assert_matches_sql(statistics, get_definition("prediction_statistics"), awkward_dir)
    assert_matches_sql(
        info.filter("line_no != 9"), get_definition("prediction_run_info"), awkward_dir
    )
    assert re.fullmatch(
        r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", info.filter("line_no = 9").first().setting
    )


def test_predict_wide_preserves_input_columns_with_any_name(model, descriptions):
    wide_df = predict_wide(
        descriptions.selectExpr("description", "'by hand' AS Predicted", "1 AS `a.b`"),
        model,
    )
    assert wide_df.first()[1:3] == ("by hand", 1)
    assert predict_wide(wide_df, model).columns == wide_df.columns


def test_default_output_name_includes_timestamp():
    assert (
        prediction.default_output(datetime(2025, 3, 4, 5, 6, 7))
        == "predictions_20250304_050607"
    )


def test_each_upload_is_read_once(spark, model, awkward_dir, tmp_path):
    read_counter = spark.sparkContext.accumulator(0)
    uploads = load_table(spark, awkward_dir, "upload_files")
    prediction.predict_uploads(
        with_read_counter(uploads, read_counter), model, str(tmp_path)
    )
    assert read_counter.value == uploads.count()


def test_upload_results_are_exported_as_csv_with_previews(
    spark, model, awkward_dir, tmp_path
):
    export_upload_results(
        load_table(spark, awkward_dir, "upload_files"),
        model,
        str(tmp_path),
        records_per_part=2,
    )
    results = read_upload_results(spark, str(tmp_path), 18)
    assert_matches_sql(
        results, get_definition("export_upload_results_job"), awkward_dir
    )
    headers = {
        f"file_id={file_id}": names
        for file_id, names in results.select("file_id", "headings").collect()
    }
    for part_file in tmp_path.glob("*/Results.csv/*/*/part-*"):
        header, *records = csv.reader(
            io.StringIO(part_file.read_bytes().decode(), newline="")
        )
        assert header == headers[part_file.parents[1].name] and {
            len(record) for record in records
        } == {len(header)}
    columns = ["file_id", "result_no", "predicted_labels_summary"]
    previews = read_output(spark, str(tmp_path), "Previews").select(*columns)
    assert_same_rows(
        previews.collect(), results.filter("result_no <= 3").select(*columns).collect()
    )


def test_predict_texts_accepts_string_or_list(spark, model):
    (single_row,) = prediction.predict_texts(spark, model, "AI in the port").collect()
    first_row, blank_row = sorted(
        prediction.predict_texts(spark, model, ["AI in the port", ""]).collect()
    )
    assert first_row == single_row
    assert blank_row.predictions == {
        label: int(bias > 0)
        for label, bias in zip(model.labels, model.biases, strict=True)
    }


def test_invalid_inputs_raise_before_writing_output(model, descriptions, tmp_path):
    with pytest.raises(MissingColumnsError, match="Available columns.*desk"):
        prediction.predict_descriptions(
            descriptions.drop("description"), model, str(tmp_path)
        )
    with pytest.raises(ValueError, match="threshold"):
        prediction.predict_descriptions(
            descriptions, model, str(tmp_path), threshold=50
        )
    assert not list(tmp_path.iterdir())


def test_missing_model_raises_model_not_found(spark, tmp_path):
    data_dir = awkward_tables.write_tables(
        tmp_path, {**awkward_tables.build_tables(), "saved_models": []}
    )
    for query in (
        queries.predict_descriptions_job,
        queries.infer_with_saved_model_job,
        stream_predictions,
    ):
        with pytest.raises(ModelNotFoundError):
            query(spark, data_dir)
    with pytest.raises(ModelNotFoundError):
        store.load_model(spark, f"{tmp_path}/absent")


@pytest.mark.parametrize("models", [0, 1])
def test_model_change_impact_is_empty_with_fewer_than_two_models(
    spark, tmp_path, models
):
    tables = awkward_tables.build_tables()
    data_dir = awkward_tables.write_tables(
        tmp_path, {**tables, "saved_models": tables["saved_models"][:models]}
    )
    assert queries.model_change_impact(spark, data_dir).collect() == []
