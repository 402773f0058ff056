"""Tests for mini-batch training: validation metrics, checkpoints, model persistence and restarts."""

import math
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from dealsift.jobs import stages, training
from dealsift.models import store
from dealsift.models.mini_batch import TrainingSettings
from dealsift.models.networks import HashedLinear
from dealsift.plans.definitions import get_definition, with_definitions
from dealsift.plans.inputs import load_examples
from dealsift.plans.prediction.queries import label_scores
from dealsift.plans.training import queries
from dealsift.session import session_settings
from dealsift.sources.tables import table_path
from dealsift.sources.versions import Versions
from dealsift.taxonomy import LABELS, TICK_GROUPS, TOPICS
from tests.comparing import assert_matches_sql
from tests.helpers import macro_f1


def validation_rows(rows):
    split_counts = Counter(row.split for row in rows)
    assert split_counts["validation"] == math.ceil(
        (split_counts["train"] + split_counts["validation"]) / 5
    )
    assert all((row.split == "unlabelled") == (row.truth is None) for row in rows)
    return [row for row in rows if row.split == "validation"]


def compute_f1_gain_over_baseline(rows):
    assert all(
        row.predicted == [int(value > 0.5) for value in row.confidences] for row in rows
    )
    val_rows = validation_rows(rows)
    y_true = np.array([row.truth for row in val_rows])
    return macro_f1([row.predicted for row in val_rows], y_true) - macro_f1(
        np.ones_like(y_true), y_true
    )


def test_label_classifier_beats_baseline(spark, data_dir):
    predictions_df = queries.train_classifier_job(spark, data_dir)
    expected_sql = with_definitions("SELECT entry_id, truth FROM presence_labels")
    assert_matches_sql(
        predictions_df.select("entry_id", "truth"), expected_sql, data_dir
    )
    assert compute_f1_gain_over_baseline(predictions_df.collect()) > 0.2


def test_classifier_trained_on_raw_workbooks_beats_baseline(spark, data_dir):
    predictions_df = queries.train_on_workbooks(spark, data_dir)
    expected_sql = with_definitions(
        "SELECT workbook_id, row_no, truth FROM load_workbooks_lenient"
    )
    assert_matches_sql(
        predictions_df.select("workbook_id", "row_no", "truth"), expected_sql, data_dir
    )
    assert compute_f1_gain_over_baseline(predictions_df.collect()) > 0.1


def test_tick_classifier_beats_baseline(spark, data_dir):
    predictions_df = queries.learn_tracker_ticks(spark, data_dir)
    assert_matches_sql(
        predictions_df.select("entry_id", "truth"),
        get_definition("tick_truth"),
        data_dir,
    )
    assert compute_f1_gain_over_baseline(predictions_df.collect()) > 0.2


def test_best_epoch_is_saved_with_model_card(spark, awkward_dir, tmp_path):
    examples = load_examples(spark, awkward_dir)
    trained = training.train_classifier(
        examples, str(tmp_path), settings=TrainingSettings(epochs=4)
    )
    rows = trained.predictions().collect()
    card = store.load_model_card(spark, str(tmp_path))
    scores = [epoch["macro_f1"] for epoch in card["training"]["epochs"]]
    best_epoch = card["training"]["best_epoch"]

    val_rows = validation_rows(rows)
    assert best_epoch == scores.index(max(scores)) + 1
    assert macro_f1(
        [row.predicted for row in val_rows], [row.truth for row in val_rows]
    ) == pytest.approx(max(scores))
    likelihoods = [
        np.abs(1 - np.array(row.truth) - row.confidences) for row in val_rows
    ]
    assert card["training"]["epochs"][best_epoch - 1]["log_loss"] == pytest.approx(
        -np.log(likelihoods).mean()
    )
    assert set(Versions(spark, f"{tmp_path}/checkpoints").folders) == {
        best_epoch,
        3 if best_epoch == 4 else 4,
    }
    assert (
        [metrics["label"] for metrics in card["training"]["epochs"][0]["labels"]]
        == card["labels"]
        == list(LABELS)
    )
    assert card["tick_groups"] == {
        group: list(ticks) for group, ticks in TICK_GROUPS.items()
    }

    always_negative_idx = LABELS.index("Vendor")
    always_positive_idx = LABELS.index("Activity")
    assert {
        (row.predicted[always_negative_idx], row.predicted[always_positive_idx])
        for row in rows
    } == {(0, 1)}
    assert len({(row.description, *row.confidences) for row in rows}) == len(
        {row.description for row in rows}
    )


def test_epoch_metrics_are_consistent(spark, small_dir):
    rows = queries.training_epoch_metrics(spark, small_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (epoch, label) for epoch in (1, 2, 3) for label in LABELS
    )
    scores = {
        epoch: np.mean([row.label_f1 for row in rows if row.epoch == epoch])
        for epoch in (1, 2, 3)
    }
    assert [row.macro_f1 for row in rows] == pytest.approx(
        [scores[row.epoch] for row in rows]
    )
    assert {row.epoch for row in rows if row.is_best} == {max(scores, key=scores.get)}
    losses = {
        epoch: np.mean([row.label_log_loss for row in rows if row.epoch == epoch])
        for epoch in (1, 2, 3)
    }
    assert [row.log_loss for row in rows] == pytest.approx(
        [losses[row.epoch] for row in rows]
    )


def test_training_is_independent_of_input_partitioning(spark, data_dir, tmp_path):
    examples = load_examples(spark, data_dir)
    settings = TrainingSettings(epochs=1)
    original_params, repartitioned_params = (
        training.train_classifier(df, str(tmp_path), settings=settings).model.parameters
        for df in (examples, examples.repartition(7))
    )
    assert np.array_equal(original_params["weights"], repartitioned_params["weights"])


def test_weights_depend_on_shard_count_but_not_arrow_batch_size(
    spark, data_dir, tmp_path
):
    def train_weights(num_shards, arrow_batch_size):
        with session_settings(
            spark,
            {"spark.sql.execution.arrow.maxRecordsPerBatch": str(arrow_batch_size)},
        ):
            task = training.LearningTask(shards=num_shards)
            settings = TrainingSettings(epochs=1)
            trained = training.train_classifier(
                load_examples(spark, data_dir), str(tmp_path), task, settings
            )
        return trained.model.parameters["weights"]

    assert np.array_equal(
        baseline_weights := train_weights(1, 10_000), train_weights(1, 100)
    )
    assert not np.array_equal(baseline_weights, train_weights(3, 10_000))


def test_gradients_match_finite_differences():
    network = HashedLinear(8)
    rng = np.random.default_rng(0)
    initial_params = network.initial_parameters(np.zeros(2))
    parameters = {
        name: rng.normal(size=values.shape) for name, values in initial_params.items()
    }
    inputs = network.encode(
        pa.array(["factas filler factb", "", None, "filler " * 6, "what factc"])
    )
    y_true = rng.integers(0, 2, (5, 2))

    def compute_loss(name, delta):
        logits = network.logits({**parameters, name: parameters[name] + delta}, inputs)
        return (np.logaddexp(0, logits) - y_true * logits).sum()

    gradients = network.gradients(parameters, inputs, y_true)
    assert gradients.keys() == parameters.keys()
    for name, (row_indices, gradient) in gradients.items():
        delta = 1e-6 * rng.normal(size=parameters[name].shape)
        central_difference = (
            compute_loss(name, delta) - compute_loss(name, -delta)
        ) / 2
        assert (gradient * delta[row_indices]).sum() == pytest.approx(
            central_difference, rel=1e-4
        )


def test_learning_rate_warmup_and_decay():
    settings = TrainingSettings(learning_rate=1.0, warmup_steps=1)
    assert [settings.rate_at(step, 4) for step in range(6)] == [
        0.5,
        0.75,
        0.5,
        0.25,
        0,
        0,
    ]
    with pytest.raises(ValueError):
        TrainingSettings(epochs=0)


def test_only_the_best_candidate_is_saved(spark, data_dir, tmp_path):
    rows = training.select_candidate(
        load_examples(spark, data_dir), str(tmp_path)
    ).collect()
    scores = {}
    for candidate_no in (1, 2, 3):
        candidate_rows = [row for row in rows if row.candidate_no == candidate_no]
        scores[candidate_no] = np.mean(
            [
                2 * row.tp / max(2 * row.tp + row.fp + row.fn, 1)
                for row in candidate_rows
            ]
        )
        assert [row.macro_f1 for row in candidate_rows] == pytest.approx(
            [scores[candidate_no]] * 18
        )
    assert len({row.settings for row in rows}) == 3
    assert len({(row.label, row.tp + row.fn) for row in rows}) == 18
    assert {row.candidate_no for row in rows if row.is_best} == {
        max(scores, key=scores.get)
    }
    assert len(list(tmp_path.iterdir())) == 1
    (saved_metrics,) = store.load_model_card(spark, str(tmp_path))["training"]["epochs"]
    assert saved_metrics["macro_f1"] == pytest.approx(max(scores.values()))
    assert saved_metrics["macro_f1"] > 0.8


def test_predictions_are_unchanged_after_reload_and_agree_with_saved_model(
    spark, data_dir
):
    rows = {
        row.row_id: row
        for row in queries.train_reload_predict(spark, data_dir).collect()
    }
    scores = label_scores(spark, data_dir).collect()
    assert len(scores) == 18 * len(rows)
    assert all(row.same_after_reload for row in rows.values())
    matches = [
        (rows[score.row_id].confidences[LABELS.index(score.label)] > 0.5)
        == score.predicted
        for score in scores
    ]
    assert np.mean(matches) > 0.9


def test_relevance_is_learned_from_past_verdicts(spark, data_dir):
    predictions_df = queries.learn_article_relevance(spark, data_dir)
    assert_matches_sql(
        predictions_df.select("article_id", "truth"),
        get_definition("relevance_truth"),
        data_dir,
    )
    val_rows = validation_rows(predictions_df.collect())
    assert (
        macro_f1(
            [[row.predicted] for row in val_rows], [[row.truth] for row in val_rows]
        )
        > 0.75
    )


def test_topics_are_learned_from_past_verdicts(spark, data_dir):
    larger_dir = str(Path(data_dir).with_name("sf0.1"))
    predictions_df = queries.learn_article_topics(spark, larger_dir)
    assert_matches_sql(
        predictions_df.select("article_id", "truth"),
        get_definition("topic_truth"),
        larger_dir,
    )
    val_rows = validation_rows(predictions_df.collect())
    majority_baseline = max(Counter(row.truth for row in val_rows).values()) / len(
        val_rows
    )
    assert {row.predicted_topic for row in val_rows} == set(TOPICS)
    assert (
        np.mean([row.predicted_topic == row.truth for row in val_rows])
        > majority_baseline + 0.1
    )


def test_training_handles_edge_case_articles(spark, awkward_dir):
    relevance = queries.learn_article_relevance(spark, awkward_dir)
    assert_matches_sql(
        relevance.select("article_id", "truth"),
        get_definition("relevance_truth"),
        awkward_dir,
    )
    assert validation_rows(relevance.collect())
    assert all(
        0 <= row.confidence <= 1 and row.predicted == (row.confidence > 0.5)
        for row in relevance.collect()
    )

    topics = queries.learn_article_topics(spark, awkward_dir)
    assert_matches_sql(
        topics.select("article_id", "truth"), get_definition("topic_truth"), awkward_dir
    )
    rows = topics.collect()
    assert validation_rows(rows)
    assert {row.predicted_topic for row in rows} <= {
        row.truth for row in rows if row.split == "train"
    }


def test_validation_labels_do_not_leak_into_training(spark, awkward_dir, tmp_path):
    examples = load_examples(spark, awkward_dir)
    settings = TrainingSettings(epochs=1)
    baseline_run = training.train_classifier(examples, str(tmp_path), settings=settings)
    flipped_df = baseline_run.examples.selectExpr(
        "entry_id",
        "description",
        "if(split = 'train', truth, transform(truth, value -> 1 - value)) AS truth",
    )
    flipped_run = training.train_classifier(
        flipped_df, str(tmp_path), settings=settings
    )
    for name, values in baseline_run.model.parameters.items():
        assert np.array_equal(values, flipped_run.model.parameters[name])


def test_completed_stages_are_reused_without_rewriting_files(
    spark, small_dir, tmp_path
):
    def run_pipeline(**options):
        return stages.prepare_and_train(
            spark, table_path(small_dir, "tracker"), str(tmp_path), **options
        )

    def snapshot_files():
        return {
            (path, path.stat().st_mtime_ns)
            for path in tmp_path.rglob("*")
            if path.is_file()
        }

    # Simulate a model card truncated by an interrupted write.
    (tmp_path / "model" / "v000001-0").mkdir(parents=True)
    (tmp_path / "model" / "v000001-0" / store.MODEL_CARD_FILE).write_text('{"kind": ')
    entry_count = spark.read.parquet(table_path(small_dir, "tracker")).count()
    train_count = load_examples(spark, small_dir).count() * 4 // 5

    assert run_pipeline() == [
        ("prepare", "built", entry_count),
        ("model", "built", train_count),
    ]
    initial_snapshot = snapshot_files()
    assert run_pipeline() == [
        ("prepare", "reused", entry_count),
        ("model", "reused", train_count),
    ]
    assert snapshot_files() == initial_snapshot
    assert run_pipeline(regenerate=True) == [
        ("prepare", "built", entry_count),
        ("model", "reused", train_count),
    ]
    assert snapshot_files() > initial_snapshot
    with pytest.raises(FileNotFoundError, match="gone.parquet"):
        stages.prepare_and_train(spark, f"{tmp_path}/gone.parquet", str(tmp_path))
