"""A restartable preparation and training pipeline that skips completed stages."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import SparkSession

from dealsift.jobs import preparation, training
from dealsift.jobs.prediction import predict_texts
from dealsift.models import store
from dealsift.models.mini_batch import TrainingSettings
from dealsift.operators.tracker import build_training_examples
from dealsift.sources import storage

log = logging.getLogger(__name__)

_SMOKE_TEST_TEXTS = (
    "A port authority switched on a private 5G network, and a local vendor supplies the radios.",
    "An operator will resell network slicing with edge computing to hospitals from next March.",
)


class StageResult(NamedTuple):
    """A stage's action ('built' or 'reused') and the number of rows used to produce its stored output."""

    stage: str
    action: str
    row_count: int


def prepare_and_train(
    spark: SparkSession,
    tracker_path: str,
    folder: str,
    regenerate: bool = False,
    settings: TrainingSettings = training.DEFAULT_SETTINGS,
    task: training.LearningTask = training.DEAL_LABELS,
) -> list[StageResult]:
    """Run both stages in `folder`. `regenerate` rebuilds the training file but never retrains a saved model."""
    return [
        run_prepare_stage(spark, tracker_path, folder, regenerate),
        run_model_stage(spark, folder, settings, task),
    ]


def run_prepare_stage(
    spark: SparkSession, tracker_path: str, folder: str, regenerate: bool = False
) -> StageResult:
    """Write the training file unless a complete one exists. The tracker must exist, but tick columns are optional."""
    if not storage.glob_exists(spark, tracker_path):
        raise FileNotFoundError(f"The tracker {tracker_path} does not exist")
    output = f"{folder}/training_data"
    row_count = preparation.get_training_row_count(spark, output)
    if row_count is not None and not regenerate:
        return StageResult("prepare", "reused", row_count)
    preparation.prepare_file(spark, tracker_path, output, strict=False)
    return StageResult(
        "prepare", "built", preparation.get_training_row_count(spark, output)
    )


def run_model_stage(
    spark: SparkSession,
    folder: str,
    settings: TrainingSettings,
    task: training.LearningTask,
) -> StageResult:
    """Train on the verified training file, or smoke test the saved model if a complete one already exists."""
    output = f"{folder}/model"
    model_exists = store.has_model(spark, output)
    if model_exists:
        sample_predictions = predict_texts(
            spark, store.load_model(spark, output), _SMOKE_TEST_TEXTS
        )
        for record in sample_predictions.take(len(_SMOKE_TEST_TEXTS)):
            log.info(
                "%s: %s",
                record.text,
                [label for label, predicted in record.predictions.items() if predicted],
            )
    else:
        prepared = preparation.load_training_file(
            spark, f"{folder}/training_data", verify=True
        )
        training.train_classifier(
            build_training_examples(prepared), output, task, settings
        )
    train_rows = store.load_model_card(spark, output)["training"]["train_rows"]
    return StageResult("model", "reused" if model_exists else "built", train_rows)
