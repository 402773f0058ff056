"""Training jobs. Each saves its model under `output`, to be loaded with `dealsift.models.store.load_model`."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from dealsift.frames import create_report_df
from dealsift.functions.sql import array, literal
from dealsift.jobs.concurrency import run_concurrently
from dealsift.models import full_batch, store
from dealsift.models.base import LabelModel
from dealsift.models.mini_batch import (
    Epoch,
    TrainingSet,
    TrainingSettings,
    train_epochs,
    training_set,
)
from dealsift.models.networks import HashedLinear, Network
from dealsift.models.token_model import TokenModel
from dealsift.operators.predictions import with_predictions
from dealsift.operators.splitting import SEED, VALIDATION_SHARE, Split, split_rows
from dealsift.operators.tracker import normalise_tracker, build_training_examples
from dealsift.sources.files import read_file
from dealsift.sources.storage import write_table
from dealsift.sources.versions import Versions
from dealsift.taxonomy import LABELS

log = logging.getLogger(__name__)

OUTCOME_COLUMNS = ("split", "truth", "confidences", "predicted")

DEFAULT_CANDIDATES = (
    TrainingSettings(
        learning_rate=0.2, batch_size=64, weight_decay=0.01, warmup_steps=5
    ),
    TrainingSettings(),
    TrainingSettings(learning_rate=1.5, batch_size=16, weight_decay=0.0),
)


@dataclass(frozen=True)
class LearningTask:
    """Configuration of a classification task. Examples need the `key` and `text` columns and the 0/1 array `truth`.

    Rows with a null `truth` are excluded from training and validation. `shards` is the number of parallel training
    tasks: more shards run faster but make less progress per epoch, and 0 derives the number from the example count.
    """

    name: str = "deal-labels"
    labels: Sequence[str] = LABELS
    key: str = "entry_id"
    text: str = "description"
    network: Network = HashedLinear()
    validation_share: float = VALIDATION_SHARE
    split_seed: int = SEED
    shards: int = 0

    def split(self, examples: DataFrame) -> Split:
        """Split the examples into training and validation sets."""
        return split_rows(
            examples,
            self.key,
            self.validation_share,
            self.split_seed,
            labelled="truth IS NOT NULL",
        )


@dataclass(frozen=True)
class TrainedClassifier:
    """The saved model, the examples with their `split` column, and the training set's positive count per label."""

    task: LearningTask
    model: LabelModel
    examples: DataFrame
    positives: list[int]

    def predictions(self) -> DataFrame:
        """Return every example with the model's logits, confidences and predictions."""
        return with_predictions(
            self.model.with_logits(self.examples, self.task.text), self.model.labels
        )

    def likeliest_label(self) -> str:
        """Return SQL for the highest-logit label among those seen in training. Assumes mutually exclusive labels."""
        candidates = (
            f"if({positives} > 0, named_struct('logit', logits[{index}], 'label', {literal(label)}), NULL)"
            for index, (label, positives) in enumerate(
                zip(self.model.labels, self.positives, strict=True)
            )
        )
        return f"array_max({array(candidates)}).label"


DEAL_LABELS = LearningTask()
DEFAULT_SETTINGS = TrainingSettings()


def train_classifier(
    examples: DataFrame,
    output: str,
    task: LearningTask = DEAL_LABELS,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> TrainedClassifier:
    """Split the examples, train, and save the epoch with the best validation macro F1 (the earliest on ties).

    Every epoch is saved under `checkpoints`. Only the best checkpoint and the latest of the others are retained.
    """
    spark = examples.sparkSession
    split = task.split(examples)
    checkpoints = Versions(spark, f"{output}/checkpoints")
    version_offset = checkpoints.last_number
    with training_set(
        split, task.key, task.text, task.labels, task.network, task.shards
    ) as data:
        record, best = _build_training_record(data, split, settings), None
        for epoch in train_epochs(data, data.untrained_model(task.name), settings):
            log.info("Epoch %d: %s", epoch.number, epoch.overall)
            best = epoch if best is None or epoch.score > best.score else best
            record["epochs"].append(_build_epoch_record(epoch))
            store.save_model(epoch.model, checkpoints, record)
            latest_non_best = epoch.number - 1 if best is epoch else epoch.number
            checkpoints.keep_only(
                version_offset + best.number, version_offset + latest_non_best
            )
    model = store.save_model(
        best.model, Versions(spark, output), {**record, "best_epoch": best.number}
    )
    return TrainedClassifier(task, model, split.rows, data.positives["train"])


def train_from_file(
    spark: SparkSession,
    path: str,
    output: str,
    validation_share: float = VALIDATION_SHARE,
    split_seed: int = SEED,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> TrainedClassifier:
    """Run `train_classifier` on any tabular file with a Description column. Tick columns are optional.

    A missing label column defaults to 0 and logs a warning. The file is parsed once and stored under `examples`.
    """
    examples = build_training_examples(normalise_tracker(read_file(spark, path)))
    with Versions(spark, f"{output}/examples").new() as folder:
        stored_examples = write_table(examples, f"{folder}/examples.parquet")
    task = LearningTask(validation_share=validation_share, split_seed=split_seed)
    return train_classifier(stored_examples, output, task, settings)


def load_training_history(spark: SparkSession, output: str) -> DataFrame:
    """Load validation metrics and losses from a classifier's model card, with one row per epoch and label."""
    record = store.load_model_card(spark, output)["training"]
    rows = [
        {**epoch, **label_metrics, "is_best": epoch["epoch"] == record["best_epoch"]}
        for epoch in record["epochs"]
        for label_metrics in epoch["labels"]
    ]
    schema = """epoch int, label string, label_precision double, label_recall double, label_f1 double,
        macro_precision double, macro_recall double, macro_f1 double, exact_match_accuracy double, is_best boolean,
        label_log_loss double, log_loss double"""
    return create_report_df(spark, rows, schema)


def select_candidate(
    examples: DataFrame,
    output: str,
    candidates: Sequence[TrainingSettings] = DEFAULT_CANDIDATES,
    task: LearningTask = DEAL_LABELS,
) -> DataFrame:
    """Train each candidate on the same split and save only the model with the best macro F1 (the first on ties).

    Returns validation metrics for every candidate and label.
    """
    spark = examples.sparkSession
    split = task.split(examples)
    with training_set(
        split, task.key, task.text, task.labels, task.network, task.shards
    ) as data:

        def train_candidate(settings: TrainingSettings) -> Epoch:
            epochs = train_epochs(data, data.untrained_model(task.name), settings)
            return max(epochs, key=lambda epoch: epoch.score)

        best_epochs = run_concurrently(
            spark, *(partial(train_candidate, settings) for settings in candidates)
        )

    results = list(zip(candidates, best_epochs, strict=True))
    settings, best = max(results, key=lambda result: result[1].score)
    record = {
        **_build_training_record(data, split, settings),
        "epochs": [_build_epoch_record(best)],
        "best_epoch": best.number,
    }
    store.save_model(best.model, Versions(spark, output), record)
    rows = [
        {
            **label_metrics,
            "candidate_no": candidate_no,
            "settings": ", ".join(
                f"{name}={value}" for name, value in asdict(settings).items()
            ),
            "validation_rows": split.validation_rows,
            "macro_f1": epoch.overall["macro_f1"],
            "is_best": epoch is best,
        }
        for candidate_no, (settings, epoch) in enumerate(results, 1)
        for label_metrics in epoch.per_label
    ]
    columns = "candidate_no int, label string, settings string, validation_rows bigint, tp bigint, fp bigint, fn bigint"
    return create_report_df(spark, rows, f"{columns}, macro_f1 double, is_best boolean")


def fit_token_model(
    examples: DataFrame, output: str, penalty: float = 0.01
) -> DataFrame:
    """Fit a regularised model per label to convergence on all examples, save it and return the objective values."""
    fit = full_batch.fit_logistic(examples, LABELS, penalty)
    rows = [
        {
            "label": label,
            "example_count": fit.example_count,
            "positives": positives,
            "objective": objective,
        }
        for label, positives, objective in zip(
            LABELS, fit.positives, fit.objectives, strict=True
        )
        if fit.example_count
    ]
    if rows:
        store.save_model(
            fit.model,
            Versions(examples.sparkSession, output),
            {"penalty": penalty, "labels": rows},
        )
    schema = "label string, example_count bigint, positives bigint, objective double"
    return create_report_df(examples.sparkSession, rows, schema)


def continue_training(
    model: TokenModel,
    examples: DataFrame,
    output: str,
    epochs: int = 3,
    learning_rate: float = 0.1,
    weight_decay: float = 0.01,
) -> DataFrame:
    """Fine-tune a token model with gradient descent, save it and return the per-label history starting at epoch 0.

    Every epoch is saved under `checkpoints` and, once complete, replaces the previous checkpoint from this call.
    If checkpoints already exist, training resumes from the last complete one, which is retained alongside the latest.
    """
    spark = examples.sparkSession
    checkpoints = Versions(spark, f"{output}/checkpoints")
    completed_epochs, history = checkpoints.last_number, []
    if completed_epochs:
        log.info("Resuming after epoch %d", completed_epochs)
        model = store.load_model(spark, checkpoints.root)
        history = store.load_model_card(spark, checkpoints.root)["training"]["history"]

    steps = max(epochs - completed_epochs, 0)
    states = full_batch.run_gradient_descent(
        model.in_label_order(LABELS), examples, steps, learning_rate, weight_decay
    )
    for epoch, state in enumerate(states, completed_epochs):
        model = state.model
        label_metrics = zip(
            model.labels,
            state.log_losses,
            model.biases,
            state.weight_norms,
            strict=True,
        )
        history = [entry for entry in history if entry["epoch"] < epoch] + [
            {
                "epoch": epoch,
                "label": label,
                "log_loss": loss,
                "bias": bias,
                "weight_norm": norm,
            }
            for label, loss, bias, norm in label_metrics
        ]
        if epoch > completed_epochs:
            store.save_model(model, checkpoints, {"history": history}, epoch)
            checkpoints.keep_only(epoch)
    if history:
        store.save_model(model, Versions(spark, output), {"history": history})
    return create_report_df(
        spark,
        history,
        "epoch int, label string, log_loss double, bias double, weight_norm double",
    )


def _build_training_record(
    data: TrainingSet, split: Split, settings: TrainingSettings
) -> dict[str, Any]:
    positives = {
        name: dict(zip(data.labels, counts, strict=True))
        for name, counts in data.positives.items()
    }
    log.info("Positive examples per label: %s", positives)
    if not split.train_rows:
        log.warning("There are no training rows, so the model will predict no label")
    split_sizes = {
        "train_rows": split.train_rows,
        "validation_rows": split.validation_rows,
    }
    return {
        **split_sizes,
        "positives": positives,
        "settings": asdict(settings),
        "epochs": [],
    }


def _build_epoch_record(epoch: Epoch) -> dict[str, Any]:
    return {"epoch": epoch.number, **epoch.overall, "labels": epoch.per_label}
