"""Evaluate training runs and saved models using the tracker as ground truth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealsift.models.store import load_latest_model, iter_model_batches
from dealsift.operators import metrics, monitoring, thresholds
from dealsift.operators.predictions import predict
from dealsift.plans.inputs import load_examples
from dealsift.sources.tables import load_table
from dealsift.taxonomy import LABELS

_CHECKPOINT_KEYS = ("run_id", "epoch")
_MODELS_PER_PASS = 32


def label_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-label precision, recall and F1 for each run and epoch."""
    counts = metrics.confusion_counts(
        _load_validation_outputs(spark, data_dir), _CHECKPOINT_KEYS, LABELS
    )
    return metrics.with_label_metrics(counts).drop("all_right")


def macro_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute macro precision, recall and F1, plus exact-match accuracy, for each run and epoch."""
    counts = metrics.confusion_counts(
        _load_validation_outputs(spark, data_dir), _CHECKPOINT_KEYS, LABELS
    )
    return metrics.macro_metrics(counts, _CHECKPOINT_KEYS)


def best_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each run's best epoch and the two checkpoints to retain."""
    return metrics.select_checkpoints_to_keep(macro_metrics(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute macro metrics at thresholds from 5 to 95 percent for threshold tuning."""
    return thresholds.sweep_thresholds(
        _load_validation_outputs(spark, data_dir), _CHECKPOINT_KEYS
    )


def best_label_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the threshold that maximises F1 for each label, along with the F1 at the default threshold."""
    return thresholds.find_best_thresholds(
        _load_validation_outputs(spark, data_dir), _CHECKPOINT_KEYS, LABELS
    )


def confidence_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted confidence with observed label frequency."""
    return thresholds.calibration_bins(
        _load_validation_outputs(spark, data_dir), _CHECKPOINT_KEYS, LABELS
    )


def saved_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare all saved models on the full tracker."""
    return monitoring.compare_models(
        load_examples(spark, data_dir),
        iter_model_batches(spark, data_dir, _MODELS_PER_PASS),
    )


def tracker_gap_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each label, return the 50 entries most likely to be missing it, ranked by the latest model's confidence."""
    model = load_latest_model(spark, data_dir).in_label_order(LABELS)
    return monitoring.find_likely_missing_labels(
        predict(load_examples(spark, data_dir), model), LABELS
    )


def _load_validation_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    eval_logits = load_table(spark, data_dir, "eval_logits")
    return metrics.join_valid_outputs(
        eval_logits, load_examples(spark, data_dir), len(LABELS)
    )
