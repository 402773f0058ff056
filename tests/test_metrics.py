"""Test metrics and threshold selection against hand-computed values and brute-force references."""

from fractions import Fraction

import numpy as np
import pytest

from dealsift.operators import metrics, thresholds
from tests.comparing import assert_same_rows
from tests.helpers import create_df, macro_f1

SCORED_SCHEMA = "logits array<float>, truth array<int>"


def test_metrics_match_hand_computed_values(spark):
    rows = [
        ([2.0, -0.4, -1.0], [1, 0, 0]),
        ([0.0, 0.4, -1.0], [0, 0, 0]),
        ([-1.0, 0.8, 0.0], [1, 1, 0]),
    ]
    counts_df = metrics.confusion_counts(
        create_df(spark, SCORED_SCHEMA, rows), [], ["a", "b", "never"]
    )
    assert_same_rows(
        metrics.with_label_metrics(counts_df)
        .select("label", "label_precision", "label_recall", "label_f1")
        .collect(),
        [("a", 1.0, 0.5, 2 / 3), ("b", 0.5, 1.0, 2 / 3), ("never", 0.0, 0.0, 0.0)],
    )
    assert tuple(metrics.macro_metrics(counts_df, []).first()) == pytest.approx(
        (3, 0.5, 0.5, 4 / 9, 1 / 3)
    )


def test_retains_best_and_latest_non_best_checkpoints(spark):
    scores = [
        (1, 1, 0.5),
        (1, 2, 0.5 + 1e-12),
        (1, 3, 0.4),
        (2, 1, 0.1),
        (2, 2, 0.2),
        (2, 3, 0.3),
        (3, 7, 0.0),
    ]
    checkpoints = metrics.select_checkpoints_to_keep(
        create_df(spark, "run_id int, epoch int, macro_f1 double", scores)
    ).collect()
    assert {row[:2] for row in checkpoints if row.is_best} == {(1, 1), (2, 3), (3, 7)}
    assert {row[:2] for row in checkpoints if row.is_kept} == {
        (1, 1),
        (1, 3),
        (2, 2),
        (2, 3),
        (3, 7),
    }


def test_threshold_sweep_matches_per_threshold_evaluation(spark):
    rng = np.random.default_rng(1)
    logits = rng.choice([-800, -3, -0.5, 0, 0.5, 3, 800], (200, 2))
    y_true = rng.integers(0, 2, (200, 2))
    scored_df = create_df(
        spark, SCORED_SCHEMA, zip(logits.tolist(), y_true.tolist(), strict=True)
    )
    expected = []
    for threshold_pct in (0, 37, 38, 50, 99):
        y_pred = (0.5 + 0.5 * np.tanh(logits / 2) > threshold_pct / 100).astype(int)
        expected.append(
            (
                threshold_pct,
                macro_f1(y_pred, y_true),
                float((y_pred == y_true).all(axis=1).mean()),
            )
        )
    sweep_df = thresholds.sweep_thresholds(scored_df, [], [99, 50, 0, 38, 37])
    assert_same_rows(
        sweep_df.select("threshold_pct", "macro_f1", "exact_match_accuracy").collect(),
        expected,
    )
    with pytest.raises(ValueError, match="0 to 99"):
        thresholds.sweep_thresholds(scored_df, [], [100])


def test_best_thresholds_match_brute_force_search(spark):
    rng = np.random.default_rng(0)
    logits = (
        rng.normal(size=(300, 5)) * [1, 1e-3, 1e30, 1e-42, 1] + [0, 3, 0, 0, 0]
    ).astype(np.float32)
    y_true = (logits > np.median(logits, axis=0)) ^ (rng.random(logits.shape) < 0.2)
    y_true[:, -1] = False

    def compute_f1(label_index, threshold):
        y_pred = logits[:, label_index] > threshold
        return Fraction(
            2 * int((y_pred & y_true[:, label_index]).sum()),
            int(y_pred.sum() + y_true[:, label_index].sum()) or 1,
        )

    expected = []
    for label_index, label in enumerate("abcde"):
        best_f1, _, threshold = max(
            (compute_f1(label_index, threshold), -abs(threshold), threshold)
            for threshold in [0.0, *logits[:, label_index].tolist()]
        )
        expected.append(
            (label, threshold, float(best_f1), float(compute_f1(label_index, 0)))
        )
    scored_df = create_df(
        spark,
        SCORED_SCHEMA,
        zip(logits.tolist(), y_true.astype(int).tolist(), strict=True),
    )
    assert (
        sorted(
            thresholds.find_best_thresholds(scored_df, [], list("abcde"))
            .drop("threshold")
            .collect()
        )
        == expected
    )
