"""Precision, recall, F1 and exact match accuracy for multi-label predictions.

`scored` rows have the arrays `logits` and `truth` in the same label order. A label is predicted if its logit is
above 0 (confidence above 0.5). `keys` are the columns to group by, such as run and epoch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from dealsift.frames import aggregate, evaluate_once
from dealsift.functions.numeric import ratio_or_zero
from dealsift.functions.sql import array, literal

_LABEL_METRICS = {
    "precision": ratio_or_zero("tp", "tp + fp"),
    "recall": ratio_or_zero("tp", "tp + fn"),
    "f1": ratio_or_zero("2 * tp", "2 * tp + fp + fn"),
}

# Aggregates over the rows of `confusion_counts`. Macro F1 is the mean of the F1 values, not the F1 of the means.
MACRO_METRICS = {
    "example_count": "max(tp + fp + fn + tn)",
    **{f"macro_{name}": f"avg({expr})" for name, expr in _LABEL_METRICS.items()},
    "exact_match_accuracy": "max(all_right) / max(tp + fp + fn + tn)",
}

# Mean binary cross-entropy over the rows of `explode_labels`, in a numerically stable form that avoids overflow.
LOG_LOSS = "avg(greatest(logit, 0) + log1p(exp(-abs(logit))) - if(is_true, logit, 0))"

# Round macro F1 to this many decimals before comparing, so floating-point summation order cannot break a tie.
COMPARISON_DECIMALS = 9


def join_valid_outputs(
    eval_logits: DataFrame, examples: DataFrame, label_count: int
) -> DataFrame:
    """Return run_id, epoch, logits and truth for recorded outputs with an example and one finite logit per label.

    `truth` (up to 63 labels) is packed into a bitmask for the join, which is much smaller than the array.
    """
    if label_count > 63:
        raise ValueError(f"Recorded outputs may have 63 labels, not {label_count}")
    finite = eval_logits.filter(
        f"size(logits) = {label_count} AND forall(logits, x -> abs(x) < float('infinity'))"
    )
    deduplicated = finite.dropDuplicates(["entry_id", "run_id", "epoch"])
    packed = " | ".join(
        f"shiftleft(bigint(flags[{i}]), {i})" for i in range(label_count)
    )
    unpacked = array(f"int(getbit(bits, {i}))" for i in range(label_count))
    truth = evaluate_once(examples, flags="truth").selectExpr(
        "entry_id", f"{packed} AS bits"
    )
    return deduplicated.join(truth, "entry_id").selectExpr(
        "run_id", "epoch", "logits", f"{unpacked} AS truth"
    )


def explode_labels(scored: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per example and label with `keep_cols`, place (zero-based label index), logit and is_true."""
    exploded = scored.selectExpr(
        *keep_cols, "truth", "posexplode(logits) AS (place, logit)"
    )
    return exploded.selectExpr(
        *keep_cols, "place", "double(logit) AS logit", "truth[place] = 1 AS is_true"
    )


def confusion_counts(
    scored: DataFrame, keys: Sequence[str], labels: Sequence[str], **aggs: str
) -> DataFrame:
    """Count tp, fp, fn, tn and exact matches (`all_right`) per group and label in a single shuffle.

    `aggs` are additional aggregate expressions over the rows of `explode_labels`, such as `LOG_LOSS`.
    """
    exact_match = " AND ".join(
        f"int(logits[{i}] > 0) = truth[{i}]" for i in range(len(labels))
    )
    counts = aggregate(
        explode_labels(
            scored.selectExpr("*", f"{exact_match} AS is_all_right"),
            *keys,
            "is_all_right",
        ),
        [*keys, "place"],
        tp="count_if(logit > 0 AND is_true)",
        fp="count_if(logit > 0 AND NOT is_true)",
        fn="count_if(logit <= 0 AND is_true)",
        tn="count_if(logit <= 0 AND NOT is_true)",
        all_right="count_if(is_all_right)",
        **aggs,
    )
    return counts.selectExpr(
        *keys,
        f"{literal(labels)}[place] AS label",
        "tp",
        "fp",
        "fn",
        "tn",
        "all_right",
        *aggs,
    )


def with_label_metrics(counts: DataFrame) -> DataFrame:
    """Add label_precision, label_recall and label_f1 to confusion counts; each is 0 where it is undefined."""
    return counts.selectExpr(
        "*", *(f"{expr} AS label_{name}" for name, expr in _LABEL_METRICS.items())
    )


def macro_metrics(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute macro-averaged metrics and exact match accuracy per group."""
    return aggregate(counts, keys, **MACRO_METRICS)


def best_by_macro_f1(candidate_col: str) -> str:
    """Build a SQL aggregate for the `candidate_col` value with the highest macro F1, taking the lowest on ties."""
    return f"min_by({candidate_col}, struct(-bround(macro_f1, {COMPARISON_DECIMALS}), {candidate_col}))"


def select_checkpoints_to_keep(epoch_metrics: DataFrame) -> DataFrame:
    """Flag each run's best epoch (`is_best`) and the epochs to retain (`is_kept`): the best and the latest non-best."""
    run_window = "OVER (PARTITION BY run_id)"
    flagged = epoch_metrics.selectExpr(
        "run_id",
        "epoch",
        "macro_f1",
        f"epoch = {best_by_macro_f1('epoch')} {run_window} AS is_best",
    )
    return flagged.selectExpr(
        "*",
        f"is_best OR epoch <=> max(if(is_best, NULL, epoch)) {run_window} AS is_kept",
    )
