"""Tune confidence thresholds on validation outputs. Takes the same inputs as `dealsift.operators.metrics`."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence

from pyspark.sql import DataFrame

from dealsift.frames import aggregate, evaluate_once
from dealsift.functions.numeric import ratio_or_zero, sigmoid
from dealsift.functions.sql import literal
from dealsift.operators.metrics import MACRO_METRICS, explode_labels

# Number of logit bins per power of two. Regardless of the data, this bounds both the bins per label (under 36,000)
# and the distinct single-precision values per bin (under 200,000).
_BINS_PER_OCTAVE = 64
_MIN_EXPONENT = -1075


def sweep_thresholds(
    scored: DataFrame, keys: Sequence[str], percents: Sequence[int] = range(5, 100, 5)
) -> DataFrame:
    """Compute macro metrics and the mean predicted label count at each threshold (an integer percent from 0 to 99).

    To avoid replicating examples per threshold, each confidence is mapped to a level (the number of thresholds it
    exceeds) and the levels are counted. An example is an exact match from the level of its highest-scoring negative
    label up to that of its lowest-scoring positive label. This range is counted once, on the example's first label.
    """
    if not set(percents) <= set(range(100)):
        raise ValueError(
            f"Thresholds must be whole percents from 0 to 99, not {percents}"
        )
    percents = sorted(set(percents))
    thresholds_below = literal(
        [bisect_left(percents, percent) for percent in range(102)]
    )

    def to_level(confidence: str) -> str:
        nearest_percent = f"int(100 * {confidence} + 0.5D)"
        return f"{thresholds_below}[{nearest_percent} + int({confidence} > {nearest_percent} / 100D)]"

    def filter_logits(truth: int) -> str:
        return f"filter(logits, (value, at) -> truth[at] = {truth})"

    bounds = evaluate_once(
        scored,
        strongest_absent=f"coalesce({sigmoid(f'array_max({filter_logits(0)})')}, 0D)",
        weakest_present=f"coalesce({sigmoid(f'array_min({filter_logits(1)})')}, 1D)",
    ).selectExpr(
        "*",
        f"{to_level('strongest_absent')} AS right_from",
        f"{to_level('weakest_present')} AS right_until",
    )
    exploded = explode_labels(bounds, *keys, "right_from", "right_until").selectExpr(
        "*", f"{sigmoid('logit')} AS confidence"
    )
    levels = exploded.selectExpr(
        *keys,
        "place",
        "is_true",
        f"{to_level('confidence')} AS level",
        "if(place = 0, right_from, 0) AS right_from",
        "if(place = 0, right_until, 0) AS right_until",
    )
    histogram = aggregate(levels, levels.columns, examples="count(*)")
    counts = aggregate(
        histogram.selectExpr(
            "*", f"posexplode({literal(percents)}) AS (step, threshold_pct)"
        ),
        [*keys, "threshold_pct", "place"],
        tp="sum(if(level > step AND is_true, examples, 0))",
        fp="sum(if(level > step AND NOT is_true, examples, 0))",
        fn="sum(if(level <= step AND is_true, examples, 0))",
        tn="sum(if(level <= step AND NOT is_true, examples, 0))",
        all_right="sum(if(right_from <= step AND step < right_until, examples, 0))",
    )
    mean_labels = "sum(tp + fp) / max(tp + fp + fn + tn)"
    return aggregate(
        counts, [*keys, "threshold_pct"], **MACRO_METRICS, mean_labels=mean_labels
    ).drop("example_count")


def find_best_thresholds(
    scored: DataFrame, keys: Sequence[str], labels: Sequence[str]
) -> DataFrame:
    """Find the cutoff that maximises F1 for each group and label, among 0 and all observed logits.

    Logits strictly above the cutoff are predicted positive. Ties go to the cutoff nearest 0, then to the higher one.
    Cumulative counts are computed in two stages, across and within logit bins, to avoid sorting a label in one task.
    """
    group_cols = [*keys, "place"]
    partition = ", ".join(group_cols)
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    bin_expr = f"coalesce(int(signum(logit) * ceil({_BINS_PER_OCTAVE} * (log2(abs(logit)) - {_MIN_EXPONENT}))), 0)"

    exploded = explode_labels(scored, *keys)
    count_exprs = {"positives": "count_if(is_true)", "examples": "count(*)"}
    cutoffs = aggregate(exploded, [*group_cols, "logit"], **count_exprs).selectExpr(
        "*", f"{bin_expr} AS band"
    )
    bins = aggregate(
        exploded.selectExpr("*", f"{bin_expr} AS band"),
        [*group_cols, "band"],
        **count_exprs,
    ).selectExpr(
        *group_cols,
        "band",
        f"coalesce(sum(positives) OVER (PARTITION BY {partition} ORDER BY band DESC {frame}), 0) AS positives_above",
        f"coalesce(sum(examples) OVER (PARTITION BY {partition} ORDER BY band DESC {frame}), 0) AS examples_above",
        f"sum(positives) OVER (PARTITION BY {partition}) AS all_positives",
        f"sum(if(band > 0, positives, 0)) OVER (PARTITION BY {partition}) AS default_tp",
        f"sum(if(band > 0, examples, 0)) OVER (PARTITION BY {partition}) AS default_predicted",
    )
    bin_window = f"OVER (PARTITION BY {partition}, band ORDER BY logit DESC {frame})"
    cumulative_counts = cutoffs.join(bins, [*group_cols, "band"]).selectExpr(
        "*",
        f"positives_above + coalesce(sum(positives) {bin_window}, 0) AS tp",
        f"examples_above + coalesce(sum(examples) {bin_window}, 0) AS predicted",
    )
    default_f1 = (
        f"max({ratio_or_zero('2 * default_tp', 'default_predicted + all_positives')})"
    )
    f1 = ratio_or_zero("2 * tp", "predicted + all_positives")
    best = f"""greatest(max(named_struct('f1', {f1}, 'nearness', -abs(logit), 'cut', logit)),
                        named_struct('f1', {default_f1}, 'nearness', 0D, 'cut', 0D))"""
    return aggregate(
        cumulative_counts, group_cols, best=best, default_f1=default_f1
    ).selectExpr(
        *keys,
        f"{literal(labels)}[place] AS label",
        "best.cut AS best_logit",
        f"{sigmoid('best.cut')} AS threshold",
        "best.f1 AS best_f1",
        "default_f1",
    )


def calibration_bins(
    scored: DataFrame, keys: Sequence[str], labels: Sequence[str], num_bins: int = 10
) -> DataFrame:
    """Compute the mean confidence and observed positive rate for each group, label and confidence bin."""
    exploded = explode_labels(scored, *keys).selectExpr(
        "*", f"{sigmoid('logit')} AS confidence"
    )
    bin_stats = aggregate(
        exploded.selectExpr(
            "*", f"least(int({num_bins} * confidence), {num_bins - 1}) AS bin_no"
        ),
        [*keys, "place", "bin_no"],
        example_count="count(*)",
        mean_confidence="avg(confidence)",
        positive_rate="avg(int(is_true))",
    )
    return bin_stats.selectExpr(
        *keys,
        f"{literal(labels)}[place] AS label",
        "bin_no",
        "example_count",
        "mean_confidence",
        "positive_rate",
    )
