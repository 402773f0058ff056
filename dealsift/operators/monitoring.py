"""Model monitoring: drift from the training data, the impact of a new version, and likely missing labels."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealsift.frames import (
    aggregate,
    evaluate_once,
    create_report_df,
    with_global_aggregates,
)
from dealsift.functions.dates import period_start
from dealsift.functions.numeric import sigmoid
from dealsift.functions.sql import literal
from dealsift.models.token_model import TokenModel, concatenate_models
from dealsift.operators import metrics
from dealsift.operators.predictions import (
    to_long_format,
    compute_label_aggregates,
    predict,
)
from dealsift.operators.tracker_reports import SKETCHES_PER_MERGE, label_distribution
from dealsift.taxonomy import LABELS

CHANGE_IMPACT_SCHEMA = "label string, both_count bigint, gained bigint, lost bigint, neither_count bigint, mean_abs_change double"
_COMPARISON_SCHEMA = (
    "model_id bigint, example_count bigint, macro_precision double, macro_recall double, macro_f1 double, "
    "exact_match_accuracy double, is_best boolean"
)


def confidence_quantiles(
    scored: DataFrame,
    labels: Sequence[str],
    percentiles: Sequence[int] = (5, 25, 50, 75, 95),
    sketch_size: int = 2000,
) -> DataFrame:
    """Estimate confidence quantiles per label using KLL sketches, with a rank error of about 3 / `sketch_size`.

    Partial sketches are merged in two levels, so no single task has to merge all of a label's sketches.
    """
    long_df = to_long_format(scored, labels).selectExpr(
        "*", f"spark_partition_id() DIV {SKETCHES_PER_MERGE} AS merge_group"
    )
    partials = aggregate(
        long_df,
        ["label", "merge_group"],
        sketch=f"kll_sketch_agg_double(confidence, {sketch_size})",
    )
    merged = "reduce(slice(parts, 2, size(parts)), parts[0], (one, other) -> kll_sketch_merge_double(one, other))"
    sketches = evaluate_once(
        aggregate(partials, ["label"], parts="collect_list(sketch)"), sketch=merged
    ).selectExpr(
        "label",
        "kll_sketch_get_n_double(sketch) AS scored",
        f"kll_sketch_get_quantile_double(sketch, {literal([pct / 100 for pct in percentiles])}) AS quantiles",
    )
    return sketches.selectExpr(
        "label", "scored", "posexplode(quantiles) AS (place, confidence)"
    ).selectExpr(
        "label",
        f"{literal(percentiles)}[place] AS quantile_pct",
        "scored",
        "confidence",
    )


def compute_monthly_drift(
    predictions: DataFrame, labels: Sequence[str], examples: DataFrame
) -> DataFrame:
    """Compare each label's predicted rate per submission month with its rate in the training examples."""
    dated = predictions.selectExpr(
        "*", f"{period_start('submitted_at', 'month')} AS month_start"
    )
    # Safe to broadcast: exactly one row per label, regardless of the number of examples.
    training_rates = label_distribution(examples).selectExpr(
        "label", "try_divide(positives, total) AS training_rate"
    )
    monthly = compute_label_aggregates(dated, labels, ["month_start"]).join(
        F.broadcast(training_rates), "label", "left"
    )
    return monthly.selectExpr(
        "month_start",
        "label",
        "total_descriptions AS scored",
        "predicted_count / total_descriptions AS predicted_rate",
        "training_rate",
    ).selectExpr("*", "predicted_rate - training_rate AS rate_shift")


def compute_change_impact(
    descriptions: DataFrame, current: TokenModel, previous: TokenModel
) -> DataFrame:
    """Count the predictions a new model keeps, gains and loses per label (matched by name), scanning the texts once."""
    labels = current.labels
    scored = predict(descriptions, concatenate_models([current, previous], labels))
    exploded = scored.selectExpr(
        "logits", f"posexplode(slice(logits, 1, {len(labels)})) AS (place, new)"
    )
    counts = aggregate(
        exploded.selectExpr("place", "new", f"logits[place + {len(labels)}] AS old"),
        ["place"],
        both_count="count_if(new > 0 AND old > 0)",
        gained="count_if(new > 0 AND old <= 0)",
        lost="count_if(new <= 0 AND old > 0)",
        neither_count="count_if(new <= 0 AND old <= 0)",
        mean_abs_change=f"avg(abs({sigmoid('new')} - {sigmoid('old')}))",
    )
    return counts.selectExpr(f"{literal(labels)}[place] AS label", "* EXCEPT (place)")


def compare_models(
    examples: DataFrame,
    model_groups: Iterable[Mapping[int, TokenModel]],
    labels: Sequence[str] = LABELS,
) -> DataFrame:
    """Compute each model's macro metrics on the same examples and flag the best. Texts are scanned once per group."""

    def score_group(models: Mapping[int, TokenModel]) -> DataFrame:
        scored = concatenate_models(list(models.values()), labels).with_logits(
            examples, "description"
        )
        per_model = scored.selectExpr(
            "truth",
            "logits",
            f"posexplode({literal(list(models))}) AS (place, model_id)",
        )
        model_logits = f"slice(logits, place * {len(labels)} + 1, {len(labels)})"
        return evaluate_once(per_model, logits=model_logits).selectExpr(
            "bigint(model_id)", "truth", "logits"
        )

    scored_dfs = [score_group(models) for models in model_groups]
    if not scored_dfs:
        return create_report_df(examples.sparkSession, [], _COMPARISON_SCHEMA)
    counts = metrics.confusion_counts(
        reduce(DataFrame.union, scored_dfs), ["model_id"], labels
    )
    ranked = with_global_aggregates(
        metrics.macro_metrics(counts, ["model_id"]),
        best_id=metrics.best_by_macro_f1("model_id"),
    )
    return ranked.selectExpr("* EXCEPT (best_id)", "model_id = best_id AS is_best")


def find_likely_missing_labels(
    scored_examples: DataFrame, labels: Sequence[str], top_k: int = 50
) -> DataFrame:
    """Return the highest-confidence entries per label where the label is predicted but missing from the tracker.

    Spark also applies the rank limit before the shuffle, so each task emits at most `top_k` rows per label.
    """
    missing = metrics.explode_labels(scored_examples, "entry_id").filter(
        "logit > 0 AND NOT is_true"
    )
    ranked = missing.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY place ORDER BY logit DESC, entry_id) AS gap_rank",
    )
    return ranked.filter(f"gap_rank <= {top_k}").selectExpr(
        f"{literal(labels)}[place] AS label",
        "gap_rank",
        "entry_id",
        f"{sigmoid('logit')} AS confidence",
    )
