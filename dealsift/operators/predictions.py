"""Score descriptions with a model and format the predictions for output."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from dealsift.frames import aggregate, require_columns, with_expressions
from dealsift.functions.cells import is_not_blank
from dealsift.functions.numeric import rounded_ratio, sigmoid
from dealsift.functions.sql import array, literal, quoted, struct
from dealsift.functions.text import truncate_text
from dealsift.models.base import LabelModel
from dealsift.taxonomy import HEADING_TO_COLUMN

DEFAULT_THRESHOLD = 0.5
ROW_SUMMARY_COLUMNS = (
    "total_predicted_labels",
    "max_confidence",
    "avg_confidence",
    "predicted_labels_summary",
)


def predict(
    df: DataFrame,
    model: LabelModel,
    threshold: float = DEFAULT_THRESHOLD,
    text: str = "description",
) -> DataFrame:
    """Drop rows with blank text and score the rest, keeping all input columns. See `with_predictions`."""
    require_columns(df, [text])
    scored = model.with_logits(df.filter(is_not_blank(quoted(text))), text)
    return with_predictions(scored, model.labels, threshold)


def with_predictions(
    scored: DataFrame, labels: Sequence[str], threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add the `confidences` and `predicted` arrays and the row summary columns, derived from `logits`.

    A label is predicted only if its confidence is strictly above the threshold.
    """
    if not 0 <= threshold <= 1:
        raise ValueError(f"The threshold must lie between 0 and 1, not {threshold}")
    confidences = with_expressions(
        scored, {"confidences": f"transform(logits, logit -> {sigmoid('logit')})"}
    )
    predictions = with_expressions(
        confidences,
        {
            "predicted": f"transform(confidences, value -> int(value > {literal(float(threshold))}))"
        },
    )
    label_names_expr = f"array_join(filter({literal(labels)}, (label, place) -> predicted[place] = 1), '; ')"
    return with_expressions(
        predictions,
        {
            "total_predicted_labels": "size(array_remove(predicted, 0))",
            "max_confidence": "array_max(confidences)",
            "avg_confidence": f"aggregate(confidences, 0D, (total, value) -> total + value) / {len(labels)}",
            "predicted_labels_summary": f"if(array_contains(predicted, 1), {label_names_expr}, 'None')",
        },
    )


def to_long_format(
    scored: DataFrame,
    labels: Sequence[str],
    keys: Sequence[str] = (),
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return one row per input row and label, with `keys`, 1-based label_no, label, logit, confidence and predicted."""
    exploded = scored.selectExpr(*keys, "posexplode(logits) AS (place, logit)")
    return exploded.selectExpr(
        *keys,
        "place + 1 AS label_no",
        f"{literal(labels)}[place] AS label",
        "logit",
        f"{sigmoid('logit')} AS confidence",
    ).selectExpr("*", f"int(confidence > {literal(float(threshold))}) AS predicted")


def wide_label_expressions(labels: Sequence[str]) -> dict[str, str]:
    """Return each label's wide-format prediction and confidence columns as {name: expression}."""
    columns = {}
    for index, label in enumerate(labels):
        columns[_wide_column_name(label, "predicted")] = f"predicted[{index}]"
        columns[_wide_column_name(label, "confidence")] = f"confidences[{index}]"
    return columns


def predict_wide(
    df: DataFrame, model: LabelModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Run `predict` in wide format: input columns, a prediction and confidence per label, then the row summary.

    Result columns left in the input by a previous run are replaced.
    """
    label_exprs = wide_label_expressions(model.labels)
    input_cols = [
        name for name in df.columns if name not in {*label_exprs, *ROW_SUMMARY_COLUMNS}
    ]
    aliases = {
        name: f"_input_{name}"
        for name in input_cols
        if name.lower() in ("logits", "confidences", "predicted")
    }
    return predict(df.withColumnsRenamed(aliases), model, threshold).selectExpr(
        *(
            f"{quoted(aliases.get(name, name))} AS {quoted(name)}"
            for name in input_cols
        ),
        *(f"{expr} AS {quoted(name)}" for name, expr in label_exprs.items()),
        *ROW_SUMMARY_COLUMNS,
    )


def with_confidences_from_wide(df: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Add the `confidences` array back to a stored wide-format table."""
    return df.selectExpr(
        "*",
        f"{array(quoted(_wide_column_name(label, 'confidence')) for label in labels)} AS confidences",
    )


def to_nested_format(
    predictions: DataFrame, labels: Sequence[str], key: str
) -> DataFrame:
    """Return each row's key and text with two maps keyed by label: `predictions` and `confidence_scores`."""
    return predictions.selectExpr(
        key,
        "description AS text",
        f"map_from_arrays({literal(labels)}, predicted) AS predictions",
        f"map_from_arrays({literal(labels)}, confidences) AS confidence_scores",
    )


def compute_label_aggregates(
    predictions: DataFrame,
    labels: Sequence[str],
    keys: Sequence[str] = (),
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Aggregate `confidences` by `keys` and label, unrounded so `merge_label_aggregates` can combine the results."""
    aggregates = aggregate(
        predictions.selectExpr(*keys, "posexplode(confidences) AS (place, confidence)"),
        [*keys, "place"],
        total_descriptions="count(*)",
        predicted_count=f"count_if(confidence > {literal(float(threshold))})",
        confidence_sum="sum(confidence)",
        max_confidence="max(confidence)",
        min_confidence="min(confidence)",
    )
    return aggregates.selectExpr(
        f"{literal(labels)}[place] AS label", "* EXCEPT (place)"
    )


def merge_label_aggregates(
    aggregates: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Merge partial label aggregates from multiple batches."""
    return aggregate(
        aggregates,
        ["label", *keys],
        total_descriptions="sum(total_descriptions)",
        predicted_count="sum(predicted_count)",
        confidence_sum="sum(confidence_sum)",
        max_confidence="max(max_confidence)",
        min_confidence="min(min_confidence)",
    )


def format_label_statistics(
    aggregates: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Format label aggregates for reporting, rounding percentages to 2 decimals and confidences to 4 (half-even)."""
    return aggregates.selectExpr(
        *keys,
        "label",
        "predicted_count",
        "total_descriptions",
        f"{rounded_ratio('100 * predicted_count', 'total_descriptions', 2)} AS prediction_rate_pct",
        "bround(confidence_sum / total_descriptions, 4) AS avg_confidence",
        "bround(max_confidence, 4) AS max_confidence",
        "bround(min_confidence, 4) AS min_confidence",
    )


def summarise_run(
    df: DataFrame, model: LabelModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return a one-row run summary: processed and removed counts, mean labels per description and mean confidence."""
    descriptions = df.selectExpr(
        f"if({is_not_blank('description')}, description, NULL) AS description"
    )
    non_null_filter = "FILTER (WHERE description IS NOT NULL)"
    totals = aggregate(
        with_predictions(
            model.with_logits(descriptions, "description"), model.labels, threshold
        ),
        [],
        processed="count(description)",
        removed="count_if(description IS NULL)",
        labels=f"sum(total_predicted_labels) {non_null_filter}",
        confidence=f"avg(avg_confidence) {non_null_filter}",
    )
    return totals.selectExpr(
        "processed",
        "removed",
        f"{rounded_ratio('labels', 'processed', 1)} AS mean_labels",
        "bround(confidence, 3) AS mean_confidence",
    )


def run_info(
    counts: DataFrame, model: LabelModel, threshold: float, run_time: datetime
) -> DataFrame:
    """Expand each row of `counts` into run metadata rows, using its `processed` description count."""
    # Rows of the Model_Info sheet, in order. Rows with an empty setting are section headers or spacers.
    metadata_rows = [
        ("Model Information", "''"),
        ("Model Name", literal(model.name)),
        ("Model Path", literal(model.path)),
        ("Number of Labels", literal(str(len(model.labels)))),
        ("", "''"),
        ("Prediction Settings", "''"),
        ("Confidence Threshold", literal(str(threshold))),
        ("Number of Descriptions Processed", "string(processed)"),
        ("Prediction Date", literal(f"{run_time:%Y-%m-%d %H:%M:%S}")),
        ("", "''"),
        ("Labels Used", "''"),
        *(
            (f"Label {label_no}", literal(label))
            for label_no, label in enumerate(model.labels, 1)
        ),
    ]
    row_structs = (
        struct(
            {
                "line_no": str(line_no),
                "parameter": literal(parameter),
                "setting": setting,
            }
        )
        for line_no, (parameter, setting) in enumerate(metadata_rows, 1)
    )
    return counts.selectExpr("*", f"inline({array(row_structs)})").drop("processed")


def preview_predictions(
    predictions: DataFrame, *keys: str, width: int = 100
) -> DataFrame:
    """Return each row's truncated description, predicted labels and maximum confidence."""
    return predictions.selectExpr(
        *keys,
        f"{truncate_text('description', width)} AS preview",
        "predicted_labels_summary",
        "bround(max_confidence, 3) AS max_confidence",
    )


def _wide_column_name(label: str, suffix: str) -> str:
    return f"{HEADING_TO_COLUMN.get(label, label)}_{suffix}"
