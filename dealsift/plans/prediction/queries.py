"""Predict labels for new descriptions, uploaded files and article summaries with the latest model."""

from __future__ import annotations

from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from dealsift.frames import aggregate, create_report_df
from dealsift.functions.cells import is_not_blank
from dealsift.jobs import prediction, upload_results
from dealsift.jobs.drafting import draft_cells
from dealsift.models.store import load_latest_model, load_registered_models
from dealsift.operators import monitoring, predictions, uploads
from dealsift.operators.explanations import find_supporting_tokens
from dealsift.operators.predictions import (
    DEFAULT_THRESHOLD,
    ROW_SUMMARY_COLUMNS,
    predict,
)
from dealsift.operators.triage import triage_articles
from dealsift.plans.inputs import load_answers, load_examples
from dealsift.sources.storage import new_scratch_path, write_table
from dealsift.sources.tables import load_with_inferred_schema, load_rules, load_table
from dealsift.taxonomy import LABELS

_SUMMARY_COLUMNS = (
    "total_predicted_labels",
    "predicted_labels_summary",
    "max_confidence",
)


def predict_descriptions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score new descriptions, write predictions, statistics and run metadata, and return wide-format predictions."""
    model = load_latest_model(spark, data_dir)
    descriptions = load_with_inferred_schema(spark, data_dir, "new_descriptions")
    stored = prediction.predict_descriptions(
        descriptions, model, new_scratch_path(spark, "predictions")
    )
    return stored.selectExpr(
        "row_id",
        "description",
        *predictions.wide_label_expressions(LABELS),
        *ROW_SUMMARY_COLUMNS,
    )


def predict_uploads_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the records of all valid uploads, write the results per file, and return the row summaries."""
    model = load_latest_model(spark, data_dir)
    files = load_table(spark, data_dir, "upload_files")
    stored = prediction.predict_uploads(
        files, model, new_scratch_path(spark, "upload-predictions")
    )
    return stored.select("file_id", "record_no", *ROW_SUMMARY_COLUMNS)


def export_upload_results_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a flat CSV of results for every accepted upload, then read back and return the records."""
    model = load_latest_model(spark, data_dir)
    output_path = new_scratch_path(spark, "upload-results")
    upload_results.export_upload_results(
        load_table(spark, data_dir, "upload_files"), model, output_path
    )
    return upload_results.read_upload_results(spark, output_path, len(model.labels))


def upload_label_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute prediction frequency and confidence statistics per uploaded file and label."""
    model = load_latest_model(spark, data_dir)
    records = uploads.extract_records(load_table(spark, data_dir, "upload_files"))
    label_aggregates = predictions.compute_label_aggregates(
        predict(records, model), model.labels, ["file_id"]
    )
    return predictions.format_label_statistics(label_aggregates, ["file_id"])


def draft_tracker_cells_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the known entity name found in the text for each predicted party or country label."""
    descriptions = load_table(spark, data_dir, "new_descriptions")
    tracker = load_table(spark, data_dir, "tracker")
    drafts = draft_cells(
        descriptions,
        tracker,
        load_latest_model(spark, data_dir),
        new_scratch_path(spark, "drafts"),
    )
    return drafts.drop("description")


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three supporting tokens for each predicted label of each new description."""
    return find_supporting_tokens(
        load_table(spark, data_dir, "new_descriptions"),
        load_latest_model(spark, data_dir),
    )


def infer_with_saved_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict labels for each tracker description with the saved model, without training.

    To score a single text or a list of texts instead, see `dealsift.jobs.prediction.predict_texts`.
    """
    model = load_latest_model(spark, data_dir)
    scores = predictions.to_long_format(
        predict(load_table(spark, data_dir, "tracker"), model),
        model.labels,
        ["entry_id"],
    )
    return scores.filter("logit > 0").selectExpr(
        "entry_id", "label", "bround(confidence, 3) AS confidence"
    )


def read_upload_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records from valid uploads, with all fields keyed by heading."""
    return uploads.extract_records(load_table(spark, data_dir, "upload_files"))


def validate_upload_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status and detected columns for each upload."""
    return uploads.validate_files(load_table(spark, data_dir, "upload_files")).drop(
        "file_name"
    )


def label_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logit, confidence and prediction for every new description and label."""
    return predictions.to_long_format(
        *_score_new_descriptions(spark, data_dir), ["row_id"]
    )


def prediction_records(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Return one nested record per new description. The default threshold is stricter than `DEFAULT_THRESHOLD`."""
    return predictions.to_nested_format(
        *_score_new_descriptions(spark, data_dir, threshold), "row_id"
    )


def prediction_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-label prediction frequency and confidence statistics for the new descriptions."""
    return predictions.format_label_statistics(
        predictions.compute_label_aggregates(*_score_new_descriptions(spark, data_dir))
    )


def prediction_run_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row summary of a prediction run over the new descriptions."""
    return predictions.summarise_run(
        load_table(spark, data_dir, "new_descriptions"),
        load_latest_model(spark, data_dir),
    )


def prediction_run_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the metadata for a prediction run and return it without the timestamp row."""
    model = load_latest_model(spark, data_dir)
    descriptions = load_table(spark, data_dir, "new_descriptions")
    counts = aggregate(
        descriptions, [], processed=f"count_if({is_not_blank('description')})"
    )
    metadata = predictions.run_info(counts, model, DEFAULT_THRESHOLD, datetime.now())
    stored = write_table(
        metadata, f"{new_scratch_path(spark, 'run-info')}/Model_Info.parquet"
    )
    return stored.filter("parameter != 'Prediction Date'")


def prediction_preview(
    spark: SparkSession, data_dir: str, num_rows: int = 3
) -> DataFrame:
    """Preview the first `num_rows` predictions with truncated text. Only these rows are scored."""
    non_blank = load_table(spark, data_dir, "new_descriptions").filter(
        is_not_blank("description")
    )
    preview_rows = non_blank.orderBy("row_id").limit(num_rows)
    return predictions.preview_predictions(
        predict(preview_rows, load_latest_model(spark, data_dir)), "row_id"
    )


def prediction_upsert(
    spark: SparkSession, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Upsert all submissions, batched by ascending row_id, into a table of the latest prediction per item."""
    model = load_latest_model(spark, data_dir)
    submissions = load_table(spark, data_dir, "new_descriptions")
    min_id, max_id = aggregate(
        submissions, [], low="coalesce(min(row_id), 0)", high="coalesce(max(row_id), 0)"
    ).first()
    bounds = [
        min_id + (max_id - min_id) * batch // num_batches
        for batch in range(1, num_batches)
    ]
    table = prediction.current_predictions(
        spark, new_scratch_path(spark, "current-predictions")
    )
    for above_lower, above_upper in pairwise(
        ["true", *(f"row_id > {bound}" for bound in bounds), "false"]
    ):
        prediction.upsert_predictions(
            submissions.filter(f"{above_lower} AND NOT {above_upper}"), model, table
        )
    return table.read().select("item_id", "row_id", *_SUMMARY_COLUMNS)


def classify_article_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triage raw articles, then predict labels for each relevant article's summary."""
    articles = load_table(spark, data_dir, "articles")
    rules = load_rules(spark, data_dir)
    relevant = triage_articles(articles, load_answers(spark, data_dir), rules).filter(
        "relevant = 'Y'"
    )
    labelled = predict(relevant, load_latest_model(spark, data_dir), text="summary")
    return labelled.select(
        "article_id", "topic_category", "tech_mentions", *_SUMMARY_COLUMNS
    )


def model_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two latest models' predictions per label. Return no rows if fewer than two models are saved."""
    models = list(load_registered_models(spark, data_dir, newest=2).values())
    if len(models) < 2:
        return create_report_df(spark, [], monitoring.CHANGE_IMPACT_SCHEMA)
    return monitoring.compute_change_impact(
        load_table(spark, data_dir, "new_descriptions"), *models
    )


def monthly_label_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly prediction rates with training label rates to detect drift that may warrant retraining."""
    return monitoring.compute_monthly_drift(
        *_score_new_descriptions(spark, data_dir), load_examples(spark, data_dir)
    )


def approx_confidence_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate confidence quantiles per label for the new descriptions."""
    return monitoring.confidence_quantiles(*_score_new_descriptions(spark, data_dir))


def _score_new_descriptions(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD
) -> tuple[DataFrame, tuple[str, ...]]:
    """Return the latest model's predictions for the new descriptions, along with its label order."""
    model = load_latest_model(spark, data_dir)
    return (
        predict(load_table(spark, data_dir, "new_descriptions"), model, threshold),
        model.labels,
    )
