"""Training queries: labels and flags from the tracker, and article verdicts from logged LLM responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealsift.functions.sql import array, is_in, literal
from dealsift.jobs import training
from dealsift.jobs.preparation import load_workbook_examples
from dealsift.jobs.training import OUTCOME_COLUMNS, LearningTask
from dealsift.models import store
from dealsift.models.networks import HashedLinear
from dealsift.operators.predictions import predict
from dealsift.operators.tracker import build_tick_examples, build_training_examples
from dealsift.operators.triage import get_articles_with_verdicts, get_relevant_articles
from dealsift.operators.workbooks import ENTRY_ID
from dealsift.plans.inputs import load_examples
from dealsift.sources.storage import staged, new_scratch_path, write_table
from dealsift.sources.tables import load_with_inferred_schema, load_table
from dealsift.taxonomy import FLAG_HEADINGS, TOPICS

_FULL_TEXT_NETWORK = HashedLinear(max_tokens=None)
_FULL_ARTICLE_NETWORK = HashedLinear(buckets=1 << 18, max_tokens=None)

TRACKER_TICKS = LearningTask("tracker-ticks", FLAG_HEADINGS, network=_FULL_TEXT_NETWORK)
ARTICLE_RELEVANCE = LearningTask(
    "article-relevance",
    ("relevant",),
    "article_id",
    "article_text",
    _FULL_ARTICLE_NETWORK,
)
ARTICLE_TOPICS = LearningTask(
    "article-topics", TOPICS, "article_id", "article_text", _FULL_ARTICLE_NETWORK
)


def train_classifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the 18-label classifier; return each example's split, ground truth and predictions."""
    examples = build_training_examples(
        load_with_inferred_schema(spark, data_dir, "tracker")
    )
    trained = training.train_classifier(examples, new_scratch_path(spark, "classifier"))
    return trained.predictions().select("entry_id", *OUTCOME_COLUMNS)


def train_on_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train like `train_classifier_job`, but directly from raw workbooks, without a prepared training file."""
    output_dir = new_scratch_path(spark, "workbook-classifier")
    examples = load_workbook_examples(
        load_table(spark, data_dir, "sheet_rows"), f"{output_dir}/report"
    )
    stored_examples = write_table(
        examples.selectExpr("*", ENTRY_ID), f"{output_dir}/examples.parquet"
    )
    trained = training.train_classifier(stored_examples, f"{output_dir}/model")
    return trained.predictions().select("workbook_id", "row_no", *OUTCOME_COLUMNS)


def training_epoch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the 18-label classifier and return its validation metrics per epoch and label."""
    output_dir = new_scratch_path(spark, "classifier")
    training.train_classifier(load_examples(spark, data_dir), output_dir)
    return training.load_training_history(spark, output_dir)


def learn_tracker_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model that predicts the 12 tracker flags from a description; return per-example predictions."""
    examples = build_tick_examples(load_table(spark, data_dir, "tracker"))
    trained = training.train_classifier(
        examples, new_scratch_path(spark, "tick-model"), TRACKER_TICKS
    )
    return trained.predictions().select("entry_id", *OUTCOME_COLUMNS)


def select_best_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train three classifier configurations, keep the best, and return the validation results of each."""
    return training.select_candidate(
        load_examples(spark, data_dir), new_scratch_path(spark, "best-candidate")
    )


def fit_label_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear model per label to convergence on all examples and save it; return each model's minimum loss."""
    return training.fit_token_model(
        load_examples(spark, data_dir), new_scratch_path(spark, "token-model")
    )


def continue_training_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the latest saved model for three more epochs; return the loss, bias and weight norm history."""
    model = store.load_latest_model(spark, data_dir)
    output_dir = new_scratch_path(spark, "continued-model")
    return training.continue_training(model, load_examples(spark, data_dir), output_dir)


def train_reload_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload the classifier, label new descriptions, and check that confidences match after reload."""
    output_dir = new_scratch_path(spark, "reloaded-classifier")
    model = training.train_classifier(
        load_examples(spark, data_dir), f"{output_dir}/model"
    ).model
    descriptions = load_table(spark, data_dir, "new_descriptions")
    baseline = predict(descriptions, model).withColumnRenamed("confidences", "before")
    predictions = predict(
        baseline, store.load_model(spark, f"{output_dir}/model")
    ).selectExpr(
        "row_id",
        "confidences",
        "predicted_labels_summary",
        "array_max(zip_with(confidences, before, (new, old) -> abs(new - old))) <= 1e-9 AS same_after_reload",
    )
    return write_table(predictions, f"{output_dir}/Predictions.parquet")


def learn_article_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a relevance classifier on LLM verdicts and score all usable articles, including those the LLM failed on."""
    truth_expr = "if(relevant IN ('Y', 'N'), array(int(relevant = 'Y')), NULL) AS truth"
    examples = get_articles_with_verdicts(
        *_load_articles_and_calls(spark, data_dir)
    ).selectExpr("article_id", "article_text", truth_expr)
    output_dir = new_scratch_path(spark, "article-relevance")
    with staged(spark, examples, "examples") as staged_examples:
        trained = training.train_classifier(
            staged_examples, f"{output_dir}/model", ARTICLE_RELEVANCE
        )
        predictions = trained.predictions().selectExpr(
            "article_id",
            "split",
            "truth[0] AS truth",
            "confidences[0] AS confidence",
            "predicted[0] AS predicted",
        )
        return write_table(predictions, f"{output_dir}/Predictions.parquet")


def learn_article_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier and predict each relevant article's core topic, even where the LLM gave no valid topic."""
    one_hot = array(f"int(topic_category = {literal(topic)})" for topic in TOPICS)
    relevant_articles = get_relevant_articles(
        *_load_articles_and_calls(spark, data_dir)
    )
    examples = relevant_articles.selectExpr(
        "*", f"if({is_in('topic_category', TOPICS)}, {one_hot}, NULL) AS truth"
    )
    output_dir = new_scratch_path(spark, "article-topics")
    with staged(spark, examples, "examples") as staged_examples:
        trained = training.train_classifier(
            staged_examples, f"{output_dir}/model", ARTICLE_TOPICS
        )
        predictions = trained.predictions().selectExpr(
            "article_id",
            "split",
            "if(truth IS NULL, NULL, topic_category) AS truth",
            f"{trained.likeliest_label()} AS predicted_topic",
        )
        return write_table(predictions, f"{output_dir}/Predictions.parquet")


def _load_articles_and_calls(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, data_dir, "articles"), load_table(
        spark, data_dir, "model_replies"
    )
