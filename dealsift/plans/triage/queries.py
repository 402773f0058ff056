"""Queries that classify articles by relevance and topic, and report on the results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealsift.jobs import triage as triage_jobs
from dealsift.jobs.concurrency import run_concurrently
from dealsift.operators import model_calls, screening, triage, triage_reports
from dealsift.operators.call_log import select_article_answers
from dealsift.operators.summaries import with_extractive_summary
from dealsift.plans.inputs import load_answers
from dealsift.sources import files
from dealsift.sources.storage import new_scratch_path
from dealsift.sources.tables import load_with_inferred_schema, load_rules, load_table


def triage_articles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triage every article row using the logged LLM responses, and write the results with their counts."""
    articles = load_with_inferred_schema(spark, data_dir, "articles")
    results = triage.triage_rows(
        articles, load_answers(spark, data_dir), load_rules(spark, data_dir)
    )
    return _select_result_columns(
        triage_jobs.write_triage(results, new_scratch_path(spark, "triage"))
    )


def offline_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triage every article using keyword rules and extractive summaries, for when no LLM is available."""
    articles = load_with_inferred_schema(spark, data_dir, "articles")
    results = screening.triage_by_keywords(
        articles.dropDuplicates(articles.columns[:1]), load_rules(spark, data_dir)
    )
    return _select_result_columns(
        triage_jobs.write_triage(results, new_scratch_path(spark, "offline-triage"))
    )


def triage_resume(
    spark: SparkSession, data_dir: str, stopped_at: str = "2024-09-01 00:00:00Z"
) -> DataFrame:
    """Triage articles received before `stopped_at`, then resume twice over all articles; the last run is a no-op."""
    articles = load_table(spark, data_dir, "articles")
    output_dir = new_scratch_path(spark, "resumed-triage")
    answers = load_answers(spark, data_dir)
    rules = load_rules(spark, data_dir)
    triage_jobs.resume_triage(
        articles.filter(f"received_at < TIMESTAMP '{stopped_at}'"),
        answers,
        rules,
        output_dir,
    )
    triage_jobs.resume_triage(articles, answers, rules, output_dir)
    return triage_jobs.resume_triage(articles, answers, rules, output_dir)


def triage_retry_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triage each article using its earliest calls, then retry failed articles using their latest calls."""
    articles = load_table(spark, data_dir, "articles")
    calls = load_table(spark, data_dir, "model_replies")
    rules = load_rules(spark, data_dir)
    output_dir = new_scratch_path(spark, "retried-triage")
    triage_jobs.store_first_pass(
        articles, select_article_answers(calls, earliest=True), rules, output_dir
    )
    return triage_jobs.retry_failures(
        articles, select_article_answers(calls), rules, output_dir
    )


def merge_summaries_into_tracker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert relevant articles into a copy of the tracker, filling blank descriptions with their summaries."""
    entries = load_with_inferred_schema(spark, data_dir, "tracker")
    articles = load_table(spark, data_dir, "articles")
    output_dir = new_scratch_path(spark, "merged-tracker")
    merged = triage_jobs.merge_into_tracker(
        entries, articles, load_answers(spark, data_dir), output_dir
    )
    return merged.select(
        "entry_id", "article_id", "source_url", "description", "action"
    )


def read_article_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the articles through CSV and Parquet, and return the length and checksum of every text."""
    articles = load_with_inferred_schema(spark, data_dir, "articles")
    output_dir = new_scratch_path(spark, "article-exports")

    def round_trip(file_format: str) -> DataFrame:
        path = f"{output_dir}/articles.{file_format}"
        files.write_file(articles, path)
        texts = triage.select_article_texts(
            files.read_file(spark, path, articles.schema)
        ).fillna({"article_text": ""})
        return texts.selectExpr(
            f"'{file_format}' AS file_format",
            "article_id",
            "length(article_text) AS text_length",
            "md5(article_text) AS text_md5",
            f"{triage.is_too_short('article_text')} AS too_short",
        )

    csv_df, parquet_df = run_concurrently(
        spark, lambda: round_trip("csv"), lambda: round_trip("parquet")
    )
    return csv_df.union(parquet_df)


def render_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render an LLM evaluation prompt for each usable article and a summary prompt for each relevant one."""
    templates = model_calls.templates_by_stage(
        load_table(spark, data_dir, "prompt_templates")
    )
    articles = load_table(spark, data_dir, "articles")
    calls = load_table(spark, data_dir, "model_replies")
    return model_calls.build_article_prompts(articles, calls, templates)


def tag_technologies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each article with the technology categories it mentions."""
    return triage.technology_tags(
        load_table(spark, data_dir, "articles"), load_rules(spark, data_dir)
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's keyword-based relevance and the screening step it failed, if any."""
    return screening.classify_by_keywords(
        load_table(spark, data_dir, "articles"), load_rules(spark, data_dir)
    )


def extractive_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an extractive summary for each article the LLM classified as relevant."""
    articles = load_table(spark, data_dir, "articles")
    calls = load_table(spark, data_dir, "model_replies")
    relevant_articles = triage.get_relevant_articles(articles, calls)
    summaries = with_extractive_summary(
        relevant_articles, "article_text", load_rules(spark, data_dir)
    )
    return summaries.select("article_id", "_extract.*")


def relevance_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count relevant, irrelevant and failed article rows."""
    results = triage.triage_articles(
        load_table(spark, data_dir, "articles"), load_answers(spark, data_dir)
    )
    return triage_reports.relevance_counts(results, "copies")


def relevant_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count relevant article rows per topic, per news category and per list of technology tags."""
    articles = load_table(spark, data_dir, "articles")
    rules = load_rules(spark, data_dir)
    results = triage.triage_articles(articles, load_answers(spark, data_dir), rules)
    return triage_reports.result_counts(results, "copies").filter(
        "breakdown != 'relevant'"
    )


def rule_model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare keyword and LLM verdicts to show what keyword-only screening would miss."""
    articles = load_table(spark, data_dir, "articles")
    rules = load_rules(spark, data_dir)
    return triage_reports.keyword_model_agreement(
        articles, load_answers(spark, data_dir), rules
    )


def outlet_triage_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the article relevance rate per outlet."""
    return triage_reports.outlet_relevance_rates(
        load_table(spark, data_dir, "articles"), load_answers(spark, data_dir)
    )


def monthly_topic_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count relevant articles per month and core topic, with the month-over-month change."""
    return triage_reports.monthly_topics(
        load_table(spark, data_dir, "articles"), load_answers(spark, data_dir)
    )


def topic_technology_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count co-occurrences of core topics and technologies in relevant articles."""
    articles = load_table(spark, data_dir, "articles")
    rules = load_rules(spark, data_dir)
    return triage_reports.topic_technologies(
        articles, load_answers(spark, data_dir), rules
    )


def approx_article_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate text length quantiles per outlet, for budgeting LLM calls."""
    return triage_reports.text_length_quantiles(load_table(spark, data_dir, "articles"))


def _select_result_columns(results: DataFrame) -> DataFrame:
    return results.select(results[0].alias("article_id"), *triage.RESULT_COLUMNS)
