"""Parse the hosted model's responses and audit their compliance with the prompts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealsift.operators import call_log
from dealsift.sources.tables import load_table


def parse_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the relevance, core topic, news category and reason from every successful evaluation."""
    return call_log.parsed_verdicts(load_table(spark, data_dir, "model_replies"))


def verdict_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often verdicts had to be defaulted or named a category that does not exist."""
    return call_log.count_verdict_issues(load_table(spark, data_dir, "model_replies"))


def summary_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find summaries that are not a single plain-text paragraph of at most 100 words."""
    return call_log.find_summary_issues(load_table(spark, data_dir, "model_replies"))


def call_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failures and violations of the one-second delay between calls, per account and stage."""
    return call_log.summarise_call_failures(
        load_table(spark, data_dir, "model_replies")
    )


def approx_frequent_verdict_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent news category values and rejection reasons in the model's responses."""
    return call_log.find_frequent_verdict_values(
        load_table(spark, data_dir, "model_replies")
    )
