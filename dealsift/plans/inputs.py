"""Derived inputs shared across query packages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealsift.operators.call_log import select_article_answers
from dealsift.operators.tracker import build_training_examples
from dealsift.sources.tables import load_table


def load_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the model's latest answers for each article."""
    return select_article_answers(load_table(spark, data_dir, "model_replies"))


def load_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load training examples from the tracker."""
    return build_training_examples(load_table(spark, data_dir, "tracker"))
