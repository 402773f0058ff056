"""Input table schemas and loaders. Each table is a `<name>.parquet` file or directory under the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealsift.functions.keywords import KeywordRules
from dealsift.taxonomy import LABEL_COLUMNS, TICK_COLUMNS, FREE_TEXT_LABELS

_TRACKER_COLUMNS = [
    "description",
    *(LABEL_COLUMNS[label] for label in FREE_TEXT_LABELS),
    *TICK_COLUMNS.values(),
]

SCHEMAS = {
    "articles": (
        "article_id bigint, article_text string, headline string, outlet string, url string, "
        "published_at timestamp, received_at timestamp"
    ),
    "model_replies": (
        "call_id bigint, article_id bigint, stage string, called_at timestamp, account string, "
        "reply_text string, error_text string"
    ),
    "keyword_rules": "rule_id bigint, kind string, category string, keyword string",
    "prompt_templates": "stage string, template_text string",
    "tracker": (
        f"entry_id bigint, {', '.join(f'{column} string' for column in _TRACKER_COLUMNS)}, "
        "source_url string, entered_at timestamp"
    ),
    "sheet_rows": "workbook_id bigint, sheet_name string, row_no int, cells array<string>",
    "new_descriptions": "row_id bigint, description string, item_id bigint, desk string, submitted_at timestamp",
    "upload_files": "file_id bigint, file_name string, uploaded_at timestamp, body string",
    "eval_logits": "entry_id bigint, run_id bigint, epoch int, logits array<float>",
    "saved_models": (
        "model_id bigint, model_name string, model_path string, saved_at timestamp, "
        "label_names array<string>, biases array<double>"
    ),
    "model_weights": "model_id bigint, token string, weights array<double>",
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{table_name}.parquet"


def load_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Load a table with its declared schema, avoiding a Spark job for schema inference."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def load_with_inferred_schema(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Load a table with an inferred schema, for jobs that must detect missing columns and preserve extra ones."""
    return spark.read.parquet(table_path(data_dir, table_name))


def load_rules(spark: SparkSession, data_dir: str) -> KeywordRules:
    """Load the keyword rules from a data directory."""
    return KeywordRules.from_table(load_table(spark, data_dir, "keyword_rules"))
