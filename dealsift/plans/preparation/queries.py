"""Prepare training examples from manually entered spreadsheet data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealsift.functions.sql import array
from dealsift.jobs import preparation
from dealsift.operators import tracker, tracker_reports, workbooks
from dealsift.operators.splitting import split_rows
from dealsift.plans.inputs import load_examples
from dealsift.sources.storage import new_scratch_path
from dealsift.sources.tables import load_with_inferred_schema, load_rules, load_table
from dealsift.taxonomy import TICK_COLUMNS, FLAG_GROUP_COLUMNS


def prepare_workbooks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training file for workbooks that have all flag headings, and return its contents."""
    output_path = new_scratch_path(spark, "prepared-workbooks")
    preparation.prepare_workbooks(
        load_table(spark, data_dir, "sheet_rows"), output_path
    )
    return preparation.load_training_file(spark, output_path).selectExpr(
        "workbook_id",
        "row_no",
        "description",
        f"{array(TICK_COLUMNS.values())} AS ticks",
        *(f"coalesce({column}, '') AS {column}" for column in FLAG_GROUP_COLUMNS),
    )


def export_training_file_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the master tracker's training file and read it back with the training loader."""
    output_path = new_scratch_path(spark, "training-file")
    preparation.export_training_file(
        load_with_inferred_schema(spark, data_dir, "tracker"), output_path
    )
    loaded = preparation.load_training_file(spark, output_path)
    return loaded.selectExpr(
        "entry_id",
        "description",
        "world_region",
        *TICK_COLUMNS.values(),
        *FLAG_GROUP_COLUMNS,
    )


def read_sheet_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every non-missing cell in the workbook tables with its column heading."""
    return workbooks.extract_cells(load_table(spark, data_dir, "sheet_rows"))


def validate_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each workbook's missing headings so they can be fixed before preparation or training."""
    return workbooks.validate_headings(load_table(spark, data_dir, "sheet_rows")).drop(
        "has_sheet", "absent_groups"
    )


def load_workbooks_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load training examples directly from the workbooks and write a report of missing columns."""
    sheet_rows = load_table(spark, data_dir, "sheet_rows")
    return preparation.load_workbook_examples(
        sheet_rows, new_scratch_path(spark, "workbook-report")
    )


def prepared_preview(
    spark: SparkSession, data_dir: str, num_rows: int = 10
) -> DataFrame:
    """Preview the first `num_rows` tracker entries with their flags and derived lists for manual review."""
    preview_rows = (
        load_table(spark, data_dir, "tracker").orderBy("entry_id").limit(num_rows)
    )
    return tracker.prepare_ticks(preview_rows).selectExpr(
        "entry_id", *TICK_COLUMNS.values(), *FLAG_GROUP_COLUMNS
    )


def presence_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training examples: each description with 18 binary labels marking which fields were recorded."""
    return load_examples(spark, data_dir)


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency of each label in the training examples."""
    return tracker_reports.label_distribution(load_examples(spark, data_dir))


def label_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count co-occurrences for each pair of labels."""
    return tracker_reports.count_label_cooccurrences(load_examples(spark, data_dir))


def description_clean_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tracker rows and new descriptions kept or dropped during cleaning, by reason."""

    def count_by_status(table: str) -> DataFrame:
        counts = tracker_reports.count_descriptions_by_status(
            load_table(spark, data_dir, table)
        )
        return counts.selectExpr(f"'{table}' AS source_table", "*")

    return count_by_status("tracker").union(count_by_status("new_descriptions"))


def train_validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each example to the training or validation split."""
    return split_rows(load_examples(spark, data_dir), "entry_id").rows.select(
        "entry_id", "split"
    )


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and label rates of each split.

    The split is not stratified, so rare labels may be underrepresented.
    """
    return tracker_reports.split_balance(
        split_rows(load_examples(spark, data_dir), "entry_id").rows
    )


def tokenize_truncate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model input tokens for each example and flag truncated texts."""
    return tracker_reports.tokenise_with_truncation(load_examples(spark, data_dir))


def tick_keyword_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare manually set technology flags with keyword matches in each entry's description."""
    return tracker_reports.tick_mention_agreement(
        load_table(spark, data_dir, "tracker"), load_rules(spark, data_dir)
    )


def tracker_technology_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deals and distinct organizations per quarter and network technology."""
    return tracker_reports.count_quarterly_technologies(
        load_table(spark, data_dir, "tracker")
    )


def approx_distinct_field_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in each free-text label column."""
    return tracker_reports.estimate_field_cardinality(
        load_table(spark, data_dir, "tracker")
    )
