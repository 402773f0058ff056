"""Triage jobs that persist their results: full runs, resumed runs, failure retries and tracker merges."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dealsift.frames import MAX_BROADCAST_KEYS, aggregate, require_columns
from dealsift.functions.keywords import KeywordRules
from dealsift.functions.sql import quoted
from dealsift.operators import tracker, triage
from dealsift.operators.call_log import select_article_answers
from dealsift.operators.triage_reports import result_counts
from dealsift.sources import files
from dealsift.sources.storage import (
    scratch_folder,
    size_in_bytes,
    staged,
    write_table_with_count,
    write_table,
)
from dealsift.sources.tables import SCHEMAS
from dealsift.sources.versions import AppendTable, UpsertTable, Versions

log = logging.getLogger(__name__)


def write_triage(
    results: DataFrame, output: str, sort_col: str | None = None
) -> DataFrame:
    """Write triaged articles to the `results` table and their breakdowns to `counts`, and return the stored results.

    If `sort_col` is given, also write the results as results.csv, sorted by that column.
    """
    metrics, sort_stats = Observation(), Observation()
    counters = (
        F.expr(f"count_if(relevant = '{value}') AS {value}")
        for value in ("Y", "N", "Error")
    )
    if sort_col:
        range_exprs = (
            F.min(sort_col).alias("first"),
            F.max(sort_col).alias("last"),
            F.count("*").alias("total"),
        )
        results = results.observe(sort_stats, *range_exprs)
    with Versions(results.sparkSession, output).new() as folder:
        stored = write_table(
            results.observe(metrics, *counters), f"{folder}/results.parquet"
        )
        write_table(result_counts(stored), f"{folder}/counts.parquet")
        if sort_col:
            size = size_in_bytes(results.sparkSession, f"{folder}/results.parquet")
            files.write_file(
                _sort_by_column(stored, sort_col, size, **sort_stats.get),
                f"{folder}/results.csv",
            )
    log.info("Triage results are in %s; relevant: %s", folder, metrics.get)
    return stored


def triage_sheet(
    spark: SparkSession, articles: str, replies: str, rules: KeywordRules, output: str
) -> DataFrame:
    """Triage article files against a reply log file and write the results in input order, numbered by `row_no`.

    The second column holds the text. A record has no reply if its first column matches no article ID in the log.
    """
    answers = select_article_answers(read_reply_log(spark, replies))
    with article_sheet(spark, articles) as sheet:
        first_col, text_col, *other_cols = map(quoted, sheet.columns)
        keyed = sheet.selectExpr(
            f"try_cast({first_col} AS bigint) AS _article_id",
            text_col,
            first_col,
            *other_cols,
        )
        return write_sheet(triage.triage_rows(keyed, answers, rules), sheet, output)


def read_reply_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a reply log by column name and cast it to the schema, so IDs and timestamps do not sort as strings."""
    calls = files.read_file(spark, path)
    required_fields = [
        field
        for field in StructType.fromDDL(SCHEMAS["model_replies"])
        if field.name != "account"
    ]
    require_columns(calls, [field.name for field in required_fields])
    return calls.select(
        *(calls[field.name].cast(field.dataType) for field in required_fields)
    )


@contextmanager
def article_sheet(spark: SparkSession, path: str) -> Iterator[DataFrame]:
    """Yield article records with `row_no`, valid within the context. The files must have at least two columns."""
    with files.numbered_records(spark, path) as sheet:
        triage.resolve_article_columns(sheet.drop("row_no"))
        yield sheet


def write_sheet(results: DataFrame, sheet: DataFrame, output: str) -> DataFrame:
    """Call `write_triage` for an `article_sheet`, writing row_no, input columns and result columns in input order."""
    input_cols = [
        name
        for name in sheet.columns
        if name.lower() not in ("row_no", *triage.RESULT_COLUMNS)
    ]
    return write_triage(
        results.select("row_no", *map(quoted, input_cols), *triage.RESULT_COLUMNS),
        output,
        "row_no",
    )


def resume_triage(
    articles: DataFrame, answers: DataFrame, rules: KeywordRules, output: str
) -> DataFrame:
    """Triage the articles that have no stored result yet, append them under the next run_no and return the table.

    A stored 'Error' counts as a result; use `retry_failures` to reprocess those rows.
    """
    table = AppendTable(articles.sparkSession, output)
    run_no = table.parts.last_number + 1

    def append_results(results: DataFrame) -> None:
        table.append(
            results.selectExpr(
                "article_id", f"{run_no} AS run_no", *triage.RESULT_COLUMNS
            )
        )

    if run_no == 1:
        append_results(triage.triage_articles(articles, answers, rules))
    else:
        incoming_ids = triage.select_article_texts(articles).selectExpr(
            "article_id", "false AS is_stored"
        )
        all_ids = incoming_ids.union(table.read().selectExpr("article_id", "true"))
        pending = aggregate(all_ids, ["article_id"], is_stored="max(is_stored)").filter(
            "NOT is_stored"
        )
        _triage_selected(
            pending.select("article_id"), articles, answers, rules, append_results
        )
    return table.read()


def store_first_pass(
    articles: DataFrame, answers: DataFrame, rules: KeywordRules, output: str
) -> None:
    """Store one result per article in a table that `retry_failures` can update."""
    results = triage.triage_articles(articles, answers, rules)
    table = UpsertTable(articles.sparkSession, output, "article_id")
    table.upsert(
        results.selectExpr("article_id", "false AS retried", *triage.RESULT_COLUMNS)
    )


def retry_failures(
    articles: DataFrame, answers: DataFrame, rules: KeywordRules, output: str
) -> DataFrame:
    """Reprocess the stored 'Error' rows with newer answers, upsert only those rows and return the table."""
    table = UpsertTable(articles.sparkSession, output, "article_id")

    def upsert_results(results: DataFrame) -> None:
        table.upsert(
            results.selectExpr("article_id", "true AS retried", *triage.RESULT_COLUMNS)
        )

    _triage_selected(
        table.read().filter("relevant = 'Error'").select("article_id"),
        articles,
        answers,
        rules,
        upsert_results,
    )
    return table.read()


def merge_into_tracker(
    entries: DataFrame, articles: DataFrame, answers: DataFrame, output: str
) -> DataFrame:
    """Merge the summaries of relevant articles into a copy of the tracker and write it as the `tracker` table."""
    spark = entries.sparkSession
    candidates = tracker.select_summary_candidates(articles, answers)
    with staged(spark, candidates, "candidates") as staged_candidates, Versions(
        spark, output
    ).new() as folder:
        return write_table(
            tracker.merge_summaries(entries, staged_candidates),
            f"{folder}/tracker.parquet",
        )


def _sort_by_column(
    df: DataFrame, column: str, size: int, first: object, last: object, total: int
) -> DataFrame:
    """Sort by `column`, avoiding range-partition sampling if it is a bigint that runs from 1 to `total`."""
    if (column, "bigint") in df.dtypes and (first, last) == (1, total):
        return files.sort_by_row_number(df, column, total, size)
    return df.orderBy(column)


def _triage_selected(
    ids: DataFrame,
    articles: DataFrame,
    answers: DataFrame,
    rules: KeywordRules,
    sink: Callable[[DataFrame], None],
) -> None:
    """Triage the articles with the given IDs and pass the results to `sink`. Do nothing if `ids` is empty.

    A small ID set is broadcast to filter articles and answers as they are scanned. A large one is joined only
    after feature extraction, to avoid shuffling the full texts.
    """
    with scratch_folder(ids.sparkSession, "selected-articles") as folder:
        selected_ids, count = write_table_with_count(ids, folder)
        log.info("%d articles to triage", count)
        if count > MAX_BROADCAST_KEYS:
            sink(
                triage.apply_triage(
                    triage.extract_article_features(articles, rules).join(
                        selected_ids, "article_id"
                    ),
                    answers,
                )
            )
        elif count:
            selected_texts, selected_answers = (
                table.join(F.broadcast(selected_ids), "article_id", "left_semi")
                for table in (triage.select_article_texts(articles), answers)
            )
            sink(triage.triage_articles(selected_texts, selected_answers, rules))
