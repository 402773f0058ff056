"""Streaming triage and running counts for incoming articles and model replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from dealsift.frames import aggregate, evaluate_once
from dealsift.functions.dates import MICROS_PER_SECOND, SECONDS_PER_DAY, period_start
from dealsift.functions.keywords import KeywordRules
from dealsift.operators import triage
from dealsift.operators.call_log import get_latest_verdicts
from dealsift.operators.salting import salted_join
from dealsift.operators.triage_reports import STORY_TIME
from dealsift.sources.lookups import lookup_by_key
from dealsift.sources.storage import staged
from dealsift.sources.versions import AppendTable, SnapshotTable
from dealsift.streaming.batches import (
    RUN_ONCE,
    StreamOptions,
    deduplicate_stream,
    start_batch_writer,
    start_incremental_aggregation,
)

_WAIT_MICROS = "(unix_micros(answer.called_at) - unix_micros(received_at))"
_VERDICT_STRUCT = StructType().add("relevant", "string").add("topic_category", "string")
_CALL_STRUCT = StructType().add("called_at", "timestamp").add("call_id", "long")
_VERDICTS_SCHEMA = (
    StructType()
    .add("article_id", "long")
    .add("call", _CALL_STRUCT)
    .add("verdict", _VERDICT_STRUCT)
    .add("replaced", _VERDICT_STRUCT)
)


def start_triage(
    articles: DataFrame,
    answers: DataFrame,
    rules: KeywordRules,
    output: str,
    options: StreamOptions = RUN_ONCE,
) -> StreamingQuery:
    """Append each incoming article's triage result exactly once to the `AppendTable` at `output`.

    The static `answers` are parsed and stored under `output` on the first start, and restarts reuse that copy. It
    is clustered by article ID, so a batch reads only the Parquet pages that contain its articles.
    """
    spark = articles.sparkSession
    results_table = AppendTable(spark, output)
    answers_table = AppendTable(spark, f"{output}/judgements", key="article_id")
    if not answers_table.parts.folders:
        answers_table.append(triage.parse_answers(answers))
    parsed_answers_df = answers_table.read()

    def write_batch(batch_df: DataFrame, part_number: int) -> None:
        with staged(spark, batch_df, "batch") as staged_df:
            batch_answers_df = lookup_by_key(parsed_answers_df, staged_df, "article_id")
            results_df = triage.with_results(
                batch_answers_df.join(staged_df, "article_id", "right")
            )
            results_table.append(
                results_df.select("article_id", *triage.RESULT_COLUMNS), part_number
            )

    features_df = triage.with_text_features(
        triage.select_article_texts(articles), "article_text", rules
    ).drop("article_text")
    return start_batch_writer(
        deduplicate_stream(features_df, "article_id"),
        results_table.parts,
        write_batch,
        "update",
        options,
    )


def start_verdict_counts(
    calls: DataFrame, output: str, options: StreamOptions = RUN_ONCE
) -> StreamingQuery:
    """Maintain article counts by current verdict and topic in the `SnapshotTable` at `output`.

    Verdicts are appended to a table clustered by article ID. A batch looks up only its own articles there, and for
    each verdict it supersedes, decrements the old verdict's count and increments the new one's.
    """
    spark = calls.sparkSession
    group_keys = ["relevant", "topic_category"]
    counts_table = SnapshotTable(spark, output)
    verdicts_table = AppendTable(
        spark, f"{output}/verdicts", _VERDICTS_SCHEMA, "article_id"
    )

    def write_batch(batch_df: DataFrame, part_number: int) -> None:
        if verdicts_table.parts.last_number < part_number:
            incoming_df = get_latest_verdicts(batch_df).selectExpr(
                "article_id", "call", f"struct({', '.join(group_keys)}) AS verdict"
            )
            with staged(spark, incoming_df, "batch") as staged_df:
                history_df = lookup_by_key(
                    verdicts_table.read(), staged_df, "article_id"
                )
                current_df = aggregate(
                    history_df, ["article_id"], old="max(struct(call, verdict))"
                )
                updates_df = staged_df.join(current_df, "article_id", "left").filter(
                    "old IS NULL OR call > old.call"
                )
                verdicts_table.append(
                    updates_df.selectExpr(
                        *staged_df.columns, "old.verdict AS replaced"
                    ),
                    part_number,
                )
        deltas_df = verdicts_table.read_last_part().selectExpr(
            "stack(2, verdict, 1L, replaced, -1L) AS (verdict, article_count)"
        )
        deltas_df = deltas_df.filter("verdict IS NOT NULL").select(
            "verdict.*", "article_count"
        )
        totals_df = aggregate(
            deltas_df.union(counts_table.read()) if part_number > 1 else deltas_df,
            group_keys,
            article_count="sum(article_count)",
        )
        counts_table.replace(totals_df.filter("article_count > 0"), part_number)

    return start_batch_writer(
        calls.filter("stage = 'evaluation'"),
        counts_table.parts,
        write_batch,
        options=options,
    )


def start_technology_counts(
    articles: DataFrame,
    rules: KeywordRules,
    output: str,
    options: StreamOptions = RUN_ONCE,
) -> StreamingQuery:
    """Maintain article counts by week and mentioned technology in the `SnapshotTable` at `output`."""
    texts_df = triage.select_article_texts(
        articles, f"{period_start(STORY_TIME, 'week')} AS week_start"
    )
    tagged_df = evaluate_once(
        texts_df, technologies=rules.categories("tech", "article_text")
    ).drop("article_text")
    group_keys = ["week_start", "technology"]

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        return aggregate(
            batch_df.selectExpr("*", "explode(technologies) AS technology"),
            group_keys,
            article_count="count(*)",
        )

    def merge_aggregates(counts_df: DataFrame) -> DataFrame:
        return aggregate(counts_df, group_keys, article_count="sum(article_count)")

    mentions_df = deduplicate_stream(
        tagged_df.filter("size(technologies) > 0"), "article_id"
    )
    return start_incremental_aggregation(
        mentions_df, output, aggregate_batch, merge_aggregates, "update", options
    )


def start_reply_matching(
    articles: DataFrame,
    calls: DataFrame,
    output: str,
    deadline_seconds: int = SECONDS_PER_DAY,
    options: StreamOptions = RUN_ONCE,
) -> StreamingQuery:
    """Match usable articles to successful evaluations within `deadline_seconds`; read the result with `reply_delays`.

    The streaming state holds each article's arrival time and emits it whenever the article or one of its replies
    arrives. A reply that arrives before its article is written once to a table clustered by article ID, and is looked
    up when the article first arrives; a stream-stream join would keep all replies to one article in a single task.
    Replies to an article that is known to be too short are dropped.
    """
    spark = articles.sparkSession
    texts_df = triage.select_article_texts(articles, "received_at")
    arrivals_df = texts_df.selectExpr(
        "article_id",
        "received_at",
        f"NOT {triage.is_too_short('article_text')} AS usable",
    )
    replies_df = calls.filter("stage = 'evaluation' AND error_text IS NULL").selectExpr(
        "article_id", "struct(called_at, call_id) AS answer"
    )
    state_input_df = arrivals_df.unionByName(
        replies_df.drop("answer"), allowMissingColumns=True
    )
    article_state_df = aggregate(
        state_input_df.selectExpr("*", "current_timestamp() AS batch_time"),
        ["article_id"],
        received_at="max(received_at)",
        usable="max(usable)",
        is_new="min(if(received_at IS NULL, NULL, batch_time)) = max(batch_time)",
    )
    events_df = replies_df.unionByName(
        article_state_df.filter("received_at IS NOT NULL"), allowMissingColumns=True
    )
    matches_table = AppendTable(spark, output)
    pending_table = AppendTable(
        spark, f"{output}/waiting", replies_df.schema, "article_id"
    )

    def write_batch(batch_df: DataFrame, part_number: int) -> None:
        with staged(spark, batch_df, "batch") as staged_df:
            known_articles_df = staged_df.filter("received_at IS NOT NULL").drop(
                "answer"
            )
            new_replies_df = (
                staged_df.filter("received_at IS NULL")
                .select(*replies_df.columns)
                .distinct()
            )
            early_replies_df = lookup_by_key(
                pending_table.read(),
                known_articles_df.filter("is_new AND usable"),
                "article_id",
            )
            if pending_table.parts.last_number < part_number:
                pending_table.append(
                    _join_articles(new_replies_df, known_articles_df)
                    .filter("usable IS NULL")
                    .select(*replies_df.columns),
                    part_number,
                )
            matches_table.append(
                _match_timely_replies(
                    new_replies_df.union(early_replies_df),
                    known_articles_df.filter("usable"),
                    deadline_seconds,
                ),
                part_number,
            )

    return start_batch_writer(
        events_df, matches_table.parts, write_batch, "update", options
    )


def reply_delays(spark: SparkSession, output: str) -> DataFrame:
    """Return each article's earliest on-time reply and its delay in whole seconds; `overdue` if it has none yet."""
    matches_df = AppendTable(spark, output).read()
    return aggregate(
        matches_df, ["article_id", "received_at"], answer="min(answer)"
    ).selectExpr(
        "article_id",
        "answer.call_id",
        f"{_WAIT_MICROS} DIV {MICROS_PER_SECOND} AS wait_seconds",
        "answer IS NULL AS overdue",
    )


def _join_articles(replies: DataFrame, articles: DataFrame) -> DataFrame:
    return salted_join(replies, articles, "article_id", "left", "answer.call_id")


def _match_timely_replies(
    replies: DataFrame, articles: DataFrame, deadline_seconds: int
) -> DataFrame:
    """Return each article that is new or has an on-time reply, along with its earliest such reply, if any."""
    on_time_df = _join_articles(replies, articles).filter(
        f"{_WAIT_MICROS} BETWEEN 0 AND {deadline_seconds * MICROS_PER_SECOND}"
    )
    combined_df = on_time_df.unionByName(
        articles.filter("is_new"), allowMissingColumns=True
    )
    return aggregate(combined_df, ["article_id", "received_at"], answer="min(answer)")
