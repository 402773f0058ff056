"""Triage with a hosted language model, which the caller supplies as a function from prompt to reply."""

from __future__ import annotations

import hashlib
import logging
import math
from collections.abc import Iterator, Mapping
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame

from dealsift.frames import get_latest_per_key
from dealsift.functions.keywords import KeywordRules
from dealsift.functions.sql import quoted
from dealsift.functions.verdicts import is_relevant
from dealsift.jobs.triage import write_sheet, write_triage
from dealsift.operators import model_calls, triage
from dealsift.operators.model_calls import CALLS_PER_BATCH
from dealsift.operators.summaries import MAX_SUMMARY_WORDS
from dealsift.sources.journal import Journal
from dealsift.sources.storage import scratch_folder, write_table_with_count
from dealsift.sources.versions import UpsertTable
from dealsift.taxonomy import NEWS_CATEGORIES, TOPICS

log = logging.getLogger(__name__)

# Approximate number of prompts per task when journaling. Any remaining prompts run in additional Spark jobs.
CALLS_PER_TASK = 250_000

DEFAULT_TEMPLATES = {
    "evaluation": f"""You screen trade news for a desk that follows wireless networks for businesses.
Keep the story only if all of this holds:
- It is mainly about one of these topics, in a business setting: {"; ".join(TOPICS)}.
- It reports a concrete event of one of these kinds: {"; ".join(NEWS_CATEGORIES)}.
- It is not analyst comment, opinion, a piece on market trends, advertising or an invitation to an event.

Answer in exactly these four lines, without quotes or markup:
Relevance: Y or N
Topic Category: the topic, or N/A
News Category: the kind of event, or N/A
Reason: one sentence

<story>
{model_calls.CONTENT_PLACEHOLDER}
</story>
""",
    "summary": f"""Retell the story below for a deal tracker, as one paragraph of at most {MAX_SUMMARY_WORDS} words.
Say who did what in these fields: {"; ".join(TOPICS)}.
Use only what the story says. Leave out praise and sales talk, and add no title or label.

<story>
{model_calls.CONTENT_PLACEHOLDER}
</story>
""",
}


@dataclass(frozen=True)
class HostedModel:
    """A responder with its concurrency, rate limit and retry settings.

    `callers` tasks call it concurrently (one per core by default), and each sleeps after every successful call. This
    limits the rate to callers / pause_seconds successful calls per second. Replies are checkpointed about every
    `calls_per_instalment` calls per task, so a crash loses only the calls since the last checkpoint. With
    `retry_failures`, prompts with a cached failure are retried.
    """

    responder: model_calls.Responder
    pause_seconds: float = model_calls.DEFAULT_PAUSE_SECONDS
    callers: int | None = None
    calls_per_instalment: int = CALLS_PER_BATCH
    retry_failures: bool = False


def fetch_replies_with_cache(
    prompts: DataFrame, model: HostedModel, output: str
) -> DataFrame:
    """Call the model for uncached prompts (one per article_id), persist the new replies and return all replies.

    Actions on the result never call the model again, and a rerun only does so if an article's prompt has changed.
    The prompts are read once. Tasks checkpoint their replies directly to a journal, so one Spark job spans many
    checkpoints. If tasks cannot write to the storage, each checkpoint requires a separate job.
    """
    spark = prompts.sparkSession
    schema = model_calls.replies_schema(prompts)
    callers = model.callers or spark.sparkContext.defaultParallelism
    checkpoint_interval = model.calls_per_instalment
    replies = UpsertTable(spark, output, "article_id", schema=schema)
    journal = Journal(spark, f"{output}/journal")
    if (
        recovered := journal.left_over(replies.parts.last_number + 1, schema)
    ) is not None:
        replies.upsert(get_latest_per_key(recovered, "article_id", ["reply_text"]))

    pending = prompts.selectExpr(
        "article_id", "prompt", "sha2(prompt, 256) AS prompt_hash"
    )
    if replies.parts.folders:
        completed = (
            replies.read().filter("error_text IS NULL")
            if model.retry_failures
            else replies.read()
        )
        pending = pending.join(completed, ["article_id", "prompt_hash"], "left_anti")

    use_journal = journal.is_writable()
    if not use_journal:
        log.warning(
            "Tasks cannot write to %s themselves, so every instalment of replies takes a Spark job",
            output,
        )
    calls_per_task = (
        max(CALLS_PER_TASK, checkpoint_interval) if use_journal else checkpoint_interval
    )
    # Batches within a run have disjoint article IDs, so an upsert is only needed if an earlier run stored replies.
    write_replies = replies.upsert if replies.parts.folders else replies.insert
    with scratch_folder(spark, "prompts") as staging:
        for batch in _iter_prompt_batches(
            pending.drop("prompt_hash"), callers, calls_per_task, staging
        ):
            # Deterministic ordering lets a retried task reuse the checkpoints from its first attempt.
            ordered = batch.repartition(callers).sortWithinPartitions("article_id")
            with (
                journal.folder_for(replies.parts.last_number + 1)
                if use_journal
                else nullcontext()
            ) as folder:
                write_replies(
                    model_calls.call_model(
                        ordered,
                        model.responder,
                        model.pause_seconds,
                        folder,
                        checkpoint_interval,
                    )
                )
    return replies.read().drop("prompt_hash")


def triage_with_model(
    articles: DataFrame,
    model: HostedModel,
    rules: KeywordRules,
    output: str,
    templates: Mapping[str, str] | None = None,
) -> DataFrame:
    """Use the model to classify usable articles and summarise the relevant ones, then write and return the results.

    Replies are cached by template and text, so duplicate texts need no extra calls, rows need no unique key, and
    changing a template invalidates its cache. A failed call marks only the rows with that text as 'Error'.
    Rows from `article_sheet` are written in input order.
    """
    templates = {**DEFAULT_TEMPLATES, **(templates or {})}
    for stage, template in templates.items():
        if model_calls.CONTENT_PLACEHOLDER not in template:
            raise ValueError(
                f"The {stage} template has no {model_calls.CONTENT_PLACEHOLDER} slot for the article"
            )

    def fetch_replies(stage: str, texts: DataFrame, prefix: str) -> DataFrame:
        prompts = texts.selectExpr(
            "article_id",
            f"{model_calls.prompt(templates[stage], 'article_text')} AS prompt",
        )
        folder = f"{output}/replies/{stage}-{hashlib.sha256(templates[stage].encode()).hexdigest()[:12]}"
        return fetch_replies_with_cache(prompts, model, folder).toDF(
            "article_id", f"{prefix}_text", f"{prefix}_error"
        )

    # The triage operators use the first column as the key, so the text hash goes first.
    first_col, text_col, *other_cols = map(
        quoted, [*triage.resolve_article_columns(articles), *articles.columns[2:]]
    )
    keyed = articles.selectExpr(
        f"sha2(string({text_col}), 256) AS _text_key", text_col, first_col, *other_cols
    )
    usable = triage.get_usable_articles(keyed)
    verdicts = fetch_replies("evaluation", usable, "verdict")
    relevant = usable.join(
        verdicts.filter(is_relevant("verdict_text")).select("article_id"), "article_id"
    )
    answers = verdicts.join(
        fetch_replies("summary", relevant, "summary"), "article_id", "left"
    )
    results = triage.triage_rows(keyed, answers, rules)
    if articles.columns[-1] == "row_no":
        return write_sheet(results, articles, output)
    return write_triage(
        results.selectExpr(first_col, f"* EXCEPT (_text_key, {first_col})"), output
    )


def _iter_prompt_batches(
    prompts: DataFrame, callers: int, calls_per_task: int, folder: str
) -> Iterator[DataFrame]:
    """Stage the prompts and yield batches of about `calls_per_task` per caller, read from disjoint sets of files."""
    prompts, row_count = write_table_with_count(
        prompts, folder, maxRecordsPerFile=calls_per_task
    )
    files = sorted(prompts.inputFiles())
    batch_count = math.ceil(row_count / (callers * calls_per_task))
    for batch_index in range(batch_count):
        paths = (
            f"{folder}/{file.rpartition('/')[2]}"
            for file in files[batch_index::batch_count]
        )
        yield prompts.sparkSession.read.schema(prompts.schema).parquet(*paths)
