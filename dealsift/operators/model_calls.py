"""Build prompts for a hosted language model and call it from the executors."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Mapping
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from dealsift.functions.sql import literal
from dealsift.operators.triage import get_articles_with_verdicts
from dealsift.sources.journal import load_or_compute

Responder = Callable[[str], str]

STAGES = ("evaluation", "summary")
CONTENT_PLACEHOLDER = "{content}"
DEFAULT_PAUSE_SECONDS = 1.0
CALLS_PER_BATCH = 200


def templates_by_stage(df: DataFrame) -> dict[str, str]:
    """Collect the templates for both stages from a DataFrame with one template_text per stage."""
    return dict(
        df.filter(df["stage"].isin(*STAGES))
        .select("stage", "template_text")
        .take(len(STAGES))
    )


def prompt(template: str, text_expr: str) -> str:
    """Build a SQL expression that substitutes the full text, verbatim, for the template's placeholder."""
    return f"concat({f', {text_expr}, '.join(map(literal, template.split(CONTENT_PLACEHOLDER)))})"


def build_article_prompts(
    articles: DataFrame, calls: DataFrame, templates: Mapping[str, str]
) -> DataFrame:
    """Build an evaluation prompt for each usable article, plus a summary prompt if its latest verdict is relevant."""
    with_verdicts = get_articles_with_verdicts(articles, calls)
    by_stage = with_verdicts.selectExpr(
        "*", f"explode(slice({literal(STAGES)}, 1, if(relevant = 'Y', 2, 1))) AS stage"
    )
    evaluation_expr, summary_expr = (
        prompt(templates.get(stage, ""), "article_text") for stage in STAGES
    )
    prompts = by_stage.filter(by_stage["stage"].isin(list(templates))).selectExpr(
        "article_id",
        "stage",
        f"if(stage = 'evaluation', {evaluation_expr}, {summary_expr}) AS prompt",
    )
    return prompts.selectExpr("*", "length(prompt) AS prompt_length")


def replies_schema(prompts: DataFrame) -> StructType:
    """Return the output schema of `call_model` for these prompts."""
    key_type = dict(prompts.dtypes)["article_id"]
    return StructType.fromDDL(
        f"article_id {key_type}, reply_text string, error_text string, prompt_hash string"
    )


def call_model(
    prompts: DataFrame,
    responder: Responder,
    pause_seconds: float = DEFAULT_PAUSE_SECONDS,
    journal_dir: str | None = None,
    calls_per_instalment: int = CALLS_PER_BATCH,
) -> DataFrame:
    """Call the model per (article_id, prompt) row; return article_id, reply_text, error_text and SHA-256 prompt_hash.

    A responder exception fails only that row. Each partition makes its calls sequentially and pauses after a success.
    Every action on the result repeats the calls; `dealsift.jobs.hosted_model.fetch_replies_with_cache` stores replies.
    If `journal_dir` is set, tasks checkpoint each batch of replies there. A task that is rerun on the same rows in
    the same order loads the saved replies instead of calling the model.
    """

    def fetch_reply(text: str) -> tuple[str | None, str | None]:
        try:
            reply = responder(text)
        except Exception as error:
            return None, _sanitise_utf8(error)
        if pause_seconds > 0:
            time.sleep(pause_seconds)
        return (None if reply is None else _sanitise_utf8(reply)), None

    def fetch_batch_replies(rows: pa.RecordBatch) -> pa.Table:
        results = [fetch_reply(text) for text in rows["prompt"].to_pylist()]
        replies, errors = (
            pa.array([result[i] for result in results], pa.string()) for i in (0, 1)
        )
        return pa.table(
            [rows["article_id"], replies, errors, rows["prompt_hash"]], schema.names
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), calls_per_instalment):
                rows = batch.slice(start, calls_per_instalment)
                keys = rows.select(["article_id", "prompt_hash"])
                fetch = partial(fetch_batch_replies, rows)
                yield from (
                    load_or_compute(journal_dir, keys, fetch)
                    if journal_dir
                    else fetch()
                ).to_batches()

    schema = replies_schema(prompts)
    hashed = prompts.selectExpr(
        "article_id", "prompt", "sha2(prompt, 256) AS prompt_hash"
    )
    return hashed.mapInArrow(process_partition, schema)


def _sanitise_utf8(value: object) -> str:
    """Convert a value to valid UTF-8 text, so an unpaired surrogate in one reply cannot fail the whole task."""
    return str(value).encode(errors="replace").decode()
