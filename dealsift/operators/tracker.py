"""Build training examples from the manually maintained deal tracker and upsert article summaries into it."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from dealsift import taxonomy
from dealsift.frames import (
    has_columns,
    get_latest_per_key,
    require_columns,
    with_expressions,
)
from dealsift.functions import cells
from dealsift.functions.sql import array, quoted
from dealsift.operators.salting import salted_join
from dealsift.operators.triage import triage_articles

log = logging.getLogger(__name__)


def normalise_tracker(df: DataFrame) -> DataFrame:
    """Map an export's sheet headings to column names, cast known columns to string and add entry_id if missing."""
    known_cols = set(taxonomy.HEADING_TO_COLUMN.values())
    select_exprs = (
        []
        if has_columns(df, ["entry_id"])
        else ["monotonically_increasing_id() AS entry_id"]
    )
    for heading, dtype in df.dtypes:
        name = taxonomy.HEADING_TO_COLUMN.get(heading, heading)
        expr = quoted(heading)
        if name in known_cols and dtype != "string":
            expr = f"upper(string({expr}))" if dtype == "boolean" else f"string({expr})"
        select_exprs.append(f"{expr} AS {quoted(name)}")
    return df.selectExpr(*select_exprs)


def prepare_ticks(tracker: DataFrame, strict: bool = True) -> DataFrame:
    """Encode the 12 tick box columns as 0 or 1 and add each group's list of ticked headings.

    If `strict`, all tick columns are required. Otherwise, groups with a missing column are left unchanged.
    """
    if strict:
        require_columns(tracker, taxonomy.TICK_COLUMNS.values())
    groups = {
        label: ticks
        for label, ticks in taxonomy.TICK_GROUPS.items()
        if has_columns(tracker, ticks.values())
    }
    tick_cols = [column for ticks in groups.values() for column in ticks.values()]
    encoded = with_expressions(
        tracker, {column: f"int({cells.is_ticked(column)})" for column in tick_cols}
    )
    list_exprs = {
        taxonomy.LABEL_COLUMNS[label]: cells.join_ticked_headers(ticks)
        for label, ticks in groups.items()
    }
    return with_expressions(encoded, list_exprs)


def build_training_examples(tracker: DataFrame) -> DataFrame:
    """Return entry_id, description and `truth`, an 18-element multi-hot vector of the recorded labels.

    Entries with a missing description are dropped; whitespace-only descriptions are kept. A label comes from its tick
    group if all of the group's columns exist, otherwise from its own column. If that is also missing, the label is 0.
    """
    return _build_examples(
        tracker, [_is_recorded(tracker, label) for label in taxonomy.LABELS]
    )


def build_tick_examples(tracker: DataFrame) -> DataFrame:
    """Build examples as in `build_training_examples`, using the 12 tick columns as `truth`."""
    require_columns(tracker, taxonomy.TICK_COLUMNS.values())
    return _build_examples(
        tracker,
        [cells.is_ticked(tick_col) for tick_col in taxonomy.TICK_COLUMNS.values()],
    )


def select_summary_candidates(articles: DataFrame, answers: DataFrame) -> DataFrame:
    """Return the article_id and summary of the latest relevant article with a non-blank summary per source_url."""
    results = triage_articles(
        articles, answers, carried=["url AS source_url", "received_at"]
    )
    eligible = results.filter(
        f"relevant = 'Y' AND source_url IS NOT NULL AND {cells.is_not_blank('summary')}"
    )
    candidates = eligible.select("source_url", "article_id", "summary", "received_at")
    return get_latest_per_key(
        candidates, "source_url", ["received_at", "article_id"]
    ).drop("received_at")


def merge_summaries(tracker: DataFrame, candidates: DataFrame) -> DataFrame:
    """Upsert summaries by source_url: fill blank descriptions, insert new URLs and record the outcome in `action`.

    Only entries with a blank description take part in the join; all others pass through without a shuffle.
    """
    entries = tracker.drop("article_id", "action")
    needs_summary = (
        f"source_url IS NOT NULL AND NOT {cells.is_not_blank('description')}"
    )
    unchanged = entries.filter(f"NOT ({needs_summary})").selectExpr(
        "*", "'kept' AS action"
    )
    backfilled = with_expressions(
        salted_join(
            entries.filter(needs_summary),
            candidates,
            "source_url",
            "left",
            spread_by="entry_id",
        ),
        {
            "description": "coalesce(summary, description)",
            "action": "if(summary IS NULL, 'kept', 'filled')",
        },
    ).drop("summary")
    inserted = candidates.join(
        entries.select("source_url").distinct(), "source_url", "left_anti"
    ).selectExpr(
        "source_url", "article_id", "summary AS description", "'inserted' AS action"
    )
    return backfilled.unionByName(unchanged, allowMissingColumns=True).unionByName(
        inserted, allowMissingColumns=True
    )


def _build_examples(tracker: DataFrame, conditions: list[str]) -> DataFrame:
    require_columns(tracker, ["entry_id", "description"])
    truth_expr = array(f"int({condition})" for condition in conditions)
    with_description = tracker.filter(f"NOT {cells.is_missing('description')}")
    return with_description.selectExpr(
        "entry_id", "description", f"{truth_expr} AS truth"
    )


def _is_recorded(tracker: DataFrame, label: str) -> str:
    tick_cols = taxonomy.TICK_GROUPS.get(label, {}).values()
    label_col = taxonomy.LABEL_COLUMNS[label]
    if tick_cols and has_columns(tracker, tick_cols):
        return " OR ".join(map(cells.is_ticked, tick_cols))
    if has_columns(tracker, [label_col]):
        return cells.is_not_blank(label_col)
    log.warning(
        "The tracker has no column for the label %r, so it is 0 in every example", label
    )
    return "false"
