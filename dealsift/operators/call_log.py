"""Select each article's answer from the hosted model's call log and audit the replies.

Rows with the same call_id are duplicates. Each operator extracts the values it needs from a reply before
deduplicating, to avoid shuffling long texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealsift.frames import aggregate, evaluate_once, with_expressions
from dealsift.functions import text, verdicts
from dealsift.functions.dates import MICROS_PER_SECOND
from dealsift.functions.sql import array, is_in, literal, struct
from dealsift.taxonomy import NEWS_CATEGORIES

NO_REPLY = "no reply"
_NOT_APPLICABLE = literal(verdicts.NOT_APPLICABLE)


def with_verdict(df: DataFrame, reply_col: str) -> DataFrame:
    """Add relevant, topic_category, news_category and reason columns parsed from an evaluation reply."""
    with_relevance = df.selectExpr(
        "*", f"{verdicts.is_relevant(reply_col)} AS _says_yes"
    )
    parsed = with_relevance.selectExpr(
        "*", f"if(_says_yes, {verdicts.extract_topic_text(reply_col)}, '') AS _wording"
    )
    return parsed.selectExpr(
        "* EXCEPT (_says_yes, _wording)",
        "if(_says_yes, 'Y', 'N') AS relevant",
        f"{verdicts.match_core_topic('_wording')} AS topic_category",
        f"if(_says_yes, {verdicts.news_category(reply_col)}, {_NOT_APPLICABLE}) AS news_category",
        f"{verdicts.reason(reply_col)} AS reason",
    )


def parsed_verdicts(calls: DataFrame) -> DataFrame:
    """Return the parsed verdict of each successful evaluation call."""
    parsed = with_verdict(_filter_successful_calls(calls, "evaluation"), "reply_text")
    return parsed.select(
        "call_id", "article_id", "relevant", "topic_category", "news_category", "reason"
    ).distinct()


def select_article_answers(calls: DataFrame, earliest: bool = False) -> DataFrame:
    """Return the result of each logged article's latest (or earliest) call in each stage.

    The columns are article_id, verdict_text, verdict_error, summary_text and summary_error; a stage with no calls
    has the error 'no reply'. Each is aggregated separately, so unused text columns are pruned before the shuffle.
    """
    agg_fn = "min_by" if earliest else "max_by"
    columns, agg_exprs = [], {}
    for name, stage in (("verdict", "evaluation"), ("summary", "summary")):
        columns += [
            f"if(stage = '{stage}', struct(called_at, call_id), NULL) AS {name}_order",
            f"if(stage = '{stage}', reply_text, NULL) AS {name}_reply",
        ]
        agg_exprs[f"{name}_text"] = f"{agg_fn}({name}_reply, {name}_order)"
        agg_exprs[f"{name}_error"] = (
            f"if(count({name}_order) = 0, '{NO_REPLY}', {agg_fn}(error_text, {name}_order))"
        )
    return aggregate(
        calls.selectExpr("article_id", "error_text", *columns),
        ["article_id"],
        **agg_exprs,
    )


def get_latest_verdicts(calls: DataFrame) -> DataFrame:
    """Return relevant and topic_category from the latest evaluation per article_id; both are 'Error' if it failed.

    `call` holds that evaluation's timestamp and id, used to order it against the article's other calls.
    """
    parsed = with_verdict(calls.filter("stage = 'evaluation'"), "reply_text")
    outcome = {
        name: f"if(error_text IS NULL, {name}, 'Error')"
        for name in ("relevant", "topic_category")
    }
    latest = aggregate(
        parsed,
        ["article_id"],
        last=f"max({struct({'call': 'struct(called_at, call_id)', **outcome})})",
    )
    return latest.select("article_id", *(f"last.{name}" for name in [*outcome, "call"]))


def count_verdict_issues(calls: DataFrame) -> DataFrame:
    """Return the call count, share of calls and lowest call_id for each type of malformed verdict."""
    issues = {
        "no_verdict": f"NOT {verdicts.has_verdict('reply_text')}",
        "no_reason": is_in("reason", ["", verdicts.NO_REASON]),
        "unknown_topic": f"relevant = 'Y' AND topic_category = {_NOT_APPLICABLE}",
        "unknown_news": f"relevant = 'Y' AND NOT {is_in('news_category', NEWS_CATEGORIES)}",
    }
    flagged = with_expressions(
        with_verdict(_filter_successful_calls(calls, "evaluation"), "reply_text"),
        issues,
    )
    stats = (
        struct(
            {
                "issue": literal(issue),
                "call_count": f"count_if({issue})",
                "share": f"try_divide(count_if({issue}), count(*))",
                "first_call_id": f"min(if({issue}, call_id, NULL))",
            }
        )
        for issue in issues
    )
    return aggregate(
        flagged.select("call_id", *issues).distinct(), [], lines=array(stats)
    ).selectExpr("inline(lines)")


def find_summary_issues(calls: DataFrame, max_words: int = 100) -> DataFrame:
    """Find summaries that are empty, too long, multiline or prefixed with 'Summary:'."""
    stripped = text.strip("coalesce(reply_text, '')")
    summaries = evaluate_once(
        _filter_successful_calls(calls, "summary"), summary=stripped
    )
    flagged = evaluate_once(
        summaries, word_count=text.word_count("summary")
    ).selectExpr(
        "call_id",
        "article_id",
        "word_count",
        "word_count = 0 AS is_empty",
        f"word_count > {max_words} AS too_long",
        r"contains(summary, '\n') AS has_line_break",
        r"summary RLIKE r'(?i)\A\**summary:' AS has_label",
    )
    return flagged.filter(
        "is_empty OR too_long OR has_line_break OR has_label"
    ).distinct()


def summarise_call_failures(calls: DataFrame, pause_seconds: float = 1.0) -> DataFrame:
    """Summarise calls, failures, the most common error and rate limit violations per account and stage.

    A violation (`hurried_count`) is a call less than `pause_seconds` after the previous one. To avoid sorting a whole
    account, calls are bucketed into intervals of that length. Every call after the first in a bucket is a violation.
    The first is checked against the previous bucket's last call, so each call is also replicated to the next bucket.
    """
    pause_us = max(int(pause_seconds * MICROS_PER_SECOND), 1)
    keys = ["account", "stage"]
    events = calls.selectExpr(
        "call_id", *keys, "unix_micros(called_at) AS micros", "error_text"
    )

    replicated = (
        events.drop("error_text")
        .distinct()
        .selectExpr("*", "explode(array(0, 1)) AS ahead")
    )
    buckets = aggregate(
        replicated.selectExpr(
            "*", f"(micros - pmod(micros, {pause_us})) DIV {pause_us} + ahead AS slot"
        ),
        [*keys, "slot"],
        calls="count_if(ahead = 0)",
        gap="min(if(ahead = 0, micros, NULL)) - max(if(ahead = 1, micros, NULL))",
    )
    counts = buckets.filter("calls > 0").selectExpr(
        *keys, "calls", f"calls - if(gap < {pause_us}, 0, 1) AS hurried"
    )
    errors = aggregate(
        events.filter("error_text IS NOT NULL").distinct(),
        [*keys, "error_text"],
        failures="count(*)",
    )

    return aggregate(
        counts.unionByName(errors, allowMissingColumns=True),
        keys,
        call_count="sum(calls)",
        failed_count="coalesce(sum(failures), 0)",
        top_error="min_by(error_text, if(failures > 0, struct(-failures, error_text), NULL))",
        hurried_count="sum(hurried)",
    )


def find_frequent_verdict_values(calls: DataFrame, min_percent: int = 1) -> DataFrame:
    """Find news categories (Y verdicts) and reasons (N verdicts) with a share of at least `min_percent` percent.

    Counts are exact: deduplication already shuffles all calls, so a sketch would save little.
    """
    field_values = with_verdict(
        _filter_successful_calls(calls, "evaluation"), "reply_text"
    ).selectExpr(
        "call_id",
        "if(relevant = 'Y', 'news_category', 'reason') AS verdict_field",
        "if(relevant = 'Y', news_category, reason) AS wording",
    )
    counts = aggregate(
        field_values.distinct(), ["verdict_field", "wording"], count_estimate="count(*)"
    )
    # Safe to broadcast: there are only two fields, so this has at most two rows.
    field_totals = aggregate(counts, ["verdict_field"], total="sum(count_estimate)")
    with_totals = counts.join(F.broadcast(field_totals), "verdict_field")
    return with_totals.filter(f"100 * count_estimate >= {min_percent} * total")


def _filter_successful_calls(calls: DataFrame, stage: str) -> DataFrame:
    return calls.filter(f"stage = {literal(stage)} AND error_text IS NULL")
