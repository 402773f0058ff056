"""Triage without a hosted model, using three keyword checks and extractive summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dealsift.frames import evaluate_once
from dealsift.functions.keywords import KeywordRules
from dealsift.functions.sql import literal, quoted
from dealsift.functions.verdicts import NOT_APPLICABLE
from dealsift.operators import triage
from dealsift.operators.summaries import with_extractive_summary


def classify_by_keywords(articles: DataFrame, rules: KeywordRules) -> DataFrame:
    """Return each article's keyword-based verdict and, if rejected, the step that failed.

    Step 0 requires a minimum text length, 1 a core topic, 2 a news event and 3 no matching exclusion rule.
    """
    screened = _with_screening_columns(
        triage.select_article_texts(articles), "article_text", rules
    )
    return screened.selectExpr(
        "article_id",
        "if(_failed_step IS NULL, 'Y', 'N') AS relevant",
        f"if(_failed_step IS NULL, _found.topic, {literal(NOT_APPLICABLE)}) AS topic_category",
        f"if(_failed_step IS NULL, _found.news, {literal(NOT_APPLICABLE)}) AS news_category",
        "_failed_step AS failed_step",
        "if(_failed_step = 3, _found.exclude, NULL) AS exclusion",
    ).distinct()


def triage_by_keywords(articles: DataFrame, rules: KeywordRules) -> DataFrame:
    """Add the six triage result columns, keeping all input rows and columns. No shuffle is needed."""
    _, text_col = triage.resolve_article_columns(articles)
    with_full_text = articles.selectExpr(
        "*", f"string({quoted(text_col)}) AS _whole_text"
    )
    classified = _with_screening_columns(
        with_full_text, "_whole_text", rules
    ).selectExpr(
        "* EXCEPT (_whole_text, _found, _failed_step)",
        "_failed_step <=> 0 AS _too_short",
        "if(_failed_step IS NULL, _whole_text, '') AS _relevant_text",
        "if(_failed_step IS NULL, 'Y', 'N') AS _relevant",
        "_found.topic AS _topic",
        "_found.news AS _news",
        """CASE _failed_step
               WHEN 1 THEN 'No core topic is mentioned'
               WHEN 2 THEN concat('Mentions ', _found.topic, ' but reports no news event')
               WHEN 3 THEN concat('Excluded as ', _found.exclude)
               ELSE concat('Reports ', _found.news, ' in ', _found.topic)
           END AS _reason""",
        "string(NULL) AS _failure",
    )
    summarised = with_extractive_summary(classified, "_relevant_text", rules)
    return triage.with_results(
        summarised.selectExpr(
            "* EXCEPT (_relevant_text, _extract)", "_extract.summary AS _summary"
        )
    )


def _with_screening_columns(
    articles: DataFrame, text_col: str, rules: KeywordRules
) -> DataFrame:
    """Add `_found`, `_failed_step` and `_technologies`; the last is computed only if it is used."""
    match_expr = rules.first_categories(["topic", "news", "exclude"], text_col)
    matched = evaluate_once(
        articles.withColumn("_technologies", rules.categories("tech", text_col)),
        _found=match_expr,
    )
    return matched.selectExpr(
        "*",
        f"""CASE WHEN {triage.is_too_short(text_col)} THEN 0
                 WHEN _found.topic IS NULL THEN 1
                 WHEN _found.news IS NULL THEN 2
                 WHEN _found.exclude IS NOT NULL THEN 3 END AS _failed_step""",
    )
