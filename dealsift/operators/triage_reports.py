"""Aggregate reports and trends over triage results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from dealsift.frames import aggregate, with_global_aggregates
from dealsift.functions.dates import period_start
from dealsift.functions.keywords import KeywordRules
from dealsift.functions.sql import literal
from dealsift.operators import screening, triage

# Use publication time as the event time, even for late-arriving articles.
STORY_TIME = "coalesce(published_at, received_at)"


def relevance_counts(results: DataFrame, weight_expr: str = "1") -> DataFrame:
    """Count rows by relevance (Y, N or Error). `weight_expr` is the number of rows each result represents."""
    return aggregate(results, ["relevant"], article_count=f"sum({weight_expr})")


def result_counts(results: DataFrame, weight_expr: str = "1") -> DataFrame:
    """Count all rows by `relevant` value, and relevant rows by topic, news category and full tag list."""
    breakdowns = ["relevant", "topic_category", "news_category", "tech_mentions"]
    flagged = results.selectExpr(
        "relevant = 'Y' AS is_relevant", f"{weight_expr} AS copies", *breakdowns
    )
    unpivoted = flagged.unpivot(
        ["is_relevant", "copies"], breakdowns, "breakdown", "category"
    )
    filtered = unpivoted.filter("is_relevant OR breakdown = 'relevant'")
    return aggregate(filtered, ["breakdown", "category"], article_count="sum(copies)")


def outlet_relevance_rates(articles: DataFrame, answers: DataFrame) -> DataFrame:
    """Return triage outcome counts per outlet and the relevance rate among successfully evaluated articles."""
    return aggregate(
        triage.triage_articles(articles, answers, carried=["outlet"]),
        ["outlet"],
        article_count="count(*)",
        short_count="count_if(_too_short)",
        error_count="count_if(relevant = 'Error')",
        rejected_count="count_if(relevant = 'N' AND NOT _too_short)",
        relevant_count="count_if(relevant = 'Y')",
        relevant_share="try_divide(count_if(relevant = 'Y'), count_if(relevant != 'Error' AND NOT _too_short))",
    )


def monthly_topics(articles: DataFrame, answers: DataFrame) -> DataFrame:
    """Count relevant articles and distinct outlets per month and topic, with the month-over-month change."""
    month_expr = f"{period_start(STORY_TIME, 'month')} AS month_start"
    monthly = aggregate(
        triage.triage_articles(
            articles, answers, carried=["outlet", month_expr]
        ).filter("relevant = 'Y'"),
        ["month_start", "topic_category"],
        article_count="count(*)",
        outlet_count="count(DISTINCT outlet)",
    )
    prev_month_window = """OVER (PARTITION BY topic_category ORDER BY 12 * year(month_start) + month(month_start)
                            RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"""
    return monthly.selectExpr(
        "*",
        f"article_count - coalesce(sum(article_count) {prev_month_window}, 0) AS count_change",
    )


def topic_technologies(
    articles: DataFrame, answers: DataFrame, rules: KeywordRules
) -> DataFrame:
    """Count relevant articles per topic and technology tag, with their share of the topic's articles."""
    relevant = triage.triage_articles(articles, answers, rules).filter("relevant = 'Y'")
    tags_expr = f"if(size(_technologies) = 0, array({literal(triage.NO_TECHNOLOGY)}), _technologies)"
    counts = aggregate(
        relevant.selectExpr(
            "topic_category", f"posexplode({tags_expr}) AS (place, technology)"
        ),
        ["topic_category", "technology"],
        article_count="count(*)",
        first_tags="count_if(place = 0)",
    )
    return counts.selectExpr(
        "* EXCEPT (first_tags)",
        "article_count / sum(first_tags) OVER (PARTITION BY topic_category) AS topic_share",
    )


def keyword_model_agreement(
    articles: DataFrame, answers: DataFrame, rules: KeywordRules
) -> DataFrame:
    """Cross-tabulate keyword-rule verdicts and topics against the model's for valid articles."""
    rule_results = screening.classify_by_keywords(articles, rules).filter(
        "NOT failed_step <=> 0"
    )
    rule_results = rule_results.selectExpr(
        "article_id",
        "relevant AS rule_relevant",
        "topic_category AS rule_topic",
        "false AS _too_short",
    )
    combined = triage.apply_triage(rule_results, answers)
    counts = aggregate(
        combined.withColumnsRenamed(
            {"relevant": "model_relevant", "topic_category": "model_topic"}
        ),
        ["rule_relevant", "rule_topic", "model_relevant", "model_topic"],
        article_count="count(*)",
    )
    # The model has six possible outcomes, so the crosstab has at most six rows per rule topic.
    crosstab = with_global_aggregates(counts, total="sum(article_count)")
    return crosstab.selectExpr("* EXCEPT (total)", "article_count / total AS share")


def text_length_quantiles(
    articles: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return the volume and length percentiles of valid article text per outlet, including duplicates.

    Text length has low cardinality, so a histogram is exact and as compact as a sketch. It also avoids skew by
    distributing a large outlet across many tasks, whereas its sketches would all be merged in a single task.
    """
    valid_texts = triage.select_article_texts(articles, "outlet").filter(
        f"NOT {triage.is_too_short('article_text')}"
    )
    lengths = valid_texts.selectExpr("outlet", "length(article_text) AS text_length")
    histogram = aggregate(lengths, lengths.columns, articles="count(*)").selectExpr(
        "*",
        "sum(articles) OVER (PARTITION BY outlet ORDER BY text_length) AS up_to_here",
        "sum(articles) OVER (PARTITION BY outlet) AS in_all",
    )
    percentile_exprs = {
        f"p{percentile}_length": f"min(if(100 * up_to_here >= {percentile} * in_all, text_length, NULL))"
        for percentile in percentiles
    }
    total_exprs = {
        "article_count": "sum(articles)",
        "total_length": "sum(articles * text_length)",
    }
    return aggregate(histogram, ["outlet"], **total_exprs, **percentile_exprs)
