"""Article triage: derive six result columns from the article text and the model's answers.

An article table has its ID in the first column and its text in the second, regardless of column names. Rows with the
same ID are duplicates. `answers` has one row per article; see `dealsift.operators.call_log.select_article_answers`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from dealsift.frames import (
    MissingColumnsError,
    aggregate,
    broadcast_if_small,
    with_expressions,
)
from dealsift.functions.keywords import KeywordRules
from dealsift.functions.sql import literal, quoted
from dealsift.functions.verdicts import NOT_APPLICABLE
from dealsift.operators.call_log import NO_REPLY, get_latest_verdicts, with_verdict
from dealsift.operators.salting import salted_join
from dealsift.sources.storage import get_shared_folder

RESULT_COLUMNS = (
    "relevant",
    "topic_category",
    "news_category",
    "reason",
    "summary",
    "tech_mentions",
)

MIN_TEXT_LENGTH = 10
NO_TECHNOLOGY = "None"

# Placeholder messages for articles that are not summarised.
TOO_SHORT = "Content too short or empty"
NOT_SUMMARISED = "Not relevant for summarization"


def resolve_article_columns(articles: DataFrame) -> tuple[str, str]:
    """Return the names of the ID and text columns."""
    if len(articles.columns) < 2:
        raise MissingColumnsError(
            f"Articles need an id column and a text column; found {articles.columns}"
        )
    return articles.columns[0], articles.columns[1]


def select_article_texts(articles: DataFrame, *carried: str) -> DataFrame:
    """Select article_id and article_text, followed by the pass-through expressions in `carried`."""
    id_col, text_col = map(quoted, resolve_article_columns(articles))
    return articles.selectExpr(
        f"{id_col} AS article_id", f"string({text_col}) AS article_text", *carried
    )


def is_too_short(text_expr: str) -> str:
    """Build a predicate for text that is null or under 10 code points (untrimmed), without scanning the full string."""
    return f"({text_expr} IS NULL OR substr({text_expr}, {MIN_TEXT_LENGTH}, 1) = '')"


def get_usable_articles(articles: DataFrame) -> DataFrame:
    """Return article_id and article_text for articles that meet the minimum length, deduplicated by ID."""
    return (
        select_article_texts(articles)
        .filter(f"NOT {is_too_short('article_text')}")
        .dropDuplicates(["article_id"])
    )


def get_articles_with_verdicts(articles: DataFrame, calls: DataFrame) -> DataFrame:
    """Return usable articles with `relevant` and `topic_category` from their latest verdict, or null if none exists."""
    return get_usable_articles(articles).join(
        get_latest_verdicts(calls).drop("call"), "article_id", "left"
    )


def get_relevant_articles(articles: DataFrame, calls: DataFrame) -> DataFrame:
    """Return usable articles whose latest verdict is relevant, with their topic_category.

    Other articles are dropped before deduplication, and at scan time if the relevant set is small enough to broadcast.
    """
    get_shared_folder(articles.sparkSession)
    relevant = (
        get_latest_verdicts(calls)
        .filter("relevant = 'Y'")
        .drop("relevant", "call")
        .checkpoint()
    )
    usable = select_article_texts(articles).filter(
        f"NOT {is_too_short('article_text')}"
    )
    return usable.join(broadcast_if_small(relevant), "article_id").dropDuplicates(
        ["article_id"]
    )


def format_tag_list(technologies: str) -> str:
    """Build an expression that formats an array of technology categories as a comma-separated string."""
    return f"if(size({technologies}) = 0, {literal(NO_TECHNOLOGY)}, array_join({technologies}, ', '))"


def technology_tags(articles: DataFrame, rules: KeywordRules) -> DataFrame:
    """Return article_id and tech_mentions for every article, regardless of relevance."""
    tagged = select_article_texts(articles).withColumn(
        "technologies", rules.categories("tech", "article_text")
    )
    return tagged.selectExpr(
        "article_id", f"{format_tag_list('technologies')} AS tech_mentions"
    ).distinct()


def triage_rows(
    articles: DataFrame, answers: DataFrame, rules: KeywordRules
) -> DataFrame:
    """Add the triage results to every input row, including duplicates, keeping all input columns."""
    id_col, text_col = resolve_article_columns(articles)
    parsed_answers = parse_answers(answers).withColumnRenamed("article_id", id_col)
    joined = salted_join(
        with_text_features(articles, text_col, rules), parsed_answers, id_col, "left"
    )
    return with_results(joined).drop("_too_short", "_technologies")


def triage_articles(
    articles: DataFrame,
    answers: DataFrame,
    rules: KeywordRules | None = None,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Return the `extract_article_features` columns and triage results per article. tech_mentions requires `rules`."""
    return apply_triage(extract_article_features(articles, rules, carried), answers)


def extract_article_features(
    articles: DataFrame, rules: KeywordRules | None, carried: Sequence[str] = ()
) -> DataFrame:
    """Return each article's ID, row count (`copies`), `carried` expressions and `with_text_features` columns.

    Features are extracted map-side, so the article text is never shuffled.
    """
    features = with_text_features(
        select_article_texts(articles, *carried), "article_text", rules
    )
    first_value_exprs = {
        name: f"first({quoted(name)})" for name in features.columns[2:]
    }
    return aggregate(features, ["article_id"], copies="count(*)", **first_value_exprs)


def apply_triage(features: DataFrame, answers: DataFrame) -> DataFrame:
    """Add the triage results to `features`, which must have one row per article."""
    return with_results(features.join(parse_answers(answers), "article_id", "left"))


def with_text_features(
    articles: DataFrame, text_col: str, rules: KeywordRules | None
) -> DataFrame:
    """Add the text features used by triage: `_too_short` and, if `rules` is given, `_technologies`."""
    features = articles.selectExpr("*", f"string({quoted(text_col)}) AS _text")
    if rules is not None:
        features = features.withColumn(
            "_technologies", rules.categories("tech", "_text")
        )
    return features.selectExpr(
        "* EXCEPT (_text)", f"{is_too_short('_text')} AS _too_short"
    )


def parse_answers(answers: DataFrame) -> DataFrame:
    """Parse each article's model answers into `with_results` inputs. The summary is used only if the verdict is Y."""
    return with_verdict(answers, "verdict_text").selectExpr(
        "article_id",
        "relevant AS _relevant",
        "topic_category AS _topic",
        "news_category AS _news",
        "reason AS _reason",
        "if(relevant = 'Y', coalesce(summary_text, ''), NULL) AS _summary",
        "coalesce(verdict_error, if(relevant = 'Y', summary_error, NULL)) AS _failure",
    )


def with_results(df: DataFrame) -> DataFrame:
    """Replace the `parse_answers` columns (all null for articles without answers) with the result columns.

    The first matching case applies: the text is too short, a required call failed, the verdict is N, the verdict is Y.
    """
    not_applicable = literal(NOT_APPLICABLE)
    error_message = f"concat('Error: ', coalesce(_failure, '{NO_REPLY}'))"
    cases = {
        "relevant": ("'N'", "'Error'", "'N'", "'Y'"),
        "topic_category": (not_applicable, "'Error'", not_applicable, "_topic"),
        "news_category": (not_applicable, "'Error'", not_applicable, "_news"),
        "reason": (literal(TOO_SHORT), error_message, "_reason", "_reason"),
        "summary": (
            literal(f"Error: {TOO_SHORT}"),
            error_message,
            literal(NOT_SUMMARISED),
            "_summary",
        ),
    }
    if "_technologies" in df.columns:
        cases["tech_mentions"] = (
            not_applicable,
            "'Error'",
            not_applicable,
            format_tag_list("_technologies"),
        )
    result_exprs = {
        name: f"""CASE WHEN _too_short THEN {too_short}
                       WHEN _relevant IS NULL OR _failure IS NOT NULL THEN {failed}
                       WHEN _relevant = 'N' THEN {rejected}
                       ELSE {accepted} END"""
        for name, (too_short, failed, rejected, accepted) in cases.items()
    }
    return with_expressions(df, result_exprs).drop(
        "_relevant", "_topic", "_news", "_reason", "_summary", "_failure"
    )
