"""Tests for extractive summaries and offline triage (no hosted model). Each rule is verified in plain Python."""

import re

import pytest

from dealsift.functions.keywords import KeywordRules, Rule
from dealsift.operators.summaries import with_extractive_summary
from dealsift.plans.definitions import get_definition
from dealsift.plans.triage import queries
from tests.comparing import assert_matches_sql, connect_duckdb
from tests.helpers import collect_ordered_values, create_texts_df


def make_summary_checker(data_dir):
    with connect_duckdb(data_dir) as connection:
        text_by_id = dict(
            connection.sql("SELECT article_id, article_text FROM articles").fetchall()
        )
        keywords = connection.sql(
            "SELECT keyword FROM keyword_rules WHERE kind = 'topic'"
        ).fetchall()
    match_topic = re.compile(
        rf"(?<!\w)(?:{'|'.join(re.escape(word) for (word,) in keywords)})(?!\w)", re.I
    ).search

    def split_sentences(text):
        return [
            sentence
            for sentence in re.split(r"(?<=[.!?]) ", " ".join(text.split()))
            if sentence
        ]

    def check_summary(article_id, summary):
        text = text_by_id[article_id]
        candidates = [
            sentence
            for sentence in split_sentences(text)
            if len(sentence.split()) <= 100
        ]
        assert summary == " ".join(summary.split()[:100])
        if candidates:
            remaining = iter(candidates)
            assert summary and all(
                sentence in remaining for sentence in split_sentences(summary)
            )
            assert any(map(match_topic, split_sentences(summary))) == any(
                map(match_topic, candidates)
            )
        else:
            assert summary == " ".join(text.split()[:100])
        return text

    return check_summary


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_summarises_relevant_articles(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    summaries = queries.extractive_summaries(spark, data_dir)
    check_summary = make_summary_checker(data_dir)
    assert_matches_sql(
        summaries.select("article_id"),
        get_definition("articles_to_summarise"),
        data_dir,
    )
    for row in summaries.collect():
        text = check_summary(row.article_id, row.summary)
        assert (row.source_words, row.summary_words) == (
            len(text.split()),
            len(row.summary.split()),
        )


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_offline_triage(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    results = queries.offline_triage(spark, data_dir)
    check_summary = make_summary_checker(data_dir)
    masked_df = results.selectExpr(
        *results.columns[:4],
        "if(relevant = 'N', summary, NULL) AS summary",
        "tech_mentions",
    )
    assert_matches_sql(masked_df, get_definition("keyword_triage_results"), data_dir)
    for row in results.filter("relevant = 'Y'").collect():
        check_summary(row.article_id, row.summary)
    step_reasons = results.join(
        queries.rule_verdicts(spark, data_dir), "article_id"
    ).select("reason", "failed_step")
    reasons = [row.reason for row in step_reasons.distinct().collect()]
    assert all(reasons) and len(reasons) == len(set(reasons))


def test_summaries_prefer_factual_sentences_and_remove_duplicates(spark):
    # The article text is synthetic.
    text = "Buy now today. Weather was fine. A mast opened. It uses FWA. It uses FWA."
    rules = KeywordRules(
        (
            Rule("topic", "a", "FWA"),
            Rule("news", "b", "opened"),
            Rule("exclude", "c", "buy now"),
        )
    )
    summaries = with_extractive_summary(
        create_texts_df(spark, [text]), "text", rules, max_words=9
    )
    assert collect_ordered_values(summaries, "_extract.summary") == [
        "Weather was fine. A mast opened. It uses FWA."
    ]
