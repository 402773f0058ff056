"""Extractive summarisation without a hosted model. Rows are processed independently, so no shuffle is needed."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dealsift.frames import evaluate_once
from dealsift.functions.keywords import KeywordRules
from dealsift.functions.text import normalize_whitespace

MAX_SUMMARY_WORDS = 100


def with_extractive_summary(
    df: DataFrame,
    text_expr: str,
    rules: KeywordRules,
    max_words: int = MAX_SUMMARY_WORDS,
) -> DataFrame:
    """Add `_extract`, a struct of summary, summary_words and source_words, for the SQL expression `text_expr`.

    Sentences are selected greedily within `max_words`, ranked by: mentions a core topic, contains no promotion or
    opinion, reports an event, names a technology, then earliest position. Duplicates are skipped and the selection
    is returned in source order. If no sentence fits, the summary falls back to the first `max_words` words.
    """
    sentences_expr = (
        rf"array_remove(split({normalize_whitespace(text_expr)}, r' (?<=[.!?] )'), '')"
    )
    tagged = evaluate_once(df, _sentences=sentences_expr).withColumn(
        "_kinds",
        rules.kinds_per_passage(["topic", "exclude", "news", "tech"], "_sentences"),
    )
    ranked = evaluate_once(
        tagged,
        _ranked="""sort_array(transform(_sentences, (sentence, place) -> named_struct(
            'off_topic', NOT _kinds[place].topic,
            'promotional', _kinds[place].exclude,
            'no_event', NOT _kinds[place].news,
            'no_technology', NOT _kinds[place].tech,
            'place', place,
            'words', size(split(sentence, ' ')))))""",
    )
    selected = evaluate_once(
        ranked,
        _source_words="aggregate(_ranked, 0, (total, next) -> total + next.words)",
        _chosen=f"""aggregate(
            _ranked,
            named_struct('words', 0, 'places', CAST(array() AS array<int>)),
            (taken, next) -> if(
                taken.words + next.words <= {max_words}
                    AND NOT exists(taken.places, place -> _sentences[place] = _sentences[next.place]),
                named_struct('words', taken.words + next.words, 'places', array_append(taken.places, next.place)),
                taken))""",
    )
    return selected.selectExpr(
        "* EXCEPT (_sentences, _kinds, _ranked, _source_words, _chosen)",
        f"""named_struct(
            'source_words', _source_words,
            'summary', array_join(if(
                _chosen.words > 0,
                transform(sort_array(_chosen.places), place -> _sentences[place]),
                slice(split(coalesce(get(_sentences, 0), ''), ' '), 1, {max_words})), ' '),
            'summary_words', if(_chosen.words > 0, _chosen.words, least(_source_words, {max_words}))) AS _extract""",
    )
