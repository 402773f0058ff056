"""Tests that streaming jobs match the batch results after restarting from worst-case failures."""

import os
import time
from datetime import datetime, timedelta, timezone
from itertools import count
from pathlib import Path

import pytest

from dealsift.frames import create_report_df
from dealsift.models.store import load_latest_model
from dealsift.operators.call_log import select_article_answers
from dealsift.plans.definitions import get_definition
from dealsift.plans.inputs import load_answers
from dealsift.sources.feeds import read_feed
from dealsift.sources.tables import SCHEMAS, load_rules
from dealsift.sources.versions import (
    COMPLETE_MARKER,
    AppendTable,
    SnapshotTable,
    Versions,
)
from dealsift.streaming import predictions, triage
from dealsift.streaming.batches import StreamOptions
from tests import awkward_tables
from tests.comparing import assert_matches_sql
from tests.helpers import rows_moved

BASE_TIMESTAMP = datetime(2024, 1, 1, tzinfo=timezone.utc)


@pytest.fixture
def interrupted(spark, tmp_path):
    """Return a function that runs a stream on three increasingly late batches, simulating a crash between runs."""
    tables = awkward_tables.build_tables()
    output_dir = tmp_path / "output"

    def delete_last_commit():
        commits_dir = output_dir / "progress" / "commits"
        last_batch_id = next(
            batch_id
            for batch_id in count()
            if not (commits_dir / str(batch_id + 1)).exists()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)

    def run_with_crashes(start_job, *table_names):
        for batch_index in range(3):
            for name in table_names:
                (tmp_path / name).mkdir(exist_ok=True)
                path = tmp_path / name / f"{batch_index}.parquet"
                age = timedelta(days=30 * batch_index).total_seconds()
                awkward_tables.write_rows(path, name, tables[name][batch_index::3])
                os.utime(path, (time.time() - age,) * 2)
            start_job(
                *(read_feed(spark, str(tmp_path / name), name) for name in table_names),
                str(output_dir),
            ).awaitTermination()
            if batch_index < 2:
                delete_last_commit()
            if batch_index == 1:
                (
                    Path(Versions(spark, str(output_dir)).latest) / COMPLETE_MARKER
                ).unlink()
        return str(output_dir)

    return run_with_crashes


def test_triage_recovers_after_crash(spark, awkward_dir, interrupted):
    answers = load_answers(spark, awkward_dir)
    rules = load_rules(spark, awkward_dir)
    output_dir = interrupted(
        lambda articles, path: triage.start_triage(articles, answers, rules, path),
        "articles",
    )
    assert_matches_sql(
        AppendTable(spark, output_dir).read(),
        get_definition("stream_triage"),
        awkward_dir,
    )


def test_verdict_counts_recover_after_crash(spark, awkward_dir, interrupted):
    output_dir = interrupted(triage.start_verdict_counts, "model_replies")
    assert_matches_sql(
        SnapshotTable(spark, output_dir).read(),
        get_definition("stream_verdict_counts"),
        awkward_dir,
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_technology_counts_recover_after_crash(spark, awkward_dir, interrupted):
    rules = load_rules(spark, awkward_dir)
    output_dir = interrupted(
        lambda articles, path: triage.start_technology_counts(articles, rules, path),
        "articles",
    )
    assert_matches_sql(
        SnapshotTable(spark, output_dir).read(),
        get_definition("stream_technology_counts"),
        awkward_dir,
    )


def test_reply_delays_recover_after_crash(spark, awkward_dir, interrupted):
    output_dir = interrupted(triage.start_reply_matching, "articles", "model_replies")
    assert_matches_sql(
        triage.reply_delays(spark, output_dir),
        get_definition("stream_reply_delays"),
        awkward_dir,
    )


def test_desk_statistics_recover_after_crash(spark, awkward_dir, interrupted):
    model = load_latest_model(spark, awkward_dir)
    output_dir = interrupted(
        lambda df, path: predictions.start_desk_statistics(df, model, path),
        "new_descriptions",
    )
    assert_matches_sql(
        predictions.desk_statistics(spark, output_dir),
        get_definition("stream_label_statistics"),
        awkward_dir,
    )


def test_running_stream_updates_table_after_each_batch(spark, awkward_dir, tmp_path):
    calls = awkward_tables.build_tables()["model_replies"]
    feed_dir = tmp_path / "feed"
    output_dir = f"{tmp_path}/output"
    feed_dir.mkdir()
    options = StreamOptions(every="100 milliseconds")
    query = triage.start_verdict_counts(
        read_feed(spark, str(feed_dir), "model_replies"), output_dir, options
    )
    try:
        for batch in (calls[:20], calls):
            awkward_tables.write_rows(tmp_path / "next.parquet", "model_replies", batch)
            (tmp_path / "next.parquet").rename(feed_dir / f"{len(batch)}.parquet")
            query.processAllAvailable()
            evaluated_ids = {
                call["article_id"] for call in batch if call["stage"] == "evaluation"
            }
            assert sum(
                row.article_count
                for row in SnapshotTable(spark, output_dir).read().collect()
            ) == len(evaluated_ids)
    finally:
        query.stop()
    assert_matches_sql(
        SnapshotTable(spark, output_dir).read(),
        get_definition("stream_verdict_counts"),
        awkward_dir,
    )


def make_articles(ids, text="A long enough story about drones"):
    """Build a synthetic article for each ID. The evaluation calls below are also synthetic."""
    return [
        {"article_id": article_id, "article_text": text, "received_at": BASE_TIMESTAMP}
        for article_id in ids
    ]


def make_evaluation_calls(ids, reply="Relevance: N", first_call=0):
    base_call = {
        "stage": "evaluation",
        "called_at": BASE_TIMESTAMP,
        "reply_text": reply,
    }
    return [
        {**base_call, "call_id": first_call + article_id, "article_id": article_id}
        for article_id in ids
    ]


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends rows to a directory's feeds, runs a job and returns its read/write row counts."""

    def append_and_run(start_job, subdir, **tables):
        for name, rows in tables.items():
            create_report_df(spark, rows, SCHEMAS[name]).coalesce(1).write.parquet(
                f"{tmp_path}/{subdir}/{name}", "append"
            )
        feeds = [
            read_feed(spark, f"{tmp_path}/{subdir}/{name}", name) for name in tables
        ]
        with rows_moved(spark) as metrics:
            start_job(
                *feeds,
                f"{tmp_path}/{subdir}/output",
                options=StreamOptions(state_partitions=2),
            ).awaitTermination()
        return metrics

    return append_and_run


@pytest.mark.parametrize("job", ["verdict counts", "triage", "reply delays"])
def test_micro_batch_io_does_not_scale_with_history_size(
    spark, awkward_dir, deliver, job
):
    def measure_batch_io(history_size):
        calls = make_evaluation_calls(range(history_size))
        article_ids = range(100, 110)
        if job == "verdict counts":
            start_job = triage.start_verdict_counts
            history = {"model_replies": calls}
            batch = {
                "model_replies": make_evaluation_calls(
                    article_ids, "Relevance: Y", history_size
                )
            }
        elif job == "triage":
            answers = select_article_answers(
                create_report_df(spark, calls, SCHEMAS["model_replies"])
            )
            history = {"articles": make_articles(range(200, history_size))}
            batch = {"articles": make_articles(article_ids)}

            def start_job(articles, output_dir, options):
                return triage.start_triage(
                    articles,
                    answers,
                    load_rules(spark, awkward_dir),
                    output_dir,
                    options,
                )

        else:
            start_job = triage.start_reply_matching
            history = {"articles": [], "model_replies": calls}
            batch = {"articles": make_articles(article_ids), "model_replies": []}
        deliver(start_job, history_size, **history)
        return deliver(start_job, history_size, **batch)

    short_history_io = measure_batch_io(600)
    long_history_io = measure_batch_io(30_000)
    assert 10 <= long_history_io["written"] == short_history_io["written"]
    assert long_history_io["read"] < 1.5 * short_history_io["read"]


def test_only_unmatched_replies_are_buffered_and_each_is_written_once(
    spark, deliver, tmp_path
):
    deliver(
        triage.start_reply_matching,
        "run",
        articles=make_articles([1], "tiny"),
        model_replies=make_evaluation_calls([1, 2, 3]),
    )
    deliver(
        triage.start_reply_matching,
        "run",
        articles=make_articles([2]),
        model_replies=make_evaluation_calls([1], first_call=9),
    )
    assert sorted(
        row.article_id
        for row in AppendTable(spark, f"{tmp_path}/run/output/waiting").read().collect()
    ) == [2, 3]
    assert triage.reply_delays(spark, f"{tmp_path}/run/output").collect() == [
        (2, 2, 0, False)
    ]


def test_state_partitions_option_is_scoped_to_query(spark, awkward_dir, tmp_path):
    create_report_df(spark, make_articles([1]), SCHEMAS["articles"]).write.parquet(
        f"{tmp_path}/feed"
    )
    articles = read_feed(spark, f"{tmp_path}/feed", "articles")
    options = StreamOptions(state_partitions=3)
    query = triage.start_technology_counts(
        articles, load_rules(spark, awkward_dir), f"{tmp_path}/output", options
    )
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numShufflePartitions == 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
