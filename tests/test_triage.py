"""Tests for verdict parsing, triage rules and the jobs that persist results. Articles and replies are synthetic."""

import csv
import os
import time
from datetime import datetime, timezone

import pytest
from py4j.protocol import Py4JJavaError
from pyspark import TaskContext

from dealsift.frames import MissingColumnsError
from dealsift.functions.keywords import KeywordRules
from dealsift.jobs import hosted_model
from dealsift.jobs import triage as jobs
from dealsift.jobs.hosted_model import (
    CALLS_PER_BATCH,
    HostedModel,
    fetch_replies_with_cache,
    triage_with_model,
)
from dealsift.operators import model_calls, triage
from dealsift.operators.call_log import select_article_answers, with_verdict
from dealsift.plans.inputs import load_answers
from dealsift.sources import files
from dealsift.sources.tables import SCHEMAS, load_table
from dealsift.sources.versions import Versions, read_output
from tests.comparing import assert_same_rows
from tests.helpers import (
    with_read_counter,
    create_df,
    collect_ordered_values,
    count_spark_jobs,
    get_physical_plan,
    rows_moved,
    create_texts_df,
)

RULES = KeywordRules.technology_defaults()
RELEVANT_REPLY = (
    "Relevance: Y\nTopic Category: Fixed Wireless\nNews Category: R&D\nReason: fits"
)
NO_REASON = "No reason provided"
TOO_SHORT_RESULT = (
    "N",
    "N/A",
    "N/A",
    "Content too short or empty",
    "Error: Content too short or empty",
    "N/A",
)


def make_error_result(message):
    return "Error", "Error", "Error", f"Error: {message}", f"Error: {message}", "Error"


def make_accepted_result(summary, tags="None"):
    return "Y", "fixed wireless access", "R&D", "fits", summary, tags


def create_answers_df(spark, calls):
    """Build an answers DataFrame from (article_id, stage, reply_text, error_text) tuples.

    All calls share a timestamp, so the last one listed for each article and stage takes precedence.
    """
    called_at = datetime(2024, 1, 1, tzinfo=timezone.utc)
    rows = [
        (call_id, call[0], call[1], called_at, None, *call[2:])
        for call_id, call in enumerate(calls)
    ]
    return select_article_answers(create_df(spark, SCHEMAS["model_replies"], rows))


def test_verdict_parsing_handles_malformed_replies(spark):
    cases = {
        "Relevance: Y\nTopic Category: LTE/5G Private Networks\nNews Category: Network rollout\nReason: live": (
            ("Y", "LTE/5G private networks", "Network rollout", "live")
        ),
        "Relevance: N\nTopic Category: network slicing\nReason: opinion ": (
            "N",
            "N/A",
            "N/A",
            "opinion",
        ),
        'Relevance: "Y"\nReason: quoted': ("N", "N/A", "N/A", "quoted"),
        "**Relevance:** Y": ("N", "N/A", "N/A", NO_REASON),
        "relevance: Y": ("N", "N/A", "N/A", NO_REASON),
        "Relevance: ? Relevance:\n\nYes": ("Y", "N/A", "N/A", NO_REASON),
        "Relevance: Y\nTopic Category:\nNews Category: rollout\nReason:": (
            "Y",
            "N/A",
            "rollout",
            "",
        ),
        "Relevance: Y\r\nTopic Category: fixed wireless\r\nReason: a b\r\nX": (
            ("Y", "fixed wireless access", "N/A", "a b")
        ),
        "Relevance: Y\nReason: \xa0a\x85b\xa0\nNews Category: ": (
            "Y",
            "N/A",
            "",
            "a\x85b",
        ),
        "": ("N", "N/A", "N/A", NO_REASON),
        None: ("N", "N/A", "N/A", NO_REASON),
    }
    parsed_df = with_verdict(create_texts_df(spark, cases), "text")
    assert collect_ordered_values(
        parsed_df, "struct(relevant, topic_category, news_category, reason)"
    ) == list(cases.values())


def test_triage_applies_first_matching_rule(spark):
    articles = create_texts_df(spark, [None, "tiny", *["a story about drones"] * 7])
    answers = create_answers_df(
        spark,
        [
            (1, "evaluation", None, "ignored for a short text"),
            *[
                (3, "evaluation", RELEVANT_REPLY, None),
                (3, "evaluation", RELEVANT_REPLY, ""),
            ],
            (4, "evaluation", RELEVANT_REPLY, None),
            *[
                (5, "evaluation", RELEVANT_REPLY, None),
                (5, "summary", "partial", "busy"),
            ],
            *[
                (6, "evaluation", "Relevance: N", None),
                (6, "summary", None, "not needed"),
            ],
            *[
                (7, "evaluation", None, "busy"),
                (7, "evaluation", RELEVANT_REPLY, None),
                (7, "summary", " kept\n", None),
            ],
            *[(8, "evaluation", RELEVANT_REPLY, None), (8, "summary", None, None)],
            (99, "evaluation", RELEVANT_REPLY, None),
        ],
    )
    results = triage.triage_rows(articles, answers, RULES)
    assert results.columns == ["id", "text", *triage.RESULT_COLUMNS]
    assert collect_ordered_values(
        results, f"struct({', '.join(triage.RESULT_COLUMNS)})"
    ) == [
        *[
            TOO_SHORT_RESULT,
            TOO_SHORT_RESULT,
            make_error_result("no reply"),
            make_error_result(""),
            make_error_result("no reply"),
            make_error_result("busy"),
        ],
        ("N", "N/A", "N/A", NO_REASON, "Not relevant for summarization", "N/A"),
        make_accepted_result(" kept\n", "robots/drones"),
        make_accepted_result("", "robots/drones"),
    ]


def test_triage_requires_two_article_columns(spark):
    with pytest.raises(MissingColumnsError):
        triage.triage_rows(spark.range(1), create_answers_df(spark, []), RULES)


def test_write_triage_preserves_input_columns_and_writes_counts(spark, tmp_path):
    rows = [(1, "AI in a port", "old"), (1, "AI in a port", "old"), (2, "", None)]
    articles = create_df(
        spark, "`No.` bigint, `Story (en)` string, summary string", rows
    )
    answers = create_answers_df(
        spark, [(1, "evaluation", RELEVANT_REPLY, None), (1, "summary", "new", None)]
    )
    stored_df = jobs.write_triage(
        triage.triage_rows(articles, answers, RULES), f"{tmp_path}/new/folder"
    )
    assert stored_df.columns[:3] == articles.columns
    assert stored_df.filter("summary = 'new'").count() == 2
    assert_same_rows(
        read_output(spark, f"{tmp_path}/new/folder", "counts").collect(),
        [
            *[
                ("relevant", "Y", 2),
                ("relevant", "N", 1),
                ("topic_category", "fixed wireless access", 2),
            ],
            *[("news_category", "R&D", 2), ("tech_mentions", "AI/ML", 2)],
        ],
    )


def run_triage_on_files(spark, base_dir, **lines_by_file):
    """Write article CSV files and triage them against a call log in which only article 1 has an answer."""
    for name, lines in lines_by_file.items():
        (base_dir / f"in-{name}.csv").write_text(f"id,story\n{lines}")
    (base_dir / "log.csv").write_text(
        "call_id,article_id,stage,called_at,reply_text,error_text\n"
        "1,1,evaluation,2024-01-01T00:00:00Z,Reason: one,\n"
        "2,,evaluation,2024-01-01T00:00:00Z,Reason: nobody's,\n"
    )
    return jobs.triage_sheet(
        spark, f"{base_dir}/in-*.csv", f"{base_dir}/log.csv", RULES, f"{base_dir}/out"
    )


def read_output_sheets(base_dir):
    part_files = sorted(base_dir.glob("out/*/results.csv/*.csv"))
    return [
        list(csv.DictReader(path.read_text().splitlines(keepends=True)))
        for path in part_files
    ]


def test_sheet_preserves_duplicate_null_key_and_empty_records_in_order(spark, tmp_path):
    story = "a long enough story"
    stored_df = run_triage_on_files(
        spark, tmp_path, a=f"1,{story}\n,{story}\n,\n", b="", c=f'1,\n1,""\n1,{story}\n'
    )
    expected = list(
        enumerate(["one", "Error: no reply", *[triage.TOO_SHORT] * 3, "one"], 1)
    )
    assert sorted(stored_df.select("row_no", "reason").collect()) == expected
    assert [
        (int(row["row_no"]), row["reason"])
        for sheet in read_output_sheets(tmp_path)
        for row in sheet
    ] == expected


def test_empty_sheet_writes_header_only_csv(spark, tmp_path):
    stored_df = run_triage_on_files(spark, tmp_path, a="")
    assert stored_df.collect() == []
    assert [path.read_text() for path in tmp_path.glob("out/*/results.csv/*.csv")] == [
        ",".join(stored_df.columns) + "\n"
    ]


def test_large_sheet_is_evenly_partitioned_without_sampling_pass(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(files, "_RECORDS_PER_CSV_FILE", 100)
    with rows_moved(spark) as row_metrics:
        run_triage_on_files(
            spark,
            tmp_path,
            a="1,a long enough story\n" * 1500,
            b="2,another story\n" * 499,
        )
    # Expect six scans: input files, split sizes, hot key detection, triage, result counts and CSV export.
    assert row_metrics["read"] // 1999 == 6
    sheets = read_output_sheets(tmp_path)
    assert list(map(len, sheets)) == [100] * 19 + [99]
    assert [int(row["row_no"]) for sheet in sheets for row in sheet] == list(
        range(1, 2000)
    )


@pytest.mark.parametrize(
    ("kind", "numbers"),
    [
        ("bigint", [-5, 1, 10**15]),
        ("bigint", [None, 1, 1, 4]),
        ("string", ["1", "10", "3"]),
    ],
)
def test_write_sheet_sorts_by_sparse_duplicate_or_string_row_numbers(
    spark, tmp_path, monkeypatch, kind, numbers
):
    monkeypatch.setattr(files, "_RECORDS_PER_CSV_FILE", 2)
    sheet = create_df(
        spark,
        f"id bigint, story string, row_no {kind}",
        [(1, "", row_no) for row_no in numbers[::-1]],
    )
    jobs.write_sheet(
        triage.triage_rows(sheet, create_answers_df(spark, []), RULES),
        sheet,
        f"{tmp_path}/out",
    )
    assert [row["row_no"] for part in read_output_sheets(tmp_path) for row in part] == [
        str(n or "") for n in numbers
    ]


def test_resume_skips_committed_results_and_reprocesses_partial_writes(spark, tmp_path):
    articles = create_texts_df(spark, ["a first story", "a second story"])
    output_dir = str(tmp_path)
    first_run_df = jobs.resume_triage(
        articles.filter("id = 0"), create_answers_df(spark, []), RULES, output_dir
    )
    first_run_df.withColumn("article_id", first_run_df["article_id"] + 1).write.parquet(
        f"{output_dir}/v000002-0"
    )
    answers = create_answers_df(
        spark,
        [(article_id, "evaluation", "Relevance: N", None) for article_id in (0, 1)],
    )
    for _ in range(2):
        results = jobs.resume_triage(articles, answers, RULES, output_dir)
    assert_same_rows(
        results.select("article_id", "run_no", "relevant").collect(),
        [(0, 1, "Error"), (1, 2, "N")],
    )
    assert Versions(spark, output_dir).last_number == 2


@pytest.mark.parametrize("max_broadcast_ids", [100, 0])
def test_retry_replaces_only_failures_and_is_idempotent(
    spark, tmp_path, monkeypatch, max_broadcast_ids
):
    monkeypatch.setattr(jobs, "MAX_BROADCAST_KEYS", max_broadcast_ids)
    articles = create_texts_df(spark, ["a long enough story"] * 3)
    jobs.store_first_pass(
        articles,
        create_answers_df(spark, [(0, "evaluation", "Relevance: N", None)]),
        RULES,
        str(tmp_path),
    )
    new_answers = create_answers_df(
        spark,
        [
            (i, stage, RELEVANT_REPLY, None)
            for i in (0, 1)
            for stage in model_calls.STAGES
        ],
    )
    for _ in range(2):
        results = jobs.retry_failures(
            articles, new_answers, RULES, str(tmp_path)
        ).select("article_id", "retried", "relevant")
        assert_same_rows(
            results.collect(), [(0, False, "N"), (1, True, "Y"), (2, True, "Error")]
        )


def test_merge_into_tracker_is_idempotent(spark, awkward_dir, tmp_path):
    entries = load_table(spark, awkward_dir, "tracker")
    articles = load_table(spark, awkward_dir, "articles")
    merged_df = jobs.merge_into_tracker(
        entries, articles, load_answers(spark, awkward_dir), str(tmp_path)
    )
    remerged_df = jobs.merge_into_tracker(
        merged_df, articles, load_answers(spark, awkward_dir), str(tmp_path)
    )
    assert {row.action for row in merged_df.collect()} == {"kept", "filled", "inserted"}
    assert {row.action for row in remerged_df.collect()} == {"kept"}
    assert_same_rows(
        remerged_df.select(entries.columns).collect(),
        merged_df.select(entries.columns).collect(),
    )
    expected_df = entries.drop("description")
    assert_same_rows(
        merged_df.filter("action != 'inserted'").select(expected_df.columns).collect(),
        expected_df.collect(),
    )


def test_stage_without_template_produces_no_prompts(spark, awkward_dir):
    articles = load_table(spark, awkward_dir, "articles")
    calls = load_table(spark, awkward_dir, "model_replies")
    prompts = model_calls.build_article_prompts(
        articles, calls, {"summary": "{content}"}
    )
    assert {row.stage for row in prompts.collect()} == {"summary"}
    assert model_calls.build_article_prompts(articles, calls, {}).isEmpty()


def test_hosted_triage_isolates_failures_and_retries_only_when_enabled(spark, tmp_path):
    call_count = spark.sparkContext.accumulator(0)

    def responder(prompt):
        call_count.add(1)
        if prompt in ("judge: this one fails", "retell: its summary fails"):
            raise TimeoutError("too slow")
        if prompt.startswith("retell"):
            return "half an emoji \ud83d"
        return "Relevance: N\nReason: dull" if "dull" in prompt else RELEVANT_REPLY

    articles = create_texts_df(
        spark,
        ["tiny", "this one fails", "its summary fails", "a dull story", "an IoT story"],
    )
    templates = {"evaluation": "judge: {content}", "summary": "retell: {content}"}
    expected = [
        *[
            TOO_SHORT_RESULT,
            make_error_result("too slow"),
            make_error_result("too slow"),
        ],
        ("N", "N/A", "N/A", "dull", "Not relevant for summarization", "N/A"),
        make_accepted_result("half an emoji ?", "IoT"),
    ]
    for options, expected_total_calls in [
        ({"callers": 1, "calls_per_instalment": 2}, 6),
        ({}, 6),
        ({"retry_failures": True}, 8),
    ]:
        model = HostedModel(responder, pause_seconds=0, **options)
        results = triage_with_model(
            articles.union(articles), model, RULES, str(tmp_path), templates
        )
        assert results.columns == ["id", "text", *triage.RESULT_COLUMNS]
        assert_same_rows(results.select(*triage.RESULT_COLUMNS).collect(), expected * 2)
        assert call_count.value == expected_total_calls


def test_template_without_placeholder_is_rejected_before_any_call(spark, tmp_path):
    articles = create_texts_df(spark, ["a long enough story"])
    with pytest.raises(ValueError, match="summary template has no"):
        triage_with_model(
            articles,
            HostedModel(str),
            RULES,
            str(tmp_path),
            {"summary": "Retell {text}"},
        )
    assert not list(tmp_path.iterdir())


def test_model_calls_are_rate_limited(spark, tmp_path):
    prompts = create_texts_df(spark, "abc").toDF("article_id", "prompt")
    model = HostedModel(lambda _: str(time.monotonic()), pause_seconds=0.2, callers=1)
    first, second, third = sorted(
        float(row.reply_text)
        for row in fetch_replies_with_cache(prompts, model, str(tmp_path)).collect()
    )
    assert min(second - first, third - second) >= 0.2
    assert HostedModel(str).pause_seconds == 1


def test_small_input_is_distributed_across_all_caller_partitions(spark, tmp_path):
    prompts = triage.get_usable_articles(
        create_texts_df(spark, ["a long enough story"] * 40)
    ).toDF("article_id", "prompt")
    model = HostedModel(
        lambda _: str(TaskContext.get().partitionId()), pause_seconds=0, callers=8
    )
    assert (
        len(
            {
                row.reply_text
                for row in fetch_replies_with_cache(
                    prompts, model, str(tmp_path)
                ).collect()
            }
        )
        == 8
    )


def test_late_worker_crash_loses_at_most_one_batch_per_task_and_reads_source_once(
    spark, tmp_path
):
    max_lost_calls = CALLS_PER_BATCH * spark.sparkContext.defaultParallelism
    calls_file = tmp_path / "calls"
    num_prompts = 4 * max_lost_calls
    read_count = spark.sparkContext.accumulator(0)
    prompts = with_read_counter(
        spark.range(num_prompts).selectExpr("id AS article_id", "string(id) AS prompt"),
        read_count,
    )

    def reliable_responder(prompt):
        with calls_file.open("a") as log:
            log.write(".")
        return prompt

    def crashing_responder(prompt):
        if calls_file.exists() and calls_file.stat().st_size >= 0.95 * num_prompts:
            os._exit(1)
        return reliable_responder(prompt)

    with pytest.raises(Py4JJavaError):
        fetch_replies_with_cache(
            prompts,
            HostedModel(crashing_responder, pause_seconds=0),
            f"{tmp_path}/replies",
        )
    assert read_count.value == num_prompts
    replies = fetch_replies_with_cache(
        prompts, HostedModel(reliable_responder, pause_seconds=0), f"{tmp_path}/replies"
    )
    assert_same_rows(replies.collect(), [(i, str(i), None) for i in range(num_prompts)])
    assert num_prompts < calls_file.stat().st_size <= num_prompts + max_lost_calls


def test_cache_is_invalidated_only_for_changed_prompts(spark, tmp_path):
    original_prompts, updated_prompts = (
        create_texts_df(spark, texts).toDF("article_id", "prompt")
        for texts in ("ab", "ac")
    )
    fetch_replies_with_cache(
        original_prompts, HostedModel(str, pause_seconds=0), str(tmp_path)
    )
    replies = fetch_replies_with_cache(
        updated_prompts, HostedModel(str.upper, pause_seconds=0), str(tmp_path)
    )
    assert_same_rows(replies.collect(), [(0, "a", None), (1, "C", None)])


def test_hosted_triage_spark_job_count_does_not_grow_with_batch_count(spark, tmp_path):
    articles = create_texts_df(spark, [f"story number {i}" for i in range(40)])

    def run_and_count_jobs(batch_size):
        model = HostedModel(lambda _: RELEVANT_REPLY, 0, 2, batch_size)
        output_dir = f"{tmp_path}/{batch_size}"
        job_count = count_spark_jobs(
            spark, lambda: triage_with_model(articles, model, RULES, output_dir)
        )
        results = read_output(spark, output_dir, "results").select(
            "id", *triage.RESULT_COLUMNS
        )
        assert_same_rows(
            results.collect(),
            [(i, *make_accepted_result(RELEVANT_REPLY)) for i in range(40)],
        )
        return job_count

    # Adaptive query execution may vary the count by a job or two; one job per batch would add 36.
    assert run_and_count_jobs(2) <= run_and_count_jobs(20) + 2


@pytest.mark.parametrize("calls_per_task", [1000, 10])
def test_saved_batches_are_recovered_after_two_crashes(
    spark, tmp_path, monkeypatch, calls_per_task
):
    monkeypatch.setattr(hosted_model, "CALLS_PER_TASK", calls_per_task)
    calls_file = tmp_path / "calls"
    output_dir = f"{tmp_path}/all replies"
    prompts = spark.range(30, numPartitions=1).selectExpr(
        "id AS article_id", "string(id) AS prompt"
    )

    def responder(prompt):
        with calls_file.open("a") as log:
            log.write(".")
        if calls_file.stat().st_size in (8, 20):
            os._exit(1)
        return prompt

    model = HostedModel(responder, pause_seconds=0, callers=1, calls_per_instalment=5)
    for _ in range(2):
        with pytest.raises(Py4JJavaError):
            fetch_replies_with_cache(prompts, model, output_dir)
    for _ in range(2):
        replies = fetch_replies_with_cache(prompts, model, output_dir)
        assert_same_rows(replies.collect(), [(i, str(i), None) for i in range(30)])
        assert calls_file.stat().st_size == 30 + 3 + 2


def test_recomputed_task_reuses_saved_batches(spark, tmp_path):
    call_count = spark.sparkContext.accumulator(0)

    def responder(prompt):
        call_count.add(1)
        return str(1 / int(prompt))

    prompts = spark.range(25, numPartitions=2).selectExpr(
        "id AS article_id", "string(id % 2) AS prompt"
    )
    replies = model_calls.call_model(
        prompts, responder, 0, str(tmp_path), calls_per_instalment=4
    )
    first_rows = replies.collect()
    second_rows = replies.collect()
    assert first_rows == second_rows and [
        row.article_id for row in second_rows
    ] == list(range(25))
    assert call_count.value == 25


def test_batches_are_saved_on_filesystem_accessible_only_through_spark(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.replies.link./out", tmp_path.as_uri()
    )
    prompts = spark.range(12, numPartitions=1).selectExpr(
        "id AS article_id", "string(id) AS prompt"
    )
    replies = fetch_replies_with_cache(
        prompts,
        HostedModel(str, 0, callers=2, calls_per_instalment=2),
        "viewfs://replies/out/table",
    )
    assert_same_rows(replies.collect(), [(i, str(i), None) for i in range(12)])
    assert Versions(spark, f"{tmp_path}/table/changes").last_number == 3


def test_spark_job_count_does_not_grow_with_prompt_count_and_journal_is_cleaned_up(
    spark, tmp_path
):
    def run_and_count_jobs(num_prompts):
        prompts = spark.range(num_prompts).selectExpr(
            "id AS article_id", "string(id) AS prompt"
        )
        model = HostedModel(str, pause_seconds=0, callers=2)
        output_dir = tmp_path / str(num_prompts)
        job_count = count_spark_jobs(
            spark, lambda: fetch_replies_with_cache(prompts, model, str(output_dir))
        )
        stored_df = fetch_replies_with_cache(
            prompts,
            HostedModel(lambda _: "asked again", pause_seconds=0),
            str(output_dir),
        )
        assert_same_rows(
            stored_df.collect(), [(i, str(i), None) for i in range(num_prompts)]
        )
        assert not list(output_dir.glob("journal/*"))
        return job_count

    assert run_and_count_jobs(20 * CALLS_PER_BATCH) == run_and_count_jobs(
        2 * CALLS_PER_BATCH
    )


@pytest.mark.parametrize("parts", [3, 9])
def test_replies_from_multipart_run_are_read_without_shuffle(
    spark, tmp_path, monkeypatch, parts
):
    monkeypatch.setattr(hosted_model, "CALLS_PER_TASK", 2)
    keys = [None, *range(1, 2 * parts)]
    prompts = create_df(
        spark,
        "article_id bigint, prompt string",
        [(key, f"story {key}") for key in keys],
    ).coalesce(1)
    model = HostedModel(str, pause_seconds=0, callers=1, calls_per_instalment=2)
    replies = fetch_replies_with_cache(prompts, model, str(tmp_path))
    assert_same_rows(replies.collect(), [(key, f"story {key}", None) for key in keys])
    assert Versions(spark, f"{tmp_path}/changes").last_number == parts
    assert "Exchange" not in get_physical_plan(replies)

    updated_prompts = prompts.filter("article_id IN (1, 4)").selectExpr(
        "article_id", "'edited' AS prompt"
    )
    expected = [
        (key, "edited" if key in (1, 4) else f"story {key}", None) for key in keys
    ]
    assert_same_rows(
        fetch_replies_with_cache(updated_prompts, model, str(tmp_path)).collect(),
        expected,
    )
