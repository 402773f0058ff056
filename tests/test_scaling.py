"""Tests for physical plans with automatic broadcast joins disabled to simulate large inputs."""

import re

import pytest
from pyspark.sql import functions as F

from dealsift.operators.salting import salted_join
from dealsift.operators.triage import get_relevant_articles
from dealsift.plans.catalogue import get_all_queries
from dealsift.session import session_settings
from dealsift.sources.tables import load_table, table_path
from tests.comparing import assert_same_rows
from tests.helpers import get_physical_plan

QUERIES = get_all_queries()


@pytest.fixture(autouse=True)
def like_a_large_cluster(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


def get_shuffled_columns(df, capsys):
    """Return the set of input column names for each shuffle in the physical plan."""
    df.explain("formatted")
    exchange_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out, re.M
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("presence_labels", 0),
        ("label_scores", 0),
        ("prediction_records", 0),
        ("train_validation_split", 0),
        ("parse_verdicts", 1),
        ("summary_format_audit", 1),
        ("tag_technologies", 1),
        ("rule_verdicts", 1),
        ("prediction_statistics", 1),
        ("model_change_impact", 1),
        ("tracker_gap_candidates", 1),
        ("classify_article_summaries", 2),
        ("relevance_counts", 3),
        ("relevant_category_counts", 3),
        ("outlet_triage_yield", 3),
        ("label_metrics", 4),
    ],
)
def test_shuffles_match_expected_count_and_exclude_source_text(
    spark, small_dir, capsys, name, shuffles
):
    shuffled_columns = get_shuffled_columns(QUERIES[name](spark, small_dir), capsys)
    assert len(shuffled_columns) == shuffles
    assert not set().union(*shuffled_columns) & {
        "article_text",
        "description",
        "reply_text",
    }


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_dir, capsys):
    QUERIES["parse_verdicts"](spark, small_dir).explain("formatted")
    assert re.search(
        r"PushedFilters: .*EqualTo\(stage,evaluation\)", capsys.readouterr().out
    )
    QUERIES["prediction_statistics"](spark, small_dir).explain("formatted")
    assert "ReadSchema: struct<description:string>" in capsys.readouterr().out
    assert "summary_reply" not in get_physical_plan(
        QUERIES["relevance_counts"](spark, small_dir)
    )


def test_filter_on_scores_is_pushed_down_without_duplicating_udf(
    spark, small_dir, capsys
):
    scores = QUERIES["label_scores"](spark, small_dir).filter(
        "row_id = 5 AND logit > 0"
    )
    scores.explain("formatted")
    assert re.search(r"PushedFilters: .*EqualTo\(row_id,5\)", capsys.readouterr().out)
    assert get_physical_plan(scores).count("ArrowEvalPython") == 1


def test_only_relevant_articles_are_shuffled(spark, small_dir):
    articles = get_relevant_articles(
        load_table(spark, small_dir, "articles"),
        load_table(spark, small_dir, "model_replies"),
    )
    for df in (articles, QUERIES["extractive_summaries"](spark, small_dir)):
        assert re.findall(
            r"Exchange hash|BroadcastHashJoin", get_physical_plan(df)
        ) == [
            "Exchange hash",
            "BroadcastHashJoin",
        ]


@pytest.mark.parametrize(
    "name",
    ["rule_model_agreement", "infer_with_saved_model_job", "saved_model_evaluation"],
)
def test_plan_has_single_python_udf_node(spark, small_dir, name):
    assert (
        get_physical_plan(QUERIES[name](spark, small_dir)).count("ArrowEvalPython") == 1
    )


@pytest.mark.parametrize(
    "name",
    [
        "load_workbooks_lenient",
        "label_cooccurrence",
        "label_distribution",
        "label_metrics",
        "threshold_sweep",
    ],
)
def test_codegen_methods_stay_below_jit_size_limit(spark, small_dir, capsys, name):
    QUERIES[name](spark, small_dir).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_top_n_limit_is_applied_before_shuffle(spark, small_dir):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_physical_plan(QUERIES["tracker_gap_candidates"](spark, small_dir)),
    )


def test_explanations_are_sorted_only_after_single_shuffle(spark, small_dir):
    plan = get_physical_plan(QUERIES["explain_predictions"](spark, small_dir))
    assert re.findall(r"\b(Sort|Exchange) ", plan) == ["Sort", "Exchange"]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_unsalted_join_and_distributes_hot_and_null_keys(
    spark, how
):
    df = spark.range(0, 60_000, numPartitions=40).selectExpr(
        "CASE id % 3 WHEN 0 THEN 8 WHEN 1 THEN id END AS key"
    )
    lookup_df = (
        spark.range(0, 60_000)
        .filter("id % 7 > 0")
        .selectExpr("id AS key", "-id AS value")
    )
    joined_df = salted_join(df, lookup_df, "key", how)
    assert_same_rows(joined_df.collect(), df.join(lookup_df, "key", how).collect())
    partition_sizes = [
        count
        for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 4


@pytest.mark.parametrize("many_files", [False, True])
def test_upload_validation_shuffles_only_with_few_input_files(
    spark, data_dir, tmp_path, capsys, many_files
):
    parallelism = spark.sparkContext.defaultParallelism
    uploads = load_table(spark, data_dir, "upload_files")
    replicated_df = uploads.selectExpr(
        "*", f"explode(sequence(1, {parallelism})) AS copy"
    ).coalesce(1)
    replicated_df.write.parquet(
        table_path(str(tmp_path), "upload_files"),
        partitionBy="copy" if many_files else None,
    )
    shuffles = get_shuffled_columns(
        QUERIES["validate_upload_files"](spark, str(tmp_path)), capsys
    )
    assert len(shuffles) == (0 if many_files or parallelism == 1 else 1)
