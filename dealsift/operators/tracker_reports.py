"""Data profiling reports for the tracker and its training examples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from dealsift import taxonomy
from dealsift.frames import aggregate, evaluate_once
from dealsift.functions import cells, text
from dealsift.functions.dates import period_start
from dealsift.functions.keywords import KeywordRules
from dealsift.functions.numeric import ratio_or_zero, rounded_ratio, vector_sum
from dealsift.functions.sql import array, literal, struct
from dealsift.functions.tokens import tokens

SKETCHES_PER_MERGE = 500


def label_distribution(
    examples: DataFrame, labels: Sequence[str] = taxonomy.LABELS
) -> DataFrame:
    """Count positive examples per label. Every label gets a row, even if the input is empty."""
    counts = _aggregate_positive_counts(examples, len(labels))
    return counts.selectExpr(
        "posexplode(positives) AS (place, positives)", "total"
    ).selectExpr(
        "place + 1 AS label_no",
        f"{literal(labels)}[place] AS label",
        "positives",
        "total",
        f"{rounded_ratio('100 * positives', 'total', 1)} AS positive_pct",
    )


def collect_positive_counts(
    examples: DataFrame, label_count: int
) -> tuple[list[int], int]:
    """Collect the positive count per label and the total example count to the driver."""
    positives, total = _aggregate_positive_counts(examples, label_count).first()
    return positives, total


def split_balance(
    examples: DataFrame, labels: Sequence[str] = taxonomy.LABELS
) -> DataFrame:
    """Return the example count, positive count and positive rate for each `split` and label."""
    counts = aggregate(
        examples,
        ["split"],
        example_count="count(*)",
        sums=vector_sum("truth", len(labels)),
    )
    return counts.selectExpr(
        "split", "example_count", "posexplode(sums) AS (place, positives)"
    ).selectExpr(
        "split",
        f"{literal(labels)}[place] AS label",
        "example_count",
        "positives",
        "positives / example_count AS positive_rate",
    )


def count_label_cooccurrences(
    examples: DataFrame, labels: Sequence[str] = taxonomy.LABELS
) -> DataFrame:
    """For each label pair, count the examples with both labels and with either label.

    Examples are pre-aggregated by label combination, so the pairwise work does not grow with the row count.
    """
    label_count = len(labels)
    placeholder_row = examples.sparkSession.sql(
        f"SELECT array_repeat(1, {label_count}) AS truth, 0L AS examples"
    )
    counts = aggregate(
        evaluate_once(examples, combination="truth"),
        ["combination"],
        examples="count(*)",
    )
    combinations = placeholder_row.union(counts)
    cooccurrence_matrix = aggregate(
        combinations.selectExpr("*", "posexplode(truth) AS (a, has_a)"),
        ["a"],
        together=vector_sum("truth", label_count, "has_a * examples"),
        alone=vector_sum("truth", label_count, "examples"),
    )
    pairs = cooccurrence_matrix.selectExpr(
        "a", "alone", "posexplode(together) AS (b, both_count)"
    ).filter("a < b")
    return pairs.selectExpr(
        f"{literal(labels)}[a] AS label_a",
        f"{literal(labels)}[b] AS label_b",
        "both_count",
        "alone[a] + alone[b] - both_count AS either_count",
    ).selectExpr("*", f"{ratio_or_zero('both_count', 'either_count')} AS overlap")


def count_descriptions_by_status(df: DataFrame) -> DataFrame:
    """Return one row counting the descriptions kept or dropped by training and prediction.

    Training drops only missing descriptions; prediction also drops whitespace-only ones.
    """
    classified = df.selectExpr(f"""CASE WHEN description IS NULL THEN 'null'
                 WHEN {cells.is_missing("description")} THEN 'marker'
                 WHEN {text.has_content("description")} THEN 'text'
                 ELSE 'space' END AS class""")
    return aggregate(
        classified,
        [],
        total="count(*)",
        null_rows="count_if(class = 'null')",
        marker_rows="count_if(class = 'marker')",
        space_rows="count_if(class = 'space')",
        kept_for_prediction="count_if(class = 'text')",
        kept_for_training="count_if(class IN ('text', 'space'))",
    )


def tokenise_with_truncation(
    examples: DataFrame, max_tokens: int = text.MAX_TOKENS
) -> DataFrame:
    """Return each example's first `max_tokens` tokens, its full token count and a truncation flag."""
    return examples.select("entry_id", tokens("description").alias("found")).selectExpr(
        "entry_id",
        f"slice(found, 1, {max_tokens}) AS tokens",
        "size(found) AS token_count",
        f"size(found) > {max_tokens} AS truncated",
    )


def tick_mention_agreement(tracker: DataFrame, rules: KeywordRules) -> DataFrame:
    """For each tick column and its equivalent technology tag, count the entries with both, only one or neither."""
    with_description = tracker.filter(cells.is_not_blank("description"))
    row_structs = []
    for tick_col, category in taxonomy.FLAG_TO_TECHNOLOGY.items():
        ticked = cells.is_ticked(tick_col)
        mentioned = f"array_contains(_mentions, {literal(category)})"
        fields = {
            "tick_column": literal(tick_col),
            "category": literal(category),
            "both_count": f"count_if({ticked} AND {mentioned})",
            "tick_only": f"count_if({ticked} AND NOT {mentioned})",
            "mention_only": f"count_if(NOT {ticked} AND {mentioned})",
            "neither_count": f"count_if(NOT {ticked} AND NOT {mentioned})",
        }
        row_structs.append(struct(fields))
    tagged = with_description.withColumn(
        "_mentions", rules.categories("tech", "description")
    )
    return aggregate(tagged, [], lines=array(row_structs)).selectExpr("inline(lines)")


def count_quarterly_technologies(tracker: DataFrame) -> DataFrame:
    """Count entries and distinct organizations by quarter and network technology ('None' if none is ticked)."""
    ticks = taxonomy.TICK_GROUPS["Technology"]
    ticked = array(
        f"if({cells.is_ticked(tick)}, {literal(heading)}, NULL)"
        for heading, tick in ticks.items()
    )
    entries = tracker.selectExpr(
        f"{period_start('entered_at', 'quarter')} AS quarter_start",
        f"{cells.normalize_cell('organization')} AS organization",
        f"array_compact({ticked}) AS ticked",
    )
    return aggregate(
        entries.selectExpr("*", "explode_outer(ticked) AS technology").fillna(
            {"technology": "None"}
        ),
        ["quarter_start", "technology"],
        entry_count="count(*)",
        organization_count="count(DISTINCT organization)",
    )


def estimate_field_cardinality(tracker: DataFrame, precision: int = 14) -> DataFrame:
    """Return the populated cell count and approximate distinct count for each free-text label.

    Each column gets a HyperLogLog sketch with 2**precision registers (about 0.8% relative error by default).
    Per-task sketches are merged in two stages so that no single task has to merge them all.
    """
    columns = {
        label: taxonomy.LABEL_COLUMNS[label] for label in taxonomy.FREE_TEXT_LABELS
    }
    normalised = tracker.selectExpr(
        f"spark_partition_id() DIV {SKETCHES_PER_MERGE} AS merge_group",
        *(f"{cells.normalize_cell(column)} AS {column}" for column in columns.values()),
    )
    sketch_exprs = {
        column: f"hll_sketch_agg({column}, {precision})" for column in columns.values()
    }
    count_exprs = {f"{column}_count": f"count({column})" for column in columns.values()}
    row_structs = (
        struct(
            {
                "label": literal(label),
                "filled_count": f"coalesce(sum({column}_count), 0)",
                "distinct_estimate": f"hll_sketch_estimate(hll_union_agg({column}))",
            }
        )
        for label, column in columns.items()
    )
    partial_aggregates = aggregate(
        normalised, ["merge_group"], **sketch_exprs, **count_exprs
    )
    return aggregate(partial_aggregates, [], lines=array(row_structs)).selectExpr(
        "inline(lines)"
    )


def _aggregate_positive_counts(examples: DataFrame, label_count: int) -> DataFrame:
    positives = array(
        f"coalesce(sum(truth[{index}]), 0)" for index in range(label_count)
    )
    return aggregate(examples, [], positives=positives, total="count(*)")
