"""Test row-level functions against pure Python references, using synthetic texts."""

import re
from fractions import Fraction
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dealsift.functions import cells, text
from dealsift.functions.keywords import KeywordRules, Rule
from dealsift.functions.numeric import rounded_ratio, sigmoid
from dealsift.functions.sql import literal, quoted
from dealsift.functions.tokens import (
    sum_weights,
    encode_tokens,
    tokens,
    deduplicate_lists,
)
from dealsift.operators.triage import is_too_short
from tests.awkward_tables import random_text
from tests.helpers import (
    create_df,
    collect_ordered_values,
    reference_tokenize,
    create_texts_df,
)

TEXTS = [
    "",
    " ",
    "\xa0\x1f",
    "a",
    "İSTANBUL ΟΔΟΣ",
    *(random_text(Random(seed)) for seed in range(150)),
]


def test_whitespace_functions_match_python(spark):
    df = create_texts_df(spark, TEXTS)
    assert collect_ordered_values(df, text.strip("text")) == [
        value.strip() for value in TEXTS
    ]
    assert collect_ordered_values(df, text.normalize_whitespace("text")) == [
        " ".join(value.split()) for value in TEXTS
    ]
    assert collect_ordered_values(df, text.word_count("text")) == [
        len(value.split()) for value in TEXTS
    ]
    assert collect_ordered_values(
        df.withColumn("found", tokens("text", 9)), "found"
    ) == [reference_tokenize(value, 9) for value in TEXTS]


def test_sql_literals_and_identifiers_escape_special_characters(spark):
    assert spark.range(1).selectExpr(literal(TEXTS)).first()[0] == TEXTS
    assert spark.range(1).selectExpr(
        f"id AS {quoted('Value (US$m) `a.b`')}"
    ).columns == ["Value (US$m) `a.b`"]


def test_detects_blank_cells(spark):
    non_blank, blank = ["0.0", "-", " N/A", "\N{ZERO WIDTH SPACE}", "na"], [
        None,
        "",
        "NA",
        "#N/A N/A",
        "\xa0",
        "\t\n",
    ]
    assert (
        collect_ordered_values(
            create_texts_df(spark, non_blank + blank), cells.is_not_blank("text")
        )
        == [True] * 5 + [False] * 6
    )


def test_parses_flag_cells(spark):
    values = ["1", "1.0", "TRUE", None, "0", "2", "x", "true", " 1"]
    assert (
        collect_ordered_values(create_texts_df(spark, values), cells.is_ticked("text"))
        == [True] * 3 + [False] * 6
    )


def test_length_check_counts_code_points_without_stripping(spark):
    values = [None, "", "123456789", "📶" * 9, " " * 10, "📶" * 10, "x" * 40_000]
    assert (
        collect_ordered_values(create_texts_df(spark, values), is_too_short("text"))
        == [True] * 4 + [False] * 3
    )


def test_truncates_long_text_with_ellipsis(spark):
    df = create_texts_df(spark, ["📶" * 100, "📶" * 101])
    assert collect_ordered_values(df, text.truncate_text("text", 100)) == [
        "📶" * 100,
        "📶" * 100 + "...",
    ]


def test_ratios_use_exact_half_even_rounding(spark):
    pairs = [
        (100 * part, whole)
        for whole in (3, 800, 4000, 8 * 10**12)
        for part in range(40)
    ] + [(10**12, 8 * 10**12)]
    rows = [(row_id, *pair) for row_id, pair in enumerate([*pairs, (0, 0)])]
    df = create_df(spark, "id int, part bigint, whole bigint", rows)
    expected = [float(round(Fraction(*pair), 2)) for pair in pairs]
    assert collect_ordered_values(df, rounded_ratio("part", "whole", 2)) == [
        *expected,
        None,
    ]


def test_sigmoid_saturates(spark):
    assert tuple(
        spark.range(1).selectExpr(*map(sigmoid, ["-800", "0", "800"])).first()
    ) == (0.0, 0.5, 1.0)


@settings(database=None, deadline=None)
@given(st.lists(st.none() | st.text()), st.none() | st.integers(1, 5))
def test_batch_tokenization_matches_python(texts, max_tokens):
    vocabulary = {}

    def assign_token_ids(token_array):
        return pa.array(
            [
                vocabulary.setdefault(token, len(vocabulary))
                for token in token_array.to_pylist()
            ],
            pa.int32(),
        )

    token_ids = encode_tokens(
        pa.array(["sliced off", *texts], pa.string())[1:], assign_token_ids, max_tokens
    )
    expected = [
        [vocabulary[token] for token in reference_tokenize(value, max_tokens)]
        for value in texts
    ]
    assert token_ids.to_pylist() == expected
    assert deduplicate_lists(token_ids).to_pylist() == [
        sorted(set(row)) for row in expected
    ]
    weights = np.arange(2.0 * len(vocabulary)).reshape(-1, 2)
    assert sum_weights(token_ids, weights).tolist() == [
        weights[row].sum(axis=0).tolist() for row in expected
    ]


def test_default_technology_tags(spark):
    cases = {
        "IoT sensors and edge AI": ["AI/ML", "IoT", "edge computing"],
        "smart devices, network slices, edge  computing": [],
        "j'ai vu": ["AI/ML"],
        "AI-ready\n": ["AI/ML"],
        "éai AI_x 5AI x²AI AÍ": [],
        "VR and AR robots": ["AR", "VR", "robots/drones"],
        None: [],
    }
    tagged_df = create_texts_df(spark, cases).withColumn(
        "tags", KeywordRules.technology_defaults().categories("tech", "text")
    )
    assert collect_ordered_values(tagged_df, "tags") == list(cases.values())


def test_long_keyword_lists_match_python_regex(spark):
    keywords = [
        "3.8 GHz",
        "(advert)",
        "$1",
        "\\",
        "über",
        "試験",
        *(f"filler {number}" for number in range(450)),
        "port",
    ]
    rules = KeywordRules(
        tuple(
            Rule("tech", "AB"[index % 2], keyword)
            for index, keyword in enumerate(keywords)
        )
    )
    patterns = [
        (rule.category, re.compile(rf"(?<!\w){re.escape(rule.keyword)}(?!\w)", re.I))
        for rule in rules.rules
    ]
    expected = [
        sorted({category for category, pattern in patterns if pattern.search(value)})
        for value in TEXTS
    ]
    assert (
        collect_ordered_values(
            create_texts_df(spark, TEXTS).withColumn(
                "tags", rules.categories("tech", "text")
            ),
            "tags",
        )
        == expected
    )


def test_empty_rule_set_matches_nothing(spark):
    rules = KeywordRules(())
    df = create_texts_df(spark, ["AI", None])
    assert collect_ordered_values(
        df.withColumn("tags", rules.categories("tech", "text")), "tags"
    ) == [[], []]
    assert collect_ordered_values(
        df.withColumn("found", rules.first_categories(["topic"], "text")), "found.topic"
    ) == [None, None]


def test_rejects_rule_table_exceeding_max_rules(spark):
    rules_df = spark.range(4).selectExpr(
        "id AS rule_id", "'tech' AS kind", "'a' AS category", "'b' AS keyword"
    )
    with pytest.raises(ValueError, match="more than 3"):
        KeywordRules.from_table(rules_df, max_rules=3)
    assert len(KeywordRules.from_table(rules_df, max_rules=4).rules) == 4
