"""Test the utilities shared by the corpus operators against pure-Python references."""

import re
from collections import Counter
from itertools import accumulate, pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dealsift.llm.arrays import sort_hashes
from dealsift.llm.components import connected_components
from dealsift.llm.groups import with_group_aggregates, with_offsets
from dealsift.llm.hash_arrays import HashArrays
from dealsift.llm.staging import workspace
from dealsift.llm.tallies import PAYLOAD_SCHEMA, Sharding, assign_shards
from dealsift.llm.texts import WORD_PATTERN, hash_strings, split_words
from dealsift.session import session_settings
from tests.comparing import assert_same_rows
from tests.helpers import create_df
from tests.llm.graphs import find_connected_components


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text(" \t\n\x0b\x1c\xa0ab\0é📶", max_size=40), max_size=8)
)
def test_split_words_matches_regex_and_hashes_are_unique(texts):
    words, offsets = split_words(pa.array(["sliced off", *texts], pa.string())[1:])
    actual = [words[start:end].to_pylist() for start, end in pairwise(offsets)]
    assert actual == [re.findall(WORD_PATTERN, text or "") for text in texts]
    pairs = set(zip(words.to_pylist(), hash_strings(words).tolist()))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


@given(st.lists(st.integers(0, 300) | st.integers(0, (1 << 64) - 1)))
def test_sorts_hashes_that_differ_only_in_low_bits(values):
    sorted_hashes, indices = sort_hashes(np.array(values, np.uint64))
    assert sorted_hashes.tolist() == [values[i] for i in indices] == sorted(values)
    assert sorted(indices) == list(range(len(values)))


@pytest.mark.parametrize("sharding", [Sharding(), Sharding(shard_rows=100, fan_out=3)])
def test_single_and_multi_stage_aggregations_are_exact(spark, sharding):
    aggregator = sharding.tally(2, 1, 2000)

    def pre_aggregate(batches):
        for ids in (batch["id"].to_numpy() for batch in batches):
            yield aggregator.parcels(
                np.stack([ids % 3 // 2 * -(ids % 1000), ids % 2, ids])
            )

    def finalize(_, sums):
        yield pa.record_batch(list(sums), ["a", "b", "total"])

    expected = Counter()
    for i in range(9000):
        expected[i % 3 // 2 * -(i % 1000), i % 2] += i
    totals_df = aggregator.total(
        spark.range(0, 9000, 1, 3).mapInArrow(pre_aggregate, PAYLOAD_SCHEMA),
        finalize,
        "a long, b long, total long",
    )
    assert_same_rows(
        totals_df.collect(), [(*key, total) for key, total in expected.items()]
    )


def test_hash_array_lookup_returns_stored_values_or_zero(tmp_path):
    rng = np.random.default_rng(0)
    table = HashArrays(str(tmp_path), "counts", shards=3, width=2)
    keys, missing_keys = np.sort(rng.integers(0, 1 << 64, (2, 50_000), np.uint64))
    values = np.stack(
        [rng.integers(1, 4, len(keys)), rng.integers(1, 1 << 40, len(keys))]
    )
    for shard in range(3):
        table.write(
            shard,
            keys[assign_shards(keys, 3) == shard],
            values[:, assign_shards(keys, 3) == shard],
        )
    lookup_indices = rng.integers(0, len(keys), 80_000)
    assert np.array_equal(table.lookup(keys[lookup_indices]), values[:, lookup_indices])
    assert not table.lookup(missing_keys).any()


def test_skewed_key_is_distributed_across_partitions(spark):
    df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, -1, id DIV 4) AS key")
    with session_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        rows = (
            with_group_aggregates(df, "key", "id", size=("sum", "1"))
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    group_sizes = Counter(row.key for row in rows)
    assert len(rows) == 30_000 and all(row.size == group_sizes[row.key] for row in rows)
    assert max(Counter(row.task for row in rows).values()) < 30_000 / 6


def test_offsets_are_running_totals_per_key(spark):
    df = spark.range(5000).selectExpr(
        "id % 2 AS key", "xxhash64(id DIV 4) AS lot", "id", "id % 7 AS amount"
    )
    rows = sorted(with_offsets(df, "amount", ["lot", "id"], "key").collect())
    for group in (rows[:2500], rows[2500:]):
        assert [row.offset for row in group] == [
            0,
            *accumulate(row.amount for row in group[:-1]),
        ]


def test_connected_components_handles_chains_stars_and_cycles_across_batches(spark):
    rng = Random(0)
    chain = rng.sample(range(-60, 60), 120)
    random_edges = [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(150)
    ]
    edges = [
        *pairwise(chain),
        *((900, leaf) for leaf in range(500, 700)),
        *random_edges,
        (7777, 7777),
        (2, 1),
        (2, 1),
    ]
    small_batch_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": "16"}
    with workspace(spark, "test") as staging, session_settings(spark, small_batch_conf):
        actual = connected_components(
            create_df(spark, "a long, b long", edges), staging
        ).collect()
    assert_same_rows(
        actual,
        [
            pair
            for pair in find_connected_components(edges).items()
            if pair[0] != pair[1]
        ],
    )
