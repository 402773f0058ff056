"""Mix sources to target weights using Sainte-Lague apportionment, in pure Spark SQL.

The mix is a sequence of blocks with equal word counts. Each block is allocated to the source with the highest quotient
target / (2 * blocks allocated + 1). Splitting the sequence into shards gives each shard an integer quota per source,
and the target proportions hold after any number of shards.

Blocks are selected after quota allocation. Each source's documents are arranged on a ring in seeded random order, so
every block is a random sample of the source. Starting at a seeded offset, shards fill their quotas with consecutive
blocks, wrapping around as needed. No word repeats until its source is exhausted, and few documents are split.

Documents are reduced to word counts at scan time. Window functions run over the list of sources or over one hash range
of a source, never over an entire source.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealsift.frames import (
    aggregate,
    broadcast_if_small,
    repartition_small_input,
    with_expressions,
)
from dealsift.functions.sql import literal
from dealsift.llm.groups import with_offsets
from dealsift.llm.staging import workspace
from dealsift.llm.texts import WORD_PATTERN, select_as, cast_expr
from dealsift.operators.salting import salted_join

# Halve the block size until every positive target spans this many blocks, keeping sources within about 1% of target.
_MIN_BLOCKS = 64
_CELL_WORDS = 1 << 14
_COPIES_PER_STEP = 1 << 16
# The ring position uniquely identifies a non-empty document, even among duplicates.
_POSITION_COLUMNS = ["source_no", "offset", "size"]
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


@dataclass(frozen=True)
class MixSettings:
    """Settings for a mix of `share` times the corpus word count, using each word at most `max_epochs` times."""

    share: float = 1.0
    max_epochs: int = 3
    block_words: int = 2048
    shard_words: int = 1 << 23
    seed: int = 0


@dataclass(frozen=True)
class Mix:
    """The DataFrames that describe a mix.

    - `documents`: one row per input row, with `doc_id`, `source`, `size`, `source_size`, the source's `target`,
      `taken` (words sampled, including repeats), `copies` (`taken` rounded to whole documents) and `row_key`
      (derived from ID, source and text).
    - `quotas`: the number of `blocks` and the block size `block_words`, per `shard` and `source`.
    - `passages`: the contents of each `shard`, as `doc_id`, `source`, `first_word` (zero-based) and `words`.
    """

    documents: DataFrame
    quotas: DataFrame
    passages: DataFrame


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Column:
    """Build a weight column by source name, which may be null. Unlisted sources get `default`."""
    cases = [
        F.when(F.col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return F.coalesce(*cases, F.lit(float(default)))


def cyclic_weights(weights: Sequence[float]) -> Column:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""
    return F.expr(f"{literal(map(float, weights))}[source_no % {len(weights)}]")


def mix_sources(
    documents: DataFrame,
    weight: Column,
    settings: MixSettings = MixSettings(),
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> Mix:
    """Plan a mix. `weight` is an expression over `source` and `source_no`, its zero-based index among all sources.

    Targets are proportional to the weights and capped at `max_epochs` times the source size; any excess is
    redistributed to the other sources by weight. Null is a separate source, and null or negative weights count as 0.
    Null or blank texts have size 0 and are never sampled. Every row is a document, including duplicates and rows with
    a null ID. Quotient ties are broken by source sort order. The result is deterministic for the same rows and seed.
    Empty input returns empty DataFrames.
    """
    if (
        settings.share < 0
        or min(settings.max_epochs, settings.block_words, settings.shard_words) < 1
    ):
        raise ValueError(
            "The share may not be negative, and epochs, blocks and shards must be positive"
        )
    df = select_as(
        documents,
        doc_id=(id_col, "long"),
        source=(source_col, "string"),
        text=(text_col, "string"),
    )
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    with workspace(documents.sparkSession, "mix") as staging:
        doc_sizes = staging.table(
            repartition_small_input(df).select(
                "doc_id", "source", word_count.alias("size"), _row_key(*df.columns)
            )
        )
        sources = staging.table(
            _targets(
                aggregate(doc_sizes, ["source"], source_size="sum(size)"),
                weight,
                settings,
            )
        )
        doc_offsets = staging.table(
            _with_ring_offsets(doc_sizes, sources, settings.seed)
        )
        quotas = staging.table(
            allocate_quotas(sources, *_compute_block_layout(sources, settings))
        )
        passages = staging.table(
            _join_documents_to_arcs(doc_offsets, _select_blocks(quotas, settings))
        )
        doc_usage = doc_offsets.join(
            aggregate(passages, _POSITION_COLUMNS, taken="sum(words)"),
            _POSITION_COLUMNS,
            "left",
        )
        return Mix(
            doc_usage.selectExpr(
                "doc_id",
                "source",
                "size",
                "source_size",
                "target",
                "coalesce(taken, 0) AS taken",
                "int(coalesce(round(taken / size), 0)) AS copies",
                "row_key",
            ).checkpoint(),
            quotas.select("shard", "source", "blocks", "block_words").checkpoint(),
            passages.select(
                "shard", "doc_id", "source", "first_word", "words"
            ).checkpoint(),
        )


def get_mixed_documents(
    documents: DataFrame,
    mix: Mix,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Replicate each row `copies` times, preserving all columns and keeping texts whole.

    Rows with the same ID, source and text share their combined copy count.
    """
    aliases = [f"column_{i}" for i in range(len(documents.columns))]
    keyed = documents.select("*", _row_key(id_col, source_col, text_col)).toDF(
        *aliases, "row_key"
    )
    copy_counts = aggregate(
        mix.documents, ["row_key"], copies="sum(copies)", rows="count(*)"
    ).checkpoint()
    # Divide the copies evenly among rows with the same key, and assign the remainder to one of them.
    base, remainder = (
        keyed.join(
            broadcast_if_small(
                copy_counts.selectExpr("row_key", f"{expr} AS n").filter("n > 0")
            ),
            "row_key",
        )
        for expr in ("copies DIV rows", "copies % rows")
    )
    deduped_remainder = aggregate(
        remainder, ["row_key"], row=f"first(struct({', '.join(aliases)}, n))"
    ).select("row.*")
    # Explode in two steps to keep the arrays small even for very large copy counts.
    copy_batches = (
        base.drop("row_key")
        .union(deduped_remainder)
        .selectExpr("*", f"explode(sequence(0, n - 1, {_COPIES_PER_STEP})) AS done")
    )
    replicated = copy_batches.selectExpr(
        *aliases, f"explode(sequence(1, least(n - done, {_COPIES_PER_STEP})))"
    )
    return replicated.select(*aliases).toDF(*documents.columns)


def _row_key(id_col: str, source_col: str, text_col: str) -> Column:
    id_col = cast_expr(id_col, "long")
    source_col = cast_expr(source_col, "string")
    text_col = cast_expr(text_col, "string")
    content_hash = f"xxhash64({id_col}, {source_col} IS NULL, {source_col}, {text_col})"
    return F.expr(
        f"struct(coalesce({id_col}, 0) AS id, {content_hash} AS content) AS row_key"
    )


def _targets(
    source_sizes: DataFrame, weight: Column, settings: MixSettings
) -> DataFrame:
    """Compute each source's target word count by water-filling.

    Sources are ordered by when they reach their cap. The level is the highest remaining budget per unit of remaining
    weight after capping any prefix of that order.
    """
    indexed = source_sizes.selectExpr(
        "*", "row_number() OVER (ORDER BY source NULLS LAST) - 1 AS source_no"
    )
    weighted = indexed.withColumn(
        "weight", F.greatest(weight.cast("double"), F.lit(0.0))
    )
    order_by = "ORDER BY try_divide(source_size, weight) NULLS LAST, source_no"
    capped_words = f"{settings.max_epochs} * coalesce(sum(source_size) OVER ({order_by} {_PRECEDING_ROWS_FRAME}), 0)"
    remaining_weight = f"sum(weight) OVER () - coalesce(sum(weight) OVER ({order_by} {_PRECEDING_ROWS_FRAME}), 0)"
    budget = f"{literal(float(settings.share))} * sum(source_size) OVER ()"
    levels = weighted.selectExpr(
        "*",
        f"if(weight > 0, ({budget} - {capped_words}) / greatest({remaining_weight}, weight), 0) AS level",
    )
    target = f"least({settings.max_epochs} * source_size, weight * max(level) OVER ()) AS target"
    return levels.selectExpr("source", "source_no", "source_size", target)


def _compute_block_layout(
    sources: DataFrame, settings: MixSettings
) -> tuple[int, int, int]:
    """Return the words per block, the total number of blocks and the blocks per shard."""
    total_target, min_target = aggregate(
        sources.filter("target > 0"), [], total="sum(target)", least="min(target)"
    ).first()
    block_words = settings.block_words
    while block_words > 1 and block_words * _MIN_BLOCKS > (min_target or 0):
        block_words //= 2
    return (
        block_words,
        round((total_target or 0) / block_words),
        max(1, settings.shard_words // block_words),
    )


def allocate_quotas(
    sources: DataFrame, block_words: int, num_blocks: int, blocks_per_shard: int
) -> DataFrame:
    """Return the non-zero quotas per shard and source, with the source's columns, `blocks` and `earlier_blocks`.

    The cumulative allocation at the end of each shard is computed without enumerating blocks. With n blocks and m
    sources, each source is guaranteed its rounded share of n - m / 2 blocks, and the few remaining blocks go to the
    next highest quotients.
    """
    shares = sources.filter("target > 0").selectExpr(
        "*", "target / sum(target) OVER () AS part", "count(*) OVER () AS m"
    )
    last_shard = max(num_blocks - 1, 0) // blocks_per_shard
    shard_ends = shares.repartition("source_no").selectExpr(
        "*", f"explode(sequence(0L, {last_shard}L)) AS shard"
    )
    shard_ends = with_expressions(
        shard_ends, {"n": f"least((shard + 1) * {blocks_per_shard}L, {num_blocks}L)"}
    )
    shard_ends = with_expressions(
        shard_ends, {"sure": "greatest(floor(part * (n - m / 2 - 1) + 0.5), 0)"}
    )
    candidates = shard_ends.selectExpr(
        "*", "explode(sequence(sure, ceil(part * (n + m / 2 + 1)))) AS won"
    )
    ranked = candidates.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY shard ORDER BY target / (2 * won + 1) DESC, source_no) AS rank",
        "n - sum(if(won = sure, sure, 0)) OVER (PARTITION BY shard) AS open",
    )
    totals = aggregate(
        ranked, ["shard", *sources.columns], so_far="max(sure) + count_if(rank <= open)"
    )
    quotas = totals.selectExpr(
        "*",
        "lag(so_far, 1, 0) OVER (PARTITION BY source_no ORDER BY shard) AS earlier_blocks",
    )
    quotas = with_expressions(
        quotas, {"blocks": "so_far - earlier_blocks", "block_words": f"{block_words}L"}
    )
    return quotas.filter("blocks > 0").drop("so_far")


def _with_ring_offsets(
    doc_sizes: DataFrame, sources: DataFrame, seed: int
) -> DataFrame:
    """Join each document to its source and add its word `offset` on the source's ring."""
    join_key = "struct(source IS NULL AS absent, coalesce(source, '') AS name) AS name"
    joined = salted_join(
        doc_sizes.selectExpr("*", join_key, f"xxhash64(row_key, {seed}) AS lot"),
        sources.selectExpr("* EXCEPT (source)", join_key),
        "name",
        spread_by="lot",
    )
    return with_offsets(joined.drop("name"), "size", ["lot", "row_key"], "source_no")


def _select_blocks(quotas: DataFrame, settings: MixSettings) -> DataFrame:
    """Select the blocks for each quota as [`low`, `high`) ranges on the source's ring, split at each wraparound."""
    start_offset = f"block_words * pmod(xxhash64(source, {settings.seed}), ceil(source_size / block_words))"
    ranges = quotas.selectExpr(
        "shard",
        "source_no",
        "source_size AS ring",
        f"{start_offset} + block_words * earlier_blocks AS begin",
        f"{start_offset} + least(block_words * (earlier_blocks + blocks), {settings.max_epochs} * source_size) AS end",
    )
    split_ranges = ranges.filter("begin < end").selectExpr(
        "*", "explode(sequence(begin DIV ring, (end - 1) DIV ring)) AS lap"
    )
    return split_ranges.selectExpr(
        "shard",
        "source_no",
        "greatest(begin - lap * ring, 0) AS low",
        "least(end - lap * ring, ring) AS high",
    )


def _join_documents_to_arcs(doc_offsets: DataFrame, ranges: DataFrame) -> DataFrame:
    """Find overlaps between documents and ring ranges with a binned range join.

    To avoid duplicates, each overlap is kept only in the bin where it starts.
    """

    def explode_bins(df: DataFrame, start_expr: str, end_expr: str) -> DataFrame:
        bins = f"sequence({start_expr} DIV {_CELL_WORDS}, ({end_expr} - 1) DIV {_CELL_WORDS})"
        return df.selectExpr("*", f"explode({bins}) AS cell")

    binned_docs = explode_bins(
        doc_offsets.filter("size > 0"), "offset", "offset + size"
    )
    joined = binned_docs.join(
        explode_bins(ranges, "low", "high"), ["source_no", "cell"]
    )
    overlaps = with_expressions(
        joined,
        {
            "first_word": "greatest(low - offset, 0)",
            "words": "least(high, offset + size) - greatest(low, offset)",
        },
    )
    return overlaps.filter(
        f"words > 0 AND (offset + first_word) DIV {_CELL_WORDS} = cell"
    )
