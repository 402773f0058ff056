"""Near-duplicate detection using weighted MinHash over TF-IDF word shingles.

1. Compute the document frequency of every shingle across the corpus. This also gives the fraction of each document
   that is unique to it. A document with too many unique shingles cannot reach the threshold with any other, so most of
   the corpus is pruned here with no false negatives. Exact duplicates are reduced to one representative.
2. Convert the remaining documents to weighted shingle sets and compute signatures with improved consistent weighted
   sampling (Ioffe, 2010). The probability that two sets collide on a sample equals their weighted Jaccard similarity.
   Sets that match on an entire LSH band are candidates.
3. Verify candidates by exact weighted Jaccard similarity. Each is first compared with one pivot per bucket, which
   merges large near-duplicate groups in linear time. Candidate pairs that remain in different groups are then compared
   in tiles of bounded size. The result is the connected components of all verified candidate pairs, without
   materialising every pair in a bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from dealsift.frames import (
    aggregate,
    repartition_small_input,
    filter_by_keys,
    compute_task_count,
    with_expressions,
)
from dealsift.functions.sql import literal
from dealsift.llm.arrays import (
    lengths_to_bounds,
    list_array_to_ragged,
    hash_columns,
    iter_key_groups,
    mix,
    concat_ranges,
    bounds_to_row_indices,
    row_sums,
    find_run_bounds,
)
from dealsift.llm.components import EDGE_SCHEMA, connected_components
from dealsift.llm.groups import with_group_aggregates
from dealsift.llm.staging import Workspace, workspace
from dealsift.llm.tallies import MAX_TASKS, PAYLOAD_SCHEMA, Sharding
from dealsift.llm.texts import (
    hash_strings,
    map_texts,
    select_as,
    split_words,
    iter_text_chunks,
    cast_expr,
)

_SHINGLE_SET_SCHEMA = "doc long, shingles array<long>, weights array<double>, own_weight double, rarity double, buckets array<long>"
_TILE_KEYS = ("anchor", "low", "high")
_CHUNK_BYTES = 3 << 20
_PART_BITS = 12
_SHINGLE_CHUNK_SIZE = 128
_SHINGLES_PER_TASK = 1 << 19
_FLOAT_TOLERANCE = 1e-12


@dataclass(frozen=True)
class MinHashSettings:
    """Settings for near-duplicate similarity and candidate generation.

    A shingle's weight is its term frequency times `idf_floor` + (1 - `idf_floor`) * ln(N / df) / ln(N). Without the
    floor, heavily duplicated text would have negligible weight relative to the few edits in each copy. With the
    default bands, the false negative rate for a pair exactly at the threshold is 1 in 20,000.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    idf_floor: float = 0.5
    bands: int = 25
    band_samples: int = 5
    seed: int = 0
    tile_shingles: int = 1 << 19
    sharding: Sharding = Sharding(shard_rows=1 << 19)

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.idf_floor <= 1):
            raise ValueError(
                "The threshold and the IDF floor must be above 0 and at most 1"
            )
        if (
            min(self.shingle_words, self.bands, self.band_samples, self.tile_shingles)
            < 1
        ):
            raise ValueError("Shingles, bands and tiles must have a positive size")


def find_near_duplicate_groups(
    documents_df: DataFrame,
    settings: MinHashSettings = MinHashSettings(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per id: `doc_id`, `group_id` (its component's smallest id) and `kept` (whether the two match).

    Words are lowercased before comparison. A text shorter than a shingle counts as one shingle, and null, empty and
    blank texts are duplicates of each other. The threshold is inclusive. Rows with a null id are ignored; if an id has
    multiple texts, one is chosen deterministically. Empty input returns an empty result.
    """
    input_df = select_as(
        documents_df, doc=(doc_id, "long"), text=(text, "string")
    ).filter("doc IS NOT NULL")
    with workspace(documents_df.sparkSession, "minhash") as staging:
        exact_groups_df = staging.table(
            _find_exact_duplicates(input_df, settings, staging)
        )
        signatures_df = staging.table(
            _build_signatures(input_df, exact_groups_df, settings, staging)
        )
        components_df = _link(signatures_df, settings, staging).toDF("original", "root")
        grouped_df = exact_groups_df.join(components_df, "original", "left")
        grouped_df = grouped_df.selectExpr(
            "doc AS doc_id", "coalesce(root, original) AS group_id"
        )
        return grouped_df.selectExpr("*", "doc_id = group_id AS kept").checkpoint()


def drop_near_duplicates(
    documents_df: DataFrame,
    settings: MinHashSettings = MinHashSettings(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each group, preserving all columns. Rows with a null id are all kept."""
    retained_ids_df = (
        find_near_duplicate_groups(documents_df, settings, doc_id, text)
        .filter("kept")
        .select("doc_id")
    )
    column_aliases = [f"column_{i}" for i in range(len(documents_df.columns))]
    key_exprs = [
        cast_expr(doc_id, "long"),
        _text_variant_key(cast_expr(text, "string")),
    ]
    keyed_df = documents_df.selectExpr("*", *key_exprs).toDF(
        *column_aliases, "doc_id", "variant"
    )
    # Only rows with duplicate ids, if any, need to be compared with each other.
    id_flags_df = (
        aggregate(keyed_df, ["doc_id"], repeated="count(*) > 1")
        .join(retained_ids_df, "doc_id")
        .checkpoint()
    )
    unique_df, duplicates_df = (
        filter_by_keys(keyed_df, id_flags_df.filter(predicate), "doc_id")
        for predicate in ("NOT repeated", "repeated")
    )
    deduplicated_df = aggregate(
        duplicates_df,
        ["doc_id"],
        row=f"min_by(struct({', '.join(column_aliases)}), variant)",
    ).select("row.*")
    return (
        unique_df.union(keyed_df.filter("doc_id IS NULL"))
        .select(*column_aliases)
        .union(deduplicated_df)
        .toDF(*documents_df.columns)
    )


def _text_variant_key(text: str) -> str:
    """Return a SQL hash expression that distinguishes texts sharing an id."""
    return f"xxhash64({text})"


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words, bounds = split_words(pc.utf8_lower(texts))
    return hash_strings(words), bounds


def _shingle_counts(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, hash and term frequency of each text's distinct shingles."""
    word_hashes, bounds = _hash_words(texts)
    padded_bounds = lengths_to_bounds(np.maximum(np.diff(bounds), width))
    padded = np.zeros(padded_bounds[-1], np.uint64)
    padded[concat_ranges(padded_bounds[:-1], np.diff(bounds))] = word_hashes
    counts = np.diff(padded_bounds) - width + 1
    window_hashes = hash_columns(
        [padded[offset : len(padded) - width + 1 + offset] for offset in range(width)]
    )
    shingles = window_hashes[concat_ranges(padded_bounds[:-1], counts)].view(np.int64)
    row_indices = bounds_to_row_indices(lengths_to_bounds(counts))
    order = np.argsort(shingles + row_indices)
    run_bounds = find_run_bounds((shingles + row_indices)[order])
    return (
        row_indices[order[run_bounds[:-1]]],
        shingles[order[run_bounds[:-1]]],
        np.diff(run_bounds),
    )


def _find_exact_duplicates(
    input_df: DataFrame, settings: MinHashSettings, staging: Workspace
) -> DataFrame:
    """Return each `doc` with its `variant`, `size` in shingles, `rows` and `original` (smallest id with the same words)."""

    def compute_digests(texts: pa.Array) -> list[np.ndarray | pa.Array]:
        word_hashes, bounds = _hash_words(texts)
        digests = [
            xxhash.xxh3_128_digest(word_hashes[start:end])
            for start, end in pairwise(bounds)
        ]
        return [
            pa.array(digests, pa.binary()),
            np.maximum(np.diff(bounds) - settings.shingle_words + 1, 1),
        ]

    variants_df = input_df.selectExpr("*", f"{_text_variant_key('text')} AS variant")
    digests_df = map_texts(
        variants_df,
        "text",
        ["doc", "variant"],
        compute_digests,
        "digest binary, size long",
    )
    per_doc_df = aggregate(
        digests_df, ["doc"], first="min(struct(variant, digest, size))", rows="count(*)"
    )
    per_doc_df = staging.table(per_doc_df.select("doc", "first.*", "rows"))
    return with_group_aggregates(
        per_doc_df, "digest", "doc", original=("min", "doc")
    ).drop("digest")


def _build_signatures(
    input_df: DataFrame,
    exact_groups_df: DataFrame,
    settings: MinHashSettings,
    staging: Workspace,
) -> DataFrame:
    """Build `_SHINGLE_SET_SCHEMA` rows for the representative documents that may have a near duplicate."""
    total_rows, total_shingles = (
        value or 0
        for value in aggregate(
            exact_groups_df, [], n="sum(rows)", size="sum(size)"
        ).first()
    )
    frequencies_df, unique_counts_df = _compute_document_frequencies(
        input_df, total_shingles, settings, staging
    )
    # Shingles unique to a document have the highest IDF, so their share by weight is at least their share by count.
    candidate_predicate = f"rows > 1 OR size - coalesce(own, 0) >= {literal(settings.threshold - _FLOAT_TOLERANCE)} * size"
    candidates_df = staging.table(
        exact_groups_df.filter("doc = original")
        .join(unique_counts_df, "doc", "left")
        .filter(candidate_predicate)
    )

    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, _CHUNK_BYTES // 4):
            row_indices, shingles, counts = _shingle_counts(
                chunk["text"], settings.shingle_words
            )
            yield pa.record_batch(
                {
                    "doc": chunk["doc"].take(row_indices),
                    "shingle": shingles,
                    "uses": counts,
                }
            )

    variants_df = input_df.selectExpr(
        "doc", f"{_text_variant_key('text')} AS variant", "text"
    )
    unique_df, duplicates_df = (
        filter_by_keys(variants_df, candidates_df.filter(predicate), "doc", "variant")
        for predicate in ("rows = 1", "rows > 1")
    )
    texts_df = repartition_small_input(unique_df).union(duplicates_df.distinct())
    shingles_df = texts_df.mapInArrow(
        extract_shingles, "doc long, shingle long, uses long"
    )
    corpus_size = literal(float(max(total_rows, 2)))
    idf_expr = (
        f"1 - {literal(1.0 - settings.idf_floor)} * ln(frequency) / ln({corpus_size})"
    )
    num_candidate_shingles = (
        aggregate(candidates_df, [], size="coalesce(sum(size), 0)").first().size
    )
    num_tasks = min(
        compute_task_count(
            input_df.sparkSession,
            num_candidate_shingles,
            _SHINGLES_PER_TASK // 16,
            _SHINGLES_PER_TASK,
        ),
        MAX_TASKS,
    )
    weighted_df = shingles_df.join(frequencies_df, "shingle", "left").selectExpr(
        "doc",
        "shingle",
        "frequency IS NOT NULL AS shared",
        "uses",
        f"uses * coalesce({idf_expr}, 1) AS weight",
    )
    return (
        weighted_df.repartition(num_tasks, "doc")
        .sortWithinPartitions("doc")
        .mapInArrow(partial(_compute_signature_batches, settings), _SHINGLE_SET_SCHEMA)
    )


def _compute_document_frequencies(
    input_df: DataFrame,
    total_shingles: int,
    settings: MinHashSettings,
    staging: Workspace,
) -> tuple[DataFrame, DataFrame]:
    """Return the `frequency` of each shared `shingle`, and the count of shingles unique to each `doc` (`own`)."""
    shingle_aggregator = settings.sharding.tally(1, 3, total_shingles)
    doc_aggregator = settings.sharding.tally(1, 1, total_shingles / 8)

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
            row_indices, shingles, counts = _shingle_counts(
                chunk["text"], settings.shingle_words
            )
            doc_ids = chunk["doc"].to_numpy()[row_indices]
            yield shingle_aggregator.parcels(
                np.stack([shingles, np.ones_like(counts), doc_ids, counts])
            )

    def split_by_frequency(_: int, sums: np.ndarray) -> Iterator[pa.RecordBatch]:
        # If a shingle occurs in only one row, the summed ids and counts equal that row's id and count.
        unique_batch = doc_aggregator.parcels(sums[2:, sums[1] == 1])
        shared_batch = pa.record_batch(
            list(sums[:2, sums[1] > 1]), ["shingle", "frequency"]
        )
        yield from pa.concat_tables(
            map(pa.table, (shared_batch, unique_batch)), promote_options="default"
        ).to_batches()

    def emit_unique_counts(_: int, sums: np.ndarray) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(list(sums), ["doc", "own"])

    payloads_df = repartition_small_input(input_df).mapInArrow(
        count_shingles, PAYLOAD_SCHEMA
    )
    counts_df = staging.table(
        shingle_aggregator.total(
            payloads_df,
            split_by_frequency,
            f"shingle long, frequency long, {PAYLOAD_SCHEMA}",
        )
    )
    unique_payloads_df = counts_df.filter("shard IS NOT NULL").select("shard", "parcel")
    unique_counts_df = doc_aggregator.total(
        unique_payloads_df, emit_unique_counts, "doc long, own long"
    )
    return (
        counts_df.filter("shingle IS NOT NULL").select("shingle", "frequency"),
        unique_counts_df,
    )


def _compute_signature_batches(
    settings: MinHashSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Convert weighted shingles, sorted by document, to `_SHINGLE_SET_SCHEMA` batches."""
    sampler = WeightedSampler(settings.bands * settings.band_samples, settings.seed)
    records = []
    buffered_size = 0
    for (doc_id,), doc_batches in iter_key_groups(batches, "doc"):
        records.append(
            _build_signature_record(
                doc_id, pa.Table.from_batches(doc_batches), sampler, settings.bands
            )
        )
        buffered_size += len(records[-1]["shingles"]) + settings.bands
        if buffered_size >= settings.tile_shingles:
            yield pa.RecordBatch.from_pylist(records)
            records, buffered_size = [], 0
    if records:
        yield pa.RecordBatch.from_pylist(records)


def _build_signature_record(
    doc_id: int, shingle_table: pa.Table, sampler: WeightedSampler, bands: int
) -> dict:
    order = np.argsort(shingle_table["shingle"].to_numpy())
    shingles, is_shared, counts, weights = (
        shingle_table[name].to_numpy()[order]
        for name in ("shingle", "shared", "uses", "weight")
    )
    samples = sampler.samples(shingles, weights)
    return {
        "doc": doc_id,
        "shingles": shingles[is_shared],
        "weights": weights[is_shared],
        "own_weight": weights[~is_shared].sum(),
        "rarity": weights.sum() / counts.sum(),
        "buckets": hash_columns([np.arange(bands), *samples.reshape(-1, bands)]).view(
            np.int64
        ),
    }


class WeightedSampler:
    """Draws `num_samples` consistent weighted samples from sets with positive weights. Runs on executors.

    Each sample needs per-feature random values that are identical across sets. These come from tabulation hashing:
    bit fields of the feature hash index into seeded random tables. In a large set, the selected feature's rate lies far
    in the tail of the distribution, so the rate combines several table rows to give that tail enough resolution.
    """

    def __init__(self, num_samples: int, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        shape = (1 << _PART_BITS, num_samples)
        self._rate_bits = rng.integers(0, 1 << 23, (4, *shape), np.int32)
        self._log_scales = np.log(rng.standard_gamma(2, shape, np.float32))
        self._shifts = rng.random(shape, np.float32)

    def samples(self, features: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return one hash per sample, combining the selected feature and its quantised weight."""
        table_indices = (
            mix(features).view(np.int64) >> _PART_BITS * np.arange(5)[:, None]
        ) % (1 << _PART_BITS)
        log_weights = np.log(weights).astype(np.float32)[:, None]
        columns = np.arange(self._shifts.shape[1])
        min_keys = np.full(len(columns), np.inf, np.float32)
        selected = np.zeros((2, len(columns)), np.int64)
        for start in range(0, len(features), _SHINGLE_CHUNK_SIZE):
            chunk = slice(start, start + _SHINGLE_CHUNK_SIZE)
            bits = [
                table.take(rows, axis=0)
                for table, rows in zip(self._rate_bits, table_indices[:, chunk])
            ]
            uniform_a, uniform_b = (
                (bits[i] ^ bits[i + 1]).astype(np.float32) + 0.5 for i in (0, 2)
            )
            rate = -np.log(uniform_a * uniform_b * 2.0**-46)
            shift = self._shifts.take(
                table_indices[0, chunk] ^ table_indices[2, chunk], axis=0
            )
            steps = np.floor(log_weights[chunk] / rate + shift)
            keys = self._log_scales.take(table_indices[4, chunk], axis=0) - rate * (
                steps - shift + 1
            )
            min_indices = keys.argmin(axis=0)
            candidates = [
                features[chunk][min_indices],
                steps[min_indices, columns].astype(np.int64),
            ]
            selected = np.where(
                keys[min_indices, columns] < min_keys, candidates, selected
            )
            min_keys = np.minimum(min_keys, keys[min_indices, columns])
        return hash_columns(selected)


def _link(
    signatures_df: DataFrame, settings: MinHashSettings, staging: Workspace
) -> DataFrame:
    """Return edges (`EDGE_SCHEMA`) from each shingle set to the smallest id in its connected component."""
    members_df = signatures_df.selectExpr(
        "doc",
        "rarity",
        "size(shingles) + size(buckets) AS size",
        "explode(buckets) AS bucket",
    )
    # Use the set with the most frequent shingles as the pivot: it is the least edited, so the most likely to match.
    members_df = with_group_aggregates(
        members_df,
        "bucket",
        "doc",
        pivot=("min", "struct(rarity, doc)"),
        sets=("sum", "1"),
    )
    members_df = staging.table(
        members_df.filter("sets > 1").selectExpr(
            "bucket", "doc", "size", "pivot.doc AS pivot"
        )
    )
    weighted_df = signatures_df.selectExpr(
        "doc", "struct(shingles, weights, own_weight) AS content"
    )
    pairs_df = members_df.filter("doc != pivot").select("doc", "pivot").distinct()
    pairs_df = pairs_df.join(weighted_df, "doc").join(
        weighted_df.toDF("pivot", "pivot_content"), "pivot"
    )
    components_df = connected_components(
        pairs_df.mapInArrow(partial(_verify_pairs, settings.threshold), EDGE_SCHEMA),
        staging,
    )

    labelled_df = members_df.join(
        components_df.toDF("doc", "root"), "doc", "left"
    ).selectExpr("*", "coalesce(root, doc) AS group")
    unresolved_df = staging.table(_find_unresolved_members(labelled_df, staging))
    if unresolved_df.isEmpty():
        return components_df
    tiles_df = staging.table(
        _build_comparison_tiles(unresolved_df, settings.tile_shingles)
    )
    total_size = aggregate(tiles_df, [], size="sum(size)").first().size
    num_tasks = compute_task_count(
        signatures_df.sparkSession,
        total_size,
        settings.tile_shingles // 4 + 1,
        _SHINGLES_PER_TASK,
    )
    # Row order within a tile determines which edges are emitted, so it must be deterministic across task retries.
    tile_signatures_df = (
        tiles_df.join(signatures_df, "doc")
        .repartition(min(num_tasks, MAX_TASKS), *_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS, "doc")
    )
    cross_group_edges_df = tile_signatures_df.mapInArrow(
        partial(_verify_tiles, settings.threshold), EDGE_SCHEMA
    )
    return connected_components(components_df.union(cross_group_edges_df), staging)


def _verify_pairs(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_weighted_sets(
        contents: pa.StructArray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        (shingles, bounds), (weights, _) = list_array_to_ragged(
            contents.field("shingles")
        ), list_array_to_ragged(contents.field("weights"))
        totals = row_sums(weights, bounds) + contents.field("own_weight").to_numpy()
        for (start, end), total in zip(pairwise(bounds), totals):
            yield shingles[start:end], weights[start:end], total

    def is_near_duplicate(left: tuple, right: tuple) -> bool:
        _, left_indices, right_indices = np.intersect1d(
            left[0], right[0], assume_unique=True, return_indices=True
        )
        return _meets_jaccard_threshold(
            np.minimum(left[1][left_indices], right[1][right_indices]).sum(),
            left[2] + right[2],
            threshold,
        )

    for batch in batches:
        is_match = np.fromiter(
            map(
                is_near_duplicate,
                iter_weighted_sets(batch["content"]),
                iter_weighted_sets(batch["pivot_content"]),
            ),
            bool,
        )
        yield pa.record_batch({"node": batch["doc"], "root": batch["pivot"]}).filter(
            is_match
        )


def _meets_jaccard_threshold(
    intersection_weight: np.ndarray, combined_weight: np.ndarray, threshold: float
) -> np.ndarray:
    """Check whether the weighted Jaccard similarity (sum of minima over sum of maxima) meets the threshold."""
    return intersection_weight >= (threshold - _FLOAT_TOLERANCE) * (
        combined_weight - intersection_weight
    )


def _find_unresolved_members(members_df: DataFrame, staging: Workspace) -> DataFrame:
    """Return the members of buckets that still span multiple groups, with each bucket's largest group as `anchor`."""
    group_sizes_df = aggregate(members_df, ["bucket", "group"], sets="count(*)")
    buckets_df = aggregate(
        group_sizes_df,
        ["bucket"],
        anchor="max(struct(sets, group)).group",
        groups="count(*)",
    )
    anchors_df = staging.table(buckets_df.filter("groups > 1"))
    return (
        members_df.join(anchors_df, "bucket")
        .select("anchor", "doc", "group", "size")
        .distinct()
    )


def _build_comparison_tiles(unresolved_df: DataFrame, tile_shingles: int) -> DataFrame:
    """Hash-partition each anchor's sets into bounded slices, and pair each non-anchor slice with every slice."""
    slice_count_exprs = {
        name: f"ceil({name} / {tile_shingles})" for name in ("outside", "inside")
    }
    sized_df = with_group_aggregates(
        unresolved_df,
        "anchor",
        "doc",
        outside=("sum", "if(group = anchor, 0, size)"),
        inside=("sum", "if(group = anchor, size, 0)"),
    )
    sliced_df = with_expressions(sized_df, slice_count_exprs).selectExpr(
        "*",
        "if(group = anchor, outside + pmod(xxhash64(doc), inside), pmod(xxhash64(doc), outside)) AS slice",
    )
    paired_df = sliced_df.selectExpr(
        "*",
        "explode(sequence(0, outside + if(group = anchor, 0, inside) - 1)) AS partner",
    )
    return paired_df.selectExpr(
        "anchor",
        "least(slice, partner) AS low",
        "greatest(slice, partner) AS high",
        "slice",
        "doc",
        "group",
        "size",
    )


def _verify_tiles(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare candidates across each tile's two slices, skipping connected pairs, and emit edges between matching groups."""
    for (_, low, high), tile_batches in iter_key_groups(batches, *_TILE_KEYS):
        tile = pa.concat_batches(tile_batches)
        (shingles, bounds), (weights, _) = list_array_to_ragged(
            tile["shingles"]
        ), list_array_to_ragged(tile["weights"])
        totals = row_sums(weights, bounds) + tile["own_weight"].to_numpy()
        lengths = np.diff(bounds)
        buckets = list_array_to_ragged(tile["buckets"])[0].reshape(len(tile), -1)
        slices = tile["slice"].to_numpy()
        groups = tile["group"].to_numpy()
        roots = tile["group"].to_numpy().copy()
        distinct_shingles, codes = np.unique(shingles, return_inverse=True)
        dense_weights = np.zeros(len(distinct_shingles))
        is_pending = slices == high
        for row in np.flatnonzero(slices == low):
            is_pending[row] = False
            candidates = np.flatnonzero(is_pending & (roots != roots[row]))
            candidates = candidates[(buckets[candidates] == buckets[row]).any(axis=1)]
            row_slice = slice(bounds[row], bounds[row + 1])
            candidate_positions = concat_ranges(bounds[candidates], lengths[candidates])
            dense_weights[codes[row_slice]] = weights[row_slice]
            intersection_weight = row_sums(
                np.minimum(
                    dense_weights[codes[candidate_positions]],
                    weights[candidate_positions],
                ),
                lengths_to_bounds(lengths[candidates]),
            )
            dense_weights[codes[row_slice]] = 0
            roots[
                np.isin(
                    roots,
                    roots[
                        candidates[
                            _meets_jaccard_threshold(
                                intersection_weight,
                                totals[row] + totals[candidates],
                                threshold,
                            )
                        ]
                    ],
                )
            ] = roots[row]
        yield pa.record_batch({"node": groups, "root": roots}).filter(groups != roots)
