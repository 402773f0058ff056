"""Suggest tracker cell values for new descriptions by matching entity names already in the tracker."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealsift.frames import aggregate
from dealsift.functions.sql import array, literal
from dealsift.models.base import LabelModel
from dealsift.operators.explanations import known_names, extract_ngrams
from dealsift.operators.predictions import DEFAULT_THRESHOLD, predict
from dealsift.operators.salting import salted_join
from dealsift.sources.storage import staged, write_table
from dealsift.sources.versions import Versions

# Labels whose cell values are named entities.
NAMED_LABELS = (
    "Organization",
    "Country",
    "Telecoms operator",
    "Alternative service provider",
    "Vendor",
)
_BYTES_PER_ROW = 100


def draft_cells(
    descriptions_df: DataFrame,
    tracker_df: DataFrame,
    model: LabelModel,
    output_path: str,
    labels: Sequence[str] = NAMED_LABELS,
    threshold: float = DEFAULT_THRESHOLD,
    max_broadcast_bytes: int = 64 << 20,
) -> DataFrame:
    """Write and return the `drafts` table, with the matched entity name for each description and predicted label.

    If several names match, the earliest is chosen, with ties going to the longest. If none match, the cell is null
    and both counts are 0. The tracker is not modified. Its names are broadcast if they fit in `max_broadcast_bytes`;
    otherwise a salted join is used.
    """
    spark = descriptions_df.sparkSession
    labels_expr = array(
        f"if(predicted[{model.labels.index(label)}] = 1, {literal(label)}, NULL)"
        for label in labels
    )
    scored_df = predict(descriptions_df, model, threshold)
    scored_df = scored_df.selectExpr(
        "row_id", "description", f"array_compact({labels_expr}) AS labels"
    )
    with (
        staged(spark, known_names(tracker_df, labels), "known-names") as names_df,
        staged(
            spark, scored_df.filter("size(labels) > 0"), "named-labels"
        ) as labelled_df,
        Versions(spark, output_path).new() as version_dir,
    ):
        size = f"coalesce(sum(octet_length(name) + octet_length(proposed_cell) + {_BYTES_PER_ROW}), 0)"
        ngram_lengths, size = aggregate(
            names_df, [], lengths="collect_set(length)", size=size
        ).first()
        ngrams_df = extract_ngrams(
            labelled_df, "description", ngram_lengths, "row_id", "labels"
        )
        if size <= max_broadcast_bytes:
            mentions_df = ngrams_df.join(F.broadcast(names_df), "name")
        else:
            mentions_df = salted_join(ngrams_df, names_df, "name", spread_by="row_id")
        best_matches_df = aggregate(
            mentions_df.filter("array_contains(labels, label)"),
            ["row_id", "label"],
            first="min_by(struct(proposed_cell, entry_count), struct(start, -length))",
            candidates="size(collect_set(name))",
        )
        cells_df = labelled_df.selectExpr(
            "row_id", "explode(labels) AS label", "description"
        )
        drafts_df = cells_df.join(
            best_matches_df, ["row_id", "label"], "left"
        ).selectExpr(
            "row_id",
            "label",
            "first.proposed_cell",
            "coalesce(first.entry_count, 0) AS entry_count",
            "coalesce(candidates, 0) AS candidate_count",
            "description",
        )
        return write_table(drafts_df, f"{version_dir}/drafts.parquet")
