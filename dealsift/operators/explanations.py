"""Explain token model predictions and find known names mentioned in descriptions."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealsift.frames import aggregate, evaluate_once
from dealsift.functions.arrow import make_arrow_udf, to_matrix
from dealsift.functions.cells import is_missing
from dealsift.functions.sql import array, literal, struct
from dealsift.functions.text import strip
from dealsift.functions.tokens import tokens
from dealsift.models.token_model import TokenModel
from dealsift.operators.predictions import predict
from dealsift.taxonomy import LABEL_COLUMNS


def find_supporting_tokens(
    descriptions: DataFrame, model: TokenModel, key: str = "row_id", top: int = 3
) -> DataFrame:
    """Return the `top` tokens by logit contribution per description and predicted label, with ties in code point order.

    A token is decisive if the label would not be predicted without it. Only the top tokens are shuffled.
    """
    scored = evaluate_once(
        predict(descriptions, model), found=model.counted_tokens("description")
    )
    if model.shared_weights is None:
        count_expr = "struct(token, size(found) - size(array_remove(found, token)) AS occurrences)"
        counts = scored.selectExpr(
            key,
            "logits",
            f"inline(transform(array_distinct(found), token -> {count_expr}))",
        )
        counts = counts.toDF(key, "logits", "token", "occurrences")
        weighted = model.with_weights(counts, key).selectExpr(
            "*", "posexplode(weights) AS (place, weight)"
        )
        contributions = _compute_token_contributions(weighted, key)
    else:
        counts = scored.select(
            key,
            "logits",
            F.inline(_make_top_tokens_udf(model, top)(key, "found", "logits")),
        )
        weighted = model.with_weights(counts, key).selectExpr(
            "*", "weights[place] AS weight"
        )
        # The UDF has already applied the top-k filter, so repartition explicitly to avoid a sort before the shuffle.
        contributions = _compute_token_contributions(weighted, key).repartition(
            key, "place"
        )
    rank_expr = f"row_number() OVER (PARTITION BY {key}, place ORDER BY contribution DESC, token) AS token_rank"
    ranked = contributions.selectExpr("*", rank_expr).filter(f"token_rank <= {top}")
    return ranked.selectExpr(
        key,
        f"{literal(model.labels)}[place] AS label",
        "token_rank",
        "token",
        "occurrences",
        "contribution",
        "is_decisive",
    )


def known_names(tracker: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Return the names in each label's column with their `length` in tokens, `entry_count` and most common spelling.

    Cells with the same tokens are normalised to one `name`: those tokens joined by spaces. Missing-value markers and
    cells without a letter are excluded.
    """
    cells_expr = array(
        struct({"label": literal(label), "cell": strip(LABEL_COLUMNS[label])})
        for label in labels
    )
    cells = tracker.selectExpr(f"inline({cells_expr})").filter(
        rf"NOT {is_missing('cell')} AND cell RLIKE r'\p{{L}}'"
    )
    spellings = evaluate_once(
        aggregate(cells, ["label", "cell"], entries="count(*)"), found=tokens("cell")
    )
    return aggregate(
        spellings.selectExpr(
            "*", "array_join(found, ' ') AS name", "size(found) AS length"
        ),
        ["label", "name", "length"],
        entry_count="sum(entries)",
        proposed_cell="min_by(cell, struct(-entries, cell))",
    )


def extract_ngrams(
    df: DataFrame, text_col: str, lengths: Sequence[int], *keep_cols: str
) -> DataFrame:
    """Extract all token n-grams of the given lengths from the full text, as `name` with its `start` position."""
    tokenised = evaluate_once(df, found=tokens(text_col))
    with_sizes = tokenised.selectExpr(
        *keep_cols, "found", f"explode(CAST({literal(lengths)} AS array<int>)) AS size"
    )
    ngrams = "transform(sequence(1, size(found) - size + 1), start -> array_join(slice(found, start, size), ' '))"
    return with_sizes.filter("size <= size(found)").selectExpr(
        *keep_cols, f"posexplode({ngrams}) AS (start, name)"
    )


def _compute_token_contributions(token_weights: DataFrame, key: str) -> DataFrame:
    """Return the positive token contributions to each predicted label, where `place` is the label index."""
    contributions = token_weights.selectExpr(
        "*", "occurrences * weight AS contribution", "logits[place] AS logit"
    )
    return contributions.filter("logit > 0 AND contribution > 0").selectExpr(
        key,
        "place",
        "token",
        "occurrences",
        "contribution",
        "logit <= contribution AS is_decisive",
    )


def _make_top_tokens_udf(model: TokenModel, top: int) -> Callable[..., Column]:
    """Build a UDF that maps a text's key, tokens and logits to the candidate `top` tokens of each predicted label.

    Within an Arrow batch, texts with the same key (including null) are ranked together. A token outside the batch's
    top k cannot be in the global top k, so batch boundaries do not matter. NaNs are passed through for Spark to rank.
    """
    weights_bc = model.shared_weights

    def select_candidate_tokens(
        keys: pa.Array, token_lists: pa.Array, logits: pa.Array
    ) -> pa.Array:
        vocabulary, weights = weights_bc.value
        token_table = pa.table(
            {"row": pc.list_parent_indices(token_lists), "token": token_lists.flatten()}
        )
        token_table = token_table.group_by(
            ["row", "token"], use_threads=False
        ).aggregate([([], "count_all")])
        token_table = token_table.rename_columns({"count_all": "occurrences"}).sort_by(
            "token"
        )
        row_indices = token_table["row"].to_numpy()
        occurrences = token_table["occurrences"].to_numpy()
        token_ids = (
            pc.index_in(token_table["token"], vocabulary)
            .fill_null(len(vocabulary))
            .to_numpy()
        )
        group_ids = keys.dictionary_encode(null_encoding="encode").indices.to_numpy()[
            row_indices
        ]

        per_label = []
        for label_index, label_logits in enumerate(
            to_matrix(logits, weights.shape[1]).T
        ):
            contributions = np.where(
                label_logits[row_indices] <= 0,
                0,
                occurrences * weights[token_ids, label_index],
            )
            top_k = token_table.filter(
                _top_k_positive_mask(contributions, group_ids, top)
                | np.isnan(contributions)
            )
            per_label.append(
                top_k.append_column("place", pa.repeat(label_index, len(top_k)))
            )

        candidates = pa.concat_tables(per_label).sort_by("row")
        offsets = (
            candidates["row"].to_numpy().searchsorted(np.arange(len(token_lists) + 1))
        )
        names = ["token", "occurrences", "place"]
        fields = [candidates[name].combine_chunks() for name in names]
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(fields, names)
        )

    return make_arrow_udf(
        select_candidate_tokens,
        "array<struct<token: string, occurrences: int, place: int>>",
    )


def _top_k_positive_mask(
    values: np.ndarray, group_ids: np.ndarray, top: int
) -> np.ndarray:
    """Return a mask of the `top` largest positive values in each group, breaking ties by lowest index."""
    positive_indices = np.flatnonzero(values > 0)
    order = positive_indices[
        np.lexsort((-values[positive_indices], group_ids[positive_indices]))
    ]
    sorted_group_ids = group_ids[order]
    mask = np.zeros(len(values), bool)
    mask[order] = (
        np.arange(len(order)) - sorted_group_ids.searchsorted(sorted_group_ids) < top
    )
    return mask
