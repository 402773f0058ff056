"""A linear model with one weight per token and label, stored as a DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from typing import Any, ClassVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealsift.frames import aggregate, evaluate_once, collect_if_small, with_expressions
from dealsift.functions.arrow import make_arrow_udf, to_list_array, to_matrix
from dealsift.functions.numeric import vector_sum
from dealsift.functions.sql import array, literal, quoted
from dealsift.functions.text import MAX_TOKENS
from dealsift.functions.tokens import (
    sum_weights,
    encode_tokens,
    tokens,
    deduplicate_lists,
)
from dealsift.models.base import MAX_BROADCAST_WEIGHTS
from dealsift.operators.salting import salted_join

WEIGHTS_SCHEMA = "token string, weights array<double>"


@dataclass(frozen=True)
class TokenModel:
    """Linear model whose logit is the label's bias plus the weights of the text's first `max_tokens` tokens.

    `weights` has one row per token; unknown tokens add 0. If `count_repeats` is false, repeated tokens count once.
    """

    kind: ClassVar[str] = "token-linear"

    name: str
    labels: tuple[str, ...]
    biases: tuple[float, ...]
    weights: DataFrame
    path: str = ""
    count_repeats: bool = True
    max_tokens: int | None = MAX_TOKENS
    max_broadcast_weights: int = MAX_BROADCAST_WEIGHTS

    def with_logits(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add a `logits` column, using a UDF if the weights are small enough to broadcast and a join otherwise."""
        if self._broadcast_scorer is not None:
            return evaluate_once(df, logits=self._broadcast_scorer(quoted(text_col)))
        return self._with_joined_logits(df, quoted(text_col))

    def counted_tokens(self, text_col: str) -> Column:
        """Return the array of tokens used to compute a text's logits."""
        text_tokens = tokens(text_col, self.max_tokens)
        return text_tokens if self.count_repeats else F.array_distinct(text_tokens)

    def with_weights(self, df: DataFrame, spread_by: str) -> DataFrame:
        """Inner join `weights` on `token`, using a broadcast join within the size limit and a salted join above it."""
        if self._broadcast_scorer is not None:
            return df.join(F.broadcast(self.weights), "token")
        return salted_join(df, self.weights, "token", spread_by=spread_by)

    def in_label_order(self, labels: Sequence[str]) -> TokenModel:
        """Return the model with its labels, matched by name, in the given order."""
        if tuple(labels) == self.labels:
            return self
        indices = [self.labels.index(label) for label in labels]
        weights = self.weights.selectExpr(
            "token", f"{array(f'weights[{i}]' for i in indices)} AS weights"
        )
        return replace(
            self,
            labels=tuple(labels),
            biases=tuple(self.biases[i] for i in indices),
            weights=weights,
        )

    def write(self, spark: SparkSession, folder: str) -> dict[str, Any]:
        """Write the weights to Parquet and return the biases and text settings."""
        self.weights.write.parquet(f"{folder}/weights")
        return {
            "biases": self.biases,
            "count_repeats": self.count_repeats,
            "max_tokens": self.max_tokens,
        }

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        folder: str,
        name: str,
        labels: tuple[str, ...],
        settings: dict,
    ) -> TokenModel:
        """Load a model saved by `write`."""
        weights = spark.read.schema(WEIGHTS_SCHEMA).parquet(f"{folder}/weights")
        biases = tuple(settings["biases"])
        return cls(
            name,
            labels,
            biases,
            weights,
            folder,
            settings["count_repeats"],
            settings["max_tokens"],
        )

    @cached_property
    def shared_weights(self) -> Broadcast[tuple[pa.Array, np.ndarray]] | None:
        """The broadcast vocabulary and weight matrix (last row for unknown tokens), or None above the size limit."""
        table = collect_if_small(
            self.weights, self.max_broadcast_weights // len(self.labels)
        )
        if table is None:
            return None
        vocabulary_weights = to_matrix(
            table["weights"].combine_chunks(), len(self.labels)
        )
        padded_weights = np.asfortranarray(
            np.vstack([vocabulary_weights, np.zeros(len(self.labels))])
        )
        return self.weights.sparkSession.sparkContext.broadcast(
            (table["token"].combine_chunks(), padded_weights)
        )

    @cached_property
    def _broadcast_scorer(self) -> Callable[..., Column] | None:
        weights_bc = self.shared_weights
        if weights_bc is None:
            return None
        biases = np.array(self.biases)
        count_repeats = self.count_repeats
        max_tokens = self.max_tokens

        def compute_logits(texts: pa.Array) -> pa.Array:
            vocabulary, weights = weights_bc.value
            ids = encode_tokens(
                texts,
                lambda text_tokens: pc.index_in(text_tokens, vocabulary).fill_null(
                    len(vocabulary)
                ),
                max_tokens,
            )
            return to_list_array(
                biases
                + sum_weights(ids if count_repeats else deduplicate_lists(ids), weights)
            )

        return make_arrow_udf(compute_logits, "array<double>")

    def _with_joined_logits(self, df: DataFrame, text_col: str) -> DataFrame:
        keyed = df.selectExpr("*", f"unhex(sha2({text_col}, 256)) AS _text_key")
        texts = keyed.selectExpr("_text_key", f"{text_col} AS text").dropDuplicates(
            ["_text_key"]
        )
        text_tokens = texts.select(
            "_text_key", F.explode(self.counted_tokens("text")).alias("token")
        )
        weighted = self.with_weights(text_tokens, "_text_key")
        sums = aggregate(
            weighted, ["_text_key"], _sums=vector_sum("weights", len(self.labels))
        )
        logits = array(
            f"{literal(bias)} + coalesce(_sums[{i}], 0D)"
            for i, bias in enumerate(self.biases)
        )
        scored = with_expressions(
            salted_join(keyed, sums, "_text_key", "left"), {"logits": logits}
        )
        return scored.drop("_text_key", "_sums")


def concatenate_models(
    models: Sequence[TokenModel], labels: Sequence[str]
) -> TokenModel:
    """Combine models into one that outputs their concatenated logits, so each text is tokenised only once."""
    if len({(model.count_repeats, model.max_tokens) for model in models}) != 1:
        raise ValueError(
            "Only models with the same text settings can be scored side by side"
        )
    aligned = [model.in_label_order(labels) for model in models]
    tagged = (
        model.weights.selectExpr("token", "weights", f"{i} AS place")
        for i, model in enumerate(aligned)
    )
    weight_exprs = (
        f"coalesce(first(if(place = {i}, weights, NULL), true), array_repeat(0D, {len(labels)}))"
        for i in range(len(aligned))
    )
    return replace(
        aligned[0],
        labels=tuple(f"{model.name}: {label}" for model in aligned for label in labels),
        biases=tuple(bias for model in aligned for bias in model.biases),
        weights=aggregate(
            reduce(DataFrame.union, tagged),
            ["token"],
            weights=f"flatten({array(weight_exprs)})",
        ),
    )
