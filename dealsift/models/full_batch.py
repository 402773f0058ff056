"""Full-batch training of token models. Exact gradients make the result independent of the cluster configuration."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from dealsift.frames import aggregate
from dealsift.functions.sql import literal
from dealsift.models import lbfgs
from dealsift.models.base import MAX_BROADCAST_WEIGHTS, prior_logits
from dealsift.models.token_model import WEIGHTS_SCHEMA, TokenModel
from dealsift.models.weight_spaces import Scales, WeightSpace, weight_space
from dealsift.operators.tracker_reports import collect_positive_counts


@dataclass(frozen=True)
class FitResult:
    """A converged model, with the positive count and final objective value for each label."""

    model: TokenModel
    example_count: int
    positives: list[int]
    objectives: list[float]


@dataclass(frozen=True)
class DescentState:
    """A model snapshot during gradient descent, with the log loss and L2 weight norm for each label."""

    model: TokenModel
    log_losses: list[float]
    weight_norms: list[float]


def fit_logistic(
    examples: DataFrame,
    labels: Sequence[str],
    penalty: float = 0.01,
    tolerance: float = 1e-8,
    max_passes: int = 500,
    max_broadcast_weights: int = MAX_BROADCAST_WEIGHTS,
) -> FitResult:
    """Fit a logistic regression per label, minimising mean log loss + penalty / 2 * ||w||^2 to within `tolerance`.

    Each distinct token is a binary feature. The bias is not regularised. A label with only one class is not fitted
    and has objective 0.
    """
    if penalty <= 0:
        raise ValueError(
            "The penalty must be above 0; without one there may be no minimum"
        )
    positive_counts, example_count = collect_positive_counts(examples, len(labels))
    priors = prior_logits(positive_counts, example_count)
    model = TokenModel(
        name="token-logistic",
        labels=tuple(labels),
        biases=tuple(priors.tolist()),
        weights=examples.sparkSession.createDataFrame([], WEIGHTS_SCHEMA),
        count_repeats=False,
        max_broadcast_weights=max_broadcast_weights,
    )
    if example_count == 0:
        return FitResult(model, example_count, positive_counts, [0.0] * len(labels))

    tokenised_df = _tokenise_examples(examples, model)
    doc_freq_df = aggregate(
        tokenised_df.selectExpr("explode(tokens) AS token"),
        ["token"],
        weights=f"array_repeat(count(*) / {literal(float(example_count))}, {len(labels)})",
    )
    with weight_space(
        tokenised_df, example_count, len(labels), doc_freq_df, max_broadcast_weights
    ) as (space, means):
        problem = _CentredRidgeObjective(space, means, penalty)
        initial_point = _Point(space.combine([means], [0.0]), priors)
        # With L2 regularisation, a gradient norm of g bounds the optimality gap by roughly g**2 / (2 * penalty).
        optimum, objectives = lbfgs.minimise(
            problem, initial_point, (2 * penalty * tolerance) ** 0.5, max_passes
        )
        biases = optimum.offsets - space.inner_products([optimum.weights, means])[0, 1]
        model = replace(
            model, biases=tuple(biases.tolist()), weights=space.table(optimum.weights)
        )
    has_both_classes = [0 < count < example_count for count in positive_counts]
    return FitResult(
        model,
        example_count,
        positive_counts,
        np.where(has_both_classes, objectives, 0.0).tolist(),
    )


def run_gradient_descent(
    model: TokenModel,
    examples: DataFrame,
    steps: int,
    learning_rate: float,
    weight_decay: float,
) -> Iterator[DescentState]:
    """Yield the initial state and the state after each gradient descent step, or nothing if `examples` is empty.

    The vocabulary stays fixed, and the `truth` column must be in the model's label order.
    """
    count = examples.count()
    if count == 0:
        return
    tokenised_df = _tokenise_examples(examples, model)
    biases = np.array(model.biases)
    with weight_space(
        tokenised_df, count, len(biases), model.weights, model.max_broadcast_weights
    ) as (space, weights):
        for step in range(steps + 1):
            gradient = space.loss_and_gradient(weights, biases)
            norms = np.sqrt(space.inner_products([weights])[0, 0])
            current_model = replace(
                model, biases=tuple(biases.tolist()), weights=space.table(weights)
            )
            yield DescentState(current_model, gradient.loss.tolist(), norms.tolist())
            if step < steps:
                weights = space.combine(
                    [weights, gradient.weights],
                    [1 - learning_rate * weight_decay, -learning_rate],
                )
                biases = biases - learning_rate * gradient.biases


def _tokenise_examples(examples: DataFrame, model: TokenModel) -> DataFrame:
    return examples.select(
        "entry_id", model.counted_tokens("description").alias("tokens"), "truth"
    )


class _Point(NamedTuple):
    weights: Any
    offsets: np.ndarray


@dataclass(frozen=True)
class _CentredRidgeObjective:
    """The L2-regularised loss, parameterised by the weights and `offsets`, the logits of the mean feature vector.

    Centring the features does not change the minimum. It decorrelates very common tokens from the bias, which cuts
    the number of passes by more than half.
    """

    space: WeightSpace
    means: Any
    penalty: float

    def evaluate(self, point: _Point) -> tuple[np.ndarray, _Point]:
        squared_norms, mean_scores = self.space.inner_products(
            [point.weights, self.means]
        )[0]
        raw = self.space.loss_and_gradient(point.weights, point.offsets - mean_scores)
        gradient = self.space.combine(
            [raw.weights, point.weights, self.means], [1.0, self.penalty, -raw.biases]
        )
        return raw.loss + self.penalty / 2 * squared_norms, _Point(gradient, raw.biases)

    def combine(self, points: Sequence[_Point], scales: Scales) -> _Point:
        offsets = sum(
            point.offsets * scale for point, scale in zip(points, scales, strict=True)
        )
        return _Point(
            self.space.combine([point.weights for point in points], scales), offsets
        )

    def inner_products(self, points: Sequence[_Point]) -> np.ndarray:
        offsets = np.array([point.offsets for point in points])
        return (
            self.space.inner_products([point.weights for point in points])
            + offsets[:, None] * offsets
        )
