"""Test full-batch training against dense NumPy references, with both broadcast and distributed weights."""

from dataclasses import replace

import numpy as np
import pytest

from dealsift.jobs import training
from dealsift.models import lbfgs, store
from dealsift.models.full_batch import run_gradient_descent, fit_logistic
from dealsift.models.partition_sums import sum_over_partitions
from dealsift.models.weight_spaces import weight_space
from dealsift.plans.inputs import load_examples
from dealsift.plans.training.queries import continue_training_epochs, fit_label_models
from dealsift.sources.versions import Versions
from dealsift.taxonomy import LABELS
from tests.comparing import assert_same_rows
from tests.helpers import create_df, reference_tokenize

# Synthetic training examples.
TINY_DATASET = [
    (1, "a b a", [1, 0]),
    (2, "a", [0, 0]),
    (3, "b", [1, 0]),
    (4, " ", [0, 0]),
    (5, "B!", [0, 0]),
]


@pytest.fixture
def tiny(spark):
    return create_df(
        spark, "entry_id bigint, description string, truth array<int>", TINY_DATASET
    )


@pytest.fixture
def fetched_bytes(spark, monkeypatch):
    """Record the size in bytes of each Arrow table collected to the driver."""
    df_class, sizes = type(spark.range(0)), []
    original_to_arrow = df_class.toArrow

    def to_arrow_spy(df):
        table = original_to_arrow(df)
        sizes.append(table.nbytes)
        return table

    monkeypatch.setattr(df_class, "toArrow", to_arrow_spy)
    return sizes


def to_dense_arrays(examples_df, vocabulary=None):
    rows = examples_df.collect()
    token_lists = [reference_tokenize(row.description) for row in rows]
    vocabulary = vocabulary or sorted(
        {token for tokens in token_lists for token in tokens}
    )
    counts = np.array(
        [[tokens.count(token) for token in vocabulary] for tokens in token_lists]
    )
    return counts, np.array([row.truth for row in rows])


def log_loss(logits, y_true):
    return (np.logaddexp(0, logits) - y_true * logits).mean(axis=0)


def compute_newton_min_loss(counts, y_true, penalty):
    if y_true.min() == y_true.max():
        return 0.0
    features = np.column_stack([np.ones(len(counts)), counts > 0])
    penalties = np.array([0] + [penalty] * counts.shape[1])
    weights = np.zeros(features.shape[1])
    for _ in range(25):
        probs = 1 / (1 + np.exp(-features @ weights))
        hessian = (features.T * probs * (1 - probs)) @ features / len(y_true) + np.diag(
            penalties
        )
        weights -= np.linalg.solve(
            hessian, features.T @ (probs - y_true) / len(y_true) + penalties * weights
        )
    return log_loss(features @ weights, y_true) + penalties @ weights**2 / 2


def reference_gradient_descent(model, examples_df, epochs):
    label_indices = [model.labels.index(label) for label in LABELS]
    vocabulary, weights = zip(*model.weights.collect(), strict=True)
    weights = np.array(weights)[:, label_indices]
    biases = np.array(model.biases)[label_indices]
    counts, y_true = to_dense_arrays(examples_df, vocabulary)
    for epoch in range(epochs + 1):
        logits = counts @ weights + biases
        epoch_stats = np.column_stack(
            [log_loss(logits, y_true), biases, np.linalg.norm(weights, axis=0)]
        )
        yield from (
            (epoch, label, *values)
            for label, values in zip(LABELS, epoch_stats.tolist(), strict=True)
        )
        errors = np.exp(-np.logaddexp(0, -logits)) - y_true
        weights = weights - 0.1 * (counts.T @ errors / len(y_true) + 0.01 * weights)
        biases = biases - 0.1 * errors.mean(axis=0)


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_label_models_converge_to_global_minimum(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    counts, y_true = to_dense_arrays(load_examples(spark, data_dir))
    rows = {row.label: row[1:] for row in fit_label_models(spark, data_dir).collect()}
    for label, column in zip(LABELS, y_true.T, strict=True):
        assert rows[label] == pytest.approx(
            (len(column), column.sum(), compute_newton_min_loss(counts, column, 0.01)),
            abs=1e-8,
        )


@pytest.mark.parametrize("max_broadcast_weights", [100, 1])
def test_reported_objective_matches_fitted_model(tiny, max_broadcast_weights):
    fit = fit_logistic(
        tiny,
        ["varies", "never"],
        penalty=0.3,
        max_broadcast_weights=max_broadcast_weights,
    )
    counts, y_true = to_dense_arrays(tiny)
    assert fit.objectives == pytest.approx(
        [compute_newton_min_loss(counts, y_true[:, 0], 0.3), 0], abs=1e-8
    )
    logits = np.array(
        [
            row.logits
            for row in sorted(fit.model.with_logits(tiny, "description").collect())
        ]
    )
    squared_norms = np.square([row.weights for row in fit.model.weights.collect()]).sum(
        axis=0
    )
    assert log_loss(logits, y_true) + 0.3 / 2 * squared_norms == pytest.approx(
        fit.objectives
    )


def test_partitioned_vocabulary_fit_matches_broadcast_fit(spark):
    description_expr = (
        "concat_ws(' ', 'w' || id % 3, 'x' || id % 50, 'y' || id) AS description"
    )
    examples_df = spark.range(2500).selectExpr(
        "id AS entry_id",
        description_expr,
        "array(int(id % 3 = 0), int(id % 7 = 0)) AS truth",
    )
    broadcast_fit, partitioned_fit = (
        fit_logistic(examples_df, ["a", "b"], 0.1, max_broadcast_weights=limit)
        for limit in (10**6, 1)
    )
    assert partitioned_fit.objectives == pytest.approx(
        broadcast_fit.objectives, abs=1e-12
    )
    actual, expected = (
        sorted(fit.model.weights.collect()) for fit in (partitioned_fit, broadcast_fit)
    )
    assert [row.token for row in actual] == [row.token for row in expected]
    assert np.allclose(
        [row.weights for row in actual], [row.weights for row in expected], atol=1e-9
    )


def test_fit_raises_on_zero_penalty_or_non_convergence(tiny):
    with pytest.raises(ValueError, match="penalty"):
        fit_logistic(tiny, ["varies", "never"], penalty=0)
    with pytest.raises(lbfgs.NotConvergedError):
        fit_logistic(tiny, ["varies", "never"], max_passes=1)


def test_continued_training_matches_reference_gradient_descent(spark, data_dir):
    expected = reference_gradient_descent(
        store.load_latest_model(spark, data_dir), load_examples(spark, data_dir), 3
    )
    assert_same_rows(continue_training_epochs(spark, data_dir).collect(), expected)


def test_gradient_descent_with_weights_too_large_to_broadcast(spark, awkward_dir):
    model = store.load_latest_model(spark, awkward_dir)
    examples_df = load_examples(spark, awkward_dir)
    _, last_epoch = run_gradient_descent(
        replace(model.in_label_order(LABELS), max_broadcast_weights=1),
        examples_df,
        1,
        0.1,
        0.01,
    )
    actual = zip(
        LABELS,
        last_epoch.log_losses,
        last_epoch.model.biases,
        last_epoch.weight_norms,
        strict=True,
    )
    assert_same_rows(
        actual,
        [
            row[1:]
            for row in reference_gradient_descent(model, examples_df, 1)
            if row[0] == 1
        ],
    )


def test_continued_training_resumes_from_last_complete_checkpoint(
    spark, awkward_dir, tmp_path
):
    model = store.load_latest_model(spark, awkward_dir)
    examples_df = load_examples(spark, awkward_dir)
    other_run = store.save_model(
        model, Versions(spark, f"{tmp_path}/other/checkpoints")
    )
    training.continue_training(model, examples_df, str(tmp_path), epochs=2)

    (tmp_path / "checkpoints" / "v000003-0").mkdir()
    ignored_model = replace(model, biases=(9.0,) * 18)
    history = training.continue_training(
        ignored_model, examples_df, str(tmp_path), epochs=3
    ).collect()
    assert_same_rows(history, reference_gradient_descent(model, examples_df, 3))
    assert list(Versions(spark, f"{tmp_path}/checkpoints").folders) == [2, 3]
    assert (
        store.load_model(spark, f"{tmp_path}/other/checkpoints").path == other_run.path
    )
    final_model = store.load_model(spark, str(tmp_path))
    assert dict(zip(final_model.labels, final_model.biases, strict=True)) == {
        row.label: row.bias for row in history[-18:]
    }


@pytest.mark.parametrize("max_fetched", [10**9, 0])
def test_partition_sums_with_one_and_two_level_aggregation(spark, max_fetched):
    def count_occurrences(batches):
        return sum(
            (np.bincount(batch["id"], minlength=20_000) for batch in batches),
            np.zeros(20_000),
        )

    ids_df = spark.range(0, 20_000, 2).union(spark.range(0, 20_000, 3)).repartition(5)
    expected = [(number % 2 == 0) + (number % 3 == 0) for number in range(20_000)]
    assert (
        sum_over_partitions(ids_df, 5, 20_000, count_occurrences, max_fetched).tolist()
        == expected
    )


def test_partition_sum_is_exact_and_collects_single_vector(spark, fetched_bytes):
    num_partitions, size = 8, 400_000

    def make_vector(seed):
        return np.random.default_rng(seed).normal(size=size).clip(0)

    def sum_partition(batches):
        return sum(
            make_vector(seed) for batch in batches for seed in batch["id"].to_pylist()
        )

    total = sum_over_partitions(
        spark.range(num_partitions, numPartitions=num_partitions),
        num_partitions,
        size,
        sum_partition,
    )
    assert np.array_equal(total, sum(map(make_vector, range(num_partitions))))
    assert 0 < sum(fetched_bytes) < 1.05 * total.nbytes


def test_large_vocabulary_gradient_stays_on_executors(spark, fetched_bytes):
    weights_df = spark.range(120_000).selectExpr(
        "string(id) AS token", "array_repeat(0D, 18) AS weights"
    )
    examples_df = spark.range(4).selectExpr(
        "id entry_id", "array(string(id)) tokens", "array_repeat(1, 18) truth"
    )
    with weight_space(
        examples_df, 4, 18, weights_df, max_broadcast_weights=10**9
    ) as (space, initial_weights):
        fetched_bytes.clear()
        gradient = space.loss_and_gradient(initial_weights, np.zeros(18))
        assert gradient.loss == pytest.approx([np.log(2)] * 18)
        assert space.inner_products([gradient.weights])[0, 0] == pytest.approx(
            [4 * (0.5 / 4) ** 2] * 18
        )
        assert not fetched_bytes and gradient.weights.nbytes < 1000


@pytest.mark.parametrize("max_fetched", [10**9, 0])
def test_all_zero_partitions_sum_to_zero(spark, max_fetched):
    total = sum_over_partitions(
        spark.range(3, numPartitions=3),
        3,
        20_000,
        lambda _: np.zeros(20_000),
        max_fetched,
    )
    assert total.tolist() == [0] * 20_000
