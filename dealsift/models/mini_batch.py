"""Training a network across the cluster in one pass over the data per epoch.

The examples are dealt at random into shards. In an epoch each shard runs mini-batch AdaGrad from the common
parameters, and the results are averaged: the iterative parameter mixing of McDonald, Hall and Mann (2010). Shards and
their order follow from the keys, the seed and the number of shards alone. So a task that is run again, or another
cluster with other settings, learns the same.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dealsift.frames import aggregate, with_global_aggregates
from dealsift.functions.arrow import make_arrow_udf, to_matrix
from dealsift.functions.numeric import vector_sum
from dealsift.functions.sql import quoted
from dealsift.models.base import prior_logits
from dealsift.models.network_model import NetworkModel
from dealsift.models.networks import Network, Parameters
from dealsift.models.partition_sums import sum_over_partitions
from dealsift.operators import metrics
from dealsift.operators.splitting import SEED, Split

# AdaGrad starts from this sum of squared gradients, which keeps the first steps on rare tokens small.
_INITIAL_ACCUMULATOR_VALUE = 0.01
# A shard is streamed, and its examples are reshuffled in each epoch within blocks of about this many.
_SHUFFLE_BUFFER_SIZE = 10_000


@dataclass(frozen=True)
class TrainingSettings:
    """How to train. `seed` orders the examples within an epoch.

    The rate rises over each shard's first `warmup_steps` batches and falls linearly to 0 by the end.
    """

    learning_rate: float = 0.7
    batch_size: int = 32
    epochs: int = 3
    weight_decay: float = 0.0001
    warmup_steps: int = 0
    seed: int = SEED

    def __post_init__(self) -> None:
        if (
            min(self.learning_rate, self.batch_size, self.epochs) <= 0
            or min(self.weight_decay, self.warmup_steps) < 0
        ):
            raise ValueError(f"Invalid training settings: {self}")

    def rate_at(self, step: int, total_steps: int) -> float:
        """The learning rate of a batch, counted from 0."""
        return (
            self.learning_rate
            * min((step + 1) / (self.warmup_steps + 1), 1.0)
            * max(1 - step / total_steps, 0.0)
        )


@dataclass(frozen=True)
class TrainingSet:
    """Encoded examples (split, inputs, truth) in cached shards, with the positives per split and label."""

    network: Network
    labels: tuple[str, ...]
    shards: DataFrame
    shard_count: int
    train_rows: int
    positives: dict[str, list[int]]

    def untrained_model(self, name: str) -> NetworkModel:
        """A model that knows of the labels only how common they are."""
        parameters = self.network.initial_parameters(
            prior_logits(self.positives["train"], self.train_rows)
        )
        return NetworkModel(name, self.labels, self.network, parameters)


@dataclass(frozen=True)
class Epoch:
    """The model after an epoch, with its validation metrics overall and per label."""

    number: int
    model: NetworkModel
    overall: dict[str, float]
    per_label: list[dict[str, Any]]

    @property
    def score(self) -> float:
        """Macro F1 at the precision at which models are compared."""
        return round(self.overall["macro_f1"], metrics.COMPARISON_DECIMALS)


@contextmanager
def training_set(
    split: Split,
    key: str,
    text: str,
    labels: Sequence[str],
    network: Network,
    shard_count: int = 0,
) -> Iterator[TrainingSet]:
    """Encode the labelled rows once and keep them cached during the block. Only the encoded form is shuffled."""
    # By default, the shards' number and size both grow with the root of the data: 7 for 10,000 rows, 6,250 for 10**10.
    shard_count = shard_count or max(math.ceil(math.sqrt(split.train_rows) / 16), 1)
    encoded = split.rows.filter("split != 'unlabelled'").withColumn(
        "inputs", make_arrow_udf(network.encode, "array<int>")(quoted(text))
    )
    dealt = encoded.selectExpr(
        f"xxhash64('shard', {quoted(key)}) AS draw", "split", "inputs", "truth"
    )
    shards = (
        dealt.repartition(shard_count, "draw")
        .sortWithinPartitions("split", "draw")
        .drop("draw")
        .persist()
    )
    try:
        positives = {"train": [0] * len(labels), "validation": [0] * len(labels)}
        positives.update(
            aggregate(
                shards, ["split"], positives=vector_sum("truth", len(labels))
            ).take(len(positives))
        )
        yield TrainingSet(
            network, tuple(labels), shards, shard_count, split.train_rows, positives
        )
    finally:
        shards.unpersist()


def train_epochs(
    data: TrainingSet, model: NetworkModel, settings: TrainingSettings
) -> Iterator[Epoch]:
    """Train on from `model` and judge the result on the validation rows after every epoch."""
    for number in range(1, settings.epochs + 1):
        if data.train_rows:
            model = replace(
                model,
                parameters=_train_and_average_shards(data, model, settings, number),
            )
        scored = model.with_logits(
            data.shards.filter("split = 'validation'"), "inputs", encoded=True
        )
        counts = metrics.confusion_counts(
            scored, [], data.labels, label_log_loss=metrics.LOG_LOSS
        )
        measures = {**metrics.MACRO_METRICS, "log_loss": "avg(label_log_loss)"}
        rows = (
            with_global_aggregates(metrics.with_label_metrics(counts), **measures)
            .drop("all_right")
            .take(len(data.labels))
        )
        overall = {name: rows[0][name] if rows else 0 for name in measures}
        per_label = [
            {name: value for name, value in row.asDict().items() if name not in overall}
            for row in rows
        ]
        yield Epoch(
            number,
            model,
            overall,
            sorted(per_label, key=lambda line: data.labels.index(line["label"])),
        )


def _train_and_average_shards(
    data: TrainingSet, model: NetworkModel, settings: TrainingSettings, epoch: int
) -> Parameters:
    """The parameters after one epoch: every shard's change, weighted by its rows."""
    steps = math.ceil(data.train_rows / data.shard_count / settings.batch_size)
    shard_pass = _ShardTrainer(model.network, settings, epoch, steps)
    shared = data.shards.sparkSession.sparkContext.broadcast(model.parameters)
    try:
        total = sum_over_partitions(
            data.shards.filter("split = 'train'").drop("split"),
            data.shard_count,
            model.size,
            lambda batches: shard_pass.weighted_change(shared.value, batches),
        )
    finally:
        shared.destroy()
    ends = np.cumsum([values.size for values in model.parameters.values()])
    changes = np.split((total / data.train_rows).astype(np.float32), ends[:-1])
    return {
        name: values + change.reshape(values.shape)
        for (name, values), change in zip(
            model.parameters.items(), changes, strict=True
        )
    }


@dataclass(frozen=True)
class _ShardTrainer:
    """What one task does in one epoch."""

    network: Network
    settings: TrainingSettings
    epoch: int
    steps_per_epoch: int

    def weighted_change(
        self, start: Parameters, batches: Iterator[pa.RecordBatch]
    ) -> np.ndarray:
        """How far the shard moves the parameters, flattened and multiplied by its number of rows."""
        parameters = {name: values.copy() for name, values in start.items()}
        squares = {
            name: np.full_like(values, _INITIAL_ACCUMULATOR_VALUE)
            for name, values in start.items()
        }
        mini_batches = self._mini_batches(batches, len(start["biases"]))
        seen = 0
        for step, (inputs, truth) in enumerate(
            mini_batches, (self.epoch - 1) * self.steps_per_epoch
        ):
            rate = self.settings.rate_at(
                step, self.settings.epochs * self.steps_per_epoch
            )
            for name, (rows, summed) in self.network.gradients(
                parameters, inputs, truth
            ).items():
                gradient = summed / self.settings.batch_size
                squares[name][rows] = accumulated = squares[name][rows] + gradient**2
                decay = 0 if name == "biases" else rate * self.settings.weight_decay
                parameters[name][rows] = parameters[name][rows] * (
                    1 - decay
                ) - rate * gradient / np.sqrt(accumulated)
            seen += len(inputs)
        return seen * np.concatenate(
            [(parameters[name] - values).ravel() for name, values in start.items()]
        )

    def _mini_batches(
        self, batches: Iterator[pa.RecordBatch], labels: int
    ) -> Iterator[tuple[pa.Array, np.ndarray]]:
        random = np.random.default_rng([self.settings.seed, self.epoch])
        size = self.settings.batch_size
        for block in _rebatch(batches, size * math.ceil(_SHUFFLE_BUFFER_SIZE / size)):
            shuffled = block.take(random.permutation(len(block)))
            inputs = shuffled["inputs"]
            truth = to_matrix(shuffled["truth"], labels).astype(np.float32)
            for first in range(0, len(block), size):
                yield inputs[first : first + size], truth[first : first + size]


def _rebatch(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The same rows in blocks of `size` and a last shorter one, however the session cuts its Arrow batches."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += len(batch)
        while rows >= size:
            joined = pa.concat_batches(held)
            yield joined[:size]
            held, rows = [joined[size:]], rows - size
    if rows:
        yield pa.concat_batches(held)
