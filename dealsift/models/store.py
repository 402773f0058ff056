"""Model persistence, backed by versioned directories or the saved_models and model_weights tables."""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping
from dataclasses import replace
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from dealsift.models.base import LabelModel, ModelNotFoundError
from dealsift.models.network_model import NetworkModel
from dealsift.models.token_model import TokenModel
from dealsift.sources import storage
from dealsift.sources.tables import load_table
from dealsift.sources.versions import Versions
from dealsift.taxonomy import TICK_GROUPS

MODEL_CARD_FILE = "model.json"

_MODEL_TYPES = {
    model_type.kind: model_type for model_type in (TokenModel, NetworkModel)
}


def save_model(
    model: LabelModel,
    versions: Versions,
    training: Mapping[str, Any] | None = None,
    version: int | None = None,
) -> LabelModel:
    """Save a new model version with a model card of its label order, tick groups, settings and `training` metadata."""
    with versions.new(version) as folder:
        card = {
            "kind": model.kind,
            "name": model.name,
            "labels": model.labels,
            "tick_groups": {group: list(ticks) for group, ticks in TICK_GROUPS.items()},
            "settings": model.write(versions.spark, folder),
            "training": training or {},
        }
        storage.write_bytes(
            versions.spark,
            f"{folder}/{MODEL_CARD_FILE}",
            json.dumps(card, indent=2).encode(),
        )
    return replace(model, path=folder)


def has_model(spark: SparkSession, path: str) -> bool:
    """Return whether a fully saved model exists at `path`. Partial writes from interrupted saves are ignored."""
    return Versions(spark, path).latest is not None


def load_model_card(spark: SparkSession, path: str) -> dict[str, Any]:
    """Load the model card of the latest complete version at `path`, adding its directory under the `folder` key."""
    folder = Versions(spark, path).latest
    if folder is None:
        raise ModelNotFoundError(
            f"There is no complete model at {path}; train one first"
        )
    return {
        **json.loads(storage.read_bytes(spark, f"{folder}/{MODEL_CARD_FILE}")),
        "folder": folder,
    }


def load_model(spark: SparkSession, path: str) -> LabelModel:
    """Load the latest complete model at `path`. Label order and text settings come only from its model card."""
    card = load_model_card(spark, path)
    model_type = _MODEL_TYPES[card["kind"]]
    return model_type.read(
        spark, card["folder"], card["name"], tuple(card["labels"]), card["settings"]
    )


def load_registered_models(
    spark: SparkSession, data_dir: str, newest: int
) -> dict[int, TokenModel]:
    """Load up to `newest` of the latest models in `data_dir`, keyed by model_id in descending order."""
    return next(iter_model_batches(spark, data_dir, newest), {})


def iter_model_batches(
    spark: SparkSession, data_dir: str, batch_size: int
) -> Iterator[dict[int, TokenModel]]:
    """Yield all models in `data_dir` in batches of `batch_size`, keyed by model_id in descending order."""
    remaining_df, weights_df = (
        load_table(spark, data_dir, name) for name in ("saved_models", "model_weights")
    )
    while rows := remaining_df.orderBy(F.desc("model_id")).take(batch_size):
        yield {
            row.model_id: TokenModel(
                name=row.model_name,
                labels=tuple(row.label_names),
                biases=tuple(row.biases),
                weights=weights_df.filter(f"model_id = {row.model_id}").drop(
                    "model_id"
                ),
                path=row.model_path,
            )
            for row in rows
        }
        if len(rows) < batch_size:
            return
        remaining_df = remaining_df.filter(f"model_id < {rows[-1].model_id}")


def load_latest_model(spark: SparkSession, data_dir: str) -> TokenModel:
    """Load the model with the highest model_id in `data_dir`."""
    models = load_registered_models(spark, data_dir, newest=1)
    if not models:
        raise ModelNotFoundError(
            f"There is no saved model in {data_dir}; train one first"
        )
    return models[max(models)]
