"""A model that broadcasts a network's learned parameters to score text without a shuffle."""

from __future__ import annotations

import io
from dataclasses import asdict, dataclass
from typing import Any, ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from dealsift.frames import evaluate_once
from dealsift.functions.arrow import make_arrow_udf, to_list_array
from dealsift.functions.sql import quoted
from dealsift.models.networks import ARCHITECTURES, Network, Parameters
from dealsift.sources import storage

# Networks are broadcast in full, so their parameter count is capped (128 MB).
MAX_PARAMETERS = 1 << 25


@dataclass(frozen=True)
class NetworkModel:
    """A network and its parameters. Size depends on the architecture, not the data, and is validated on creation."""

    kind: ClassVar[str] = "network"

    name: str
    labels: tuple[str, ...]
    network: Network
    parameters: Parameters
    path: str = ""

    def __post_init__(self) -> None:
        if self.size > MAX_PARAMETERS:
            raise ValueError(
                f"A network may have {MAX_PARAMETERS} parameters, but this one has {self.size}"
            )

    @property
    def size(self) -> int:
        """The number of parameters."""
        return sum(values.size for values in self.parameters.values())

    def with_logits(
        self, df: DataFrame, text_col: str, encoded: bool = False
    ) -> DataFrame:
        """Add a `logits` column from `text_col`, which holds raw text or, if `encoded` is set, network inputs."""
        network = self.network
        broadcast_params = df.sparkSession.sparkContext.broadcast(self.parameters)

        def network_logits(column: pa.Array) -> pa.Array:
            return to_list_array(
                network.logits(
                    broadcast_params.value,
                    column if encoded else network.encode(column),
                )
            )

        return evaluate_once(
            df, logits=make_arrow_udf(network_logits, "array<double>")(quoted(text_col))
        )

    def write(self, spark: SparkSession, folder: str) -> dict[str, Any]:
        """Write the parameters to `folder` and return the architecture name and text preprocessing settings."""
        buffer = io.BytesIO()
        np.savez_compressed(buffer, **self.parameters)
        storage.write_bytes(spark, f"{folder}/parameters.npz", buffer.getvalue())
        return {
            "architecture": type(self.network).__name__,
            "network": asdict(self.network),
        }

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        folder: str,
        name: str,
        labels: tuple[str, ...],
        settings: dict,
    ) -> NetworkModel:
        """Load a model saved by `write`."""
        network = ARCHITECTURES[settings["architecture"]](**settings["network"])
        parameters = dict(
            np.load(io.BytesIO(storage.read_bytes(spark, f"{folder}/parameters.npz")))
        )
        return cls(name, labels, network, parameters, folder)
