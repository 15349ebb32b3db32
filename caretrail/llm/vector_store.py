"""Incrementally store embedding codes or cluster assignments together with the model that produced them.

Codes and cluster ids are only meaningful with their own codebooks or centroids, so the model is saved with the
first batch and applied unchanged to later ones. Each batch is published atomically.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import fields
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count, lit, struct, xxhash64

from caretrail.llm.centroids import Clustering
from caretrail.llm.vector_codes import Quantizer
from caretrail.llm.vectors import QuantizationGrid
from caretrail.operators.joins import join_lookup, bloom_prefilter
from caretrail.sources.scratch import materialize, short_lived_scratch
from caretrail.sources.versions import VersionedOutput, version_number

Model = TypeVar("Model", Quantizer, Clustering)


class VectorStore(Generic[Model]):
    """Versioned output ``name`` for a model type ``kind``. Versions append ``rows``; a new ``model`` resets them."""

    def __init__(
        self, spark: SparkSession, output_dir: str | None, name: str, kind: type[Model]
    ):
        self.spark, self.kind = spark, kind
        self.versions = VersionedOutput(spark, output_dir, name)

    def model(self) -> Model | None:
        """Load the current model, or return None if there is none or it was fitted on no vectors."""
        model_dirs = self.versions.published("model")
        model_row = (
            self.spark.read.parquet(model_dirs[-1]).first() if model_dirs else None
        )
        if model_row is None or not model_row.centres:
            return None
        centroids = np.array(model_row.centres, np.int64).reshape(model_row.shape)
        return self.kind(
            QuantizationGrid(model_row.dimensions, model_row.scale, model_row.column),
            centroids,
        )

    def rows(self) -> DataFrame:
        """Read the rows produced by the current model, each with its ``version`` and its vector's ``digest``."""
        model_dirs = self.versions.published("model")
        if not model_dirs:
            raise FileNotFoundError(f"{self.versions.path} has no complete version")
        model_version = version_number(model_dirs[-1])
        return self.spark.read.parquet(
            *[
                path
                for path in self.versions.published("rows")
                if version_number(path) >= model_version
            ]
        )

    def add(
        self,
        vectors: DataFrame,
        fit: Callable[[DataFrame], Model],
        transform: Callable[[DataFrame, Model], DataFrame],
        refit: bool = False,
    ) -> None:
        """Apply ``transform`` to the ``vec_id`` and ``embedding`` rows not already stored, and append the result.

        If there is no model or ``refit`` is set, a model is fitted on this batch, whose rows replace all earlier ones.
        Rows are matched on id (null-safe) and vector: replaying a batch adds nothing, an existing id with a new vector
        adds another row, and duplicates within a batch are all stored. Other columns are ignored.
        """
        vectors = vectors.select("vec_id", "embedding")
        model = None if refit else self.model()
        new_vectors = vectors.withColumn("digest", xxhash64("embedding"))
        with self.versions.publish() as version_dir, short_lived_scratch(self.spark):
            if model is None:
                model = fit(vectors)
                self._save(model, f"{version_dir}/model")
            else:
                new_vectors = self._unknown(new_vectors)
            rows = (
                transform(new_vectors, model)
                .drop("embedding")
                .withColumn("version", lit(version_number(version_dir)))
            )
            rows.write.parquet(f"{version_dir}/rows")

    def drift(self, loss_column: str) -> DataFrame:
        """Return ``n_vectors`` and ``mean_loss`` per batch. A rising mean loss indicates the model needs refitting."""
        return (
            self.rows()
            .groupBy("version")
            .agg(count("*").alias("n_vectors"), avg(loss_column).alias("mean_loss"))
        )

    def _unknown(self, batch: DataFrame) -> DataFrame:
        """Anti-join against stored rows, Bloom-filtered at the scan so a small batch doesn't shuffle a large store."""
        join_key = struct("vec_id", "digest").alias("key")
        existing_keys = materialize(
            bloom_prefilter(self.rows(), batch.select("vec_id"))
            .select(join_key)
            .distinct()
        )
        return join_lookup(
            batch.select("*", join_key), existing_keys, "key", "anti"
        ).drop("key")

    def _save(self, model: Model, path: str) -> None:
        grid, centroids = (getattr(model, field.name) for field in fields(model))
        model_row = vars(grid) | {
            "shape": centroids.shape,
            "centres": centroids.ravel(),
        }
        self.spark.createDataFrame(pa.Table.from_pylist([model_row])).write.parquet(
            path
        )
