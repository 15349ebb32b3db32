"""Sets of extracts that are computed together but published separately for each owner."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from caretrail.functions.text import safe_directory_name
from caretrail.sources.extracts import store_extracts
from caretrail.sources.folders import Folder
from caretrail.sources.scratch import create_scratch_dir
from caretrail.sources.versions import VersionedOutput


class VersionedExtractStore:
    """Versioned extracts stored under ``<output_dir>/<name>/<owner>/v00000001/<extract>``.

    Each value of the ``owner`` column, such as a list name, is versioned independently, so publishing one owner doesn't
    affect the others. Publishing is atomic per owner: after an interruption, each has either all its old extracts or
    all its new ones. Jobs for different owners may run concurrently.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str | None, name: str, owner: str
    ):
        self.spark, self.owner = spark, owner
        self._root = Folder(spark, f"{output_dir or create_scratch_dir(spark)}/{name}")

    def latest(self, owner: str) -> str:
        """Return the directory of the owner's latest published version."""
        [subfolder] = (
            self.spark.range(1, numPartitions=1)
            .select(safe_directory_name(lit(owner)))
            .first()
        )
        return VersionedOutput(self.spark, self._root.path, subfolder).latest()

    @contextmanager
    def publish(
        self, owners: DataFrame, extracts: Mapping[str, DataFrame]
    ) -> Iterator[dict[str, DataFrame]]:
        """Stage each extract for all ``owners`` in one job, and yield DataFrames that read the staged files.

        The DataFrames are valid only within the context. On a successful exit, each owner's files are published as its
        next version. An owner with no rows in an extract gets a header-only file.
        """
        subfolder = safe_directory_name(self.owner)
        subfolders = sorted(
            name for (name,) in owners.select(subfolder).distinct().collect()
        )
        staging_dir = Folder(
            self.spark, self._root.make_temporary(f"pending.{uuid.uuid4().hex}")
        )
        try:
            yield store_extracts(
                extracts, staging_dir.path, split_by=subfolder, expected=subfolders
            )
            for name in subfolders:
                with VersionedOutput(
                    self.spark, self._root.path, name
                ).publish() as version_dir:
                    for extract in extracts:
                        staging_dir.hand_over(
                            f"{extract}/extract={name}", f"{version_dir}/{extract}"
                        )
        finally:
            staging_dir.remove_temporary()
