"""Input file discovery that includes hidden and empty files."""

from __future__ import annotations

import re
from collections.abc import Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from caretrail.sources import unpack
from caretrail.sources.folders import Folder
from caretrail.sources.versions import SUCCESS_MARKER


class Inbox:
    """The input files at ``path``, which is a directory or a single file, optionally restricted to ``names``.

    Unlike Spark's file listing, this includes empty and hidden files; only the ``_SUCCESS`` marker is excluded.
    Files in subdirectories such as ``extract=a`` are identified by their relative path. A CSV file or archive
    that can't be fully read raises an error, or is reported for quarantine if ``skip_damaged`` is set.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        names: Sequence[str] | None = None,
        skip_damaged: bool = False,
    ):
        self.spark = spark
        self.skip_damaged = skip_damaged
        location = Folder(spark, path)
        self.path = location.path
        self.folder = (
            location.path if location.exists() else location.path.rsplit("/", 1)[0]
        )
        if names is None:
            visible_uris = map(
                unquote, spark.read.format("binaryFile").load(path).inputFiles()
            )
            prefix_len = len(_strip_scheme_and_authority(self.folder)) + 1
            names = [
                *(
                    _strip_scheme_and_authority(uri)[prefix_len:]
                    for uri in visible_uris
                ),
                *location.files("[_.]*"),
            ]
        self.names = sorted(set(names) - {SUCCESS_MARKER})

    def listing(self) -> DataFrame:
        """Return one row per file with its ``file_name``, without opening any files."""
        return self.spark.createDataFrame(
            pa.table({"file_name": pa.array(self.names, pa.string())})
        )

    def visit(self, reader: unpack.Reader, columns: str) -> DataFrame:
        """Open the files in parallel tasks, apply ``reader`` to each and return the rows with their ``file_name``."""
        n_tasks = min(len(self.names), self.spark.sparkContext.defaultParallelism)
        return unpack.map_files(
            self.listing().repartition(max(n_tasks, 1)), self.folder, reader, columns
        )


def _strip_scheme_and_authority(path: str) -> str:
    return re.sub(r"\A[^/]*(//[^/]*)?", "", path)
