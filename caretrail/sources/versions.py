"""Atomic, versioned output.

Nothing is ever overwritten. Each run writes a new numbered directory and commits it with a ``_SUCCESS`` marker
as its last step, and readers see only committed versions. A failed run leaves the previous version current,
and a rerun supersedes it without duplicating rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from caretrail.session import run_concurrently
from caretrail.sources.folders import Folder
from caretrail.sources.scratch import create_scratch_dir
from caretrail.sources.tables import read_parquet, store_parquet

SUCCESS_MARKER = "_SUCCESS"
_VERSION_DIGITS = 8


def version_number(path: str) -> int:
    """Parse the version number from a path."""
    return int(re.findall(rf"(?:^|/)v(\d{{{_VERSION_DIGITS}}})", path)[-1])


def _build_later_versions_glob(names: list[str]) -> str:
    """Build a glob matching versions after the last of ``names``: those whose first differing digit is higher."""
    digits = f"{version_number(names[-1]) if names else 0:0{_VERSION_DIGITS}d}"
    patterns = [
        f"{digits[:i]}[{int(digit) + 1}-9]" + "[0-9]" * (_VERSION_DIGITS - i - 1)
        for i, digit in enumerate(digits)
        if digit != "9"
    ]
    return "v{" + ",".join(patterns) + "}*"


class VersionedOutput:
    """An output versioned as ``<output_dir>/<name>/v00000001`` and so on. Supports one writer at a time.

    Without an ``output_dir``, versions go to a scratch directory that lasts as long as the application. Committed
    versions are immutable, so their listings are cached and micro-batches don't rescan all earlier versions.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None, name: str):
        self.spark = spark
        self._folder = Folder(
            spark, f"{output_dir or create_scratch_dir(spark)}/{name}"
        )
        self.path = self._folder.path
        self._known: list[str] = []
        self._known_parts: dict[str, tuple[int, list[str]]] = {}

    @contextmanager
    def publish(self, label: str | None = None) -> Iterator[str]:
        """Yield a new version directory to write to, and commit it only if the block exits without an error."""
        last_committed = self._complete()[-1:]
        existing = last_committed + self._folder.glob(
            _build_later_versions_glob(last_committed)
        )
        next_version = version_number(existing[-1]) + 1 if existing else 1
        name = f"v{next_version:0{_VERSION_DIGITS}d}" + (f"-{label}" if label else "")
        self._folder.make(name)
        yield f"{self.path}/{name}"
        self._folder.touch(f"{name}/{SUCCESS_MARKER}")

    def published(self, part: str | None = None, as_of: int | None = None) -> list[str]:
        """List committed version paths, oldest first. With ``part``, list that subdirectory wherever it exists.

        ``as_of`` must be a committed version number; all later versions are excluded.
        """
        names = self._parts(part) if part else self._complete()
        if as_of is not None:
            if as_of not in map(version_number, self._complete()):
                raise FileNotFoundError(f"{self.path} has no complete version {as_of}")
            names = [name for name in names if version_number(name) <= as_of]
        return [f"{self.path}/{name}" for name in names]

    def has(self, label: str) -> bool:
        """Return whether a version with this label is committed, so a retried step can be skipped."""
        return any(name.partition("-")[2] == label for name in self._complete())

    def latest(self) -> str:
        """Return the path of the latest committed version."""
        versions = self.published()
        if not versions:
            raise FileNotFoundError(f"{self.path} has no complete version")
        return versions[-1]

    def read_all(self, part: str, schema: StructType | str) -> DataFrame:
        """Read the Parquet data in ``part`` across all committed versions, for append-only outputs."""
        return read_parquet(self.spark, schema, *self.published(part))

    def _complete(self) -> list[str]:
        cached = self._known
        self._known = cached + [
            marker.split("/")[0]
            for marker in self._folder.glob(
                f"{_build_later_versions_glob(cached)}/{SUCCESS_MARKER}"
            )
        ]
        return self._known

    def _parts(self, part: str) -> list[str]:
        committed = self._complete()
        n_scanned, names = self._known_parts.get(part, (0, []))
        if new_versions := set(committed[n_scanned:]):
            matches = self._folder.glob(
                f"{_build_later_versions_glob(committed[:n_scanned])}/{part}"
            )
            names = names + [
                name for name in matches if name.split("/")[0] in new_versions
            ]
            self._known_parts[part] = len(committed), names
        return names


def publish_table(
    df: DataFrame,
    output_dir: str | None,
    name: str,
    quarantine: DataFrame | None = None,
) -> DataFrame:
    """Write ``df`` and any quarantined rows as the next version of a Parquet table, and read ``df`` back."""
    with VersionedOutput(df.sparkSession, output_dir, name).publish() as version_dir:
        parts = (
            {"rows": df}
            if quarantine is None
            else {"rows": df, "quarantine": quarantine}
        )
        writes = [
            partial(store_parquet, part_df, f"{version_dir}/{part}")
            for part, part_df in parts.items()
        ]
        return run_concurrently(df.sparkSession, *writes)[0]
