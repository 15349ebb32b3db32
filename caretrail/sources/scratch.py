"""Scratch storage in the cluster's shared checkpoint directory, where intermediate results survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from caretrail.sources.folders import Folder
from caretrail.sources.tables import store_parquet

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Directories created by create_scratch_dir in the innermost cleanup scope (a decorated function or a with block).
_scratch_dirs: ContextVar[list[str]] = ContextVar("scratch_folders")


def get_scratch_root(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="caretrail-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, prefix: str = "output") -> str:
    """Create an empty shared directory that lasts until the application or the enclosing cleanup scope ends."""
    path = Folder(spark, get_scratch_root(spark)).make_temporary(
        f"{prefix}-{uuid.uuid4().hex}"
    )
    _scratch_dirs.get([]).append(path)
    return path


def keeps_only_result(compute: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function that returns a materialized table to delete its other scratch directories on return."""

    @wraps(compute)
    def wrapper(*args: object, **kwargs: object) -> DataFrame:
        created_dirs: list[str] = []
        token = _scratch_dirs.set(created_dirs)
        try:
            result = compute(*args, **kwargs)
        finally:
            _scratch_dirs.reset(token)
        referenced_segments = {
            segment for file in result.inputFiles() for segment in file.split("/")
        }
        for path in created_dirs:
            if path.rsplit("/", 1)[1] in referenced_segments:
                _scratch_dirs.get([]).append(path)
            else:
                Folder(result.sparkSession, path).remove_temporary()
        return result

    return wrapper


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch directories on exit, so they don't accumulate in a long-running job."""
    created_dirs: list[str] = []
    token = _scratch_dirs.set(created_dirs)
    try:
        yield
    finally:
        _scratch_dirs.reset(token)
        for path in created_dirs:
            Folder(spark, path).remove_temporary()


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to a scratch Parquet table and read it back.

    This truncates the lineage, lets multiple consumers reuse the result, preserves column pruning, and gives the
    optimizer an actual size instead of an estimate.
    """
    return store_parquet(df, create_scratch_dir(df.sparkSession, "step") + "/rows")
