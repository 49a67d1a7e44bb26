"""Scratch space in the cluster's shared checkpoint directory."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from paxlake.session import is_local
from paxlake.sources.filesystem import TemporaryFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def new_scratch_uri(spark: SparkSession, label: str) -> str:
    """Return a unique scratch URI that is accessible to all executors.

    Its contents are deleted when the enclosing :func:`scratch_scope` exits, or otherwise when the application ends.
    """
    return (
        f"{_scope_folder.get() or _get_application_folder(spark)}/{label}-{uuid4().hex}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in the block on exit, so long-running jobs do not accumulate them."""
    folder = TemporaryFolder(spark, _get_application_folder(spark))
    token = _scope_folder.set(folder.uri)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


def materialize(df: DataFrame, label: str = "rows") -> DataFrame:
    """Write a DataFrame to scratch space and read it back.

    This truncates its lineage in a way that survives executor loss. Unlike a checkpoint, it also preserves
    column pruning and gives Spark accurate size statistics for choosing broadcast joins.
    """
    uri = new_scratch_uri(df.sparkSession, label)
    df.write.parquet(uri)
    return df.sparkSession.read.schema(df.schema).parquet(uri)


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="paxlake-"))
    return sc.getCheckpointDir()


def _get_application_folder(spark: SparkSession) -> str:
    shared_dir = _get_shared_folder(spark)
    cache_key = (spark.sparkContext.applicationId, shared_dir)
    if cache_key not in _application_folders:
        _application_folders[cache_key] = TemporaryFolder(spark, shared_dir).uri
    return _application_folders[cache_key]
