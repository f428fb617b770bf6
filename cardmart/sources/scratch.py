"""Intermediate results, kept in the shared folder that `spark.checkpoint.dir` names.

Unlike cached blocks, they outlive the loss of any executor. Each application works in a new subfolder of
its own, which goes away when the application ends.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from cardmart.session import is_local
from cardmart.sources.files import Files, escape_glob

# IDs and keys use a small alphabet but rarely repeat, so Snappy, which has no entropy coding, compresses them poorly.
TABLE_COMPRESSION = "zstd"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_application_folders: dict[str, str] = {}
_lock = Lock()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to the system temp folder in local mode only."""
    configured_folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_folder:
        return configured_folder
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path, cleaned up when the enclosing `scratch_scope` (or, without one, the application) exits."""
    return f"{_get_current_folder(spark)}/{prefix}-{uuid4().hex}"


def new_application_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that is retained until the application exits, even if requested inside a `scratch_scope`."""
    return f"{_get_application_folder(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch data written inside the `with` block when the block exits."""
    folder = Files(spark).temporary_folder(
        _get_current_folder(spark), f"scope-{uuid4().hex}"
    )
    token = _scope.set(folder.path)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write `df` to scratch storage and read it back, so that it is computed only once.

    This truncates the lineage and keeps non-deterministic values stable. Parquet also provides size statistics for
    join planning and allows column pruning.
    """
    path = new_scratch_path(df.sparkSession, "rows")
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))


def _get_current_folder(spark: SparkSession) -> str:
    return _scope.get() or _get_application_folder(spark)


def _get_application_folder(spark: SparkSession) -> str:
    application_id = spark.sparkContext.applicationId
    with _lock:
        if application_id not in _application_folders:
            folder = Files(spark).temporary_folder(
                get_checkpoint_folder(spark), f"cardmart-{uuid4().hex}"
            )
            folder.remove_on_exit()
            _application_folders[application_id] = folder.path
        return _application_folders[application_id]
