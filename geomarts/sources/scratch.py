"""Intermediate results, kept in the shared folder that `spark.checkpoint.dir` names.

A written table survives the loss of any executor, cuts the lineage of iterative jobs and tells
the optimizer its true size.
"""

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from geomarts.session import bounded_reads, is_local, setting
from geomarts.sources.files import ManagedFolder

LOCAL_SCRATCH_ENV_VAR = "GEOMARTS_SCRATCH_DIR"

# Parquet compression codec for tables as large as the events table.
COMPACT_CODEC = "zstd"

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope: ContextVar[ManagedFolder | None] = ContextVar("scratch_scope", default=None)
_application_folders: dict[tuple[str, str], ManagedFolder] = {}


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, falling back to `GEOMARTS_SCRATCH_DIR` in local mode."""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not folder and is_local(spark):
        folder = os.environ.get(LOCAL_SCRATCH_ENV_VAR)
    if not folder:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
            f" (on one machine, {LOCAL_SCRATCH_ENV_VAR} will also do)"
        )
    return folder


def _get_application_folder(spark: SparkSession) -> ManagedFolder:
    parent = get_checkpoint_folder(spark)
    key = spark.sparkContext.applicationId, parent
    if key not in _application_folders:
        _application_folders[key] = ManagedFolder(spark, parent, "geomarts")
        _application_folders[key].remove_at_exit()
    return _application_folders[key]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path, cleaned up by the enclosing `scratch_scope` or at application exit."""
    return (
        f"{_scope.get() or _get_application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit. Use in jobs that write out their results."""
    folder = ManagedFolder(spark, get_checkpoint_folder(spark), "geomarts-job")
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def materialize(
    df: DataFrame, compression: str | None = None, dictionary: bool = True
) -> DataFrame:
    """Compute `df` once by writing it to a scratch table and reading it back.

    Upstream shuffle files are no longer needed after the write, so they are deleted immediately.
    Disable `dictionary` encoding to speed up writes of high-cardinality values such as hashes.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "rows")
    with setting(spark, _SHUFFLE_CLEANUP_KEY, "true"), bounded_reads(spark):
        writer = df.write.option("parquet.enable.dictionary", dictionary)
        writer.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)
