"""Spark session configuration for the CLI. Library functions work with any session."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming and iterative jobs reuse more plans than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Recording the Python call site of every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
_ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

# Rows take about ten times their Parquet size in memory during a sort or aggregation.
MAX_BYTES_PER_TASK = 32 << 20


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value for jobs that run inside the block."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


@contextmanager
def bounded_reads(
    spark: SparkSession, most_merged: int = MAX_BYTES_PER_TASK
) -> Iterator[None]:
    """Cap input partitions of splittable files at `MAX_BYTES_PER_TASK` for jobs inside the block.

    Small shuffle partitions are coalesced up to at most `most_merged` bytes.
    """
    parse_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    split_size, advisory_size = (
        str(min(parse_bytes(spark.conf.get(key)), max_bytes))
        for key, max_bytes in (
            (_MAX_PARTITION_BYTES_KEY, MAX_BYTES_PER_TASK),
            (_ADVISORY_PARTITION_SIZE_KEY, most_merged),
        )
    )
    with setting(spark, _MAX_PARTITION_BYTES_KEY, split_size), setting(
        spark, _ADVISORY_PARTITION_SIZE_KEY, advisory_size
    ):
        yield


def _local_defaults(spark: SparkSession) -> dict[str, int]:
    """Return local-mode defaults: a task per core even for small tables, and no file-listing jobs."""
    return {
        "spark.sql.shuffle.partitions": spark.sparkContext.defaultParallelism,
        "spark.sql.files.openCostInBytes": 1 << 20,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": 1 << 17,
        "spark.sql.sources.parallelPartitionDiscovery.threshold": 10_000,
    }


def get_or_create_session(
    app_name: str, overrides: dict[str, str] | None = None
) -> SparkSession:
    """Return the active session or create one. Master and resources are left to `spark-submit`."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=DEFAULTS | (overrides or {}))
        .getOrCreate()
    )
    if is_local(spark):
        for key, value in _local_defaults(spark).items():
            spark.conf.set(key, spark.sparkContext.getConf().get(key, str(value)))
    return spark
