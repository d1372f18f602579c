"""Apply Python functions to Arrow data in slices bounded by byte size rather than row count."""

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from geomarts.session import is_local

MAX_SLICE_BYTES = 2 << 20


def add_library_to_worker_path(spark: SparkSession) -> None:
    """Add the driver's copy of the library to the workers' `PYTHONPATH` in local mode.

    On a cluster, the library must be installed or shipped with `--py-files`.
    """
    environment = spark.sparkContext.environment
    root = str(Path(__file__).parents[2])
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if is_local(spark) and root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


def iter_slices(batch: pa.Array | pa.RecordBatch) -> Iterator:
    """Yield slices in row order, each at most `MAX_SLICE_BYTES` unless it is a single row."""
    if batch.nbytes > MAX_SLICE_BYTES and len(batch) > 1:
        yield from iter_slices(batch[: len(batch) // 2])
        yield from iter_slices(batch[len(batch) // 2 :])
    elif len(batch):
        yield batch


def map_column(
    column: Column | str, function: Callable[[pa.Array], Sequence], result_type: str
) -> Column:
    """Apply `function` to column slices in an Arrow UDF. It must return one value per input row."""
    add_library_to_worker_path(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in iter_slices(batch):
                yield pa.array(function(batch_slice), arrow_type)

    # Mark as nondeterministic, or Spark may copy the UDF into a pushed-down filter and run it twice.
    return F.arrow_udf(map_batches, result_type).asNondeterministic()(column)


def map_texts(
    text: Column | str, function: Callable[[str], object], result_type: str
) -> Column:
    """Apply `function` to each value of a text column, treating nulls as empty strings."""
    return map_column(
        text,
        lambda texts: [function(value or "") for value in texts.to_pylist()],
        result_type,
    )


def map_rows(
    df: DataFrame, function: Callable[[pa.RecordBatch], Iterable], schema: str
) -> DataFrame:
    """Apply `function` to each record batch slice. It must return the columns of `schema`."""
    add_library_to_worker_path(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_slices(batch):
                yield pa.record_batch(list(function(batch_slice)), schema=arrow_schema)

    return df.mapInArrow(map_batches, schema)
