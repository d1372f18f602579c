"""Readers and schema validation for Parquet inputs."""

from collections.abc import Collection, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from geomarts.sources import schemas

_SAMPLING_BUCKETS = 1 << 40


class SchemaError(ValueError):
    """A table has a missing column, a type mismatch or an undeclared field."""


def check_schema(
    spark: SparkSession,
    path: str,
    schema: StructType,
    optional_columns: Collection[str] = (),
    open_structs: bool = False,
) -> None:
    """Validate a table's schema so that Spark does not silently fill declared columns with nulls.

    Undeclared struct fields are rejected unless `open_structs` is set: dropping them would make
    distinct events look like duplicates. Undeclared top-level columns do not affect event
    identity, so they are allowed.
    """

    def find_mismatches(
        expected: StructType, actual: StructType, prefix: str
    ) -> Iterator[str]:
        actual_types = {field.name: field.dataType for field in actual}
        for field in expected:
            name = prefix + field.name
            expected_type = field.dataType
            actual_type = actual_types.pop(
                field.name, expected_type if name in optional_columns else None
            )
            if actual_type is None:
                yield f"column {name} is missing"
            elif isinstance(expected_type, StructType) and isinstance(
                actual_type, StructType
            ):
                yield from find_mismatches(expected_type, actual_type, f"{name}.")
            elif expected_type.simpleString() != actual_type.simpleString():
                yield f"column {name} is {actual_type.simpleString()}, not {expected_type.simpleString()}"
        for name in actual_types if prefix and not open_structs else ():
            yield f"field {prefix}{name} is not declared (load_source_stage keeps such fields)"

    if errors := list(find_mismatches(schema, spark.read.parquet(path).schema, "")):
        raise SchemaError(f"{path}: {'; '.join(errors)}")


def fingerprint_files(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return a file count and metadata hash to detect added, removed or rewritten files."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    metadata_hash = F.xxhash64("path", "length", "modificationTime")
    return tuple(files.agg(F.count("*"), F.bit_xor(metadata_hash)).first())


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Validate a table against `schema` and read the declared columns."""
    check_schema(spark, path, schema)
    return spark.read.schema(schema).parquet(path)


def read_stage(
    spark: SparkSession, path: str, fraction: float = 1.0, seed: int = 0
) -> DataFrame:
    """Read staging events, sampling each row with probability `fraction`.

    Sampling hashes the seed, the event id and the row's index in its file. The same files therefore
    give the same sample on any cluster and after any task retry, without a shuffle.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must be between 0 and 1, not {fraction}")
    stage_df = read_parquet(spark, path, schemas.STAGE_SCHEMA)
    if fraction == 1:
        return stage_df
    bucket = F.pmod(
        F.xxhash64(F.lit(seed), "event_id", "_metadata.row_index"),
        F.lit(_SAMPLING_BUCKETS),
    )
    return stage_df.filter(bucket < int(fraction * _SAMPLING_BUCKETS))


def read_gazetteer(spark: SparkSession, path: str) -> DataFrame:
    """Read a gazetteer of cities or localities."""
    return read_parquet(spark, path, schemas.GAZETTEER_SCHEMA)


def read_campaigns(spark: SparkSession, path: str) -> DataFrame:
    """Read advertising campaigns, each targeting a circular geofence."""
    return read_parquet(spark, path, schemas.CAMPAIGNS_SCHEMA)


def read_users(spark: SparkSession, path: str) -> DataFrame:
    """Read the distinct, non-null values of `user_id` in a list of accounts."""
    return (
        read_parquet(spark, path, schemas.columns(user_id=schemas.LONG))
        .dropna()
        .distinct()
    )


@dataclass(frozen=True)
class Inputs:
    """A folder that holds the raw tables as `<name>.parquet`."""

    spark: SparkSession
    folder: str

    def path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"

    def events(self) -> DataFrame:
        """Read events from the staging layer."""
        return read_stage(self.spark, self.path("geo_events"))

    def delivery(self) -> DataFrame:
        """Read the next incremental batch of staging events."""
        return read_stage(self.spark, self.path("geo_events_delta"))

    def gazetteer(self, table_name: str = "geo_t") -> DataFrame:
        """Read the city gazetteer, its next snapshot (`geo_t_next`) or `geo_localities`."""
        return read_gazetteer(self.spark, self.path(table_name))

    def campaigns(self) -> DataFrame:
        """Read the advertising campaigns."""
        return read_campaigns(self.spark, self.path("ad_campaigns"))
