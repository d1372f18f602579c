"""Paths, partitioning and primary keys of the four main tables."""

import json
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from geomarts.sources import schemas
from geomarts.sources.files import SharedPath
from geomarts.sources.inputs import SchemaError
from geomarts.sources.tables import Table


def events_city_table(spark: SparkSession, path: str) -> Table:
    """Return the table of events enriched with their city, partitioned by date."""
    return Table(
        spark, path, schemas.EVENTS_CITY_SCHEMA, ("event_id",), "date", bulky=True
    )


def write_events_with_source_schema(events: DataFrame, path: str) -> None:
    """Write `events_city` with the DataFrame's own schema, and record that schema in `_SCHEMA`."""
    table = replace(events_city_table(events.sparkSession, path), schema=events.schema)
    table.write(events)
    SharedPath(table.spark, f"{path}/_SCHEMA").write_text(events.schema.json())


def events_city_with_stored_schema(spark: SparkSession, path: str) -> Table:
    """Return `events_city` with the full schema it was loaded with, for jobs that rewrite rows."""
    table = events_city_table(spark, path)
    schema_file = SharedPath(spark, f"{path}/_SCHEMA")
    if not schema_file.exists():
        return table
    return replace(
        table, schema=StructType.fromJson(json.loads(schema_file.read_text()))
    )


def events_city_with_declared_schema(spark: SparkSession, path: str) -> Table:
    """Return `events_city`, requiring the declared schema, for jobs that would drop extra columns."""
    table = events_city_with_stored_schema(spark, path)
    if table.schema.simpleString() != schemas.EVENTS_CITY_SCHEMA.simpleString():
        raise SchemaError(
            f"{path} has its source's own columns; use load_source_stage to change it"
        )
    return table


def dm_user_table(spark: SparkSession, marts_path: str) -> Table:
    """Return the user mart, hash-bucketed by `user_id`."""
    return Table(
        spark,
        f"{marts_path}/dm_user",
        schemas.DM_USER_SCHEMA,
        ("user_id",),
        by_user=True,
    )


def dm_region_table(spark: SparkSession, marts_path: str) -> Table:
    """Return the region mart, partitioned by city. Its month/week grain keeps partitions small."""
    path = f"{marts_path}/dm_region"
    key = ("month", "week", "region_id")
    return Table(
        spark, path, schemas.DM_REGION_SCHEMA, key, "region_id", small_partitions=True
    )


def dm_rec_sys_table(spark: SparkSession, marts_path: str) -> Table:
    """Return the friend suggestions mart, partitioned by city."""
    key = ("user_left", "user_right")
    return Table(
        spark, f"{marts_path}/dm_rec_sys", schemas.DM_REC_SYS_SCHEMA, key, "zone_id"
    )


def stored_tables(
    spark: SparkSession, events_city_path: str, marts_path: str
) -> dict[str, Table]:
    """Return the four tables keyed by name, in dependency order."""
    return {
        "events_city": events_city_table(spark, events_city_path),
        "dm_user": dm_user_table(spark, marts_path),
        "dm_region": dm_region_table(spark, marts_path),
        "dm_rec_sys": dm_rec_sys_table(spark, marts_path),
    }
