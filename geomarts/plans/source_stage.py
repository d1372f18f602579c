"""Load a stage table with its source schema, allowing for missing or extra fields."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geomarts.marts.events import best_copies, with_nearest_city
from geomarts.operators.skew import lookup_join
from geomarts.sources import schemas
from geomarts.sources.inputs import SchemaError, check_schema, read_gazetteer
from geomarts.sources.layout import (
    events_city_with_stored_schema,
    write_events_with_source_schema,
)
from geomarts.sources.scratch import materialize, scratch_scope
from geomarts.sources.tables import Table

_CITY_LOOKUP_COLUMNS = ["dist", "city", "timezone"]
_TIMESTAMP_FORMAT_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def _hash_of(column: str, seed: int = 0) -> Column:
    """Hash a struct. Unlike Spark's built-in hash, the result depends on which fields are null."""
    return F.xxhash64(F.lit(seed), F.to_json(column, _TIMESTAMP_FORMAT_OPTIONS))


def with_derived_ids(records: DataFrame) -> DataFrame:
    """Add a deterministic `event_id` by hashing the `event` struct.

    64-bit hashes can collide across billions of events. On a collision, all but one of the events
    fall back to a secondary hash.
    """
    hashed = records.withColumns(
        {"event_id": _hash_of("event"), "spare": _hash_of("event", 1)}
    )
    secondary_hash_ranges = hashed.groupBy("event_id").agg(
        F.min("spare").alias("least"), F.max("spare").alias("most")
    )
    collisions = materialize(secondary_hash_ranges.filter("least <> most").drop("most"))
    resolved_id = F.when(F.col("spare") > F.col("least"), F.col("spare")).otherwise(
        F.col("event_id")
    )
    joined = lookup_join(hashed, collisions, ["event_id"], "left")
    return joined.select(*records.columns, resolved_id.alias("event_id"))


def load_source_stage(
    spark: SparkSession,
    stage_path: str,
    gazetteer_path: str,
    events_city_path: str,
    derive_event_id: bool = False,
    allow_missing_message: bool = False,
) -> Table:
    """Build `events_city` from a stage table, passing its undeclared columns and fields through.

    Events are deduplicated on all their fields. The schema must include `event.message` unless
    `allow_missing_message` is set, and `event_id` unless `derive_event_id` is set. Distance ties
    between duplicates are broken by a content hash, so the result is independent of row order.

    The result supports marts, reports, compaction and deletion. Incremental loads and backfills
    reject a table with undeclared columns; reload it in full instead.
    """
    allow_missing = {
        "event_id": derive_event_id,
        "event.message": allow_missing_message,
    }
    optional_fields = [name for name, allowed in allow_missing.items() if allowed]
    check_schema(
        spark, stage_path, schemas.STAGE_SCHEMA, optional_fields, open_structs=True
    )
    stage = spark.read.parquet(stage_path, mergeSchema=True)
    if conflicts := sorted(
        set(_CITY_LOOKUP_COLUMNS) & {name.lower() for name in stage.columns}
    ):
        raise SchemaError(
            f"{stage_path}: the job would overwrite the columns {', '.join(conflicts)}"
        )

    attributes = stage.drop("event_id", "event")
    core_columns = [
        name for name in ("event_id", "event", "lat", "lon") if name in stage.columns
    ]
    records = stage.select(
        *core_columns, F.struct(*map(schemas.quoted, attributes.columns)).alias("rest")
    )
    with scratch_scope(spark):
        records_with_ids = (
            records if "event_id" in core_columns else with_derived_ids(records)
        )
        geocoded = with_nearest_city(
            records_with_ids, read_gazetteer(spark, gazetteer_path)
        )
        deduplicated = best_copies(
            geocoded.withColumn("content", _hash_of("rest")), "content"
        )
        passthrough_columns = (
            F.col("rest")[name].alias(name)
            for name in attributes.columns
            if name != "date"
        )
        events = deduplicated.select(
            "event_id",
            "event",
            *passthrough_columns,
            *_CITY_LOOKUP_COLUMNS,
            "rest.date",
        )
        write_events_with_source_schema(events, events_city_path)
    return events_city_with_stored_schema(spark, events_city_path)
