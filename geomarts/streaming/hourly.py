"""Streaming hourly event counts per city."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from geomarts.functions.clock import day_of, hour_of, month_of
from geomarts.functions.events import EVENT_TYPES, count_event_type, with_actor_and_time
from geomarts.functions.geo import has_valid_coordinates
from geomarts.marts.events import with_nearest_city
from geomarts.sources.inputs import read_gazetteer
from geomarts.sources.schemas import DATE, LONG, TEXT, TIME, columns
from geomarts.sources.scratch import materialize
from geomarts.sources.tables import Table
from geomarts.streaming.source import StageStream

COUNT_COLUMNS = ("events", *(f"{name}s" for name in EVENT_TYPES))


def hourly_counts_table(spark: SparkSession, path: str) -> Table:
    """Return the table of counts per city and hour, partitioned by month.

    `batch` is the ID of the last micro-batch that updated the row.
    """
    count_fields = dict.fromkeys(COUNT_COLUMNS, LONG)
    schema = columns(city=TEXT, hour_start=TIME, **count_fields, batch=LONG, month=DATE)
    return Table(spark, path, schema, ("city", "hour_start"), "month")


def _seen_records_table(counts_table: Table) -> Table:
    """Return the state table of counted event IDs and their batch IDs, partitioned by date."""
    schema = columns(event_id=LONG, batch=LONG, date=DATE)
    return Table(
        counts_table.spark,
        f"{counts_table.path}/_state/seen",
        schema,
        ("event_id",),
        "date",
    )


def _count_by_hour(events: DataFrame, gazetteer: DataFrame) -> DataFrame:
    return (
        with_nearest_city(events, gazetteer)
        .dropna(subset="city")
        .groupBy("city", hour_of("ts").alias("hour_start"))
        .agg(
            F.count("*").alias("events"),
            *(count_event_type(t).alias(f"{t}s") for t in EVENT_TYPES),
        )
        .withColumn("month", month_of(day_of("hour_start")))
    )


def _merge_counts_idempotently(table: Table, counts: DataFrame, batch_id: int) -> None:
    """Add a micro-batch's counts to the table, skipping rows an interrupted run already updated."""
    key_columns = list(table.key)
    row_struct = F.struct(*table.schema.names)
    existing = table.read(table.partitions_of(counts)).select(
        *key_columns, row_struct.alias("old")
    )
    totals = {name: F.col(name) + F.zeroifnull(f"old.{name}") for name in COUNT_COLUMNS}
    changes = (
        counts.join(existing, key_columns, "left")
        .filter(F.col("old").isNull() | (F.col("old.batch") < batch_id))
        .withColumns({**totals, "batch": F.lit(batch_id).cast("long")})
        .select("old", row_struct.alias("new"))
    )
    table.apply(materialize(changes))


def stream_city_hourly_activity(
    stream: StageStream, gazetteer_path: str, output_path: str
) -> StreamingQuery:
    """Count geolocated events per city and UTC hour.

    Each `event_id` is counted once, however late it arrives, without using Spark's state store.
    Duplicates share the same date, so each micro-batch reads only the matching date partitions of
    the seen IDs. The output table is tied to its checkpoint: to restart from scratch, use a new
    path for both.
    """
    gazetteer = read_gazetteer(stream.spark, gazetteer_path)
    counts_table = hourly_counts_table(stream.spark, output_path)
    counts_table.create_if_absent()
    seen_table = _seen_records_table(counts_table)
    seen_table.create_if_absent()
    events = (
        with_actor_and_time(stream.rows().filter(has_valid_coordinates()))
        .select("event_id", "event_type", "lat", "lon", "ts", "date")
        .dropna(subset="ts")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Ignore IDs written by this same batch so that a retry produces the same counts.
        seen_ids = seen_table.read(seen_table.partitions_of(batch_df)).filter(
            F.col("batch") < batch_id
        )
        new_events = materialize(
            batch_df.distinct().join(seen_ids, "event_id", "left_anti")
        )
        _merge_counts_idempotently(
            counts_table, materialize(_count_by_hour(new_events, gazetteer)), batch_id
        )
        seen_table.append(new_events.withColumn("batch", F.lit(batch_id).cast("long")))

    return stream.start(events, process_batch)
