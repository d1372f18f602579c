"""Streaming jobs that track the earliest event per key and correct it for late-arriving data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from geomarts.audience.campaigns import (
    valid_campaign_geofences,
    match_campaign_geofences,
    get_user_locations,
)
from geomarts.functions.events import actor_id, event_time
from geomarts.marts.events import with_nearest_city
from geomarts.operators.ranking import first_per_group
from geomarts.sources.inputs import read_campaigns, read_gazetteer
from geomarts.sources.schemas import DATE, LONG, TEXT, TIME, columns
from geomarts.sources.scratch import materialize
from geomarts.sources.tables import Table
from geomarts.streaming.source import StageStream


def registrations_table(spark: SparkSession, path: str) -> Table:
    """Return the table of users' first events, bucketed so a batch reads only affected buckets."""
    schema = columns(user_id=LONG, event_id=LONG, reg_date=DATE, city=TEXT)
    return Table(spark, path, schema, ("user_id",), by_user=True)


def campaign_entries_table(spark: SparkSession, path: str) -> Table:
    """Return the table of users' first daily events per campaign geofence, partitioned by date."""
    schema = columns(campaign_id=LONG, user_id=LONG, date=DATE, event_id=LONG, ts=TIME)
    return Table(spark, path, schema, ("campaign_id", "user_id", "date"), "date")


def _upsert_earliest(
    table: Table, incoming_df: DataFrame, order_by: Sequence[str]
) -> None:
    """Upsert incoming rows whose key is new or that sort before the existing row for that key."""
    key = list(table.key)
    row_struct = F.struct(*table.schema.names)
    existing_df = table.read(table.partitions_of(incoming_df))
    joined_df = incoming_df.select(*key, row_struct.alias("new")).join(
        existing_df.select(*key, row_struct.alias("old")), key, "left"
    )
    new_sort_key, old_sort_key = (
        F.struct(*(f"{side}.{name}" for name in order_by)) for side in ("new", "old")
    )
    table.apply(
        materialize(
            joined_df.filter(F.col("old").isNull() | (new_sort_key < old_sort_key))
        )
    )


def stream_registrations(
    stream: StageStream, gazetteer_path: str, output_path: str
) -> StreamingQuery:
    """Upsert each user's earliest event, by date and then id, with its city if it has coordinates."""
    gazetteer = read_gazetteer(stream.spark, gazetteer_path)
    table = registrations_table(stream.spark, output_path)
    order_by = ["reg_date", "event_id"]
    table.create_if_absent()
    events = stream.rows().select(
        actor_id().alias("user_id"),
        "event_id",
        F.col("date").alias("reg_date"),
        "lat",
        "lon",
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        first_events = first_per_group(batch_df, table.key, order_by)
        incoming_df = materialize(
            with_nearest_city(first_events, gazetteer).select(*table.schema.names)
        )
        _upsert_earliest(table, incoming_df, order_by)

    return stream.start(events.dropna(subset="user_id"), process_batch)


def stream_campaign_entries(
    stream: StageStream, campaigns_path: str, output_path: str
) -> StreamingQuery:
    """Upsert the earliest event inside each active campaign's geofence, per user and date."""
    geofences = valid_campaign_geofences(read_campaigns(stream.spark, campaigns_path))
    table = campaign_entries_table(stream.spark, output_path)
    order_by = ["ts", "event_id"]
    table.create_if_absent()
    locations = get_user_locations(stream.rows(), event_time().alias("ts")).dropna(
        subset="ts"
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        matches = match_campaign_geofences(batch_df, geofences).select(
            *table.schema.names
        )
        incoming_df = materialize(first_per_group(matches, table.key, order_by))
        _upsert_earliest(table, incoming_df, order_by)

    return stream.start(locations, process_batch)
