"""Frequently visited places, a more stable ad targeting signal than the last known position."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomarts.functions.clock import day_of
from geomarts.functions.events import with_actor_and_time
from geomarts.functions.geo import has_valid_coordinates
from geomarts.marts.events import deduplicate_records
from geomarts.operators.density import single_linkage_clusters
from geomarts.sources.scratch import materialize


def user_places(
    events: DataFrame, link_km: float = 0.2, min_days: int = 2
) -> DataFrame:
    """Return each user's places with events on at least `min_days` UTC days.

    A place is a single-linkage cluster of a user's geolocated, timestamped events, with links of
    at most `link_km`. The event with the lowest `event_id` provides its ID and coordinates.
    """
    valid_events = with_actor_and_time(events.filter(has_valid_coordinates())).dropna(
        subset=["user_id", "ts"]
    )
    positions = materialize(
        deduplicate_records(valid_events, "user_id", "ts", "lat", "lon")
    )
    return (
        single_linkage_clusters(positions, "user_id", link_km)
        .groupBy("user_id", "cluster")
        .agg(
            F.min("event_id").alias("place_id"),
            *(F.min_by(name, "event_id").alias(name) for name in ("lat", "lon")),
            F.count("*").alias("events"),
            F.count_distinct(day_of("ts")).alias("days"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
        .filter(F.col("days") >= min_days)
        .drop("cluster")
    )
