"""The suggestion mart: nearby users who share a channel and have never messaged each other."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geomarts.functions.events import is_direct_message
from geomarts.marts.users import last_position
from geomarts.operators.proximity import radius_join
from geomarts.operators.skew import lookup_join
from geomarts.sources import schemas
from geomarts.sources.scratch import materialize

# Maximum distance between the last positions of two suggested users.
RADIUS_KM = 1.0

PAIR_COLUMNS = ["user_left", "user_right"]


def canonical_pair(user_a: Column | str, user_b: Column | str) -> tuple[Column, Column]:
    """Order two user ids as `user_left` and `user_right`, with the lower id first."""
    return F.least(user_a, user_b).alias("user_left"), F.greatest(user_a, user_b).alias(
        "user_right"
    )


def user_channels(events: DataFrame) -> DataFrame:
    """Return each user's subscribed channels, with the earliest subscription as `first_date`."""
    user = F.col("event.user")
    channel = F.col("event.subscription_channel")
    return (
        events.filter((F.col("event_type") == "subscription") & user.isNotNull())
        .filter(channel.isNotNull())
        .groupBy(user.alias("user_id"), channel.alias("channel_id"))
        .agg(F.min("date").alias("first_date"))
    )


def contacted_pairs(events: DataFrame) -> DataFrame:
    """Return the distinct user pairs with a direct message in either direction."""
    pair = canonical_pair("event.message_from", "event.message_to")
    return events.filter(is_direct_message()).select(*pair).distinct()


def channel_members(events_city: DataFrame, users: DataFrame) -> DataFrame:
    """Return the subscriptions of `users` with a last position, adding it and their `zone_id`."""
    profiles = users.select(
        "user_id", F.col("act_city").alias("zone_id"), "local_time"
    ).join(last_position(events_city).select("user_id", "lat", "lon"), "user_id")
    return lookup_join(
        user_channels(events_city).drop("first_date"), profiles, ["user_id"]
    )


def match_nearby_members(
    members: DataFrame,
    contacts: DataFrame,
    radius_km: float,
    other_members: DataFrame | None = None,
) -> DataFrame:
    """Find suggestions among materialized `channel_members`, and between them and `other_members`.

    Subscribers are joined within grid cells, which avoids a full self-join of a channel regardless
    of its size. One shuffle of the pairs serves both the aggregation and the `contacts` anti join.
    """
    user_cols = ("user_id", "lat", "lon", "local_time")
    probes = members.select(
        "zone_id",
        "channel_id",
        *(F.col(name).alias(f"other_{name}") for name in user_cols),
    )
    candidates = members.withColumn("seeks", F.lit(True))
    if other_members is not None:
        candidates = candidates.unionByName(
            other_members.withColumn("seeks", F.lit(False))
        )
    is_left = F.col("user_id") < F.col("other_user_id")
    left_time = F.when(is_left, F.col("local_time")).otherwise(
        F.col("other_local_time")
    )
    return (
        radius_join(candidates, probes, radius_km, on=["channel_id", "zone_id"])
        .filter(is_left | ~F.col("seeks"))
        .groupBy(*canonical_pair("user_id", "other_user_id"))
        .agg(
            F.min("zone_id").alias("zone_id"),
            F.min(left_time).alias("local_time"),
            F.min("km").alias("km"),
            F.count("*").alias("shared_channels"),
        )
        .join(contacts, PAIR_COLUMNS, "left_anti")
    )


def friend_suggestions(
    events_city: DataFrame, users: DataFrame, radius_km: float = RADIUS_KM
) -> DataFrame:
    """Return user pairs within `radius_km` who share a city and a channel but have never messaged.

    `users` holds the eligible users with their `act_city` and `local_time`. Each pair includes its
    `zone_id`, the left user's `local_time`, the distance `km` and the `shared_channels` count.
    """
    members = materialize(channel_members(events_city, users))
    return match_nearby_members(members, contacted_pairs(events_city), radius_km)


def suggestion_mart(suggestions: DataFrame, run_time: datetime) -> DataFrame:
    """Project suggestions to the mart schema, with `run_time` as the processing timestamp."""
    timestamped = suggestions.withColumn("processed_dttm", F.lit(run_time))
    return timestamped.select(*schemas.DM_REC_SYS_SCHEMA.names)
