"""Audience and reach of geofenced advertising campaigns."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geomarts.functions.events import actor_id
from geomarts.functions.geo import has_valid_coordinates
from geomarts.marts.users import HOME_DAYS, home_city, last_position, user_activity
from geomarts.operators.proximity import circle_join


def valid_campaign_geofences(campaigns: DataFrame) -> DataFrame:
    """Return the campaigns with valid centre coordinates and a positive radius."""
    has_valid_radius = (F.col("radius_km") > 0) & ~F.isnan("radius_km")
    geofences = campaigns.filter(has_valid_coordinates() & has_valid_radius).drop(
        "title"
    )
    return geofences.withColumnsRenamed({"lat": "centre_lat", "lon": "centre_lon"})


def is_active_on(day: Column) -> Column:
    """Check whether a campaign is active on `day`. A null start or end date is unbounded."""
    return day.between(F.coalesce("start_date", day), F.coalesce("end_date", day))


def get_user_locations(events: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return the user, location and `date` of events with valid coordinates and an actor."""
    return events.filter(has_valid_coordinates() & actor_id().isNotNull()).select(
        "event_id", actor_id().alias("user_id"), "lat", "lon", "date", *extra_cols
    )


def match_campaign_geofences(locations: DataFrame, geofences: DataFrame) -> DataFrame:
    """Join each user location to every geofence that contains it and is active on its date."""
    return circle_join(locations, geofences).filter(is_active_on(F.col("date")))


def campaign_audience(
    events_city: DataFrame, campaigns: DataFrame, day: date, home_days: int = HOME_DAYS
) -> DataFrame:
    """Return the users whose last position is in the geofence of each campaign active on `day`.

    `is_visitor` flags users who are outside their home city, and is null if they have none.
    """
    home_cities = home_city(user_activity(events_city), home_days)
    users = last_position(events_city).join(home_cities, "user_id", "left")
    geofences = valid_campaign_geofences(campaigns).filter(
        is_active_on(F.lit(day).cast("date"))
    )
    is_visitor = (F.col("home_city") != F.col("city")).alias("is_visitor")
    return circle_join(users, geofences).select(
        "campaign_id", "user_id", "km", is_visitor
    )


def daily_reach(stage: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Count events, users and cumulative distinct users per campaign geofence and day."""
    user_days = (
        match_campaign_geofences(
            get_user_locations(stage), valid_campaign_geofences(campaigns)
        )
        .groupBy("campaign_id", "user_id", "date")
        .agg(F.count_distinct("event_id").alias("events"))
    )
    first_date = F.min("date").over(Window.partitionBy("campaign_id", "user_id"))
    reach = F.sum("newcomers").over(Window.partitionBy("campaign_id").orderBy("date"))
    return (
        user_days.withColumn("is_new", F.col("date") == first_date)
        .groupBy("campaign_id", "date")
        .agg(
            F.sum("events").alias("events"),
            F.count("*").alias("users"),
            F.count_if("is_new").alias("newcomers"),
        )
        .select("campaign_id", "date", "events", "users", reach.alias("reach"))
    )
