"""Individual mart transformations, exposed as queries over a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomarts.functions.clock import local_time
from geomarts.marts import regions, suggestions, users
from geomarts.marts.events import deduplicate_records, with_nearest_city
from geomarts.marts.views import Source, Views
from geomarts.sources.inputs import read_stage

# Fraction of stage rows sampled for a low-cost trial run.
SAMPLE_FRACTION = 0.05


def sample_events(spark: SparkSession, source: Source) -> DataFrame:
    """Return a deterministic 5% sample of the stage rows."""
    return read_stage(spark, Views(spark, source).path("geo_events"), SAMPLE_FRACTION)


def nearest_city(spark: SparkSession, source: Source) -> DataFrame:
    """Return the nearest gazetteer entry for each stage record, including re-sent events."""
    views = Views(spark, source)
    located = with_nearest_city(
        deduplicate_records(views.events(), "lat", "lon"), views.gazetteer()
    )
    return located.select("event_id", "city_id", "city", "timezone", "dist")


def nearest_locality(spark: SparkSession, source: Source) -> DataFrame:
    """Return the nearest suburb or village for each stage record, from a gazetteer of any size."""
    views = Views(spark, source)
    records = deduplicate_records(views.events(), "lat", "lon")
    return with_nearest_city(records, views.gazetteer("geo_localities")).select(
        "event_id",
        F.col("city_id").alias("locality_id"),
        F.col("city").alias("locality"),
        "dist",
    )


def user_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Return user activity with its city and its timestamp in both UTC and local time."""
    return (
        Views(spark, source)
        .activity()
        .withColumn("local_time", local_time("ts", "timezone"))
    )


def current_city(spark: SparkSession, source: Source) -> DataFrame:
    """Return the city and local time of each user's latest activity of any type."""
    return users.current_city(Views(spark, source).activity())


def home_city(spark: SparkSession, source: Source) -> DataFrame:
    """Return the home city of each user who has one."""
    return users.home_city(Views(spark, source).activity())


def travel_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return the cities each user has visited, in chronological order."""
    return users.travel_history(Views(spark, source).activity())


def last_position(spark: SparkSession, source: Source) -> DataFrame:
    """Return the location of each user's latest event."""
    return users.last_position(Views(spark, source).events_city())


def last_message_city(spark: SparkSession, source: Source) -> DataFrame:
    """Return the city of each user's latest geocoded message."""
    return regions.last_message_city(Views(spark, source).events_city())


def user_registrations(spark: SparkSession, source: Source) -> DataFrame:
    """Return each user's registration date and city."""
    return regions.user_registrations(Views(spark, source).events_city())


def user_channels(spark: SparkSession, source: Source) -> DataFrame:
    """Return each user's subscribed channels with the first subscription date."""
    return suggestions.user_channels(Views(spark, source).events())


def top_cities_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Return the top ten cities by messages, reactions and subscriptions."""
    return regions.top_cities_by_activity(Views(spark, source).region_mart())


def top_cities_registrations(spark: SparkSession, source: Source) -> DataFrame:
    """Return the top ten cities by registrations, per month and overall."""
    return regions.top_cities_by_registrations(Views(spark, source).region_mart())
