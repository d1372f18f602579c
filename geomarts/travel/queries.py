"""Travel queries over a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from geomarts.marts.events import date_range
from geomarts.marts.views import Source, Views
from geomarts.sources.scratch import new_scratch_path
from geomarts.travel import flows, history, places


def city_stays(spark: SparkSession, source: Source) -> DataFrame:
    """Return each user's location history as timestamped city stays."""
    return history.build_city_stays(Views(spark, source).activity())


def home_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return every period in which a user lived in a city."""
    return history.build_home_history(Views(spark, source).activity())


def dm_user_snapshots(spark: SparkSession, source: Source) -> DataFrame:
    """Write and return user mart snapshots for every past Monday, partitioned by snapshot date."""
    views = Views(spark, source)
    table = history.snapshots_table(spark, new_scratch_path(spark, "snapshots"))
    table.write(
        history.build_user_snapshots(views.kept_activity, *date_range(views.events()))
    )
    return table.read()


def impossible_travel(spark: SparkSession, source: Source) -> DataFrame:
    """Find jumps of over 100 km at over 1000 km/h, which add false cities to travel histories."""
    return history.compute_position_deltas(Views(spark, source).events()).filter(
        history.is_impossible_travel()
    )


def fill_missing_city(spark: SparkSession, source: Source) -> DataFrame:
    """Impute the city of events without coordinates from the same user's previous 24 hours."""
    return history.fill_missing_city(Views(spark, source).events_city())


def travel_frequency(spark: SparkSession, source: Source) -> DataFrame:
    """Return trip frequency, days away and top destination for each user with a home city."""
    return flows.compute_travel_frequency(Views(spark, source).activity())


def user_trips(spark: SparkSession, source: Source) -> DataFrame:
    """Return each trip away from home with its first destination, stop count and return time."""
    return flows.build_user_trips(Views(spark, source).kept_activity)


def city_migration(spark: SparkSession, source: Source) -> DataFrame:
    """Count the residents that each city gains and loses per month."""
    return flows.compute_city_migration(Views(spark, source).activity())


def city_travel_flows(spark: SparkSession, source: Source) -> DataFrame:
    """Return the monthly origin-destination matrix of moves between cities."""
    return flows.compute_city_travel_flows(Views(spark, source).activity())


def top_destinations(spark: SparkSession, source: Source) -> DataFrame:
    """Return the top five destinations for each city's residents."""
    return flows.find_top_destinations(Views(spark, source).kept_activity)


def frequent_routes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the three-city routes taken by multiple users."""
    return flows.find_frequent_routes(Views(spark, source).activity())


def user_places(spark: SparkSession, source: Source) -> DataFrame:
    """Return the places that each user has visited on at least two days."""
    return places.user_places(Views(spark, source).events())
