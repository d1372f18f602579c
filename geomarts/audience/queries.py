"""Audience queries over a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from geomarts.audience import campaigns, cities, engagement, sampling, sketches
from geomarts.marts.events import date_range
from geomarts.marts.regions import region_mart
from geomarts.marts.users import current_city, last_position, user_activity
from geomarts.marts.views import Source, Views
from geomarts.operators.density import density_clusters
from geomarts.sources.scratch import COMPACT_CODEC, materialize, new_scratch_path


def campaign_audience(spark: SparkSession, source: Source) -> DataFrame:
    """Return the users last seen in each campaign geofence active on the last day of the data."""
    views = Views(spark, source)
    _, last_date = date_range(views.events())
    return campaigns.campaign_audience(views.kept_events, views.campaigns(), last_date)


def campaign_daily_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Compute event counts, user counts and cumulative reach per campaign and day."""
    views = Views(spark, source)
    return campaigns.daily_reach(views.events(), views.campaigns())


def city_active_users(spark: SparkSession, source: Source) -> DataFrame:
    """Count exact daily, rolling 7-day and rolling 30-day active users per city."""
    return cities.active_users(Views(spark, source).events_city())


def city_residents_visitors(spark: SparkSession, source: Source) -> DataFrame:
    """Count residents, visitors and users with no known home city, per city and week."""
    return cities.residents_and_visitors(Views(spark, source).activity())


def local_hour_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate user activity by city, local weekday and local hour."""
    return cities.local_hour_activity(Views(spark, source).activity())


def city_weekly_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Compute week-on-week event growth and the running total of registered users per city."""
    return cities.weekly_growth(
        materialize(region_mart(Views(spark, source).events_city()))
    )


def activity_heatmap(spark: SparkSession, source: Source) -> DataFrame:
    """Count events and users on a map grid at three zoom levels."""
    return cities.heatmap(Views(spark, source).events())


def position_hotspots(spark: SparkSession, source: Source) -> DataFrame:
    """Find density-based clusters of users with at least four neighbours within a kilometre."""
    users = last_position(Views(spark, source).events_city()).select(
        "user_id", "lat", "lon"
    )
    clusters = density_clusters(
        materialize(users), "user_id", radius_km=1.0, min_neighbours=4
    )
    return clusters.withColumnRenamed("cluster_id", "hotspot_id")


def cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute weekly retention for cohorts defined by registration city and week."""
    return engagement.cohort_retention(Views(spark, source).kept_events)


def user_sessions(spark: SparkSession, source: Source) -> DataFrame:
    """Sessionize each user's events, splitting at gaps longer than 30 minutes."""
    return engagement.user_sessions(Views(spark, source).events())


def approx_city_audience(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct users per city and period from stored daily sketches."""
    table = sketches.daily_sketches_table(spark, new_scratch_path(spark, "audiences"))
    table.write(sketches.build_daily_sketches(Views(spark, source).events_city()))
    return sketches.estimate_audience_by_period(table.read())


def approx_city_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of users shared by each pair of cities."""
    return sketches.estimate_audience_overlap(
        sketches.build_daily_sketches(Views(spark, source).events_city())
    )


def sample_users_by_city(
    spark: SparkSession, source: Source, seed: int = 0
) -> DataFrame:
    """Sample one in 20 users per city and write their full histories to a sample table."""
    events = materialize(Views(spark, source).screened_events(), COMPACT_CODEC)
    users = materialize(current_city(user_activity(events)))
    return sampling.write_user_sample(
        events, users, new_scratch_path(spark, "sample"), seed=seed
    )
