"""Gazetteer coverage metrics and change impact analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomarts.functions.events import actor_id
from geomarts.functions.geo import distance_km, has_valid_coordinates
from geomarts.marts.events import deduplicate_records, with_nearest_city
from geomarts.operators.median import geometric_medians

# The quantiles reported for the distance from events to their city.
QUANTILES = {"p50_km": 0.5, "p90_km": 0.9, "p99_km": 0.99}


def compute_change_impact(
    stage: DataFrame, old_gazetteer: DataFrame, new_gazetteer: DataFrame
) -> DataFrame:
    """Count records and users whose city or time zone would change, per old and new city name."""
    records = stage.filter(has_valid_coordinates()).select(
        "event_id", actor_id().alias("user_id"), "lat", "lon"
    )
    for prefix, gazetteer in (("old", old_gazetteer), ("new", new_gazetteer)):
        city_columns = (
            F.col(name).alias(f"{prefix}_{name}") for name in ("city", "timezone")
        )
        records = with_nearest_city(records, gazetteer).select(
            *records.columns, *city_columns
        )

    timezone_changed = ~F.col("old_timezone").eqNullSafe(F.col("new_timezone"))
    return (
        records.filter(
            timezone_changed | ~F.col("old_city").eqNullSafe(F.col("new_city"))
        )
        .select(
            "event_id",
            "user_id",
            "old_city",
            "new_city",
            timezone_changed.alias("rezoned"),
        )
        .distinct()
        .groupBy("old_city", "new_city")
        .agg(
            F.count("*").alias("events"),
            F.count_distinct("user_id").alias("users"),
            F.count_if("rezoned").alias("timezone_changes"),
        )
    )


def compute_distance_quantiles(
    events_city: DataFrame, accuracy: int = 2_000
) -> DataFrame:
    """Estimate event-to-city distance quantiles; a long tail indicates a gap in the gazetteer.

    The quantiles come from mergeable sketches with a relative rank error of at most 1 / `accuracy`.
    """
    estimates = F.percentile_approx("dist", list(QUANTILES.values()), accuracy)
    quantile_columns = (
        F.col("estimates")[i].alias(name) for i, name in enumerate(QUANTILES)
    )
    return (
        events_city.dropna(subset="city")
        .groupBy("city")
        .agg(
            F.count("*").alias("events"),
            estimates.alias("estimates"),
            F.max("dist").alias("max_km"),
        )
        .select("city", "events", *quantile_columns, "max_km")
    )


def find_missing_cities(
    stage: DataFrame,
    gazetteer: DataFrame,
    localities: DataFrame,
    radius_km: float = 25.0,
) -> DataFrame:
    """Find candidate localities for the gazetteer, counting the records and users they would cover.

    A record counts towards its nearest locality if that is within `radius_km` and no city is.
    """
    geocoded = with_nearest_city(stage.filter(has_valid_coordinates()), gazetteer)
    uncovered = geocoded.filter(F.col("dist").isNull() | (F.col("dist") > radius_km))
    records = deduplicate_records(
        uncovered,
        actor_id().alias("user_id"),
        "lat",
        "lon",
        F.col("dist").alias("city_km"),
    )
    return (
        with_nearest_city(records, localities)
        .filter(F.col("dist") <= radius_km)
        .groupBy(F.col("city_id").alias("locality_id"), F.col("city").alias("locality"))
        .agg(
            F.count("*").alias("events"),
            F.count_distinct("user_id").alias("users"),
            F.avg("city_km").alias("mean_km_to_city"),
            F.avg("dist").alias("mean_km_to_locality"),
        )
    )


def compute_activity_centres(stage: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Compute the geometric median of each city's distinct event positions, and its offset."""
    positions = stage.filter(has_valid_coordinates()).select("lat", "lon").distinct()
    geocoded = with_nearest_city(positions, gazetteer).dropna(subset="city_id")
    cities = gazetteer.select(
        F.col("id").alias("city_id"), "city", F.col("lat").alias("entry_lat"), "lng"
    )
    offset_km = distance_km("entry_lat", "lng", "lat", "lon").alias("shift_km")
    return (
        geometric_medians(geocoded, "city_id")
        .join(cities, "city_id")
        .select("city_id", "city", "positions", "lat", "lon", "mean_km", offset_km)
    )
