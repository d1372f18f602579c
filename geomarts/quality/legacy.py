"""Audit of the legacy distance formula, which took the cosines of latitudes in degrees.

That formula is not a metric: a city on another continent can rank as nearest. The usual spatial
index therefore does not apply, so candidates are pruned per cell using bounds on the formula.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geomarts.functions.geo import arc_km_sql, has_valid_coordinates
from geomarts.marts.events import deduplicate_records, with_nearest_city
from geomarts.operators.skew import SkewedKeys, lookup_join
from geomarts.sources.scratch import materialize

_HALF_RADIAN = math.pi / 360

# Cell size at each grid level, in degrees. The top level splits the globe into 4 x 2 tiles.
_CELL_DEGREES = (90.0, 90.0 / 2**7, 90.0 / 2**11)


def _half_sines(lat: Column, lon: Column) -> tuple[Column, Column]:
    dlat = F.col("entry_lat") - lat
    dlon = F.col("entry_lon") - lon
    return F.abs(F.sin(dlat * _HALF_RADIAN)), F.abs(F.sin(dlon * _HALF_RADIAN))


def legacy_haversine(lat: Column, lon: Column) -> Column:
    """Return the legacy haversine to `entry_lat` and `entry_lon`; only valid within [0, 1]."""
    sin_half_dlat, sin_half_dlon = _half_sines(lat, lon)
    return sin_half_dlat**2 + F.cos(lat) * F.cos("entry_lat") * sin_half_dlon**2


def _cell_centre(cell_size: float) -> Column:
    """Return the cell centre for `lat` and `lon`; the last cells include their upper bound."""
    centres = (
        (F.least(F.floor(F.col(name) / cell_size), F.lit(limit / cell_size - 1)) + 0.5)
        * cell_size
        for name, limit in (("lat", 90), ("lon", 180))
    )
    return F.struct(
        *(centre.alias(name) for centre, name in zip(centres, ("lat", "lon")))
    )


def _propagate_candidates(
    candidates: DataFrame, positions: DataFrame, parent_size: float, child_size: float
) -> DataFrame:
    """Propagate candidates to non-empty child cells, pruning those that cannot be nearest there."""
    children = positions.select(
        _cell_centre(parent_size).alias("cell"), _cell_centre(child_size).alias("child")
    ).distinct()
    centre = F.col("child.lat"), F.col("child.lon")
    sin_half_dlat, sin_half_dlon = _half_sines(*centre)
    # Within a child cell, each half-angle sine differs from its value at the centre by at most
    # `max_delta`, and the cosine by at most half the cell size.
    max_delta = child_size / 2 * _HALF_RADIAN
    error_bound = (
        2 * max_delta * (sin_half_dlat + sin_half_dlon + max_delta)
        + child_size / 2 * sin_half_dlon**2
        + 1e-12
    )
    centre_value = legacy_haversine(*centre)

    children = materialize(children)
    bounds = SkewedKeys(children, ["cell"], rows_per_part=64).pair(children, candidates)
    bounds = bounds.withColumns(
        {"low": centre_value - error_bound, "high": centre_value + error_bound}
    )
    is_always_valid = (F.col("low") >= 0) & (F.col("high") <= 1)
    min_upper_bound = F.coalesce(
        F.min(F.when(is_always_valid, F.col("high"))), F.lit(1.0)
    )
    thresholds = bounds.groupBy("child").agg(min_upper_bound.alias("to_beat"))
    return (
        bounds.filter(F.col("high") >= 0)
        .join(thresholds, "child")
        .filter(F.col("low") <= F.col("to_beat"))
        .withColumn("cell", F.col("child"))
        .select(*candidates.columns)
    )


def with_legacy_city(positions: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Add `legacy_city` and `legacy_dist`. `positions` must be materialized, distinct and valid."""
    tiles = (
        F.struct(F.lit(lat).alias("lat"), F.lit(lon).alias("lon"))
        for lat in (-45.0, 45.0)
        for lon in (-135.0, -45.0, 45.0, 135.0)
    )
    candidates = gazetteer.filter(has_valid_coordinates("lat", "lng")).select(
        "id",
        F.col("city").alias("legacy_city"),
        F.col("lat").alias("entry_lat"),
        F.col("lng").alias("entry_lon"),
        F.explode(F.array(*tiles)).alias("cell"),
    )
    for parent_size, child_size in zip(_CELL_DEGREES, _CELL_DEGREES[1:]):
        candidates = materialize(
            _propagate_candidates(candidates, positions, parent_size, child_size)
        )

    indexed_positions = positions.withColumn("cell", _cell_centre(_CELL_DEGREES[-1]))
    valid_candidate = F.when(
        F.col("angle").between(0, 1), F.struct("angle", "id", "legacy_city")
    )
    return (
        lookup_join(indexed_positions, candidates, ["cell"], "left")
        .withColumn("angle", legacy_haversine(F.col("lat"), F.col("lon")))
        .groupBy(*positions.columns)
        .agg(F.min(valid_candidate).alias("best"))
        .select(
            "*",
            "best.legacy_city",
            F.expr(arc_km_sql("best.angle")).alias("legacy_dist"),
        )
        .drop("best")
    )


def find_misplaced_records(stage: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Find located records whose `legacy_city` is not the correct `city`, with both distances."""
    records = materialize(
        deduplicate_records(stage.filter(has_valid_coordinates()), "date", "lat", "lon")
    )
    positions = materialize(records.select("lat", "lon").distinct())
    geocoded = with_nearest_city(with_legacy_city(positions, gazetteer), gazetteer)
    mismatches = materialize(
        geocoded.filter(~F.col("city").eqNullSafe(F.col("legacy_city")))
    )
    misplaced = lookup_join(records, mismatches, ["lat", "lon"])
    return misplaced.select(
        "event_id", "date", "city", "dist", "legacy_city", "legacy_dist"
    )


def audit_legacy_distances(stage: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Count located records and average their distances, per correct and legacy city."""
    records = deduplicate_records(stage.filter(has_valid_coordinates()), "lat", "lon")
    positions = materialize(
        records.groupBy("lat", "lon").agg(F.count("*").alias("events"))
    )

    def weighted_mean(column: str) -> Column:
        weighted_sum = F.sum(F.col(column) * F.col("events"))
        return (weighted_sum / F.sum("events")).alias(f"mean_{column}")

    return (
        with_nearest_city(with_legacy_city(positions, gazetteer), gazetteer)
        .groupBy("city", "legacy_city")
        .agg(
            F.sum("events").alias("events"),
            weighted_mean("dist"),
            weighted_mean("legacy_dist"),
        )
    )
