"""User proximity and co-location analysis."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geomarts.functions.clock import day_of, interval, time_bucket
from geomarts.functions.events import with_actor_and_time
from geomarts.functions.geo import distance_km, has_valid_coordinates
from geomarts.functions.grid import BandGrid
from geomarts.marts.suggestions import PAIR_COLUMNS, canonical_pair
from geomarts.operators.nearest import with_nearest_sites
from geomarts.operators.ordered import with_slice_id
from geomarts.operators.overlap import find_shared_items
from geomarts.operators.skew import (
    lookup_pair_attributes,
    many_to_many_join,
    split_by_key_count,
)
from geomarts.sources.scratch import materialize

# Upper bounds of the bands for distances between friends; the last covers any distance on Earth.
DISTANCE_BANDS_KM = (1, 2, 5, 10, 25, 100, 1_000, 21_000)

# Users with at most this many rows have their distances checked directly in the first join.
QUIET_USER = 512

# Join block size, in search radii and time slots. Larger blocks replicate fewer rows to neighbours.
_BLOCK_RADII, _BLOCK_SLOTS = 6, 3


def count_friends_by_distance(
    friends: DataFrame,
    positions: DataFrame,
    bands_km: Sequence[int] = DISTANCE_BANDS_KM,
) -> DataFrame:
    """Count friend pairs by the smallest band that covers the distance between their positions."""
    pair_positions = lookup_pair_attributes(
        friends, positions.select("user_id", "lat", "lon"), PAIR_COLUMNS
    )
    band = F.least(
        *(F.when(F.col("km") <= limit, limit) for limit in bands_km), F.lit(None)
    )
    return (
        pair_positions.withColumn(
            "km", distance_km("left_lat", "left_lon", "right_lat", "right_lon")
        )
        .groupBy(band.alias("up_to_km"))
        .agg(F.count("*").alias("friend_pairs"))
    )


def find_travel_companions(friends: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Find friends who travelled the same route on the same UTC day, and count those journeys.

    Only the given pairs are compared, which avoids an all-pairs join on popular routes.
    """
    journey = F.struct(day_of("ts").alias("day"), "from_city", "city")
    journeys = arrivals.dropna(subset="from_city").select(
        "user_id", journey.alias("item")
    )
    return (
        find_shared_items(friends, materialize(journeys.distinct()))
        .groupBy(*PAIR_COLUMNS)
        .agg(F.count("*").alias("journeys"), F.max("item.day").alias("last_date"))
    )


def find_nearest_users(positions: DataFrame, k: int = 5) -> DataFrame:
    """Find each user's `k` nearest neighbours by `lat` and `lon`, with no distance limit."""
    users = materialize(positions.select("user_id", "lat", "lon"))
    # Fetch k + 1, since the results usually include the user themselves.
    knn_results = with_nearest_sites(
        users, users.toDF("site_id", "site_lat", "site_lon"), k + 1
    )
    neighbours = F.filter("nearest", lambda site: site["site_id"] != F.col("user_id"))
    return knn_results.select(
        "user_id", F.posexplode(F.slice(neighbours, 1, k))
    ).selectExpr(
        "user_id", "pos + 1 AS rank", "col.site_id AS neighbour_id", "col.dist AS km"
    )


def co_located_users(
    events: DataFrame,
    radius_km: float = 0.2,
    time_window: timedelta = timedelta(minutes=10),
    min_days: int = 2,
) -> DataFrame:
    """Find pairs co-located on at least `min_days` UTC days, with their first and last encounter.

    A row is an encounter if another user was seen within `radius_km` at the same time or up to
    `time_window` later. Rows are joined on spatiotemporal blocks, and distances to low-volume
    users are checked directly in that join.

    High-volume users are bucketed into slots of length `time_window`, where only the first and
    last timestamp at each position are needed. Rows are joined to such a user's presence summary
    first and to their positions second, so that user's rows are never compared with each other.
    Both their rows and their positions are distributed across tasks.
    """
    grid = BandGrid(_BLOCK_RADII * radius_km)
    located_events = with_actor_and_time(events.filter(has_valid_coordinates())).select(
        "user_id", "ts", "lat", "lon"
    )
    observations = materialize(located_events.dropna().distinct())
    low_volume_rows, high_volume_rows = split_by_key_count(
        observations, "user_id", QUIET_USER
    )
    slot = time_bucket("ts", time_window)

    def to_block(slot_index: Column) -> Column:
        return F.floor(slot_index / _BLOCK_SLOTS)

    position_keys = ["cell", "slot", "other_id", "other_lat", "other_lon"]
    position_columns = (
        grid.cell().alias("cell"),
        slot.alias("slot"),
        "user_id",
        "lat",
        "lon",
    )
    time_ranges = high_volume_rows.groupBy(*position_columns).agg(
        F.min("ts"), F.max("ts")
    )
    positions = materialize(
        with_slice_id(
            time_ranges.toDF(*position_keys, "first", "last"), position_keys, "slice"
        )
    )
    presence_keys = ["cell", "slot", "other_id", "slice"]
    low_volume_positions = low_volume_rows.select(*position_columns, "ts", "ts").toDF(
        *position_keys, "first", "last"
    )
    presence = (
        positions.groupBy(presence_keys)
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .unionByName(low_volume_positions, allowMissingColumns=True)
        .withColumn("block", to_block(F.col("slot")))
    )
    is_within_window = (F.col("last") >= F.col("ts")) & (
        F.col("first") <= F.col("ts") + interval(time_window)
    )
    is_within_radius = distance_km("lat", "lon", "other_lat", "other_lon") <= radius_km
    needs_refinement = F.col("slice").isNotNull()

    probes = grid.covering(observations, radius_km).withColumn(
        "block", F.explode(F.sequence(to_block(slot), to_block(slot + 1)))
    )
    encounter_columns = ["user_id", "other_id", "ts"]
    refinement_columns = (
        F.when(needs_refinement, F.col(c)).alias(c)
        for c in ("cell", "slot", "lat", "lon")
    )
    candidates = materialize(
        many_to_many_join(probes, presence, ["cell", "block"])
        .filter(
            (F.col("other_id") != F.col("user_id"))
            & is_within_window
            & (needs_refinement | is_within_radius)
        )
        .select(*encounter_columns, "slice", *refinement_columns)
    )
    return (
        many_to_many_join(candidates.filter(needs_refinement), positions, presence_keys)
        .filter(is_within_window & is_within_radius)
        .select(*encounter_columns)
        .union(candidates.filter(~needs_refinement).select(*encounter_columns))
        .groupBy(*canonical_pair("user_id", "other_id"))
        .agg(
            F.count_distinct(day_of("ts")).alias("days"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
        .filter(F.col("days") >= min_days)
        .select(*PAIR_COLUMNS, "days", "first_ts", "last_ts")
    )
