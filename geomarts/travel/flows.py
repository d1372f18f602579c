"""Intercity travel metrics derived from `marts.users.user_activity`.

These functions use arrival rows rather than travel arrays, so they support histories of any length.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geomarts.functions.clock import day_of, month_of
from geomarts.marts.users import (
    HOME_DAYS,
    home_city,
    latest_home_city,
    compact_history_with_streaks,
)
from geomarts.operators.ordered import user_timeline_window
from geomarts.operators.ranking import top_per_group
from geomarts.operators.skew import lookup_join
from geomarts.sources.scratch import materialize
from geomarts.travel.history import find_arrivals, build_home_history


def compute_city_travel_flows(activity: DataFrame) -> DataFrame:
    """Count moves and distinct users by arrival month, origin and destination."""
    month = month_of(day_of("ts")).alias("month")
    return (
        find_arrivals(activity)
        .dropna(subset="from_city")
        .groupBy(month, "from_city", F.col("city").alias("to_city"))
        .agg(F.count("*").alias("moves"), F.count_distinct("user_id").alias("users"))
    )


def compute_city_migration(
    activity: DataFrame, home_days: int = HOME_DAYS
) -> DataFrame:
    """Count inbound and outbound home city changes per city and month.

    A move is dated by the first day of the streak in the new home city.
    """
    endpoints = F.expr("stack(2, city, true, previous_city, false)").alias(
        "city", "is_inward"
    )
    return (
        build_home_history(activity, home_days)
        .filter(F.col("city") != F.col("previous_city"))
        .select(endpoints, month_of("start_date").alias("month"))
        .groupBy("city", "month")
        .agg(
            F.count_if("is_inward").alias("moved_in"),
            F.count_if(~F.col("is_inward")).alias("moved_out"),
        )
    )


def find_frequent_routes(activity: DataFrame, min_users: int = 2) -> DataFrame:
    """Return the three-city routes taken by at least `min_users` users."""
    moves = find_arrivals(activity).dropna(subset="from_city")
    return (
        user_timeline_window()
        .previous(moves, "first_city", F.col("from_city"))
        .dropna(subset="first_city")
        .withColumnsRenamed({"from_city": "second_city", "city": "third_city"})
        .groupBy("first_city", "second_city", "third_city")
        .agg(
            F.count_distinct("user_id").alias("users"),
            F.count("*").alias("occurrences"),
        )
        .filter(F.col("users") >= min_users)
    )


def find_top_destinations(
    activity: DataFrame, k: int = 5, home_days: int = HOME_DAYS
) -> DataFrame:
    """Return, for each home city, the `k` other cities visited by the most residents."""
    home_cities = materialize(home_city(activity, home_days))
    resident_counts = home_cities.groupBy("home_city").agg(
        F.count("*").alias("residents")
    )
    destinations = (
        find_arrivals(activity)
        .groupBy("user_id", F.col("city").alias("destination"))
        .agg(F.count("*").alias("visits"))
        .join(home_cities, "user_id")
        .filter(F.col("destination") != F.col("home_city"))
        .groupBy("home_city", "destination")
        .agg(F.count("*").alias("travellers"), F.sum("visits").alias("visits"))
    )
    order_by = [F.desc("travellers"), F.desc("visits"), "destination"]
    share = (F.col("travellers") / F.col("residents")).alias("share")
    return (
        top_per_group(destinations, ["home_city"], order_by, k)
        .join(resident_counts, "home_city")
        .select("home_city", "rank", "destination", "travellers", "visits", share)
    )


def build_user_trips(activity: DataFrame, home_days: int = HOME_DAYS) -> DataFrame:
    """Return one row per trip away from the home city, with its number of `stops`.

    A trip covers all arrivals from one departure up to the next, including the return home.
    `back_ts` is null while the trip is ongoing.
    """
    home_cities = materialize(home_city(activity, home_days))
    arrivals = lookup_join(
        materialize(find_arrivals(activity)), home_cities, ["user_id"]
    )
    is_away = F.col("city") != F.col("home_city")
    departure = F.when(
        is_away & _is_from_home_or_first(), F.struct("event_id", "ts", "city")
    )
    return (
        user_timeline_window()
        .latest(arrivals, "first", departure)
        .dropna(subset="first")
        .groupBy(
            "user_id",
            "home_city",
            F.col("first.event_id").alias("first_event_id"),
            F.col("first.city").alias("first_city"),
            F.col("first.ts").alias("first_ts"),
        )
        .agg(
            F.max(F.when(~is_away, F.col("ts"))).alias("back_ts"),
            F.count_if(is_away).alias("stops"),
        )
    )


def _is_from_home_or_first() -> Column:
    """Return whether an arrival is from the home city or is the user's first."""
    return F.coalesce("from_city", "home_city") == F.col("home_city")


def compute_travel_frequency(
    activity: DataFrame, home_days: int = HOME_DAYS
) -> DataFrame:
    """Compute the trip count, days away and top destination for each user with a home city.

    A trip begins when a user leaves home or their history starts in another city. All metrics
    come from one compacted history per user, which avoids a join.
    """
    user_window = Window.partitionBy("user_id")
    is_away = F.col("city") != F.col("home_city")
    window_columns = {
        "home_city": latest_home_city(home_days).over(user_window)["city"],
        "from_city": F.lag("city").over(user_window.orderBy("ts", "event_id")),
        "visits": F.count_if("leaves").over(Window.partitionBy("user_id", "city")),
    }
    trip_count = F.count_if(is_away & _is_from_home_or_first())
    history_days = F.datediff(F.max("day"), F.min("day")) + 1
    top_destination = F.min(F.when(is_away, F.struct(-F.col("visits"), "city")))
    return (
        compact_history_with_streaks(activity)
        .withColumns(window_columns)
        .dropna(subset="home_city")
        .groupBy("user_id", "home_city")
        .agg(
            trip_count.alias("trips"),
            F.size(F.collect_set(F.when(is_away, F.col("city"))))
            .cast("long")
            .alias("cities_visited"),
            F.count_distinct(F.when(is_away, F.col("day"))).alias("days_away"),
            (30 * trip_count / history_days).alias("trips_per_30_days"),
            top_destination["city"].alias("top_destination"),
        )
    )
