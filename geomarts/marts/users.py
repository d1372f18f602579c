"""The user mart: each user's current city, home city and travel history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geomarts.functions.clock import day_of, local_time
from geomarts.functions.events import actor_id, with_actor_and_time
from geomarts.functions.geo import has_valid_coordinates
from geomarts.operators.ordered import ROWS_PER_SLICE, with_slice_id
from geomarts.operators.skew import split_by_key_count
from geomarts.sources import schemas

# Consecutive active days required for a city to count as a user's home.
HOME_DAYS = 27


def user_activity(events_city: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return the events that have a non-null user, timestamp, city and time zone."""
    required_cols = ["user_id", "ts", "city", "timezone"]
    activity = with_actor_and_time(events_city).select(
        "event_id", *required_cols, *extra_cols
    )
    return activity.dropna(subset=required_cols)


def _latest_activity() -> Column:
    return F.max(F.struct("ts", "event_id", "city", "timezone")).alias("last")


def _current_city_columns() -> list[Column]:
    local_ts = local_time("last.ts", "last.timezone")
    return [F.col("last.city").alias("act_city"), local_ts.alias("local_time")]


def current_city(activity: DataFrame) -> DataFrame:
    """Return `act_city` and `local_time` from each user's latest event of any type."""
    return (
        activity.groupBy("user_id")
        .agg(_latest_activity())
        .select("user_id", *_current_city_columns())
    )


def _with_streak(days: DataFrame) -> DataFrame:
    """Add `streak`: the user's consecutive active days in the city, up to the row's `day`."""
    window = Window.partitionBy("user_id", "city").orderBy("day")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_consecutive = F.datediff("day", F.lag("day").over(window)) <= 1
    return (
        days.withColumn("resumed", F.when(is_consecutive, None).otherwise(F.col("day")))
        .withColumn(
            "streak", F.datediff("day", F.max("resumed").over(running_window)) + 1
        )
        .drop("resumed")
    )


def city_days(activity: DataFrame) -> DataFrame:
    """Return one row per user, city and active UTC `day`, with its consecutive-day `streak`.

    Events are deduplicated by day before the shuffle, so the date range bounds each window's size.
    """
    days = activity.select("user_id", "city", day_of("ts").alias("day")).distinct()
    return _with_streak(days.repartition("user_id"))


def latest_home_city(home_days: int) -> Column:
    """Build an aggregate over `city_days` that selects the latest streak of at least `home_days`.

    Ties are broken by streak length, then by city name.
    """
    return F.max(
        F.when(F.col("streak") >= home_days, F.struct("day", "streak", "city"))
    )


def home_city(activity: DataFrame, home_days: int = HOME_DAYS) -> DataFrame:
    """Return `home_city` for users active in one city on `home_days` consecutive days."""
    days_by_user = city_days(activity).groupBy("user_id")
    return days_by_user.agg(
        latest_home_city(home_days)["city"].alias("home_city")
    ).dropna()


def _next_differs(column: str, *partition_cols: str) -> Column:
    """Check whether `column` changes in the next row, or this is the partition's last row."""
    window = Window.partitionBy(*partition_cols).orderBy("ts", "event_id")
    return ~F.col(column).eqNullSafe(F.lead(column).over(window))


def _compact_history(activity: DataFrame) -> DataFrame:
    """Collapse a user's consecutive events in one city and `day`; `leaves` marks a visit's end.

    Consecutive duplicates are dropped in parallel within slices of bounded size. The per-user task
    then holds only one row per slice, day and visit.
    """
    sliced = with_slice_id(activity, ["user_id", "ts", "event_id"], "slice")
    is_last = _next_differs("city", "user_id", "slice") | _next_differs(
        "day", "user_id", "slice"
    )
    return (
        sliced.withColumn("day", day_of("ts"))
        .withColumn("leaves", is_last)
        .filter("leaves")
        .withColumn("leaves", _next_differs("city", "user_id"))
    )


def compact_history_with_streaks(activity: DataFrame) -> DataFrame:
    """Return the compacted history with `streak`, partitioned by user.

    This is sufficient to derive active days, visits and home cities.
    """
    return _with_streak(_compact_history(activity))


def _travel_columns() -> list[Column]:
    """Build aggregates over `_compact_history`: the visit count and the ordered list of cities."""
    visit = F.when(F.col("leaves"), F.struct("ts", "event_id", "city"))
    cities = F.sort_array(F.collect_list(visit))["city"]
    return [F.count_if("leaves").alias("travel_count"), cities.alias("travel_array")]


def travel_history(activity: DataFrame) -> DataFrame:
    """Return each user's visit count and ordered cities, collapsing consecutive duplicates."""
    return (
        _compact_history(activity)
        .filter("leaves")
        .groupBy("user_id")
        .agg(*_travel_columns())
    )


def user_mart(events_city: DataFrame, home_days: int = HOME_DAYS) -> DataFrame:
    """Build one row per active user with current city, home city, travel history and local time.

    All four are computed in a single pass over the events, without joins.
    """
    return _aggregate_profiles(
        compact_history_with_streaks(user_activity(events_city)), home_days
    )


def user_mart_from_stored(
    events_city: DataFrame, home_days: int = HOME_DAYS
) -> DataFrame:
    """Build the `user_mart` from events that are cheap to rescan.

    Events are first counted per user. Histories that fit in one slice skip slicing and are shuffled
    only once.
    """
    user_events = events_city.withColumn("user_id", actor_id())
    short_histories, long_histories = split_by_key_count(
        user_events, "user_id", ROWS_PER_SLICE
    )
    visit_cols = {"day": day_of("ts"), "leaves": _next_differs("city", "user_id")}
    days = _with_streak(user_activity(short_histories).withColumns(visit_cols))
    return _aggregate_profiles(days, home_days).union(
        user_mart(long_histories, home_days)
    )


def _aggregate_profiles(days: DataFrame, home_days: int) -> DataFrame:
    home_city_col = latest_home_city(home_days)["city"].alias("home_city")
    return (
        days.filter(F.col("leaves") | (F.col("streak") >= home_days))
        .groupBy("user_id")
        .agg(_latest_activity(), home_city_col, *_travel_columns())
        .select("*", *_current_city_columns())
        .select(*schemas.DM_USER_SCHEMA.names)
    )


def last_position(events_city: DataFrame) -> DataFrame:
    """Return the coordinates and city of each user's latest event.

    Users whose latest event lacks valid coordinates are excluded. Events with a missing or
    unparseable timestamp sort first.
    """
    return (
        with_actor_and_time(events_city)
        .dropna(subset="user_id")
        .groupBy("user_id")
        .agg(F.max(F.struct("ts", "event_id", "lat", "lon", "city")).alias("last"))
        .select(
            "user_id", "last.event_id", "last.ts", "last.lat", "last.lon", "last.city"
        )
        .filter(has_valid_coordinates())
    )
