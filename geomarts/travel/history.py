"""User location history. The input is `marts.users.user_activity` unless stated otherwise."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geomarts.functions.clock import day_of, interval, seconds_between, week_of
from geomarts.functions.events import with_actor_and_time
from geomarts.functions.geo import distance_km, has_valid_coordinates
from geomarts.marts.events import deduplicate_records
from geomarts.marts.users import HOME_DAYS, city_days, latest_home_city
from geomarts.operators.ordered import as_of_lookup, user_timeline_window
from geomarts.sources.schemas import DATE, LONG, TEXT, columns
from geomarts.sources.tables import Table


def find_arrivals(activity: DataFrame) -> DataFrame:
    """Return the events where a user enters a `city`; `from_city` is null for the first one."""
    events = activity.select("user_id", "ts", "event_id", "city")
    with_previous = user_timeline_window().previous(events, "from_city", F.col("city"))
    return with_previous.filter(~F.col("city").eqNullSafe(F.col("from_city")))


def build_city_stays(activity: DataFrame) -> DataFrame:
    """Return one numbered row per continuous stay in a city, with the start of the next stay."""
    events = activity.select("user_id", "ts", "event_id", "city")
    numbered = user_timeline_window().run_number(events, "run", "city")
    # Also assign each event to the previous stay so that `next_ts` can be computed without a join.
    exploded = numbered.withColumn(
        "stay_no", F.explode(F.array("run", F.col("run") - 1))
    )
    is_in_stay = F.col("stay_no") == F.col("run")
    ts = F.col("ts")
    return (
        exploded.filter(F.col("stay_no") > 0)
        .groupBy("user_id", "stay_no")
        .agg(
            F.min(F.when(is_in_stay, F.col("city"))).alias("city"),
            F.min(ts).alias("first_ts"),
            F.max(F.when(is_in_stay, ts)).alias("last_ts"),
            F.min(F.when(~is_in_stay, ts)).alias("next_ts"),
            F.count_if(is_in_stay).alias("events"),
        )
    )


def build_home_history(activity: DataFrame, home_days: int = HOME_DAYS) -> DataFrame:
    """Return every streak of at least `home_days` days in a city, with the previous home city.

    Each user's latest streak is flagged `is_current`.
    """
    streaks = (
        city_days(activity)
        .filter(F.col("streak") >= home_days)
        .groupBy(
            "user_id",
            "city",
            F.date_sub("day", F.col("streak") - 1).alias("start_date"),
        )
        .agg(F.max("day").alias("end_date"), F.max("streak").alias("days"))
    )
    user_window = Window.partitionBy("user_id").orderBy("end_date", "days", "city")
    return streaks.select(
        "*",
        F.lag("city").over(user_window).alias("previous_city"),
        F.lead("city").over(user_window).isNull().alias("is_current"),
    )


def build_user_snapshots(
    activity: DataFrame, first_date: date, last_date: date, home_days: int = HOME_DAYS
) -> DataFrame:
    """Snapshot the user mart each Monday after `first_date`, through the first after `last_date`.

    The history is aggregated once per user and active week. Running aggregates give the state
    after each active week, which is forward-filled until the next, so events are not rescanned
    for each snapshot.
    """

    def next_monday(day: Column | date) -> Column:
        return F.date_add(week_of(F.lit(day).cast("date")), 7)

    latest_arrival = F.max(F.struct("ts", "event_id", "city")).alias("last")
    weekly_arrivals = (
        find_arrivals(activity)
        .groupBy("user_id", next_monday(day_of("ts")).alias("since"))
        .agg(latest_arrival, F.count("*").alias("arrivals"))
    )
    weekly_homes = (
        city_days(activity)
        .filter(F.col("streak") >= home_days)
        .groupBy("user_id", next_monday(F.col("day")).alias("since"))
        .agg(latest_home_city(home_days).alias("home"))
    )
    user_window = Window.partitionBy("user_id").orderBy("since")
    states = weekly_arrivals.join(weekly_homes, ["user_id", "since"], "full").select(
        "user_id",
        F.max("last").over(user_window)["city"].alias("act_city"),
        F.max("home").over(user_window)["city"].alias("home_city"),
        F.sum("arrivals").over(user_window).alias("travel_count"),
        F.greatest("since", next_monday(first_date)).alias("first"),
        F.least(
            F.date_sub(F.lead("since").over(user_window), 7), next_monday(last_date)
        ).alias("last"),
    )
    day_offsets = F.sequence(F.lit(0), F.datediff("last", "first"), F.lit(7))
    return (
        states.filter(F.col("first") <= F.col("last"))
        .withColumn("offset", F.explode(day_offsets))
        .withColumn("snapshot_date", F.date_add("first", "offset"))
        .select("snapshot_date", "user_id", "act_city", "home_city", "travel_count")
    )


def snapshots_table(spark: SparkSession, path: str) -> Table:
    """Return the table for `build_user_snapshots` output, partitioned by snapshot date."""
    key_fields = {"snapshot_date": DATE, "user_id": LONG}
    schema = columns(**key_fields, act_city=TEXT, home_city=TEXT, travel_count=LONG)
    return Table(spark, path, schema, tuple(key_fields), "snapshot_date")


def compute_position_deltas(events: DataFrame) -> DataFrame:
    """Compute `km` and `seconds` between a user's consecutive geolocated, timestamped events."""
    geolocated = with_actor_and_time(events.filter(has_valid_coordinates()))
    positions = deduplicate_records(geolocated, "user_id", "ts", "lat", "lon").dropna()
    with_previous = user_timeline_window().previous(
        positions, "before", F.struct("event_id", "ts", "lat", "lon")
    )
    return with_previous.dropna(subset="before").select(
        "event_id",
        F.col("before.event_id").alias("previous_event_id"),
        "user_id",
        distance_km("before.lat", "before.lon", "lat", "lon").alias("km"),
        seconds_between("before.ts", "ts").alias("seconds"),
    )


def is_impossible_travel(
    min_km: float = 100.0, max_speed_kmh: float = 1000.0
) -> Column:
    """Return whether covering `km` in `seconds` exceeds both `min_km` and `max_speed_kmh`.

    The default speed threshold approximates the top speed of an airliner.
    """
    return (F.col("km") > min_km) & (
        F.col("km") * 3600 > max_speed_kmh * F.col("seconds")
    )


def fill_missing_city(
    events_city: DataFrame, max_age: timedelta = timedelta(hours=24)
) -> DataFrame:
    """For each event without a city, forward-fill the user's last known city within `max_age`."""
    valid_events = with_actor_and_time(events_city).dropna(subset=["user_id", "ts"])
    events = valid_events.select("event_id", "user_id", "ts", "city")
    is_city_missing = F.col("city").isNull()
    source_event = F.when(~is_city_missing, F.struct("ts", "event_id", "city"))
    is_recent = F.col("ts") <= F.col("source.ts") + interval(max_age)
    return as_of_lookup(events, is_city_missing, "source", source_event).select(
        "event_id",
        "user_id",
        F.when(is_recent, F.col("source.event_id")).alias("source_event_id"),
        F.when(is_recent, F.col("source.city")).alias("city"),
    )
