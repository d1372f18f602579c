"""Audience metrics per city and map cell."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geomarts.functions.clock import local_time, week_of
from geomarts.functions.events import EVENT_TYPES, actor_id
from geomarts.functions.geo import has_valid_coordinates
from geomarts.marts.events import deduplicate_records
from geomarts.marts.users import HOME_DAYS, city_days, latest_home_city


def city_visits(events_city: DataFrame) -> DataFrame:
    """Select `city`, `date` and `user_id` from the events that have a city and an actor."""
    return events_city.select("city", "date", actor_id().alias("user_id")).dropna()


def active_users(
    events_city: DataFrame, spans: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Count exact distinct users per city and active date over trailing windows of `spans` days.

    A visit counts until it leaves the window or the user's next visit supersedes it. Each visit
    therefore yields a +1 and a -1 delta, and a running sum of the deltas gives the counts.
    """
    next_visit_date = F.lead("date").over(
        Window.partitionBy("city", "user_id").orderBy("date")
    )
    gap_days = F.least(F.datediff(next_visit_date, "date"), F.lit(max(spans)))
    visits = (
        city_visits(events_city)
        .distinct()
        .withColumn("gap", gap_days)
        .groupBy("city", "date", "gap")
        .agg(F.count("*").alias("users"))
        .withColumn("span", F.explode(F.lit(list(spans))))
        .withColumn("sign", F.explode(F.lit([1, -1])))
    )
    is_start = F.col("sign") == 1
    day = F.when(is_start, F.col("date")).otherwise(
        F.date_add("date", F.least("gap", "span"))
    )
    delta = F.col("sign") * F.col("users")
    names = {span: f"users_{span}d" for span in spans}
    deltas = visits.groupBy("city", day.alias("date")).agg(
        F.bool_or(is_start).alias("is_active"),
        *(
            F.sum(F.when(F.col("span") == span, delta)).alias(name)
            for span, name in names.items()
        ),
    )
    city_window = Window.partitionBy("city").orderBy("date")
    counts = deltas.withColumns(
        {name: F.sum(name).over(city_window) for name in names.values()}
    )
    return counts.filter("is_active").drop("is_active")


def residents_and_visitors(
    activity: DataFrame, home_days: int = HOME_DAYS
) -> DataFrame:
    """Count residents, visitors and users with no known home city, per city and week."""
    home_city = latest_home_city(home_days).over(Window.partitionBy("user_id"))["city"]
    return (
        city_days(activity)
        .select(
            "user_id", "city", week_of("day").alias("week"), home_city.alias("home")
        )
        .distinct()
        .groupBy("city", "week")
        .agg(
            F.count_if(F.col("home") == F.col("city")).alias("residents"),
            F.count_if(F.col("home") != F.col("city")).alias("visitors"),
            F.count_if(F.col("home").isNull()).alias("no_home"),
        )
    )


def local_hour_activity(activity: DataFrame) -> DataFrame:
    """Count events and users per city, local weekday (1 is Monday) and local hour."""
    weekday = (F.weekday("there") + 1).alias("weekday")
    hour = F.hour("there").alias("hour")
    return (
        activity.withColumn("there", local_time("ts", "timezone"))
        .dropna(subset="there")
        .groupBy("city", weekday, hour)
        .agg(F.count("*").alias("events"), F.count_distinct("user_id").alias("users"))
        .withColumn(
            "share", F.col("events") / F.sum("events").over(Window.partitionBy("city"))
        )
    )


def weekly_growth(region_mart: DataFrame) -> DataFrame:
    """Compute week-on-week event growth and the running total of registered users per city.

    Each series runs from the city's first week to the mart's last; missing weeks are zero-filled.
    """
    events = sum(F.col(f"week_{event_type}") for event_type in EVENT_TYPES).alias(
        "events"
    )
    weeks = region_mart.select("region_id", "week", events, "week_user").distinct()
    window = Window.partitionBy("region_id").orderBy("week")
    end_date = F.date_add(region_mart.agg(F.max("week")).scalar(), 7)
    days_to_next = F.datediff(F.coalesce(F.lead("week").over(window), end_date), "week")
    gap_filled = (
        weeks.withColumns(
            {"gap": days_to_next, "total_users": F.sum("week_user").over(window)}
        )
        .withColumn(
            "offset", F.explode(F.sequence(F.lit(0), F.col("gap") - 7, F.lit(7)))
        )
        .select(
            "region_id",
            F.date_add("week", "offset").alias("week"),
            F.when(F.col("offset") == 0, F.col("events")).otherwise(0).alias("events"),
            "total_users",
        )
    )
    growth = F.try_divide("events", F.lag("events").over(window)) - 1
    return gap_filled.select(
        "region_id", "week", "events", growth.alias("growth"), "total_users"
    )


def heatmap(stage: DataFrame, zooms: Sequence[int] = (1, 8, 64)) -> DataFrame:
    """Count records and distinct users per map cell at each zoom level (cells per degree)."""
    lon = F.when(F.col("lon") == 180, -180.0).otherwise(F.col("lon")).alias("lon")
    zoom = F.col("cells_per_degree")
    return (
        deduplicate_records(
            stage.filter(has_valid_coordinates()),
            actor_id().alias("user_id"),
            "lat",
            lon,
        )
        .withColumn("cells_per_degree", F.explode(F.lit(list(zooms))))
        .groupBy(
            zoom,
            F.floor(F.col("lat") * zoom).cast("int").alias("cell_y"),
            F.floor(F.col("lon") * zoom).cast("int").alias("cell_x"),
        )
        .agg(F.count("*").alias("events"), F.count_distinct("user_id").alias("users"))
    )
