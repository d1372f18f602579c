"""User engagement: cohort retention and sessionization."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geomarts.functions.clock import interval, time_bucket, week_of
from geomarts.functions.events import actor_id, with_actor_and_time
from geomarts.marts.regions import user_registrations


def cohort_retention(events_city: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts defined by registration city and week."""
    cohort_keys = ["city", "cohort_week"]
    cohort_members = user_registrations(events_city).select(
        "user_id", "city", week_of("reg_date").alias("cohort_week")
    )
    active_weeks = events_city.select(
        actor_id().alias("user_id"), week_of("date").alias("week")
    )
    last_week = week_of(events_city.agg(F.max("date")).scalar())

    def get_week_offset(week: Column | str) -> Column:
        return (F.datediff(week, "cohort_week") / 7).cast("int")

    # All members are active in week 0, so that week's count is the cohort size.
    cohort_size = F.col("by_week")[0]
    active = F.zeroifnull(F.try_element_at("by_week", "week_no"))
    return (
        active_weeks.distinct()
        .join(cohort_members, "user_id")
        .groupBy(*cohort_keys, get_week_offset("week").alias("week_no"))
        .agg(F.count("*").alias("users"))
        .groupBy(*cohort_keys)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("week_no", "users"))).alias(
                "by_week"
            )
        )
        .withColumn("last_week_no", get_week_offset(last_week))
        .withColumn("week_no", F.explode(F.sequence(F.lit(0), "last_week_no")))
        .select(
            *cohort_keys,
            "week_no",
            cohort_size.alias("cohort_users"),
            active.alias("active_users"),
            (active / cohort_size).alias("retention"),
        )
    )


def user_sessions(
    stage: DataFrame, session_gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Sessionize each user's distinct events, splitting at gaps longer than `session_gap`.

    Events in one time bucket of that width always share a session, so each bucket is pre-aggregated
    to one row. The time range then bounds a user's window partition, regardless of event count.
    """
    buckets = (
        with_actor_and_time(stage.select("event").distinct())
        .dropna(subset=["user_id", "ts"])
        .groupBy("user_id", time_bucket("ts", session_gap).alias("slot"))
        .agg(
            F.min("ts").alias("first"),
            F.max("ts").alias("last"),
            F.count("*").alias("events"),
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("slot")
    is_new_session = F.col("first") > F.lag("last").over(user_window) + interval(
        session_gap
    )
    return (
        buckets.withColumn("resumes", is_new_session)
        .withColumn("session", F.count_if("resumes").over(user_window))
        .groupBy("user_id", "session")
        .agg(
            F.min("first").alias("session_start"),
            F.max("last").alias("session_end"),
            F.sum("events").alias("events"),
        )
        .drop("session")
    )
