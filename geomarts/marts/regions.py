"""The region mart: messages, reactions, subscriptions and registrations per city and period."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geomarts.functions.clock import month_label, month_of, week_of
from geomarts.functions.events import (
    EVENT_TYPES,
    actor_id,
    count_event_type,
    message_time,
)
from geomarts.operators.ranking import top_per_group
from geomarts.operators.skew import repartition_fixed

# Measures aggregated by the mart; "user" is the registration count.
MEASURES = (*EVENT_TYPES, "user")


def located_message_time() -> Column:
    """Return the send time for messages with a sender and a city, and null for all other rows."""
    is_located_message = (
        F.col("event.message_from").isNotNull() & F.col("city").isNotNull()
    )
    return F.when(is_located_message, message_time())


def _events_with_actor(events_city: DataFrame) -> DataFrame:
    events = events_city.withColumns(
        {"user_id": actor_id(), "message_ts": located_message_time()}
    )
    return events.filter(F.col("user_id").isNotNull())


def _last_message() -> Column:
    message = F.when(
        F.col("message_ts").isNotNull(), F.struct("message_ts", "event_id", "city")
    )
    return F.max(message).alias("last_message")


def last_message_city(events_city: DataFrame) -> DataFrame:
    """Return the city and time of each user's latest geocoded message with a valid timestamp."""
    messages = _events_with_actor(events_city).filter(
        F.col("event.message_from").isNotNull()
    )
    return (
        messages.groupBy("user_id")
        .agg(_last_message())
        .filter(F.col("last_message").isNotNull())
        .select(
            "user_id",
            F.col("last_message.city").alias("act_city"),
            "last_message.message_ts",
        )
    )


def user_registrations(events_city: DataFrame) -> DataFrame:
    """Return the first event of each user who has sent a geocoded message.

    If that event has no city, fall back to the city of the user's latest geocoded message.
    """
    return (
        _events_with_actor(events_city)
        .groupBy("user_id")
        .agg(
            _last_message(), F.min(F.struct("date", "event_id", "city")).alias("first")
        )
        .filter(F.col("last_message").isNotNull())
        .select(
            "user_id",
            "first.event_id",
            F.col("first.date").alias("reg_date"),
            F.coalesce("first.city", "last_message.city").alias("city"),
            F.col("first.city").isNull().alias("by_fallback"),
        )
    )


def compute_user_contributions(events_city: DataFrame) -> DataFrame:
    """Aggregate the measures per user, month, week and `region_id`.

    Only users who have sent a geocoded message are included; the city of the latest one is the
    fallback for their events without a city. A user's first event is their registration. Events
    with a null type are excluded from all measures, including registrations.

    Events are scanned once and pre-aggregated before the shuffle, so the per-user window processes
    one row per week and city regardless of the user's event volume.
    """
    has_event_type = F.col("event_type").isNotNull().alias("typed")
    periods = month_of("date").alias("month"), week_of("date").alias("week")
    pre_aggregated = (
        _events_with_actor(events_city)
        .groupBy("user_id", *periods, "city", has_event_type)
        .agg(
            _last_message(),
            F.min(F.struct("date", "event_id")).alias("first"),
            *(count_event_type(name).alias(name) for name in EVENT_TYPES),
        )
    )
    user_window = Window.partitionBy("user_id")
    window_cols = {
        "fallback": F.max("last_message").over(user_window)["city"],
        "user": (F.col("first") == F.min("first").over(user_window)).cast("long"),
    }
    return (
        pre_aggregated.withColumns(window_cols)
        .filter(F.col("fallback").isNotNull() & F.col("typed"))
        .groupBy(
            "user_id",
            "month",
            "week",
            F.coalesce("city", "fallback").alias("region_id"),
        )
        .agg(*(F.sum(name).alias(name) for name in MEASURES))
    )


def aggregate_region_totals(contributions: DataFrame) -> DataFrame:
    """Sum contributions by region. A week spanning two months has its full totals in both rows."""
    subtotals = contributions.groupBy("month", "week", "region_id").agg(
        *(F.sum(name).alias(name) for name in MEASURES)
    )
    totals = (
        F.sum(name)
        .over(Window.partitionBy("region_id", period))
        .alias(f"{period}_{name}")
        for period in ("week", "month")
        for name in MEASURES
    )
    return repartition_fixed(subtotals, "region_id").select(
        "month", "week", "region_id", *totals
    )


def region_mart(events_city: DataFrame) -> DataFrame:
    """Build the region mart: one row per month, week and city, with weekly and monthly totals."""
    return aggregate_region_totals(compute_user_contributions(events_city))


def monthly_totals(mart: DataFrame) -> DataFrame:
    """Return the monthly measures, one row per `month` and `region_id`."""
    totals = (F.col(f"month_{name}").alias(name) for name in MEASURES)
    return mart.select("month", "region_id", *totals).distinct()


def _top_regions(counts: DataFrame, group_col: str, measure: str, k: int) -> DataFrame:
    totals = counts.groupBy(group_col, "region_id").agg(F.sum(measure).alias(measure))
    active_regions = totals.filter(F.col(measure) > 0)
    ranked = top_per_group(
        active_regions, [group_col], [F.desc(measure), "region_id"], k
    )
    return ranked.select(group_col, "rank", "region_id", measure)


def top_cities_by_activity(mart: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` cities by event count, per event type and across all three types."""
    monthly = monthly_totals(mart).withColumn("total", sum(map(F.col, EVENT_TYPES)))
    counts = monthly.unpivot("region_id", [*EVENT_TYPES, "total"], "metric", "events")
    return _top_regions(counts, "metric", "events", k)


def top_cities_by_registrations(mart: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` cities by registrations, per month and overall."""
    period = F.explode(F.array(month_label("month"), F.lit("all"))).alias("period")
    counts = monthly_totals(mart).select(
        "region_id", period, F.col("user").alias("registrations")
    )
    return _top_regions(counts, "period", "registrations", k)
