"""Model queries over a directory of raw tables, with actual outcomes from the next delivery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomarts.audience.campaigns import campaign_audience
from geomarts.marts.events import events_city
from geomarts.marts.regions import region_mart, top_cities_by_activity
from geomarts.marts.suggestions import PAIR_COLUMNS, friend_suggestions, user_channels
from geomarts.marts.users import current_city, user_activity
from geomarts.marts.views import Source, Views
from geomarts.models import (
    automation,
    channel_picks,
    city_inference,
    contact_scores,
    forecast,
    lapsing,
    lookalikes,
    next_city,
    segments,
)
from geomarts.models.learning import active_days, get_max_date
from geomarts.sources.scratch import materialize


def predict_next_city(spark: SparkSession, source: Source) -> DataFrame:
    """Return each user's predicted and actual next city."""
    views = Views(spark, source)
    activity = views.kept_activity
    gazetteer = views.gazetteer()
    future_activity = user_activity(events_city(views.delivery(), gazetteer))
    predictions = next_city.predict_next_city(
        activity, gazetteer, get_max_date(views.events())
    )
    return predictions.join(
        next_city.get_actual_next_cities(activity, future_activity), "user_id", "left"
    )


def score_suggestions(spark: SparkSession, source: Source) -> DataFrame:
    """Return each suggested pair's probability of messaging within two weeks, with the outcome."""
    views = Views(spark, source)
    scores = contact_scores.score_suggestions(
        views.kept_events, get_max_date(views.events())
    )
    return contact_scores.with_contacted(scores, views.delivery())


def recommend_channels(spark: SparkSession, source: Source) -> DataFrame:
    """Recommend ten channels per subscriber and flag those they later subscribed to."""
    views = Views(spark, source)
    future_subscriptions = user_channels(views.delivery())
    subscribed_later = F.col("first_date").isNotNull().alias("subscribed_later")
    return (
        channel_picks.recommend_channels(views.channels)
        .join(future_subscriptions, ["user_id", "channel_id"], "left")
        .select("user_id", "rank", "channel_id", subscribed_later)
    )


def segment_users(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster users into six audience segments by activity, travel and subscriptions."""
    views = Views(spark, source)
    return segments.segment_users(
        segments.user_counts(views.kept_activity, views.channels)
    )


def predict_lapsing_users(spark: SparkSession, source: Source) -> DataFrame:
    """Return each recently active user's two-week churn risk and actual churn label."""
    views = Views(spark, source)
    as_of_date = get_max_date(views.events())
    risks = lapsing.predict_churn_risk(views.events(), as_of_date)
    return lapsing.with_churn_label(risks, active_days(views.delivery()), as_of_date)


def infer_city_from_contacts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the city inferred from contacts and the known city for every user with a friend."""
    views = Views(spark, source)
    users = current_city(views.activity())
    return city_inference.infer_cities(views.events(), users, views.gazetteer())


def forecast_city_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Return forecast and actual daily event counts per city for the next 14 days."""
    views = Views(spark, source)
    history = materialize(forecast.daily_counts(views.events(), views.gazetteer()))
    actual = forecast.daily_counts(views.delivery(), views.gazetteer())
    return (
        forecast.forecast_counts(history, get_max_date(views.events()))
        .join(actual, ["city", "date"], "left")
        .select("city", "date", "forecast", F.zeroifnull("events").alias("actual"))
    )


def lookalike_audiences(spark: SparkSession, source: Source) -> DataFrame:
    """Build an equally sized lookalike audience from outside each active campaign's geofence."""
    views = Views(spark, source)
    audiences = campaign_audience(
        views.kept_events, views.campaigns(), get_max_date(views.events())
    )
    return lookalikes.lookalike_audiences(
        lookalikes.user_traits(views.kept_events), audiences
    )


def detect_automated_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each account as a human, bot or location spoofer, and give the reason."""
    return automation.detect_automated_accounts(
        materialize(Views(spark, source).events_city())
    )


def top_cities_of_people(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ten most active cities, excluding bots and location spoofers."""
    events = materialize(Views(spark, source).events_city())
    human_events = automation.exclude_flagged_accounts(
        events, automation.detect_automated_accounts(events)
    )
    return top_cities_by_activity(region_mart(human_events))


def flagged_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """Return bots and location spoofers as an exclusion list for the suggestion jobs."""
    return automation.flagged_accounts(detect_automated_accounts(spark, source))


def suggestions_of_people(spark: SparkSession, source: Source) -> DataFrame:
    """Return friend suggestions, excluding bots and location spoofers."""
    events = materialize(Views(spark, source).events_city())
    flagged = automation.flagged_accounts(automation.detect_automated_accounts(events))
    human_users = current_city(user_activity(events)).join(
        flagged, "user_id", "left_anti"
    )
    return friend_suggestions(events, human_users).select(
        *PAIR_COLUMNS, "zone_id", "local_time"
    )
