"""Social-graph queries over a folder of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from geomarts.marts.users import current_city, last_position
from geomarts.marts.views import Source, Views
from geomarts.social import channels, contacts, encounters, evaluation
from geomarts.sources.scratch import materialize
from geomarts.travel.history import find_arrivals


def contact_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """Return pairs of users who have messaged, with message counts in each direction."""
    return contacts.contact_pairs(Views(spark, source).events())


def friend_components(spark: SparkSession, source: Source) -> DataFrame:
    """Find the connected components of the friendship graph."""
    return contacts.friend_components(Views(spark, source).events())


def friend_communities(spark: SparkSession, source: Source) -> DataFrame:
    """Detect communities in the friendship graph."""
    return contacts.friend_communities(Views(spark, source).events())


def contact_influence(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each user's PageRank in the message graph."""
    return contacts.contact_influence(Views(spark, source).events())


def friends_of_friends(spark: SparkSession, source: Source) -> DataFrame:
    """Find users who have never messaged each other but have several mutual friends."""
    return contacts.friends_of_friends(Views(spark, source).events())


def intercity_messages(spark: SparkSession, source: Source) -> DataFrame:
    """Count messages sent between cities."""
    return contacts.count_intercity_messages(Views(spark, source).events_city())


def top_channels_per_city(spark: SparkSession, source: Source) -> DataFrame:
    """Return each city's ten most subscribed channels, with a measure of how local they are."""
    views = Views(spark, source)
    return channels.top_channels_per_city(
        views.channels, materialize(current_city(views.activity()))
    )


def channel_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Return each channel's five most similar channels by subscriber overlap."""
    return channels.compute_channel_overlap(Views(spark, source).channels)


def approx_similar_subscribers(spark: SparkSession, source: Source) -> DataFrame:
    """Find user pairs with at least four channels each and Jaccard similarity of at least 0.5."""
    return channels.similar_subscribers(Views(spark, source).channels)


def nearest_users(spark: SparkSession, source: Source) -> DataFrame:
    """Find each user's five nearest neighbors by last known position."""
    return encounters.find_nearest_users(
        last_position(Views(spark, source).events_city())
    )


def co_located_users(spark: SparkSession, source: Source) -> DataFrame:
    """Find users who were within 200 metres and ten minutes of each other on several days."""
    return encounters.co_located_users(Views(spark, source).events())


def friend_distances(spark: SparkSession, source: Source) -> DataFrame:
    """Count friend pairs by distance between last positions, to evaluate the suggestion radius."""
    views = Views(spark, source)
    friends = materialize(contacts.build_friend_pairs(views.events()))
    return encounters.count_friends_by_distance(
        friends, materialize(last_position(views.events_city()))
    )


def travel_companions(spark: SparkSession, source: Source) -> DataFrame:
    """Find friends who made the same trip on the same day."""
    views = Views(spark, source)
    friends = materialize(contacts.build_friend_pairs(views.events()))
    return encounters.find_travel_companions(friends, find_arrivals(views.activity()))


def top_suggestions_per_user(spark: SparkSession, source: Source) -> DataFrame:
    """Return the top five friend suggestions shown to each user."""
    return evaluation.top_suggestions(Views(spark, source).suggestions())


def suggestion_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Count the pairs per city that remain after each friend suggestion rule."""
    views = Views(spark, source)
    return evaluation.compute_suggestion_funnel(
        views.kept_events, views.users, views.suggestions()
    )


def suggestion_radius_sweep(spark: SparkSession, source: Source) -> DataFrame:
    """Compute suggestion counts and user coverage at radii from 250 metres to 2 km."""
    views = Views(spark, source)
    max_radius_suggestions = views.suggestions(
        radius_km=max(evaluation.SWEEP_RADII_M) / 1000
    )
    return evaluation.compute_radius_sweep(max_radius_suggestions, views.users)


def suggestion_backtest(spark: SparkSession, source: Source) -> DataFrame:
    """Measure how well the suggestions predict new contacts in the next incremental batch."""
    views = Views(spark, source)
    return evaluation.backtest(
        views.suggestions(), views.users, views.events(), views.delivery()
    )


def suggestion_hops(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each suggested pair's hop count in the friendship graph."""
    views = Views(spark, source)
    return evaluation.compute_suggestion_hops(views.suggestions(), views.events())
