"""Message and friendship graphs. Two users are friends if each has messaged the other."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomarts.functions.events import is_direct_message
from geomarts.marts.suggestions import PAIR_COLUMNS, canonical_pair, contacted_pairs
from geomarts.marts.users import user_activity
from geomarts.operators.contraction import (
    both_directions,
    detect_communities,
    connected_components,
)
from geomarts.operators.ordered import as_of_lookup
from geomarts.operators.overlap import find_pairs_sharing_multiple_items
from geomarts.operators.pagerank import pagerank
from geomarts.sources.scratch import materialize

_SENDER = "event.message_from"
_RECIPIENT = "event.message_to"


def _distinct_messages(stage: DataFrame) -> DataFrame:
    return stage.filter(is_direct_message()).select("event").distinct()


def contact_pairs(stage: DataFrame) -> DataFrame:
    """Return the user pairs who have messaged, with distinct message counts in each direction."""
    is_left_to_right = F.col(_SENDER) < F.col(_RECIPIENT)
    return (
        _distinct_messages(stage)
        .groupBy(*canonical_pair(_SENDER, _RECIPIENT))
        .agg(
            F.count_if(is_left_to_right).alias("left_to_right"),
            F.count_if(~is_left_to_right).alias("right_to_left"),
        )
        .withColumn("mutual", F.least("left_to_right", "right_to_left") > 0)
    )


def build_friend_pairs(events: DataFrame) -> DataFrame:
    """Return the friend pairs without reading message bodies."""
    is_left_to_right = F.col(_SENDER) < F.col(_RECIPIENT)
    return (
        events.filter(is_direct_message())
        .groupBy(*canonical_pair(_SENDER, _RECIPIENT))
        .agg(
            (F.bool_or(is_left_to_right) & F.bool_or(~is_left_to_right)).alias("mutual")
        )
        .filter("mutual")
        .drop("mutual")
    )


def build_friend_edges(events: DataFrame) -> DataFrame:
    """Return friendships as (`node`, `neighbour`) edges in both directions."""
    return both_directions(build_friend_pairs(events), *PAIR_COLUMNS)


def friend_components(events: DataFrame) -> DataFrame:
    """Assign each user with a friend to a connected component of the friendship graph."""
    return connected_components(build_friend_edges(events)).toDF(
        "user_id", "component_id", "component_size"
    )


def friend_communities(events: DataFrame) -> DataFrame:
    """Return the community and friend count of each user with at least one friend."""
    edges = materialize(build_friend_edges(events))
    degrees = edges.groupBy("node").agg(F.count("*").alias("friends"))
    return (
        detect_communities(edges)
        .join(degrees, "node")
        .selectExpr("node AS user_id", "group AS community_id", "friends")
    )


def contact_influence(stage: DataFrame) -> DataFrame:
    """Compute each user's PageRank in the message graph, weighting edges by message count."""
    edges = (
        _distinct_messages(stage)
        .groupBy(F.col(_SENDER).alias("node"), F.col(_RECIPIENT).alias("neighbour"))
        .agg(F.count("*").alias("weight"))
    )
    return pagerank(materialize(edges)).withColumnRenamed("node", "user_id")


def friends_of_friends(events: DataFrame) -> DataFrame:
    """Find pairs who never messaged but share two or more friends, with their Adamic-Adar score."""
    pairs = find_pairs_sharing_multiple_items(
        materialize(build_friend_edges(events)), weight=1 / F.log("holders")
    )
    candidates = pairs.toDF(*PAIR_COLUMNS, "common_friends", "score")
    return candidates.join(contacted_pairs(events), PAIR_COLUMNS, "left_anti")


def count_intercity_messages(events_city: DataFrame) -> DataFrame:
    """Count messages and senders per city pair, using the recipient's city as of each message."""
    recipient = F.when(is_direct_message(), F.col(_RECIPIENT)).alias("recipient")
    # Each event yields a location row for its actor; a message adds a lookup row for its recipient.
    unpivot_expr = "stack(2, user_id, NULL, recipient, user_id) AS (user_id, sender)"
    timeline = (
        user_activity(events_city, recipient)
        .selectExpr(unpivot_expr, "ts", "event_id", "city AS from_city")
        .dropna(subset="user_id")
    )
    return (
        as_of_lookup(
            timeline, F.col("sender").isNotNull(), "to_city", F.col("from_city")
        )
        .dropna(subset="to_city")
        .groupBy("from_city", "to_city")
        .agg(
            F.count("*").alias("messages"), F.count_distinct("sender").alias("senders")
        )
    )
