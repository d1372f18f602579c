"""Infer a user's city from other users' cities by weighted voting.

Contacts vote for their own city. Each of the user's circles (a channel, a friend's friends, or all
users as a fallback) votes for the most common city among its other members, weighted by the share
who live there. The user's own city is always excluded (leave-one-out), so users with a known city
can be used for evaluation without label leakage.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomarts.marts.suggestions import PAIR_COLUMNS, contacted_pairs, user_channels
from geomarts.operators.contraction import both_directions
from geomarts.operators.skew import lookup_join
from geomarts.social.contacts import build_friend_edges
from geomarts.sources.scratch import materialize

# Pseudo-count added to a circle's member count to discount the votes of small circles.
_PRIOR_MEMBERS = 2

# A contact's vote has weight 0.5 when they have this many contacts of their own.
_CONTACT_WEIGHT_SMOOTHING = 20


def _circle_votes(
    events: DataFrame, friends: DataFrame, known_cities: DataFrame
) -> DataFrame:
    all_users = known_cities.select("user_id").union(friends.select("node")).distinct()
    circles = (
        user_channels(events)
        .selectExpr("user_id", "'channel' AS kind", "channel_id AS circle")
        .union(friends.selectExpr("node", "'friends'", "neighbour"))
        .union(all_users.selectExpr("user_id", "'everyone'", "0L"))
    )
    members = materialize(lookup_join(circles, known_cities, ["user_id"], "left"))
    # The top two cities suffice: excluding one member can only promote the runner-up.
    top_cities = (
        members.dropna(subset="known_city")
        .groupBy("kind", "circle", F.col("known_city").alias("city"))
        .count()
        .groupBy("kind", "circle")
        .agg(
            F.expr(
                "slice(sort_array(collect_list(struct(count, city)), false), 1, 2) AS top"
            ),
            F.sum("count").alias("known"),
        )
    )
    leave_one_out_count = (
        "struct(t.count - int(t.city <=> known_city) AS count, t.city AS city)"
    )
    smoothed_total = f"known - int(known_city IS NOT NULL) + {_PRIOR_MEMBERS}"
    return (
        lookup_join(members, top_cities, ["kind", "circle"])
        .selectExpr(
            "*", f"array_max(transform(top, t -> {leave_one_out_count})) AS best"
        )
        .filter("best.count > 0")
        .selectExpr(
            "user_id", "best.city", f"pow(best.count / ({smoothed_total}), 2) AS weight"
        )
    )


def _contact_votes(events: DataFrame, known_cities: DataFrame) -> DataFrame:
    contacts = materialize(both_directions(contacted_pairs(events), *PAIR_COLUMNS))
    voters = (
        contacts.groupBy("node").count().join(known_cities.toDF("node", "city"), "node")
    )
    return lookup_join(contacts, voters, ["node"]).selectExpr(
        "neighbour AS user_id",
        "city",
        f"{_CONTACT_WEIGHT_SMOOTHING} / ({_CONTACT_WEIGHT_SMOOTHING} + count) AS weight",
    )


def infer_cities(
    events: DataFrame, users: DataFrame, gazetteer: DataFrame
) -> DataFrame:
    """Return `known_city` (`users.act_city`) and `predicted_city` for each user with a friend."""
    known_cities = materialize(users.selectExpr("user_id", "act_city AS known_city"))
    friends = materialize(build_friend_edges(events))
    predictions = (
        _circle_votes(events, friends, known_cities)
        .union(_contact_votes(events, known_cities))
        .groupBy("user_id", "city")
        .agg(F.round(F.sum("weight"), 9).alias("weight"))
        .groupBy("user_id")
        .agg(F.max(F.struct("weight", "city"))["city"].alias("winner"))
    )
    # If only one user has a known city, that user gets no votes, so fall back to an arbitrary city.
    fallback_city = (
        None if known_cities.isEmpty() else gazetteer.agg(F.min("city")).first()[0]
    )
    return (
        friends.selectExpr("node AS user_id")
        .distinct()
        .join(known_cities, "user_id", "left")
        .join(predictions, "user_id", "left")
        .select(
            "user_id",
            "known_city",
            F.coalesce("winner", F.lit(fallback_city)).alias("predicted_city"),
        )
    )
