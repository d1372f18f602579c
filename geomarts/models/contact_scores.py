"""Predict the probability that each suggested pair of users starts messaging.

Users tend to message people who live nearby and share contacts with them, especially when there are
few alternatives. A logistic regression learns the weight of each of these features.
"""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomarts.functions.events import actor_id, is_direct_message
from geomarts.functions.geo import distance_km, has_valid_coordinates
from geomarts.functions.grid import BandGrid
from geomarts.marts.suggestions import (
    PAIR_COLUMNS,
    RADIUS_KM,
    canonical_pair,
    contacted_pairs,
    friend_suggestions,
    user_channels,
)
from geomarts.marts.users import current_city, user_activity
from geomarts.models.learning import (
    HORIZON,
    active_days,
    compute_activity_features,
    fit_probability_model,
)
from geomarts.operators.contraction import both_directions
from geomarts.operators.overlap import find_shared_items, with_holder_count
from geomarts.operators.ranking import first_per_group
from geomarts.operators.skew import lookup_pair_attributes, lookup_join
from geomarts.sources.scratch import materialize

_NEIGHBOURHOOD_GRID = BandGrid(2.0)
_BLOCK_GRID = BandGrid(0.7)

_FEATURES = (
    "1 / (1 + pow(usual_km / 1.5, 4))",
    "ln(0.5 + least(usual_km, 30))",
    "sqrt(common_contacts)",
    "ln(smallest_channel)",
    "ln(left_neighbours + right_neighbours)",
    "log1p(left_contacts + right_contacts)",
    "log1p(left_new_contacts + right_new_contacts)",
    "log1p(greatest(left_days_idle, right_days_idle))",
    "log1p(least(left_days_known, right_days_known))",
)


def with_contacted(
    pairs: DataFrame, events: DataFrame, output_col: str = "contacted"
) -> DataFrame:
    """Add a flag for whether `events` contains a message between the two users of each pair."""
    contacted = contacted_pairs(events).withColumn(output_col, F.lit(True))
    return pairs.join(contacted, PAIR_COLUMNS, "left").fillna({output_col: False})


def _get_primary_locations(events_city: DataFrame) -> DataFrame:
    """Return each user's mean position in their most frequent cell, with a `neighbours` count."""
    user_cells = (
        events_city.filter(has_valid_coordinates() & actor_id().isNotNull())
        .groupBy(actor_id().alias("user_id"), _NEIGHBOURHOOD_GRID.cell().alias("cell"))
        .agg(
            F.count("*").alias("events"),
            F.avg("lat").alias("lat"),
            F.avg("lon").alias("lon"),
        )
    )
    top_cells = first_per_group(user_cells, ["user_id"], [F.desc("events"), "cell"])
    locations = materialize(top_cells.select("user_id", "lat", "lon"))
    users_per_cell = locations.groupBy(_BLOCK_GRID.cell().alias("cell")).count()
    nearby_cells = lookup_join(
        _BLOCK_GRID.covering(locations, RADIUS_KM), users_per_cell, ["cell"]
    )
    return nearby_cells.groupBy(*locations.columns).agg(
        F.sum("count").alias("neighbours")
    )


def _build_contact_edges(events_city: DataFrame) -> DataFrame:
    """Build bidirectional (`node`, `neighbour`) edges, with the first contact date as `since`."""
    return (
        events_city.filter(is_direct_message())
        .groupBy(*canonical_pair("event.message_from", "event.message_to"))
        .agg(F.min("date").alias("since"))
        .transform(both_directions, *PAIR_COLUMNS, "since")
    )


def _compute_overlap_features(
    pairs: DataFrame, channels: DataFrame, edges: DataFrame
) -> DataFrame:
    """Compute each pair's `common_contacts` and the size of their smallest shared channel.

    Each mutual contact is weighted inversely to their own contact count.
    """
    subscriptions = channels.selectExpr(
        "user_id AS member", "struct(false AS is_contact, channel_id AS id) AS item"
    )
    contacts = edges.selectExpr("node", "struct(true AS is_contact, neighbour AS id)")
    user_items = with_holder_count(materialize(subscriptions.union(contacts)))
    return (
        find_shared_items(
            pairs.select(*PAIR_COLUMNS),
            materialize(user_items.select("member", "item", "holders")),
        )
        .groupBy(*PAIR_COLUMNS)
        .agg(
            F.expr(
                "round(sum(IF(item.is_contact, 2 / holders, 0)), 9) AS common_contacts"
            ),
            F.expr("min(IF(item.is_contact, NULL, holders)) AS smallest_channel"),
        )
    )


def _build_suggestion_features(
    events_city: DataFrame, days: DataFrame, cutoff: date
) -> DataFrame:
    """Build the friend suggestions and their point-in-time features as of `cutoff`."""
    history = events_city.filter(F.col("date") <= cutoff)
    pairs = materialize(
        friend_suggestions(history, current_city(user_activity(history)))
    )
    edges = materialize(_build_contact_edges(history))
    contact_counts = edges.groupBy(F.col("node").alias("user_id")).agg(
        F.count("*").alias("contacts"),
        F.count_if(F.col("since") > cutoff - 2 * HORIZON).alias("new_contacts"),
    )
    user_features = materialize(
        _get_primary_locations(history)
        .join(compute_activity_features(days, cutoff), "user_id")
        .join(contact_counts, "user_id", "left")
        .fillna(0)
    )
    return (
        lookup_pair_attributes(pairs, user_features, PAIR_COLUMNS)
        .withColumn(
            "usual_km", distance_km("left_lat", "left_lon", "right_lat", "right_lon")
        )
        .join(
            _compute_overlap_features(pairs, user_channels(history), edges),
            PAIR_COLUMNS,
        )
    )


def score_suggestions(
    events_city: DataFrame, as_of_date: date, training_cutoffs: int = 3
) -> DataFrame:
    """Score the suggestions at `as_of_date` with a model trained on earlier suggestions.

    Training examples come from `training_cutoffs` earlier dates, spaced one horizon apart. Each is
    labelled with whether the pair had any message between them within the following horizon.
    """
    days = active_days(events_city)

    def build_examples(cutoff: date) -> DataFrame:
        label_events = events_city.filter(F.col("date") <= cutoff + HORIZON)
        return with_contacted(
            _build_suggestion_features(events_city, days, cutoff),
            label_events,
            "outcome",
        )

    examples = (
        build_examples(as_of_date - n * HORIZON) for n in range(1, training_cutoffs + 1)
    )
    score = fit_probability_model(reduce(DataFrame.unionByName, examples), _FEATURES)
    return _build_suggestion_features(events_city, days, as_of_date).select(
        *PAIR_COLUMNS, score.alias("score")
    )
