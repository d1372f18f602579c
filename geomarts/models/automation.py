"""Unsupervised detection of bots and location spoofing.

Nearly all accounts are human, so each signal's baseline is estimated from the accounts themselves,
using quantiles that are robust to a few bots. An account's anomaly score measures how far its
signals jointly exceed their baselines.
"""

import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomarts.functions.clock import seconds_between
from geomarts.functions.events import actor_id, is_direct_message, with_actor_and_time
from geomarts.functions.geo import distance_km, has_valid_coordinates
from geomarts.operators.ordered import user_timeline_window
from geomarts.operators.skew import lookup_join
from geomarts.social.contacts import build_friend_edges
from geomarts.sources.scratch import materialize
from geomarts.travel.history import is_impossible_travel

# Anomaly score, in standard deviations, above which an account is flagged.
SUSPICION_THRESHOLD = 6.0


class Signal(NamedTuple):
    """A SQL expression over `account_behaviour`, with a stddev floor and a z-score cap."""

    formula: str
    least_deviation: float
    greatest_excess: float = math.inf


# Smoothing constants in the denominators keep accounts with few events close to zero. Real users
# can be very active or very sociable, so those two signals are capped and neither can flag alone.
SIGNALS = {
    "volume": Signal("ln(events / (days + 1))", 0.3, greatest_excess=4.0),
    "mass_messaging": Signal("log1p(recipients - friends)", 0.5, greatest_excess=5.0),
    "sleepless": Signal("quiet_hours_events / (events + 50)", 0.05),
    "clockwork": Signal("equal_pauses / (events + 20)", 0.05),
    "repeated_text": Signal("(texts - distinct_texts) / (texts + 20)", 0.1),
    "teleporting": Signal("jumps / (steps + 30)", 0.025),
    "pinned_position": Signal("standstills / (steps + 50)", 0.15),
}


def _count_transitions(events: DataFrame) -> DataFrame:
    """Summarize the time gaps and distances between each account's consecutive events."""
    timed_events = events.select("user_id", "ts", "event_id", "lat", "lon").dropna(
        subset="ts"
    )
    prev_coords = "before.lat", "before.lon"
    transition_cols = {
        "seconds": seconds_between("before.ts", "ts"),
        "km": F.when(
            has_valid_coordinates() & has_valid_coordinates(*prev_coords),
            distance_km(*prev_coords, "lat", "lon"),
        ),
    }
    return (
        user_timeline_window()
        .previous(timed_events, "before", F.struct("ts", "lat", "lon"))
        .withColumns(transition_cols)
        .groupBy("user_id", F.round("seconds"))
        .agg(
            F.count("*").alias("pauses"),
            F.count("km").alias("steps"),
            F.count_if(is_impossible_travel()).alias("jumps"),
            F.count_if(F.col("km") == 0).alias("standstills"),
        )
        .groupBy("user_id")
        .agg(
            (F.max("pauses") - 1).alias("equal_pauses"),
            *(F.sum(name).alias(name) for name in ("steps", "jumps", "standstills")),
        )
    )


def account_behaviour(events_city: DataFrame) -> DataFrame:
    """Compute the per-account counts used by the signals, pre-aggregating before each shuffle."""
    events = with_actor_and_time(events_city).dropna(subset="user_id")
    six_hour_counts = (F.count_if(F.expr(f"hour(ts) DIV 6 = {n}")) for n in range(4))
    text_hash = F.when(F.length("event.message") > 0, F.xxhash64("event.message"))
    recipient = F.when(is_direct_message(), F.col("event.message_to"))
    totals = events.groupBy("user_id").agg(
        F.count("*").alias("events"),
        F.count_distinct("date").alias("days"),
        F.least(*six_hour_counts).alias("quiet_hours_events"),
    )
    message_counts = (
        events.dropna(subset="event.message_from")
        .groupBy("user_id")
        .agg(
            F.count(text_hash).alias("texts"),
            F.count_distinct(text_hash).alias("distinct_texts"),
            F.count_distinct(recipient).alias("recipients"),
        )
    )
    friend_counts = (
        build_friend_edges(events_city)
        .groupBy("node")
        .count()
        .toDF("user_id", "friends")
    )
    for counts in (message_counts, friend_counts, _count_transitions(events)):
        totals = totals.join(counts, "user_id", "left")
    return totals.fillna(0)


def detect_automated_accounts(
    events_city: DataFrame, threshold: float = SUSPICION_THRESHOLD
) -> DataFrame:
    """Return each account's `score` and `verdict`: `person`, `automated` or `faked_location`.

    `reasons` lists the signals that are more than three standard deviations above their median.
    """
    formulas = (f"{signal.formula} AS {name}" for name, signal in SIGNALS.items())
    signals = materialize(
        account_behaviour(events_city).selectExpr("user_id", "events", *formulas)
    )
    baselines = signals.agg(
        *(F.percentile_approx(name, [0.5, 0.9]) for name in SIGNALS)
    ).first()

    z_scores = {}
    for (name, signal), quantiles in zip(SIGNALS.items(), baselines):
        median, p90 = quantiles or (0.0, 0.0)
        # A normal distribution's 90th percentile is 1.28 standard deviations above its median.
        stddev = max((p90 - median) / 1.28, signal.least_deviation)
        z_score = F.greatest((F.col(name) - median) / stddev, F.lit(0.0))
        z_scores[name] = F.least(z_score, F.lit(signal.greatest_excess))

    squares = {name: F.col(name) ** 2 for name in SIGNALS}
    location_contribution = squares["teleporting"] + squares["pinned_position"]
    verdict = (
        F.when(F.col("score") <= threshold, "person")
        .when(2 * location_contribution > F.col("score") ** 2, "faked_location")
        .otherwise("automated")
    )
    reasons = F.array_compact(
        F.array(*(F.when(F.col(name) > 3, name) for name in SIGNALS))
    )
    return (
        signals.withColumns(z_scores)
        .withColumn("score", F.sqrt(sum(squares.values())))
        .select(
            "user_id",
            "events",
            "score",
            verdict.alias("verdict"),
            reasons.alias("reasons"),
        )
    )


def flagged_accounts(verdicts: DataFrame) -> DataFrame:
    """Return the accounts whose verdict is not `person`."""
    return verdicts.filter(F.col("verdict") != "person")


def exclude_flagged_accounts(events_city: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Filter the materialized `events_city` to exclude accounts flagged in `verdicts`."""
    flagged = materialize(flagged_accounts(verdicts).select("user_id"))
    user_events = events_city.withColumn("user_id", actor_id())
    return lookup_join(user_events, flagged, ["user_id"], "left_anti").drop("user_id")
