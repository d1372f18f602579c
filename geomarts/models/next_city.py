"""Predict the next city each user will visit.

Candidates are the user's previously visited cities and every city that anyone has travelled to from
their current one. A logistic regression trained on past moves scores the candidates.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geomarts.functions.clock import day_of
from geomarts.models.learning import HORIZON, fit_probability_model
from geomarts.operators.ranking import first_per_group
from geomarts.operators.skew import lookup_join, many_to_many_join
from geomarts.sources.scratch import materialize
from geomarts.travel.history import find_arrivals

_USER_HISTORY_FEATURES = ("visits", "time_share", "is_previous")
_FEATURES = (
    "sign(visits)",
    "log1p(visits)",
    "time_share",
    "sqrt(time_share)",
    "is_previous",
    "route_share",
    "sqrt(route_share)",
    "time_share_here",
)


def _get_latest_activity(activity: DataFrame) -> DataFrame:
    latest = activity.groupBy("user_id").agg(
        F.max(F.struct("ts", "event_id", "city")).alias("last")
    )
    return materialize(
        latest.selectExpr("user_id", "last.city AS act_city", "last.ts AS last_ts")
    )


def get_actual_next_cities(activity: DataFrame, later_activity: DataFrame) -> DataFrame:
    """Return `actual_city`: the first different city each user visits after their last activity."""
    return (
        lookup_join(later_activity, _get_latest_activity(activity), ["user_id"])
        .filter("ts > last_ts AND city <> act_city")
        .groupBy("user_id")
        .agg(F.min_by("city", F.struct("ts", "event_id")).alias("actual_city"))
    )


class _CityCandidates:
    """Generates candidate (`user_id`, `city`) rows with their features.

    `here` holds each user's `act_city` and visited cities (`known`). `routes` holds the outbound
    routes from each city, with user history features set to zero as for an unvisited destination.
    """

    def __init__(
        self, activity: DataFrame, arrivals: DataFrame, fallback_cities: list[str]
    ):
        user_window = Window.partitionBy("user_id")
        recency_window = user_window.orderBy(F.desc("last"))
        visits = arrivals.groupBy("user_id", "city").agg(F.count("*").alias("visits"))
        self._own = materialize(
            activity.groupBy("user_id", "city")
            .agg(
                F.count("*").alias("events"),
                F.max(F.struct("ts", "event_id")).alias("last"),
            )
            .join(visits, ["user_id", "city"])
            .withColumn(
                "time_share", F.col("events") / F.sum("events").over(user_window)
            )
            .withColumn("recency", F.row_number().over(recency_window))
            .withColumn("is_previous", (F.col("recency") == 2).cast("int"))
            .withColumn("act_city", F.first("city").over(recency_window))
            .withColumn("time_share_here", F.first("time_share").over(recency_window))
            .withColumn(
                "known",
                F.when(F.col("recency") == 1, F.collect_list("city").over(user_window)),
            )
            .drop("events", "last")
        )
        self.here = self._own.filter("recency = 1").select(
            "user_id", "act_city", "time_share_here", "known"
        )
        departures = F.sum("count").over(Window.partitionBy("act_city"))
        fallback_city = F.explode(F.lit(fallback_cities).cast("array<string>")).alias(
            "city"
        )
        self.routes = materialize(
            arrivals.dropna(subset="from_city")
            .groupBy(F.col("from_city").alias("act_city"), "city")
            .agg(F.count_distinct("user_id").alias("count"))
            .withColumn("route_share", F.col("count") / (departures + 1))
            .unionByName(
                self.here.select("act_city", fallback_city), allowMissingColumns=True
            )
            .groupBy("act_city", "city")
            .agg(F.zeroifnull(F.max("route_share")).alias("route_share"))
        ).withColumns(dict.fromkeys(_USER_HISTORY_FEATURES, F.lit(0)))

    def visited(self) -> DataFrame:
        """Return each user's visited cities, including the current one."""
        candidates = lookup_join(
            self._own.drop("recency", "known"),
            self.routes.drop(*_USER_HISTORY_FEATURES),
            ["act_city", "city"],
            "left",
        )
        return candidates.fillna({"route_share": 0.0})

    def unvisited(self, users: DataFrame) -> DataFrame:
        """Return all unvisited candidates for `users`, generated on all cores after any shuffle."""
        selected_users = materialize(self.here.join(users, "user_id"))
        return self._unknown(
            many_to_many_join(selected_users, self.routes, ["act_city"])
        )

    def best_unvisited(self, probability: Column) -> DataFrame:
        """Return a shortlist of unvisited candidates per user that includes the most probable one.

        Routes to unvisited cities rank the same for all users in a city, so the best candidate for
        a user who has visited n cities is among the top n + 1.
        """
        sort_cols = [probability.desc(), F.desc("route_share"), "city"]
        ranked = (
            self.routes.withColumn("time_share_here", F.lit(1.0))
            .withColumn(
                "rank",
                F.row_number().over(Window.partitionBy("act_city").orderBy(*sort_cols)),
            )
            .drop("time_share_here")
        )
        user_ranks = self.here.withColumn(
            "rank", F.explode(F.sequence(F.lit(1), F.size("known") + 1))
        )
        candidates = lookup_join(user_ranks, materialize(ranked), ["act_city", "rank"])
        return self._unknown(candidates.drop("rank"))

    @staticmethod
    def _unknown(candidates: DataFrame) -> DataFrame:
        return candidates.filter(~F.array_contains("known", F.col("city"))).drop(
            "known"
        )


def predict_next_city(
    activity: DataFrame, gazetteer: DataFrame, as_of_date: date
) -> DataFrame:
    """Return each user's `act_city` and `predicted_city` (null only if no other city exists)."""
    arrivals = materialize(find_arrivals(activity))
    # Cities with no visit or route history all score the same, so the busiest is the fallback.
    # Take two, since one may be the user's current city.
    destinations = (
        arrivals.dropna(subset="from_city")
        .select("city")
        .union(gazetteer.select("city"))
    )
    top_cities = (
        destinations.groupBy("city").count().orderBy(F.desc("count"), "city").take(2)
    )
    fallback_cities = [row.city for row in top_cities]
    is_other_city = F.col("city") != F.col("act_city")

    is_past = day_of("ts") <= F.lit(as_of_date - 2 * HORIZON)
    training_candidates = _CityCandidates(
        activity.filter(is_past), arrivals.filter(is_past), fallback_cities
    )
    labels = materialize(
        get_actual_next_cities(activity.filter(is_past), activity.filter(~is_past))
    )
    examples = (
        training_candidates.visited()
        .join(labels, "user_id")
        .unionByName(training_candidates.unvisited(labels))
        .filter(is_other_city)
        .withColumn("outcome", F.col("city") == F.col("actual_city"))
    )
    probability = fit_probability_model(examples, _FEATURES)

    current_candidates = _CityCandidates(activity, arrivals, fallback_cities)
    candidates = current_candidates.visited().unionByName(
        current_candidates.best_unvisited(probability)
    )
    scored = candidates.withColumn("chance", F.when(is_other_city, probability))
    sort_cols = [
        F.desc_nulls_last("chance"),
        F.desc("time_share"),
        F.desc("route_share"),
        "city",
    ]
    top_candidates = first_per_group(scored, ["user_id"], sort_cols)
    predicted_city = F.when(is_other_city, F.col("city")).alias("predicted_city")
    return top_candidates.select("user_id", "act_city", predicted_city)
