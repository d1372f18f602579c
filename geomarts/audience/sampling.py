"""User-level sampling. Sampling individual events would break streaks and travel histories."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomarts.functions.events import actor_id
from geomarts.operators.ordered import SlicedWindow
from geomarts.operators.screening import IdSet
from geomarts.operators.skew import SkewedKeys
from geomarts.sources.layout import events_city_table
from geomarts.sources.scratch import materialize


def sample_users_by_city(
    users: DataFrame, one_in: int = 20, seed: int = 0
) -> DataFrame:
    """Take a stratified sample of exactly `ceil(city_users / one_in)` users per `act_city`.

    Users are ranked by a seeded hash of their id, so row order and retries don't affect the sample.
    """
    user_hash = F.xxhash64(F.lit(seed), "user_id")
    window = SlicedWindow(["act_city"], ["lot", "user_id"], F.shiftright("lot", 52))
    ranked = window.row_number(
        users.select("user_id", "act_city", user_hash.alias("lot")), "place"
    )
    city_counts = users.groupBy("act_city").agg(F.count("*").alias("city_users"))
    return (
        SkewedKeys(users, ["act_city"])
        .join(ranked, materialize(city_counts))
        .filter((F.col("place") - 1) * one_in < F.col("city_users"))
        .select("user_id", "act_city", "city_users")
    )


def write_user_sample(
    events_city: DataFrame,
    users: DataFrame,
    sample_path: str,
    one_in: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Write sampled users' events as an `events_city` table; return the users with event counts."""
    sampled_users = materialize(sample_users_by_city(users, one_in, seed))
    table = events_city_table(events_city.sparkSession, sample_path)
    user_events = events_city.withColumn("user_id", actor_id())
    table.write(IdSet(sampled_users.select("user_id")).pick(user_events, ["user_id"]))
    counts = (
        table.read()
        .groupBy(actor_id().alias("user_id"))
        .agg(F.count("*").alias("events"))
    )
    return sampled_users.join(counts, "user_id")
