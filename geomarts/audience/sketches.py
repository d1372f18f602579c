"""Audience estimates from theta sketches: bounded summaries that support union and intersection.

A merged sketch retains the smallest user hashes, so an estimate depends only on the set of users,
not on row order or duplicates. It is exact as long as all hashes fit in the sketch.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from geomarts.audience.cities import city_visits
from geomarts.functions.clock import month_label, week_of
from geomarts.operators.skew import repartition_fixed
from geomarts.sources.schemas import DATE, TEXT, columns
from geomarts.sources.scratch import materialize
from geomarts.sources.tables import Table

# A sketch retains about 2 ** 14 hashes, which gives a standard error of 0.8%.
SKETCH_BITS = 14

# Cities are hashed into this many blocks, and each pair of blocks is compared by one task.
_CITY_BLOCKS = 16


def build_daily_sketches(events_city: DataFrame) -> DataFrame:
    """Build a theta `sketch` of user ids per city and date."""
    sketch = F.theta_sketch_agg("user_id", SKETCH_BITS).alias("sketch")
    return city_visits(events_city).groupBy("city", "date").agg(sketch)


def daily_sketches_table(spark: SparkSession, path: str) -> Table:
    """Return the table that stores the output of `build_daily_sketches`."""
    return Table(
        spark,
        path,
        columns(city=TEXT, date=DATE, sketch=BinaryType()),
        ("city", "date"),
    )


def estimate_audience_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Estimate weekly, monthly and all-time distinct users per city from daily sketches alone."""
    periods = F.create_map(
        *(F.lit("week"), week_of("date").cast("string")),
        *(F.lit("month"), month_label("date")),
        *(F.lit("all"), F.lit("all")),
    )
    return (
        daily_sketches.select(
            "city", "sketch", F.explode(periods).alias("grain", "period")
        )
        .groupBy("city", "grain", "period")
        .agg(
            F.theta_sketch_estimate(F.theta_union_agg("sketch", SKETCH_BITS)).alias(
                "users"
            )
        )
    )


def estimate_audience_overlap(daily_sketches: DataFrame) -> DataFrame:
    """Estimate shared users for each city pair. The cost per pair does not grow with user count."""
    city_sketches = materialize(
        daily_sketches.groupBy("city").agg(
            F.theta_union_agg("sketch", SKETCH_BITS).alias("sketch")
        )
    )

    def build_join_side(side: str, other_side: str) -> DataFrame:
        replicated = city_sketches.select(
            F.col("city").alias(f"city_{side}"),
            F.col("sketch").alias(f"sketch_{side}"),
            F.pmod(F.hash("city"), F.lit(_CITY_BLOCKS)).alias(f"block_{side}"),
            F.explode(F.sequence(F.lit(0), F.lit(_CITY_BLOCKS - 1))).alias(
                f"block_{other_side}"
            ),
        )
        return repartition_fixed(replicated, "block_a", "block_b")

    overlap = F.theta_sketch_estimate(F.theta_intersection("sketch_a", "sketch_b"))
    return (
        build_join_side("a", "b")
        .join(build_join_side("b", "a").hint("merge"), ["block_a", "block_b"])
        .filter(F.col("city_a") < F.col("city_b"))
        .select("city_a", "city_b", overlap.alias("common_users"))
    )
