"""City scorecard: one row per city, built from the stored marts only."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomarts.marts.regions import monthly_totals
from geomarts.marts.suggestions import PAIR_COLUMNS
from geomarts.sources.layout import dm_rec_sys_table, dm_region_table, dm_user_table

_ACTIVITY = ("messages", "reactions", "subscriptions", "registrations")
_COUNTS = (
    "users",
    "residents",
    "visitors",
    *_ACTIVITY,
    "suggestions",
    "suggested_users",
)


def city_scorecard(spark: SparkSession, marts_path: str) -> DataFrame:
    """Summarize each city's audience, visitors, activity, registrations and friend suggestions.

    Visitors are users who have been to the city but have a different home city. No events are
    read, and the report fails if any mart is missing or partially written.
    """
    users, regions, pairs = (
        table(spark, marts_path).read()
        for table in (dm_user_table, dm_region_table, dm_rec_sys_table)
    )
    # `travel_array` always includes the user's current city and home city.
    audience = users.withColumn(
        "city", F.explode(F.array_distinct("travel_array"))
    ).selectExpr(
        "city",
        "int(city = act_city) AS users",
        "int(city = home_city) AS residents",
        "int(city <> home_city) AS visitors",
    )
    activity = monthly_totals(regions).drop("month").toDF("city", *_ACTIVITY)
    suggestion_counts = (
        pairs.select(
            F.col("zone_id").alias("city"),
            F.explode(F.array(*PAIR_COLUMNS)).alias("user_id"),
        )
        .groupBy("city")
        .agg(
            F.expr("count(*) DIV 2 AS suggestions"),
            F.count_distinct("user_id").alias("suggested_users"),
        )
    )
    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    totals = (F.zeroifnull(F.sum(name)).alias(name) for name in _COUNTS)
    return (
        reduce(union_by_name, (audience, activity, suggestion_counts))
        .groupBy("city")
        .agg(*totals)
    )
