"""Stage-layer audits: delivery profiling, heavy hitters and row count reconciliation."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geomarts.functions.clock import day_of, month_of, week_of
from geomarts.functions.events import EVENT_TYPES, actor_id, event_time
from geomarts.functions.geo import has_valid_coordinates
from geomarts.marts.events import with_nearest_city
from geomarts.marts.regions import located_message_time
from geomarts.operators.ranking import top_per_group
from geomarts.operators.skew import SkewedKeys
from geomarts.sources.scratch import materialize


def profile_deliveries(stage: DataFrame) -> DataFrame:
    """Count rows, distinct records, and re-sent, unlocated and late records per date.

    Every record after the first with the same event payload is re-sent. Counting the originals
    per date is therefore enough, which avoids shuffling all duplicates of an event to one task.
    """
    delay_days = F.datediff("date", day_of(event_time()))
    records = stage.groupBy(
        "event_id",
        "date",
        F.col("event").isNotNull().alias("has_event"),
        has_valid_coordinates().alias("located"),
        delay_days.alias("delay"),
    ).agg(F.count("*").alias("copies"))
    is_late = F.col("delay") > 0
    daily_stats = records.groupBy("date").agg(
        F.sum("copies").alias("row_count"),
        F.count("*").alias("records"),
        F.count_if("has_event").alias("with_event"),
        F.count_if(~F.col("located")).alias("unlocated"),
        F.count_if(is_late).alias("late"),
        F.max(F.when(is_late, F.col("delay"))).alias("max_days_late"),
    )
    original_counts = (
        stage.dropna(subset="event")
        .groupBy("event")
        .agg(F.min_by("date", "event_id").alias("date"))
        .groupBy("date")
        .agg(F.count("*").alias("originals"))
    )
    resent_count = (F.col("with_event") - F.zeroifnull("originals")).alias("resent")
    return daily_stats.join(original_counts, "date", "left").select(
        "date",
        "row_count",
        "records",
        resent_count,
        "unlocated",
        "late",
        "max_days_late",
    )


def find_resent_events(stage: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Find events sent under multiple ids, with the retained record and how the duplicates differ.

    `city_in_doubt` flags duplicates that map to different cities, where the choice of record
    matters. Exact duplicates are collapsed first, then a hash prefilter drops nearly all events.
    """
    hashed = stage.withColumn("hash", F.xxhash64("event"))
    records = hashed.groupBy(*hashed.columns).count()
    is_resent = (F.min("event_id") < F.max("event_id")).alias("is_resent")
    candidate_hashes = materialize(
        hashed.groupBy("hash").agg(is_resent).filter("is_resent")
    )
    retained_record = F.min(F.struct(F.isnull("dist"), "dist", "event_id", "city"))
    candidates = (
        SkewedKeys(hashed, ["hash"]).join(records, candidate_hashes).drop("is_resent")
    )
    return (
        with_nearest_city(candidates, gazetteer)
        .groupBy("hash", "event")
        .agg(
            retained_record["event_id"].alias("event_id"),
            retained_record["city"].alias("city"),
            F.coalesce(F.min("city") != F.max("city"), F.lit(False)).alias(
                "city_in_doubt"
            ),
            F.sum("count").alias("row_count"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            is_resent,
        )
        .filter("is_resent")
        .drop("hash", "event", "is_resent")
    )


def _entries(*outcome_counts: tuple[Column | str, Column | int]) -> Column:
    """Generate one (`outcome`, `row_count`) row per argument."""
    structs = (
        F.struct(
            F.lit(outcome).alias("outcome"),
            F.lit(row_count).cast("long").alias("row_count"),
        )
        for outcome, row_count in outcome_counts
    )
    return F.inline(F.array(*structs))


def reconcile_region_mart(stage: DataFrame, events_city: DataFrame) -> DataFrame:
    """Count the stage rows included in or excluded from the region mart, by month and reason.

    Every record is first counted as `same_event`. Each `events_city` row then decrements that
    count and increments its own outcome, which avoids joining the two tables.
    """
    month = month_of("date").alias("month")
    records = stage.groupBy("event_id", month).agg(F.count("*").alias("copies"))
    initial_counts = records.select(
        "month", _entries(("repeated", F.col("copies") - 1), ("same_event", 1))
    )

    event_outcome = (
        F.when(F.col("event_type").isNull(), "null_type")
        .when(~F.col("event_type").isin(*EVENT_TYPES), "other_type")
        .when(F.col("city").isNull(), "counted_by_fallback")
        .otherwise("counted")
    )
    user_counts = events_city.groupBy(
        actor_id().alias("user_id"), month, event_outcome.alias("fate")
    ).agg(
        F.count("*").alias("events"), F.count(located_message_time()).alias("messages")
    )
    final_outcome = (
        F.when(F.col("user_id").isNull(), "no_actor")
        .when(
            F.sum("messages").over(Window.partitionBy("user_id")) == 0,
            "no_message_city",
        )
        .otherwise(F.col("fate"))
    )
    adjustments = user_counts.withColumn("fate", final_outcome).select(
        "month",
        _entries((F.col("fate"), F.col("events")), ("same_event", -F.col("events"))),
    )
    mismatch_error = F.raise_error(
        F.lit("events_city holds events that are not in the stage layer")
    )
    return (
        initial_counts.unionByName(adjustments)
        .groupBy("month", "outcome")
        .agg(F.sum("row_count").alias("row_count"))
        .filter(
            F.when(F.col("row_count") < 0, mismatch_error).otherwise(
                F.col("row_count") > 0
            )
        )
    )


def find_heavy_hitters(stage: DataFrame, min_share: float = 0.009) -> DataFrame:
    """Find the senders and channels that appear in at least `min_share` of a week's rows.

    The counts are exact, and map-side partial aggregation keeps hot keys from skewing the
    shuffle. At most 1 / `min_share` ids per week can qualify, so only that many top ids are
    compared with the weekly total.
    """
    unpivot_expr = (
        "stack(2, 'sender', event.message_from, 'channel', event.subscription_channel)"
    )
    group_keys = ["kind", "week"]
    occurrences = stage.select(
        F.expr(unpivot_expr).alias("kind", "id"), week_of("date").alias("week")
    ).dropna()
    counts = occurrences.groupBy(*group_keys, "id").agg(F.count("*").alias("events"))
    return (
        top_per_group(
            counts, group_keys, [F.desc("events"), "id"], math.ceil(1 / min_share)
        )
        .join(
            occurrences.groupBy(*group_keys).agg(F.count("*").alias("total")),
            group_keys,
        )
        .filter(F.col("events") >= min_share * F.col("total"))
        .drop("rank")
    )
