"""Build `events_city` from stage rows: one row per event, with its nearest city."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geomarts.operators.nearest import nearest_join
from geomarts.operators.ranking import first_per_group
from geomarts.operators.runs import gathered, run_of
from geomarts.operators.screening import Screen
from geomarts.sources import schemas
from geomarts.sources.scratch import COMPACT_CODEC, materialize


def with_nearest_city(df: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Add `dist`, `city_id`, `city` and `timezone` of the entry nearest to `lat` and `lon`.

    Ties are broken by lowest id. All rows are preserved: the four columns are null if the row has
    no coordinates or no gazetteer entry has any.
    """
    sites = gazetteer.select(
        F.col("id").alias("site_id"),
        F.col("lat").alias("site_lat"),
        F.col("lng").alias("site_lon"),
        "city",
        "timezone",
    )
    return nearest_join(df, sites).withColumnRenamed("site_id", "city_id")


def deduplicate_records(stage: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `event_id` and `columns`, one row per id. Rows sharing an id are exact duplicates."""
    return stage.select("event_id", *columns).distinct()


def date_range(events: DataFrame) -> tuple[date, date] | tuple[None, None]:
    """Return the minimum and maximum `date` partition values."""
    return tuple(events.agg(F.min("date"), F.max("date")).first())


def geocode_events(events: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Convert stage or stored rows to `events_city` rows, recomputing the city. Keeps duplicates."""
    located = with_nearest_city(events.select(*schemas.STAGE_SCHEMA.names), gazetteer)
    return located.select(*schemas.EVENTS_CITY_SCHEMA.names)


def best_copies(located: DataFrame, *tie_breaks: str) -> DataFrame:
    """Deduplicate events, preferring the row nearest to a city (nulls last), then the lowest id."""
    # Leading with the hash lets Spark sort by one number and compare full events only on ties.
    dedup_keys = [F.xxhash64("event"), "event"]
    return first_per_group(
        located, dedup_keys, [F.asc_nulls_last("dist"), "event_id", *tie_breaks]
    )


def events_city(stage: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Assign each stage row its nearest city, then deduplicate to one row per distinct event."""
    return best_copies(geocode_events(stage, gazetteer))


def _resolve_duplicates(
    events: DataFrame, deduplicate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `deduplicate` to the duplicates in a stored table. Unique events skip the shuffle."""
    event_hash = F.xxhash64("event")
    duplicates, unique_events = Screen.of_repeats(events, event_hash).split(
        events, event_hash
    )
    return unique_events.union(
        materialize(
            deduplicate(duplicates).select(*unique_events.columns), COMPACT_CODEC
        )
    )


def deduplicate_stored_events(located: DataFrame) -> DataFrame:
    """Apply `best_copies` to a stored table using three scans and a small shuffle."""
    return _resolve_duplicates(located, best_copies)


def deduplicate_stage_events(stage: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Return the stored stage rows that `events_city` would keep, ready for `geocode_events`."""
    return _resolve_duplicates(
        stage, lambda duplicates: events_city(duplicates, gazetteer)
    )


def events_city_by_date(stage: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Build `events_city` from a stored stage table, partitioned to write few files per date."""
    stage_with_run = stage.withColumn("run", run_of("date"))
    null_run = {"run": F.lit(None).cast("long")}
    deduplicated = _resolve_duplicates(
        stage_with_run,
        lambda duplicates: events_city(duplicates, gazetteer).withColumns(null_run),
    )
    # Geocode after repartitioning to reduce the shuffle size.
    return geocode_events(gathered(deduplicated, stage_with_run, "date"), gazetteer)
