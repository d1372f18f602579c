"""Maintenance jobs that rewrite a range of `events_city` date partitions, leaving others intact."""

from datetime import date

from pyspark.sql import SparkSession

from geomarts.marts.events import geocode_events
from geomarts.plans.indexes import EventIndexes
from geomarts.sources.inputs import read_gazetteer
from geomarts.sources.layout import (
    events_city_with_declared_schema,
    events_city_with_stored_schema,
)
from geomarts.sources.scratch import scratch_scope
from geomarts.sources.tables import Table


def _list_date_partitions(table: Table, first_date: date, last_date: date) -> list[str]:
    """Recover any interrupted write, then list the stored partitions in an inclusive date range."""
    if first_date > last_date:
        raise ValueError(f"the range from {first_date} to {last_date} is empty")
    table.recover()
    return [
        day
        for day in table.partitions()
        if first_date <= date.fromisoformat(day) <= last_date
    ]


def backfill_events_city(
    spark: SparkSession,
    gazetteer_path: str,
    events_city_path: str,
    first_date: date,
    last_date: date,
) -> Table:
    """Re-geocode the stored events in a date range using a corrected gazetteer.

    No rows are added or removed, and deduplication is not rerun. The marts are not updated;
    rebuild them afterwards.
    """
    gazetteer = read_gazetteer(spark, gazetteer_path)
    table = events_city_with_declared_schema(spark, events_city_path)
    dates = _list_date_partitions(table, first_date, last_date)
    # Invalidate this index because it also stores cities. The next incremental batch rebuilds it.
    EventIndexes(table).by_actor.withdraw()
    with scratch_scope(spark):
        table.replace_partitions(dates, geocode_events(table.read(dates), gazetteer))
    return table


def compact_events_city(
    spark: SparkSession,
    events_city_path: str,
    first_date: date = date.min,
    last_date: date = date.max,
    target_bytes: int = 128 << 20,
) -> Table:
    """Compact the small files left by incremental and streaming writes, in all dates or a range.

    Each partition ends up with at most ceil(partition bytes / `target_bytes`) files. Partitions
    already within that limit are skipped.
    """
    if target_bytes < 1:
        raise ValueError(f"target_bytes must be positive, not {target_bytes}")
    table = events_city_with_stored_schema(spark, events_city_path)
    table.compact(_list_date_partitions(table, first_date, last_date), target_bytes)
    return table


def reindex_events_city(spark: SparkSession, events_city_path: str) -> None:
    """Rebuild the table's indexes as compacted files, using the current bucket configuration."""
    table = events_city_with_declared_schema(spark, events_city_path)
    table.recover()
    EventIndexes(table).write(table.read())
