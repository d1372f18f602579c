"""Registry of report queries that can be run by name on a directory of raw tables."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from geomarts.audience import queries as audience
from geomarts.marts import queries as marts
from geomarts.marts.views import Source, Stored
from geomarts.models import queries as models
from geomarts.quality import queries as quality
from geomarts.social import queries as social
from geomarts.sources.scratch import scratch_scope
from geomarts.travel import queries as travel

Query = Callable[[SparkSession, Source], DataFrame]


def discover_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in a `queries` module, keyed by name."""
    functions = inspect.getmembers(module, inspect.isfunction)
    local_functions = (
        (name, query)
        for name, query in functions
        if query.__module__ == module.__name__
    )
    return {name: query for name, query in local_functions if not name.startswith("_")}


REPORTS: dict[str, Query] = {
    name: query
    for module in (marts, quality, travel, audience, social, models)
    for name, query in discover_queries(module).items()
}


def write_report(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output_path: str,
    events_city_path: str | None = None,
    marts_path: str | None = None,
) -> None:
    """Run a query on a directory of raw tables and write the result as Parquet to a new directory.

    If `events_city_path` is set, that table is reused, skipping city lookup and deduplication.
    If `marts_path` is set, the region mart and user cities are read from there. Stored tables are
    read in their current state, including all incremental loads applied to them.
    """
    with scratch_scope(spark):
        source = Stored(data_dir, events_city_path, marts_path)
        REPORTS[name](spark, source).write.parquet(output_path, "errorifexists")
