"""Query wrappers for the jobs: each reads a directory of raw tables and writes to scratch space."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomarts.marts import scorecard
from geomarts.marts.suggestions import PAIR_COLUMNS
from geomarts.plans import audit, maintenance, refresh
from geomarts.sources.inputs import Inputs
from geomarts.sources.scratch import materialize, new_scratch_path

# Default date range for `backfill_events_city`.
BACKFILL_RANGE = (date(2025, 2, 1), date(2025, 2, 28))

_DELIVERY_ID = "next"


def refresh_all_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh and return the partition sizes of the four tables."""
    inputs = Inputs(spark, data_dir)
    root = new_scratch_path(spark, "lake")
    sources = inputs.path("geo_events"), inputs.path("geo_t")
    return refresh.refresh_all_marts(
        spark, *sources, f"{root}/events_city", f"{root}/marts"
    )
