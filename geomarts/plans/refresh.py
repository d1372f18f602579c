"""Resumable refresh of all four tables in dependency order."""

import hashlib
import logging
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomarts.marts.suggestions import RADIUS_KM
from geomarts.marts.users import HOME_DAYS
from geomarts.plans.build import (
    build_dm_rec_sys,
    build_dm_region,
    build_dm_user,
    build_events_city,
)
from geomarts.sources import schemas
from geomarts.sources.inputs import check_schema, fingerprint_files
from geomarts.sources.layout import stored_tables
from geomarts.sources.tables import Table

_log = logging.getLogger(__name__)


def partition_sizes(tables: dict[str, Table]) -> DataFrame:
    """Count rows per table and partition, using "" as the unpartitioned user mart's partition."""
    partition_counts = (
        table.read()
        .groupBy(
            F.lit(name).alias("table_name"),
            F.expr(table.partition or "''").cast("string").alias("partition_value"),
        )
        .agg(F.count("*").alias("row_count"))
        for name, table in tables.items()
    )
    return reduce(DataFrame.unionByName, partition_counts)


def refresh_all_marts(
    spark: SparkSession,
    stage_path: str,
    gazetteer_path: str,
    events_city_path: str,
    marts_path: str,
    run_id: str = "",
    home_days: int = HOME_DAYS,
    radius_km: float = RADIUS_KM,
    run_time: datetime | None = None,
    excluded_path: str | None = None,
) -> DataFrame:
    """Build the four tables and return their row counts per partition.

    Each completed table is labelled with a fingerprint of `run_id`, `home_days`, `radius_km` and
    the input files. A restart skips the completed tables, while changed input triggers a full
    rebuild. The run aborts on the first job failure.
    """
    check_schema(spark, stage_path, schemas.STAGE_SCHEMA)
    check_schema(spark, gazetteer_path, schemas.GAZETTEER_SCHEMA)
    input_paths = filter(None, (stage_path, gazetteer_path, excluded_path))
    input_fingerprints = [fingerprint_files(spark, path) for path in input_paths]
    run_fingerprint = hashlib.sha256(
        repr((run_id, home_days, radius_km, input_fingerprints)).encode()
    ).hexdigest()

    common_args = spark, events_city_path, marts_path
    jobs = {
        "events_city": partial(
            build_events_city, spark, stage_path, gazetteer_path, events_city_path
        ),
        "dm_user": partial(build_dm_user, *common_args, home_days),
        "dm_region": partial(build_dm_region, *common_args),
        "dm_rec_sys": partial(
            build_dm_rec_sys, *common_args, radius_km, run_time, excluded_path
        ),
    }
    tables = stored_tables(*common_args)
    for name, table in tables.items():
        if table.label() == run_fingerprint:
            _log.info("kept %s, which this run has already built", table.path)
        else:
            jobs[name]()
            table.set_label(run_fingerprint)
    return partition_sizes(tables)
