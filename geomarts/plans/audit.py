"""Data quality and consistency checks within and across the four stored tables.

The tables are written by separate jobs. A skipped job, concurrent writers or a backfill without a
rebuild leaves every table readable, and can only be detected by reconciling them with each other.
"""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomarts.marts.regions import region_mart
from geomarts.marts.suggestions import PAIR_COLUMNS, contacted_pairs
from geomarts.marts.users import current_city, user_activity
from geomarts.operators.skew import lookup_pair_attributes
from geomarts.sources.layout import stored_tables
from geomarts.sources.scratch import materialize
from geomarts.sources.tables import Table


class AuditError(RuntimeError):
    """Raised when stored rows violate an audit rule."""


def _iter_audit_rules(
    tables: dict[str, Table],
) -> Iterator[tuple[str, str, DataFrame, str]]:
    """Yield (table name, rule name, rows to check, SQL predicate that each row must satisfy)."""
    stored = {name: table.read() for name, table in tables.items()}
    events = stored["events_city"]
    users = stored["dm_user"]
    pairs = stored["dm_rec_sys"]
    for name, table in tables.items():
        yield name, "unique_key", stored[name].groupBy(*table.key).count(), "count = 1"

    recomputed = {
        "dm_user": current_city(user_activity(events)),
        "dm_region": region_mart(events),
    }
    for name, expected in recomputed.items():
        key = list(tables[name].key)
        row_struct = F.struct(*expected.columns)
        actual = stored[name].select(*key, row_struct.alias("found"))
        joined = actual.join(
            expected.select(*key, row_struct.alias("expected")), key, "full"
        )
        yield name, "matches_events", joined, "found <=> expected"

    ends_in_current_city = "travel_count = size(travel_array) AND act_city = try_element_at(travel_array, -1)"
    yield "dm_user", "travel_ends_in_current_city", users, ends_in_current_city

    pair_cities = lookup_pair_attributes(
        pairs, users.select("user_id", "act_city"), PAIR_COLUMNS, "left"
    )
    in_zone = "zone_id = left_act_city AND zone_id = right_act_city"
    yield "dm_rec_sys", "both_users_in_zone", pair_cities, in_zone

    contacts = contacted_pairs(events).withColumn("contacted", F.lit(True))
    yield "dm_rec_sys", "never_messaged", pairs.join(
        contacts, PAIR_COLUMNS, "left"
    ), "contacted IS NULL"


def audit_marts(
    spark: SparkSession, events_city_path: str, marts_path: str, strict: bool = False
) -> DataFrame:
    """Check the stored tables against each other and count the rows that violate each rule.

    With `strict`, any violation fails the job, so that a scheduler can block downstream jobs.
    """
    counts = (
        df.agg(
            F.lit(table).alias("table_name"),
            F.lit(rule).alias("rule"),
            F.count("*").alias("checked"),
            F.count_if(~F.expr(predicate).eqNullSafe(True)).alias("broken"),
        )
        for table, rule, df, predicate in _iter_audit_rules(
            stored_tables(spark, events_city_path, marts_path)
        )
    )
    report = materialize(reduce(DataFrame.unionByName, counts))
    if strict and (violations := report.filter("broken > 0").collect()):
        raise AuditError(
            "; ".join(f"{r.table_name} {r.rule}: {r.broken} rows" for r in violations)
        )
    return report
