"""Date and time arithmetic on timezone-naive UTC timestamps (`timestamp_ntz`).

Nothing here uses Spark's timezone-aware `timestamp` type, so results are independent of the
session time zone.
"""

from datetime import timedelta
from functools import cache

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# IANA names missing from Java's zone list, mapped to equivalents that Java supports.
_UNLISTED_ZONES = {
    "EST": "America/Panama",
    "GMT+0": "Etc/GMT",
    "GMT-0": "Etc/GMT",
    "HST": "Pacific/Honolulu",
    "MST": "America/Phoenix",
    "ROC": "Asia/Taipei",
}


@cache
def _zone_literals() -> str:
    """Return the IANA zone names usable in this Spark runtime as comma-separated SQL literals."""
    java = SparkSession.active()._jvm.java
    zone_ids = java.lang.String.join(
        " ", java.time.ZoneId.getAvailableZoneIds()
    ).split()
    names = {name for name in zone_ids if not name.startswith("SystemV/")} | set(
        _UNLISTED_ZONES
    )
    return ", ".join(f"'{name}'" for name in sorted(names))


def is_iana_zone(zone: str) -> Column:
    """Check whether the column exactly matches an IANA time zone name. Never null."""
    return F.col(zone).isNotNull() & F.expr(f"{zone} IN ({_zone_literals()})")


def local_time(ts: str, zone: str) -> Column:
    """Convert a UTC timestamp to local time; null if the zone is not a valid IANA name."""
    cases = " ".join(
        f"WHEN '{alias}' THEN '{target}'" for alias, target in _UNLISTED_ZONES.items()
    )
    java_zone = F.expr(f"CASE {zone} {cases} ELSE {zone} END")
    return F.convert_timezone(
        F.lit("UTC"), F.when(is_iana_zone(zone), java_zone), F.col(ts)
    )


def day_of(ts: Column | str) -> Column:
    """Return the date of a timestamp."""
    return F.to_date(ts)


def week_of(day: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(day, "week")


def month_of(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def month_label(day: str) -> Column:
    """Format a date as `yyyy-MM`."""
    return F.substring(F.col(day).cast("string"), 1, 7)


def hour_of(ts: str) -> Column:
    """Truncate a timestamp to the hour."""
    return day_of(ts).cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(ts))


def time_bucket(ts: str, width: timedelta) -> Column:
    """Return a timestamp's bucket index, counting buckets of `width` from 0001-01-01 00:00:00."""
    seconds = int(width.total_seconds())
    return F.expr(
        f"CAST({ts} - TIMESTAMP_NTZ '0001-01-01 00:00:00' AS BIGINT) DIV {seconds}"
    )


def interval(duration: timedelta) -> Column:
    """Convert a duration to an interval literal that can be added to a timestamp."""
    return F.expr(f"INTERVAL '{duration.total_seconds():.6f}' SECOND")


def seconds_between(start_ts: str, end_ts: str) -> Column:
    """Return the seconds elapsed between two timestamps, including fractional seconds."""
    return (F.col(end_ts) - F.col(start_ts)).cast("decimal(18, 6)").cast("double")
