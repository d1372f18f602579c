"""Validation rules for stage rows and gazetteer entries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from geomarts.functions.clock import is_iana_zone
from geomarts.functions.events import EVENT_TYPES, actor_id, event_time
from geomarts.functions.geo import has_valid_coordinates
from geomarts.operators.skew import SkewedKeys, lookup_join
from geomarts.sources.inputs import read_stage
from geomarts.sources.schemas import STAGE_SCHEMA, TEXT, columns
from geomarts.sources.tables import Table

QUARANTINE_SCHEMA = columns(STAGE_SCHEMA, problems=ArrayType(TEXT))


def _failed_rule_names(**violations: Column) -> Column:
    """Return an array of the failed rule names, in alphabetical order."""
    return F.array_compact(
        F.array(*(F.when(violations[name], name) for name in sorted(violations)))
    )


def with_stage_problems(stage: DataFrame) -> DataFrame:
    """Add `problems`, listing why the marts would drop or misassign the row (empty if valid)."""
    event_type = F.col("event_type")
    problems = _failed_rule_names(
        bad_position=F.coalesce("lat", "lon").isNotNull() & ~has_valid_coordinates(),
        bad_time=event_time().isNull(),
        bad_type=event_type.isNull() | ~event_type.isin(*EVENT_TYPES),
        no_actor=actor_id().isNull(),
        no_channel=(event_type == "subscription")
        & F.col("event.subscription_channel").isNull(),
    )
    return stage.withColumn("problems", problems)


def validate_stage(
    spark: SparkSession, stage_path: str, clean_path: str, quarantine_path: str
) -> Table:
    """Write valid rows partitioned by date and quarantine the rest; return the quarantine table."""
    validated = with_stage_problems(read_stage(spark, stage_path))
    is_valid = F.size("problems") == 0
    quarantine = Table(spark, quarantine_path, QUARANTINE_SCHEMA, ("event_id",))
    quarantine.write(validated.filter(~is_valid).hint("rebalance"))
    Table(spark, clean_path, STAGE_SCHEMA, ("event_id",), "date").write(
        validated.filter(is_valid)
    )
    return quarantine


def gazetteer_problems(gazetteer: DataFrame) -> DataFrame:
    """Find entries that can never match, have a blank or duplicate name, or an invalid time zone."""
    coordinate_columns = ["lat", "lng"]
    duplicate_names = (
        gazetteer.groupBy("city")
        .agg(F.count("*").alias("bearers"))
        .filter(F.col("bearers") > 1)
    )
    duplicate_positions = (
        gazetteer.filter(has_valid_coordinates(*coordinate_columns))
        .groupBy(*coordinate_columns)
        .agg(F.min("id").alias("first_id"), F.count("*").alias("entries"))
        .filter(F.col("entries") > 1)
    )
    entries = lookup_join(gazetteer, duplicate_names, ["city"], "left")
    entries = SkewedKeys(gazetteer, coordinate_columns).join(
        entries, duplicate_positions, "left"
    )
    problems = _failed_rule_names(
        bad_position=~has_valid_coordinates(*coordinate_columns),
        bad_timezone=~is_iana_zone("timezone"),
        blank_name=F.trim("city") == "",
        same_name=F.col("bearers").isNotNull(),
        shadowed=F.col("first_id") < F.col("id"),
    )
    return entries.select("id", problems.alias("problems")).filter(
        F.size("problems") > 0
    )
