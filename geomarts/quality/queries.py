"""Data-quality queries over a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomarts.marts.views import Source, Views
from geomarts.quality import accounting, gazetteer, legacy, rules
from geomarts.sources.scratch import new_scratch_path


def validate_stage_events(spark: SparkSession, source: Source) -> DataFrame:
    """Return the quarantined stage records and the rules they failed."""
    stage_path = Views(spark, source).path("geo_events")
    scratch_dir = new_scratch_path(spark, "validated")
    quarantine = rules.validate_stage(
        spark, stage_path, f"{scratch_dir}/clean", f"{scratch_dir}/quarantine"
    )
    return quarantine.read().select("event_id", "date", "problems").distinct()


def validate_gazetteer(spark: SparkSession, source: Source) -> DataFrame:
    """Return the invalid entries in the city and locality gazetteers."""
    views = Views(spark, source)
    city_problems, locality_problems = (
        rules.gazetteer_problems(views.gazetteer(name)).select(
            F.lit(name).alias("source"), "*"
        )
        for name in ("geo_t", "geo_localities")
    )
    return city_problems.unionByName(locality_problems)


def stage_delivery_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile daily volume, duplicates, re-sent events, missing coordinates and late arrivals."""
    return accounting.profile_deliveries(Views(spark, source).events())


def resent_events(spark: SparkSession, source: Source) -> DataFrame:
    """Return the events sent more than once and the record the marts retain for each."""
    views = Views(spark, source)
    return accounting.find_resent_events(views.events(), views.gazetteer())


def reconcile_region_mart(spark: SparkSession, source: Source) -> DataFrame:
    """Count the stage rows included in or excluded from the region mart, by month and reason."""
    views = Views(spark, source)
    return accounting.reconcile_region_mart(views.events(), views.events_city())


def gazetteer_change_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Count the events and users that the next gazetteer snapshot would reassign."""
    views = Views(spark, source)
    return gazetteer.compute_change_impact(
        views.events(), views.gazetteer(), views.gazetteer("geo_t_next")
    )


def gazetteer_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find localities that would cover events currently more than 25 km from any city."""
    views = Views(spark, source)
    localities = views.gazetteer("geo_localities")
    return gazetteer.find_missing_cities(views.events(), views.gazetteer(), localities)


def legacy_distance_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the cities assigned by the legacy distance formula with the correct ones."""
    views = Views(spark, source)
    return legacy.audit_legacy_distances(views.events(), views.gazetteer())


def legacy_misplaced_events(spark: SparkSession, source: Source) -> DataFrame:
    """List the records the legacy distance formula assigned to the wrong city, for correction."""
    views = Views(spark, source)
    return legacy.find_misplaced_records(views.events(), views.gazetteer())


def approx_distance_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate quantiles of the distance from events to their city."""
    return gazetteer.compute_distance_quantiles(Views(spark, source).events_city())


def city_activity_centres(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each city's activity centre and its distance from the gazetteer coordinates."""
    views = Views(spark, source)
    return gazetteer.compute_activity_centres(views.events(), views.gazetteer())


def approx_heavy_hitters(spark: SparkSession, source: Source) -> DataFrame:
    """Find senders and channels with about 1% or more of weekly rows, which skew rankings and joins."""
    return accounting.find_heavy_hitters(Views(spark, source).events())
