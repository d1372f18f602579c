"""Mart views for analyses, computed from raw tables unless stored table paths are provided."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomarts.marts.events import deduplicate_stage_events, events_city, geocode_events
from geomarts.marts.regions import region_mart
from geomarts.marts.suggestions import RADIUS_KM, friend_suggestions, user_channels
from geomarts.marts.users import current_city, user_activity
from geomarts.sources.inputs import Inputs
from geomarts.sources.layout import dm_region_table, dm_user_table, events_city_table
from geomarts.sources.scratch import COMPACT_CODEC, materialize


@dataclass(frozen=True)
class Stored:
    """A raw data directory, plus optional paths to stored tables to read instead of recomputing."""

    data_dir: str
    events_city_path: str | None = None
    marts_path: str | None = None


# Report input: a raw data directory, optionally with precomputed tables.
Source = str | Stored


class Views(Inputs):
    """Mart accessors. Methods return single-use query plans; properties are cached for reuse."""

    def __init__(self, spark: SparkSession, source: Source):
        self._stored = source if isinstance(source, Stored) else Stored(source)
        super().__init__(spark, self._stored.data_dir)

    def events_city(self) -> DataFrame:
        if path := self._stored.events_city_path:
            return events_city_table(self.spark, path).read()
        return events_city(self.events(), self.gazetteer())

    def screened_events(self) -> DataFrame:
        """Return `events_city`, resolving duplicates eagerly to avoid a full shuffle."""
        if self._stored.events_city_path:
            return self.events_city()
        gazetteer = self.gazetteer()
        return geocode_events(
            deduplicate_stage_events(self.events(), gazetteer), gazetteer
        )

    def region_mart(self) -> DataFrame:
        if path := self._stored.marts_path:
            return dm_region_table(self.spark, path).read()
        return region_mart(self.events_city())

    def activity(self) -> DataFrame:
        return user_activity(self.events_city())

    def suggestions(self, radius_km: float = RADIUS_KM) -> DataFrame:
        return friend_suggestions(self.kept_events, self.users, radius_km)

    @cached_property
    def kept_events(self) -> DataFrame:
        """Reusable `events_city` that may omit message bodies, which only distinguish events."""
        if self._stored.events_city_path:
            return self.events_city()
        without_body = F.col("event").dropFields("message")
        return materialize(
            self.screened_events().withColumn("event", without_body), COMPACT_CODEC
        )

    @cached_property
    def kept_activity(self) -> DataFrame:
        return materialize(user_activity(self.screened_events()))

    @cached_property
    def users(self) -> DataFrame:
        """Each user's `act_city` and `local_time`, as in the user mart."""
        if path := self._stored.marts_path:
            return (
                dm_user_table(self.spark, path)
                .read()
                .select("user_id", "act_city", "local_time")
            )
        return materialize(current_city(user_activity(self.kept_events)))

    @cached_property
    def channels(self) -> DataFrame:
        return materialize(user_channels(self.events()))
