"""Streaming mart updates that process each micro-batch as an incremental load."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from geomarts.marts.suggestions import RADIUS_KM
from geomarts.marts.users import HOME_DAYS
from geomarts.plans.incremental import Concerned, upsert_dm_rec_sys, upsert_dm_user
from geomarts.plans.merge import merge_events_city
from geomarts.sources.inputs import read_gazetteer
from geomarts.sources.layout import dm_rec_sys_table, dm_user_table, events_city_table
from geomarts.streaming.source import StageStream


def stream_events_city(
    stream: StageStream, gazetteer_path: str, events_city_path: str
) -> StreamingQuery:
    """Start a stream that merges each micro-batch into `events_city`."""
    gazetteer = read_gazetteer(stream.spark, gazetteer_path)
    events_city_table(stream.spark, events_city_path).create_if_absent()

    def process_batch(batch_df: DataFrame, _: int) -> None:
        merge_events_city(batch_df, gazetteer, events_city_path)

    return stream.start(stream.rows(), process_batch)


def stream_dm_user(
    stream: StageStream,
    gazetteer_path: str,
    events_city_path: str,
    marts_path: str,
    home_days: int = HOME_DAYS,
) -> StreamingQuery:
    """Start a stream that updates `events_city` and the user mart."""
    gazetteer = read_gazetteer(stream.spark, gazetteer_path)
    events_city_table(stream.spark, events_city_path).create_if_absent()
    dm_user_table(stream.spark, marts_path).create_if_absent()

    def process_batch(batch_df: DataFrame, _: int) -> None:
        merge_events_city(batch_df, gazetteer, events_city_path)
        upsert_dm_user(
            Concerned.by(batch_df, events_city_path), marts_path, home_days=home_days
        )

    return stream.start(stream.rows(), process_batch)


def stream_friend_suggestions(
    stream: StageStream,
    gazetteer_path: str,
    events_city_path: str,
    marts_path: str,
    home_days: int = HOME_DAYS,
    radius_km: float = RADIUS_KM,
) -> StreamingQuery:
    """Start a stream that updates `events_city`, the user mart and the friend suggestions."""
    gazetteer = read_gazetteer(stream.spark, gazetteer_path)
    events_city_table(stream.spark, events_city_path).create_if_absent()
    dm_user_table(stream.spark, marts_path).create_if_absent()
    dm_rec_sys_table(stream.spark, marts_path).create_if_absent()

    def process_batch(batch_df: DataFrame, _: int) -> None:
        merge_events_city(batch_df, gazetteer, events_city_path)
        affected = Concerned.by(batch_df, events_city_path)
        upsert_dm_user(affected, marts_path, home_days=home_days)
        upsert_dm_rec_sys(affected, marts_path, radius_km=radius_km)

    return stream.start(stream.rows(), process_batch)
