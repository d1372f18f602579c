"""Test streaming jobs with late data, duplicates across micro-batches and mid-batch failures."""

import os
from collections.abc import Callable
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException
from geomarts.sources import schemas
from geomarts.sources.journal import TableChange
from geomarts.sources.layout import dm_rec_sys_table, dm_user_table
from geomarts.streaming import firsts, hourly, marts, replies
from geomarts.streaming.source import StageStream
from tests.support import (
    ALDER,
    BIRCH,
    CEDAR,
    CITIES,
    NOWHERE,
    at,
    message,
    north_of,
    reaction,
    resent,
    sorted_rows,
    inject_failure,
    subscription,
    write_file,
)


@pytest.fixture
def cities(tmp_path) -> str:
    return write_file(tmp_path / "cities.parquet", CITIES, schemas.GAZETTEER_SCHEMA)


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def run(spark, tmp_path, monkeypatch) -> Callable:
    """Return a runner that feeds micro-batches to a streaming job.

    The job is made to fail after writing its second table change and is then restarted.
    """
    stream = StageStream(
        spark, f"{tmp_path}/stage", f"{tmp_path}/progress", files_per_batch=1
    )

    def run_with_restart(job: Callable, paths: list[str], *batches: list[dict]) -> None:
        for index, rows in enumerate(batches, start=1):
            os.utime(
                write_file(tmp_path / "stage" / f"{index}.parquet", rows),
                (index, index),
            )
        inject_failure(monkeypatch, TableChange, "close", call=2)
        with pytest.raises(StreamingQueryException, match="Stop"):
            job(stream, *paths).awaitTermination()
        job(stream, *paths).awaitTermination()

    return run_with_restart


def test_late_events_complete_streak_and_update_travel_history(spark, run, cities, out):
    daily_events = [reaction(1, f"2025-01-{day:02} 10:00:00") for day in range(1, 28)]
    late_events = [daily_events.pop(13), reaction(1, "2025-01-05 20:00:00", CEDAR)]
    run(
        marts.stream_dm_user,
        [cities, f"{out}/events_city", out],
        daily_events,
        late_events,
    )
    assert sorted_rows(dm_user_table(spark, out).read()) == [
        (1, "Alder", "Alder", 3, ["Alder", "Cedar", "Alder"], at("2025-01-27 21:00:00"))
    ]


def test_suggestions_are_retracted_and_added(spark, run, cities, out):
    first_batch = [
        subscription(user, 7, "2025-01-10 10:00:00") for user in (1, 2, 3, 4, 5)
    ]
    second_batch = [
        first_batch.pop(),
        message(2, 1, "2024-12-01 10:00:00"),
        reaction(3, "2025-01-11 10:00:00", north_of(ALDER, 2)),
        reaction(4, "2025-01-11 10:00:00", NOWHERE),
    ]
    run(
        marts.stream_friend_suggestions,
        [cities, f"{out}/events_city", out],
        first_batch,
        second_batch,
    )
    suggestions_df = dm_rec_sys_table(spark, out).read()
    assert sorted_rows(suggestions_df, "user_left", "user_right") == [(1, 5), (2, 5)]


def test_hourly_counts_include_each_record_exactly_once(
    spark, run, cities, out, tmp_path
):
    on_time = message(1, 2, "2025-03-09 02:59:59.9")
    late = reaction(1, "2025-03-09 02:00:00")
    repost = reaction(2, "2025-04-01 00:10:00", BIRCH) | {"event_type": "repost"}
    batches = (
        [on_time, on_time],
        [late, on_time, resent(on_time), repost],
        [late, resent(late, NOWHERE)],
    )
    run(hourly.stream_city_hourly_activity, [cities, out], *batches)
    counts_df = hourly.hourly_counts_table(spark, out).read()
    assert sorted_rows(counts_df, "city", "hour_start", *hourly.COUNT_COLUMNS) == [
        ("Alder", at("2025-03-09 02:00:00"), 3, 2, 1, 0),
        ("Birch", at("2025-04-01 00:00:00"), 1, 0, 0, 0),
    ]
    assert not (tmp_path / "progress" / "state").exists()


def test_late_arriving_earlier_event_corrects_registration(spark, run, cities, out):
    earliest = reaction(1, "2024-12-31 10:00:00", NOWHERE)
    registration = reaction(2, "2025-01-02 23:00:00")
    same_day = reaction(2, "2025-01-02 01:00:00", BIRCH)
    batches = (
        [reaction(1, "2025-02-01 10:00:00"), same_day],
        [earliest, registration],
        [same_day],
    )
    run(firsts.stream_registrations, [cities, out], *batches)
    assert sorted_rows(firsts.registrations_table(spark, out).read()) == [
        (1, earliest["event_id"], date(2024, 12, 31), None),
        (2, registration["event_id"], date(2025, 1, 2), "Alder"),
    ]


def test_late_arriving_earlier_event_corrects_campaign_entry(spark, run, out, tmp_path):
    campaign = (1, "Shop", *ALDER, 1.0, None, date(2025, 1, 2))
    campaigns_path = write_file(
        tmp_path / "campaigns.parquet", [campaign], schemas.CAMPAIGNS_SCHEMA
    )
    noon = reaction(1, "2025-01-02 12:00:00")
    morning = reaction(1, "2025-01-02 08:00:00")
    unmatched = [
        reaction(1, "2025-01-02 06:00:00", BIRCH),
        reaction(1, "2025-01-03 06:00:00"),
    ]
    batches = [noon], [morning, resent(morning)], unmatched
    run(firsts.stream_campaign_entries, [campaigns_path, out], *batches)
    assert sorted_rows(firsts.campaign_entries_table(spark, out).read()) == [
        (1, 1, date(2025, 1, 2), morning["event_id"], at("2025-01-02 08:00:00"))
    ]


def test_replies_are_matched_out_of_order_and_across_midnight(spark, run, out):
    request_a = message(1, 2, "2025-01-01 23:30:00")
    simultaneous = message(2, 1, "2025-01-01 23:30:00")
    fast_reply = message(2, 1, "2025-01-02 00:00:00.5")
    slow_reply = message(2, 1, "2025-01-02 00:20:00")
    request_b = message(3, 4, "2025-01-05 10:00:00")
    at_cutoff = message(4, 3, "2025-01-05 11:00:00")
    after_cutoff = message(3, 4, "2025-01-05 12:00:01")
    to_self = message(3, 3, "2025-01-05 10:00:01")
    batches = (
        [slow_reply, at_cutoff, after_cutoff],
        [request_a, simultaneous, to_self],
        [fast_reply, request_b, slow_reply],
    )
    run(replies.stream_message_replies, [out], *batches)

    expected = {
        row["event_id"]: (None, None)
        for row in (simultaneous, fast_reply, slow_reply, at_cutoff, after_cutoff)
    }
    expected[request_a["event_id"]] = fast_reply["event_id"], 1800.5
    expected[request_b["event_id"]] = at_cutoff["event_id"], 3600
    replies_df = replies.replies_table(spark, out).read()
    actual = sorted_rows(replies_df, "event_id", "reply_event_id", "reply_seconds")
    assert actual == sorted((event_id, *reply) for event_id, reply in expected.items())
