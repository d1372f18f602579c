"""Tests for timestamp, time zone, distance and grid cell column expressions."""

import math
import random
from datetime import date, timedelta, timezone
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from geomarts.functions import clock
from geomarts.functions.events import actor_id, event_time, parse_time
from geomarts.functions.geo import distance_km, has_valid_coordinates
from geomarts.functions.grid import BandGrid
from geomarts.sources import schemas
from tests.support import (
    ALDER,
    NAN,
    at,
    create_df,
    great_circle_km,
    sorted_rows,
    random_positions,
    stage_row,
)


def evaluate(spark, rows: list[tuple], schema: str, expression) -> list:
    return (
        create_df(spark, rows, schema)
        .select(expression)
        .toArrow()
        .column(0)
        .to_pylist()
    )


def test_parse_time_accepts_only_strictly_formatted_timestamps(spark):
    valid = [
        "2025-03-09 02:30:00",
        "2024-02-29 23:59:59.5",
        "2001-01-01 00:00:00.000001",
    ]
    # Deliberately malformed synthetic timestamps.
    malformed = [
        *(None, "", "now", "2025-03-09", "2025-03-09T02:30:00", "2025-3-9 02:30:00"),
        *("2025-02-29 10:00:00", "2025-03-09 24:00:00", "2025-03-09 10:00:60"),
        *(" 2025-03-09 02:30:00", "2025-03-09 02:30:00\n", "2025-03-09 02:30:00Z"),
        *("2025-03-09 02:30:00.", "2025-03-09 02:30:00.1234567", "٢٠٢٥-03-09 02:30:00"),
    ]
    rows = [(text,) for text in valid + malformed]
    actual = evaluate(spark, rows, "text string", parse_time(F.col("text")))
    assert actual == [*map(at, valid), *[None] * len(malformed)]


def test_actor_and_time_use_first_non_null_field(spark):
    day = date(2025, 1, 1)
    noon = "2025-01-01 12:00:00"
    rows = [
        stage_row("subscription", ALDER, day, message_from=1, user=2, message_ts=noon),
        stage_row(
            "message",
            ALDER,
            day,
            reaction_from=3,
            user=4,
            datetime="?",
            message_ts=noon,
        ),
        stage_row("message", ALDER, day) | {"event": None},
    ]
    actual_df = create_df(spark, rows, schemas.STAGE_SCHEMA).select(
        actor_id(), event_time()
    )
    assert sorted_rows(actual_df) == [(1, at(noon)), (3, None), (None, None)]


def test_local_time_applies_dst_regardless_of_session_timezone(spark):
    zones = [
        "America/New_York",
        "Australia/Lord_Howe",
        "Asia/Kathmandu",
        "Europe/London",
        "EST",
    ]
    times = [at("2025-03-08 00:30:00") + timedelta(hours=n) for n in range(24 * 31)]
    rows = [(time, zone) for zone in zones for time in times]
    expected = [
        time.replace(tzinfo=timezone.utc)
        .astimezone(ZoneInfo(zone))
        .replace(tzinfo=None)
        for time, zone in rows
    ]
    local_time_col = clock.local_time("ts", "zone")
    assert (
        evaluate(spark, rows, "ts timestamp_ntz, zone string", local_time_col)
        == expected
    )


def test_local_time_is_null_for_non_iana_timezones(spark):
    zones = [
        None,
        "",
        "utc",
        "+03:00",
        "GMT+3",
        "PST",
        "Europe/London ",
        "Mars/Olympus",
    ]
    rows = [(at("2025-01-01 00:00:00"), zone) for zone in zones]
    local_time_col = clock.local_time("ts", "zone")
    assert evaluate(spark, rows, "ts timestamp_ntz, zone string", local_time_col) == [
        None
    ] * len(zones)


def test_timestamp_arithmetic_ignores_session_timezone_dst_gap(spark):
    rows = [(at("2025-03-09 01:59:59.25"), at("2025-03-09 02:30:00"))]
    actual_df = create_df(spark, rows, "a timestamp_ntz, b timestamp_ntz").select(
        clock.seconds_between("a", "b"),
        clock.hour_of("b"),
        clock.week_of(clock.day_of("b")),
        clock.time_bucket("b", timedelta(minutes=15))
        - clock.time_bucket("a", timedelta(minutes=15)),
    )
    assert sorted_rows(actual_df) == [
        (1800.75, at("2025-03-09 02:00:00"), date(2025, 3, 3), 3)
    ]


def test_valid_coordinates_are_non_null_and_in_range(spark):
    valid = [(0.0, 0.0), (90.0, 180.0), (-90.0, -180.0)]
    invalid = [
        (None, 0.0),
        (0.0, None),
        (NAN, 0.0),
        (0.0, NAN),
        (90.01, 0.0),
        (0.0, -math.inf),
    ]
    actual = evaluate(
        spark, valid + invalid, "lat double, lon double", has_valid_coordinates()
    )
    assert actual == [True] * len(valid) + [False] * len(invalid)


@pytest.mark.parametrize(
    "one, other, degrees",
    [
        (ALDER, ALDER, 0),
        ((0.0, 179.5), (0.0, -179.5), 1),
        ((89.0, 10.0), (89.0, -170.0), 2),
        ((60.0, 0.0), (0.0, 90.0), 90),
        ((8.0, 20.0), (-8.0, -160.0), 180),
    ],
)
def test_distance_matches_great_circle_and_is_symmetric(spark, one, other, degrees):
    rows = [one + other, other + one]
    schema = "a double, b double, c double, d double"
    actual = evaluate(spark, rows, schema, distance_km(*"abcd"))
    assert actual == pytest.approx([math.radians(degrees) * 6371] * 2)


@pytest.mark.parametrize(
    "cell_km, radius_km", [(1.0, 1.0), (4.0, 30.0), (4096.0, 30_000.0)]
)
def test_covering_includes_cells_within_radius_exactly_once(spark, cell_km, radius_km):
    grid = BandGrid(cell_km)
    positions = random_positions(random.Random(1), 150, radius_km)
    points_df = create_df(
        spark,
        [(n, *p) for n, p in enumerate(positions)],
        "n long, lat double, lon double",
    )
    cell_by_point = dict(sorted_rows(points_df.select("n", grid.cell())))
    covered_cells = sorted_rows(grid.covering(points_df, radius_km), "n", "cell")
    required_cells = {
        (n, cell_by_point[m])
        for n, centre in enumerate(positions)
        for m, position in enumerate(positions)
        if great_circle_km(centre, position) <= radius_km
    }
    assert required_cells <= set(covered_cells)
    assert len(covered_cells) == len(set(covered_cells))
