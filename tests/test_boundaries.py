"""Boundary tests for business rule thresholds, with hand-computed expected results."""

from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException

from geomarts.quality.accounting import reconcile_region_mart
from geomarts.reports import REPORTS
from geomarts.sources import schemas
from tests.support import (
    ALDER,
    BIRCH,
    DATE_LINE,
    NOWHERE,
    at,
    create_df,
    create_events_city_df,
    message,
    north_of,
    reaction,
    sorted_rows,
    write_raw_tables,
)


@pytest.fixture
def report(spark, tmp_path):
    def run_report(name: str, rows: list[dict], *columns: str) -> list[tuple]:
        return sorted_rows(
            REPORTS[name](spark, write_raw_tables(tmp_path, geo_events=rows)), *columns
        )

    return run_report


def test_gap_of_exactly_thirty_minutes_continues_session(report):
    times = ["2025-01-01 23:45:00", "2025-01-02 00:15:00", "2025-01-02 00:45:00.000001"]
    assert report("user_sessions", [reaction(1, time) for time in times]) == [
        (1, at(times[0]), at(times[1]), 2),
        (1, at(times[2]), at(times[2]), 1),
    ]


def test_city_is_forward_filled_for_exactly_one_day(report):
    unlocated_rows = [
        reaction(1, f"2025-01-02 10:00:{second}", NOWHERE)
        for second in ("00", "00.000001")
    ]
    actual = report(
        "fill_missing_city",
        [reaction(1, "2025-01-01 10:00:00"), *unlocated_rows],
        "event_id",
        "city",
    )
    assert actual == [
        (unlocated_rows[0]["event_id"], "Alder"),
        (unlocated_rows[1]["event_id"], None),
    ]


def test_users_exactly_ten_minutes_apart_are_co_located(report):
    time_by_user = {1: "10:00:00", 2: "10:10:00", 3: "10:20:00.000001"}
    rows = [
        reaction(user, f"2025-01-0{day} {time_by_user[user]}")
        for user in time_by_user
        for day in (1, 2)
    ]
    assert report("co_located_users", rows) == [
        (1, 2, 2, at("2025-01-01 10:00:00"), at("2025-01-02 10:00:00"))
    ]


def test_zero_duration_travel_is_flagged_only_above_min_distance(report):
    positions = [
        (1, ALDER),
        (1, north_of(ALDER, 101)),
        (2, ALDER),
        (2, north_of(ALDER, 99)),
    ]
    rows = [
        message(user, n, "2025-01-01 10:00:00", position)
        for n, (user, position) in enumerate(positions)
    ]
    assert report("impossible_travel", rows, "user_id", "km", "seconds") == [
        (1, pytest.approx(101), 0)
    ]


def test_event_at_monday_midnight_belongs_to_next_snapshot(report):
    rows = [
        reaction(1, "2025-01-05 23:59:59.999999"),
        reaction(1, "2025-01-06 00:00:00", BIRCH),
    ]
    assert report("dm_user_snapshots", rows) == [
        (date(2025, 1, 6), 1, "Alder", None, 1),
        (date(2025, 1, 13), 1, "Birch", None, 2),
    ]


def test_user_places_cluster_nearby_points_transitively_and_require_multiple_days(
    report,
):
    chained_rows = [
        reaction(1, f"2025-01-0{n + 1} 10:00:00", north_of(ALDER, 0.199 * n))
        for n in range(5)
    ]
    date_line_rows = [
        reaction(2, "2025-01-01 23:59:59", (DATE_LINE[0], 179.9995)),
        reaction(2, "2025-01-02 00:00:00", (DATE_LINE[0], -179.9995)),
    ]
    outside_radius_rows = [
        reaction(3, f"2025-01-0{n + 1} 10:00:00", north_of(ALDER, 0.201 * n))
        for n in range(3)
    ]
    single_day_rows = [reaction(4, f"2025-01-01 1{n}:00:00") for n in range(3)]
    actual = report(
        "user_places",
        chained_rows * 2 + date_line_rows + outside_radius_rows + single_day_rows,
        "user_id",
        "place_id",
        "events",
    )
    assert actual == [
        (1, chained_rows[0]["event_id"], 5),
        (2, date_line_rows[0]["event_id"], 2),
    ]


def test_reconciliation_fails_when_stored_events_are_missing_from_stage(spark):
    rows = [message(1, n, "2025-01-01 10:00:00") for n in range(3)]
    with pytest.raises(SparkRuntimeException, match="not in the stage layer"):
        reconcile_region_mart(
            create_df(spark, rows[:1], schemas.STAGE_SCHEMA),
            create_events_city_df(spark, rows),
        ).collect()
