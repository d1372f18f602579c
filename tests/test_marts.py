"""Tests for each business rule of the four mart tables, using handwritten rows."""

from datetime import date, timedelta

import pytest

from geomarts.marts.regions import (
    region_mart,
    top_cities_by_activity,
    user_registrations,
)
from geomarts.marts.suggestions import PAIR_COLUMNS, friend_suggestions
from geomarts.marts.users import last_position, user_mart
from tests.support import (
    ALDER,
    BIRCH,
    CEDAR,
    DATE_LINE,
    NOWHERE,
    at,
    create_events_city_df,
    message,
    north_of,
    reaction,
    resent,
    sorted_rows,
    stage_row,
    subscription,
)

MORNING, NOON, EVENING = (f"2025-01-15 {hour}:00:00" for hour in ("08", "12", "18"))


def make_daily_reactions(user: int, position: tuple, days: range) -> list[dict]:
    """Return one reaction for each day offset from 2025-01-01."""
    return [
        reaction(user, f"{date(2025, 1, 1) + timedelta(n)} 12:00:00", position)
        for n in days
    ]


class TestEventsCity:
    def test_deduplication_prefers_nearest_to_city_then_lowest_id(self, spark):
        original = message(1, 2, NOON, NOWHERE)
        far, near, equally_near = (
            resent(original, north_of(BIRCH, km)) for km in (9, 2, 2)
        )
        different_text = message(1, 2, NOON, CEDAR, text="hello ")
        actual_df = create_events_city_df(
            spark, [equally_near, far, near, near, original, different_text]
        )
        assert sorted_rows(actual_df, "event_id", "city", "dist") == [
            (near["event_id"], "Birch", pytest.approx(2)),
            (different_text["event_id"], "Cedar", 0),
        ]

    def test_null_structs_are_deduplicated_separately_from_struct_of_nulls(self, spark):
        null_fields_row = stage_row("message", ALDER, date(2025, 1, 1))
        null_struct_rows = [resent(null_fields_row, event=None) for _ in range(3)]
        actual_df = create_events_city_df(spark, [null_fields_row, *null_struct_rows])
        assert sorted_rows(actual_df, "event_id") == [
            (null_fields_row["event_id"],),
            (null_struct_rows[0]["event_id"],),
        ]

    def test_long_texts_differing_in_last_character_are_not_duplicates(self, spark):
        rows = [message(1, 2, NOON, text="ы" * 25_000 + suffix) for suffix in "ab"]
        assert create_events_city_df(spark, rows).count() == 2

    def test_empty_gazetteer_preserves_all_events(self, spark):
        actual_df = create_events_city_df(
            spark, [reaction(1, NOON), reaction(2, NOON)], cities=[]
        )
        assert (
            sorted_rows(actual_df, "dist", "city", "timezone")
            == [(None, None, None)] * 2
        )


class TestUserMart:
    def test_travel_collapses_consecutive_duplicates_and_breaks_ties_by_id(self, spark):
        route = [
            (MORNING, ALDER),
            (NOON, ALDER),
            (NOON, BIRCH),
            (NOON, ALDER),
            (EVENING, NOWHERE),
        ]
        rows = [
            message(1, n, time, position) for n, (time, position) in enumerate(route)
        ]
        assert sorted_rows(user_mart(create_events_city_df(spark, rows[::-1]))) == [
            (
                1,
                "Alder",
                None,
                3,
                ["Alder", "Birch", "Alder"],
                at("2025-01-15 23:00:00"),
            )
        ]

    def test_home_city_uses_latest_streak_of_at_least_27_days(self, spark):
        stays_by_user = {
            1: [(ALDER, range(26))],
            2: [(ALDER, range(27))],
            3: [(ALDER, range(20)), (ALDER, range(21, 45))],
            4: [(CEDAR, range(40)), (BIRCH, range(40, 67)), (ALDER, range(67, 70))],
            5: [(ALDER, range(27)), (BIRCH, range(5, 9))],
            6: [(ALDER, range(30)), (BIRCH, range(3, 30))],
            7: [(CEDAR, range(27)), (BIRCH, range(27))],
        }
        rows = [
            row | {"event": row["event"] | {"message": str(position)}}
            for user, stays in stays_by_user.items()
            for position, days in stays
            for row in make_daily_reactions(user, position, days)
        ]
        home_cities = dict(
            sorted_rows(
                user_mart(create_events_city_df(spark, rows)), "user_id", "home_city"
            )
        )
        assert home_cities == dict(
            zip(
                stays_by_user, (None, "Alder", None, "Birch", "Alder", "Alder", "Cedar")
            )
        )

    def test_home_days_threshold_is_configurable(self, spark):
        mart_df = user_mart(
            create_events_city_df(spark, make_daily_reactions(1, BIRCH, range(3))),
            home_days=3,
        )
        assert sorted_rows(mart_df, "home_city") == [("Birch",)]

    def test_last_position_requires_coordinates_on_latest_timestamped_event(
        self, spark
    ):
        null_timestamp_row = stage_row(
            "reaction", NOWHERE, date(2025, 3, 1), reaction_from=2
        )
        rows = [
            reaction(1, NOON),
            reaction(1, EVENING, NOWHERE),
            reaction(2, NOON),
            null_timestamp_row,
        ]
        assert sorted_rows(
            last_position(create_events_city_df(spark, rows)), "user_id", "city"
        ) == [(2, "Alder")]


class TestRegionMart:
    def test_week_spanning_two_months_appears_in_both_and_is_ranked_once(self, spark):
        rows = [
            message(1, 2, f"2025-{day} 12:00:00") for day in ("01-20", "01-31", "02-01")
        ]
        mart_df = region_mart(create_events_city_df(spark, rows))
        assert sorted_rows(
            mart_df, "month", "week", "week_message", "month_message", "month_user"
        ) == [
            (date(2025, 1, 1), date(2025, 1, 20), 1, 2, 1),
            (date(2025, 1, 1), date(2025, 1, 27), 2, 2, 1),
            (date(2025, 2, 1), date(2025, 1, 27), 2, 1, 0),
        ]
        rankings = sorted_rows(top_cities_by_activity(mart_df))
        assert rankings == [("message", 1, "Alder", 3), ("total", 1, "Alder", 3)]

    def test_missing_city_falls_back_to_last_message_and_users_without_one_are_excluded(
        self, spark
    ):
        rows = [
            subscription(1, 5, MORNING, NOWHERE),
            message(1, 2, NOON, ALDER),
            message(1, 2, EVENING, BIRCH),
            reaction(2, NOON, CEDAR),
            message(3, 1, NOON, NOWHERE),
        ]
        events_df = create_events_city_df(spark, rows)
        columns = (
            "region_id",
            "week_message",
            "week_reaction",
            "week_subscription",
            "week_user",
        )
        actual = sorted_rows(region_mart(events_df), *columns)
        assert actual == [("Alder", 1, 0, 0, 0), ("Birch", 1, 0, 1, 1)]
        assert sorted_rows(
            user_registrations(events_df), "user_id", "city", "by_fallback"
        ) == [(1, "Birch", True)]

    def test_registrations_exclude_null_event_type_but_include_unknown_type(
        self, spark
    ):
        first_events = [
            reaction(n, MORNING, CEDAR) | {"event_type": t}
            for n, t in ((1, None), (2, "x"))
        ]
        mart_df = region_mart(
            create_events_city_df(
                spark, [*first_events, message(1, 2, NOON), message(2, 1, NOON)]
            )
        )
        actual = sorted_rows(
            mart_df, "region_id", "week_message", "week_reaction", "week_user"
        )
        assert actual == [("Alder", 2, 0, 0), ("Cedar", 0, 0, 1)]


class TestSuggestions:
    @staticmethod
    def suggested(spark, rows: list[dict], *columns: str, **options) -> list[tuple]:
        events_df = create_events_city_df(spark, rows)
        return sorted_rows(
            friend_suggestions(events_df, user_mart(events_df), **options),
            *PAIR_COLUMNS,
            *columns,
        )

    def test_excludes_pairs_that_violate_any_rule(self, spark):
        # Users n and n + 1 share only channel n. Only the first pair satisfies every rule.
        rows = [
            subscription(n + i, n, MORNING) for n in range(10, 70, 10) for i in (0, 1)
        ]
        rows += [
            reaction(11, NOON, north_of(ALDER, 0.999)),
            reaction(21, NOON, north_of(ALDER, 1.001)),
            message(30, 31, NOON),
            message(41, 40, NOON) | {"event_type": "repost"},
            reaction(50, NOON, NOWHERE),
            reaction(60, NOON, BIRCH),
            *(subscription(user, None, NOON) for user in (70, 71)),
        ]
        assert self.suggested(spark, rows) == [(10, 11)]
        assert self.suggested(spark, rows, radius_km=2.0) == [(10, 11), (20, 21)]

    def test_pair_across_date_line_with_two_shared_channels_yields_one_row(self, spark):
        users = [(1, MORNING, DATE_LINE), (2, NOON, (DATE_LINE[0], -179.998))]
        rows = [
            subscription(user, n, time, position)
            for user, time, position in users
            for n in (5, 6)
        ]
        actual = self.suggested(spark, rows, "zone_id", "local_time", "shared_channels")
        assert actual == [(1, 2, "Edge", at("2025-01-15 20:00:00"), 2)]
