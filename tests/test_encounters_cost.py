"""Check that co-location is independent of user activity and does not materialize non-matches."""

from geomarts.social import encounters
from geomarts.sources import schemas
from tests.support import (
    ALDER,
    create_df,
    north_of,
    reaction,
    sorted_rows,
    spy_on_materialize,
)


def test_low_activity_pairs_outside_radius_are_not_materialized(spark, monkeypatch):
    rows = [
        reaction(user, "2025-01-01 12:00:00", north_of(ALDER, 0.21 * user))
        for user in range(30)
    ]
    materialized_dfs = spy_on_materialize(monkeypatch, encounters)
    assert encounters.co_located_users(
        create_df(spark, rows, schemas.STAGE_SCHEMA), min_days=1
    ).isEmpty()
    assert materialized_dfs[-1].isEmpty()


def test_matches_high_and_low_activity_users_across_blocks(spark, monkeypatch):
    # Each user is co-located with the next. An extra row on another day makes every third
    # user high-activity.
    rows = [
        reaction(
            n,
            f"2025-01-01 {n * 7 // 60:02}:{n * 7 % 60:02}:00",
            north_of(ALDER, 0.15 * n),
        )
        for n in range(40)
    ]
    rows += [reaction(n, f"2025-02-01 {n // 3:02}:00:00") for n in range(0, 40, 3)]
    monkeypatch.setattr(encounters, "QUIET_USER", 1)
    actual_df = encounters.co_located_users(
        create_df(spark, rows, schemas.STAGE_SCHEMA), min_days=1
    )
    assert sorted_rows(actual_df, "user_left", "user_right") == [
        (n, n + 1) for n in range(39)
    ]
