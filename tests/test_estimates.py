"""Validate samples, sketches and other approximate results against exact values."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from geomarts.audience import sampling, sketches
from geomarts.marts.views import Views
from geomarts.plain_sql import build_statement
from geomarts.quality.gazetteer import QUANTILES, compute_distance_quantiles
from geomarts.reports import REPORTS
from geomarts.sources.inputs import read_stage
from geomarts.sources.layout import events_city_table
from tests.support import great_circle_km, sorted_rows, run_sql
from tests.town import GAZETTEER


def get_exact_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    return sorted_rows(run_sql(data_dir, build_statement(name)), *columns)


def test_event_sample_is_reproducible_subset_of_expected_size(spark, data_root):
    views = Views(spark, f"{data_root}/sf0.01")
    sample_df = REPORTS["sample_events"](spark, views.folder)
    total = views.events().count()
    sampled_ids = sorted_rows(sample_df, "event_id")
    assert abs(len(sampled_ids) - 0.05 * total) < 4 * math.sqrt(0.05 * total)
    assert sample_df.exceptAll(views.events()).isEmpty()
    assert (
        sorted_rows(read_stage(spark, views.path("geo_events"), 0.05), "event_id")
        == sampled_ids
    )
    assert (
        sorted_rows(
            read_stage(spark, views.path("geo_events"), 0.05, seed=1), "event_id"
        )
        != sampled_ids
    )
    with pytest.raises(ValueError, match="fraction"):
        read_stage(spark, views.path("geo_events"), 5)


def test_user_sample_is_stratified_by_city_with_full_histories(spark, town, tmp_path):
    views = Views(spark, town)
    path = str(tmp_path / "sample")
    sampled_users = sorted_rows(
        sampling.write_user_sample(views.events_city(), views.users, path, one_in=4)
    )
    city_sizes = dict(get_exact_rows(town, "zone_sizes"))
    quotas = {(city, size): math.ceil(size / 4) for city, size in city_sizes.items()}
    assert Counter((city, size) for _, city, size, _ in sampled_users) == quotas

    event_counts = {user: count for user, _, _, count in sampled_users}
    expected_events = [
        row
        for row in get_exact_rows(town, "city_events", "event_id", "actor")
        if row[1] in event_counts
    ]
    assert sorted_rows(events_city_table(spark, path).read(), "event_id") == [
        r[:1] for r in expected_events
    ]
    assert Counter(user for _, user in expected_events) == event_counts

    reordered_sample_df = sampling.sample_users_by_city(
        views.users.orderBy(F.desc("user_id")), one_in=4
    )
    assert sorted_rows(reordered_sample_df, "user_id") == [
        (user,) for user in event_counts
    ]


def test_user_sample_query_selects_five_percent_per_city(spark, town):
    sample_sizes = Counter(
        city
        for _, city, _, _ in sorted_rows(REPORTS["sample_users_by_city"](spark, town))
    )
    assert sample_sizes == {
        city: math.ceil(size / 20) for city, size in get_exact_rows(town, "zone_sizes")
    }


def test_sketches_are_exact_for_small_audiences(spark, town):
    audiences = defaultdict(set)
    for city, day, user in get_exact_rows(town, "city_events", "city", "date", "actor"):
        periods = {"week": str(day - timedelta(day.weekday())), "month": f"{day:%Y-%m}"}
        for grain in ("week", "month", "all") if None not in (city, user) else ():
            audiences[city, grain, periods.get(grain, "all")].add(user)
    actual = sorted_rows(REPORTS["approx_city_audience"](spark, town))
    assert actual == sorted((*key, len(users)) for key, users in audiences.items())

    users_by_city = {
        city: users for (city, grain, _), users in audiences.items() if grain == "all"
    }
    actual = sorted_rows(REPORTS["approx_city_overlap"](spark, town))
    assert actual == [
        (a, b, len(users_by_city[a] & users_by_city[b]))
        for a, b in combinations(sorted(users_by_city), 2)
    ]


def test_sketches_are_within_tolerance_for_large_audiences(spark):
    # Users 0 to 119,999 visit A, and users 80,000 to 199,999 visit B.
    visits_df = spark.range(240_000).selectExpr(
        "IF(id < 120000, 'A', 'B') AS city",
        "DATE '2025-01-06' + int(id % 5) AS date",
        "struct(id - IF(id < 120000, 0, 40000) AS message_from, 0L AS reaction_from, 0L AS user)"
        " AS event",
    )
    daily_sketches_df = sketches.build_daily_sketches(visits_df)
    sizes = sorted_rows(
        sketches.estimate_audience_by_period(daily_sketches_df), "users"
    )
    assert [size for (size,) in sizes] == pytest.approx([120_000] * 6, rel=0.03)
    overlap = sorted_rows(sketches.estimate_audience_overlap(daily_sketches_df))
    assert overlap == [("A", "B", pytest.approx(40_000, rel=0.05))]


def test_distance_quantiles_have_bounded_rank_error(spark):
    events_df = spark.range(200_000).selectExpr(
        "'A' AS city", "double(id * 7919 % 200000) AS dist"
    )
    ((_, count, *quantiles, max_distance),) = sorted_rows(
        compute_distance_quantiles(events_df)
    )
    assert (count, max_distance) == (200_000, 199_999)
    assert quantiles == pytest.approx(
        [200_000 * q for q in QUANTILES.values()], abs=200
    )


def test_heavy_hitters_match_ids_meeting_weekly_threshold(spark, town):
    weekly_counts: dict[tuple[str, date], Counter] = defaultdict(Counter)
    for day, event in sorted_rows(Views(spark, town).events(), "date", "event"):
        for kind, field in (
            ("sender", "message_from"),
            ("channel", "subscription_channel"),
        ):
            if event and event[field] is not None:
                weekly_counts[kind, day - timedelta(day.weekday())][event[field]] += 1
    count_rows = [
        (*key, *item, counts.total())
        for key, counts in weekly_counts.items()
        for item in counts.items()
    ]
    expected = sorted(row for row in count_rows if row[3] >= 0.009 * row[4])
    assert len(expected) < len(count_rows)
    assert sorted_rows(REPORTS["approx_heavy_hitters"](spark, town)) == expected


def test_activity_centres_minimize_mean_distance(spark, town):
    sql = f"FROM ({build_statement('stage_records')}) JOIN ({build_statement('nearest_city')}) USING (event_id)"
    positions_by_city = defaultdict(set)
    for city_id, *position in sorted_rows(
        run_sql(town, f"{sql} WHERE located"), "city_id", "lat", "lon"
    ):
        positions_by_city[city_id].add(tuple(position))

    actual = sorted_rows(REPORTS["city_activity_centres"](spark, town))
    assert {row[0]: row[2] for row in actual} == {
        n: len(positions) for n, positions in positions_by_city.items()
    }
    for city_id, _, position_count, lat, lon, mean_km, shift_km in actual:
        positions = positions_by_city[city_id]
        mean_distances = [
            sum(great_circle_km(a, b) for b in positions) / position_count
            for a in [(lat, lon), *positions]
        ]
        assert mean_km == pytest.approx(mean_distances[0], abs=1e-3)
        assert shift_km == pytest.approx(
            great_circle_km((lat, lon), GAZETTEER[city_id - 1][2:4]), abs=1e-6
        )
        assert mean_km <= 1.002 * min(mean_distances) + 0.005


def test_communities_stay_within_components_and_have_high_modularity(spark, town):
    actual = sorted_rows(REPORTS["friend_communities"](spark, town))
    community_by_user = {user: community_id for user, community_id, _ in actual}
    component_by_user = dict(
        get_exact_rows(town, "friend_components", "user_id", "component_id")
    )
    edges = get_exact_rows(town, "friendships", "user_id", "friend_id")
    assert {user: degree for user, _, degree in actual} == Counter(
        user for user, _ in edges
    )
    assert all(
        component_by_user[user] == component_by_user[community_id]
        and community_id <= user
        for user, community_id in community_by_user.items()
    )

    internal_edge_fraction = sum(
        community_by_user[a] == community_by_user[b] for a, b in edges
    ) / len(edges)
    volumes = Counter(community_by_user[user] for user, _ in edges).values()
    assert (
        internal_edge_fraction - sum((volume / len(edges)) ** 2 for volume in volumes)
        > 0.55
    )


def test_contact_pagerank_is_fixed_point_of_message_graph(spark, town):
    scores = dict(sorted_rows(REPORTS["contact_influence"](spark, town)))
    sent_counts = defaultdict(Counter)
    for left, right, left_to_right, right_to_left, _ in get_exact_rows(
        town, "contact_pairs"
    ):
        sent_counts[left][right], sent_counts[right][left] = (
            left_to_right,
            right_to_left,
        )
    next_scores = dict.fromkeys(sent_counts, 0.15 / len(sent_counts))
    for user, recipients in sent_counts.items():
        recipients = +recipients or Counter(list(sent_counts))
        for recipient, message_count in recipients.items():
            next_scores[recipient] += (
                0.85 * scores[user] * message_count / recipients.total()
            )
    assert scores == pytest.approx(next_scores, rel=0.01)
