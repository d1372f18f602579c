"""Test that the models recover patterns in synthetic histories, evaluated on held-out data."""

import random
from collections import Counter
from datetime import date, datetime, timedelta
from itertools import combinations, permutations
from pathlib import Path

import numpy as np
import pytest

from geomarts.marts.users import current_city, user_activity
from geomarts.marts.views import Views
from geomarts.models import forecast, lookalikes
from geomarts.models.channel_picks import recommend_channels
from geomarts.models.city_inference import infer_cities
from geomarts.models.learning import fit_probability_model
from geomarts.models.segments import COUNT_COLUMNS, segment_users
from geomarts.plain_sql import build_statement
from geomarts.reports import REPORTS
from geomarts.sources import schemas
from tests.support import (
    ALDER,
    BIRCH,
    CEDAR,
    CITIES,
    DATE_LINE,
    NOWHERE,
    assert_same_rows,
    create_df,
    create_events_city_df,
    message,
    north_of,
    reaction,
    sorted_rows,
    run_sql,
    random_positions,
    subscription,
    write_file,
    write_raw_tables,
)

PLACES = [ALDER, BIRCH, CEDAR, DATE_LINE]
START = datetime(2025, 1, 1)


def time(day: float, hour: float = 12) -> str:
    return str(START + timedelta(days=day, hours=hour))


def split(data_dir, rows: list[dict], train_days: int) -> str:
    """Write raw tables with the first `train_days` days in stage and later rows in the delta."""
    cutoff_date = (START + timedelta(train_days)).date()
    stage_rows = [row for row in rows if row["date"] < cutoff_date]
    delta_rows = [row for row in rows if row["date"] >= cutoff_date]
    return write_raw_tables(
        data_dir, geo_events=stage_rows, geo_events_delta=delta_rows
    )


def assert_no_delivery_leakage(
    spark, report_name: str, data_dir: str, baseline_rows: list[tuple], default_label
) -> None:
    """Empty the delta table and assert that only the report's last column, the label, changes."""
    write_file(Path(data_dir, "geo_events_delta.parquet"), [])
    expected = [
        pytest.approx((*row[:-1], default_label), abs=1e-4) for row in baseline_rows
    ]
    assert sorted_rows(REPORTS[report_name](spark, data_dir)) == expected


def area_under_curve(scores: list[tuple[float, bool]]) -> float:
    positives, negatives = (
        np.array([s for s, y in scores if y is label]) for label in (True, False)
    )
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def test_lapse_risk_ranks_users_and_is_calibrated(spark, tmp_path):
    rng, rows = random.Random(20), []
    for user in range(500):
        first_day, activity_rate = rng.randrange(70), rng.uniform(0.1, 0.8)
        days = range(first_day, min(first_day + round(rng.expovariate(1 / 40)), 84))
        rows += [
            reaction(user, time(day)) for day in days if rng.random() < activity_rate
        ]
    result_df = REPORTS["predict_lapsing_users"](spark, split(tmp_path, rows, 70))
    scores = sorted_rows(result_df, "risk", "lapsed")
    mean_risk, lapse_rate = np.mean(scores, axis=0)
    assert area_under_curve(scores) > 0.8
    assert mean_risk == pytest.approx(lapse_rate, abs=0.08)

    ages = [
        (row["event"]["reaction_from"], 69 - (row["date"] - START.date()).days)
        for row in rows
    ]
    assert dict(sorted_rows(result_df, "user_id", "days_idle")) == {
        u: age for u, age in ages if 0 <= age < 28
    }
    assert_no_delivery_leakage(
        spark, "predict_lapsing_users", str(tmp_path), sorted_rows(result_df), True
    )


@pytest.mark.parametrize(
    "examples, order",
    [([], 0), ([(1.0, False), (2.0, False)], 0), ([(0.0, False), (1.0, True)], 1)],
)
def test_probability_model_handles_empty_and_small_training_sets(
    spark, examples, order
):
    probability = fit_probability_model(
        create_df(spark, examples, "x double, outcome boolean"), ["x"]
    )
    (_, p0), (_, p1) = sorted_rows(
        spark.range(2).toDF("x").withColumn("chance", probability)
    )
    assert 0 < p0 < 1 and np.sign(round(p1 - p0, 4)) == order


def test_next_city_learns_travel_patterns_without_leakage(spark, tmp_path):
    rng, rows = random.Random(21), []
    for user in range(80):
        home, frequent_city, rare_city = rng.sample(PLACES, 3)
        for day in range(user % 7, 70, 7):
            destination = frequent_city if rng.random() < 0.85 else rare_city
            rows += [
                reaction(user, time(day + n), home if n < 2 else destination)
                for n in (0, 1, 4)
            ]
    predictions = sorted_rows(
        REPORTS["predict_next_city"](spark, split(tmp_path, rows, 56))
    )
    assert all(
        predicted not in (None, origin) for _, origin, predicted, _ in predictions
    )
    assert (
        np.mean([predicted == actual for _, _, predicted, actual in predictions]) > 0.8
    )

    assert_no_delivery_leakage(
        spark, "predict_next_city", str(tmp_path), predictions, None
    )


def test_sixth_ranked_route_breaks_tie_between_equally_visited_cities(spark, tmp_path):
    cities = [(n, f"City {n}", *north_of(ALDER, 100 * n), "UTC") for n in range(9)]
    # From city 0, two users travel to each of cities 1-5 and one user travels to city 7.
    itineraries = [[0, dest] for dest in (1, 1, 2, 2, 3, 3, 4, 4, 5, 5, 7)] + [
        [7, 6, 8, 0]
    ]
    rows = [
        reaction(user, time(day), cities[city][2:4])
        for user, itinerary in enumerate(itineraries)
        for day, city in enumerate(itinerary)
    ]
    result_df = REPORTS["predict_next_city"](
        spark, write_raw_tables(tmp_path, geo_events=rows, geo_t=cities)
    )
    assert sorted_rows(result_df, "user_id", "predicted_city")[-1] == (11, "City 7")


def test_suggestion_scores_predict_contacts_from_shared_small_channels(spark, tmp_path):
    # Each group of six nearby users shares a large channel. Three of them also share a small
    # channel and are likely to message each other.
    rng, rows = random.Random(22), []
    for group in range(40):
        users, position = range(6 * group, 6 * group + 6), north_of(ALDER, 3 * group)
        rows += [subscription(user, 0, time(0), position) for user in users]
        rows += [subscription(user, group + 1, time(1), position) for user in users[:3]]
        rows += [
            reaction(user, time(day), position) for user in users for day in (10, 27)
        ]
        for sender, recipient in combinations(users, 2):
            if rng.random() < (0.85 if recipient in users[:3] else 0.04):
                rows.append(
                    message(sender, recipient, time(rng.randrange(14, 42)), position)
                )
    result_df = REPORTS["score_suggestions"](spark, split(tmp_path, rows, 28))
    scores = sorted_rows(result_df, "score", "contacted")
    assert all(0 <= score <= 1 for score, _ in scores)
    assert area_under_curve(scores) > 0.8
    assert_no_delivery_leakage(
        spark, "score_suggestions", str(tmp_path), sorted_rows(result_df), False
    )


def test_held_out_community_channel_is_recommended_first(spark):
    # Each community of ten users has five channels, one of which is held out per user.
    held_out = {user: 1 + user // 10 * 5 + user % 5 for user in range(40)}
    user_channels = {
        user: {0, *range(1 + user // 10 * 5, 6 + user // 10 * 5)} for user in held_out
    }
    user_channels = {
        user: channels - {held_out[user]} for user, channels in user_channels.items()
    }
    user_channels[99] = set(range(18))
    rows = [
        (user, channel)
        for user, channels in user_channels.items()
        for channel in channels
    ]
    recs = sorted_rows(
        recommend_channels(create_df(spark, rows, "user_id long, channel_id long"))
    )

    assert {
        user: channel for user, rank, channel in recs if rank == 1 and user != 99
    } == held_out
    for user, channels in user_channels.items():
        ranks, recommended = zip(*(rec[1:] for rec in recs if rec[0] == user))
        assert ranks == tuple(range(1, min(10, 21 - len(channels)) + 1))
        assert len(set(recommended) - channels) == len(ranks)


def test_recommendations_use_all_related_channels_and_label_conversions(
    spark, tmp_path
):
    # The last user subscribes to nearly all channels, so their candidates rank low in each
    # list of 69 related channels.
    rng = random.Random(26)
    user_channels = {
        user: set(rng.sample(range(70), rng.choice([1, 3, 40]))) for user in range(60)
    }
    user_channels[60] = set(range(62))
    sizes = Counter(
        channel for channels in user_channels.values() for channel in channels
    )
    overlap = Counter(
        pair
        for channels in user_channels.values()
        for pair in permutations(channels, 2)
    )
    held_out = {(user, rng.randrange(70)) for user in user_channels for _ in range(5)}

    def rank_key(channels: set, candidate: int) -> tuple:
        scores = [
            overlap[c, candidate] / (sizes[c] + 5)
            for c in channels
            if overlap[c, candidate] > 1
        ]
        return (
            (-max(scores), 0, candidate)
            if scores
            else (0, -sizes[candidate], candidate)
        )

    expected = [
        (user, rank, candidate, (user, candidate) in held_out)
        for user, channels in user_channels.items()
        for rank, (*_, candidate) in enumerate(
            sorted(
                rank_key(channels, candidate) for candidate in set(sizes) - channels
            )[:10],
            1,
        )
    ]
    rows = [
        subscription(user, c, time(0))
        for user in user_channels
        for c in user_channels[user]
    ]
    data_dir = split(
        tmp_path, rows + [subscription(*pair, time(1)) for pair in held_out], 1
    )
    assert sorted_rows(REPORTS["recommend_channels"](spark, data_dir)) == expected
    assert_no_delivery_leakage(spark, "recommend_channels", data_dir, expected, False)


def test_city_inference_uses_contacts_and_ignores_own_location(spark):
    positions = {
        1: BIRCH,
        2: BIRCH,
        3: BIRCH,
        4: NOWHERE,
        5: CEDAR,
        11: ALDER,
        12: ALDER,
        13: NOWHERE,
    }
    pairs = (
        pair for pair in permutations(positions, 2) if pair[0] // 10 == pair[1] // 10
    )
    events_df = create_events_city_df(
        spark, [message(a, b, time(0), positions[a]) for a, b in pairs]
    )
    users_df = current_city(user_activity(events_df))
    gazetteer_df = create_df(spark, CITIES, schemas.GAZETTEER_SCHEMA)
    inferred = infer_cities(events_df, users_df, gazetteer_df).toArrow()
    names = {position: city[1] for position, city in zip(PLACES, CITIES)}
    assert sorted_rows(inferred, "user_id", "known_city") == [
        (u, names.get(positions[u])) for u in positions
    ]
    predictions = dict(sorted_rows(inferred, "user_id", "predicted_city"))
    assert predictions == {
        user: "Birch" if user < 10 else "Alder" for user in positions
    }


def test_segments_recover_synthetic_clusters_ordered_by_engagement(spark):
    rng = random.Random(23)
    schema = ", ".join(f"{name} long" for name in ("user_id", *COUNT_COLUMNS))
    rows = [
        (
            user,
            *(round(5 ** (1 + user % 6) * rng.uniform(0.9, 1.1)) for _ in range(3)),
            2,
        )
        for user in range(240)
    ]
    actual = sorted_rows(
        segment_users(create_df(spark, rows, schema)), "user_id", "segment"
    )
    assert actual == [(user, user % 6) for user in range(240)]

    small_input = [(1, 5, 2, 1, 0), (2, 5, 2, 1, 0), (3, 9, 2, 1, 0)]
    assert sorted_rows(
        segment_users(create_df(spark, small_input, schema)), "segment"
    ) == [(0,), (0,), (1,)]


def test_segment_feature_counts_match_reference_sql(spark, town):
    counts_sql = f"""
        SELECT user_id, count(*) AS events, count(DISTINCT ts::DATE) AS active_days, travel_count,
            (SELECT count(*) FROM ({build_statement("user_channels")}) own
             WHERE own.user_id = seen.user_id)
                AS channels
        FROM ({build_statement("user_activity")}) seen
        JOIN ({build_statement("travel_history")}) USING (user_id)
        GROUP BY user_id, travel_count
    """
    result_df = REPORTS["segment_users"](spark, town)
    assert_same_rows(
        result_df.filter("segment BETWEEN 0 AND 5"), run_sql(town, counts_sql)
    )


def test_forecast_from_short_history_includes_actual_counts(spark, tmp_path):
    rows = [
        reaction(user, time(day))
        for day, num_users in enumerate((9, 9, 9, 4, 0, 2))
        for user in range(num_users)
    ]
    data_dir = split(tmp_path, [*rows, rows[-1], reaction(50, time(3), NOWHERE)], 3)
    predictions = sorted_rows(REPORTS["forecast_city_activity"](spark, data_dir))
    assert [row[2:] for row in predictions] == [
        (pytest.approx(9), n) for n in (4, 0, 2, *[0] * 11)
    ]
    assert_no_delivery_leakage(
        spark, "forecast_city_activity", data_dir, predictions, 0
    )


def test_forecast_outperforms_seasonal_naive_baseline(spark):
    rng = np.random.default_rng(24)
    today = date(2025, 3, 2)
    days = np.arange(-55, 15)
    seasonal_trend = (1 + days / 150) * np.where(days % 7 < 2, 1.4, 1.0)
    counts = {f"City {n}": rng.poisson(20 * n * seasonal_trend) for n in range(1, 9)}
    rows = [
        (city, today + timedelta(int(day)), int(event_count))
        for city, series in counts.items()
        for day, event_count in zip(days[:-14], series)
    ]
    history_df = create_df(spark, rows, "city string, date date, events long")
    predicted = np.array(
        [row[2] for row in sorted_rows(forecast.forecast_counts(history_df, today))]
    )
    actual = np.concatenate([series[-14:] for series in counts.values()])
    baseline = np.concatenate(
        [np.tile(series[-21:-14], 2) for series in counts.values()]
    )
    assert np.abs(predicted - actual).sum() < 0.8 * np.abs(baseline - actual).sum()


def test_user_traits_include_cities_channels_and_contacts(spark):
    events_df = create_events_city_df(
        spark, [subscription(1, 7, time(0)), message(1, 2, time(1), BIRCH)]
    )
    contact_traits = [(user, "contact", contact) for user in (1, 2) for contact in "12"]
    activity_traits = [
        (1, "channel", "7"),
        (1, "place", "Alder"),
        (1, "place", "Birch"),
    ]
    assert sorted_rows(lookalikes.user_traits(events_df)) == sorted(
        contact_traits + activity_traits
    )


def test_lookalikes_recover_held_out_half_of_audience(spark):
    traits = [(user, "place", "Alder") for user in range(100)]
    traits += [(user, "channel", f"club {user // 20}") for user in range(100)]
    audiences = [(1, user) for user in range(10)] + [
        (2, user) for user in range(50, 60)
    ]
    result_df = lookalikes.lookalike_audiences(
        create_df(spark, traits, "user_id long, kind string, trait string"),
        create_df(spark, audiences, "campaign_id long, user_id long"),
    )
    expected = [(1, user) for user in range(10, 20)] + [
        (2, user) for user in range(40, 50)
    ]
    assert sorted_rows(result_df, "campaign_id", "user_id") == expected


def test_bots_and_location_spoofers_are_flagged_and_excluded(spark, tmp_path):
    rng, bot, spoofer = random.Random(25), 100, 101
    rows = [
        message(
            user,
            user ^ 1,
            time(rng.randrange(20), rng.uniform(8, 22)),
            position,
            f"note {n}",
        )
        for user in range(40)
        for n, position in enumerate(
            random_positions(rng, rng.randrange(5, 80), 5, [ALDER])
        )
    ]
    human_event_count = len(rows)
    rows += [message(bot, n % 300, time(0, n / 2), CEDAR, "offer") for n in range(900)]
    rows += [
        reaction(spoofer, time(n // 4, rng.uniform(9, 10)), PLACES[n % 4])
        for n in range(60)
    ]

    data_dir = write_raw_tables(tmp_path, geo_events=rows)
    flagged = sorted_rows(
        REPORTS["flagged_accounts"](spark, data_dir), "user_id", "verdict"
    )
    assert flagged == [(bot, "automated"), (spoofer, "faked_location")]
    ranking_df = REPORTS["top_cities_of_people"](spark, data_dir)
    assert sorted_rows(ranking_df) == [
        (metric, 1, "Alder", human_event_count) for metric in ("message", "total")
    ]

    rows += [subscription(user, 7, time(30)) for user in (bot, 500, 501)]
    data_dir = write_raw_tables(tmp_path / "joined", geo_events=rows)
    pair_cols = "user_left", "user_right"
    assert sorted_rows(Views(spark, data_dir).suggestions(), *pair_cols) == [
        (bot, 500),
        (bot, 501),
        (500, 501),
    ]
    assert sorted_rows(
        REPORTS["suggestions_of_people"](spark, data_dir), *pair_cols
    ) == [(500, 501)]


@pytest.mark.parametrize(
    "name, key",
    [
        ("recommend_channels", ["user_id", "rank"]),
        ("infer_city_from_contacts", ["user_id"]),
        ("forecast_city_activity", ["city", "date"]),
        ("lookalike_audiences", ["campaign_id", "user_id"]),
        ("detect_automated_accounts", ["user_id"]),
        ("predict_lapsing_users", ["user_id"]),
        ("predict_next_city", ["user_id"]),
        ("score_suggestions", ["user_left", "user_right"]),
    ],
)
def test_dirty_input_yields_one_non_null_prediction_per_key(spark, town, name, key):
    result = REPORTS[name](spark, town).drop("known_city", "actual_city").toArrow()
    assert len(set(sorted_rows(result, *key))) == result.num_rows > 0
    assert not any(
        column.is_null(nan_is_null=True).to_numpy().any() for column in result.columns
    )
