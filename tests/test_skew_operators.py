"""Test that skew-aware joins and windows match Spark's built-in ones while using smaller tasks."""

import random
from datetime import timedelta
from itertools import groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from geomarts.functions.clock import time_bucket
from geomarts.marts.users import travel_history
from geomarts.operators import ordered
from geomarts.operators.ordered import SlicedWindow, as_of_lookup, user_timeline_window
from geomarts.operators.skew import (
    lookup_pair_attributes,
    lookup_join,
    many_to_many_join,
)
from geomarts.session import setting
from geomarts.social import encounters
from geomarts.sources import schemas
from tests.support import (
    assert_same_rows,
    at,
    create_df,
    message,
    reaction,
    sorted_rows,
    spy_on_materialize,
)


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return skewed data with half the rows on one hot key, plus duplicates and null keys."""
    rows = [(7 if n % 2 else n % 40, n) for n in range(400)] + [
        (7, 1),
        (None, 1),
        (None, 1),
    ]
    return create_df(spark, rows, "key long, n long")


@pytest.fixture(scope="module")
def timeline(spark):
    """Return events for three users, with bursts, tied timestamps and long gaps."""
    rng = random.Random(7)
    start = at("2025-01-01 23:00:00")
    minutes = [0, 0, 14, 15, 15, 16, 29, 31, 200, 5000]
    rows = [
        (
            rng.choice([1, 1, 1, 2]),
            start + timedelta(minutes=rng.choice([*minutes, rng.randrange(900)])),
            n,
            rng.choice("AAAB"),
            rng.choice([n, *[None] * 12]),
        )
        for n in range(300)
    ]
    schema = "user_id long, ts timestamp_ntz, event_id long, city string, rare long"
    return create_df(spark, [*rows, (3, start, 300, "A", None)], schema)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join(spark, crowded, lopsided, how):
    lookup_df = create_df(
        spark, zip((7, 7, 2, 99, None), "abcde"), "key int, letter string"
    )
    assert_same_rows(
        lookup_join(lopsided, lookup_df, ["key"], how),
        lopsided.join(lookup_df, "key", how),
    )


def test_many_to_many_join_distributes_hot_key_across_tasks(crowded, lopsided):
    right_df = lopsided.toDF("key", "m")
    joined_df = many_to_many_join(lopsided, right_df, ["key"])
    assert sorted_rows(joined_df) == sorted_rows(lopsided.join(right_df, "key"))
    partition_sizes = [
        n for _, n in sorted_rows(joined_df.groupBy(F.spark_partition_id()).count())
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 2


def test_lookup_pair_attributes_enriches_both_sides(spark, crowded):
    pairs_df = create_df(spark, [(1, n) for n in range(2, 12)], "a long, b long")
    names_df = create_df(
        spark, [(1, "one"), (2, "two"), (3, "three")], "id long, name string"
    )
    actual = sorted_rows(
        lookup_pair_attributes(pairs_df, names_df, ["a", "b"]),
        "b",
        "left_name",
        "right_name",
    )
    assert actual == [(2, "one", "two"), (3, "one", "three")]


@pytest.mark.parametrize("cut_by", ["time", "count"])
def test_sliced_windows_match_native_windows(crowded, timeline, cut_by):
    time_window = SlicedWindow(
        ["user_id"], ["ts", "event_id"], time_bucket("ts", timedelta(minutes=15))
    )
    sliced = time_window if cut_by == "time" else user_timeline_window()
    native = Window.partitionBy("user_id").orderBy("ts", "event_id")
    city_changed = ~F.col("city").eqNullSafe(F.lag("city").over(native))
    for result_df, native_expr in (
        (sliced.previous(timeline, "result", F.col("rare")), F.lag("rare")),
        (
            sliced.latest(timeline, "result", F.col("rare")),
            F.last("rare", ignorenulls=True),
        ),
        (sliced.row_number(timeline, "result"), F.row_number()),
        (sliced.run_number(timeline, "result", "city"), F.count_if("moved")),
    ):
        expected_df = timeline.withColumn("moved", city_changed).withColumn(
            "result", native_expr.over(native)
        )
        assert_same_rows(result_df, expected_df.drop("moved"))


def test_as_of_lookup_returns_latest_value_at_or_before_each_probe(timeline):
    rows = sorted_rows(timeline, "ts", "event_id", "user_id", "rare")
    expected = []
    for ts, event_id, user, sparse_value in rows:
        prior_values = [
            value
            for t, _, u, value in rows
            if value is not None and u == user and t <= ts
        ]
        if sparse_value is None:
            expected.append((event_id, prior_values[-1] if prior_values else None))
    result_df = as_of_lookup(timeline, F.col("rare").isNull(), "fact", F.col("rare"))
    assert sorted_rows(result_df, "event_id", "fact") == sorted(expected)


@pytest.fixture
def many_tasks(spark, crowded):
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        with setting(spark, "spark.sql.shuffle.partitions", "16"):
            yield


def test_events_with_same_timestamp_are_distributed_across_tasks(
    spark, many_tasks, monkeypatch
):
    monkeypatch.setattr(ordered, "ROWS_PER_SLICE", 100)
    activity_df = spark.range(9_000).selectExpr(
        "IF(id < 3000, 0, id DIV 10) AS user_id",
        "TIMESTAMP_NTZ '2025-01-01 12:00:00' AS ts",
        "id AS event_id",
        "string(id DIV 777 % 2) AS city",
    )
    lagged_df = user_timeline_window().previous(
        activity_df, "before", F.col("event_id")
    )
    assert (
        max(sorted_rows(lagged_df.groupBy(F.spark_partition_id()).count(), "count"))[0]
        < 1_500
    )
    route = [city for city, _ in groupby(str(n // 777 % 2) for n in range(3_000))]
    assert sorted_rows(travel_history(activity_df))[0] == (0, len(route), route)


def test_bulk_message_encounters_are_distributed_across_tasks(
    spark, many_tasks, monkeypatch
):
    days = "2025-01-01", "2025-01-02"
    rows = [message(0, n, f"{days[0]} 12:00:00.{n:03}") for n in range(600)]
    rows += [reaction(user, f"{day} 12:05:00") for user in (0, 1) for day in days]
    materialized_dfs = spy_on_materialize(monkeypatch, encounters)
    result_df = encounters.co_located_users(
        create_df(spark, rows, schemas.STAGE_SCHEMA)
    )
    assert sorted_rows(result_df) == [
        (0, 1, 2, at(f"{days[0]} 12:00:00"), at(f"{days[1]} 12:05:00"))
    ]
    assert (
        max(
            sorted_rows(
                materialized_dfs[-1].groupBy(F.input_file_name()).count(), "count"
            )
        )[0]
        < 150
    )
