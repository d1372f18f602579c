"""Predicting next cities must not shuffle a row for every (user, city) pair."""

from datetime import date

from geomarts.models.next_city import predict_next_city
from tests.costs import measured
from tests.support import sorted_rows


def test_candidates_are_not_shuffled_for_every_user_and_route(spark):
    num_users, num_routes = 400, 200
    # Each user makes two round trips from the hub to their assigned city.
    activity_df = spark.range(5 * num_users).selectExpr(
        "id DIV 5 AS user_id",
        "id AS event_id",
        "TIMESTAMP_NTZ '2025-01-01 12:00:00' + make_dt_interval(int(id % 5)) AS ts",
        f"IF(id % 5 % 2 = 0, 'Hub', 'City ' || id DIV 5 % {num_routes}) AS city",
    )
    with measured(spark) as metrics:
        actual = sorted_rows(
            predict_next_city(activity_df, activity_df.limit(1), date(2025, 1, 31))
        )
    assert actual == [
        (user, "Hub", f"City {user % num_routes}") for user in range(num_users)
    ]
    assert 0 < metrics.shuffled_rows < num_users * num_routes / 2
