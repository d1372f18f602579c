"""Compare each exact query with the brute-force reference SQL stored alongside its code."""

import pytest

from geomarts.plain_sql import build_statement
from geomarts.plans import queries as jobs
from geomarts.reports import REPORTS, discover_queries
from tests.support import assert_same_rows, run_sql

QUERIES = discover_queries(jobs) | REPORTS

# Queries whose SQL file name differs from the query name.
SQL_FILES = {
    "refresh_all_marts": "partition_sizes",
    "validate_stage_events": "stage_problems",
    "validate_gazetteer": "gazetteer_problems",
    "approx_similar_subscribers": "similar_subscribers",
}

# Samples, estimates and models are tested separately.
WITHOUT_SQL = {
    "sample_events",
    "sample_users_by_city",
    "approx_city_audience",
    "approx_city_overlap",
    "approx_distance_quantiles",
    "approx_heavy_hitters",
    "city_activity_centres",
    "contact_influence",
    "friend_communities",
    "predict_next_city",
    "score_suggestions",
    "recommend_channels",
    "segment_users",
    "predict_lapsing_users",
    "infer_city_from_contacts",
    "forecast_city_activity",
    "lookalike_audiences",
    "detect_automated_accounts",
    "top_cities_of_people",
    "flagged_accounts",
    "suggestions_of_people",
}


def assert_matches_sql(spark, name: str, data_dir: str) -> None:
    expected = run_sql(data_dir, build_statement(SQL_FILES.get(name, name)))
    actual_df = QUERIES[name](spark, data_dir).drop("processed_dttm")
    assert expected.num_rows > 0
    assert actual_df.columns == expected.column_names
    assert_same_rows(actual_df, expected)


@pytest.mark.parametrize(
    "name", ["top_suggestions_per_user", "friends_of_friends", "co_located_users"]
)
def test_matches_sql_with_split_keys_and_broadcast_disabled(spark, town, crowded, name):
    assert_matches_sql(spark, name, town)
