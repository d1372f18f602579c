"""Test that the pre-filter used to reduce shuffles loses no rows, even when saturated."""

import pytest

from geomarts.marts.events import deduplicate_stage_events, geocode_events
from geomarts.marts.views import Views
from geomarts.operators import screening
from tests.support import assert_same_rows, sorted_rows


@pytest.mark.parametrize("words", [1, screening.FILTER_WORDS])
def test_prefiltered_anti_join_is_exact(spark, crowded, monkeypatch, words):
    monkeypatch.setattr(screening, "FILTER_WORDS", words)
    df = spark.range(400).selectExpr("id", "nullif(id DIV 2, 0) AS key")
    excluded_keys_df = spark.range(0, 300, 3).selectExpr("int(nullif(id, 0)) AS key")
    result_df = screening.anti_join_keys(df, excluded_keys_df, ["key"])
    assert sorted_rows(result_df, "id") == [
        (n,) for n in range(400) if n < 2 or n // 2 % 3
    ]


@pytest.mark.parametrize("words", [1, screening.FILTER_WORDS])
def test_prefilter_does_not_change_deduplication_result(
    spark, town, monkeypatch, words
):
    monkeypatch.setattr(screening, "FILTER_WORDS", words)
    views = Views(spark, town)
    deduplicated_df = deduplicate_stage_events(views.events(), views.gazetteer())
    assert_same_rows(
        geocode_events(deduplicated_df, views.gazetteer()), views.events_city()
    )
