"""Tests for exact, shuffle-free filtering of rows by ID."""

import pytest
from geomarts.operators import screening
from tests.support import create_df, sorted_rows


@pytest.mark.parametrize(
    "words, strangers", [(1, 0), (1, 1_000), (screening.FILTER_WORDS, 1_000)]
)
def test_id_filtering_is_exact_regardless_of_filter_saturation(
    spark, crowded, monkeypatch, words, strangers
):
    monkeypatch.setattr(screening, "FILTER_WORDS", words)
    monkeypatch.setattr(screening, "MOST_STRANGERS", strangers)
    rows = [(n, n // 2 or None, n % 50 or None) for n in range(400)] * 2
    df = create_df(spark, rows, "n long, one long, other int")
    target_ids = range(0, 900, 3)
    id_set = screening.IdSet(spark.range(0, 900, 3).selectExpr("int(id)"))
    expected_single_key = sorted(row[:1] for row in rows if row[1] in target_ids)
    expected_either_key = sorted(
        row[:1] for row in rows if row[1] in target_ids or row[2] in target_ids
    )
    assert sorted_rows(id_set.pick(df, ["one"]), "n") == expected_single_key
    assert sorted_rows(id_set.pick(df, ["one", "other"]), "n") == expected_either_key
