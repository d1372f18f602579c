"""An upsert must shuffle non-skewed user histories only once."""

from geomarts.marts import users
from geomarts.marts.views import Views
from tests.support import assert_same_rows


def test_user_mart_is_consistent_for_short_and_long_histories(spark, town, monkeypatch):
    events_df = Views(spark, town).kept_events
    counts_df = users.user_activity(events_df).groupBy("user_id").count()
    monkeypatch.setattr(
        users, "ROWS_PER_SLICE", int(counts_df.approxQuantile("count", [0.5], 0)[0])
    )
    assert_same_rows(users.user_mart_from_stored(events_df), users.user_mart(events_df))
