"""Test that the deduplicated event views are built without shuffling message bodies."""

from geomarts.marts.views import Views
from geomarts.sources import schemas
from tests.costs import BODY_BYTES, LETTERS, make_large_messages, measured
from tests.support import CITIES, write_file


def test_event_and_activity_views_do_not_shuffle_message_bodies(spark, tmp_path):
    make_large_messages(spark).write.parquet(str(tmp_path / "geo_events.parquet"))
    write_file(tmp_path / "geo_t.parquet", CITIES, schemas.GAZETTEER_SCHEMA)
    views = Views(spark, str(tmp_path))
    with measured(spark) as metrics:
        assert views.kept_events.count() == views.kept_activity.count() == LETTERS
    assert 0 < metrics.shuffled_bytes < BODY_BYTES / 4
