"""Test that user sampling sorts and shuffles only the sampled users' events."""

from geomarts.audience.queries import sample_users_by_city
from geomarts.sources import schemas
from tests.costs import BODY_BYTES, LETTERS, make_large_messages, measured
from tests.support import CITIES, sorted_rows, write_file


def test_events_of_unsampled_users_are_not_shuffled(spark, tmp_path):
    make_large_messages(spark).write.parquet(str(tmp_path / "geo_events.parquet"))
    write_file(tmp_path / "geo_t.parquet", CITIES, schemas.GAZETTEER_SCHEMA)
    with measured(spark) as metrics:
        sample = sorted_rows(
            sample_users_by_city(spark, str(tmp_path)), "city_users", "events"
        )
    assert sample == [(100, LETTERS // 100)] * 5
    assert 0 < metrics.shuffled_bytes < BODY_BYTES / 4
