"""Test source stage tables that lack event IDs or message bodies and have undeclared columns."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from geomarts.plans import source_stage
from geomarts.plans.source_stage import load_source_stage, with_derived_ids
from geomarts.sources import schemas
from tests.support import (
    ALDER,
    CITIES,
    NOWHERE,
    create_df,
    reaction,
    resent,
    sorted_rows,
    stage_row,
    write_file,
)

DAY = date(2025, 1, 1)
REACTION_ROW = reaction(1, f"{DAY} 10:00:00")

# (row, client, shard): the source adds `client` to the event struct and `shard` at the top level.
ROWS = [
    (REACTION_ROW, 0, 1),
    (REACTION_ROW, 0, 2),
    (resent(REACTION_ROW, NOWHERE), 0, 3),
    (REACTION_ROW, 1, 4),
    (stage_row("reaction", ALDER, DAY, user=1, datetime=f"{DAY} 10:00:00"), 1, 5),
    (stage_row(None, ALDER, DAY), None, 6),
    (stage_row(None, ALDER, DAY) | {"event": None}, None, 7),
]
LENIENT_OPTIONS = {"derive_event_id": True, "allow_missing_message": True}


@pytest.fixture
def paths(spark, tmp_path):
    """Return a function that writes the inputs and returns the source, cities and output paths."""

    def write_inputs(name: str, rows: list[tuple]) -> tuple[str, str, str]:
        source_rows = [
            row | {"client": client, "sh.ard": shard} for row, client, shard in rows
        ]
        schema = schemas.columns(
            schemas.STAGE_SCHEMA, **dict.fromkeys(("client", "sh.ard"), schemas.LONG)
        )
        event = (
            F.col("event").dropFields("message").withField("client", F.col("client"))
        )
        stage_df = (
            create_df(spark, source_rows, schema)
            .withColumn("event", event)
            .drop("event_id", "client")
        )
        stage_df.write.parquet(f"{tmp_path}/{name}")
        cities_path = write_file(
            tmp_path / "cities.parquet", CITIES, schemas.GAZETTEER_SCHEMA
        )
        return f"{tmp_path}/{name}", cities_path, f"{tmp_path}/{name}_city"

    return write_inputs


def test_derived_ids_are_distinct_on_hash_collision(spark, monkeypatch):
    monkeypatch.setattr(
        source_stage, "_hash_of", lambda _, seed=0: F.col("event.n") * seed + 100
    )
    events_df = spark.range(6).select(
        F.struct((F.col("id") % 3).alias("n")).alias("event")
    )
    result_df = with_derived_ids(events_df).select("event.n", "event_id").distinct()
    assert sorted_rows(result_df) == [(0, 100), (1, 101), (2, 102)]
