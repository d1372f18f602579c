"""Test data builders and comparison helpers. All people, places and texts are fictional."""

import math
import random
from collections.abc import Iterable, Sequence
from datetime import date, datetime
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from geomarts.marts.events import events_city
from geomarts.sources import schemas
from geomarts.sources.scratch import materialize

NAN = float("nan")

ALDER = (-33.9, 151.2)
BIRCH = (-37.8, 145.0)
CEDAR = (40.7, -74.0)
DATE_LINE = (-16.8, 179.999)
NOWHERE = (None, None)
CITIES = [
    (1, "Alder", *ALDER, "Australia/Sydney"),
    (2, "Birch", *BIRCH, "Australia/Melbourne"),
    (3, "Cedar", *CEDAR, "America/New_York"),
    (4, "Edge", *DATE_LINE, "Pacific/Fiji"),
]

# Spatial grid edge cases: the poles, the antimeridian, the origin, and a cube edge and corner.
EDGE_CASE_POSITIONS = [(90, 0), (-90, 0), (-16.8, 180), (0, 0), (0, 45), (35.26, -135)]

SCHEMAS = {
    "geo_events": schemas.STAGE_SCHEMA,
    "geo_events_delta": schemas.STAGE_SCHEMA,
    "geo_t": schemas.GAZETTEER_SCHEMA,
    "geo_t_next": schemas.GAZETTEER_SCHEMA,
    "geo_localities": schemas.GAZETTEER_SCHEMA,
    "ad_campaigns": schemas.CAMPAIGNS_SCHEMA,
    "closed_accounts": schemas.columns(request_id=schemas.LONG, user_id=schemas.LONG),
}

_event_ids = count(1)


def stage_row(kind: str | None, position: tuple, day: date, **fields) -> dict:
    """Build a staging row with a new, monotonically increasing event ID."""
    event = dict.fromkeys(schemas.EVENT_SCHEMA.names) | fields
    return dict(
        zip(schemas.STAGE_SCHEMA.names, (next(_event_ids), event, kind, *position, day))
    )


def _parse_date(time: str) -> date:
    return date.fromisoformat(time[:10])


def message(
    sender: int, recipient: int | None, time: str, position=ALDER, text="hello"
) -> dict:
    fields = {
        "message_from": sender,
        "message_to": recipient,
        "message_ts": time,
        "message": text,
    }
    return stage_row("message", position, _parse_date(time), **fields)


def reaction(user: int, time: str, position=ALDER) -> dict:
    return stage_row(
        "reaction", position, _parse_date(time), reaction_from=user, datetime=time
    )


def subscription(user: int, channel: int | None, time: str, position=ALDER) -> dict:
    fields = {"user": user, "subscription_channel": channel, "datetime": time}
    return stage_row("subscription", position, _parse_date(time), **fields)


def resent(row: dict, position: tuple | None = None, **overrides) -> dict:
    """Copy an event with a new event ID, optionally overriding its position or other columns."""
    coordinates = dict(zip(("lat", "lon"), position or ()))
    return row | {"event_id": next(_event_ids)} | coordinates | overrides


def north_of(position: tuple, km: float) -> tuple:
    return position[0] + math.degrees(km / 6371), position[1]


def great_circle_km(position_a: tuple, position_b: tuple) -> float:
    (lat_a, lon_a), (lat_b, lon_b) = position_a, position_b
    delta_lat = math.radians(lat_b - lat_a)
    delta_lon = math.radians(lon_b - lon_a)
    cos_product = math.cos(math.radians(lat_a)) * math.cos(math.radians(lat_b))
    haversine = (
        math.sin(delta_lat / 2) ** 2 + cos_product * math.sin(delta_lon / 2) ** 2
    )
    return 2 * 6371 * math.asin(min(math.sqrt(haversine), 1))


def random_positions(
    rng: random.Random,
    size: int,
    radius_km: float,
    centres: Sequence[tuple] = EDGE_CASE_POSITIONS,
) -> list[tuple]:
    """Generate random positions, each within `radius_km` of one of the centres."""
    positions = []
    for lat, lon in (map(math.radians, rng.choice(centres)) for _ in range(size)):
        arc = math.sqrt(rng.random()) * radius_km / 6371
        bearing = rng.uniform(0, 2 * math.pi)
        north = math.sin(arc) * math.cos(bearing)
        east = math.sin(arc) * math.sin(bearing)
        z = math.sin(lat) * math.cos(arc) + math.cos(lat) * north
        x = math.cos(lat) * math.cos(arc) - math.sin(lat) * north
        dest_lon = math.degrees(lon + math.atan2(east, x))
        positions.append((math.degrees(math.asin(z)), (dest_lon + 180) % 360 - 180))
    return positions


def reference_components(edges: Sequence[tuple]) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for edge in edges for node in edge}
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def at(time: str) -> datetime:
    return datetime.fromisoformat(time)


def _to_arrow_table(rows: Iterable[dict | tuple], schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def create_events_city_df(
    spark: SparkSession, rows: list[dict], cities: list[tuple] = CITIES
) -> DataFrame:
    """Build and materialize `events_city` from the given staging rows."""
    stage_df = create_df(spark, rows, schemas.STAGE_SCHEMA)
    gazetteer_df = create_df(spark, cities, schemas.GAZETTEER_SCHEMA)
    return materialize(events_city(stage_df, gazetteer_df))


def write_file(
    path: Path, rows: Iterable[dict | tuple], schema: StructType = schemas.STAGE_SCHEMA
) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), path)
    return str(path)


def write_raw_tables(data_dir: Path, **tables: list) -> str:
    """Write all raw tables to `data_dir`. Gazetteers default to `CITIES`, other tables to empty."""
    for name, schema in SCHEMAS.items():
        default_rows = CITIES if schema is schemas.GAZETTEER_SCHEMA else []
        write_file(data_dir / f"{name}.parquet", tables.get(name, default_rows), schema)
    return str(data_dir)


def list_data_files(directory: Path | str) -> set[Path]:
    """List Parquet part files recursively. Spark names them uniquely, so equal sets mean no rewrite."""
    return set(Path(directory).rglob("part-*.parquet"))


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the raw tables in `data_dir` and return the result."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            # Parquet min/max statistics exclude NaN, so DuckDB must not rely on them.
            scan_expr = (
                f"read_parquet('{data_dir}/{name}.parquet', can_have_nan = true)"
            )
            connection.execute(f"CREATE VIEW {name} AS FROM {scan_expr}")
        return connection.sql(sql).to_arrow_table()


def sorted_rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return rows as tuples, sorted by non-float values so rounding cannot affect the order."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    rows = (
        tuple(row.values())
        for row in table.select(columns or table.column_names).to_pylist()
    )

    def sort_key(row: tuple) -> list:
        non_float_values = (value for value in row if not isinstance(value, float))
        return [
            (v is None, repr(v) if isinstance(v, dict) else v) for v in non_float_values
        ]

    return sorted(rows, key=sort_key)


def assert_same_rows(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that rows match on the columns of `expected`, ignoring order and float rounding."""
    expected = expected.toArrow() if isinstance(expected, DataFrame) else expected
    actual_rows = sorted_rows(actual, *expected.column_names)
    expected_rows = sorted_rows(expected)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        approx_values = (
            (
                pytest.approx(value, rel=1e-9, abs=1e-7, nan_ok=True)
                if type(value) is float
                else value
            )
            for value in expected_row
        )
        assert actual_row == tuple(approx_values)


def spy_on_materialize(
    monkeypatch: pytest.MonkeyPatch, module: object
) -> list[DataFrame]:
    """Patch `module.materialize` and return a list that records each DataFrame it produces."""
    materialized_dfs = []

    def materialize_spy(df: DataFrame) -> DataFrame:
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(module, "materialize", materialize_spy)
    return materialized_dfs


class Stop(Exception):
    """Raised to simulate a job failure."""


def inject_failure(
    monkeypatch: pytest.MonkeyPatch, target: object, name: str, call: int = 1
) -> None:
    """Patch a function to raise `Stop` instead of running on invocation number `call` (1-based)."""
    original = getattr(target, name)
    call_counter = count(1)

    def failing_wrapper(*args, **kwargs):
        if next(call_counter) == call:
            raise Stop(name)
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, failing_wrapper)
