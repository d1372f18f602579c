"""Test input schema validation, recovery from interrupted writes and shared scratch storage."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from geomarts.sources import schemas
from geomarts.sources.inputs import SchemaError, read_stage
from geomarts.sources.journal import TableChange, Journal
from geomarts.sources.schemas import LONG, TEXT, columns
from geomarts.sources.scratch import materialize, scratch_scope, get_checkpoint_folder
from geomarts.sources.tables import IncompleteTableError, Table
from tests.support import (
    Stop,
    list_data_files,
    create_df,
    reaction,
    sorted_rows,
    inject_failure,
)

SCHEMA = columns(id=LONG, zone=TEXT)
INITIAL_ROWS = [
    (1, "kept"),
    (2, "shrinks"),
    (3, "shrinks"),
    (4, "empties"),
    (5, "grows"),
]
REMOVED = [(3, "shrinks"), (4, "empties")]
ADDED = [(4, "grows"), (6, "new")]
UPDATED_ROWS = [(1, "kept"), (2, "shrinks"), (4, "grows"), (5, "grows"), (6, "new")]


@pytest.fixture
def table(spark, tmp_path) -> Table:
    table = Table(spark, str(tmp_path / "table"), SCHEMA, ("id",), "zone")
    table.write(create_df(spark, INITIAL_ROWS, SCHEMA))
    return table


def update(table: Table) -> None:
    table.update(
        create_df(table.spark, REMOVED, SCHEMA), create_df(table.spark, ADDED, SCHEMA)
    )


def test_schema_error_lists_all_missing_and_mistyped_columns(spark, tmp_path):
    stage_df = create_df(
        spark, [reaction(1, "2025-01-01 12:00:00")], schemas.STAGE_SCHEMA
    ).drop("lon")
    invalid_cols = {
        "event": F.col("event").dropFields("user"),
        "lat": F.col("lat").cast("string"),
    }
    stage_df.withColumns(invalid_cols).write.parquet(str(tmp_path / "stage"))
    with pytest.raises(
        SchemaError, match="event.user is missing.*lat is string.*lon is missing"
    ):
        read_stage(spark, str(tmp_path / "stage"))


def test_read_stage_accepts_partitioned_table_with_extra_columns(spark, tmp_path):
    stage_df = create_df(
        spark, [reaction(1, "2025-01-01 12:00:00")], schemas.STAGE_SCHEMA
    )
    stage_df.withColumn("extra", F.lit(1)).write.parquet(
        str(tmp_path / "stage"), partitionBy="date"
    )
    result_df = read_stage(spark, str(tmp_path / "stage"))
    assert result_df.schema == schemas.STAGE_SCHEMA
    assert sorted_rows(result_df, "date") == [(date(2025, 1, 1),)]


def test_special_partition_values_round_trip(spark, table):
    values = [
        "0123",
        "1e5",
        "a/b",
        "Île d'Or",
        "5% = x",
        "a+b",
        " ",
        "",
        "[x]*?",
        "{a,b}",
        "null",
    ]
    rows = list(enumerate(values))
    table.write(create_df(spark, rows, SCHEMA))
    assert table.partitions() == sorted(values)
    assert sorted_rows(table.read()) == sorted_rows(table.read(values)) == rows


def test_empty_table_is_readable(spark, table):
    table.write(create_df(spark, [], SCHEMA))
    assert sorted_rows(table.read()) == []


def test_read_raises_after_failed_write(spark, table):
    failing_df = create_df(spark, INITIAL_ROWS, SCHEMA).withColumn(
        "id", F.raise_error("lost").cast("long")
    )
    with pytest.raises(SparkRuntimeException):
        table.write(failing_df)
    with pytest.raises(IncompleteTableError):
        table.read()


def test_update_rewrites_only_partitions_with_deletes(table):
    files_before = list_data_files(table.path)
    update(table)
    assert sorted_rows(table.read()) == UPDATED_ROWS
    removed_files = files_before - list_data_files(table.path)
    assert {file.parent.name for file in removed_files} == {
        "zone=shrinks",
        "zone=empties",
    }


@pytest.mark.parametrize(
    "stop", [(Table, "_save", 1), (Table, "_save", 2), (TableChange, "close")]
)
def test_interrupted_update_makes_table_unreadable_until_recovery(
    table, monkeypatch, stop
):
    inject_failure(monkeypatch, *stop)
    with pytest.raises(Stop):
        update(table)
    with pytest.raises(IncompleteTableError):
        table.read()
    table.recover()
    assert sorted_rows(table.read()) == UPDATED_ROWS


def test_update_interrupted_before_journal_save_leaves_table_unchanged(
    table, monkeypatch
):
    inject_failure(monkeypatch, Journal, "save")
    with pytest.raises(Stop):
        update(table)
    assert sorted_rows(table.read()) == INITIAL_ROWS


def test_full_overwrite_discards_interrupted_update(spark, table, monkeypatch):
    inject_failure(monkeypatch, TableChange, "close")
    with pytest.raises(Stop):
        update(table)
    table.write(create_df(spark, [(9, "fresh")], SCHEMA))
    table.recover()
    assert sorted_rows(table.read()) == [(9, "fresh")]


def test_scratch_scope_uses_checkpoint_dir_and_removes_only_its_own_tables(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    (tmp_path / "foreign").write_text("")
    with scratch_scope(session):
        file, *_ = materialize(session.range(3)).inputFiles()
        assert str(tmp_path) in file
    assert list(tmp_path.iterdir()) == [Path(tmp_path, "foreign")]


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))
