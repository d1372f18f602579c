"""Tests for job interruption, restarts, reruns and command-line execution."""

import shutil
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from geomarts import cli
from geomarts.plain_sql import build_statement
from geomarts.plans.audit import audit_marts
from geomarts.reports import REPORTS
from geomarts.sources.schemas import LONG, columns
from geomarts.sources.tables import Table
from tests.support import (
    assert_same_rows,
    run_sql,
)
from tests.town import GAZETTEER


def test_cli_writes_named_report(spark, town, tmp_path):
    cli.main(
        [
            "report",
            "user_channels",
            "--data-dir",
            town,
            "--output-path",
            f"{tmp_path}/out",
        ]
    )
    expected = run_sql(town, build_statement("user_channels"))
    assert_same_rows(spark.read.parquet(f"{tmp_path}/out"), expected)


def test_cli_help_lists_all_reports(capsys):
    with pytest.raises(SystemExit):
        cli.main(["report", "--help"])
    assert set(REPORTS) <= set(capsys.readouterr().out.split())
