"""Test the physical plans of the main jobs, which must minimize scans, shuffles and data read."""

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import DataFrame

from geomarts.marts.regions import region_mart
from geomarts.marts.suggestions import user_channels
from geomarts.marts.users import last_position, user_activity, user_mart
from geomarts.marts.views import Views
from geomarts.reports import REPORTS
from geomarts.sources.tables import Table
from geomarts.travel.flows import compute_travel_frequency


def explain_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def steps(plan: str, operator_pattern: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator_pattern}", plan, re.MULTILINE))


def run_travel_frequency(events_city_df: DataFrame) -> DataFrame:
    return compute_travel_frequency(user_activity(events_city_df))


def test_events_city_uses_equi_join_and_partial_deduplication_before_shuffle(
    spark, town
):
    plan = explain_plan(Views(spark, town).events_city())
    assert steps(plan, "(CartesianProduct|BroadcastNestedLoopJoin)") == 0
    assert (steps(plan, "Scan parquet"), steps(plan, "Exchange")) == (1, 1)
    assert steps(plan, "WindowGroupLimit") == 2


@pytest.mark.parametrize("name", ["user_activity", "gazetteer_change_impact"])
def test_city_lookup_codegen_stays_below_jit_method_size_limit(spark, data_root, name):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    code = explain_plan(REPORTS[name](session, f"{data_root}/sf0.001"), "codegen")
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < 8000
