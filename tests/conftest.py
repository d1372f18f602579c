import os

import pytest

from geomarts.operators import ordered, skew
from geomarts.session import get_or_create_session
from tests.town import write_town


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a small local session in a time zone with DST to expose implicit UTC assumptions."""
    settings = {
        "spark.master": "local[4]",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = get_or_create_session("geomarts tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def town(tmp_path_factory):
    """Return a directory of raw tables for a small social network with dirty data."""
    return write_town(tmp_path_factory.mktemp("town"))


@pytest.fixture
def crowded(spark, monkeypatch):
    """Simulate large tables by disabling automatic broadcast joins and lowering skew thresholds."""
    monkeypatch.setattr(skew, "LOOKUP_ROWS_PER_PART", 4)
    monkeypatch.setattr(skew, "PAIR_ROWS_PER_PART", 4)
    monkeypatch.setattr(ordered, "ROWS_PER_SLICE", 4)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
