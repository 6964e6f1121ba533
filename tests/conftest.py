"""Shared fixtures: a local Spark session and input data directories."""

import os
import re
from pathlib import Path

import pytest

from hearthstat.operators.groups import LARGE_GROUP_SETTING
from hearthstat.operators.lookups import BROADCAST_SETTING
from hearthstat.session import build_session
from hearthstat.sources.upserts import UpsertTable
from tests import messy_tables
from tests.helpers import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "hearthstat-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of realistic sample tables covering about 500 places."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    """Directory of small synthetic tables with many edge-case rows."""
    return messy_tables.write(
        tmp_path_factory.mktemp("messy"), messy_tables.generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Directory with an empty version of every input table."""
    return messy_tables.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def buckets_read(spark, monkeypatch):
    """Record the bucket IDs in the scan filters of every ``UpsertTable.read`` query plan."""
    bucket_ids = set()
    original_read = UpsertTable.read

    def spy_read(table, matching=None):
        df = original_read(table, matching)
        plan = df._jdf.queryExecution().analyzed().toString()
        for bucket_list in re.findall(r"_bucket#\d+ IN \((.*?)\)", plan):
            bucket_ids.update(bucket_list.split(","))
        return df

    monkeypatch.setattr(UpsertTable, "read", spy_read)
    with settings(spark, {"spark.sql.debug.maxToStringFields": "2000"}):
        yield bucket_ids


@pytest.fixture
def as_if_large(spark):
    """Force the large-table code paths (group splitting and salted joins) on small inputs."""
    overrides = {
        LARGE_GROUP_SETTING: "6",
        BROADCAST_SETTING: "1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, overrides):
        yield
