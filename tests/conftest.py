import json
import logging
import os

import pytest

from casemill import reporting
from casemill.session import build_session, create_small_df
from casemill.sources.store import Store
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
        # A time zone with daylight saving exposes unintended dependencies on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.buffer.pageSize": "1m",
        "spark.broadcast.blockSize": "128k",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={temp_dir}/derby.log -XX:+UseParallelGC",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Return the directory of the smallest sample tables. Staging fixes all of their data quality issues."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_dir, tmp_path_factory):
    """Return a directory of sample tables with added nulls, hot keys and edge cases that fail warehouse validation."""
    return write_edge_case_tables(data_dir, tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that creates a DataFrame from a schema and rows."""
    return lambda schema, rows: create_small_df(spark, rows, schema)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def reported(caplog):
    """Return a function that looks up the most recently logged metrics for an event."""
    caplog.set_level(logging.INFO, reporting.LOG.name)

    def get_latest_metrics(event):
        entries = [
            json.loads(record.message)
            for record in caplog.records
            if record.name == reporting.LOG.name
        ]
        return [entry for entry in entries if entry["event"] == event][-1]

    return get_latest_metrics


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def many_partitions(spark):
    """Disable partition coalescing and automatic broadcast joins so that tiny tables shuffle like large ones."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
