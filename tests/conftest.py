"""Shared fixtures: one local Spark session, the test data folders and a DuckDB connection over them."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from sensorlake.session import builder

TABLES = (
    "sensor_messages",
    "late_messages",
    "daily_messages",
    "sample_frames",
    "stored_cells",
    "query_requests",
    "sites",
)


def data_dir(name: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


@pytest.fixture(scope="session")
def spark():
    session = builder("local[8]", 8).config("spark.driver.memory", "6g").getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="sensorlake-test-"))
    yield session


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con
