"""Shared fixtures: a local Spark session and the folder of sample tables."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = [
    "cab_trips",
    "city_dim",
    "date_dim",
    "target_trips_monthly",
    "target_new_passengers_monthly",
    "target_passenger_rating",
    "passenger_summary",
    "repeat_trip_dist",
    "raw_target_files",
]


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("cabwise-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cabwise-tests-"))
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root: str) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def duck(small_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{small_dir}/{t}.parquet')")
    return con


def normalised(rows):
    """Rows as comparable tuples: floats to 9 places, lists as tuples."""
    out = []
    for r in rows:
        out.append(
            tuple(round(x, 9) if isinstance(x, float) else tuple(x) if isinstance(x, list) else x for x in r)
        )
    return out
