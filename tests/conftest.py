"""Shared fixtures: one local Spark session and the test data folders."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import pandas as pd
import pytest

from trendspark.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(app_name="trendspark-tests", master="local[4]", shuffle_partitions=4,
                            driver_memory="4g")
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="trendspark-test-")


def norm(value):
    """A comparable form of a cell: instants as UTC text, floats rounded."""
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, pd.Timestamp):
        if pd.isna(value):
            return None
        value = value.to_pydatetime()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if hasattr(value, "tolist"):
        return tuple(value.tolist())
    if isinstance(value, list):
        return tuple(value)
    return value


def rows(records) -> list[tuple]:
    out = [tuple(norm(v) for v in r) for r in records]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def spark_rows(df) -> list[tuple]:
    return rows(tuple(r) for r in df.collect())


def duck_rows(con, sql: str) -> list[tuple]:
    return rows(con.sql(sql).fetchall())


def duck_for(data_dir: str):
    """A DuckDB connection with the project's tables as views, in UTC."""
    import duckdb
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for name in ("trending_snapshots", "stopwords", "topic_records", "tweet_dump", "user_dump",
                 "geo_dump", "events"):
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con
