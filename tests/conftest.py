"""Shared fixtures: one local Spark session, test-data folders, row comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    builder = (
        SparkSession.builder.master("local[4]")
        .appName("salesflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="salesflow-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def folders():
    root = data_root()
    return {name: os.path.join(root, name) for name in ["sf0.001", "sf0.01", "odd"]}


def normalize(value):
    """A comparable form of a Spark or DuckDB value."""
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value.isoformat())
    if isinstance(value, dt.date):
        return ("d", value.isoformat())
    if isinstance(value, decimal.Decimal):
        return ("n", format(value.normalize(), "f") if value != 0 else "0")
    if isinstance(value, bool):
        return ("b", value)
    if isinstance(value, int):
        return ("n", str(value))
    if isinstance(value, float):
        if math.isnan(value):
            return ("f", "nan")
        return ("f", float(f"{value:.9g}"))
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return ("s", str(value))


def as_multiset(rows) -> list:
    return sorted((tuple(normalize(v) for v in r) for r in rows), key=repr)


def duckdb_rows(folder: str, sql: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same_rows(spark_df, folder: str, sql: str):
    cols, expected = duckdb_rows(folder, sql)
    got = spark_df.collect()
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    a, b = as_multiset(got), as_multiset(expected)
    if a != b:
        missing = [r for r in b if r not in a][:5]
        extra = [r for r in a if r not in b][:5]
        raise AssertionError(f"{len(a)} rows vs {len(b)} expected; missing {missing}; unexpected {extra}")
