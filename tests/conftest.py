"""Shared fixtures: one local Spark session and DuckDB views over the test tables.

The folder holding the sf0.001, sf0.01 and sf0.1 table sets comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import duckdb
import pytest

from tabulon.session import build_session

TABLES = ["occupations", "raters", "films", "film_ratings", "passenger_train", "passenger_test",
          "raw_lines"]


def data_root(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="tabulon-test-ckpt-")
    session = build_session("local[4]", shuffle_partitions=8, app="tabulon-tests",
                            extra={"spark.checkpoint.dir": ckpt})
    yield session
    session.stop()


def duck_for(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def normalize(value):
    if isinstance(value, datetime.datetime):
        return round(value.timestamp(), 6)
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6) + 0.0
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def rows_of_spark(df):
    return sorted((tuple(normalize(v) for v in r) for r in df.collect()), key=repr)


def rows_of_duck(con, sql):
    return sorted((tuple(normalize(v) for v in r) for r in con.execute(sql).fetchall()), key=repr)


def assert_same_rows(spark_df, con, sql):
    expected_cols = [d[0] for d in con.execute(sql).description]
    assert spark_df.columns == expected_cols, (spark_df.columns, expected_cols)
    got = rows_of_spark(spark_df)
    want = rows_of_duck(con, sql)
    assert len(got) == len(want), (len(got), len(want))
    assert got == want
