"""Shared fixtures: one local Spark session and DuckDB comparison helpers.

The folder holding the sf0.001, sf0.01 and sf0.1 tables comes from the
environment variable TEST_DATA_DIR.
"""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import Row

from tezgah.session import build_session

TABLES = ["payloads", "market_products", "price_snapshots", "appliance_prices",
          "basket_slots", "fuel_sites", "fuel_prices", "scrape_runs", "chain_aliases"]


def data_dir(scale: str = "sf0.001") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    conf = {"spark.driver.memory": "4g"}
    session = build_session("local[4]", "tezgah-tests", 4, conf)
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tezgah-tests-"))
    yield session
    session.stop()


def _plain(value):
    if isinstance(value, Row):
        return {k: _plain(v) for k, v in value.asDict().items()}
    if isinstance(value, dict):
        return {k: _plain(v) for k, v in value.items()}
    if isinstance(value, (list, tuple)):
        return [_plain(v) for v in value]
    if isinstance(value, decimal.Decimal):
        return value.normalize() if value == value.to_integral() else value.normalize()
    if isinstance(value, float):
        return round(value, 6)
    return value


def _key(row):
    return tuple((v is None, repr(v)) for v in row)


_TYPE_NAMES = {
    "string": "VARCHAR", "bigint": "BIGINT", "int": "INTEGER", "date": "DATE",
    "timestamp_ntz": "TIMESTAMP", "timestamp": "TIMESTAMP WITH TIME ZONE",
    "boolean": "BOOLEAN", "double": "DOUBLE", "smallint": "SMALLINT",
}


def _spark_type(t: str) -> str:
    if t.startswith("decimal"):
        return t.upper().replace(" ", "")
    if t.startswith("array<") and t.endswith(">"):
        inner = t[6:-1]
        if inner.startswith("struct<"):
            return "STRUCT[]"
        return _spark_type(inner) + "[]"
    return _TYPE_NAMES.get(t, t.upper())


def _duck_type(t: str) -> str:
    t = t.upper().replace(" ", "")
    if t.startswith("STRUCT(") and t.endswith("[]"):
        return "STRUCT[]"
    return t.replace("TIMESTAMPWITHTIMEZONE", "TIMESTAMP WITH TIME ZONE")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def sql_rows(root: str, sql: str):
    con = duck(root)
    rel = con.sql(sql)
    names = rel.columns
    types = [_duck_type(str(t)) for t in rel.types]
    rows = rel.fetchall()
    return names, types, rows


def assert_matches_sql(df, sql: str, root: str, check_types: bool = True):
    names, types, expected = sql_rows(root, sql)
    assert df.columns == names, (df.columns, names)
    if check_types:
        got_types = [_spark_type(t) for _, t in df.dtypes]
        assert got_types == types, list(zip(names, got_types, types))
    got = sorted((tuple(_plain(v) for v in r) for r in df.collect()), key=_key)
    want = sorted((tuple(_plain(v) for v in r) for r in expected), key=_key)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)


def rows(df):
    return [tuple(_plain(v) for v in r) for r in df.collect()]


__all__ = ["assert_matches_sql", "data_dir", "duck", "rows", "sql_rows", "dt", "decimal"]
