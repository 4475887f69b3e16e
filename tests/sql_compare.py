"""The test tables, and comparing Spark results with DuckDB over them."""

from __future__ import annotations

import collections
import datetime as dt
import math
import os

import duckdb

TABLES = ("trip_records", "trip_records_early", "file_deliveries", "csv_drop_lines")


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_root(name: str) -> str:
    return os.path.join(data_dir(), name)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(v)
    return v


def rows_of(df) -> collections.Counter:
    return collections.Counter(tuple(_norm(v) for v in r) for r in df.collect())


def sql_rows(con, sql: str):
    rel = con.sql(sql)
    return rel.columns, collections.Counter(tuple(_norm(v) for v in r) for r in rel.fetchall())


def assert_same_as_sql(df, con, sql: str):
    cols, expected = sql_rows(con, sql)
    assert df.columns == cols
    got = rows_of(df)
    assert got == expected, (list((got - expected).items())[:3], list((expected - got).items())[:3])
