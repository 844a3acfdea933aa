"""Comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ["topic_log", "transfers", "heartbeats", "servers", "file_lines", "side_lines"]


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


def _cell(v):
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, (pd.Timestamp, dt.date)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.value // 1000
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, float) and v == int(v):
        return int(v)
    if hasattr(v, "item"):
        return _cell(v.item())
    return v


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = [tuple(_cell(v) for v in r) for r in df[columns].itertuples(index=False)]
    return sorted(out, key=repr)


def assert_same(spark_df, con, sql: str) -> int:
    got = spark_df.toPandas()
    exp = con.sql(sql).df()
    assert sorted(got.columns) == sorted(exp.columns)
    cols = list(got.columns)
    g, e = rows(got, cols), rows(exp, cols)
    assert len(g) == len(e)
    assert g == e
    return len(g)
