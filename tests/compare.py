"""Order-insensitive comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ["click_log", "log_lines", "holdout_clicks", "click_stream", "model_runs", "run_metrics",
          "model_coefficients"]
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _canon(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return (v - EPOCH) // dt.timedelta(microseconds=1)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "item"):
        return _canon(v.item())
    return v


def spark_rows(df: DataFrame):
    cols = [F.unix_micros(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.TimestampType) else F.col(f.name)
            for f in df.schema.fields]
    return [tuple(_canon(v) for v in r) for r in df.select(*cols).collect()], df.columns


def sql_rows(con, sql: str):
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return [tuple(_canon(v) for v in r) for r in rel.fetchall()], names


def assert_same(df: DataFrame, con, sql: str):
    got, got_cols = spark_rows(df)
    want, want_cols = sql_rows(con, sql)
    assert got_cols == want_cols, (got_cols, want_cols)
    g, w = Counter(got), Counter(want)
    if g != w:
        extra = list((g - w).items())[:5]
        missing = list((w - g).items())[:5]
        raise AssertionError(f"{len(got)} vs {len(want)} rows; only in Spark: {extra}; only in SQL: {missing}")
