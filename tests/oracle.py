"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = [
    "devices", "metric_rules", "raw_messages", "logger_responses", "logger_exports",
    "flat_forecasts", "nested_forecasts", "hourly_weather", "forecast_scores",
]


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def rows_of(records, places=6):
    return sorted((tuple(_norm(v, places) for v in r) for r in records), key=repr)


def spark_rows(df, places=6):
    return rows_of([tuple(r) for r in df.collect()], places)


def duck_rows(con, sql, places=6):
    return rows_of(con.execute(sql).fetchall(), places)


def assert_same(df, con, sql, places=6):
    got = spark_rows(df, places)
    want = duck_rows(con, sql, places)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for a, b in zip(got, want):
        assert a == b, f"first difference:\n spark  {a}\n duckdb {b}"
