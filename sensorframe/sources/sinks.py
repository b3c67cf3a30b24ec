"""File sinks: CSV and JSON exports, per-series reports, raw archives.

Every sink refuses to run on an empty frame, so an empty input never wipes a
previous export.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..columns import q


def _time_first(df: DataFrame, ts: str) -> DataFrame:
    return df.select(q(ts), *[q(c) for c in df.columns if c != ts])


def write_csv(df: DataFrame, path: str, ts: str = "timestamp") -> bool:
    """Overwrite ``path`` with CSV parts with a header, the time column first."""
    if df.isEmpty():
        return False
    _time_first(df, ts).write.mode("overwrite").option("header", True).csv(path)
    return True


def write_json(df: DataFrame, path: str, ts: str = "timestamp") -> bool:
    """Overwrite ``path`` with JSON records (one per line); timestamps as ISO text, NULLs written out."""
    if df.isEmpty():
        return False
    text = df.withColumn(ts, F.date_format(q(ts), "yyyy-MM-dd'T'HH:mm:ssXXX"))
    _time_first(text, ts).write.mode("overwrite").option("ignoreNullFields", False).json(path)
    return True


def write_report(df: DataFrame, path: str, by: Sequence[str] = ("device", "metric")) -> bool:
    """One CSV report folder per series (``by`` values), replacing earlier reports."""
    if df.isEmpty():
        return False
    df.write.mode("overwrite").option("header", True).partitionBy(*by).csv(path)
    return True


def archive_raw(df: DataFrame, path: str, ts: str = "fetched_at") -> bool:
    """Append raw records to an archive partitioned by the UTC date of ``ts``."""
    if df.isEmpty():
        return False
    df.withColumn("fetch_date", F.to_date(q(ts))).write.mode("append").partitionBy("fetch_date").parquet(path)
    return True
