"""Tables whose readers see all of a write or nothing of it, and that can be read as they were.

Rows lie in parts, folders below ``data`` that are written once, split by the UTC day of a time column. A log names the parts
of each day: one small file for each write, so a write counts from the moment its file appears. A stopped write leaves
files that nobody reads. Reading some days opens the files of these days only. Parts that a later write replaced stay, for
readers that still use them and for reading older versions; whoever owns the folder decides when to delete them. One
writer for each table is assumed.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..columns import q

PARTITION, NO_DAY = "part_date", "none"


def existing(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet files at ``path`` with the columns of all; None if there are none."""
    try:
        return spark.read.option("mergeSchema", True).parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def day_of(ts: str) -> Column:
    """The day a row is filed under; rows without a time have one of their own."""
    return F.coalesce(F.to_date(q(ts)).cast("string"), F.lit(NO_DAY))


def live_parts(spark: SparkSession, path: str, version: int | None = None) -> DataFrame | None:
    """day and part of all files that the table consists of, now or as of a version; None if there is no table."""
    log = existing(spark, os.path.join(path, "log"))
    if log is None:
        return None
    log = log if version is None else log.where(F.col("version") <= version)
    return log.groupBy("day", "part").agg(F.max_by("live", "version").alias("live")).where("live").select("day", "part")


def newest_version(spark: SparkSession, path: str) -> int:
    """Number of the last write; 0 if there is no table."""
    log = existing(spark, os.path.join(path, "log"))
    return 0 if log is None else log.agg(F.max("version")).first()[0]


def read_snapshot(spark: SparkSession, path: str, days: Sequence[str] | None = None, version: int | None = None) -> DataFrame | None:
    """The table's rows, of some days only if given, now or as of a version; None if it has none."""
    parts = live_parts(spark, path, version)
    if parts is None:
        return None
    parts = parts if days is None else parts.where(F.col("day").isin(list(days)))
    folders = [os.path.join(path, "data", r["part"], f"{PARTITION}={r['day']}") for r in parts.orderBy("day", "part").collect()]
    return spark.read.option("mergeSchema", True).parquet(*folders) if folders else None


def write_days(spark: SparkSession, path: str, rows: DataFrame, ts: str, replace: bool) -> bool:
    """Adds ``rows`` to the table, in place of all other rows of their days if ``replace``; False if there are none.

    A day's rows are spread over as many files as their size asks for.
    """
    part = uuid.uuid4().hex
    folder = os.path.join(path, "data", part)
    rows.withColumn(PARTITION, day_of(ts)).hint("rebalance", PARTITION).write.partitionBy(PARTITION).parquet(folder)
    written = existing(spark, folder)
    if written is None:
        return False
    days = [r[0] for r in written.select(F.col(PARTITION).cast("string")).distinct().collect()]
    version, old = newest_version(spark, path) + 1, live_parts(spark, path)
    entries = [(version, day, part, True) for day in days]
    if replace and old is not None:
        entries += [(version, r["day"], r["part"], False) for r in old.where(F.col("day").isin(days)).collect()]
    (spark.createDataFrame(entries, "version long, day string, part string, live boolean").coalesce(1)
     .write.mode("append").parquet(os.path.join(path, "log")))
    return True


def merge_parts(spark: SparkSession, path: str, ts: str, most: int) -> bool:
    """Rewrites the days that consist of more than ``most`` parts as one part each; False if there are none."""
    parts = live_parts(spark, path)
    crowded = [] if parts is None else [r["day"] for r in parts.groupBy("day").count().where(F.col("count") > most).collect()]
    return bool(crowded) and write_days(spark, path, read_snapshot(spark, path, crowded), ts, replace=True)
