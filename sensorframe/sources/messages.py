"""Landed device messages: scan, first delivery, decode.

``raw_messages`` rows carry ``msg_id, device, seq, arrived_at, landed_at`` and
``payload struct<objectJSON string>``. The arrival time is the reading time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.payloads import payload_object, rejection_reason
from ..operators.dedup import first_delivery
from .tables import read_table


def with_text(raw: DataFrame) -> DataFrame:
    """Lift the payload text to a top-level ``objectJSON`` column (NULL when the payload is NULL)."""
    return raw.withColumn("objectJSON", F.col("payload.objectJSON")).drop("payload")


def as_of_instant(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        return F.to_timestamp(F.lit(value))
    if isinstance(value, dt.datetime):
        return F.lit(value).cast("timestamp")
    raise TypeError(f"unsupported as_of: {value!r}")


def lookback(raw: DataFrame, as_of, hours: float | None, ts: str = "arrived_at") -> DataFrame:
    """Rows with ``ts > as_of - hours``; strict lower bound, no upper bound. ``hours=None`` keeps all."""
    if as_of is None or hours is None:
        return raw
    bound = as_of_instant(as_of) - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(float(hours) * 3600.0))
    return raw.where(F.col(ts) > bound)


def latest_arrival(raw: DataFrame) -> Column:
    """Scalar subquery: the latest arrival time in the table."""
    return raw.select(F.max("arrived_at")).scalar()


def scan_lookback(raw: DataFrame, as_of, past_hours: float = 24) -> DataFrame:
    """Every row (repeats kept) that arrived within ``past_hours`` before ``as_of``."""
    rows = lookback(raw, as_of, past_hours)
    return rows.select("msg_id", "device", "seq", "arrived_at", F.col("payload.objectJSON").alias("objectJSON"))


def decoded_messages(raw: DataFrame) -> DataFrame:
    """First delivery of each message, its payload decoded; unusable payloads are dropped.

    Adds ``m map<string,variant>``. ``{}`` stays (an empty map).
    """
    needed = raw.select("msg_id", "device", "seq", "arrived_at", "payload")
    firsts = first_delivery(with_text(needed))
    return firsts.withColumn("m", payload_object(F.col("objectJSON"))).where(F.col("m").isNotNull())


def rejected_messages(raw: DataFrame) -> DataFrame:
    """Every row whose payload is unusable, with ``reason``: no_payload, malformed or not_object."""
    rows = with_text(raw)
    return rows.withColumn("reason", rejection_reason("objectJSON")).where(F.col("reason").isNotNull())
