"""Quarantine of rejected input records across every landed source, with a reason."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import job
from ..sources import forecasts as fsrc
from ..sources import logger as lsrc
from ..sources.messages import rejected_messages
from ..sources.tables import read_table

COLUMNS = ["source", "record_id", "position", "reason", "detail"]
FORECAST_REASONS = ["no_body", "malformed", "api_error"]


def _shape(df: DataFrame, source: str) -> DataFrame:
    return df.select(F.lit(source).alias("source"), F.col("record_id").cast("long"), F.col("position").cast("int"),
                     "reason", F.col("detail").cast("string"))


@job
def route_errors(spark: SparkSession, base: str) -> DataFrame:
    """One row per rejected record of messages, logger responses and forecast bodies."""
    msgs = rejected_messages(read_table(spark, base, "raw_messages")).select(
        F.col("msg_id").alias("record_id"), F.lit(None).alias("position"), "reason", F.lit(None).alias("detail"))
    logs = lsrc.response_rejects(read_table(spark, base, "logger_responses"))
    flat = fsrc.flat_rejects(read_table(spark, base, "flat_forecasts")).where(F.col("reason").isin(FORECAST_REASONS))
    nested = fsrc.nested_rejects(read_table(spark, base, "nested_forecasts")).where(F.col("reason").isin(FORECAST_REASONS))
    def fc(d: DataFrame) -> DataFrame:
        return d.select(F.col("response_id").alias("record_id"), F.lit(None).alias("position"), "reason", "detail")

    parts = [_shape(msgs, "raw_messages"), _shape(logs, "logger_responses"),
             _shape(fc(flat), "flat_forecasts"), _shape(fc(nested), "nested_forecasts")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
