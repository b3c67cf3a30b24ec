"""Anomaly detection over the stored hourly series.

All series are fitted and scored in one job: the wide table is turned long,
per-series parameters come from grouped aggregations, and scoring is a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import job
from ..sources.sinks import write_report
from .stored import hourly_weather, repaired_long


def threshold_flags(repaired: DataFrame, high: float = 0.99, low: float = 1.01) -> DataFrame:
    """Flag ticks strictly above ``high * max`` or below ``low * min`` of their series; NULL never flags.

    The factors scale the extremes, so a positive max is always flagged and a
    min at or below zero never is.
    """
    stats = repaired.groupBy("device", "metric").agg(F.max("value").alias("__max"), F.min("value").alias("__min"))
    j = repaired.join(stats, ["device", "metric"])
    flag = (F.col("value") > F.lit(high) * F.col("__max")) | (F.col("value") < F.lit(low) * F.col("__min"))
    return j.withColumn("anomaly", F.coalesce(flag, F.lit(False))).drop("__max", "__min")


@job
def threshold_anomaly_report(spark: SparkSession, base: str, step_seconds: int = 3600,
                             high: float = 0.99, low: float = 1.01) -> DataFrame:
    """Stored readings near each series' extremes after grid repair, one row per flagged stored tick.

    ``value`` is the stored value at the tick (NULL when the tick was filled).
    """
    hw = hourly_weather(spark, base)
    flagged = threshold_flags(repaired_long(hw, step_seconds), high, low).where("anomaly")
    stored_ticks = hw.select("device", "timestamp")
    out = flagged.join(stored_ticks, ["device", "timestamp"], "left_semi")
    return out.select("device", "metric", "timestamp", F.col("stored").alias("value"))


def write_threshold_reports(spark: SparkSession, base: str, out_path: str, step_seconds: int = 3600) -> bool:
    """Write the flagged readings as one CSV report per (device, metric)."""
    return write_report(threshold_anomaly_report(spark, base, step_seconds), out_path, ("device", "metric"))
