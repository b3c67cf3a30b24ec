"""Logger jobs: decode XML responses, hourly diagnostics, CSV export import."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import job
from ..sources import logger as src
from ..sources.tables import read_table
from .feeds import load_rules


def _legacy_charsets(spark: SparkSession) -> None:
    # Windows-1253 is outside Spark's default charset list.
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")


@job
def decode_logger_xml(spark: SparkSession, base: str) -> DataFrame:
    """Every well-formed logger response as long timed readings per channel, measurements and diagnostics."""
    r = src.decode_readings(read_table(spark, base, "logger_responses"))
    return r.select("response_id", "logger", "position", "channel", "kind", "idx", "ts", "value_text", "value")


@job
def logger_diagnostics(spark: SparkSession, base: str) -> DataFrame:
    """Hourly logger health from the diagnostic channels (battery, signal, radio errors, internal temperature).

    A reading fetched more than once counts once: the latest request wins.
    """
    r = src.decode_readings(read_table(spark, base, "logger_responses")).where(F.col("kind") == "diagnostic")
    latest = r.groupBy("logger", "channel", "ts").agg(
        F.max_by(F.col("value"), F.struct("requested_at", "response_id")).alias("value"))
    return latest.groupBy("logger", "channel", F.date_trunc("hour", "ts").alias("timestamp")).agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"), F.min("value").alias("min"), F.max("value").alias("max"))


@job
def logger_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Hourly cleaned table of every logger: one column per measured metric, means, with precipitation summed.

    A reading fetched more than once counts once: the latest request wins. Readings outside the metric's plausible range
    are left out, and an hour without any reading of a metric is NULL there.
    """
    rules = load_rules(read_table(spark, base, "metric_rules"), "logger")
    r = src.decode_readings(read_table(spark, base, "logger_responses")).where((F.col("kind") == "measurement") & F.col("ts").isNotNull())
    latest = r.groupBy("logger", "channel", "ts").agg(F.max_by(F.struct("value"), F.struct("requested_at", "response_id", "idx")).alias("last"))
    columns = []
    for rule in rules:
        value = F.col("last.value")
        fits = F.col("channel") == rule.raw_field
        fits &= (value >= rule.lo) if rule.lo is not None else F.lit(True)
        fits &= (value <= rule.hi) if rule.hi is not None else F.lit(True)
        columns.append((F.sum if rule.agg == "sum" else F.avg)(F.when(fits, value)).alias(rule.metric))
    return latest.groupBy(F.col("logger").alias("device"), F.date_trunc("hour", "ts").alias("timestamp")).agg(*columns)


@job
def logger_csv_import(spark: SparkSession, base: str) -> DataFrame:
    """Landed logger CSV exports as clean UTC readings of temperature, wind, precipitation and radiation."""
    _legacy_charsets(spark)
    return src.import_exports(read_table(spark, base, "logger_exports"))


def store_logger_exports(readings: DataFrame, table_path: str, csv_path: str | None = None) -> None:
    """Replace the stored logger export table; optionally also write CSV without rows holding a NULL."""
    readings.write.mode("overwrite").parquet(table_path)
    if csv_path:
        complete = readings.dropna(how="any")
        if not complete.isEmpty():
            complete.write.mode("overwrite").option("header", True).csv(csv_path)
