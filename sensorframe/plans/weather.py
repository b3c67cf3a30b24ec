"""Summaries and sensor checks over the stored hourly weather table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import job
from .stored import hourly_weather, long_series

NORMAL_ZEROS = ["precipitation", "solar_radiation"]  # dry hours and nights


@job
def sensor_flatlines(spark: SparkSession, base: str, min_hours: int = 6) -> DataFrame:
    """Stretches of at least ``min_hours`` consecutive hours in which a station's metric repeats one value.

    A NULL, a NaN or a missing hour ends a stretch. Runs of zero are normal for rain and solar radiation.
    """
    # One run has one value and one distance between an hour and its rank among the hours of that value.
    rows = long_series(hourly_weather(spark, base)).where(F.col("value").isNotNull() & ~F.isnan("value"))
    rows = rows.withColumn("value", F.col("value") + F.lit(0.0)).where(~(F.col("metric").isin(NORMAL_ZEROS) & (F.col("value") == 0)))
    rank = F.row_number().over(Window.partitionBy("device", "metric", "value").orderBy("timestamp"))
    runs = rows.withColumn("run", F.unix_micros("timestamp") - rank * F.lit(3_600_000_000)).groupBy("device", "metric", "value", "run").agg(
        F.min("timestamp").alias("start"), F.max("timestamp").alias("end"), F.count("*").alias("hours"))
    return runs.where(F.col("hours") >= min_hours).select("device", "metric", "start", "end", "hours", "value")


@job
def daily_weather_local(spark: SparkSession, base: str, zone: str = "Europe/Athens") -> DataFrame:
    """Temperature range, rain total, strongest gust and missing hours of each station by local calendar day.

    A local day has 23 or 25 hours when the clocks change. A measure without any value that day is NULL.
    """
    clean = lambda c: F.when(~F.isnan(c), F.col(c))
    rows = hourly_weather(spark, base).withColumn("day", F.to_date(F.from_utc_timestamp("timestamp", zone)))
    midnight = lambda day: F.unix_seconds(F.to_utc_timestamp(day.cast("timestamp"), zone))
    hours = (midnight(F.date_add("day", 1)) - midnight(F.col("day"))) / 3600
    return rows.groupBy("device", "day").agg(
        F.min(clean("air_temperature")).alias("min_temperature"), F.max(clean("air_temperature")).alias("max_temperature"),
        F.avg(clean("air_temperature")).alias("mean_temperature"), F.sum(clean("precipitation")).alias("precipitation"),
        F.max(clean("gust_windspeed")).alias("max_gust"), F.count_distinct("timestamp").alias("stored"),
    ).withColumn("missing_hours", (hours - F.col("stored")).cast("int")).drop("stored")
