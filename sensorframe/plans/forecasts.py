"""Forecast jobs: flatten landed bodies, keep the newest forecast per site and hour, score forecasts.

The newest forecast for a (site, hour) is the row from the latest fetch
(ties: the higher response id), chosen with ``max_by`` so partial aggregation
runs before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.dedup import keep_latest
from ..session import job
from ..sources import forecasts as src
from ..sources.tables import read_table

FLAT_OUT = ["site", "timestamp", "fetched_at", *src.FLAT_FIELDS]
NESTED_OUT = ["site", "timestamp", "fetched_at", *src.NESTED_FIELDS]


@job
def flatten_forecast_flat(spark: SparkSession, base: str) -> DataFrame:
    """Every hourly entry of every flat forecast response as one typed row."""
    return src.flatten_flat(read_table(spark, base, "flat_forecasts"))


@job
def flatten_forecast_nested(spark: SparkSession, base: str) -> DataFrame:
    """Every entry of every nested forecast response as one typed row of fourteen fields."""
    return src.flatten_nested(read_table(spark, base, "nested_forecasts"))


def newest_per_hour(rows: DataFrame, columns: list[str]) -> DataFrame:
    """One row per (site, timestamp): the latest fetch wins, ties to the higher response id."""
    return keep_latest(rows.select("response_id", *columns), ["site", "timestamp"], ["fetched_at", "response_id"]).select(*columns)


@job
def forecast_flat_ingest(spark: SparkSession, base: str, first_n: int = 24) -> DataFrame:
    """The first 24 hours of each usable flat response, newest forecast per site and hour."""
    rows = src.flatten_flat(read_table(spark, base, "flat_forecasts"), first_n=first_n)
    return newest_per_hour(rows, FLAT_OUT)


@job
def forecast_nested_ingest(spark: SparkSession, base: str, first_n: int = 24) -> DataFrame:
    """Entries of each nested array response (at most 24), newest forecast per site and hour."""
    rows = src.flatten_nested(read_table(spark, base, "nested_forecasts"), first_n=first_n)
    return newest_per_hour(rows, NESTED_OUT)


def observed_temperature(hourly: DataFrame, devices: DataFrame) -> DataFrame:
    """Mean non-null air temperature per site and hour over the stations at that site."""
    j = hourly.select("device", "timestamp", "air_temperature").where(F.col("air_temperature").isNotNull())
    j = j.join(devices.select("device", "site"), "device")
    return j.groupBy("site", "timestamp").agg(F.avg("air_temperature").alias("observed"))


@job
def forecast_error_by_lead(spark: SparkSession, base: str) -> DataFrame:
    """Forecast temperature error against observed station temperature, by source, site and lead hours."""
    flat = src.flatten_flat(read_table(spark, base, "flat_forecasts")).withColumn("source", F.lit("flat"))
    nested = src.flatten_nested(read_table(spark, base, "nested_forecasts")).withColumn("source", F.lit("nested"))
    cols = ["source", "site", "fetched_at", "timestamp", "temp"]
    fc = flat.select(*cols).unionByName(nested.select(*cols)).where(F.col("temp").isNotNull() & F.col("timestamp").isNotNull())
    lead = F.floor((F.unix_micros("timestamp") - F.unix_micros(F.date_trunc("hour", "fetched_at"))) / F.lit(3_600_000_000)).cast("int")
    fc = fc.withColumn("lead", lead)
    obs = observed_temperature(read_table(spark, base, "hourly_weather"), read_table(spark, base, "devices"))
    pairs = fc.join(obs, ["site", "timestamp"])
    err = F.col("temp") - F.col("observed")
    return pairs.groupBy("source", "site", "lead").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(err)).alias("mae"), F.avg(err).alias("bias"))


def ingest_flat(spark: SparkSession, base: str, table_path: str, rejects_path: str, first_n: int = 24) -> DataFrame:
    """Set aside rejected flat bodies with a reason, then upsert the newest forecasts by (site, timestamp)."""
    from ..operators.upsert import upsert_table

    bodies = read_table(spark, base, "flat_forecasts")
    rejects = src.flat_rejects(bodies).select("response_id", "site", "fetched_at", "reason", "detail")
    if not rejects.isEmpty():
        rejects.write.mode("append").parquet(rejects_path)
    rows = forecast_flat_ingest(spark, base, first_n)
    upsert_table(spark, rows, table_path, ["site", "timestamp"])
    return rows


def ingest_nested(spark: SparkSession, base: str, archive_path: str, table_path: str, rejects_path: str,
                  first_n: int = 24) -> DataFrame:
    """Archive every raw nested body by fetch date, set aside error and unparsable bodies, upsert the rest."""
    from ..operators.upsert import upsert_table
    from ..sources.sinks import archive_raw

    bodies = read_table(spark, base, "nested_forecasts")
    archive_raw(bodies, archive_path, "fetched_at")
    rejects = src.nested_rejects(bodies).select("response_id", "site", "fetched_at", "reason", "detail")
    if not rejects.isEmpty():
        rejects.write.mode("append").parquet(rejects_path)
    rows = forecast_nested_ingest(spark, base, first_n)
    upsert_table(spark, rows, table_path, ["site", "timestamp"])
    return rows
