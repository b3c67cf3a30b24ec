"""Jobs over the daily forecast accuracy table (``forecast_scores``).

Each site (``name``) is one daily series. The comparison jobs take two site
names and a column; when the names are not given they default to the first
two names in sort order, found by scalar subqueries rather than on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..columns import q
from ..operators import profile
from ..operators.fill import forward_fill
from ..operators.grid import tick_grid
from ..session import job
from ..sources.scores import newest_scores
from ..sources.tables import read_table
from .feeds import feed_unfilled_hourly
from .forecasts import forecast_flat_ingest, forecast_nested_ingest


def scores(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "forecast_scores")


def columns_containing(df: DataFrame, text: str) -> list[str]:
    """Columns whose name contains ``text`` (case-sensitive), in table order."""
    return [c for c in df.columns if text in c]


def _default_names(df: DataFrame) -> tuple[Column, Column]:
    first = df.select(F.min("name")).scalar()
    second = df.where(F.col("name") > first).select(F.min("name")).scalar()
    return first, second


def _as_name(value, fallback: Column) -> Column:
    return fallback if value is None else F.lit(value)


@job
def accuracy_overview(spark: SparkSession, base: str, text: str = "accuracy") -> DataFrame:
    """NULL cells per site in every column whose name contains 'accuracy', plus their sum ('*')."""
    df = scores(spark, base)
    cols = columns_containing(df, text)
    per = df.groupBy("name").agg(*[F.count_if(F.col(q(c)).isNull()).alias(c) for c in cols])
    total = None
    for c in cols:
        total = F.col(q(c)) if total is None else total + F.col(q(c))
    cells = F.explode(F.array(
        *[F.struct(F.lit(c).alias("column"), F.col(q(c)).alias("null_cells")) for c in cols],
        F.struct(F.lit("*").alias("column"), total.alias("null_cells")),
    )).alias("__c")
    return per.select("name", cells).select("name", "__c.column", F.col("__c.null_cells").cast("long").alias("null_cells"))


def _pair(df: DataFrame, name_a, name_b, column: str, how: str) -> DataFrame:
    da, db = _default_names(df)
    a = df.where(F.col("name") == _as_name(name_a, da)).select("time", F.col(q(column)).cast("double").alias("x"))
    b = df.where(F.col("name") == _as_name(name_b, db)).select("time", F.col(q(column)).cast("double").alias("y"))
    return a.join(b, "time", how)


@job
def compare_series(spark: SparkSession, base: str, name_a: str | None = None, name_b: str | None = None,
                   column: str = "average_accuracy") -> DataFrame:
    """``x - y`` of one column between two named series on their shared days."""
    pair = _pair(scores(spark, base), name_a, name_b, column, "inner")
    return pair.select("time", "x", "y", (F.col("x") - F.col("y")).alias("diff"))


def compare_summary(compared: DataFrame) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max of ``diff``."""
    return profile.describe(compared.withColumn("__k", F.lit("diff")), ["__k"], value="diff").drop("__k")


@job
def align_outer(spark: SparkSession, base: str, name_a: str | None = None, name_b: str | None = None,
                column: str = "average_accuracy") -> DataFrame:
    """Two named series side by side over the union of their days."""
    return _pair(scores(spark, base), name_a, name_b, column, "full").select("time", "x", "y")


def daily_asof(df: DataFrame, key: str, ts: str, value: str) -> DataFrame:
    """Each midnight from a series' first to last time takes the value of the latest row at or before it."""
    bounds = df.groupBy(key).agg(F.min(ts).alias("lo"), F.max(ts).alias("hi"))
    first_midnight = F.when(F.date_trunc("day", "lo") == F.col("lo"), F.col("lo")).otherwise(
        F.date_trunc("day", "lo") + F.expr("INTERVAL 1 DAY"))
    bounds = bounds.select(key, first_midnight.alias("m0"), F.date_trunc("day", "hi").alias("m1"))
    grid = tick_grid(bounds, [key], "m0", "m1", 86400, ts)
    data = df.select(key, ts, (F.unix_micros(ts) * 2).alias("__ord"),
                     F.struct(F.col(q(value)).cast("double").alias("v")).alias("__row"), F.lit(False).alias("__grid"))
    marks = grid.select(key, ts, (F.unix_micros(ts) * 2 + 1).alias("__ord"),
                        F.lit(None).cast("struct<v:double>").alias("__row"), F.lit(True).alias("__grid"))
    filled = forward_fill(data.unionByName(marks), [key], "__ord", ["__row"], chunk_of=ts, chunk="year")
    return filled.where("__grid").select(key, ts, F.col("__row.v").alias(value))


def seasonal_decompose(daily: DataFrame, key: str, ts: str, value: str, period: int = 7) -> DataFrame:
    """Additive decomposition with a centred moving-average trend and per-phase seasonal means.

    Series shorter than two periods or holding a NULL give no rows. The trend
    is NULL for the first and last ``period // 2`` rows.
    """
    half = period // 2
    ok = daily.groupBy(key).agg(F.count(F.lit(1)).alias("__n"), F.count_if(F.col(q(value)).isNull()).alias("__nulls"))
    ok = ok.where((F.col("__n") >= 2 * period) & (F.col("__nulls") == 0)).select(key)
    d = daily.join(ok, key, "left_semi")
    first = d.groupBy(key).agg(F.min(ts).alias("__t0"))
    d = d.join(first, key)
    idx = F.floor((F.unix_micros(ts) - F.unix_micros("__t0")) / F.lit(86400 * 1_000_000)).cast("long")
    d = d.withColumn("__i", idx)
    w = Window.partitionBy(key).orderBy("__i").rowsBetween(-half, half)
    d = d.withColumn("trend", F.when(F.count(F.lit(1)).over(w) == period, F.avg(q(value)).over(w)))
    d = d.withColumn("__phase", F.col("__i") % period)
    phases = d.groupBy(key, "__phase").agg(F.avg(F.col(q(value)) - F.col("trend")).alias("__pm"))
    pw = Window.partitionBy(key)
    phases = phases.withColumn("seasonal", F.col("__pm") - F.avg("__pm").over(pw))
    d = d.join(phases.select(key, "__phase", "seasonal"), [key, "__phase"])
    return d.select(key, ts, F.col(q(value)).alias("observed"), "trend", "seasonal",
                    (F.col(q(value)) - F.col("trend") - F.col("seasonal")).alias("residual"))


@job
def accuracy_seasonality(spark: SparkSession, base: str, column: str = "average_accuracy", period: int = 7) -> DataFrame:
    """Additive weekly decomposition of each site's daily average forecast accuracy."""
    df = scores(spark, base)
    daily = daily_asof(df.select("name", "time", column), "name", "time", column)
    return seasonal_decompose(daily, "name", "time", column, period)


@job
def score_csv_import(spark: SparkSession, base: str, columns: tuple[str, ...] = ("average_accuracy",)) -> DataFrame:
    """Chosen columns of the landed score files as one series table, the latest export of each day winning."""
    return newest_scores(read_table(spark, base, "score_exports"), list(columns))


def daily_scores(hours: DataFrame) -> DataFrame:
    """Daily extremes of forecast and observed hours, their relative errors and the average accuracy.

    ``hours`` has source, site, timestamp, temp, wind_speed, air_temperature, windspeed and gust_windspeed. An hour that
    lacks any of them doesn't count. An observed extreme of 0 leaves its error and the average NULL.
    """
    figures = {
        "actual_max_temperature": F.max("air_temperature"), "actual_min_temperature": F.min("air_temperature"),
        "actual_wind_speed": F.max("windspeed"), "actual_wind_gust_speed": F.max("gust_windspeed"),
        "forecasted_max_temperature": F.max("temp"), "forecasted_min_temperature": F.min("temp"),
        "forecasted_wind_speed": F.max("wind_speed"),
    }
    daily = hours.dropna().groupBy("source", "site", F.date_trunc("day", "timestamp").alias("time")).agg(
        F.count("*").cast("int").alias("hours"), *[f.alias(name) for name, f in figures.items()])

    def error(actual: str, forecast: str) -> Column:
        return F.abs(F.col(actual) - F.col(forecast)) / F.nullif(F.abs(F.col(actual)), F.lit(0.0)) / 100

    errors = {x: error(f"actual_{x}", f"forecasted_{x}") for x in ("max_temperature", "min_temperature", "wind_speed")}
    errors["wind_gust_speed"] = error("actual_wind_gust_speed", "forecasted_wind_speed")  # gusts aren't forecast by all sources
    scored = daily.select("*", *[e.alias(name) for name, e in errors.items()])
    return scored.withColumn("average_accuracy", 100 - sum(F.col(name) for name in errors) / len(errors))


@job
def forecast_accuracy_daily(spark: SparkSession, base: str) -> DataFrame:
    """Both forecast sources scored against the stations of each site, by UTC day."""
    hour = ["site", "timestamp", "temp"]
    flat = forecast_flat_ingest(spark, base).select(F.lit("flat").alias("source"), *hour, "wind_speed")
    nested = forecast_nested_ingest(spark, base).select(F.lit("nested").alias("source"), *hour, (F.col("wind_speed") / 3.6).alias("wind_speed"))
    raw, devices, rules = (read_table(spark, base, t) for t in ("raw_messages", "devices", "metric_rules"))
    observed = feed_unfilled_hourly(raw, devices, rules, "weather_station").join(devices.select("device", "site"), "device")
    observed = observed.groupBy("site", "timestamp").agg(*[F.avg(c).alias(c) for c in ("air_temperature", "windspeed", "gust_windspeed")])
    return daily_scores(flat.unionByName(nested).join(observed, ["site", "timestamp"]))
