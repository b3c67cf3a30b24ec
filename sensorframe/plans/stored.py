"""Jobs over the stored hourly weather-station table.

A series is one (device, metric) of ``hourly_weather``, metric being one of
its eight value columns. The wide table is turned long with ``unpivot`` so one
job handles every device and metric at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..columns import HOURLY_METRICS, q
from ..operators import profile
from ..operators.fill import forward_fill
from ..operators.grid import densify, missing_ticks, tick_grid
from ..operators.scale import minmax_apply, minmax_params, standard_apply, standard_params
from ..operators.series import block_frames, ordinal, series_size, top_k
from ..session import job
from ..sources.tables import read_table

KEYS = ["device", "metric"]


def hourly_weather(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "hourly_weather")


def long_series(hw: DataFrame) -> DataFrame:
    """``device, timestamp, metric, value``: one row per stored row and metric."""
    return profile.long_form(hw, ["device", "timestamp"], HOURLY_METRICS)


def complete_rows(hw: DataFrame) -> DataFrame:
    """Rows with every metric present."""
    return hw.dropna(how="any", subset=HOURLY_METRICS)


@job
def describe_series(spark: SparkSession, base: str) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max of every stored series."""
    out = profile.describe(long_series(hourly_weather(spark, base)), KEYS)
    return out.select("device", "metric", "count", "mean", "std", "min", "p25", "p50", "p75", "max")


@job
def approx_describe(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles with exact count, mean and extremes; for very long series."""
    out = profile.approx_describe(long_series(hourly_weather(spark, base)), KEYS, accuracy=accuracy)
    return out.select("device", "metric", "count", "mean", "min", "max", "p25", "p50", "p75")


@job
def null_profile(spark: SparkSession, base: str) -> DataFrame:
    """NULL cells per station and column, and in total ('*'); missing hours are not counted."""
    return profile.null_profile(hourly_weather(spark, base), ["device"], HOURLY_METRICS)


@job
def series_extent(spark: SparkSession, base: str) -> DataFrame:
    """First and last timestamp and value range of every stored series."""
    return profile.extent(hourly_weather(spark, base), ["device"], "timestamp", HOURLY_METRICS)


@job
def histogram(spark: SparkSession, base: str, bins: int = 10) -> DataFrame:
    """Ten equal-width bins of every stored series' values, empty bins included."""
    return profile.histogram(long_series(hourly_weather(spark, base)), KEYS, bins=bins)


@job
def missing_hours(spark: SparkSession, base: str, step_seconds: int = 3600) -> DataFrame:
    """Ticks ``first + k*step`` up to the last timestamp that no stored row of the station carries."""
    return missing_ticks(hourly_weather(spark, base), ["device"], "timestamp", step_seconds).select("device", "timestamp")


@job
def latest_rows(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The ``n`` most recent stored rows of every station, rank 1 = latest."""
    out = top_k(hourly_weather(spark, base), ["device"], "timestamp", n, latest=True)
    return out.select("device", F.col("rank").cast("int").alias("rank"), "timestamp", *HOURLY_METRICS)


@job
def table_preview(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """First ``n`` rows of each station's series as JSON records with ISO-8601 timestamps.

    NULL metrics are written as JSON null, so parsing a record gives the row back.
    """
    first = top_k(hourly_weather(spark, base), ["device"], "timestamp", n, latest=False)
    iso = F.date_format("timestamp", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    record = F.to_json(F.struct(iso.alias("timestamp"), *[F.col(m) for m in HOURLY_METRICS]), {"ignoreNullFields": "false"})
    return first.select("device", F.col("rank").cast("int").alias("rank"), "timestamp", record.alias("record"))


@job
def time_split(spark: SparkSession, base: str, fraction: float = 0.2) -> DataFrame:
    """Unshuffled split per station: the last ``ceil(fraction*n)`` rows by time are 'test'."""
    hw = hourly_weather(spark, base).select("device", "timestamp")
    numbered = ordinal(hw, ["device"], "timestamp").join(series_size(hw, ["device"]), "device")
    test = F.col("row_number") > F.col("__size") - F.ceil(F.col("__size") * F.lit(fraction))
    return numbered.select("device", "timestamp", "row_number",
                           F.when(test, F.lit("test")).otherwise(F.lit("train")).alias("split"))


def with_last_rows_split(hw: DataFrame, last: int) -> DataFrame:
    """Adds ``split``: the last ``last`` rows of each device are 'test', the rest 'train'."""
    numbered = ordinal(hw, ["device"], "timestamp").join(series_size(hw, ["device"]), "device")
    split = F.when(F.col("row_number") > F.col("__size") - last, F.lit("test")).otherwise(F.lit("train"))
    return numbered.withColumn("split", split).drop("__size")


@job
def minmax_scale(spark: SparkSession, base: str, test_rows: int = 24) -> DataFrame:
    """Each series scaled to the range of its training rows (all but the last 24); inverse recoverable."""
    hw = with_last_rows_split(hourly_weather(spark, base), test_rows)
    long = profile.long_form(hw, ["device", "timestamp", "split"], HOURLY_METRICS)
    params = minmax_params(long, KEYS, fit_rows=F.col("split") == "train")
    out = minmax_apply(long, params, KEYS)
    return out.select("device", "metric", "timestamp", "value", "scaled", "split")


@job
def standard_scale(spark: SparkSession, base: str) -> DataFrame:
    """Each series standardised with its mean and population standard deviation."""
    long = long_series(hourly_weather(spark, base))
    out = standard_apply(long, standard_params(long, KEYS), KEYS)
    return out.select("device", "metric", "timestamp", "value", "z")


@job
def backfill_series(spark: SparkSession, base: str) -> DataFrame:
    """Dense hourly grid per station; each gap takes the next observed value of its column."""
    from ..operators.fill import backfill

    hw = hourly_weather(spark, base)
    dense = densify(hw, ["device"], "timestamp", 3600)
    return backfill(dense, ["device"], "timestamp", HOURLY_METRICS).select("device", "timestamp", *HOURLY_METRICS)


@job
def daily_asof_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Each UTC midnight's latest stored row per station, as a daily series.

    The whole row at or before each midnight is taken; a NULL in it stays NULL.
    """
    hw = hourly_weather(spark, base)
    bounds = hw.groupBy("device").agg(F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi"))
    first_midnight = F.when(F.date_trunc("day", "lo") == F.col("lo"), F.col("lo")).otherwise(
        F.date_trunc("day", "lo") + F.expr("INTERVAL 1 DAY"))
    bounds = bounds.select("device", first_midnight.alias("m0"), F.date_trunc("day", "hi").alias("m1"))
    midnights = tick_grid(bounds, ["device"], "m0", "m1", 86400, "timestamp")
    # Order key: data rows sort before a midnight at the same instant.
    data = hw.select("device", "timestamp", (F.unix_micros("timestamp") * 2).alias("__ord"),
                     F.struct(*HOURLY_METRICS).alias("__row"), F.lit(False).alias("__grid"))
    grid = midnights.select("device", "timestamp", (F.unix_micros("timestamp") * 2 + 1).alias("__ord"),
                            F.lit(None).cast(data.schema["__row"].dataType).alias("__row"), F.lit(True).alias("__grid"))
    both = data.unionByName(grid)
    filled = forward_fill(both, ["device"], "__ord", ["__row"], chunk_of="timestamp")
    snap = filled.where("__grid")
    return snap.select("device", "timestamp", *[F.col("__row").getField(m).alias(m) for m in HOURLY_METRICS])


def repaired_long(hw: DataFrame, step_seconds: int = 3600) -> DataFrame:
    """Series put on their tick grid when any tick is missing, else left as stored.

    Returns ``device, metric, timestamp, stored, value, filled``: ``stored`` is
    the value at that instant (NULL on an added tick), ``value`` after
    carrying the last value forward.
    """
    gaps = missing_ticks(hw, ["device"], "timestamp", step_seconds).select("device").distinct()
    gappy = hw.join(gaps, "device", "left_semi")
    whole = hw.join(gaps, "device", "left_anti")

    bounds = gappy.groupBy("device").agg(F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi"))
    grid = tick_grid(bounds, ["device"], "lo", "hi", step_seconds, "timestamp")
    on_grid = grid.join(gappy, ["device", "timestamp"], "left")
    long = profile.long_form(on_grid, ["device", "timestamp"], HOURLY_METRICS).withColumn("stored", F.col("value"))
    filled = forward_fill(long, KEYS, "timestamp", ["value"], flag="filled")

    plain = profile.long_form(whole, ["device", "timestamp"], HOURLY_METRICS)
    plain = plain.select("device", "timestamp", "metric", "value", F.col("value").alias("stored"), F.lit(False).alias("filled"))
    return filled.select("device", "timestamp", "metric", "value", "stored", "filled").unionByName(plain)


@job
def repair_grid(spark: SparkSession, base: str, step_seconds: int = 3600) -> DataFrame:
    """Series with missing ticks put on their regular grid, the last value carried forward."""
    out = repaired_long(hourly_weather(spark, base), step_seconds)
    return out.select("device", "metric", "timestamp", "value", "filled")


@job
def sliding_windows(spark: SparkSession, base: str, steps: int = 24) -> DataFrame:
    """Every ``steps``-row window of each complete series with the value that follows it.

    Rows count, not time. Windows are built per block of rows with an overlap
    copied from the previous block, so one long series spreads over many tasks.
    """
    hw = complete_rows(hourly_weather(spark, base))
    numbered = ordinal(hw.select("device", "timestamp", *HOURLY_METRICS), ["device"], "timestamp", out="__i")
    long = profile.long_form(numbered, ["device", "timestamp", "__i"], HOURLY_METRICS)
    blocks = block_frames(long, KEYS, "__i", before=steps)
    w = Window.partitionBy("device", "metric", "__block").orderBy("__i").rowsBetween(-steps, -1)
    framed = blocks.withColumn("x", F.collect_list("value").over(w)).where("__home")
    return framed.where(F.size("x") == steps).select("device", "metric", "timestamp", "x", F.col("value").alias("y"))


@job
def horizon_windows(spark: SparkSession, base: str, history: int = 720, step: int = 6, horizon: int = 72) -> DataFrame:
    """Strided history windows of three features with multi-step temperature labels per station.

    For row i (0-based, ``history <= i <= n - horizon``): history rows
    ``i-history, i-history+step, ... < i`` as [pressure, temperature, humidity];
    label = temperature of rows ``i .. i+horizon-1``.
    """
    feats = ["atmospheric_pressure", "air_temperature", "relative_humidity"]
    hw = hourly_weather(spark, base).dropna(how="any", subset=feats).select("device", "timestamp", *feats)
    numbered = ordinal(hw, ["device"], "timestamp", out="__i")
    blocks = block_frames(numbered, ["device"], "__i", before=history, after=horizon - 1)
    by_time = Window.partitionBy("device", "__block").orderBy("__i")
    # Each row collects every step-th row up to itself; the window of row i is the one that ended a few rows before it.
    size = -(-history // step)
    strided = Window.partitionBy("device", "__block", F.col("__i") % step).orderBy("__i").rowsBetween(1 - size, 0)
    framed = (blocks.withColumn("label", F.collect_list("air_temperature").over(by_time.rowsBetween(0, horizon - 1)))
              .withColumn("__upto", F.collect_list(F.array(*feats)).over(strided))
              .withColumn("history", F.lag("__upto", history - (size - 1) * step).over(by_time)))
    framed = framed.where(F.col("__home") & (F.size("history") == size) & (F.size("label") == horizon))
    return framed.select("device", "timestamp", "history", "label")
