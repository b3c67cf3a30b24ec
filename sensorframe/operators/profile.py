"""Per-series summaries: describe, approximate describe, null counts, extent, histogram.

All are grouped aggregations with a partial step before the shuffle, so no
task holds a series' values. Exact quartiles take two passes: a sketch gives a
narrow range of values around each quartile, then only the values in these
ranges are counted one by one.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..columns import q

QUARTILES = {0.25: "p25", 0.5: "p50", 0.75: "p75"}


def long_form(df: DataFrame, ids: Sequence[str], metrics: Sequence[str], name: str = "metric",
              value: str = "value") -> DataFrame:
    """One row per (row, metric); NULL values stay."""
    return df.unpivot(list(ids), list(metrics), name, value)


def describe(long: DataFrame, keys: Sequence[str], value: str = "value", accuracy: int = 10_000) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles, max of non-null values per series."""
    v, kq = F.col(q(value)), [q(k) for k in keys]
    # The sketch errs by at most 1 / accuracy of the rows, so these ranges hold the values next to each quartile.
    ends = [share + side * 5 / accuracy for share in QUARTILES for side in (-1, 1)]
    stats = long.groupBy(*kq).agg(
        F.count(v).alias("count"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"), F.min(v).alias("min"),
        F.max(v).alias("max"), F.percentile_approx(v, ends, accuracy).alias("__ends"))
    found = stats.join(quartiles(long.where(v.isNotNull()), stats, keys, value, accuracy), same_keys(keys), "left")
    return found.select(*kq, "count", "mean", "std", "min", *QUARTILES.values(), "max")


def same_keys(keys: Sequence[str]) -> Column:
    """Joins series with a side whose keys are named ``__k0``, ``__k1`` and so on; NULL keys are equal."""
    return reduce(and_, [F.col(q(k)).eqNullSafe(F.col(f"__k{i}")) for i, k in enumerate(keys)])


def quartiles(long: DataFrame, stats: DataFrame, keys: Sequence[str], value: str, accuracy: int) -> DataFrame:
    """Exact quartiles per series from its ``count`` and, for long series, a range of values around each (``__ends``)."""
    v, named = F.col(q(value)), [f"__k{i}" for i in range(len(keys))]
    whole = F.array(*[F.col(c) for _ in QUARTILES for c in ("min", "max")])
    ends = F.when(F.col("count") > accuracy, F.col("__ends")).otherwise(whole).alias("__ends")
    ranges = stats.select(*[F.col(q(k)).alias(n) for k, n in zip(keys, named)], "count", ends)
    # Values below a range count together as NULL, those above it don't matter.
    near = F.filter(F.array(*[
        F.struct(F.lit(i).alias("nth"), (v <= F.col("__ends")[2 * i + 1]).alias("low"), F.when(v >= F.col("__ends")[2 * i], v).alias("at"))
        for i in range(len(QUARTILES))]), lambda x: x["low"])
    counted = (long.join(ranges, same_keys(keys)).select(*named, "count", F.explode(near).alias("x"))
               .groupBy(*named, "count", "x.nth", "x.at").agg(F.count("*").alias("n")))
    upto = F.sum("n").over(Window.partitionBy(*named, "nth").orderBy(F.col("at").asc_nulls_first()))
    place = F.element_at(F.array(*map(F.lit, QUARTILES)), F.col("nth") + 1) * (F.col("count") - 1)
    counted = counted.withColumn("upto", upto).withColumn("place", place)
    value_at = lambda rank: F.max(F.when((F.col("upto") > rank) & (F.col("upto") - F.col("n") <= rank), F.col("at")))
    pair = counted.groupBy(*named, "nth", "place").agg(value_at(F.floor("place")).alias("a"), value_at(F.ceil("place")).alias("b"))
    part = F.col("place") - F.floor("place")
    exact = F.when(F.col("a") == F.col("b"), F.col("a")).otherwise(F.col("a") * (1 - part) + F.col("b") * part)
    return pair.groupBy(*named).agg(*[F.max(F.when(F.col("nth") == i, exact)).alias(n) for i, n in enumerate(QUARTILES.values())])


def approx_describe(long: DataFrame, keys: Sequence[str], value: str = "value", accuracy: int = 10_000) -> DataFrame:
    """Exact count, mean and extremes; approximate quartiles (rank error about 1/accuracy)."""
    v = F.col(q(value))
    qs = F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy)
    out = long.where(v.isNotNull()).groupBy(*[q(k) for k in keys]).agg(
        F.count(v).alias("count"), F.avg(v).alias("mean"), F.min(v).alias("min"), F.max(v).alias("max"),
        qs.alias("__q"),
    )
    return out.select(*[q(k) for k in keys], "count", "mean", "min", "max",
                      F.col("__q")[0].alias("p25"), F.col("__q")[1].alias("p50"), F.col("__q")[2].alias("p75"))


def null_profile(df: DataFrame, keys: Sequence[str], metrics: Sequence[str]) -> DataFrame:
    """Per series and column: stored rows and NULL cells; ``'*'`` sums the NULL cells of all columns."""
    kq = [q(k) for k in keys]
    per = df.groupBy(*kq).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(q(m)).isNull()).alias(m) for m in metrics],
    )
    total = None
    for m in metrics:
        total = F.col(q(m)) if total is None else total + F.col(q(m))
    cells = F.explode(F.array(
        *[F.struct(F.lit(m).alias("metric"), F.col(q(m)).alias("null_cells")) for m in metrics],
        F.struct(F.lit("*").alias("metric"), total.alias("null_cells")),
    )).alias("__c")
    return per.select(*kq, "rows", cells).select(
        *kq, "__c.metric", "rows", F.col("__c.null_cells").cast("long").alias("null_cells"))


def extent(df: DataFrame, keys: Sequence[str], ts: str, metrics: Sequence[str]) -> DataFrame:
    """First and last timestamp of each series' rows, min and max of each metric's non-null values."""
    kq = [q(k) for k in keys]
    aggs = [F.min(q(ts)).alias("first_ts"), F.max(q(ts)).alias("last_ts")]
    for i, m in enumerate(metrics):
        aggs += [F.min(q(m)).alias(f"__lo{i}"), F.max(q(m)).alias(f"__hi{i}")]
    per = df.groupBy(*kq).agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(f"__lo{i}").alias("min_value"), F.col(f"__hi{i}").alias("max_value"))
        for i, m in enumerate(metrics)
    ])).alias("__m")
    return per.select(*kq, "first_ts", "last_ts", rows).select(
        *kq, "__m.metric", "first_ts", "last_ts", "__m.min_value", "__m.max_value")


def histogram(long: DataFrame, keys: Sequence[str], value: str = "value", bins: int = 10) -> DataFrame:
    """``bins`` equal-width bins per series over non-null values; the last bin also holds the max.

    A constant series is widened by 0.5 on each side. Empty bins are present with count 0.
    """
    kq = [q(k) for k in keys]
    v = F.col(q(value))
    vals = long.where(v.isNotNull())
    rng = vals.groupBy(*kq).agg(F.min(v).alias("__lo0"), F.max(v).alias("__hi0"))
    same = F.col("__lo0") == F.col("__hi0")
    rng = rng.select(*kq,
                     F.when(same, F.col("__lo0") - 0.5).otherwise(F.col("__lo0")).alias("__lo"),
                     F.when(same, F.col("__hi0") + 0.5).otherwise(F.col("__hi0")).alias("__hi"))
    rng = rng.withColumn("__w", (F.col("__hi") - F.col("__lo")) / bins)
    b = F.least(F.floor((v - F.col("__lo")) / F.col("__w")).cast("int") + 1, F.lit(bins))
    counts = vals.join(rng, list(keys)).groupBy(*kq, b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = rng.select(*kq, "__lo", "__w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = grid.join(counts, [*keys, "bin"], "left")
    return out.select(
        *kq, "bin",
        (F.col("__lo") + (F.col("bin") - 1) * F.col("__w")).alias("lower"),
        (F.col("__lo") + F.col("bin") * F.col("__w")).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )
