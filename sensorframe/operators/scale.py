"""Per-series scaling fitted on chosen rows: min-max and standard (population std)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..columns import q


def minmax_params(long: DataFrame, keys: Sequence[str], value: str = "value", fit_rows: Column | None = None) -> DataFrame:
    """``lo``, ``hi`` and ``range`` (``hi - lo``, or 1 when 0) per series over the fitting rows."""
    rows = long if fit_rows is None else long.where(fit_rows)
    p = rows.groupBy(*[q(k) for k in keys]).agg(F.min(q(value)).alias("lo"), F.max(q(value)).alias("hi"))
    rng = F.col("hi") - F.col("lo")
    return p.withColumn("range", F.when(rng == 0, F.lit(1.0)).otherwise(rng))


def minmax_apply(long: DataFrame, params: DataFrame, keys: Sequence[str], value: str = "value", out: str = "scaled") -> DataFrame:
    """``(value - lo) / range``; no clipping. The inverse is ``lo + scaled * range``."""
    j = long.join(params, list(keys), "left")
    return j.withColumn(out, (F.col(q(value)) - F.col("lo")) / F.col("range"))


def standard_params(long: DataFrame, keys: Sequence[str], value: str = "value", fit_rows: Column | None = None) -> DataFrame:
    """``mean`` and population ``std`` per series over the fitting rows."""
    rows = long if fit_rows is None else long.where(fit_rows)
    return rows.groupBy(*[q(k) for k in keys]).agg(F.avg(q(value)).alias("mean"), F.stddev_pop(q(value)).alias("std"))


def standard_apply(long: DataFrame, params: DataFrame, keys: Sequence[str], value: str = "value", out: str = "z") -> DataFrame:
    """``(value - mean) / std``, or 0 when std is 0; NULL stays NULL."""
    j = long.join(params, list(keys), "left")
    v = F.col(q(value))
    return j.withColumn(out, F.when(v.isNull(), F.lit(None).cast("double"))
                        .when(F.col("std") == 0, F.lit(0.0))
                        .otherwise((v - F.col("mean")) / F.col("std")))
