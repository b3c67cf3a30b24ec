"""Order-dependent helpers over many series at once.

Each helper splits a series into time or row blocks so no single series
becomes one task: row numbers are block-local numbers plus the count of rows
in earlier blocks, top-k keeps k rows per block before the final pick, and
sliding frames read an overlap copied from the previous block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..columns import q


def ordinal(df: DataFrame, keys: Sequence[str], ts: str, out: str = "row_number", chunk: str = "month",
            descending: bool = False) -> DataFrame:
    """1-based position of each row within its series by ``ts`` (unique per series)."""
    keys = list(keys)
    k = [q(c) for c in keys]
    d = df.withColumn("__chunk", F.date_trunc(chunk, F.col(q(ts))))
    order = F.col(q(ts)).desc() if descending else F.col(q(ts)).asc()
    d = d.withColumn("__local", F.row_number().over(Window.partitionBy(*k, "__chunk").orderBy(order)))
    counts = d.groupBy(*k, "__chunk").agg(F.count(F.lit(1)).alias("__n"))
    corder = F.col("__chunk").desc() if descending else F.col("__chunk").asc()
    cw = Window.partitionBy(*k).orderBy(corder).rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(*k, "__chunk", F.coalesce(F.sum("__n").over(cw), F.lit(0)).alias("__offset"))
    d = d.join(counts, [*keys, "__chunk"], "left")
    return d.withColumn(out, (F.col("__offset") + F.col("__local")).cast("long")).drop("__chunk", "__local", "__offset")


def series_size(df: DataFrame, keys: Sequence[str], out: str = "__size") -> DataFrame:
    return df.groupBy(*[q(c) for c in keys]).agg(F.count(F.lit(1)).alias(out))


def top_k(df: DataFrame, keys: Sequence[str], ts: str, k: int, latest: bool = True, out: str = "rank",
          chunk: str = "month") -> DataFrame:
    """The ``k`` latest (or earliest) rows of each series, ranked 1..k.

    Each calendar chunk keeps its own top ``k`` first, so the final ranking per
    series reads at most ``k`` rows per chunk.
    """
    keys = list(keys)
    kq = [q(c) for c in keys]
    order = F.col(q(ts)).desc() if latest else F.col(q(ts)).asc()
    d = df.withColumn("__chunk", F.date_trunc(chunk, F.col(q(ts))))
    d = d.withColumn("__r", F.row_number().over(Window.partitionBy(*kq, "__chunk").orderBy(order))).where(F.col("__r") <= k)
    d = d.withColumn(out, F.row_number().over(Window.partitionBy(*kq).orderBy(order))).where(F.col(out) <= k)
    return d.drop("__chunk", "__r")


def block_frames(df: DataFrame, keys: Sequence[str], idx: str, before: int, after: int = 0, block: int = 8192) -> DataFrame:
    """Prepare row-index blocks for bounded frames of ``before`` rows back and ``after`` ahead.

    Adds ``__block`` and ``__home`` (True on rows that belong to the block).
    Rows near a block edge are copied into the neighbouring block as context,
    so a window partitioned by (keys, ``__block``) over ``idx`` sees whole frames
    for every home row. A block holds at least twice as many rows as a frame.
    """
    block = max(block, 2 * (before + after))
    blk = F.floor((F.col(q(idx)) - 1) / block).cast("long")
    pos = (F.col(q(idx)) - 1) - blk * block
    home = df.withColumn("__block", blk).withColumn("__home", F.lit(True))
    parts = [home]
    if before > 0:
        nxt = df.where(pos >= block - before).withColumn("__block", blk + 1).withColumn("__home", F.lit(False))
        parts.append(nxt)
    if after > 0:
        prv = df.where(pos < after).withColumn("__block", blk - 1).withColumn("__home", F.lit(False))
        parts.append(prv)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
