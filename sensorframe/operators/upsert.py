"""Keyed upsert of a batch into a stored Parquet table.

Semantics: stored keys absent from the batch stay unchanged; new keys are
inserted (columns absent from the batch are NULL); matched keys take the
batch's values, an incoming NULL replacing a stored value; columns absent
from the batch keep their stored values. Applying the same batch twice gives
the same table.

Storage: the table is a snapshot table by the UTC day of its time column. Only the days of the batch are read, and their
merged rows become the table's with one small write at the end, so a reader sees the table before the upsert or after it,
never between, and a stopped upsert is made good by running it again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..columns import q
from .snapshots import day_of, read_snapshot, write_days


def dedupe_keys(batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key; of conflicting rows the greatest by value columns is kept, deterministically."""
    others = [c for c in batch.columns if c not in keys]
    if not others:
        return batch.dropDuplicates(list(keys))
    row = F.struct(*[F.col(q(c)) for c in others])
    out = batch.groupBy(*[q(k) for k in keys]).agg(F.max_by(row, row).alias("__r"))
    return out.select(*[q(k) for k in keys], *[F.col("__r").getField(c).alias(c) for c in others])


def merge_rows(stored: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The merged rows of ``stored`` and ``batch`` by ``keys`` (a full outer join with presence flags)."""
    keys = list(keys)
    s_cols = [c for c in stored.columns if c not in keys]
    b_cols = [c for c in batch.columns if c not in keys]
    s = stored.select(*[q(k) for k in keys], *[F.col(q(c)).alias(f"__s_{c}") for c in s_cols], F.lit(True).alias("__in_s"))
    b = batch.select(*[q(k) for k in keys], *[F.col(q(c)).alias(f"__b_{c}") for c in b_cols], F.lit(True).alias("__in_b"))
    j = s.join(b, keys, "full")
    out = [F.col(q(k)) for k in keys]
    for c in s_cols:
        if c in b_cols:
            out.append(F.when(F.col("__in_b").isNotNull(), F.col(f"__b_{c}")).otherwise(F.col(f"__s_{c}")).alias(c))
        else:
            out.append(F.col(f"__s_{c}").alias(c))
    for c in b_cols:
        if c not in s_cols:
            out.append(F.col(f"__b_{c}").alias(c))
    return j.select(*out)


def read_stored(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """A stored table, now or as it was after its n-th upsert."""
    table = read_snapshot(spark, path, version=version)
    if table is None:
        raise FileNotFoundError(f"there is no table at {path}")
    return table


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created (staging output)."""
    jvm = getattr(spark.sparkContext, "_jvm", None)
    if jvm is None:
        return
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def upsert_table(spark: SparkSession, batch: DataFrame, path: str, keys: Sequence[str], ts: str = "timestamp") -> bool:
    """Merge ``batch`` into the table at ``path``; create the table when absent.

    Returns False (and writes nothing) for an empty batch.
    """
    batch = dedupe_keys(batch, keys).persist()
    try:
        if batch.isEmpty():
            return False
        days = [r[0] for r in batch.select(day_of(ts)).distinct().collect()]
        stored = read_snapshot(spark, path, days)
        return write_days(spark, path, batch if stored is None else merge_rows(stored, batch, keys), ts, replace=True)
    finally:
        batch.unpersist()
