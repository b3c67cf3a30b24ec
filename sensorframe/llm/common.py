"""Helpers shared by the corpus operators: text buffers, hold-out folds, bounded samples, sized broadcasts, brief shuffles."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A side of a join is broadcast only when it was counted and has at most this many rows (of a few numbers each).
BROADCAST_ROWS = 500_000


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Jobs that run inside remove their shuffle files as they end, so checkpoint what is read again."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, "false")
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder that Spark can read."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def fold(doc_id: Column, folds: int) -> Column:
    """crc32 of the id's decimal text modulo ``folds``; fold 0 is held out of all learning."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def unique_name(stem: str) -> str:
    """A column name that no input table has."""
    return f"__{stem}_{uuid.uuid4().hex[:8]}"


def sized_broadcast(df: DataFrame, rows: int) -> DataFrame:
    """``df`` with a broadcast hint if its counted rows stay within the bound; otherwise Spark shuffles the join."""
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


def sample_by_hash(df: DataFrame, key: str, rows: int) -> DataFrame:
    """The ``rows`` rows with the smallest hash of ``key``: the same ones on every run and for any file order."""
    return df.orderBy(F.xxhash64(F.col(key)), F.col(key)).limit(rows)


def windows_of(text: Column, count: int, size: int, whole: int) -> Column:
    """``count`` evenly spread pieces of ``size`` characters from the first to the last, or a text of at most ``whole`` in one piece."""
    spare = F.greatest(F.length(text) - size, F.lit(0))
    pieces = F.array(*[F.substring(text, F.floor(spare * k / max(count - 1, 1)).cast("int") + 1, F.lit(size)) for k in range(count)])
    return F.when(F.length(text) <= whole, F.array(text)).otherwise(pieces)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary array and the n + 1 offsets of its values; a null has no bytes."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("" if pa.types.is_string(texts.type) or pa.types.is_large_string(texts.type) else b"")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    if not len(texts) or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data or b"", np.uint8), at.astype(np.int64)


def runs(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of values that hold about ``size`` bytes together; a longer value stands alone."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(n, max(first + 1, last))
        yield first, last
        first = last
