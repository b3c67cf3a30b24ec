"""Stored tables as Parquet, one folder or file per table name."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` below ``base``: ``<base>/<name>.parquet`` or ``<base>/<name>``."""
    path = os.path.join(base, f"{name}.parquet")
    if not os.path.exists(path) and os.path.exists(os.path.join(base, name)):
        path = os.path.join(base, name)
    return spark.read.parquet(path)


def table_path(base: str, name: str) -> str:
    path = os.path.join(base, f"{name}.parquet")
    if not os.path.exists(path) and os.path.exists(os.path.join(base, name)):
        path = os.path.join(base, name)
    return path
