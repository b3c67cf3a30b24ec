"""Daily forecast scores landed as CSV files (``score_exports``), one file a row with its bytes in ``content``."""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.payloads import text_number

TIME = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ$"
RECORD = pa.struct([("record", pa.int64()), ("cells", pa.list_(pa.string()))])


def read_cells(files: DataFrame, columns: list[str]) -> DataFrame:
    """path, modified_at, record (from 0) and ``cells``, the texts under the named header columns.

    Quoted cells may hold separators, line breaks and doubled quotes. Files that lack a named column give no rows; a
    cell missing at the end of a record is NULL.
    """

    def records(content: bytes | None) -> Iterator[dict]:
        rows = csv.reader(io.StringIO((content or b"").decode("utf-8-sig", "replace"), newline=""))
        header = next(rows, [])
        if all(c in header for c in columns):
            at = [header.index(c) for c in columns]
            for i, row in enumerate(r for r in rows if r):
                yield {"record": i, "cells": [row[k] if k < len(row) else None for k in at]}

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(1 << 31)
        for batch in batches:
            for i, content in enumerate(batch["content"]):
                found = pa.array(records(content.as_py()), RECORD)
                own = [pa.repeat(batch[c][i], len(found)) for c in ("path", "modified_at")]
                yield pa.RecordBatch.from_arrays([*own, *found.flatten()], names=["path", "modified_at", "record", "cells"])

    return files.select("path", "modified_at", "content").mapInArrow(
        parse, "path string, modified_at timestamp, record long, cells array<string>")


def newest_scores(files: DataFrame, columns: list[str]) -> DataFrame:
    """One row per (name, time) with the chosen columns as numbers; the record of the latest file wins as a whole."""
    cells = F.col("cells")
    rows = read_cells(files, ["name", "time", *columns]).select(
        cells[0].alias("name"), F.when(cells[1].rlike(TIME), F.try_to_timestamp(cells[1])).alias("time"),
        F.struct("modified_at", "path", "record").alias("age"), F.slice(cells, 3, len(columns)).alias("values"))
    newest = rows.where("name != '' and time is not null").groupBy("name", "time").agg(F.max_by("values", "age").alias("values"))
    return newest.select("name", "time", *[text_number(F.col("values")[i]).alias(c) for i, c in enumerate(columns)])
