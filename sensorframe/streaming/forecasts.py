"""Keep the newest flat forecast for every site and hour as responses land."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..operators.dedup import keep_latest
from ..operators.snapshots import day_of, read_snapshot
from ..operators.upsert import read_stored, upsert_table
from ..session import job
from ..sources.forecasts import flatten_flat
from ..sources.tables import table_path
from .common import file_stream, run_available, work_paths

OUT = ["site", "timestamp", "fetched_at", "response_id", "temp", "pressure", "humidity", "wind_speed", "wind_gust"]


def newer_only(spark: SparkSession, rows: DataFrame, table: str) -> DataFrame:
    """Rows that beat what the table holds for their (site, timestamp): later fetch, then higher response id."""
    held = read_snapshot(spark, table, [r[0] for r in rows.select(day_of("timestamp")).distinct().collect()])
    if held is None:
        return rows
    stored = held.join(rows.select("site", "timestamp").distinct(), ["site", "timestamp"], "left_semi")
    both = rows.unionByName(stored.select(*rows.columns))
    return keep_latest(both, ["site", "timestamp"], ["fetched_at", "response_id"])


@job
def stream_forecast_latest(spark: SparkSession, base: str, source: str | None = None, work_dir: str | None = None,
                           max_files_per_trigger: int | None = None, first_n: int = 24) -> DataFrame:
    """The newest flat forecast per site and hour, whatever order the responses land in."""
    work = work_paths(spark, "stream-forecast-latest", work_dir)
    table = os.path.join(work, "latest")
    stream = file_stream(spark, source or table_path(base, "flat_forecasts"), max_files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = flatten_flat(batch, first_n=first_n).select(*OUT)
        rows = keep_latest(rows, ["site", "timestamp"], ["fetched_at", "response_id"])
        upsert_table(spark, newer_only(spark, rows, table), table, ["site", "timestamp"])

    run_available(stream.writeStream.foreachBatch(merge), os.path.join(work, "checkpoint"))
    return read_stored(spark, table).select(*[c for c in OUT if c != "response_id"])
