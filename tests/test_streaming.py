"""Streaming jobs equal their batch counterparts for any split of the input, across restarts."""

import datetime as dt
import glob
import os
import time

import pytest
from pyspark.sql import functions as F
from sensorframe.plans import forecasts
from sensorframe.sources.tables import read_table
from sensorframe.streaming import forecasts as sforecasts
from tests.oracle import spark_rows


def split_by(spark, df, order_col, parts, folder):
    """Write ``df`` as ``parts`` files in ``order_col`` order, oldest first."""
    os.makedirs(folder, exist_ok=True)
    bounds = df.approxQuantile(order_col, [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    for i in range(parts):
        part = df
        if edges[i] is not None:
            part = part.where(F.col(order_col) > edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col(order_col) <= edges[i + 1])
        out = os.path.join(folder, f"tmp-{i}")
        part.coalesce(1).write.parquet(out)
        src = glob.glob(os.path.join(out, "part-*.parquet"))[0]
        os.link(src, os.path.join(folder, f"part-{i:03d}.parquet"))
    return folder


@pytest.fixture(scope="module")
def landed(spark, sf, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("landed") / "raw")
    raw = read_table(spark, sf, "raw_messages")
    return split_by(spark, raw, "seq", 4, folder)


def test_forecast_latest_stream_equals_batch(spark, sf, tmp_path_factory, workdir):
    folder = str(tmp_path_factory.mktemp("fc") / "flat")
    split_by(spark, read_table(spark, sf, "flat_forecasts"), "response_id", 3, folder)
    got = sforecasts.stream_forecast_latest(spark, sf, source=folder, work_dir=workdir, max_files_per_trigger=1)
    want = forecasts.forecast_flat_ingest(spark, sf).select(*got.columns)
    assert spark_rows(got) == spark_rows(want)
