"""Restartable upserts, deliveries in any file order, strict payload text, exported logger files, constant features."""

import datetime as dt
import os
from itertools import groupby

from pyspark.sql import functions as F

from sensorframe.functions.payloads import rejection_reason, text_number
from sensorframe.operators.upsert import read_stored, upsert_table
from sensorframe.plans.logger import _legacy_charsets, logger_hourly
from sensorframe.plans.models import feature_selection_regression, prune_table
from sensorframe.plans.weather import daily_weather_local, sensor_flatlines
from sensorframe.columns import HOURLY_METRICS
from sensorframe.sources.logger import import_exports
from tests.oracle import assert_same, duck, spark_rows


def hour(day, h):
    return dt.datetime(2024, 10, day, h)


def test_upsert_recovers_from_a_stopped_first_write_and_keeps_new_columns(spark, workdir):
    table = os.path.join(workdir, "t")
    os.makedirs(os.path.join(table, "_temporary", "0"))
    upsert_table(spark, spark.createDataFrame([("a", hour(1, 0), 1.0)], "k string, timestamp timestamp, x double"), table, ["k", "timestamp"])
    upsert_table(spark, spark.createDataFrame([("a", hour(3, 0), 2.0, 5.0)], "k string, timestamp timestamp, x double, y double"), table, ["k", "timestamp"])
    upsert_table(spark, spark.createDataFrame([("a", hour(1, 0), 3.0)], "k string, timestamp timestamp, x double"), table, ["k", "timestamp"])
    rows = read_stored(spark, table).select("x", "y").orderBy("x").collect()
    assert [tuple(r) for r in rows] == [(2.0, 5.0), (3.0, None)]


def test_only_whole_json_and_plain_numbers_count(spark):
    texts = ['{"a":1}', '{"a":1} x', '{"a":1}}', '{"a":1},{"b":2}', "[1]", "null", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(rejection_reason("t")).collect()
    assert [r[0] for r in rows] == [None, "malformed", "malformed", "malformed", "not_object", "not_object", "malformed", "no_payload"]
    numbers = ["1", " -2.50 ", ".5", "1e3", "1d", "12f", "0x1p3", "Infinity", "NaN", "1e999", "", None]
    rows = spark.createDataFrame([(t,) for t in numbers], "t string").select(text_number(F.col("t"))).collect()
    assert [r[0] for r in rows] == [1.0, -2.5, 0.5, 1000.0] + [None] * 8


def test_repeated_autumn_hour_follows_the_clock_in_the_file(spark):
    # A made-up export: 03:05 is missing from the first pass; one line is short and one has no time.
    _legacy_charsets(spark)
    times = ["02:55:00", "03:00:00", "03:10:00", "03:00:00", "03:05:00", "03:10:00", "04:00:00"]
    lines = ["Date;Time;AIR TEMPERATURE (°C)", *[f"2024-10-27;{t};{i}" for i, t in enumerate(times)], "2024-10-27;04:05:00", "2024-10-27;;8"]
    data = "\r\n".join(lines).encode("windows-1253")
    rows = import_exports(spark.createDataFrame([("x/log/1.csv", bytearray(data))], "path string, content binary")).collect()
    found = {r.air_temperature: r.timestamp for r in rows if r.timestamp}
    utc = [(26 + 1, h, m) for h, m in [(23, 55), (0, 0), (0, 10), (1, 0), (1, 5), (1, 10), (2, 0)]]
    assert len(rows) == 9 and [(found[float(i)].hour, found[float(i)].minute) for i in range(7)] == [(h, m) for _, h, m in utc]


def test_a_constant_feature_stops_nothing(spark):
    rows = [("d", hour(1, h), *[float(h * (i + 1) % 7) if i != 2 else 0.0 for i in range(8)]) for h in range(24)]
    table = spark.createDataFrame(rows, ["device", "timestamp", *HOURLY_METRICS])
    kept = {r.feature: r for r in prune_table(table).collect()}
    assert len(kept) == 7 and kept[HOURLY_METRICS[2]].kept and kept[HOURLY_METRICS[2]].corr_target is None


def test_selected_features_are_ranked_and_recorded(spark, sf, workdir):
    path = os.path.join(workdir, "selected")
    assert feature_selection_regression(spark, sf, selected_path=path).count() > 0
    for device, rows in groupby(spark.read.parquet(path).orderBy("device", "rank").collect(), key=lambda r: r.device):
        rows = list(rows)
        assert [r.rank for r in rows] == list(range(1, len(rows) + 1)) and all(a.importance >= b.importance for a, b in zip(rows, rows[1:]))


def test_flatlines_match_the_reference(spark, sf):
    with open(os.path.join(os.path.dirname(__file__), "..", "sensorframe", "plans", "sensor_flatlines.sql")) as f:
        assert_same(sensor_flatlines(spark, sf), duck(sf), f.read())


def test_local_days_have_their_own_number_of_hours(spark, workdir):
    start = dt.datetime(2024, 10, 25, 21)  # midnight in Athens
    rows = [("d", start + dt.timedelta(hours=h), *[1.0] * 8) for h in range(73) if h != 30]
    spark.createDataFrame(rows, ["device", "timestamp", *HOURLY_METRICS]).write.parquet(os.path.join(workdir, "hourly_weather.parquet"))
    days = daily_weather_local(spark, workdir).orderBy("day").collect()
    assert [(r.day.day, r.precipitation, r.missing_hours) for r in days] == [(26, 24.0, 0), (27, 24.0, 1), (28, 24.0, 0)]


def test_hourly_logger_table_of_ragged_channels(spark, workdir):
    # A made-up response: wind, one temperature out of range, rain, an error node, the others empty.
    def node(i):
        return {0: '<node><v t="20241001T12:00:00">2</v><v t="+1800">4</v><v t="+1800">9</v></node>', 1: '<node><error msg="no data"/></node>',
                13: '<node><v t="20241001T12:10:00">1.5</v><v t="+300">0.5</v></node>', 2: '<node><v t="20241001T12:05:00">900</v></node>'}.get(i, "<node></node>")

    body = "<response>" + "".join(map(node, range(24))) + "</response>"
    late = body.replace(">2<", ">6<")
    kind = "response_id long, logger string, requested_at timestamp, window_start timestamp, body string"
    spark.createDataFrame([(1, "L", hour(2, 0), hour(1, 0), body), (2, "L", hour(3, 0), hour(1, 0), late)], kind).write.parquet(os.path.join(workdir, "logger_responses.parquet"))
    rules = [(1, "logger", "Wind speed 100 Hz", "wind", 0.0, 50.0, "mean"), (2, "logger", "Air temperature", "temperature", -40.0, 60.0, "mean"), (3, "logger", "Precipitation", "rain", 0.0, None, "sum")]
    spark.createDataFrame(rules, "rule_id long, feed string, raw_field string, metric string, lo double, hi double, agg string").write.parquet(os.path.join(workdir, "metric_rules.parquet"))
    rows = logger_hourly(spark, workdir).orderBy("timestamp").collect()
    assert [(r.timestamp.hour, r.wind, r.temperature, r.rain) for r in rows] == [(9, 5.0, None, 2.0), (10, 9.0, None, None)]
