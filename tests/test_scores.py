"""Landed number text, score files and daily forecast accuracy against plain Python and hand-made rows."""

import datetime as dt
import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sensorframe.functions.payloads import flat_texts
from sensorframe.plans import accuracy, messages
from sensorframe.sources.scores import newest_scores


def fields_of(text):
    """(field, value_text) of a payload by the json module, with numbers kept as they landed."""
    try:
        payload = json.loads(text, parse_float=lambda x: x, parse_int=lambda x: x)
    except (TypeError, ValueError):
        return []
    if not isinstance(payload, dict):
        return []
    flat = {}
    for key, value in payload.items():
        flat |= {f"{key}.{k}": v for k, v in value.items()} if isinstance(value, dict) else {key: value}
    say = lambda v: v if v is None or isinstance(v, str) else json.dumps(v, ensure_ascii=False, separators=(",", ":"))
    return [(k, say(v)) for k, v in flat.items()] or [(None, None)]


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_payload_fields_keep_the_landed_text(spark, data_root, size):
    folder = os.path.join(data_root, size)
    first = {}
    for row in pq.read_table(f"{folder}/raw_messages.parquet", columns=["msg_id", "seq", "payload"]).to_pylist():
        if row["msg_id"] is not None and (row["msg_id"] not in first or row["seq"] < first[row["msg_id"]][0]):
            first[row["msg_id"]] = row["seq"], (row["payload"] or {}).get("objectJSON")
    expected = sorted(((m, f, v) for m, (_, text) in first.items() for f, v in fields_of(text)), key=repr)
    found = messages.parse_payloads(spark, folder).where("msg_id is not null").select("msg_id", "field", "value_text").collect()
    assert sorted(map(tuple, found), key=repr) == expected


def test_numbers_inside_strings_stay(spark):
    text = r'{"a": -0.500, "b": "x\": 7, [8", "c": {"d": 1E3, "e": null}, "f": true, "a": 0.10}'
    rows = spark.createDataFrame([(text,)], "t string").select(F.explode(flat_texts(F.col("t"))).alias("e")).select("e.*").collect()
    assert {tuple(r) for r in rows} == {("a", "0.10"), ("b", 'x": 7, [8'), ("c.d", "1E3"), ("c.e", None), ("f", "true")}


def test_score_files(spark):
    """Made-up files: moved columns, quoted cells, a later revision with an empty cell, and files without the column."""
    def day(n):
        return dt.datetime(2024, 5, n)

    files = [
        ("a/1.csv", day(1), b'name,time,note,average_accuracy\r\ns,2024-04-01T00:00:00Z,"x, ""y""\r\nz",99.5\r\ns,2024-04-02T00:00:00Z,,98\r\n'),
        ("a/2.csv", day(2), b"average_accuracy,time,name\n,2024-04-02T00:00:00Z,s\nNaN,2024-04-03T00:00:00Z,s\n7,pending,s\n7,2024-04-04T00:00:00Z,\n"),
        ("a/0.csv", day(2), b"average_accuracy,time,name\n5,2024-04-02T00:00:00Z,s\n6,2024-13-02T00:00:00Z,s\n"),
        ("b/1.csv", day(3), b"name,time\ns,2024-04-01T00:00:00Z\n"), ("b/2.csv", day(3), b""), ("b/3.csv", day(3), None),
    ]
    rows = spark.createDataFrame(files, "path string, modified_at timestamp, content binary")
    expected = {("s", "2024-04-01", 99.5), ("s", "2024-04-02", None), ("s", "2024-04-03", None)}
    for df in (rows, rows.orderBy(F.desc("path"))):
        found = newest_scores(df, ["average_accuracy"]).select("name", F.col("time").cast("date").cast("string"), "average_accuracy").collect()
        assert len(found) == 3 and {tuple(r) for r in found} == expected


def test_daily_accuracy(spark):
    at = lambda h: dt.datetime(2024, 5, 1, h)
    hours = [("flat", "s", at(1), 11.0, 4.0, 10.0, 5.0, 8.0), ("flat", "s", at(2), 21.0, 6.0, 20.0, 4.0, 10.0),
             ("flat", "s", at(3), 99.0, 99.0, None, 99.0, 99.0), ("flat", "calm", at(1), 1.0, 1.0, 1.0, 0.0, 1.0)]
    rows = spark.createDataFrame(hours, "source string, site string, timestamp timestamp, temp double, wind_speed double,"
                                 "air_temperature double, windspeed double, gust_windspeed double")
    found = {r["site"]: r for r in accuracy.daily_scores(rows).collect()}
    s = found["s"]
    assert s["hours"] == 2 and s["forecasted_min_temperature"] == 11.0 and s["actual_wind_gust_speed"] == 10.0
    errors = [1 / 20 / 100, 1 / 10 / 100, 1 / 5 / 100, 4 / 10 / 100]
    assert [s[c] for c in ("max_temperature", "min_temperature", "wind_speed", "wind_gust_speed")] == pytest.approx(errors)
    assert s["average_accuracy"] == pytest.approx(100 - sum(errors) / 4)
    assert found["calm"]["wind_speed"] is None and found["calm"]["average_accuracy"] is None
