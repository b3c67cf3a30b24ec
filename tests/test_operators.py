"""Hand-computed cases for the building blocks. All rows are made up for the tests."""

import datetime as dt
import time

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sensorframe.columns import HOURLY_METRICS
from sensorframe.functions.payloads import flat_entries, flat_texts, payload_object, rejection_reason, variant_number, variant_text
from sensorframe.functions.times import local_to_utc_later
from sensorframe.operators import profile
from sensorframe.operators.dedup import first_delivery, keep_latest
from sensorframe.operators.series import block_frames, ordinal, top_k
from sensorframe.operators.upsert import merge_rows, read_stored, upsert_table
from sensorframe.plans.accuracy import seasonal_decompose
from sensorframe.plans.anomaly import threshold_flags
from sensorframe.sources.logger import decode_readings

T0 = dt.datetime(2024, 3, 1, 0, 0)


def h(n, minutes=0):
    return T0 + dt.timedelta(hours=n, minutes=minutes)


def _series(spark, values, start=T0, step=dt.timedelta(hours=1)):
    rows = [("k", start + i * step, None if v is None else float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "k string, ts timestamp, v double")


def test_first_delivery_and_keep_latest(spark):
    rows = [(1, "d", 10, 5.0), (1, "d", 12, 6.0), (1, "d", 10, 5.0), (2, "d", 11, None)]
    df = spark.createDataFrame(rows, "msg_id long, device string, seq long, v double")
    firsts = {r.msg_id: (r.seq, r.v) for r in first_delivery(df).collect()}
    assert firsts == {1: (10, 5.0), 2: (11, None)}
    latest = keep_latest(df.withColumn("t", F.lit(0)), ["device", "t"], ["seq"]).collect()
    assert [(r.seq, r.v) for r in latest] == [(12, 6.0)]


def test_payload_decoding_edge_cases(spark):
    # Made-up payload texts covering the broken shapes that land.
    texts = ['{bad', '[1]', 'null', None, '{}', '"ok"', '',
             '{"a": 1.5, "b": "2.5", "c": null, "d": NaN, "n": {"2": 0.4, "x": {"y": 1}}, "j": "--------"}']
    df = spark.createDataFrame([(t,) for t in texts], "j string")
    reasons = [r[0] for r in df.select(rejection_reason("j")).collect()]
    assert reasons == ["malformed", "not_object", "not_object", "no_payload", None, "not_object", "malformed", None]
    m = df.select(payload_object(F.col("j")).alias("m")).where("m is not null")
    fields = m.select(F.explode_outer(flat_entries(F.col("m"))).alias("e")).select(
        F.col("e.key").alias("k"), variant_text(F.col("e.value")).alias("t"), variant_number(F.col("e.value")).alias("x"))
    got = {(r.k, r.t, r.x) for r in fields.collect()}
    assert got == {(None, None, None), ("a", "1.5", 1.5), ("b", "2.5", 2.5), ("c", None, None), ("d", "NaN", None),
                   ("n.2", "0.4", 0.4), ("n.x", '{"y":1}', None), ("j", "--------", None)}


def test_logger_xml_delta_times_and_shapes(spark):
    # A made-up logger response: many values, one value, an error node.
    body = ('<response><node><v t="20220601T00:00:00">1.5</v><v t="+300">2.0</v><v t="+600">n/a</v></node>'
            '<node><v t="20220601T00:05:00">71</v></node><node><error msg="no data"/></node></response>')
    df = spark.createDataFrame([(1, "L", dt.datetime(2022, 6, 2), dt.datetime(2022, 5, 31, 21), body)],
                               "response_id long, logger string, requested_at timestamp, window_start timestamp, body string")
    got = [(r.position, r.idx, r.ts, r.value) for r in decode_readings(df).orderBy("position", "idx").collect()]
    assert got == [(0, 0, dt.datetime(2022, 5, 31, 21, 0), 1.5), (0, 1, dt.datetime(2022, 5, 31, 21, 5), 2.0),
                   (0, 2, dt.datetime(2022, 5, 31, 21, 15), None), (1, 0, dt.datetime(2022, 5, 31, 21, 5), 71.0)]


def test_ambiguous_autumn_time_takes_later_instant(spark):
    df = spark.createDataFrame([("2024-10-27 03:30:00",), ("2024-10-27 02:30:00",)], "s string")
    got = [r[0] for r in df.select(local_to_utc_later(F.to_timestamp("s"), "Europe/Athens")).collect()]
    assert got == [dt.datetime(2024, 10, 27, 1, 30), dt.datetime(2024, 10, 26, 23, 30)]


def test_merge_rows_incoming_null_wins_and_absent_column_kept(spark):
    stored = spark.createDataFrame([(1, 1.0, 10.0), (2, 2.0, 20.0)], "k int, a double, b double")
    batch = spark.createDataFrame([(2, None), (3, 3.0)], "k int, a double")
    got = sorted(tuple(r) for r in merge_rows(stored, batch, ["k"]).collect())
    assert got == [(1, 1.0, 10.0), (2, None, 20.0), (3, 3.0, None)]


def test_upsert_table_idempotent_and_empty_batch(spark, workdir):
    path = f"{workdir}/table"
    rows = [("d", h(i), float(i)) for i in range(30)]
    stored = spark.createDataFrame(rows[:20], "device string, timestamp timestamp, v double")
    batch = spark.createDataFrame([(d, t, v * 2) for d, t, v in rows[15:]], "device string, timestamp timestamp, v double")
    assert upsert_table(spark, stored, path, ["device", "timestamp"])
    upsert_table(spark, batch, path, ["device", "timestamp"])
    once = sorted(tuple(r) for r in read_stored(spark, path).collect())
    upsert_table(spark, batch, path, ["device", "timestamp"])
    twice = sorted(tuple(r) for r in read_stored(spark, path).collect())
    assert once == twice and len(once) == 30 and once[16][2] == 32.0 and once[3][2] == 3.0
    assert not upsert_table(spark, batch.limit(0), path, ["device", "timestamp"])
    assert sorted(tuple(r) for r in read_stored(spark, path).collect()) == once


def test_threshold_flags(spark):
    def flags(values):
        df = _series(spark, values).select(F.col("k").alias("device"), F.lit("m").alias("metric"), F.col("ts").alias("timestamp"),
                                           F.col("v").alias("value"))
        return [r.anomaly for r in threshold_flags(df).orderBy("timestamp").collect()]
    assert flags([10, 10.05, 50, 99.5, 100]) == [True, True, False, True, True]
    assert flags([-10, 0, 100]) == [False, False, True]


def test_scaling_examples(spark):
    from sensorframe.operators.scale import minmax_apply, minmax_params, standard_apply, standard_params
    df = spark.createDataFrame([("s", 0, 2.0, True), ("s", 1, 4.0, True), ("s", 2, 6.0, False)],
                               "k string, i int, value double, train boolean")
    mm = minmax_apply(df, minmax_params(df, ["k"], fit_rows=F.col("train")), ["k"]).orderBy("i")
    assert [r.scaled for r in mm.collect()] == [0.0, 1.0, 2.0]
    z = spark.createDataFrame([("s", 1.0), ("s", 3.0), ("s", None)], "k string, value double")
    assert [r.z for r in standard_apply(z, standard_params(z, ["k"]), ["k"]).collect()] == [-1.0, 1.0, None]


def test_sliding_block_frames_match_plain_window(spark):
    n, steps = 50, 4
    df = spark.createDataFrame([("s", i + 1, float(i)) for i in range(n)], "k string, i long, value double")
    blocks = block_frames(df, ["k"], "i", before=steps, block=8)
    w = Window.partitionBy("k", "__block").orderBy("i").rowsBetween(-steps, -1)
    got = blocks.withColumn("x", F.collect_list("value").over(w)).where("__home").where(F.size("x") == steps)
    got = {r.i: r.x for r in got.collect()}
    assert got == {i + 1: [float(j) for j in range(i - steps, i)] for i in range(steps, n)}


def test_ordinal_and_top_k(spark):
    df = _series(spark, [float(i) for i in range(100)], step=dt.timedelta(days=3))
    numbered = {r.ts: r.row_number for r in ordinal(df, ["k"], "ts").collect()}
    assert sorted(numbered.values()) == list(range(1, 101))
    assert numbered[T0 + dt.timedelta(days=3 * 42)] == 43
    latest = top_k(df, ["k"], "ts", 10).orderBy("rank").collect()
    assert [r.v for r in latest] == [float(i) for i in range(99, 89, -1)]


def test_histogram_constant_and_law(spark):
    df = spark.createDataFrame([("a", 5.0), ("a", 5.0), ("b", 0.0), ("b", 10.0), ("b", 3.0), ("b", None)], "s string, value double")
    hist = profile.histogram(df, ["s"]).collect()
    a = sorted((r.bin, r.lower, r.upper, r["count"]) for r in hist if r.s == "a")
    assert a[0][1] == 4.5 and a[-1][2] == pytest.approx(5.5) and sum(x[3] for x in a) == 2 and len(a) == 10
    b = {r.bin: r["count"] for r in hist if r.s == "b"}
    assert b[1] == 1 and b[4] == 1 and b[10] == 1 and sum(b.values()) == 3


def test_seasonal_decompose_recovers_pattern(spark):
    s = [1.0, -2.0, 0.5, 0.0, 3.0, -1.5, -1.0]
    rows = [("n", dt.datetime(2024, 1, 1) + dt.timedelta(days=d), d + s[d % 7]) for d in range(21)]
    df = spark.createDataFrame(rows, "name string, time timestamp, v double")
    out = seasonal_decompose(df, "name", "time", "v").orderBy("time").collect()
    assert [r.trend for r in out[:3]] == [None] * 3 and out[3].trend == pytest.approx(3.0)
    for d, r in enumerate(out):
        assert r.seasonal == pytest.approx(s[d % 7])
        if r.trend is not None:
            assert r.residual == pytest.approx(0.0, abs=1e-9)
            assert r.trend + r.seasonal + r.residual == pytest.approx(r.observed)


def test_describe_matches_pandas(spark):
    import pandas as pd
    vals = [3.0, 1.0, None, 7.5, 2.0, 2.0]
    df = spark.createDataFrame([("s", v) for v in vals], "k string, value double")
    r = profile.describe(df, ["k"]).collect()[0]
    d = pd.Series([v for v in vals if v is not None]).describe()
    for ours, theirs in [("count", "count"), ("mean", "mean"), ("std", "std"), ("min", "min"), ("p25", "25%"),
                         ("p50", "50%"), ("p75", "75%"), ("max", "max")]:
        assert r[ours] == pytest.approx(d[theirs])


def test_quartiles_are_exact_for_long_skewed_and_nameless_series(spark):
    """Made-up series: many values, mostly one value, one far outlier, not-a-number, all NULL, and a NULL key."""
    rng = np.random.default_rng(1)
    series = {"long": rng.normal(size=30_001).tolist(), "ties": [0.0] * 9_000 + rng.exponential(size=2_000).tolist(), "far": [1e300, *rng.random(50).tolist()],
              "nan": [1.0, 2.0, float("nan")], "none": [None, None], None: [3.0, None, 4.0], "two": [-1.0, 5.0]}
    df = spark.createDataFrame([(k, v) for k, own in series.items() for v in own], "k string, value double").repartition(5)
    want = df.groupBy("k").agg(*[F.percentile("value", F.lit(p)).alias(n) for p, n in profile.QUARTILES.items()])
    got = profile.describe(df, ["k"])
    rows = lambda d: {r["k"]: [r["p25"], r["p50"], r["p75"]] for r in d.collect()}
    assert rows(got).keys() == series.keys()
    for k, own in rows(want).items():
        assert rows(got)[k] == (own if None in own else pytest.approx(own, rel=1e-12, nan_ok=True)), k


def test_hourly_metrics_are_the_stored_columns(spark, sf):
    hw = spark.read.parquet(f"{sf}/hourly_weather.parquet")
    assert hw.columns == ["device", "timestamp", *HOURLY_METRICS]


def test_a_payload_of_many_fields_is_parsed_once(spark):
    wide = "{" + ", ".join(f'"f{i}": {i}.50' for i in range(20_000)) + "}"  # made up for the test
    started = time.monotonic()
    fields = spark.createDataFrame([(wide,)], "t string").select(F.inline(flat_texts(F.col("t"))))
    assert fields.agg(F.count("*"), F.min("text"), F.max("text")).first() == (20_000, "0.50", "9999.50")
    assert time.monotonic() - started < 30  # parsing it again for each field takes minutes
