"""Snapshot tables, the landing archive and the jobs that stand on them."""

import datetime as dt
import os

from sensorframe.operators import snapshots
from sensorframe.operators.snapshots import live_parts, merge_parts, newest_version, read_snapshot, write_days
from sensorframe.operators.upsert import read_stored, upsert_table
from sensorframe.plans.messages import missed_by_lookback
from sensorframe.sources.tables import read_table

KIND = "k int, timestamp timestamp, x double"


def rows(spark, *found):
    return spark.createDataFrame([(k, None if day is None else dt.datetime(2024, 5, day, 3), x) for k, day, x in found], KIND)


def values(table):
    return sorted((r.k, r.x) for r in table.collect())


def test_a_stopped_write_changes_nothing_and_old_versions_stay(spark, workdir, monkeypatch):
    upsert_table(spark, rows(spark, (1, 1, 1.0), (2, 2, 2.0), (3, None, 3.0)), workdir, ["k"])
    with monkeypatch.context() as stop:  # the write ends before the log names its files
        stop.setattr(snapshots, "newest_version", lambda *_: 1 / 0)
        try:
            upsert_table(spark, rows(spark, (1, 1, 9.0)), workdir, ["k"])
        except ZeroDivisionError:
            pass
    assert values(read_stored(spark, workdir)) == [(1, 1.0), (2, 2.0), (3, 3.0)]
    before = read_stored(spark, workdir)
    upsert_table(spark, rows(spark, (1, 1, 9.0), (4, 2, 4.0), (3, None, 7.0)), workdir, ["k"])
    assert values(read_stored(spark, workdir)) == [(1, 9.0), (2, 2.0), (3, 7.0), (4, 4.0)]
    assert values(before) == values(read_stored(spark, workdir, version=1)) == [(1, 1.0), (2, 2.0), (3, 3.0)]


def test_days_are_merged_and_read_alone(spark, workdir):
    for k in range(4):
        write_days(spark, workdir, rows(spark, (k, 1, 0.0), (k, 2 + k % 2, 1.0)), "timestamp", replace=False)
    assert live_parts(spark, workdir).count() == 8
    assert merge_parts(spark, workdir, "timestamp", 1) and not merge_parts(spark, workdir, "timestamp", 1)
    assert live_parts(spark, workdir).count() == 3 and newest_version(spark, workdir) == 5
    one = read_snapshot(spark, workdir, ["2024-05-02"])
    assert values(one) == [(0, 1.0), (2, 1.0)] and all("2024-05-02" in f for f in one.inputFiles())
    assert read_snapshot(spark, workdir, ["2024-05-09"]) is None and not write_days(spark, workdir, rows(spark), "timestamp", True)


def test_runs_follow_the_wall_clock(spark, workdir):
    """Runs are at 21:05 UTC in summer and 22:05 in winter, 25 hours apart around the autumn change."""
    at = lambda text: dt.datetime.fromisoformat(text)
    cases = {1: ("2024-07-01 21:00", "2024-07-02 21:00", False), 2: ("2024-07-01 21:30", "2024-07-02 21:30", True),
             3: ("2024-12-01 22:00", "2024-12-01 22:06", False), 4: ("2024-12-01 22:00", "2024-12-02 22:00", True),
             5: ("2024-10-26 21:30", "2024-10-26 21:30", True), 6: ("2024-10-26 22:06", "2024-10-26 22:07", False),
             7: ("2024-03-30 22:05", "2024-03-31 21:05", False), 8: ("2024-07-01 21:05", "2024-07-02 21:05", True)}
    cases[1] = ("2024-07-01 21:06", "2024-07-02 21:00", False)
    cases[3] = ("2024-12-01 22:06", "2024-12-02 22:00", False)
    kind = "msg_id long, device string, seq long, arrived_at timestamp, landed_at timestamp, payload struct<objectJSON: string>"
    (spark.createDataFrame([(i, "d", i, at(a), at(b), ("{}",)) for i, (a, b, _) in cases.items()], kind)
     .write.parquet(os.path.join(workdir, "raw_messages.parquet")))
    assert {r.msg_id for r in missed_by_lookback(spark, workdir).collect()} == {i for i, c in cases.items() if c[2]}
