"""Merging feeds, reconciling stores, monthly use and feed audits on small made-up rows; publishing without doubles."""

from __future__ import annotations

from datetime import datetime, timedelta

from sensorlake.operators import fleet
from sensorlake.sources import messages as msg
from sensorlake.streaming import jobs

T0 = datetime(2024, 1, 31)
POINTS = "site STRING, series STRING, name STRING, ts TIMESTAMP, value DOUBLE"


def points(spark, *rows):
    return spark.createDataFrame([(site, series, series, T0 + timedelta(days=day), value) for site, series, day, value in rows], POINTS)


def test_first_feed_wins_even_with_null(spark):
    feeds = {
        "first": points(spark, ("a", "x", 0, None)),
        "second": points(spark, ("a", "x", 0, 2.0), ("a", "x", 1, 3.0), ("a", "x", 1, 4.0)),
        "third": points(spark, ("a", "x", 1, 9.0), ("b", "x", 0, 5.0)),
    }
    got = {(r["site"], (r["ts"] - T0).days): (r["value"], r["feed"]) for r in fleet.by_precedence(feeds).collect()}
    assert got == {("a", 0): (None, "first"), ("a", 1): (4.0, "second"), ("b", 0): (5.0, "third")}


def test_points_of_a_sites_only_feed_are_not_merged(spark):
    """Made-up feeds: site a is on two of them, b and c are on one each. A copy shows which points went through the aggregate."""
    feeds = {
        "first": points(spark, ("a", "x", 0, 1.0), ("b", "x", 0, 2.0), ("b", "x", 0, 2.0), (None, "x", 0, 7.0)),
        "second": points(spark, ("a", "x", 0, 9.0), ("a", "x", 1, 3.0), (None, "x", 0, 8.0)),
        "third": points(spark, ("c", "x", 0, 4.0), ("c", "x", 0, 5.0)),
    }
    got = [(r["site"], r["value"], r["feed"]) for r in fleet.by_precedence(feeds, unique=("first", "second")).collect()]
    expected = [("a", 1.0, "first"), ("a", 3.0, "second"), ("b", 2.0, "first"), ("b", 2.0, "first"), ("c", 5.0, "third"), (None, 7.0, "first")]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_reconcile_statuses(spark):
    stored = points(spark, ("a", "x", 0, 1.0), ("a", "x", 1, 1.0), ("a", "x", 2, None), ("a", "x", 3, 1.0), ("a", "x", 5, 0.0))
    rebuilt = points(spark, ("a", "x", 0, 1.0 + 1e-12), ("a", "x", 1, 1.1), ("a", "x", 2, 1.0), ("a", "x", 4, 1.0), ("a", "x", 5, 0.0))
    got = [r["status"] for r in fleet.reconcile(stored, rebuilt).orderBy("ts").collect()]
    assert got == ["same", "changed", "changed", "orphan", "missing", "same"]


def test_monthly_use_leaves_out_first_readings_and_resets(spark):
    diffs = [0.0, 900.0, 10.0, 0.0, -500.0, None, 20.0]
    rows = [("a", "Etot_DailyDiff", day, value) for day, value in enumerate(diffs)] + [("a", "Etot_AggDayRest", 2, 4.0), ("a", "Etot_AggDayRest", 4, 99.0)]
    got = sorted(map(tuple, fleet.monthly_consumption(points(spark, *rows)).collect()))
    # January has one day only: nothing to measure it against.
    assert got == [("a", "Etot", datetime(2024, 1, 1), 0, 1, None, None), ("a", "Etot", datetime(2024, 2, 1), 3, 3, 30.0, 4.0)]


def test_feed_audit_statuses(spark):
    sites = spark.createDataFrame([("a", "stream"), ("b", "edge"), ("c", "other"), (" ", "edge")], "site STRING, feed STRING")
    kind = "site STRING, record STRING, at TIMESTAMP"
    feeds = {
        "stream": spark.createDataFrame([("a", "1", T0), ("a", "1", T0), ("a", "2", T0 + timedelta(1)), ("d", "3", T0), (None, "4", T0)], kind),
        "edge": spark.createDataFrame([("c", None, None), ("c", None, None)], kind),
    }
    got = sorted(map(tuple, fleet.audit_feeds(sites, feeds).collect()))
    assert got == [
        ("a", "stream", 2, T0 + timedelta(1), "ok"),
        ("b", "edge", 0, None, "silent"),
        ("c", "edge", 2, None, "misrouted"),
        ("d", "stream", 1, T0, "unregistered"),
    ]


def test_no_record_is_published_twice(spark, tmp_path):
    """A made-up record comes again in a later batch, and one batch is replayed."""
    schema = "key STRING, value STRING, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, timestamp_type INT"
    rows = [("a", f'{{"m_name": "TH1", "m_value": {i}, "m_timestamp": "2024-01-01 00:00:00"}}', "in", 0, i, T0, 0) for i in range(6)]
    for batch_id, part in ((0, rows[:3]), (1, rows[1:]), (1, rows[1:])):
        jobs.publish_batch(spark, spark.createDataFrame(part, schema), str(tmp_path), f"{tmp_path}/topics", "out", batch_id)
    held = spark.read.parquet(f"{tmp_path}/topics")
    assert sorted(r["m_value"] for r in msg.readings(held).collect()) == [0, 1, 2, 3, 4, 5]
