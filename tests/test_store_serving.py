"""Series store upserts, distributed numbering, dashboard reads and request answering against brute force."""

from __future__ import annotations

import glob
import tempfile
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from sensorlake.operators.versions import latest_versions
from sensorlake.sources import commits, store, summaries

T0 = datetime(2024, 1, 1)


def points_frame(spark, rows):
    return spark.createDataFrame(
        rows,
        "site STRING, series STRING, name STRING, ts TIMESTAMP, value DOUBLE, arrival TIMESTAMP, partition INT, offset BIGINT",
    )


def sample_points(spark):
    # Made-up versions of raw points: a correction arriving later, a later NULL winning, a replayed copy.
    rows = [
        ("gw-1", "TH1_raw", "TH1", T0, 20.0, T0, 0, 1),
        ("gw-1", "TH1_raw", "TH1", T0, 21.0, T0 + timedelta(hours=1), 0, 5),
        ("gw-1", "W1_raw", "W1", T0, 0.5, T0, 0, 2),
        ("gw-1", "W1_raw", "W1", T0, None, T0 + timedelta(minutes=1), 0, 3),
        ("gw-2", "TH1_raw", "TH1", T0 + timedelta(days=40), 30.0, T0, 1, 1),
    ]
    return points_frame(spark, rows)


def store_rows(spark, path):
    return sorted(map(tuple, store.read_store(spark, path).collect()), key=repr)


def test_last_write_wins_keeps_latest_arrival(spark):
    got = {(r["site"], r["series"]): r["value"] for r in latest_versions(sample_points(spark)).collect()}
    assert got[("gw-1", "TH1_raw")] == 21.0
    assert got[("gw-1", "W1_raw")] is None


def test_upsert_is_idempotent_and_order_free(spark):
    path = tempfile.mkdtemp(prefix="store-") + "/store"
    pts = sample_points(spark)
    late_first = pts.where("offset >= 3")
    early_later = pts.where("offset < 3")
    store.upsert(late_first, path)
    store.upsert(early_later, path)
    once = store_rows(spark, path)
    store.upsert(pts, path)
    store.upsert(early_later, path)
    assert store_rows(spark, path) == once
    fresh = tempfile.mkdtemp(prefix="store-") + "/store"
    store.upsert(pts, fresh)
    assert store_rows(spark, fresh) == once


def test_upsert_leaves_other_series_alone(spark):
    path = tempfile.mkdtemp(prefix="store-") + "/store"
    store.upsert(sample_points(spark), path)
    computed = spark.createDataFrame(
        [("gw-1", "Etot_DailyDiff", "Etot_DailyDiff", T0, 5.0)], "site STRING, series STRING, name STRING, ts TIMESTAMP, value DOUBLE"
    )
    store.upsert(computed, path)
    store.upsert(computed.withColumn("value", F.lit(7.0)), path)
    got = {(r["series"], r["site"]): r["value"] for r in store.read_store(spark, path).collect()}
    assert got[("Etot_DailyDiff", "gw-1")] == 7.0
    assert got[("TH1_raw", "gw-1")] == 21.0 and got[("TH1_raw", "gw-2")] == 30.0


def test_interrupted_upsert_loses_nothing(spark):
    """A write that fails halfway leaves the stored points; running it again completes it."""
    path = tempfile.mkdtemp(prefix="store-") + "/store"
    pts = sample_points(spark)
    store.upsert(pts.where("offset < 3"), path)
    before = store_rows(spark, path)
    broken = pts.withColumn("value", F.when(F.col("offset") == 5, F.raise_error(F.lit("stopped")).cast("double")).otherwise(F.col("value")))
    with pytest.raises(Exception, match="stopped"):
        store.upsert(broken, path)
    assert store_rows(spark, path) == before
    store.upsert(pts, path)
    assert store_rows(spark, path) == sorted(map(tuple, latest_versions(pts).select(*store.POINT_COLUMNS).collect()), key=repr)


def files_of(spark, path):
    """The files behind a store's current points."""
    rows = commits.read(spark, path, store.STORE_SCHEMA, store.PARTITION_COLUMNS)
    return {r[0] for r in rows.select("_metadata.file_path").distinct().collect()}


def test_compacted_store_has_the_same_points_and_takes_updates(spark):
    path = tempfile.mkdtemp(prefix="store-") + "/store"
    pts = sample_points(spark)
    store.upsert(pts.where("offset < 3 AND site = 'gw-1'"), path)
    store.upsert(pts.where("offset != 5"), path)
    store.upsert(pts.where("site = 'gw-1'"), path)
    before, files = store_rows(spark, path), files_of(spark, path)
    assert store.compact(spark, path) == 2  # February's only file stays
    assert store_rows(spark, path) == before == sorted(map(tuple, latest_versions(pts).select(*store.POINT_COLUMNS).collect()), key=repr)
    assert len(files_of(spark, path)) == 3 and len(files_of(spark, path) & files) == 1
    assert len(commits.unused(spark, path)) == 2
    assert store.compact(spark, path) == 0
    store.upsert(pts.where("offset = 1"), path)  # an older version changes nothing
    assert store_rows(spark, path) == before


def test_compaction_stopped_before_its_commit_changes_nothing(spark, monkeypatch):
    path = tempfile.mkdtemp(prefix="store-") + "/store"
    for _ in range(2):
        store.upsert(sample_points(spark), path)
    before, files = store_rows(spark, path), files_of(spark, path)

    def stopped(self, *args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(type(spark), "createDataFrame", stopped)
        with pytest.raises(RuntimeError, match="stopped"):
            store.compact(spark, path)
    assert store_rows(spark, path) == before and files_of(spark, path) == files
    assert store.compact(spark, path) == 3 and store_rows(spark, path) == before


def test_writers_at_the_same_time_lose_nothing(spark):
    """Two upserts of very different size and a compaction run at once, again and again."""
    path = tempfile.mkdtemp(prefix="store-") + "/store"
    store.upsert(sample_points(spark).where("site = 'none'"), path)

    def write(series, first, n):
        rows = spark.range(first, first + n).selectExpr("'gw-1' AS site", f"'{series}' AS series", "'x' AS name", "timestamp_seconds(1704067200 + id * 60) AS ts", "double(id) AS value")
        store.upsert(rows, path)

    with ThreadPoolExecutor(3) as pool:
        for turn in range(5):
            for job in [pool.submit(write, "TH1_raw", turn * 40_000, 40_000), pool.submit(write, "W1_raw", turn * 10, 10), pool.submit(store.compact, spark, path)]:
                job.result()
    got = store.read_store(spark, path).groupBy("series").agg(F.count("*"), F.sum("value")).collect()
    assert sorted(map(tuple, got)) == [("TH1_raw", 200_000, sum(range(200_000))), ("W1_raw", 50, sum(range(50)))]


def test_a_read_of_one_series_and_week_opens_only_its_files(spark):
    path = tempfile.mkdtemp(prefix="store-") + "/store"
    pts = sample_points(spark)
    store.upsert(pts, path)
    store.upsert(pts, path)
    for file in glob.glob(f"{path}/data/*/*/*/*.parquet"):
        if "series=TH1_raw/month=2024-01" not in file:
            with open(file, "w") as other:
                other.write("not a Parquet file")
    got = store.read_store(spark, path, ("TH1_raw",), T0, T0 + timedelta(days=7)).collect()
    assert [tuple(r) for r in got] == [("gw-1", "TH1_raw", "TH1", T0, 21.0)]
    with pytest.raises(Exception, match="(?i)checksum|not a parquet"):
        store.read_store(spark, path).collect()


def test_hourly_summaries_take_one_shuffle_from_the_stored_versions(spark):
    rows = store.as_store_rows(sample_points(spark)).withColumn("start", F.date_trunc("hour", "ts"))
    hours = summaries.of_hours(summaries.latest_in_hours(rows.repartition(*summaries.HOUR)))
    plan = hours._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1
    found = {(r["site"], r["series"]): (r["points"], r["filled"], r["total"], r["last_value"]) for r in hours.collect()}
    assert found == {("gw-1", "TH1_raw"): (1, 1, 21.0, 21.0), ("gw-1", "W1_raw"): (1, 0, None, None), ("gw-2", "TH1_raw"): (1, 1, 30.0, 30.0)}
