"""Stream branches over files landing in a folder: they end equal to the batch jobs, also across a restart."""

from __future__ import annotations

import json
import pathlib
import random
import tempfile
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from sensorlake.operators import balance, closing, routing
from sensorlake.operators.rollup import daily_rollup
from sensorlake.operators.versions import latest_versions
from sensorlake.plans import streams
from sensorlake.sources import messages as msg
from sensorlake.sources import commits, store
from sensorlake.streaming import jobs, replay

SCHEMA = "key STRING, value STRING, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, timestamp_type INT"
T0 = datetime(2024, 1, 1)


def made_up_messages():
    """Made-up readings of two sites over three days, with a correction, a copy and a corrupt message."""
    rows = []
    offset = 0
    for day in range(3):
        for hour in range(0, 24, 6):
            for site in ("gw-a", "gw-b"):
                for name, value in (("TH1", 20.0 + hour), ("W1", 0.5), ("Etot", 1000.0 * (day + 1))):
                    ts = T0 + timedelta(days=day, hours=hour)
                    offset += 1
                    value_text = f'{{"m_name": "{name}", "m_value": {value}, "m_timestamp": "{ts:%Y-%m-%d %H:%M:%S}"}}'
                    rows.append((site, value_text, "input", 0, offset, ts + timedelta(seconds=1), 0))
    correction = list(rows[3])
    correction[1] = correction[1].replace("20.0", "25.0")
    correction[4] = 10_000
    correction[5] = correction[5] + timedelta(hours=1)
    rows.append(tuple(correction))
    rows.append(rows[5])
    rows.append(("gw-a", '{"m_name": "TH1", "m_value": 1', "input", 0, 10_001, T0, 0))
    return rows


def land(spark, rows, folder):
    spark.createDataFrame(rows, SCHEMA).write.mode("append").parquet(folder)


def test_raw_branch_equals_batch_across_restart_and_replay(spark):
    rows = made_up_messages()
    root = tempfile.mkdtemp(prefix="stream-")
    landing = f"{root}/landing"
    half = len(rows) // 2
    land(spark, rows[:half], landing)
    source = jobs.topic_files(spark, landing, spark.createDataFrame([], SCHEMA).schema)
    jobs.run_to_end([jobs.start_raw_branch(spark, source, root, f"{root}/ck")])
    land(spark, rows[half:], landing)
    jobs.run_to_end([jobs.start_raw_branch(spark, source, root, f"{root}/ck")])
    # A replayed batch is merged again: the store must not change.
    jobs.raw_batch(spark, spark.createDataFrame(rows[:half], SCHEMA), root, 0)
    batch = latest_versions(routing.raw_series(msg.readings(spark.createDataFrame(rows, SCHEMA))))
    expected = sorted(map(tuple, batch.select("site", "series", "name", "ts", "value").collect()), key=repr)
    got = sorted(map(tuple, store.read_store(spark, f"{root}/store").collect()), key=repr)
    assert got == expected
    assert spark.read.parquet(f"{root}/quarantine").count() == 1


def test_daily_branch_emits_closed_days_like_batch(spark):
    rows = made_up_messages()
    root = tempfile.mkdtemp(prefix="stream-")
    land(spark, rows, f"{root}/landing")
    source = jobs.topic_files(spark, f"{root}/landing", spark.createDataFrame([], SCHEMA).schema)
    jobs.run_to_end([jobs.start_daily_branch(spark, source, root, f"{root}/ck")])
    streamed = jobs.read_daily_state(spark, root).select("site", "m_name", "day", "the_timestamp", "window_daily_values")
    batch = daily_rollup(msg.readings(spark.createDataFrame(rows, SCHEMA)))
    last_day = T0 + timedelta(days=2)
    expected = sorted(map(tuple, batch.where(batch.day < last_day).collect()), key=repr)
    assert sorted(map(tuple, streamed.collect()), key=repr) == expected
    balance = store.read_store(spark, f"{root}/store").where("series = 'Etot_DailyDiff'").orderBy("site", "ts")
    assert [r["value"] for r in balance.collect()] == [1000.0, 1000.0, 1000.0, 1000.0]


def test_readings_of_an_open_day_count_in_any_order(spark):
    """Made-up readings of one day land one by one, out of order; a copy of one comes in a later batch."""
    root = tempfile.mkdtemp(prefix="stream-")
    times = [(5, T0.replace(hour=20)), (1, T0.replace(hour=3)), (9, T0.replace(hour=12)), (1, T0.replace(hour=3)), (7, T0 + timedelta(days=2)), (8, T0 + timedelta(days=3))]
    for value, ts in times:
        text = f'{{"m_name": "W1", "m_value": {value}, "m_timestamp": "{ts:%Y-%m-%d %H:%M:%S}"}}'
        land(spark, [("gw-a", text, "input", 0, value, ts, 0)], f"{root}/landing")
        source = jobs.topic_files(spark, f"{root}/landing", spark.createDataFrame([], SCHEMA).schema)
        jobs.run_to_end([jobs.start_daily_branch(spark, source, root, f"{root}/ck")])
    first = jobs.read_daily_state(spark, root).where(F.col("day") == T0).select("window_daily_values").collect()
    assert [r[0] for r in first] == [15.0]


def as_rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("seed, batches", [(0, 1), (1, 4), (2, 6)])
def test_balance_branch_equals_batch_on_closed_days(spark, seed, batches):
    """Made-up messages reach the stream in any order and batching, each start going on from the last; a batch is also replayed."""
    rows = made_up_messages()
    # A stranger's message closes the last day; a copy of a record may come in another batch.
    rows += [(None, '{"m_name": "other", "m_timestamp": "2024-01-04 00:00:00"}', "input", 0, 10_002, T0, 0), rows[7], rows[40]]
    random.Random(seed).shuffle(rows)
    root = tempfile.mkdtemp(prefix="balance-")
    for i in range(batches):
        land(spark, rows[i::batches], f"{root}/landing")
        source = jobs.topic_files(spark, f"{root}/landing", spark.createDataFrame([], SCHEMA).schema)
        jobs.run_to_end([jobs.start_balance_branch(spark, source, root, f"{root}/ck")])
    jobs.balance_batch(spark, spark.createDataFrame(rows[batches - 1 :: batches], SCHEMA), root, batches - 1)
    report = balance.balance_report(daily_rollup(msg.readings(spark.createDataFrame(rows, SCHEMA))))
    got = jobs.closed_balance(spark, root).select(report.columns)
    assert as_rows(got) == as_rows(report) and got.count() == 6


def test_balance_branch_hides_open_days(spark):
    rows = made_up_messages()
    root = tempfile.mkdtemp(prefix="balance-")
    jobs.balance_batch(spark, spark.createDataFrame(rows, SCHEMA), root, 0)
    assert {r["day"] for r in jobs.closed_balance(spark, root).collect()} == {T0, T0 + timedelta(days=1)}


def test_lost_commit_replays_the_batch(spark):
    """The commit of the last batch is missing, as if the query had stopped between writing and committing."""
    rows = made_up_messages()
    root = tempfile.mkdtemp(prefix="stream-")
    land(spark, rows, f"{root}/landing")
    source = jobs.topic_files(spark, f"{root}/landing", spark.createDataFrame([], SCHEMA).schema)
    jobs.run_to_end([jobs.start_raw_branch(spark, source, root, f"{root}/ck", compact_every=1)])
    before = as_rows(store.read_store(spark, f"{root}/store"))
    commits = pathlib.Path(root, "ck", "commits")
    last = max((f for f in commits.iterdir() if f.name.isdigit()), key=lambda f: int(f.name))
    last.unlink()
    last.with_name(f".{last.name}.crc").unlink(missing_ok=True)
    jobs.run_to_end([jobs.start_raw_branch(spark, source, root, f"{root}/ck", compact_every=1)])
    assert last.exists() and as_rows(store.read_store(spark, f"{root}/store")) == before


def test_replayed_archive_arrives_in_periods(spark, tmp_path):
    archive = spark.createDataFrame(made_up_messages(), SCHEMA)
    found = list(replay.periods(archive, 1))
    for start, end in found:
        replay.land(archive, str(tmp_path / "landing"), start, end)
    assert len(found) == 3 and as_rows(spark.read.parquet(str(tmp_path / "landing"))) == as_rows(archive)
    assert list(replay.periods(archive.limit(0), 1)) == []


def test_watermark_report_equals_replay_message_by_message(spark):
    """Made-up messages with outages: some readings arrive after a later day has begun elsewhere."""
    draw = random.Random(3)
    rows = []
    for offset in range(400):
        at = T0 + timedelta(minutes=offset * 15)
        stamp = at - timedelta(hours=draw.choice([0, 0, 0, 1, 30]))
        name, site = draw.choice(["TH1", "W1", "other"]), draw.choice(["gw-a", "gw-b", None])
        rows.append((site, f'{{"m_name": "{name}", "m_value": 1, "m_timestamp": "{stamp:%Y-%m-%d %H:%M:%S}"}}', "input", 0, offset, at, 0))
    expected, latest = {}, datetime.min
    for site, text, *_ in rows:
        message = json.loads(text)
        stamp = datetime.fromisoformat(message["m_timestamp"])
        day = stamp.replace(hour=0, minute=0)
        if site and message["m_name"] != "other":
            counts = expected.setdefault((site, message["m_name"], day), [0, 0, 0])
            counts[0] += 1
            counts[1 if latest < day + timedelta(days=1) else 2] += 1
        latest = max(latest, stamp)
    good = msg.good_readings(spark.createDataFrame(draw.sample(rows, len(rows)), SCHEMA))
    readings = good.where("site IS NOT NULL AND m_name != 'other'")
    got = closing.watermark_report(closing.with_closing(readings, closing.closing_times(good)))
    assert {tuple(r[:3]): list(r[3:]) for r in got.collect()} == expected
    assert any(dropped and counted for _, counted, dropped in expected.values())


def test_replayed_topic_loses_readings_only_of_closed_days(spark, tmp_path):
    """A made-up day gets its last reading two weeks late: the weekly replay drops it, and reports nothing for the open day."""
    def message(offset, stamp, at):
        return ("gw-a", f'{{"m_name": "W1", "m_value": 1, "m_timestamp": "{stamp:%Y-%m-%d %H:%M:%S}"}}', "input", 0, offset, at, 0)

    days = [T0 + timedelta(days=d) for d in (0, 8, 16, 24)]
    rows = [message(i, day, day) for i, day in enumerate(days)] + [message(9, T0 + timedelta(hours=5), days[2])]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "sensor_messages.parquet"))
    got = streams.stream_watermark(spark, str(tmp_path)).orderBy("day").collect()
    assert [tuple(r)[2:] for r in got] == [(days[0], 2, 1, 1), (days[1], 1, 1, 0), (days[2], 1, 1, 0)]


def test_replay_parses_the_topic_once(spark, tmp_path, monkeypatch):
    """Made-up messages of five weeks: the weekly stream and the comparison share one parsed copy."""
    rows = [
        ("gw-a", f'{{"m_name": "W1", "m_value": 1, "m_timestamp": "{at:%Y-%m-%d %H:%M:%S}"}}', "input", 0, i, at, 0)
        for i, at in enumerate(T0 + timedelta(days=8 * week) for week in range(5))
    ]
    spark.createDataFrame(rows + rows[:1], SCHEMA).write.parquet(str(tmp_path / "sensor_messages.parquet"))
    parse, calls = msg.parse_readings, []
    monkeypatch.setattr(msg, "parse_readings", lambda messages: calls.append(1) or parse(messages))
    got = streams.stream_watermark(spark, str(tmp_path)).collect()
    assert len(calls) == 1
    assert sorted(tuple(r)[3:] for r in got) == [(1, 1, 0)] * 4


def test_batch_that_closes_no_day_leaves_the_store_alone(spark, tmp_path):
    root = str(tmp_path / "job")
    empty = spark.createDataFrame([], "site STRING, m_name STRING, day TIMESTAMP, n BIGINT, total DOUBLE, highest DOUBLE, the_timestamp TIMESTAMP")
    jobs.daily_batch(spark, empty, root, 0)
    assert jobs.read_daily_state(spark, root).count() == 0
    assert commits.snapshot(spark, f"{root}/store").found == []


def test_publishing_parses_each_message_once_on_either_side(spark, tmp_path, monkeypatch):
    """Made-up readings, one of them delivered twice: parsed when they are published and when the topic is read back."""
    rows = made_up_messages()
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "sensor_messages.parquet"))
    parse, calls = msg.parse_readings, []
    monkeypatch.setattr(msg, "parse_readings", lambda messages: calls.append(1) or parse(messages))
    got = streams.publish_output_topics(spark, str(tmp_path)).groupBy("topic").count().collect()
    assert len(calls) == 2
    # Without the copy and the corrupt message; three sensors of two sites over three days.
    assert {r["topic"]: r["count"] for r in got} == {"output_raw": len(rows) - 2, "output_aggr": 18}
