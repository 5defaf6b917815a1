"""The daily consumer: replays and reruns of the same daily messages leave the store unchanged."""

from __future__ import annotations

import tempfile
from datetime import datetime, timedelta

from sensorlake.plans import store_jobs
from sensorlake.plans.balances import consume_daily_feed, daily_balance_consumer
from sensorlake.sources import store

SCHEMA = "key STRING, value STRING, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, timestamp_type INT"
T0 = datetime(2024, 1, 1)


def daily_messages(spark):
    """Made-up daily rows of one edge site over three days, with a replay of the last day and a cut message."""
    rows = []
    offset = 0
    for day in range(3):
        for name, value in (("Etot", 1000.0 * (day + 1)), ("HVAC1", 100.0), ("Wtot", 10.0 * (day + 1)), ("W1", 4.0)):
            offset += 1
            ts = T0 + timedelta(days=day, hours=23, minutes=45)
            text = f'{{"m_name":"{name}","the_timestamp":"{ts:%Y-%m-%d %H:%M:%S}","window_daily_values":{value}}}'
            rows.append(("gw-e", text, "output_aggr", 0, offset, ts + timedelta(minutes=15), 0))
    replay = [(k, v, t, p, o + 100, ts + timedelta(hours=1), tt) for k, v, t, p, o, ts, tt in rows[-4:]]
    rows += replay
    rows.append(("gw-e", '{"m_name":"TH1","the_timestamp":"2024-01-0', "output_aggr", 0, 999, T0, 0))
    return spark.createDataFrame(rows, SCHEMA)


def stored(spark, path):
    return sorted(map(tuple, store.read_store(spark, path).collect()), key=repr)


def test_rerun_and_replay_change_nothing(spark):
    root = tempfile.mkdtemp(prefix="consumer-")
    msgs = daily_messages(spark)
    consume_daily_feed(spark, msgs, f"{root}/store", f"{root}/state", 0)
    once = stored(spark, f"{root}/store")
    consume_daily_feed(spark, msgs, f"{root}/store", f"{root}/state", 0)
    consume_daily_feed(spark, msgs, f"{root}/store", f"{root}/state", 1)
    assert stored(spark, f"{root}/store") == once
    by_series = {(r[1], r[3].day): r[4] for r in once}
    assert by_series[("Etot_DailyDiff", 3)] == 1000.0
    assert by_series[("Etot_AggDayRest", 2)] == 900.0
    assert by_series[("Wtot_AggDayRest", 1)] == 6.0
    assert ("Etot_aggr", 1) not in by_series


def test_consumer_goes_on_where_it_stopped(spark, tmp_path):
    """The first run finds only the cut message, the second two days, the third the rest."""
    topic, root = str(tmp_path / "daily_messages.parquet"), str(tmp_path / "state")
    msgs = daily_messages(spark)
    for part in ("offset = 999", "offset <= 8", "offset > 8 AND offset < 999"):
        msgs.where(part).coalesce(1).write.mode("append").parquet(topic)
        resumed = daily_balance_consumer(spark, str(tmp_path), root).count()
        assert (resumed == 0) == (part == "offset = 999")
    assert stored(spark, f"{root}/store") == sorted(map(tuple, daily_balance_consumer(spark, str(tmp_path)).collect()), key=repr)
    # Read once only: a second reading of the first file would set the cut message aside again.
    assert [(r["offset"], r["raw"][:12]) for r in spark.read.parquet(f"{root}/quarantine").collect()] == [(999, '{"m_name":"T')]


def test_backfill_sets_bad_late_messages_aside(spark, tmp_path):
    """Both messages are made up; the second is cut on purpose."""
    good = ("gw-e", '{"m_name": "TH1", "m_value": 1.5, "m_timestamp": "2024-01-01 00:00:00"}', "late", 0, 1, T0, 0)
    late = spark.createDataFrame([good, ("gw-e", '{"m_name": "TH1"', "late", 0, 2, T0, 0)], SCHEMA)
    store_jobs.backfill(spark, late.where("offset = 1"), late, str(tmp_path))
    assert [r["offset"] for r in spark.read.parquet(f"{tmp_path}/late/quarantine").collect()] == [2]
