"""Consumers that stop and go on, and messages written to output topics and read back. All messages are made up."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from sensorlake import session
from sensorlake.plans import store_jobs
from sensorlake.sources import messages as msg
from sensorlake.sources import publish

SCHEMA = "key STRING, value STRING, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, timestamp_type INT"
T0 = datetime(2024, 1, 1)


def message(offset, name="TH1", site="gw-a"):
    at = T0 + timedelta(hours=offset)
    return (site, f'{{"m_name": "{name}", "m_value": {offset}.5, "m_timestamp": "{at:%Y-%m-%d %H:%M:%S}"}}', "t", 0, offset, at, 0)


def add(spark, rows, path):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(str(path))


@pytest.mark.parametrize(
    "table, consumer, aside",
    [("sensor_messages", store_jobs.raw_series_consumer, "quarantine"), ("late_messages", store_jobs.late_series_consumer, "late/quarantine")],
)
def test_consumer_goes_on_where_it_stopped(spark, tmp_path, table, consumer, aside):
    topic, root = tmp_path / f"{table}.parquet", str(tmp_path / "state")
    bad = ("gw-a", '{"m_name": "TH1"', "t", 0, 90, T0, 0)
    add(spark, [message(i) for i in range(4)] + [bad], topic)
    first = consumer(spark, str(tmp_path), root).count()
    add(spark, [message(i) for i in range(3, 9)], topic)
    resumed = sorted(map(tuple, consumer(spark, str(tmp_path), root).collect()))
    assert first == 4 and len(resumed) == 9
    assert resumed == sorted(map(tuple, consumer(spark, str(tmp_path)).collect()))
    # Read once only: a second reading of the first file would set the bad message aside again.
    assert spark.read.parquet(f"{root}/{aside}").count() == 1


def test_messages_written_to_a_topic_read_back(spark, tmp_path):
    add(spark, [message(i, site=s) for i, s in enumerate(["gw-a", "gw-b", "gw-a"])], tmp_path / "in")
    readings = lambda df: msg.parse_readings(df).select("site", "m_name", "m_timestamp", "m_value")
    want = sorted(map(tuple, readings(spark.read.parquet(str(tmp_path / "in"))).collect()))
    publish.write_messages(msg.raw_messages(readings(spark.read.parquet(str(tmp_path / "in")))), "json", path=str(tmp_path / "batch"))
    source = spark.readStream.schema(SCHEMA).parquet(str(tmp_path / "in"))
    for _ in range(2):  # the second start finds nothing new
        publish.start_messages(msg.raw_messages(readings(source)), str(tmp_path / "ck"), "json", path=str(tmp_path / "stream")).awaitTermination()
    for out in ("batch", "stream"):
        back = readings(intake_columns(spark.read.schema("key STRING, value STRING").json(str(tmp_path / out))))
        assert sorted(map(tuple, back.collect())) == want


def intake_columns(published):
    """What a broker adds to each message."""
    return published.selectExpr("key", "value", "'t' AS topic", "0 AS partition", "monotonically_increasing_id() AS offset", "timestamp'2024-01-01' AS timestamp", "0 AS timestamp_type")


def test_cluster_without_a_shared_folder_is_refused():
    class Context:
        master = "spark://somewhere:7077"
        getCheckpointDir = staticmethod(lambda: None)
        getConf = staticmethod(dict)

    class Session:
        sparkContext, conf = Context, {}

    with pytest.raises(ValueError, match="share"):
        session.shared_dir(Session)
