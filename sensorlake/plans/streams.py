"""Streaming jobs over a folder's topic dumps, each run to the end of the available input.

The topics are read in place as file streams, the streaming queries run with an available-now trigger, and the
result is what the sinks wrote. Their checkpoints and stores live in a fresh
folder under the shared checkpoint folder, or in ``root`` where a job takes one:
run again with the same ``root``, it goes on from the last committed position.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake import registry
from sensorlake.operators import closing, routing
from sensorlake.operators.balance import BALANCE_COLUMNS
from sensorlake.operators.rollup import daily_partials, daily_rollup
from sensorlake.plans import common
from sensorlake.session import run_dir, use_utc, written
from sensorlake.sources import messages as msg
from sensorlake.sources import publish, store, tables
from sensorlake.streaming import jobs, replay

#: Where the restart job stops its branches for the first time.
RESUME_CUT = datetime(2024, 2, 15, tzinfo=timezone.utc)
REPLAY_DAYS = 7
OUTPUT_RAW, OUTPUT_DAILY = "output_raw", "output_aggr"


def topic_stream_of(spark: SparkSession, folder: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """One topic dump of a folder as a streaming DataFrame; the dump is a file or a folder that files are added to."""
    use_utc(spark)
    schema = tables.message_schema(spark, folder, table)
    # A stream refuses the plain path of a single file, but takes a pattern that matches only that path.
    stream = jobs.topic_files(spark, f"{folder}/{table}.parque[t]", schema, max_files_per_trigger=max_files_per_trigger)
    return stream.select(*tables.MESSAGE_COLUMNS)


def stream_raw_store(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The raw branch run over the input topic as a stream: the raw series it leaves in the store."""
    root = root or run_dir(spark, "stream-raw")
    q = jobs.start_raw_branch(spark, topic_stream_of(spark, folder, tables.SENSOR_MESSAGES), root, f"{root}/checkpoints/raw")
    jobs.run_to_end([q])
    return store.read_store(spark, f"{root}/store")


def stream_late_routing(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The late channel filed continuously, with no watermark: the late series it leaves in the store."""
    root = root or run_dir(spark, "stream-late")
    q = jobs.start_late_branch(spark, topic_stream_of(spark, folder, tables.LATE_MESSAGES), root, f"{root}/checkpoints/late")
    jobs.run_to_end([q])
    return store.read_store(spark, f"{root}/store")


def _fanout(spark: SparkSession, folder: str, job: str) -> str:
    root = run_dir(spark, job)
    source = topic_stream_of(spark, folder, tables.SENSOR_MESSAGES)
    jobs.run_to_end(jobs.start_sensor_stream_job(spark, source, root))
    return root


def sensor_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """The main stream job: raw pass-through stored, ten daily rollups per site emitted as days close.

    Returns the daily rows the stream emitted: site, m_name, day, the_timestamp, window_daily_values.
    """
    root = _fanout(spark, folder, "stream-job")
    return jobs.read_daily_state(spark, root).select("site", "m_name", "day", "the_timestamp", "window_daily_values")


def stream_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Raw and daily branches from one source, one checkpoint each: the store both branches wrote."""
    root = _fanout(spark, folder, "stream-fanout")
    return store.read_store(spark, f"{root}/store")


def stream_daily_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """One-day tumbling windows per site and sensor on the stream, each emitted once its day has closed."""
    root = run_dir(spark, "stream-daily")
    source = topic_stream_of(spark, folder, tables.SENSOR_MESSAGES)
    q = jobs.start_daily_branch(spark, source, root, f"{root}/checkpoints/daily")
    jobs.run_to_end([q])
    daily = jobs.read_daily_state(spark, root)
    return daily.select("site", "m_name", "day", "the_timestamp", "window_daily_values")


def publish_output_topics(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The raw pass-through published from the stream and the daily rollups in batch, each to its topic, and both topics read back."""
    root = root or run_dir(spark, "publish")
    topics = f"{root}/topics"
    source = topic_stream_of(spark, folder, tables.SENSOR_MESSAGES)
    jobs.run_to_end([jobs.start_publishing(spark, source, root, topics, OUTPUT_RAW)])
    # What was published is read back once, for the daily values and for the result.
    published = msg.parse_readings(spark.read.parquet(topics).where(F.col("topic") == OUTPUT_RAW))
    raw = written(published.select("topic", "site", "m_name", "m_timestamp", "m_value"), "published-readings")
    publish.append_to_topic(msg.daily_messages(daily_rollup(raw.where(F.col("site").isNotNull()))), topics, OUTPUT_DAILY)
    daily = msg.parse_daily(spark.read.parquet(topics).where(F.col("topic") == OUTPUT_DAILY))
    columns = (("m_timestamp", "m_value"), ("the_timestamp", "window_daily_values"))
    back = [t.select("topic", "site", "m_name", F.col(ts).alias("ts"), F.col(value).alias("value")) for t, (ts, value) in zip((raw, daily), columns)]
    return back[0].unionByName(back[1])


def stream_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """What the zero-delay watermark let through when the input topic is replayed week by week.

    One row per site, sensor and day that the stream has closed: ``readings`` there are in the topic, ``counted`` on the stream,
    and ``dropped`` as they came after the day had closed. Days that are still open have lost nothing and give no row.
    """
    use_utc(spark)
    root = run_dir(spark, "stream-watermark")
    messages = common.main_messages(spark, folder)
    starts = [start for start, _ in replay.periods(messages, REPLAY_DAYS)]
    # Parsed and dealt to their periods once, for the stream and for the comparison.
    archive = replay.by_period(jobs.stream_readings(messages), f"{root}/archive", starts, "arrival")
    readings = archive.drop("period")
    for period in range(1, len(starts) + 1):
        replay.land(archive.where(F.col("period") == period).drop("period"), f"{root}/landing")
        source = jobs.topic_files(spark, f"{root}/landing", readings.schema)
        jobs.run_to_end([jobs.start_daily_rollup(spark, source, root, f"{root}/checkpoints/daily")])
    keys = ["site", "m_name", "day"]
    streamed = jobs.read_daily_state(spark, root).select(*keys, F.col("n").alias("counted"))
    # A day is closed for all sites and sensors at once; where none of its readings was counted, the stream has no row.
    closed_before = streamed.agg(F.max("day")).first()[0]
    batch = daily_partials(msg.distinct_records(routing.only(readings, *registry.SENSORS))).select(*keys, F.col("n").alias("readings"))
    joined = batch.where(F.col("day") <= F.lit(closed_before).cast("timestamp")).join(streamed, keys, "left")
    counted = F.coalesce("counted", F.lit(0))
    return joined.select(*keys, "readings", counted.alias("counted"), (F.col("readings") - counted).alias("dropped"))


def stream_watermark_report(spark: SparkSession, folder: str) -> DataFrame:
    """Exactly which readings a stream without delay drops from its daily rollup, per site, sensor and day.

    Messages count one by one in order of arrival, so batches play no part. They are parsed once, into a table without their text.
    """
    parsed = msg.parse_readings(common.main_messages(spark, folder)).where(~F.col("is_corrupt"))
    good = written(parsed.drop("raw", "reason"), "good-messages")
    readings = msg.readings_of(good, names=registry.SENSORS).where(F.col("m_value").isNotNull())
    return closing.watermark_report(closing.with_closing(readings, closing.closing_times(good)))


def daily_value_corrections(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Daily values that the stream published before all readings had come, with the corrected ones.

    Missing are readings dropped by the watermark and late water readings marked for processing. The corrected rows are
    published to the daily output topic below ``root/topics``.
    """
    root = root or run_dir(spark, "corrections")
    parsed = msg.parse_readings(common.main_messages(spark, folder)).where(~F.col("is_corrupt"))
    good = written(parsed.drop("raw", "reason"), "good-messages")
    late = msg.readings(common.late_messages(spark, folder), names=(registry.LATE_PROCESS_LABEL,))
    late = written(late.withColumn("m_name", F.lit(registry.LATE_NAME)), "late-readings")
    # Late readings close no day, but theirs may be one without any other message.
    clock = good.select("m_timestamp", "arrival").unionByName(late.select("m_timestamp", F.lit(None).cast("timestamp").alias("arrival")))
    both = msg.readings_of(good, names=registry.SENSORS).withColumn("late", F.lit(False)).unionByName(late.withColumn("late", F.lit(True)))
    timed = closing.with_closing(both.where(F.col("m_value").isNotNull()), closing.closing_times(clock))
    found = written(closing.corrections(timed), "corrections")
    publish.append_to_topic(msg.daily_messages(found.withColumn("window_daily_values", F.col("corrected"))), f"{root}/topics", OUTPUT_DAILY)
    return found


def _balance_stream(spark: SparkSession, folder: str, root: str | None) -> DataFrame:
    root = root or run_dir(spark, "stream-balance")
    source = topic_stream_of(spark, folder, tables.SENSOR_MESSAGES)
    jobs.run_to_end([jobs.start_balance_branch(spark, source, root, f"{root}/checkpoints/balance")])
    return jobs.closed_balance(spark, root)


def stream_balance(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Alignment, meter differences and rests of every closed day, kept current by the stream across batches and restarts."""
    return _balance_stream(spark, folder, root)


def stream_balance_closed_days(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The balance that the stream keeps, equal to the batch balance on every closed day, however late readings came."""
    return _balance_stream(spark, folder, root).select("site", "day", *BALANCE_COLUMNS)


def stream_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Raw and late branches stopped after the messages before the cut, then started again on the same checkpoints for the others.

    Both branches write to one store at the same time. Returned is the store in the end.
    """
    root = run_dir(spark, "stream-resume")
    branches = (
        (tables.SENSOR_MESSAGES, common.main_messages(spark, folder), jobs.start_raw_branch),
        (tables.LATE_MESSAGES, common.late_messages(spark, folder), jobs.start_late_branch),
    )
    for period in ({"end": RESUME_CUT}, {"start": RESUME_CUT}):
        running = []
        for name, messages, start_branch in branches:
            replay.land(messages, f"{root}/landing/{name}", **period)
            source = jobs.topic_files(spark, f"{root}/landing/{name}", tables.message_schema(spark, folder, name))
            running.append(start_branch(spark, source, root, f"{root}/checkpoints/{name}"))
        jobs.run_to_end(running)
    return store.read_store(spark, f"{root}/store")
