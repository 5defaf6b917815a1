"""Structured Streaming jobs.

The main stream job reads the input topic and fans out into two branches,
each its own streaming query with its own checkpoint:

* the raw branch keeps every registered reading in the series store, merging
  each micro-batch by arrival order, with no watermark, so late readings are
  stored and a replayed batch changes nothing;
* the daily branch tracks a zero-delay event-time watermark shared by all
  sensors, rolls every site and sensor up in one-day tumbling windows, emits
  each window once when the watermark passes its end, and keeps the aggregate
  and balance series of the touched sites current.

The balance branch keeps every site's balance right for closed days without
dropping anything: readings that come after their day has closed correct it
and the days after it.

The late channel is filed continuously into the two late series, again
without a watermark. Sources are Kafka topics (:func:`sensorlake.sources.tables.topic_stream`)
or folders of topic dumps (:func:`topic_files`); every sink writes through
``foreachBatch`` with idempotent upserts, so restarting on the same checkpoint
resumes from the last committed batch and a batch replayed after a failure
between writing and committing leaves the same store.

Sensor filters run inside the batch sinks, never between the watermark and
the aggregate: Spark would push such a filter below the watermark, and the
other sensors would then no longer move event time forward.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorlake import registry
from sensorlake.functions.timefmt import day_start
from sensorlake.operators import balance as bal
from sensorlake.operators import routing
from sensorlake.operators.rollup import daily_rollup, finish_partials
from sensorlake.operators.versions import latest_versions
from sensorlake.plans import common
from sensorlake.session import use_utc
from sensorlake.sources import messages as msg
from sensorlake.sources import publish, store, tables

DAY_WINDOW = "1 day"
DAILY_STATE_SCHEMA = (
    "site STRING, m_name STRING, day TIMESTAMP, the_timestamp TIMESTAMP, window_daily_values DOUBLE, n BIGINT, "
    "batch_id INT"
)


def topic_files(
    spark: SparkSession,
    folder: str,
    schema,
    pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A folder of topic dump files as a streaming DataFrame with the message columns."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def _batch_quarantine(parsed: DataFrame, root: str, batch_id: int) -> None:
    bad = parsed.where(F.col("is_corrupt")).select("topic", "partition", "offset", "raw", "reason")
    bad.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("batch_id").parquet(f"{root}/quarantine")


def raw_batch(
    spark: SparkSession, batch: DataFrame, root: str, batch_id: int, store_path: str | None = None, compact_every: int | None = None
) -> None:
    """One micro-batch of the raw branch: quarantine bad messages, upsert registered readings.

    The batch is parsed once and kept for the two writes that use it. After every ``compact_every`` batches, the
    small files that they left in the store are merged.
    """
    store_path = store_path or f"{root}/store"
    parsed = msg.parse_readings(tables.spread_records(batch)).persist()
    try:
        _batch_quarantine(parsed, root, batch_id)
        # Copies of a record are versions of one point, which the store reduces anyway.
        good = parsed.where(~F.col("is_corrupt") & F.col("site").isNotNull())
        store.upsert(routing.raw_series(good), store_path)
    finally:
        parsed.unpersist()
    if compact_every and (batch_id + 1) % compact_every == 0:
        store.compact(spark, store_path)


def late_batch(spark: SparkSession, batch: DataFrame, root: str, batch_id: int, store_path: str | None = None) -> None:
    """One micro-batch of the late channel: quarantine bad messages, file and upsert the late readings."""
    parsed = msg.parse_readings(tables.spread_records(batch)).persist()
    try:
        _batch_quarantine(parsed, f"{root}/late", batch_id)
        store.upsert(routing.late_series(msg.readings_of(parsed)), store_path or f"{root}/store")
    finally:
        parsed.unpersist()


def watermarked(readings: DataFrame, delay: str = "0 seconds") -> DataFrame:
    """Readings with their day's ``window``, under an event-time watermark shared by all sensors; copies of a record dropped.

    The window carries the watermark, so a reading counts until its day is closed, however late it is
    within the day. ``m_timestamp`` becomes a plain time, as a stream has one event-time column.
    """
    timed = readings.withWatermark("m_timestamp", delay).withColumn("window", F.window("m_timestamp", DAY_WINDOW))
    plain = timed.withColumn("m_timestamp", F.timestamp_micros(F.unix_micros("m_timestamp")))
    return plain.dropDuplicates(["window", *msg.RECORD_KEY])


def daily_windows(readings: DataFrame, delay: str = "0 seconds") -> DataFrame:
    """One-day tumbling windows per site and sensor, with mergeable partial state per window.

    Append mode emits each window once, when the watermark passes its end.
    All names are aggregated; sinks pick the registered ones.
    """
    w = watermarked(readings, delay)
    grouped = w.groupBy("window", "site", "m_name").agg(
        F.count("m_value").alias("n"),
        F.sum("m_value").alias("total"),
        F.max("m_value").alias("highest"),
        F.max("m_timestamp").alias("the_timestamp"),
    )
    return grouped.select(
        "site", "m_name", F.col("window.start").alias("day"), "n", "total", "highest", "the_timestamp"
    )


def stream_readings(messages: DataFrame) -> DataFrame:
    """Good readings of known sites from a message stream (no deduplication: that needs the watermark)."""
    parsed = msg.parse_readings(messages)
    return parsed.where(~F.col("is_corrupt") & F.col("site").isNotNull()).select(
        "topic", "partition", "offset", "site", "m_name", "m_value", "m_timestamp", "arrival"
    )


def daily_batch(spark: SparkSession, windows: DataFrame, root: str, batch_id: int) -> None:
    """One micro-batch of closed daily windows: keep them, then refresh the touched sites' aggregates and balance.

    Closed windows are final, so the daily table is their union. It is
    written per batch id (a replay overwrites its own batch), then the
    balance of each touched site is recomputed over its daily rows, which are
    one per sensor and day, and both kinds of series are upserted from the
    first day on that the batch has closed. A batch that closes no day changes nothing there.
    """
    registered = windows.where(F.col("m_name").isin(list(registry.SENSORS)) & (F.col("n") > 0))
    daily_rows = finish_partials(registered, keep=("n",))
    daily_rows.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("batch_id").parquet(f"{root}/daily")
    state = read_daily_state(spark, root)
    closed = state.where(F.col("batch_id") == batch_id)
    if closed.isEmpty():
        return
    changed = common.first_days(closed)
    store.upsert(common.refreshed_points(state.drop("batch_id", "n"), changed), f"{root}/store", merged=True)


def read_daily_state(spark: SparkSession, root: str) -> DataFrame:
    """Daily rows the stream has emitted so far, with the batch that emitted them."""
    return spark.read.schema(DAILY_STATE_SCHEMA).parquet(f"{root}/daily")


def publish_batch(spark: SparkSession, batch: DataFrame, root: str, topics: str, topic: str, batch_id: int) -> None:
    """One micro-batch published as raw messages: bad ones are set aside, and no record is published twice.

    A record may be delivered again in a later batch, so the keys of published records are kept.
    """
    parsed = msg.parse_readings(tables.spread_records(batch)).persist()
    try:
        _batch_quarantine(parsed, root, batch_id)
        good = parsed.where(~F.col("is_corrupt"))
        keys = good.select(*msg.RECORD_KEY)
        _write_batch(keys, f"{root}/published", batch_id)
        new = msg.distinct_records(good)
        if batch_id > 0:
            published = spark.read.schema(keys.withColumn("batch_id", F.lit(batch_id)).schema).parquet(f"{root}/published")
            new = new.join(published.where(F.col("batch_id") < batch_id), list(msg.RECORD_KEY), "left_anti")
        publish.append_to_topic(msg.raw_messages(new), topics, topic, batch_id)
    finally:
        parsed.unpersist()


READING_COLUMNS = (*msg.RECORD_KEY, "site", "m_name", "m_value", "m_timestamp")
BALANCE_SCHEMA = (
    "site STRING, day TIMESTAMP, "
    + ", ".join(f"{s} DOUBLE" for s in (*registry.BALANCE_SENSORS, *registry.BALANCE_SERIES))
    + ", complete BOOLEAN, batch_id INT"
)


def _write_batch(rows: DataFrame, path: str, batch_id: int, *partition_by: str) -> None:
    """Write a batch's rows to a table partitioned by batch; a replayed batch replaces its own."""
    rows.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "batch_id", *partition_by
    ).parquet(path)


def balance_batch(spark: SparkSession, batch: DataFrame, root: str, batch_id: int) -> None:
    """One micro-batch of the balance branch: no reading is dropped, however late it is.

    The readings are kept by day, so that a record delivered again in a later batch still counts once. The site-days that the batch
    touches are rolled up anew from all their readings, and the balance of each touched site from its first such day on.
    """
    parsed = msg.parse_readings(tables.spread_records(batch)).persist()
    try:
        _batch_quarantine(parsed, root, batch_id)
        # Every good message moves the clock, also one of an unknown site or sensor.
        _write_batch(parsed.agg(F.max("m_timestamp").alias("latest")), f"{root}/clock", batch_id)
        counted = msg.readings_of(parsed, names=registry.SENSORS).where(F.col("m_value").isNotNull())
        by_day = counted.select(*READING_COLUMNS, F.date_format("m_timestamp", "yyyy-MM-dd").alias("on"))
        _write_batch(by_day.hint("rebalance", "on"), f"{root}/readings", batch_id, "on")
    finally:
        parsed.unpersist()
    readings = spark.read.schema(by_day.withColumn("batch_id", F.lit(batch_id)).schema).parquet(f"{root}/readings")
    touched = readings.where(F.col("batch_id") == batch_id).select("site", "on").distinct()
    # At most one entry for each calendar day; it leaves out the folders of all other days.
    days = [row["on"] for row in touched.select("on").distinct().collect()]
    again = msg.distinct_records(readings.where(F.col("on").isin(days)).join(touched, ["site", "on"], "left_semi"))
    _write_batch(daily_rollup(again), f"{root}/daily", batch_id)
    daily = spark.read.schema(DAILY_STATE_SCHEMA).parquet(f"{root}/daily").drop("n")
    changed = common.first_days(daily.where(F.col("batch_id") == batch_id))
    state = latest_versions(
        daily.join(changed, "site", "left_semi"), ("site", "m_name", "day"), ("batch_id",), ("the_timestamp", "window_daily_values")
    )
    balance = bal.balance(bal.align(state)).join(changed, "site").where(F.col("day") >= F.col("first")).drop("first")
    _write_batch(balance, f"{root}/balance", batch_id)


def closed_balance(spark: SparkSession, root: str) -> DataFrame:
    """Aligned values and balance of every site on the days that the balance branch has seen the end of."""
    latest = spark.read.schema("latest TIMESTAMP, batch_id INT").parquet(f"{root}/clock").agg(F.max("latest")).first()[0]
    rows = spark.read.schema(BALANCE_SCHEMA).parquet(f"{root}/balance")
    columns = tuple(c for c in rows.columns if c not in ("site", "day", "batch_id"))
    closed = rows.where(F.col("day") < day_start(F.lit(latest).cast("timestamp")))
    return latest_versions(closed, ("site", "day"), ("batch_id",), columns).drop("batch_id")


def _trigger(writer, available_now: bool, processing_time: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer


def start_raw_branch(
    spark: SparkSession,
    messages: DataFrame,
    root: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    store_path: str | None = None,
    compact_every: int | None = None,
) -> StreamingQuery:
    """Start the raw branch: every micro-batch merged into the store (``root/store`` by default) by arrival order."""
    use_utc(spark)
    writer = messages.writeStream.foreachBatch(
        lambda df, bid: raw_batch(spark, df, root, bid, store_path, compact_every)
    ).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, processing_time).start()


def start_daily_branch(
    spark: SparkSession,
    messages: DataFrame,
    root: str,
    checkpoint: str,
    delay: str = "0 seconds",
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the daily branch: watermark, one-day windows in append mode, aggregates and balance upserted."""
    return start_daily_rollup(spark, stream_readings(messages), root, checkpoint, delay, available_now, processing_time)


def start_daily_rollup(
    spark: SparkSession,
    readings: DataFrame,
    root: str,
    checkpoint: str,
    delay: str = "0 seconds",
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """The daily branch over a stream of readings that :func:`stream_readings` has parsed before."""
    use_utc(spark)
    windows = daily_windows(readings, delay)
    writer = (
        windows.writeStream.outputMode("append")
        .foreachBatch(lambda df, bid: daily_batch(spark, df, root, bid))
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now, processing_time).start()


def start_late_branch(
    spark: SparkSession,
    late_messages: DataFrame,
    root: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    store_path: str | None = None,
) -> StreamingQuery:
    """Start the late channel: every micro-batch filed into the late series, with no watermark."""
    use_utc(spark)
    writer = late_messages.writeStream.foreachBatch(lambda df, bid: late_batch(spark, df, root, bid, store_path)).option(
        "checkpointLocation", checkpoint
    )
    return _trigger(writer, available_now, processing_time).start()


def start_publishing(spark: SparkSession, messages: DataFrame, root: str, topics: str, topic: str) -> StreamingQuery:
    """Start publishing the raw pass-through of a stream to a topic below ``topics``, up to what is there now."""
    use_utc(spark)
    writer = messages.writeStream.foreachBatch(lambda df, bid: publish_batch(spark, df, root, topics, topic, bid))
    return _trigger(writer.option("checkpointLocation", f"{root}/checkpoint"), True, None).start()


def start_balance_branch(
    spark: SparkSession,
    messages: DataFrame,
    root: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the balance branch: read its result with :func:`closed_balance`."""
    use_utc(spark)
    writer = messages.writeStream.foreachBatch(lambda df, bid: balance_batch(spark, df, root, bid)).option(
        "checkpointLocation", checkpoint
    )
    return _trigger(writer, available_now, processing_time).start()


def start_sensor_stream_job(
    spark: SparkSession,
    messages: DataFrame,
    root: str,
    delay: str = "0 seconds",
    available_now: bool = True,
    processing_time: str | None = None,
) -> list[StreamingQuery]:
    """The main stream job: raw and daily branches from one source, one checkpoint per branch under ``root``."""
    raw = start_raw_branch(spark, messages, root, f"{root}/checkpoints/raw", available_now, processing_time)
    daily = start_daily_branch(
        spark, messages, root, f"{root}/checkpoints/daily", delay, available_now, processing_time
    )
    return [raw, daily]


def run_to_end(queries: list[StreamingQuery]) -> None:
    """Wait for queries started with an available-now trigger; re-raise the first failure."""
    for q in queries:
        q.awaitTermination()
    for q in queries:
        if q.exception() is not None:
            raise q.exception()
