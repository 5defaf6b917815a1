"""Balance jobs: aligned days, meter differences, unaccounted energy and water, resets, edge feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorlake import registry
from sensorlake.operators import balance as bal
from sensorlake.operators import reports
from sensorlake.operators.rollup import daily_rollup
from sensorlake.operators.versions import latest_versions
from sensorlake.plans import common, streams
from sensorlake.plans.rollups import daily_all_sensors
from sensorlake.session import run_dir
from sensorlake.sources import messages as msg
from sensorlake.sources import store, tables
from sensorlake.streaming import jobs, replay

ALIGNED_COLUMNS = ("site", "day", *registry.BALANCE_SENSORS, "complete")
REPORT_COLUMNS = ("site", "day", *bal.BALANCE_COLUMNS)


def align_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per site and day, the latest daily value of the seven balance sensors, carried over silent days."""
    return bal.align(daily_all_sensors(spark, folder)).select(*ALIGNED_COLUMNS)


def _report(spark: SparkSession, folder: str) -> DataFrame:
    return bal.balance_report(daily_all_sensors(spark, folder))


def etot_daily_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Daily energy consumption of each site from its cumulative energy meter."""
    return _report(spark, folder).select("site", "day", "Etot_DailyDiff")


def wtot_daily_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Daily water consumption of each site from its cumulative water meter."""
    return _report(spark, folder).select("site", "day", "Wtot_DailyDiff")


def etot_day_rest(spark: SparkSession, folder: str) -> DataFrame:
    """Energy each site used per day that no sub-meter accounts for."""
    return _report(spark, folder).select("site", "day", "Etot_AggDayRest")


def wtot_day_rest(spark: SparkSession, folder: str) -> DataFrame:
    """Water each site used per day that the W1 sub-meter does not account for."""
    return _report(spark, folder).select("site", "day", "Wtot_AggDayRest")


def balance_job(spark: SparkSession, main_messages: DataFrame, out: str) -> DataFrame:
    """From raw messages to the balance: quarantine, daily rollup and balance tables written under ``out``.

    Writing the daily rollup cuts the lineage, so the balance reads a table
    of one row per site, sensor and day instead of re-reading the messages.
    """
    parsed = msg.parse_readings(main_messages)
    parsed.where(F.col("is_corrupt")).select("topic", "partition", "offset", "raw", "reason").write.mode(
        "overwrite"
    ).parquet(f"{out}/quarantine")
    r = msg.distinct_records(
        parsed.where(~F.col("is_corrupt") & F.col("site").isNotNull() & F.col("m_name").isin(list(registry.SENSORS)))
    )
    daily_rollup(r).write.mode("overwrite").parquet(f"{out}/daily")
    daily = spark.read.parquet(f"{out}/daily")
    bal.balance_report(daily).write.mode("overwrite").parquet(f"{out}/balance")
    return spark.read.parquet(f"{out}/balance").select(*REPORT_COLUMNS)


def unaccounted_balance_report(spark: SparkSession, folder: str) -> DataFrame:
    """How much energy and water went unaccounted for at each site each day, from raw messages to balance."""
    return balance_job(spark, common.main_messages(spark, folder), run_dir(spark, "balance"))


def balance_with_initial_meters(spark: SparkSession, folder: str) -> DataFrame:
    """Daily balance whose first meter difference starts from the gateway's recorded initial reading."""
    aligned = bal.align(daily_all_sensors(spark, folder))
    sites = tables.read_table(spark, folder, tables.SITES)
    with_initial = bal.with_initial_meters(aligned, sites)
    out = bal.balance(with_initial, initial={"Etot": "_etot_initial", "Wtot": "_wtot_initial"})
    return out.select(*REPORT_COLUMNS)


def meter_reset_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which a cumulative meter went backwards."""
    return reports.meter_resets(_report(spark, folder))


def daily_balance_from_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Energy and water balance of edge sites that publish daily rows instead of readings."""
    kept = common.kept_daily_rows(common.daily_messages(spark, folder))
    return bal.balance_report(kept).select(*REPORT_COLUMNS)


def consume_daily_feed(spark: SparkSession, daily_msgs: DataFrame, store_path: str, state_path: str, batch_id: int) -> None:
    """One run of the daily consumer: merge a batch of daily messages into the kept-row state and the store.

    The state keeps, per site, sensor and day, the row of latest arrival, so
    a replayed or repeated batch changes nothing. The balance of every site
    the batch touches is recomputed from the site's whole state, whose size
    is one row per sensor and day, and upserted from the first touched day on.
    """
    parsed = msg.parse_daily(daily_msgs).where(~F.col("is_corrupt") & F.col("site").isNotNull())
    parsed = parsed.where(F.col("m_name").isin(list(registry.SENSORS)))
    batch = parsed.select("site", "m_name", "day", "the_timestamp", "window_daily_values", "arrival", "partition", "offset")
    batch = batch.withColumn("batch_id", F.lit(batch_id))
    batch.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(state_path)
    state = spark.read.schema(batch.schema).parquet(state_path)
    changed = common.first_days(state.where(F.col("batch_id") == batch_id))
    site_state = state.join(changed, "site", "left_semi")
    kept = latest_versions(
        site_state, ("site", "m_name", "day"), ("arrival", "partition", "offset"), ("the_timestamp", "window_daily_values")
    ).select("site", "m_name", "day", "the_timestamp", "window_daily_values")
    store.upsert(common.refreshed_points(kept, changed), store_path, merged=True)


def daily_feed_batch(spark: SparkSession, batch: DataFrame, root: str, batch_id: int, store_path: str | None = None) -> None:
    """One micro-batch of the daily topic: set bad messages aside in ``root/quarantine``, merge the others."""
    batch = tables.spread_records(batch).persist()
    try:
        bad = msg.parse_daily(batch).where(F.col("is_corrupt")).select("topic", "partition", "offset", "raw")
        bad.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("batch_id").parquet(f"{root}/quarantine")
        consume_daily_feed(spark, batch, store_path or f"{root}/store", f"{root}/state", batch_id)
    finally:
        batch.unpersist()


def stream_daily_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The daily feed consumed as a stream that stops at the cut and goes on from there: the store rows that it keeps."""
    root = run_dir(spark, "daily-feed")
    messages = common.daily_messages(spark, folder)
    for period in ({"end": streams.RESUME_CUT}, {"start": streams.RESUME_CUT}):
        replay.land(messages, f"{root}/landing", **period)
        source = jobs.topic_files(spark, f"{root}/landing", tables.message_schema(spark, folder, tables.DAILY_MESSAGES))
        jobs.run_to_end([start_daily_feed(spark, source, root)])
    return store.read_store(spark, f"{root}/store")


def start_daily_feed(spark: SparkSession, daily_msgs: DataFrame, root: str, store_path: str | None = None) -> StreamingQuery:
    """Start consuming a stream of daily messages from the position that ``root`` has committed, up to what is there now."""
    writer = daily_msgs.writeStream.foreachBatch(lambda df, bid: daily_feed_batch(spark, df, root, bid, store_path))
    return writer.option("checkpointLocation", f"{root}/checkpoints/daily").trigger(availableNow=True).start()


def daily_balance_consumer(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The daily consumer job run over the daily topic: the store rows it owns (aggregate and balance series).

    Bad messages are set aside in ``root/quarantine``. With the ``root`` of an earlier run it goes on from
    the position that run committed.
    """
    root = root or run_dir(spark, "daily-consumer")
    source = streams.topic_stream_of(spark, folder, tables.DAILY_MESSAGES)
    jobs.run_to_end([start_daily_feed(spark, source, root)])
    return store.read_store(spark, f"{root}/store")
