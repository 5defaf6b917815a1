"""Series store jobs: backfill, per-branch upserts, incremental merge, consumers and the legacy migration.

The store keeps one point per site, series and time (see
:mod:`sensorlake.sources.store`). Raw and late points are merged by arrival
order, so merging the same messages twice changes nothing. Daily and balance
points are recomputed: a day's aggregate comes from mergeable partial state
(count, sum, maximum, latest time per site, sensor and day) kept beside the
store, so a day whose readings arrive in several runs gets the value over all
of them, and the balance of a touched site is recomputed from its daily rows.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake import registry
from sensorlake.operators import balance as bal
from sensorlake.operators import routing
from sensorlake.operators.rollup import daily_partials, daily_rollup, finish_partials, merge_partials
from sensorlake.operators.versions import latest_versions
from sensorlake.plans import balances, common, streams
from sensorlake.plans.rollups import daily_all_sensors
from sensorlake.session import run_dir, use_utc, written
from sensorlake.sources import cells, store, summaries, tables
from sensorlake.sources import messages as msg
from sensorlake.streaming import jobs

INCREMENT_CUT = datetime(2024, 2, 15, tzinfo=timezone.utc)


def _fresh_store(spark: SparkSession, points: DataFrame, job: str) -> DataFrame:
    path = f"{run_dir(spark, job)}/store"
    store.upsert(points, path)
    return store.read_store(spark, path)


def store_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the raw series of all sites into an empty store and return them."""
    r = msg.readings(common.main_messages(spark, folder), names=registry.SENSORS)
    return _fresh_store(spark, routing.raw_series(r), "store-raw")


def store_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the eight daily aggregate series, keyed by midnight, into an empty store."""
    path = f"{run_dir(spark, 'store-daily')}/store"
    store.upsert(routing.daily_series(daily_all_sensors(spark, folder)), path, merged=True)
    return store.read_store(spark, path)


def store_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the four difference and residual series into an empty store."""
    path = f"{run_dir(spark, 'store-balance')}/store"
    report = bal.balance_report(daily_all_sensors(spark, folder))
    store.upsert(routing.balance_series(report), path, merged=True)
    return store.read_store(spark, path)


def store_late(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert both late series, keyed by event time, into an empty store."""
    late = msg.readings(common.late_messages(spark, folder))
    return _fresh_store(spark, routing.late_series(late), "store-late")


def merge_batch(
    spark: SparkSession,
    main_msgs: DataFrame | None,
    late_msgs: DataFrame | None,
    root: str,
    batch_id: int,
) -> None:
    """Merge one batch of main and late messages into the store and daily state under ``root``.

    ``root/store`` is the series store, ``root/partials`` the daily partial
    state, one partition per batch id: writing a batch id again replaces its
    partials, so a replayed batch is not counted twice. Raw and late points
    are upserted by arrival order; the sites the batch touches get their
    aggregates and balance recomputed from the first touched day on. The main
    messages are parsed once for both.
    """
    use_utc(spark)
    store_path = f"{root}/store"
    partials_path = f"{root}/partials"
    if late_msgs is not None:
        late = msg.readings(late_msgs)
        store.upsert(routing.late_series(late), store_path)
    if main_msgs is None:
        return
    r = written(msg.readings(main_msgs, names=registry.SENSORS), "batch-readings")
    store.upsert(routing.raw_series(r), store_path)
    part = daily_partials(r).withColumn("batch_id", F.lit(batch_id))
    part.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(
        partials_path
    )
    partials = spark.read.parquet(partials_path)
    changed = common.first_days(partials.where(F.col("batch_id") == batch_id))
    daily = finish_partials(merge_partials(partials.join(changed, "site", "left_semi")))
    store.upsert(common.refreshed_points(daily, changed), store_path, merged=True)


def backfill(spark: SparkSession, main_msgs: DataFrame, late_msgs: DataFrame, root: str) -> DataFrame:
    """Build the whole series store under ``root`` from the main and late topics in one batch.

    The main topic is parsed once: one write holds its readings and its corrupt messages, which then go to ``root/quarantine``
    (those of the late topic to ``root/late/quarantine``). The readings are marked on the way, so the raw series needn't look
    for the latest version of each point again. The aggregate and balance series share one table of daily rows.
    """
    use_utc(spark)
    parsed = msg.parse_readings(main_msgs)
    known = F.col("site").isNotNull() & F.col("m_name").isin(list(registry.SENSORS))
    msg.marked_versions(parsed.where(F.col("is_corrupt") | known)).write.mode("overwrite").partitionBy("is_corrupt").parquet(f"{root}/readings")
    taken = spark.read.schema(msg.MARKED_SCHEMA).parquet(f"{root}/readings")
    taken.where("is_corrupt").select("topic", "partition", "offset", "raw", "reason").write.mode("overwrite").parquet(f"{root}/quarantine")
    readings = taken.where("NOT is_corrupt")
    late = msg.parse_readings(late_msgs)
    late.where(F.col("is_corrupt")).select("topic", "partition", "offset", "raw", "reason").write.mode(
        "overwrite"
    ).parquet(f"{root}/late/quarantine")
    daily = written(daily_rollup(readings), "daily-rows")
    points = (
        routing.raw_series(readings.where("latest"))
        .unionByName(common.late_points(msg.readings_of(late)), allowMissingColumns=True)
        .unionByName(routing.daily_series(daily).select(*common.STORE_COLUMNS), allowMissingColumns=True)
        .unionByName(routing.balance_series(bal.balance_report(daily)).select(*common.STORE_COLUMNS), allowMissingColumns=True)
    )
    store.upsert(points, f"{root}/store", merged=True)
    return store.read_store(spark, f"{root}/store")


def series_store_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Build the whole series store for all sites in one batch from the main and late topics."""
    root = run_dir(spark, "backfill")
    return backfill(spark, common.main_messages(spark, folder), common.late_messages(spark, folder), root)


def _incremental_store(spark: SparkSession, folder: str, root: str | None = None, after_run: Callable[[], object] = lambda: None) -> str:
    """Path of a store built from the messages before the cut, with the rest merged into it; ``after_run`` is called after each step."""
    root = root or run_dir(spark, "incremental")
    main = common.main_messages(spark, folder)
    late = common.late_messages(spark, folder)
    cut = F.lit(INCREMENT_CUT)
    merge_batch(spark, main.where(F.col("timestamp") < cut), late.where(F.col("timestamp") < cut), root, 0)
    after_run()
    merge_batch(spark, main.where(F.col("timestamp") >= cut), late.where(F.col("timestamp") >= cut), root, 1)
    after_run()
    return f"{root}/store"


def incremental_series_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Build a store from the messages before the cut, merge the rest, and return the merged store."""
    return store.read_store(spark, _incremental_store(spark, folder))


def store_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """The incrementally built store after its small files were merged: the same points in fewer, sorted files."""
    path = _incremental_store(spark, folder)
    store.compact(spark, path)
    return store.read_store(spark, path)


def series_summary_store(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly, daily and monthly summaries kept up to date while the store is built in two runs."""
    root = run_dir(spark, "summaries")
    path = f"{root}/summaries"
    _incremental_store(spark, folder, root, after_run=lambda: summaries.refresh(spark, f"{root}/store", path))
    return summaries.read_summaries(spark, path).select(*summaries.KEY, *summaries.MEASURES)


def parallel_store_writers(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """A backfill of older messages and the raw, daily and late consumers, all writing to one new store at the same time.

    The raw consumer is stopped and started again while the others go on. Bad messages are set aside below each writer's folder.
    """
    root = root or run_dir(spark, "parallel-writers")
    path = f"{root}/store"
    cut = F.lit(INCREMENT_CUT)

    def history() -> None:
        older = msg.parse_readings(common.main_messages(spark, folder).where(F.col("timestamp") < cut)).persist()
        try:
            older.where("is_corrupt").write.mode("overwrite").parquet(f"{root}/history/quarantine")
            store.upsert(routing.raw_series(msg.readings_of(older, names=registry.SENSORS)), path)
        finally:
            older.unpersist()

    def start_raw():
        newer = streams.topic_stream_of(spark, folder, tables.SENSOR_MESSAGES).where(F.col("timestamp") >= cut)
        return jobs.start_raw_branch(spark, newer, f"{root}/raw", f"{root}/raw/checkpoint", store_path=path)

    with ThreadPoolExecutor(1) as pool:
        backfilled = pool.submit(history)
        raw = start_raw()
        daily = balances.start_daily_feed(spark, streams.topic_stream_of(spark, folder, tables.DAILY_MESSAGES), f"{root}/daily", path)
        late_topic = streams.topic_stream_of(spark, folder, tables.LATE_MESSAGES)
        late = jobs.start_late_branch(spark, late_topic, f"{root}/late", f"{root}/late/checkpoint", store_path=path)
        raw.stop()
        jobs.run_to_end([start_raw(), daily, late])
        backfilled.result()
    return store.read_store(spark, path)


def raw_series_consumer(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The raw consumer: published raw rows kept as per-sensor series; bad messages set aside in ``root/quarantine``.

    With the ``root`` of an earlier run it goes on from the position that run committed.
    """
    return streams.stream_raw_store(spark, folder, root or run_dir(spark, "raw-consumer"))


def late_series_consumer(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The late consumer: the late channel filed into processed and rejected series, however old.

    Bad messages are set aside in ``root/late/quarantine``. It resumes like the raw consumer.
    """
    return streams.stream_late_routing(spark, folder, root or run_dir(spark, "late-consumer"))


def legacy_cells_import(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate the legacy cell export into an empty series store; unreadable times are reported, not stored."""
    use_utc(spark)
    root = run_dir(spark, "legacy-import")
    raw_cells = tables.read_table(spark, folder, tables.STORED_CELLS)
    cells.unreadable_cells(raw_cells).write.mode("overwrite").parquet(f"{root}/unreadable")
    points = cells.from_cells(raw_cells)
    # Two cells of one series that read as the same time: the greater row key wins.
    kept = latest_versions(points, ("site", "series", "ts"), ("row_key",), ("name", "value"))
    store.upsert(kept.select(*common.STORE_COLUMNS), f"{root}/store", merged=True)
    return store.read_store(spark, f"{root}/store")
