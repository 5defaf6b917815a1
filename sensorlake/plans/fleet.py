"""Jobs over all four feeds of a fleet: streaming sites, edge sites, exporting controllers and the legacy store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake import registry
from sensorlake.functions.timefmt import trimmed_site
from sensorlake.operators import balance, fleet, routing
from sensorlake.operators.rollup import daily_rollup
from sensorlake.plans import balances, common, intake, rollups, store_jobs
from sensorlake.session import run_dir, use_utc, written
from sensorlake.sources import store, tables
from sensorlake.sources.messages import RECORD_KEY


def exported_points(spark: SparkSession, folder: str) -> DataFrame:
    """Points of the controllers' sample frames: every sample, and their daily values."""
    samples = intake.unpivot_frame(spark, folder).select(
        "site", F.concat("m_name", F.lit(registry.RAW_SUFFIX)).alias("series"), F.col("m_name").alias("name"), F.col("m_timestamp").alias("ts"), F.col("m_value").alias("value")
    )
    return samples.unionByName(routing.daily_series(rollups.frame_daily_rollup(spark, folder)).select(*common.STORE_COLUMNS))


def fleet_series_store(spark: SparkSession, folder: str) -> DataFrame:
    """One series store for the whole fleet, whichever feed a site uses; ``feed`` names where each point comes from."""
    feeds = {
        "stream": store_jobs.series_store_backfill(spark, folder),
        "edge": balances.daily_balance_consumer(spark, folder),
        "export": exported_points(spark, folder),
        "legacy": store_jobs.legacy_cells_import(spark, folder),
    }
    # Three of them are read from stores, which keep one point for each time.
    merged = written(fleet.by_precedence(feeds, unique=("stream", "edge", "legacy")), "fleet-points")
    store.upsert(merged.drop("feed"), f"{run_dir(spark, 'fleet')}/store", merged=True)
    return merged


def monthly_consumption_statement(spark: SparkSession, folder: str) -> DataFrame:
    """Each site's monthly energy and water use across the fleet, and how much of it no sub-meter accounts for."""
    return fleet.monthly_consumption(fleet_series_store(spark, folder))


def rebuilt_series(points: DataFrame) -> DataFrame:
    """The aggregate and balance series that a store's raw series should give."""
    raw = points.where(F.col("series").isin([s + registry.RAW_SUFFIX for s in registry.SENSORS]))
    name = F.regexp_replace("series", f"{registry.RAW_SUFFIX}$", "").alias("m_name")
    daily = daily_rollup(raw.select("site", name, F.col("ts").alias("m_timestamp"), F.col("value").alias("m_value")))
    series = routing.daily_series(daily).unionByName(routing.balance_series(balance.balance_report(daily)))
    return series.select(*common.STORE_COLUMNS)


def legacy_balance_repair(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Every daily and balance value of the legacy store against the one that its raw series give.

    The repaired store is written to ``root/store``: rebuilt values replace stored ones, all other points stay.
    """
    root = root or run_dir(spark, "legacy-repair")
    imported = store_jobs.legacy_cells_import(spark, folder)
    rebuilt = written(rebuilt_series(imported), "rebuilt-series")
    for points in (imported, rebuilt):
        store.upsert(points, f"{root}/store", merged=True)
    judged = [s + registry.AGGR_SUFFIX for s in registry.aggr_sensors()] + list(registry.BALANCE_SERIES)
    return fleet.reconcile(imported.where(F.col("series").isin(judged)), rebuilt)


def site_feed_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Silent sites, sites on another feed than registered, and unregistered gateways."""
    use_utc(spark)

    def topic(name: str) -> DataFrame:
        rows = tables.read_table(spark, folder, name)
        return rows.select(trimmed_site(F.col("key")).alias("site"), F.struct(*RECORD_KEY).cast("string").alias("record"), F.col("timestamp").alias("at"))

    frames = tables.read_table(spark, folder, tables.SAMPLE_FRAMES)
    cells = tables.read_table(spark, folder, tables.STORED_CELLS)
    feeds = {
        "stream": topic(tables.SENSOR_MESSAGES),
        "edge": topic(tables.DAILY_MESSAGES),
        "export": frames.select(F.col("site_code").alias("site"), F.lit(None).cast("string").alias("record"), F.col("ts").alias("at")),
        "legacy": cells.select(
            F.substring_index("table_name", ":", 1).alias("site"),
            F.to_json(F.array("table_name", "row_key")).alias("record"),
            F.lit(None).cast("timestamp").alias("at"),
        ),
    }
    sites = tables.read_table(spark, folder, tables.SITES).select(F.col("site_code").alias("site"), F.col("kind").alias("feed"))
    return fleet.audit_feeds(sites, feeds)
