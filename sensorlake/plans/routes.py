"""Routing and lateness jobs, and the intake quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.operators import outages, reports, routing
from sensorlake.operators.rollup import daily_rollup
from sensorlake.operators.versions import latest_versions
from sensorlake.plans import common
from sensorlake.session import written
from sensorlake.sources import messages as msg


def route_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Registered readings sent to their site's raw series; every version kept."""
    return routing.raw_series(msg.readings(common.main_messages(spark, folder)))


def route_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily rows sent to their site's aggregate series, keyed by midnight, meters left out."""
    daily = daily_rollup(msg.readings(common.main_messages(spark, folder)))
    return routing.daily_series(daily)


def route_late(spark: SparkSession, folder: str) -> DataFrame:
    """Late readings filed as processed or rejected by the label in their name."""
    return routing.late_series(msg.readings(common.late_messages(spark, folder)))


def last_write_wins(spark: SparkSession, folder: str) -> DataFrame:
    """One raw point per site, series and time, the latest arrival winning."""
    return latest_versions(route_raw(spark, folder)).select(*common.STORE_COLUMNS)


def classify_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading of both topics with its measured age and verdict (on_time, processed, rejected)."""
    main = msg.good_readings(common.main_messages(spark, folder))
    late = msg.good_readings(common.late_messages(spark, folder))
    both = main.unionByName(late)
    return routing.classify(both).select(
        "topic", "partition", "offset", "site", "m_name", "m_timestamp", "arrival", "age_us", "verdict"
    )


def arrival_lag_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per site and day: how many main-topic readings arrived on time, late or very late, and the worst age."""
    main = msg.readings(common.main_messages(spark, folder))
    return reports.lag_profile(routing.classify(main))


def late_label_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per site: the late label a reading's name claims against the verdict its measured age gives."""
    labelled = routing.classify(routing.late_series(msg.readings(common.late_messages(spark, folder))), ts_col="ts")
    return reports.label_audit(labelled)


def gateway_outages(spark: SparkSession, folder: str) -> DataFrame:
    """When each gateway was offline, how many readings it delivered afterwards, and how many quarter hours have no data."""
    parsed = msg.parse_readings(common.main_messages(spark, folder)).where(F.col("site").isNotNull())
    seen = written(parsed.select("site", "m_name", "m_timestamp", "arrival", "is_corrupt"), "arrivals")
    return outages.outage_report(seen, seen.where(~F.col("is_corrupt")))


def unknown_sensor_report(spark: SparkSession, folder: str) -> DataFrame:
    """Readings from names outside the registry, per site and name."""
    return reports.unknown_sensors(msg.good_readings(common.main_messages(spark, folder)))


def duplicate_delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated deliveries and conflicting versions of readings per site."""
    return reports.duplicates(msg.parse_readings(common.main_messages(spark, folder)))
