"""Daily rollup jobs: all sensors in one pass, single sensors, late-inclusive, controller frames, gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake import registry
from sensorlake.operators import balance as bal
from sensorlake.operators.rollup import daily_rollup, single_sensor
from sensorlake.plans import common
from sensorlake.sources import frames
from sensorlake.sources import messages as msg
from sensorlake.plans.intake import unpivot_frame


def daily_all_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """Every registered sensor per site and UTC day with its own rule, in one aggregate."""
    r = msg.readings(common.main_messages(spark, folder), names=registry.SENSORS)
    return daily_rollup(r).select("site", "m_name", "day", "the_timestamp", "window_daily_values")


def sensor_daily(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One sensor's daily rows per site; only that sensor's readings are parsed past the filter and shuffled."""
    r = msg.readings(common.main_messages(spark, folder), names=(name,))
    return single_sensor(daily_rollup(r, sensors=(name,)), name)


def daily_avg_th1(spark: SparkSession, folder: str) -> DataFrame:
    """Daily mean temperature of TH1 per site."""
    return sensor_daily(spark, folder, "TH1")


def daily_avg_th2(spark: SparkSession, folder: str) -> DataFrame:
    """Daily mean temperature of TH2 per site."""
    return sensor_daily(spark, folder, "TH2")


def daily_sum_hvac1(spark: SparkSession, folder: str) -> DataFrame:
    """Daily air-conditioning energy of HVAC1 per site."""
    return sensor_daily(spark, folder, "HVAC1")


def daily_sum_hvac2(spark: SparkSession, folder: str) -> DataFrame:
    """Daily air-conditioning energy of HVAC2 per site."""
    return sensor_daily(spark, folder, "HVAC2")


def daily_sum_w1(spark: SparkSession, folder: str) -> DataFrame:
    """Daily water use of sub-meter W1 per site, without the late channel."""
    return sensor_daily(spark, folder, "W1")


def daily_sum_miac1(spark: SparkSession, folder: str) -> DataFrame:
    """Daily appliance energy of MiAC1 per site."""
    return sensor_daily(spark, folder, "MiAC1")


def daily_sum_miac2(spark: SparkSession, folder: str) -> DataFrame:
    """Daily appliance energy of MiAC2 per site."""
    return sensor_daily(spark, folder, "MiAC2")


def daily_sum_mov1(spark: SparkSession, folder: str) -> DataFrame:
    """Daily motion events per site, as a sum of ones."""
    return sensor_daily(spark, folder, "MOV1")


def daily_max_etot(spark: SparkSession, folder: str) -> DataFrame:
    """Highest cumulative energy meter reading per site and day."""
    return sensor_daily(spark, folder, "Etot")


def daily_max_wtot(spark: SparkSession, folder: str) -> DataFrame:
    """Highest cumulative water meter reading per site and day."""
    return sensor_daily(spark, folder, "Wtot")


def late_inclusive_daily_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Daily rollup in which late readings labelled for processing count into W1 of their event day."""
    main = msg.readings(common.main_messages(spark, folder), names=registry.SENSORS)
    late = msg.readings(common.late_messages(spark, folder), names=(registry.LATE_PROCESS_LABEL,))
    late_as_w1 = late.withColumn("m_name", F.lit(registry.LATE_NAME))
    both = main.unionByName(late_as_w1)
    return daily_rollup(both).select("site", "m_name", "day", "the_timestamp", "window_daily_values")


def frame_daily_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Daily rollup of controller sample frames by the same rules as the message feed."""
    r = unpivot_frame(spark, folder)
    return daily_rollup(r, sensors=frames.FRAME_SENSORS).select(
        "site", "m_name", "day", "the_timestamp", "window_daily_values"
    )


def sensor_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Site-days on which a registered sensor was silent, and whether its balance value was carried forward."""
    return bal.gap_report(daily_all_sensors(spark, folder))
