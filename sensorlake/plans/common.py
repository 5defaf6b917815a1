"""Building blocks shared by the jobs: readings, daily rows, balance and the series store as DataFrames.

Every builder takes DataFrames and returns a lazy DataFrame; jobs decide what
to write. When one plan uses a builder's result twice (the series store uses
the readings for both raw points and daily rows), both uses share the same
logical subtree, so Spark reads and deduplicates the messages once and
reuses that exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake import registry
from sensorlake.operators import balance as bal
from sensorlake.operators import routing
from sensorlake.operators.versions import latest_versions
from sensorlake.session import use_utc
from sensorlake.sources import messages as msg
from sensorlake.sources import tables

STORE_COLUMNS = ("site", "series", "name", "ts", "value")


def main_messages(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return tables.messages(spark, folder, tables.SENSOR_MESSAGES)


def late_messages(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return tables.messages(spark, folder, tables.LATE_MESSAGES)


def daily_messages(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return tables.messages(spark, folder, tables.DAILY_MESSAGES)


def raw_points(readings: DataFrame) -> DataFrame:
    """Stored raw points: registered readings, one per site, series and time, last arrival winning."""
    return latest_versions(routing.raw_series(readings))


def late_points(late_readings: DataFrame) -> DataFrame:
    """Stored late points: one per site, late series and event time, last arrival winning."""
    return latest_versions(routing.late_series(late_readings))


def kept_daily_rows(daily_msgs: DataFrame) -> DataFrame:
    """Daily rows of an edge feed: per site, sensor and day the row of latest arrival, so replays count once."""
    parsed = msg.parse_daily(daily_msgs).where(~F.col("is_corrupt") & F.col("site").isNotNull())
    parsed = parsed.where(F.col("m_name").isin(list(registry.SENSORS)))
    kept = latest_versions(
        parsed,
        key=("site", "m_name", "day"),
        order=("arrival", "partition", "offset"),
        keep=("the_timestamp", "window_daily_values"),
    )
    return kept.select("site", "m_name", "day", "the_timestamp", "window_daily_values")


def first_days(daily: DataFrame) -> DataFrame:
    """Each site's earliest day in ``daily``: (site, first)."""
    return daily.groupBy("site").agg(F.min("day").alias("first"))


def refreshed_points(daily: DataFrame, changed: DataFrame) -> DataFrame:
    """Aggregate and balance points of changed sites, from each site's first changed day on; earlier days stay as stored.

    ``daily`` holds all daily rows, ``changed`` the output of :func:`first_days` for those that are new.
    """
    rows = daily.join(changed, "site", "left_semi")
    points = routing.daily_series(rows).select(*STORE_COLUMNS).unionByName(
        routing.balance_series(bal.balance_report(rows)).select(*STORE_COLUMNS)
    )
    return points.join(changed, "site").where(F.col("ts") >= F.col("first")).select(*STORE_COLUMNS)
