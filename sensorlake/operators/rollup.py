"""Daily rollup: every sensor per site and UTC day, each with its own rule.

One aggregate computes all ten rules at once: it groups by the keys, the
sensor name and the day, keeps sum, count and maximum of the values and the
latest reading time, and picks the sensor's rule afterwards. Spark plans a
partial aggregate before the shuffle, so a busy site or sensor is reduced to
one row per task and day before anything moves, and the ten sensors share one
scan and one shuffle instead of ten.

``the_timestamp`` is the latest reading time of the group, not a window bound.
Days are UTC calendar days ``[00:00, 24:00)``; a day without readings gives no
row. NULL values are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake import registry
from sensorlake.functions.timefmt import day_start

DAILY_COLUMNS = ("m_name", "day", "the_timestamp", "window_daily_values")


def rule_value(name: Column, total: Column, count: Column, highest: Column, rules: dict[str, str]) -> Column:
    """The daily value of a sensor by its rule, from the group's sum, count and maximum."""
    avg_names = [s for s, r in rules.items() if r == "avg"]
    max_names = [s for s, r in rules.items() if r == "max"]
    return (
        F.when(name.isin(avg_names), total / count)
        .when(name.isin(max_names), highest)
        .otherwise(total)
    )


def daily_partials(readings: DataFrame, keys: tuple[str, ...] = ("site",), sensors=registry.SENSORS) -> DataFrame:
    """Mergeable daily state per keys, sensor and day: n, total, highest, the_timestamp.

    Partials of disjoint sets of readings combine by adding n and total and
    taking the greater highest and the_timestamp, which is how incremental and
    streaming runs extend a day that an earlier run started.
    """
    r = readings.where(F.col("m_name").isin(list(sensors)) & F.col("m_value").isNotNull())
    return r.groupBy(*keys, "m_name", day_start(F.col("m_timestamp")).alias("day")).agg(
        F.count("m_value").alias("n"),
        F.sum("m_value").alias("total"),
        F.max("m_value").alias("highest"),
        F.max("m_timestamp").alias("the_timestamp"),
    )


def merge_partials(partials: DataFrame, keys: tuple[str, ...] = ("site",)) -> DataFrame:
    """Combine several partial rows of one keys, sensor and day into one."""
    return partials.groupBy(*keys, "m_name", "day").agg(
        F.sum("n").alias("n"),
        F.sum("total").alias("total"),
        F.max("highest").alias("highest"),
        F.max("the_timestamp").alias("the_timestamp"),
    )


def finish_partials(
    partials: DataFrame,
    keys: tuple[str, ...] = ("site",),
    rules=registry.RULES,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Daily rows from partial state: the sensor's rule applied to its sum, count and maximum."""
    value = rule_value(F.col("m_name"), F.col("total"), F.col("n"), F.col("highest"), rules)
    return partials.select(*keys, "m_name", "day", "the_timestamp", value.alias("window_daily_values"), *keep)


def daily_rollup(
    readings: DataFrame,
    keys: tuple[str, ...] = ("site",),
    sensors=registry.SENSORS,
    rules=registry.RULES,
) -> DataFrame:
    """Daily rows ``(*keys, m_name, day, the_timestamp, window_daily_values)`` of the given sensors.

    Names match exactly; readings of other names are left out.
    """
    r = readings.where(F.col("m_name").isin(list(sensors)) & F.col("m_value").isNotNull())
    grouped = r.groupBy(*keys, "m_name", day_start(F.col("m_timestamp")).alias("day")).agg(
        F.max("m_timestamp").alias("the_timestamp"),
        F.sum("m_value").alias("total"),
        F.count("m_value").alias("n"),
        F.max("m_value").alias("highest"),
    )
    return finish_partials(grouped, keys, rules)


def single_sensor(daily: DataFrame, name: str, keys: tuple[str, ...] = ("site",)) -> DataFrame:
    """One sensor's daily rows without the name column."""
    return daily.where(F.col("m_name") == name).select(*keys, "day", "the_timestamp", "window_daily_values")


def with_day(daily: DataFrame, ts_col: str = "the_timestamp") -> DataFrame:
    """Re-key daily rows from their last reading's time to the UTC midnight that starts its day."""
    return daily.withColumn("day", day_start(F.col(ts_col)))
