"""Routing readings, daily rows and late readings into named series, and classifying lateness.

A series point is ``(site, series, name, ts, value)``. Raw readings go to
``<sensor>_raw``, daily rows to ``<sensor>_aggr`` (keyed by midnight, the two
meters left out), late readings to ``late_processed`` or ``late_rejected`` by
the label in their name. Routing keeps every version of a point; the store's
last-write-wins rule reduces them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake import registry

US_15_MIN = 15 * 60 * 1_000_000
US_2_DAYS = 2 * 86_400 * 1_000_000


def only(readings: DataFrame, *names: str) -> DataFrame:
    """Readings of the named sensors, matched exactly (case and white space matter)."""
    return readings.where(F.col("m_name").isin(list(names)))


def raw_layout(readings: DataFrame, keys: tuple[str, ...] = ("partition", "offset", "site")) -> DataFrame:
    """The raw output layout: name, time, value; every reading kept, however late, repeated or unknown."""
    return readings.select(*keys, "m_name", "m_timestamp", "m_value")


def raw_series(readings: DataFrame) -> DataFrame:
    """Registered readings as points of ``<sensor>_raw``, with the arrival order columns kept."""
    r = readings.where(F.col("m_name").isin(list(registry.SENSORS)))
    return r.select(
        "partition",
        "offset",
        "site",
        F.concat(F.col("m_name"), F.lit(registry.RAW_SUFFIX)).alias("series"),
        F.col("m_name").alias("name"),
        F.col("m_timestamp").alias("ts"),
        F.col("m_value").alias("value"),
        "arrival",
    )


def daily_series(daily: DataFrame) -> DataFrame:
    """Daily rows of the non-meter sensors as points of ``<sensor>_aggr`` keyed by their UTC midnight."""
    d = daily.where(F.col("m_name").isin(list(registry.aggr_sensors())))
    return d.select(
        "site",
        F.concat(F.col("m_name"), F.lit(registry.AGGR_SUFFIX)).alias("series"),
        F.col("m_name").alias("name"),
        F.col("day").alias("ts"),
        F.col("window_daily_values").alias("value"),
    )


def balance_series(report: DataFrame) -> DataFrame:
    """The four balance columns as points of their own series; the series name is also the point's name."""
    stacked = report.select(
        "site",
        "day",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("series"), F.col(c).alias("value")) for c in registry.BALANCE_SERIES])
        ).alias("p"),
    )
    return stacked.select(
        "site",
        F.col("p.series").alias("series"),
        F.col("p.series").alias("name"),
        F.col("day").alias("ts"),
        F.col("p.value").alias("value"),
    )


def late_series(late_readings: DataFrame) -> DataFrame:
    """Late readings filed by label: exactly ``W1_toprocess`` is processed, any other name rejected; all named W1."""
    label = (
        F.when(F.col("m_name") == registry.LATE_PROCESS_LABEL, F.lit(registry.LATE_PROCESSED))
        .otherwise(F.lit(registry.LATE_REJECTED))
    )
    return late_readings.select(
        "partition",
        "offset",
        "site",
        label.alias("series"),
        F.lit(registry.LATE_NAME).alias("name"),
        F.col("m_timestamp").alias("ts"),
        F.col("m_value").alias("value"),
        "arrival",
    )


def classify(df: DataFrame, arrival_col: str = "arrival", ts_col: str = "m_timestamp") -> DataFrame:
    """Add ``age_us`` (arrival minus event time) and a verdict: on_time up to 15 minutes, processed up to 2 days, rejected after."""
    age = F.unix_micros(F.col(arrival_col)) - F.unix_micros(F.col(ts_col))
    verdict = (
        F.when(F.col("age_us") <= US_15_MIN, F.lit("on_time"))
        .when(F.col("age_us") <= US_2_DAYS, F.lit("processed"))
        .when(F.col("age_us").isNotNull(), F.lit("rejected"))
    )
    return df.withColumn("age_us", age).withColumn("verdict", verdict)
