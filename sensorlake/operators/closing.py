"""When days close on a stream without delay, and which readings come too late for their day.

All sites and sensors share one clock: a UTC day closes with the first message, of whatever sensor, that is stamped on a later
day. A reading that arrives after that moment is missing from the daily value that the stream publishes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake import registry
from sensorlake.functions.timefmt import day_start
from sensorlake.operators.rollup import rule_value


def closing_times(good: DataFrame) -> DataFrame:
    """(day, closed_at) for every day on which a good message is stamped; ``closed_at`` is NULL while the day is open.

    The first arrival for each day comes from one aggregate over all messages. What closes a day is the earliest of these
    among the later days, a window over one row per calendar day.
    """
    firsts = good.groupBy(day_start(F.col("m_timestamp")).alias("day")).agg(F.min("arrival").alias("_first"))
    later = Window.orderBy("day").rowsBetween(1, Window.unboundedFollowing)
    return firsts.select("day", F.min("_first").over(later).alias("closed_at"))


def with_closing(readings: DataFrame, closings: DataFrame) -> DataFrame:
    """``readings`` with their ``day``, its ``closed_at``, and ``in_time``: whether they arrived before it had closed."""
    timed = readings.withColumn("day", day_start(F.col("m_timestamp"))).join(closings, "day", "left")
    return timed.withColumn("in_time", F.col("closed_at").isNull() | (F.col("arrival") <= F.col("closed_at")))


def watermark_report(timed: DataFrame) -> DataFrame:
    """Per site, sensor and day: how many readings there are, and how many of them the stream counts or drops."""
    counts = timed.groupBy("site", "m_name", "day").agg(
        F.count(F.lit(1)).alias("readings"), F.count_if("in_time").alias("counted")
    )
    return counts.withColumn("dropped", F.col("readings") - F.col("counted"))


def corrections(timed: DataFrame) -> DataFrame:
    """Daily values that were published too early: what was published when the day closed, and what it should be.

    ``timed`` holds the readings of :func:`with_closing`, with ``late`` true for those of the late channel. One row per site, sensor and
    closed day that misses any reading; ``dropped`` and ``late`` count them. One aggregate gives both values.
    """
    early = F.col("in_time") & ~F.col("late")
    in_time = F.when(early, F.col("m_value"))
    sums = timed.where(F.col("closed_at").isNotNull()).groupBy("site", "m_name", "day").agg(
        F.max("m_timestamp").alias("the_timestamp"),
        *[of(value).alias(f"{name}_{which}") for which, value in (("then", in_time), ("now", F.col("m_value"))) for name, of in (("total", F.sum), ("n", F.count), ("highest", F.max))],
        F.count_if(~F.col("in_time") & ~F.col("late")).alias("dropped"),
        F.count_if("late").alias("late"),
    )
    value = {w: rule_value(F.col("m_name"), F.col(f"total_{w}"), F.nullif(F.col(f"n_{w}"), F.lit(0)), F.col(f"highest_{w}"), registry.RULES) for w in ("then", "now")}
    return sums.where(F.col("dropped") + F.col("late") > 0).select(
        "site", "m_name", "day", "the_timestamp", value["then"].alias("published"), value["now"].alias("corrected"), "dropped", "late"
    )
