"""When gateways were offline, what they delivered afterwards, and how much time has no data at all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Two reporting intervals without a message are an outage.
SILENCE_US = 30 * 60 * 1_000_000
QUARTER_US = 15 * 60 * 1_000_000
DAY_US = 86_400_000_000


def silences(arrivals: DataFrame) -> DataFrame:
    """(site, down_at, up_at) for every time of more than 30 minutes between successive arrivals (site, arrival) of a site.

    Arrivals are first reduced to the earliest and latest of each half hour, within which no outage fits. So the window
    over a site sees at most 48 rows for a day, however busy the site is.
    """
    half = F.floor(F.unix_micros("arrival") / SILENCE_US).alias("_half")
    reduced = arrivals.groupBy("site", half).agg(F.min("arrival").alias("_first"), F.max("arrival").alias("down_at"))
    following = F.lead("_first").over(Window.partitionBy("site").orderBy("_half"))
    long = F.unix_micros("up_at") - F.unix_micros("down_at") > SILENCE_US
    return reduced.withColumn("up_at", following).where(long).select("site", "down_at", "up_at")


def _days(first: Column, last: Column) -> Column:
    """The days, as numbers, from one time in microseconds to another."""
    return F.explode(F.sequence(F.floor(first / DAY_US), F.floor(last / DAY_US)))


def outage_report(arrivals: DataFrame, readings: DataFrame) -> DataFrame:
    """Every outage with ``recovered``, the readings of that time that came afterwards, and ``lost``, its quarter hours without any reading.

    ``readings`` are reduced to one row for each sensor and time, and meet only the outages of their day.
    """
    outages = silences(arrivals)
    down, up = F.unix_micros("down_at"), F.unix_micros("up_at")
    by_day = outages.select("*", _days(down, up).alias("_day"))
    stamps = readings.groupBy("site", "m_name", F.unix_micros("m_timestamp").alias("_at")).agg(F.max("arrival").alias("_latest"))
    inside = by_day.join(stamps.withColumn("_day", F.floor(F.col("_at") / DAY_US)), ["site", "_day"])
    quarter = F.floor(F.col("_at") / QUARTER_US)
    whole = (quarter * QUARTER_US >= down) & ((quarter + 1) * QUARTER_US <= up)
    came_late = (F.col("_latest") >= F.col("up_at")) & (F.col("_at") > down) & (F.col("_at") < up - QUARTER_US)
    key = ["site", "down_at"]
    found = inside.where(whole | came_late).groupBy(*key).agg(
        F.count_if(came_late).alias("recovered"), F.count_distinct(F.when(whole, quarter)).alias("_filled")
    )
    quarters = F.greatest(F.floor(up / QUARTER_US) - F.ceil(down / QUARTER_US), F.lit(0))
    return outages.join(found, key, "left").select(
        *key, "up_at", F.coalesce("recovered", F.lit(0)).alias("recovered"), (quarters - F.coalesce("_filled", F.lit(0))).cast("bigint").alias("lost")
    )
