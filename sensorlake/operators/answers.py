"""How many points a dashboard answer held when it was given, how many it would hold now, and how many have other values.

Readings come late and are corrected, so a series differs from what it was when somebody looked at it. Raw and late points
are compared by the time in which each of their versions was the current one. Daily and balance points are worked out
again from the readings which had arrived by the time of the request.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake import registry
from sensorlake.functions.timefmt import day_start
from sensorlake.operators import balance as bal
from sensorlake.operators import routing
from sensorlake.operators.rollup import daily_partials, finish_partials, merge_partials
from sensorlake.session import written

#: Numbers that are further apart than this share of the larger one differ.
TOLERANCE = 1e-9


def asked_series(requests: DataFrame) -> DataFrame:
    """One row per request and known target: request_id, idx, target, site, asof, start, end; both bounds are NULL for a whole series."""
    bounded = F.col("range_from").isNotNull() & F.col("range_to").isNotNull()
    targets = requests.select(
        "request_id",
        F.posexplode("targets.target").alias("idx", "target"),
        F.col("site_code").alias("site"),
        F.col("received_at").alias("asof"),
        F.when(bounded, F.col("range_from")).alias("start"),
        F.when(bounded, F.col("range_to")).alias("end"),
    )
    return targets.where(F.col("target").isin(list(registry.known_targets())))


def _inside(ts: Column) -> Column:
    return F.col("start").isNull() | ts.between(F.col("start"), F.col("end"))


def _differ(a: Column, b: Column) -> Column:
    apart = F.abs(a - b) > TOLERANCE * F.greatest(F.abs(a), F.abs(b))
    return F.coalesce(apart, a.isNull() != b.isNull())


def versions(points: DataFrame) -> DataFrame:
    """All versions of raw and late points: from ``since`` until before ``until`` (NULL: still) a version was the latest; ``current`` is today's value."""
    newest_first = Window.partitionBy("ts", "series", "site").orderBy(*[F.desc(c) for c in ("arrival", "partition", "offset")])
    so_far = newest_first.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return points.select(
        "site",
        "series",
        "ts",
        "value",
        day_start(F.col("ts")).alias("day"),
        F.col("arrival").alias("since"),
        F.lag("arrival").over(newest_first).alias("until"),
        F.first("value").over(so_far).alias("current"),
    )


def compare_versions(asked: DataFrame, history: DataFrame) -> DataFrame:
    """(request_id, idx, points_then, points_now, changed) in parts to be summed, for raw and late series.

    ``history`` is the output of :func:`versions`. A day that lies wholly in the range, and of which all versions came before the
    request or all came after it, is answered by its number of points. Only the other days' points are looked at.
    """
    last = F.col("until").isNull()
    days = history.groupBy("site", "series", "day").agg(
        F.count_if(last).alias("points"), F.min("since").alias("opened"), F.max("since").alias("settled")
    )
    wanted = asked.withColumnRenamed("target", "series")
    day_end = F.col("day") + F.expr("INTERVAL 1 DAY")
    overlaps = F.col("start").isNull() | ((day_end > F.col("start")) & (F.col("day") <= F.col("end")))
    whole = F.col("start").isNull() | ((F.col("day") >= F.col("start")) & (day_end <= F.col("end")))
    settled = F.col("settled") <= F.col("asof")
    touched = wanted.join(days, ["site", "series"]).where(overlaps).withColumn("simple", whole & (settled | (F.col("opened") > F.col("asof"))))
    simple = touched.where("simple").select(
        "request_id", "idx", F.when(settled, F.col("points")).otherwise(0).alias("points_then"), F.col("points").alias("points_now"), F.lit(0).cast("bigint").alias("changed")
    )
    shown = (F.col("since") <= F.col("asof")) & (last | (F.col("until") > F.col("asof")))
    looked_at = touched.where("not simple").join(history, ["site", "series", "day"]).where(_inside(F.col("ts")))
    return simple.unionByName(
        looked_at.groupBy("request_id", "idx").agg(
            F.count_if(shown).alias("points_then"),
            F.count_if(last).alias("points_now"),
            F.count_if(shown & _differ(F.col("value"), F.col("current"))).alias("changed"),
        )
    )


def daily_as_of(times: DataFrame, readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Daily rows of the distinct (site, asof) in ``times`` from readings that had arrived by then, and daily rows of all readings.

    As on a clock, a time is made up of whole days of arrival, the whole minutes of its last day and the readings of its last minute.
    So no reading is looked at again for each request that follows it. Sums and results are written, as several steps use them.
    """
    minute = lambda ts: F.date_trunc("minute", ts)
    stamped = readings.withColumn("minute", minute(F.col("arrival")))
    minutes = written(daily_partials(stamped, ("site", "minute")).withColumn("arrived", day_start(F.col("minute"))), "sums-by-minute")
    days = written(merge_partials(minutes, ("site", "arrived")), "sums-by-day")
    today = times.withColumn("arrived", day_start(F.col("asof")))
    parts = [
        today.withColumnRenamed("arrived", "today").join(days, "site").where(F.col("arrived") < F.col("today")),
        today.join(minutes, ["site", "arrived"]).where(F.col("minute") < minute(F.col("asof"))),
        daily_partials(times.withColumn("minute", minute(F.col("asof"))).join(stamped, ["site", "minute"]).where(F.col("arrival") <= F.col("asof")), ("site", "asof")),
    ]
    columns = ["site", "asof", "m_name", "day", "n", "total", "highest", "the_timestamp"]
    then = parts[0].select(columns).unionByName(parts[1].select(columns)).unionByName(parts[2].select(columns))
    rows = finish_partials(merge_partials(then, ("site", "asof")), ("site", "asof")), finish_partials(merge_partials(days))
    return written(rows[0], "daily-then"), written(rows[1], "daily-now")


def _day_points(daily: DataFrame) -> DataFrame:
    columns = ["site", "series", "ts", "value"]
    return routing.daily_series(daily).select(columns).unionByName(routing.balance_series(bal.balance_report(daily)).select(columns))


def compare_days(asked: DataFrame, readings: DataFrame) -> DataFrame:
    """(request_id, idx, points_then, points_now, changed) for the daily and balance series."""
    wanted = asked.where(~F.col("target").endswith(registry.RAW_SUFFIX) & ~F.col("target").isin(registry.LATE_PROCESSED, registry.LATE_REJECTED))
    then, now = daily_as_of(wanted.where(F.col("site").isNotNull()).select("site", "asof").distinct(), readings)
    # Each site as it was at one time is balanced like a site of its own.
    before = _day_points(then.withColumn("site", F.struct("site", "asof"))).select("site.site", "site.asof", "series", "ts", F.col("value").alias("shown"), F.lit(True).alias("known"))
    held = wanted.withColumnRenamed("target", "series").join(_day_points(now), ["site", "series"]).where(_inside(F.col("ts")))
    return held.join(before, ["site", "asof", "series", "ts"], "left").groupBy("request_id", "idx").agg(
        F.count("known").alias("points_then"),
        F.count(F.lit(1)).alias("points_now"),
        F.count_if(F.col("known") & _differ(F.col("shown"), F.col("value"))).alias("changed"),
    )


def audit(requests: DataFrame, readings: DataFrame, late_readings: DataFrame) -> DataFrame:
    """One row per request and known target: request_id, idx, target, points_then, points_now, changed; all 0 without points."""
    asked = asked_series(requests)
    history = versions(routing.raw_series(readings).unionByName(routing.late_series(late_readings)))
    parts = compare_versions(asked, history).unionByName(compare_days(asked, readings))
    counts = ["points_then", "points_now", "changed"]
    sums = parts.groupBy("request_id", "idx").agg(*[F.sum(c).alias(c) for c in counts])
    return asked.join(sums, ["request_id", "idx"], "left").select("request_id", "idx", "target", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts])
