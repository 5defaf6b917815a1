"""Operations over a fleet whose sites use different feeds: merging, consumption statements, reconciling, and auditing the feeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake import registry

POINT = ("site", "series", "ts")


def by_precedence(feeds: dict[str, DataFrame], unique: tuple[str, ...] = ()) -> DataFrame:
    """One row per site, series and time that any feed has, with ``feed``: the first feed in order wins, even with a NULL value.

    Where one feed has several values for a time, the greatest wins. Feeds that have each time only once can be named in ``unique``:
    where such a feed is a site's only one, its points are passed on as they are. All others are merged in one aggregate.
    """
    ranked = {
        name: points.select(*POINT, "name", "value", F.lit(name).alias("feed"), F.lit(-rank).alias("_rank"))
        for rank, (name, points) in enumerate(feeds.items())
    }
    alone, merging = [], list(ranked.values())
    if unique:
        # One row for each site and feed.
        users = reduce(DataFrame.unionByName, [rows.select("site", "feed").distinct() for rows in ranked.values()])
        several = F.broadcast(users.groupBy(F.col("site").alias("_site")).count().where("count > 1"))
        same_site = F.col("site").eqNullSafe(F.col("_site"))
        alone = [ranked[name].join(several, same_site, "left_anti").drop("_rank") for name in unique]
        merging = [rows.join(several, same_site, "left_semi") if name in unique else rows for name, rows in ranked.items()]
    winner = F.max_by(F.struct("name", "value", "feed"), F.struct("_rank", "value")).alias("_w")
    merged = reduce(DataFrame.unionByName, merging).groupBy(*POINT).agg(winner)
    rows = reduce(DataFrame.unionByName, alone, merged.select(*POINT, "_w.name", "_w.value", "_w.feed"))
    return rows.select("site", "series", "name", "ts", "value", "feed")


def monthly_consumption(points: DataFrame) -> DataFrame:
    """Use per site, meter and UTC month from the stored daily differences, and how much of it no sub-meter accounts for.

    A difference is left out if it is NULL or negative (a reset), or if no earlier one of its meter differs from zero: the first
    reading is measured against 0, not against an earlier reading. ``left_out`` counts these days.
    """
    def of(series: dict[str, str], value: str) -> DataFrame:
        meters = F.create_map(*[F.lit(x) for meter, name in series.items() for x in (name, meter)])
        chosen = points.where(F.col("series").isin(list(series.values())))
        return chosen.select("site", meters[F.col("series")].alias("meter"), "ts", F.col("value").alias(value))

    # One row per day: no site's window grows with its readings.
    baseline = F.min(F.when(F.col("diff") != 0, F.col("ts"))).over(Window.partitionBy("site", "meter"))
    kept = F.coalesce((F.col("diff") >= 0) & (F.col("ts") > F.col("_baseline")), F.lit(False))
    days = of(registry.DIFF_SERIES, "diff").withColumn("_baseline", baseline).withColumn("_kept", kept)
    joined = days.join(of(registry.REST_SERIES, "rest"), ["site", "meter", "ts"], "left")
    return joined.groupBy("site", "meter", F.date_trunc("month", "ts").alias("month")).agg(
        F.count_if("_kept").alias("days"),
        F.count_if(~F.col("_kept")).alias("left_out"),
        F.sum(F.when(F.col("_kept"), F.col("diff"))).alias("used"),
        F.sum(F.when(F.col("_kept"), F.col("rest"))).alias("unaccounted"),
    )


def reconcile(stored: DataFrame, rebuilt: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Every point that is stored or rebuilt, with both values and a status.

    ``missing``: not stored; ``orphan``: not rebuilt; ``same``: two numbers that differ by at most ``tolerance`` of the larger one;
    ``changed``: all others.
    """
    left = stored.select(*POINT, F.col("value").alias("stored"), F.lit(True).alias("_stored"))
    right = rebuilt.select(*POINT, F.col("value").alias("rebuilt"), F.lit(True).alias("_rebuilt"))
    close = F.abs(F.col("stored") - F.col("rebuilt")) <= tolerance * F.greatest(F.abs("stored"), F.abs("rebuilt"))
    status = (
        F.when(F.col("_stored").isNull(), "missing").when(F.col("_rebuilt").isNull(), "orphan").when(close, "same").otherwise("changed")
    )
    return left.join(right, list(POINT), "full").select(*POINT, "stored", "rebuilt", status.alias("status"))


def audit_feeds(sites: DataFrame, feeds: dict[str, DataFrame]) -> DataFrame:
    """Expected against actual feeds, one row per site and feed where the site is expected or has data.

    ``sites`` has ``site`` and ``feed``, the feed that a site is registered for; each feed has ``site``, ``record`` (what identifies
    a record, or NULL if every row is one) and ``at``. ``unregistered``: no such site in the registry; ``misrouted``: data on a feed that it isn't
    registered for; ``silent``: expected, but without data; ``ok``: the others.
    """
    found = []
    for name, rows in feeds.items():
        known = rows.where(F.trim("site") != "")
        # Copies of a record fall together in the first aggregate, so no site is counted in one task.
        records = known.groupBy("site", "record").agg(F.when(F.col("record").isNull(), F.count(F.lit(1))).otherwise(1).alias("n"), F.max("at").alias("at"))
        counted = records.groupBy("site").agg(F.sum("n").alias("records"), F.max("at").alias("last_at"))
        found.append(counted.withColumn("feed", F.lit(name)))
    actual = reduce(DataFrame.unionByName, found)
    listed = sites.where(F.trim("site") != "")
    expected = listed.where(F.col("feed").isin(list(feeds))).distinct().withColumn("_expected", F.lit(True))
    registered = listed.select("site").distinct().withColumn("_registered", F.lit(True))
    both = expected.join(actual, ["site", "feed"], "full").join(registered, "site", "left")
    status = (
        F.when(F.col("_registered").isNull(), "unregistered")
        .when(F.col("_expected").isNull(), "misrouted")
        .when(F.col("records").isNull(), "silent")
        .otherwise("ok")
    )
    return both.select("site", "feed", F.coalesce("records", F.lit(0)).alias("records"), "last_at", status.alias("status"))
