"""Hourly, daily and monthly summaries of the stored series, so that charts, gauges and totals needn't read all points.

The summaries lie beside the series store in a table of their own and remember which writes of the store they cover.
:func:`refresh` takes in the others: it reads the points of the hours that these writes touch, and builds days from hours and
months from days. One refresh runs at a time; the store's writers and readers go on meanwhile.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.operators.versions import last_rows
from sensorlake.session import written
from sensorlake.sources import commits, store

RESOLUTIONS = ("hour", "day", "month")
KEY = ("site", "series", "resolution", "start")
HOUR = ("site", "series", "start")
MEASURES = ("points", "filled", "total", "min_value", "max_value", "last_ts", "last_value")
SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("site", T.StringType()),
        T.StructField("start", T.TimestampType()),
        T.StructField("points", T.LongType()),
        T.StructField("filled", T.LongType()),
        T.StructField("total", T.DoubleType()),
        T.StructField("min_value", T.DoubleType()),
        T.StructField("max_value", T.DoubleType()),
        T.StructField("last_ts", T.TimestampType()),
        T.StructField("last_value", T.DoubleType()),
        T.StructField("version", T.LongType()),
        T.StructField("resolution", T.StringType()),
        T.StructField("series", T.StringType()),
    ]
)
PARTITION_COLUMNS = ("resolution", "series")


def latest_in_hours(rows: DataFrame) -> DataFrame:
    """The latest version of every point of the store's ``rows``, which have their hour as ``start``.

    The hour is part of the key, so rows that are already dealt by :data:`HOUR` stay where they are, here and in :func:`of_hours`.
    """
    order = ("version", *store.ORDER_COLUMNS)
    return last_rows(rows.select(*HOUR, "ts", "value", *order), (*HOUR, "ts"), order).drop(*order)


def of_hours(points: DataFrame) -> DataFrame:
    """Summaries of points (site, series, start, ts, value), one row per series and hour that has any."""
    return points.groupBy(*HOUR).agg(
        F.count(F.lit(1)).alias("points"),
        F.count("value").alias("filled"),
        F.sum("value").alias("total"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.max("ts").alias("last_ts"),
        F.max_by("value", "ts").alias("last_value"),
    )


def combined(parts: DataFrame, resolution: str) -> DataFrame:
    """Summaries of longer periods from those of the shorter ones in them."""
    return parts.groupBy("site", "series", F.date_trunc(resolution, "start").alias("start")).agg(
        F.sum("points").alias("points"),
        F.sum("filled").alias("filled"),
        F.sum("total").alias("total"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        F.max("last_ts").alias("last_ts"),
        F.max_by("last_value", "last_ts").alias("last_value"),
    )


def read_summaries(spark: SparkSession, path: str, resolution: str | None = None, series: tuple[str, ...] | None = None) -> DataFrame:
    """The current summaries, on request only one resolution or some series: site, series, resolution, start and the measures."""
    rows = commits.read(spark, path, SUMMARY_SCHEMA, PARTITION_COLUMNS)
    if resolution is not None:
        rows = rows.where(F.col("resolution") == resolution)
    if series is not None:
        rows = rows.where(F.col("series").isin(list(series)))
    return last_rows(rows, KEY, ("version",)).select(*KEY, *MEASURES)


def _new_writes(at: commits.Snapshot, done: commits.Snapshot) -> list[str]:
    """The store's writes that no summary covers. Merged files hold nothing new if all that they replace is covered."""
    covered = {name for commit in done.found for name in commit["sources"] or []}
    merges = {commit["write"]: {key.split("/")[0] for key in commit["replaced"]} for commit in at.found if commit["replaced"]}
    while more := {name for name, old in merges.items() if old <= covered} - covered:
        covered |= more
    return [commit["write"] for commit in at.commits if commit["write"] not in covered]


def refresh(spark: SparkSession, store_path: str, path: str) -> int:
    """Bring the summaries at ``path`` up to date with the series store; returns how many new writes they took in."""
    at, done = commits.snapshot(spark, store_path), commits.snapshot(spark, path)
    new = _new_writes(at, done)
    if not new:
        return 0
    hour = F.date_trunc("hour", "ts").alias("start")
    rows = commits.read(spark, store_path, store.STORE_SCHEMA, store.PARTITION_COLUMNS, at).select("*", hour)
    series = None
    if len(new) == len(at.commits):
        # Every hour is touched. A single write can say that it has one version of each point.
        single = len(new) == 1 and at.commits[0]["merged"]
        points = rows if single else latest_in_hours(rows.repartition(*HOUR))
    else:
        touched = written(rows.where(F.col("write").isin(new)).select(*HOUR, "month").distinct(), "touched-hours")
        # One entry for each series and month that was written to: these are the folders to read.
        folders = [r[0] for r in touched.select(F.concat_ws("/", "series", "month")).distinct().collect()]
        series = tuple({folder.rpartition("/")[0] for folder in folders})
        inside = rows.where(F.concat_ws("/", "series", "month").isin(folders))
        points = latest_in_hours(inside.join(touched.drop("month"), list(HOUR), "left_semi"))
    found = [written(of_hours(points), "hour-summaries")]
    for shorter, longer in zip(RESOLUTIONS, RESOLUTIONS[1:]):
        fresh, period = found[-1], F.date_trunc(longer, "start").alias("_period")
        periods = fresh.select("site", "series", period).distinct()
        stored = read_summaries(spark, path, shorter, series).drop("resolution").withColumn("_period", F.date_trunc(longer, "start"))
        others = stored.join(periods, ["site", "series", "_period"], "left_semi").join(fresh, ["site", "series", "start"], "left_anti")
        found.append(written(combined(fresh.unionByName(others.drop("_period")), longer), f"{longer}-summaries"))
    version = done.version + 1
    marked = [rows.withColumn("resolution", F.lit(name)).withColumn("version", F.lit(version).cast("bigint")) for rows, name in zip(found, RESOLUTIONS)]
    summaries = reduce(DataFrame.unionByName, marked).select(*SUMMARY_SCHEMA.names)
    ordered = summaries.hint("rebalance", *PARTITION_COLUMNS).sortWithinPartitions(*PARTITION_COLUMNS, "site", "start")
    commits.write(ordered, path, PARTITION_COLUMNS, version, sources=[commit["write"] for commit in at.commits])
    return len(new)
