"""The series store: points of named series, upserted by (site, series, ts) from any number of jobs at once.

The points lie in Parquet files partitioned by ``series`` and ``month`` (``yyyy-MM`` of the point's UTC time) and sorted by site
and time, in a table of committed writes (see :mod:`sensorlake.sources.commits`). A read of one series over a week opens only that
series' files of one or two months. Columns: site, series, name, ts, value, the arrival order of the stored version (arrival,
partition, offset; NULL for computed points) and ``version``, which orders the writes of computed points (0 for points with an arrival).

An upsert only adds its own points, and readers choose the latest version of each. So the store doesn't depend on the order,
speed or repetition of writes. :func:`compact` merges the versions and small files that have piled up.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.operators.versions import latest_versions
from sensorlake.sources import commits

POINT_COLUMNS = ("site", "series", "name", "ts", "value")
ORDER_COLUMNS = ("arrival", "partition", "offset")
STORE_SCHEMA = T.StructType(
    [
        T.StructField("site", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("arrival", T.TimestampType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("version", T.LongType()),
        T.StructField("series", T.StringType()),
        T.StructField("month", T.StringType()),
    ]
)
PARTITION_COLUMNS = ("series", "month")
#: Size up to which small files are merged.
FILE_BYTES = 128 << 20


def _month(ts) -> F.Column:
    return F.date_format(ts, "yyyy-MM")


def as_store_rows(points: DataFrame, version: int = 0) -> DataFrame:
    """Points in store layout. Those without an arrival are computed ones and get ``version``."""
    cols = set(points.columns)
    order = [
        F.col(c) if c in cols else F.lit(None).cast(t).alias(c)
        for c, t in (("arrival", "timestamp"), ("partition", "int"), ("offset", "bigint"))
    ]
    computed = F.when(F.col("arrival").isNull(), F.lit(version)).otherwise(F.lit(0)) if "arrival" in cols else F.lit(version)
    return points.select(
        "site",
        "name",
        "ts",
        F.col("value").cast("double").alias("value"),
        *order,
        computed.cast("bigint").alias("version"),
        "series",
        _month(F.col("ts")).alias("month"),
    )


def _sorted_files(rows: DataFrame) -> DataFrame:
    # Rebalancing on the partition columns gives each task few output directories; adaptive
    # execution splits a busy series-month over several tasks instead of one, without a sampling pass.
    return rows.hint("rebalance", "series", "month").sortWithinPartitions("series", "month", "site", "ts")


def upsert(points: DataFrame, path: str, merged: bool = False) -> None:
    """Merge points into the store at ``path``, which is made if need be.

    Of points with an arrival (raw and late series), the version with the latest (arrival, partition, offset) wins, whether it is
    stored or new, so replaying an older batch changes nothing. Points without one (daily and balance series) replace stored ones;
    a series must have one such writer at a time. ``merged`` says that no point occurs twice in ``points``.
    """
    version = commits.snapshot(points.sparkSession, path).version + 1
    commits.write(_sorted_files(as_store_rows(points, version)), path, PARTITION_COLUMNS, version, merged)


def latest_points(rows: DataFrame) -> DataFrame:
    """The latest version of every point, with all columns of the store but in another order."""
    return latest_versions(rows, order=("version", *ORDER_COLUMNS), keep=("name", "value", "month"))


def read_store(
    spark: SparkSession,
    path: str,
    series: tuple[str, ...] | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """The store's points: site, series, name, ts, value; on request only some series, or a time range with both ends included.

    Series and range choose the folders to open. The result is the store as it is at this call, whatever is written later.
    """
    at = commits.snapshot(spark, path)
    rows = commits.read(spark, path, STORE_SCHEMA, PARTITION_COLUMNS, at)
    if series is not None:
        rows = rows.where(F.col("series").isin(list(series)))
    for bound, within in ((start, "__ge__"), (end, "__le__")):
        if bound is not None:
            limit = F.lit(bound).cast("timestamp")
            rows = rows.where(getattr(F.col("month"), within)(_month(limit)) & getattr(F.col("ts"), within)(limit))
    single = len(at.commits) == 1 and at.commits[0]["merged"]
    return (rows if single else latest_points(rows)).select(*POINT_COLUMNS)


def compact(spark: SparkSession, path: str, file_bytes: int = FILE_BYTES) -> int:
    """Rewrite every month of a series that lies in more files than it needs, in one atomic step; returns how many there were.

    Points stay as they are, and so does what later upserts do to them. Readers and writers can go on meanwhile.
    """
    at = commits.snapshot(spark, path)
    rows = commits.read(spark, path, STORE_SCHEMA, PARTITION_COLUMNS, at)
    chosen, replaced = commits.small_partitions(rows, PARTITION_COLUMNS, file_bytes)
    if chosen:
        latest = latest_points(rows.where(F.concat_ws("/", *PARTITION_COLUMNS).isin(chosen))).select(*STORE_SCHEMA.names)
        commits.write(_sorted_files(latest), path, PARTITION_COLUMNS, at.version, True, replaced)
    return len(chosen)
