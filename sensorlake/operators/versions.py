"""Last write wins: one point per site, series and time, the latest arrival winning.

A store keyed by time keeps only the last version it was given. The order of
arrival is the message timestamp, then the partition, then the offset; the
winner's name and value are kept even when the value is NULL. The reduction is
an aggregate with ``max_by`` over a struct of the order columns, so Spark
reduces versions inside each task before the shuffle and no single key needs
all its versions in one place. Applying it twice equals applying it once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

POINT_KEY = ("site", "series", "ts")
ORDER_COLUMNS = ("arrival", "partition", "offset")


def latest_versions(
    points: DataFrame,
    key: tuple[str, ...] = POINT_KEY,
    order: tuple[str, ...] = ORDER_COLUMNS,
    keep: tuple[str, ...] = ("name", "value"),
) -> DataFrame:
    """One row per ``key``: the columns ``keep`` and ``order`` of the row with the greatest ``order``."""
    carried = F.struct(*[F.col(c) for c in keep + order])
    ranked = F.struct(*[F.col(c) for c in order])
    # Spark sorts the points for this. With the time first, comparing two of them rarely needs their texts.
    reduced = points.groupBy(*reversed(key)).agg(F.max_by(carried, ranked).alias("_w"))
    return reduced.select(*key, *[F.col(f"_w.{c}").alias(c) for c in keep + order])


def last_rows(rows: DataFrame, key: tuple[str, ...], order: tuple[str, ...]) -> DataFrame:
    """The rows of greatest ``order`` for each ``key``, whole, like :func:`latest_versions` but with one sort instead of two.

    It suits keys with few versions each, since all versions of a key meet in one place. Rows that are already dealt by some
    of the key's columns stay where they are.
    """
    versions = Window.partitionBy(*reversed(key)).orderBy(*order)
    return rows.withColumn("_later", F.lead(F.lit(True)).over(versions)).where(F.col("_later").isNull()).drop("_later")
