"""Replaying an archived topic as a stream: its messages are written into a landing folder in the order in which they arrived.

A file stream takes the files that it finds, oldest first. An archive is often one file, or files in no order of time; landed by arrival
period, the same messages reach the stream as they once did.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timedelta
from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def land(messages: DataFrame, landing: str, start: datetime | None = None, end: datetime | None = None) -> None:
    """Add the messages that arrived from ``start`` to before ``end`` to the landing folder as new files."""
    arrived = F.col("timestamp")
    part = messages
    if start is not None:
        part = part.where(arrived >= F.lit(start))
    if end is not None:
        part = part.where(arrived < F.lit(end))
    part.write.mode("append").parquet(landing)


def periods(messages: DataFrame, days: int) -> Iterator[tuple[datetime, datetime]]:
    """Periods of ``days`` days, from the first arrival on, until all messages are covered."""
    first, last = messages.agg(F.min("timestamp"), F.max("timestamp")).first()
    while first is not None and first <= last:
        yield first, first + timedelta(days=days)
        first += timedelta(days=days)


def by_period(messages: DataFrame, path: str, starts: list[datetime], arrived: str = "timestamp") -> DataFrame:
    """The messages written to ``path`` in one pass, with a folder for each arrival period, and read back from there.

    ``period`` counts the ``starts`` up to a message's arrival, so a filter on it reads that period's messages only.
    """
    number = reduce(add, [(F.col(arrived) >= F.lit(start)).cast("int") for start in starts], F.lit(0))
    numbered = messages.withColumn("period", number)
    numbered.write.partitionBy("period").parquet(path)
    return messages.sparkSession.read.schema(numbered.schema).parquet(path)
