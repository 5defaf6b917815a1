"""Intake jobs: typed readings from the topics, quarantine, frames, cells and published messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.timefmt import format_reading_time
from sensorlake.operators import routing
from sensorlake.operators.rollup import daily_rollup, with_day
from sensorlake.plans import common
from sensorlake.session import use_utc, written
from sensorlake.sources import cells, frames
from sensorlake.sources import messages as msg
from sensorlake.sources import tables

FILTER_NAMES = ("HVAC1", "MiAC2")


def ingest_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Typed readings of the input topic, one per record, corrupt messages kept with their text."""
    return msg.ingest(common.main_messages(spark, folder))


def ingest_late(spark: SparkSession, folder: str) -> DataFrame:
    """Typed readings of the late channel by the same rules; names are kept as sent, no verdict is given."""
    return msg.ingest(common.late_messages(spark, folder))


def ingest_daily_output(spark: SparkSession, folder: str) -> DataFrame:
    """Typed daily values of the edge sites' daily topic, keyed by their UTC day."""
    return msg.ingest_daily(common.daily_messages(spark, folder))


def day_key(spark: SparkSession, folder: str) -> DataFrame:
    """Good daily rows re-keyed from their last reading's time to the midnight of their UTC day."""
    parsed = msg.parse_daily(common.daily_messages(spark, folder)).where(~F.col("is_corrupt"))
    return with_day(parsed).select(
        "partition", "offset", "site", "m_name", "the_timestamp", "day", "window_daily_values"
    )


def corrupt_message_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Every main and late message that cannot become a reading, with the first reason that applies, in a table of their own."""
    return written(msg.quarantine(common.main_messages(spark, folder), common.late_messages(spark, folder)), "quarantine")


def raw_passthrough(spark: SparkSession, folder: str) -> DataFrame:
    """Every parsed reading in the raw output layout, however late, repeated or unknown; the site may be NULL."""
    good = msg.good_readings(common.main_messages(spark, folder))
    return routing.raw_layout(good)


def filter_sensor(spark: SparkSession, folder: str, names: tuple[str, ...] = FILTER_NAMES) -> DataFrame:
    """Readings of the chosen sensors, matched by exact name (HVAC1 and MiAC2 by default)."""
    r = msg.readings(common.main_messages(spark, folder), names=names)
    return routing.raw_layout(r)


def unpivot_frame(spark: SparkSession, folder: str) -> DataFrame:
    """Controller sample frames as one reading per sensor cell present."""
    use_utc(spark)
    return frames.to_readings(tables.read_table(spark, folder, tables.SAMPLE_FRAMES))


def import_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy store cells as typed points. Those whose time cannot be read are left out and reported in a table of their own."""
    written(unreadable_cells(spark, folder), "unreadable-cells")
    return cells.from_cells(tables.read_table(spark, folder, tables.STORED_CELLS))


def unreadable_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy cells whose time cannot be read, for the migration report."""
    use_utc(spark)
    return cells.unreadable_cells(tables.read_table(spark, folder, tables.STORED_CELLS))


def publish_raw(spark: SparkSession, folder: str) -> DataFrame:
    """The raw pass-through published as keyed JSON messages."""
    return msg.raw_messages(raw_passthrough(spark, folder))


def publish_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily rollup rows published as the stream job writes its daily output."""
    daily = daily_rollup(msg.readings(common.main_messages(spark, folder)))
    return msg.daily_messages(daily)


def publish_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Controller samples replayed as keyed JSON reading messages, for backfill through the normal intake."""
    r = unpivot_frame(spark, folder)
    return msg.to_messages(
        r,
        F.col("site"),
        [F.col("m_name"), F.col("m_value"), format_reading_time(F.col("m_timestamp")).alias("m_timestamp")],
    )


def ingest_raw_output(spark: SparkSession, folder: str) -> DataFrame:
    """Published raw messages read back into typed readings; equal to the pass-through as a multiset."""
    published = publish_raw(spark, folder)
    back = msg.parse_readings(published)
    return back.select("site", "m_name", "m_timestamp", "m_value")
