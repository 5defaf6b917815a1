"""Text cells of a key-value store: export of series points and import back.

A legacy store keeps one table per site and series (``<site>:<series>``),
one row per time with text cells ``name``, ``datetime`` and ``value``.
Export writes times as ``yyyy-MM-dd HH:mm:ss`` (``.SSS`` only when there is a
fraction) and values as text that reads back as exactly the stored double; a
NULL value stays a NULL cell. Import reads the time from ``datetime`` (or, if
that fails, from the row key) and the value as a decimal number, leaving
``None``, ``nan``, empty or other text as NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.text import strip_space
from sensorlake.functions.timefmt import format_reading_time, parse_cell_time

# A decimal number with optional sign, fraction and exponent (no NaN or Infinity words).
NUMBER_RE = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def to_cells(store: DataFrame) -> DataFrame:
    """Points as text cells: table_name, row_key, name, datetime, value."""
    time_text = format_reading_time(F.col("ts"))
    return store.select(
        F.concat(F.col("site"), F.lit(":"), F.col("series")).alias("table_name"),
        time_text.alias("row_key"),
        "name",
        time_text.alias("datetime"),
        F.col("value").cast("string").alias("value"),
    )


def parse_cells(cells: DataFrame) -> DataFrame:
    """Distinct cells with site, series, typed time and value; ``ts`` NULL when no time can be read."""
    distinct = cells.dropDuplicates(["table_name", "row_key", "name", "datetime", "value"])
    text = strip_space(F.col("value"))
    value = F.when(text.rlike(NUMBER_RE), text.try_cast("double"))
    ts = F.coalesce(parse_cell_time(F.col("datetime")), parse_cell_time(F.col("row_key")))
    return distinct.select(
        F.substring_index(F.col("table_name"), ":", 1).alias("site"),
        F.expr("substring(table_name, instr(table_name, ':') + 1)").alias("series"),
        "name",
        ts.alias("ts"),
        value.alias("value"),
        "row_key",
        "table_name",
        "datetime",
    )


def from_cells(cells: DataFrame) -> DataFrame:
    """Typed points of the cells whose time can be read: site, series, name, ts, value, row_key."""
    return parse_cells(cells).where(F.col("ts").isNotNull()).select("site", "series", "name", "ts", "value", "row_key")


def unreadable_cells(cells: DataFrame) -> DataFrame:
    """Cells whose time cannot be read from datetime nor row key; they are reported, not stored."""
    return parse_cells(cells).where(F.col("ts").isNull()).select("table_name", "row_key", "name", "datetime")
