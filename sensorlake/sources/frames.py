"""Controller sample frames: wide rows of one timestamp and several sensors.

Building controllers export one row per 15-minute tick with a column per
sensor. :func:`to_readings` turns such a frame into one reading per sensor
present (NULL cells give nothing), so frames go through the same rollup and
publishing code as the message feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sensors a controller frame carries as columns.
FRAME_SENSORS = ("TH1", "TH2", "HVAC1", "HVAC2", "MiAC1", "MiAC2", "W1")


def to_readings(
    frames: DataFrame,
    site_col: str = "site_code",
    ts_col: str = "ts",
    sensors: tuple[str, ...] = FRAME_SENSORS,
) -> DataFrame:
    """One reading ``(site, m_name, m_timestamp, m_value)`` per non-NULL sensor cell; repeated rows stay repeated."""
    long = frames.unpivot(
        [F.col(site_col).alias("site"), F.col(ts_col).alias("m_timestamp")],
        [F.col(s) for s in sensors],
        "m_name",
        "m_value",
    )
    return long.where(F.col("m_value").isNotNull()).select(
        "site", "m_name", "m_timestamp", F.col("m_value").cast("double").alias("m_value")
    )
