"""Column expressions shared by sources, operators and sinks."""

from sensorlake.functions.timefmt import (
    day_start,
    epoch_ms,
    format_reading_time,
    parse_reading_time,
    trimmed_site,
)

__all__ = ["day_start", "epoch_ms", "format_reading_time", "parse_reading_time", "trimmed_site"]
