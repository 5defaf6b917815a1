"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EDGE_SPACE = r"^[\s\u00A0]+|[\s\u00A0]+$"


def strip_space(text: Column) -> Column:
    """Text without surrounding white space (spaces, tabs, line breaks, no-break spaces)."""
    return F.regexp_replace(text, _EDGE_SPACE, "")
