"""Time and text expressions: reading times on the wire, UTC day keys, epoch milliseconds.

Readings carry their event time as text ``yyyy-MM-dd HH:mm:ss`` with an
optional fraction of up to three digits, in UTC. Anything else on the wire (ISO
``T`` text, epoch digits, ``yesterday``, empty text) is not a reading time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted wire form of a reading time: date, a space, time, optional 1-3 fraction digits.
READING_TIME_RE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,3})?\z"

# Legacy cells may carry up to six fraction digits.
CELL_TIME_RE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$"
CELL_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"

US_PER_DAY = 86_400_000_000


def _strict_time(text: Column, pattern: str, fmt: str) -> Column:
    return F.when(text.rlike(pattern), F.try_to_timestamp(text, F.lit(fmt)))


def parse_reading_time(text: Column) -> Column:
    """Reading time text to TIMESTAMP, NULL for anything not in the accepted form or not a real date.

    After the check of the form, a cast reads these much faster than a parser with a date pattern does.
    """
    return F.when(text.rlike(READING_TIME_RE), text.try_cast("timestamp"))


def parse_cell_time(text: Column) -> Column:
    """Legacy cell time text (up to six fraction digits) to TIMESTAMP, NULL otherwise."""
    return _strict_time(text, CELL_TIME_RE, CELL_TIME_FORMAT)


def format_reading_time(ts: Column) -> Column:
    """TIMESTAMP to wire text: whole seconds plain, a fraction written as three millisecond digits."""
    whole = F.date_format(ts, "yyyy-MM-dd HH:mm:ss")
    has_fraction = (F.unix_micros(ts) % 1_000_000) != 0
    return F.when(has_fraction, F.date_format(ts, "yyyy-MM-dd HH:mm:ss.SSS")).otherwise(whole)


def day_start(ts: Column) -> Column:
    """Midnight UTC that starts the day of ``ts``; independent of the session time zone."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(US_PER_DAY)))


def epoch_ms(ts: Column) -> Column:
    """Milliseconds since 1970-01-01 UTC, floored."""
    return F.unix_millis(ts)


# White space removed around message keys: space, tab, line breaks, form feed, no-break space.
KEY_SPACE = " \t\n\r\f\u00a0"


def trimmed_site(key: Column) -> Column:
    """Site code from a message key: surrounding white space removed, blank or NULL gives NULL."""
    return F.nullif(F.btrim(key, F.lit(KEY_SPACE)), F.lit(""))
