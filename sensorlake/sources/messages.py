"""Message intake: topic dumps or live topics in, typed readings out.

A topic row is ``key, value, topic, partition, offset, timestamp``: the key is
the sending gateway's site code, the value one JSON object. A record is one
(topic, partition, offset); the same record can be delivered more than once
and its copies count once.

Parsing never stops on a bad message. A message that cannot become a reading
keeps its text in ``raw`` with ``is_corrupt`` set, and :func:`quarantine`
gives the first reason that applies:

* ``bad_json``: not a JSON object, cut text, or ``m_name`` missing or not a string;
* ``bad_timestamp``: ``m_timestamp`` missing or not ``yyyy-MM-dd HH:mm:ss[.fff]``;
* ``bad_value``: ``m_value`` present but neither a number nor null;
* ``no_site``: key NULL or blank (such readings parse, but belong to no site).

Parsing runs inside the JVM (``from_json`` with a fixed schema and a
corrupt-record column), so it stays in whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.functions.timefmt import day_start, format_reading_time, parse_reading_time, trimmed_site

RECORD_KEY = ("topic", "partition", "offset")

_CORRUPT = "_corrupt"
READING_SCHEMA = f"m_name STRING, m_value DOUBLE, m_timestamp STRING, {_CORRUPT} STRING"
DAILY_SCHEMA = f"m_name STRING, the_timestamp STRING, window_daily_values DOUBLE, {_CORRUPT} STRING"
_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "allowNonNumericNumbers": "false",
    "allowSingleQuotes": "false",
}

_NAME_KEY = '"m_name"'

# A reading in the usual spelling, where the text alone gives the fields: a name of printable ASCII without escapes, a number of at most
# 32 digits and a reading time. "-0" is left to the parser, which reads it as 0.
_PLAIN_READING = (
    r'^\{"m_name": ?"[ !#-\[\]-~]*+", ?'
    r'"m_value": ?(?:-?[1-9]\d{0,14}+|0|-0(?=\.))(?:\.\d{1,17}+)?(?:[eE][+-]?\d{1,2})?, ?'
    r'"m_timestamp": ?"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(?:\.\d{1,3})?"\}\z'
)

PARSED_COLUMNS = (
    "topic",
    "partition",
    "offset",
    "site",
    "m_name",
    "m_value",
    "m_timestamp",
    "arrival",
    "is_corrupt",
    "raw",
    "reason",
)


def _parsed_once(value: Column, schema: str) -> Column:
    """``from_json`` of the value as a struct column ``j``, evaluated once per message.

    The struct is produced by a generator over a one-element array. The
    generator is a barrier for the optimizer: filters and projections on the
    parsed fields stay above it, so the JSON text is not parsed again inside
    every pushed-down filter and every derived column.
    """
    return F.inline_outer(F.array(F.struct(F.from_json(value, schema, _JSON_OPTIONS).alias("j"))))


def name_is_string(value: Column) -> Column:
    """Whether the message's own m_name is a JSON string, whatever objects inside it hold.

    Where the key occurs once and in a common spelling, the text tells; others are parsed with their types.
    """
    once = F.substring_index(value, _NAME_KEY, 2) == value
    common = once & (value.contains(f"{_NAME_KEY}: \"") | value.contains(f"{_NAME_KEY}:\""))
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json(value), "$.m_name", "variant"))
    return F.when(common, F.lit(True)).otherwise(F.coalesce(kind == "STRING", F.lit(False)))


def one_object(value: Column) -> Column:
    """Whether the text is a single JSON object; the parser itself ignores what follows the first one.

    Only texts with more than one closing brace are looked through a second time.
    """
    simple = value.startswith("{") & (F.instr(value, "}") == F.length(value))
    text = F.btrim(value, F.lit(" \t\r\n"))
    plain = F.instr(text, "}") == F.length(text)
    counted = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.when(simple, F.lit(True)).otherwise(text.startswith("{") & text.endswith("}") & (plain | F.coalesce(counted, F.lit(False))))


def _bad_json(value: Column, j: Column) -> Column:
    # A syntax error leaves every field NULL; a value of the wrong type keeps the other fields.
    return value.isNull() | j.isNull() | j["m_name"].isNull() | ~name_is_string(value) | ~one_object(value)


def _first_reason(bad_json: Column, ts: Column, failed: Column) -> Column:
    return F.when(bad_json, F.lit("bad_json")).when(ts.isNull(), F.lit("bad_timestamp")).when(failed, F.lit("bad_value"))


def _reason(value: Column, j: Column, ts: Column) -> Column:
    """First quarantine reason of a parsed reading message, NULL when it is a good reading."""
    return _first_reason(_bad_json(value, j), ts, j[_CORRUPT].isNotNull())


def _plain_fields(value: Column) -> dict[str, Column]:
    """The fields of a reading in the usual spelling, cut out at its quotes; ``plain`` is false for all other texts."""

    def part(n: int) -> Column:
        return F.substring_index(F.substring_index(value, '"', n), '"', -1)

    number = F.btrim(part(7), F.lit(":, ")).try_cast("double")
    fields = {"plain": F.coalesce(value.rlike(_PLAIN_READING), F.lit(False)), "plain_name": part(4), "plain_number": number, "plain_ts": part(10).try_cast("timestamp")}
    return {f"_{name}": column for name, column in fields.items()}


def _parsed_fields(value: Column) -> Column:
    """Name, number, time and flaws of a message by the JSON parser, worked out once like in :func:`_parsed_once`; nothing for plain ones."""

    def fields(j: Column) -> Column:
        ts = parse_reading_time(j["m_timestamp"])
        return F.struct(j["m_name"].alias("name"), j["m_value"].alias("number"), ts.alias("ts"), _reason(value, j, ts).alias("reason"))

    read = F.transform(F.array(F.from_json(value, READING_SCHEMA, _JSON_OPTIONS)), fields)
    return F.inline_outer(F.when(~F.col("_plain"), read))


def parse_readings(messages: DataFrame) -> DataFrame:
    """Parse reading messages, one output row per input row (copies are not removed here).

    Needs ``key`` and ``value``; ``topic``, ``partition``, ``offset`` and the
    message ``timestamp`` (as ``arrival``) are carried when present. Output
    columns: [topic, partition, offset,] site, m_name, m_value, m_timestamp,
    [arrival,] is_corrupt, raw, reason. ``reason`` is the quarantine reason of
    a corrupt message and NULL otherwise; a reading without a site is not corrupt.
    """
    carried = [c for c in RECORD_KEY if c in messages.columns]
    arrival = [F.col("timestamp").alias("arrival")] if "timestamp" in messages.columns else []
    texts = messages.select(*carried, trimmed_site(F.col("key")).alias("site"), F.col("value").alias("raw"), *arrival).withColumns(_plain_fields(F.col("raw")))
    # Most messages are spelt in one way, and cutting them takes a fraction of the parser's time.
    parsed = texts.select("*", _parsed_fields(F.col("raw")))
    reason = F.when(F.col("_plain"), F.when(F.col("_plain_ts").isNull(), F.lit("bad_timestamp"))).otherwise(F.col("reason"))
    either = {name: F.when(F.col("_plain"), F.col(f"_plain_{name}")).otherwise(F.col(name)) for name in ("name", "number", "ts")}
    checked = parsed.withColumns({**either, "reason": reason})
    corrupt = F.col("reason").isNotNull()
    return checked.select(
        *carried,
        "site",
        F.when(~corrupt, F.col("name")).alias("m_name"),
        F.when(~corrupt, F.col("number")).alias("m_value"),
        F.when(~corrupt, F.col("ts")).alias("m_timestamp"),
        *(["arrival"] if arrival else []),
        corrupt.alias("is_corrupt"),
        F.when(corrupt, F.col("raw")).alias("raw"),
        "reason",
    )


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per record (topic, partition, offset); copies of a record are identical, so any one is kept.

    The shuffle hashes on the record key, which is unique per record, so no
    site or sensor, however busy, lands in a single task. Filter before calling
    this: filters on parsed columns cannot be pushed below the deduplication.
    Texts, which copies share as well, are part of the key: Spark then removes
    copies in a hash table, while texts outside the key make it sort all rows.
    """
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in RECORD_KEY]
    return df.dropDuplicates([*RECORD_KEY, *texts])


#: Columns of :func:`marked_versions`.
MARKED_SCHEMA = (
    "topic STRING, partition INT, offset BIGINT, site STRING, m_name STRING, m_value DOUBLE, m_timestamp TIMESTAMP, "
    "arrival TIMESTAMP, raw STRING, reason STRING, latest BOOLEAN, is_corrupt BOOLEAN"
)


def marked_versions(parsed: DataFrame) -> DataFrame:
    """Parsed messages with each reading's record once, and ``latest`` for the last arrival of a site, sensor and time.

    Copies of a record have the same site, sensor and time, so one shuffle and one sort find both. Corrupt messages have none
    of these; they are spread by offset and all stay.
    """
    spread = F.when(F.col("is_corrupt"), F.col("offset"))
    versions = Window.partitionBy("m_timestamp", "m_name", "site", spread).orderBy("arrival", "partition", "offset", "topic")
    record = F.struct(*RECORD_KEY)
    following = F.lead(record).over(versions)
    marked = parsed.withColumns({"_next": following, "latest": following.isNull()})
    kept = marked.where(F.col("is_corrupt") | F.col("_next").isNull() | (F.col("_next") != record))
    return kept.select(*RECORD_KEY, "site", "m_name", "m_value", "m_timestamp", "arrival", "raw", "reason", "latest", "is_corrupt")


def readings(messages: DataFrame, names: tuple[str, ...] | None = None) -> DataFrame:
    """Good readings of known sites, one per record; optionally only the given sensor names (exact match)."""
    return readings_of(parse_readings(messages), names)


def readings_of(parsed: DataFrame, names: tuple[str, ...] | None = None) -> DataFrame:
    """Good readings of known sites from already parsed messages, one per record."""
    good = parsed.where(~F.col("is_corrupt") & F.col("site").isNotNull())
    if names is not None:
        good = good.where(F.col("m_name").isin(list(names)))
    return distinct_records(good.select("topic", "partition", "offset", "site", "m_name", "m_value", "m_timestamp", "arrival"))


def good_readings(messages: DataFrame) -> DataFrame:
    """Parsed readings that are not corrupt, one per record; the site may be NULL."""
    parsed = parse_readings(messages).where(~F.col("is_corrupt"))
    return distinct_records(parsed.select("topic", "partition", "offset", "site", "m_name", "m_value", "m_timestamp", "arrival"))


def ingest(messages: DataFrame) -> DataFrame:
    """Typed readings of a topic, one row per record, corrupt messages kept visible with their text."""
    return distinct_records(parse_readings(messages)).select(
        "partition", "offset", "site", "m_name", "m_value", "m_timestamp", "arrival", "is_corrupt", "raw"
    )


def quarantine(*topics: DataFrame) -> DataFrame:
    """Every message of the given topics that cannot become a reading, with its first reason.

    Columns: topic, partition, offset, key, value, reason.
    """
    out = None
    for messages in topics:
        parsed = messages.select(
            "topic",
            "partition",
            "offset",
            "key",
            "value",
            _parsed_once(F.col("value"), READING_SCHEMA),
        )
        ts = parse_reading_time(F.col("j.m_timestamp"))
        reason = F.coalesce(
            _reason(F.col("value"), F.col("j"), ts),
            F.when(trimmed_site(F.col("key")).isNull(), F.lit("no_site")),
        )
        bad = parsed.select("topic", "partition", "offset", "key", "value", reason.alias("reason")).where(
            F.col("reason").isNotNull()
        )
        out = bad if out is None else out.unionByName(bad)
    return distinct_records(out)


def parse_daily(messages: DataFrame) -> DataFrame:
    """Parse published daily rows (``m_name, the_timestamp, window_daily_values``), one row per record.

    A row is corrupt unless the value is a JSON object with a string name, a
    time in the reading-time form and a numeric daily value. ``day`` is the
    UTC midnight of ``the_timestamp``. Replays at new offsets stay separate.
    """
    value = F.col("value")
    parsed = messages.select(
        "topic",
        "partition",
        "offset",
        trimmed_site(F.col("key")).alias("site"),
        value.alias("value"),
        F.col("timestamp").alias("arrival"),
        _parsed_once(value, DAILY_SCHEMA),
    )
    ts = parse_reading_time(F.col("j.the_timestamp"))
    corrupt = (
        F.col("value").isNull()
        | F.col("j").isNull()
        | F.col(f"j.{_CORRUPT}").isNotNull()
        | F.col("j.m_name").isNull()
        | ~name_is_string(F.col("value"))
        | ~one_object(F.col("value"))
        | ts.isNull()
        | F.col("j.window_daily_values").isNull()
    )
    out = parsed.select(
        "topic",
        "partition",
        "offset",
        "site",
        F.when(~corrupt, F.col("j.m_name")).alias("m_name"),
        F.when(~corrupt, ts).alias("the_timestamp"),
        F.when(~corrupt, day_start(ts)).alias("day"),
        F.when(~corrupt, F.col("j.window_daily_values")).alias("window_daily_values"),
        "arrival",
        corrupt.alias("is_corrupt"),
        F.when(corrupt, F.col("value")).alias("raw"),
    )
    return distinct_records(out)


def ingest_daily(messages: DataFrame) -> DataFrame:
    """Typed daily values of a daily topic, keyed by partition and offset."""
    return parse_daily(messages).select(
        "partition",
        "offset",
        "site",
        "m_name",
        "the_timestamp",
        "day",
        "window_daily_values",
        "arrival",
        "is_corrupt",
    )


def to_messages(df: DataFrame, key: Column, fields: list[Column]) -> DataFrame:
    """Keyed JSON messages: ``key`` as text, ``value`` a JSON object of ``fields`` in the given order.

    NULL fields are left out of the object; readers treat a missing value as NULL.
    """
    return df.select(key.cast("string").alias("key"), F.to_json(F.struct(*fields)).alias("value"))


def raw_messages(readings: DataFrame) -> DataFrame:
    """Raw output messages: key = site, value = {m_name, m_timestamp, m_value}; a NULL value is left out."""
    time = format_reading_time(F.col("m_timestamp")).alias("m_timestamp")
    return to_messages(readings, F.col("site"), [F.col("m_name"), time, F.col("m_value")])


def daily_messages(daily: DataFrame) -> DataFrame:
    """Daily output messages: key = site, value = {m_name, the_timestamp, window_daily_values}."""
    time = format_reading_time(F.col("the_timestamp")).alias("the_timestamp")
    return to_messages(daily, F.col("site"), [F.col("m_name"), time, F.col("window_daily_values")])
