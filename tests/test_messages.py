"""Message parsing edge cases, quarantine reasons, routing, lateness and text round trips."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from sensorlake.functions.timefmt import parse_reading_time
from sensorlake.operators import routing
from sensorlake.plans import store_jobs
from sensorlake.sources import cells
from sensorlake.sources import messages as msg

BASE = datetime(2024, 1, 1, 12, 0, 0)

# Made-up messages: good ones in several spellings and every kind of defect the intake must survive.
CASES = [
    ("good", " gw-1 ", '{"m_name": "TH1", "m_value": 1, "m_timestamp": "2024-01-01 00:00:00"}'),
    ("millis", "gw-1", '{"m_timestamp": "2024-01-01 00:00:00.25", "m_value": 2.5, "m_name": "TH2"}'),
    ("no_value", "gw-1", '{"m_name": "W1", "m_timestamp": "2024-01-01 00:00:00"}'),
    ("null_value", "gw-1", '{"m_name":"W1","m_value":null,"m_timestamp":"2024-01-01 00:00:00"}'),
    ("extra", "gw-1", '{"m_name": "MIAC1", "m_value": 3, "m_timestamp": "2024-01-01 00:00:00", "fw": "1.2"}'),
    ("cut", "gw-1", '{"m_name": "TH1", "m_value": 1.5, "m_time'),
    ("yesterday", "gw-1", '{"m_name": "TH1", "m_value": 1.5, "m_timestamp": "yesterday"}'),
    ("iso", "gw-1", '{"m_name": "TH1", "m_value": 1.5, "m_timestamp": "2024-01-01T00:00:00Z"}'),
    ("digits", "gw-1", '{"m_name": "TH1", "m_value": 1.5, "m_timestamp": "1704067200"}'),
    ("quoted", "gw-1", '{"m_name": "TH1", "m_value": "1.5", "m_timestamp": "2024-01-01 00:00:00"}'),
    ("number_name", "gw-1", '{"m_name": 7, "m_value": 1.5, "m_timestamp": "2024-01-01 00:00:00"}'),
    ("number_name_text_inside", "gw-1", '{"m_name": 5, "meta": {"m_name": "x"}, "m_timestamp": "2024-01-01 00:00:00"}'),
    ("text_name_number_inside", "gw-1", '{"meta": {"m_name": 5}, "m_name"  : "TH1", "m_timestamp": "2024-01-01 00:00:00"}'),
    ("name_only_inside", "gw-1", '{"meta": {"m_name": "x"}, "m_timestamp": "2024-01-01 00:00:00"}'),
    ("no_name", "gw-1", '{"m_value": 1.5, "m_timestamp": "2024-01-01 00:00:00"}'),
    ("array", "gw-1", "[1, 2]"),
    ("null_text", "gw-1", None),
    ("no_site", "  ", '{"m_name": "TH1", "m_value": 4, "m_timestamp": "2024-01-01 00:00:00"}'),
]


def topic(spark, rows):
    data = [(key, value, "input", 0, i, BASE) for i, (_, key, value) in enumerate(rows)]
    return spark.createDataFrame(
        data, "key STRING, value STRING, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP"
    )


def by_case(spark):
    parsed = msg.parse_readings(topic(spark, CASES)).collect()
    return {CASES[r["offset"]][0]: r for r in parsed}


def test_good_messages_parse(spark):
    got = by_case(spark)
    assert got["good"]["m_value"] == 1.0 and got["good"]["site"] == "gw-1"
    assert got["millis"]["m_timestamp"] == datetime(2024, 1, 1, 0, 0, 0, 250000)
    assert got["no_value"]["m_value"] is None and not got["no_value"]["is_corrupt"]
    assert got["null_value"]["m_value"] is None and not got["null_value"]["is_corrupt"]
    assert got["extra"]["m_name"] == "MIAC1"
    assert got["text_name_number_inside"]["m_name"] == "TH1"


def test_corrupt_messages_get_first_reason(spark):
    got = by_case(spark)
    expected = {
        "cut": "bad_json",
        "number_name_text_inside": "bad_json",
        "name_only_inside": "bad_json",
        "array": "bad_json",
        "null_text": "bad_json",
        "number_name": "bad_json",
        "no_name": "bad_json",
        "yesterday": "bad_timestamp",
        "iso": "bad_timestamp",
        "digits": "bad_timestamp",
        "quoted": "bad_value",
    }
    for case, reason in expected.items():
        row = got[case]
        assert row["is_corrupt"], case
        assert row["reason"] == reason, case
        assert row["m_name"] is None and row["m_timestamp"] is None
        assert row["raw"] == dict((c, v) for c, _, v in CASES)[case]
    assert not got["no_site"]["is_corrupt"] and got["no_site"]["site"] is None


def test_quarantine_includes_missing_site(spark):
    q = {r["offset"]: r["reason"] for r in msg.quarantine(topic(spark, CASES)).collect()}
    assert q[len(CASES) - 1] == "no_site"
    assert len(q) == 12


def test_copies_count_once(spark):
    t = topic(spark, CASES[:1])
    r = msg.readings(t.unionByName(t).unionByName(t))
    assert r.count() == 1


def test_marked_versions_keep_records_once_and_mark_the_last_arrival(spark):
    same_time = [("first", "gw-1", CASES[0][2]), ("second", "gw-1", CASES[0][2]), *CASES[5:7]]
    t = topic(spark, same_time)
    rows = msg.marked_versions(msg.parse_readings(t.unionByName(t))).collect()
    assert sorted((r["offset"], r["latest"]) for r in rows if not r["is_corrupt"]) == [(0, False), (1, True)]
    assert sorted(r["offset"] for r in rows if r["is_corrupt"]) == [2, 2, 3, 3]


def counted(spark, messages):
    """The messages, and a counter of how often a text of theirs is read."""
    reads = spark.sparkContext.accumulator(0)

    def read(text):
        reads.add(1)
        return text

    return messages.withColumn("value", F.udf(read, "string").asNondeterministic()("value")), reads


def test_backfill_reads_each_message_once(spark, tmp_path):
    messages, reads = counted(spark, topic(spark, CASES))
    stored = store_jobs.backfill(spark, messages, topic(spark, CASES[:1]), str(tmp_path))
    assert reads.value == len(CASES)
    assert stored.where("series = 'TH1_raw'").count() == 1
    assert spark.read.parquet(f"{tmp_path}/quarantine").count() == 11


def test_merging_a_batch_reads_each_message_once(spark, tmp_path):
    messages, reads = counted(spark, topic(spark, CASES))
    store_jobs.merge_batch(spark, messages, None, str(tmp_path), 0)
    assert reads.value == len(CASES)


def test_only_the_accepted_forms_are_reading_times(spark):
    good = ["2024-02-29 23:59:59", "2024-01-01 00:00:00.5", "2024-01-01 00:00:00.25", "2024-01-01 00:00:00.125"]
    bad = ["2023-02-29 00:00:00", "2024-01-01 1:00:00Z", "2024-01-01 00:00:00\n", " 2024-01-01 00:00:00", "2024-01-01 24:00:00", "2024-01-01 00:00:00.1234", "2024-01-01"]
    rows = spark.createDataFrame([(text,) for text in good + bad], "text string")
    read = rows.where(parse_reading_time(F.col("text")).isNotNull()).collect()
    assert {r["text"] for r in read} == set(good)


def test_late_routing_by_label(spark):
    names = ["W1_toprocess", "W1", "TH1", "W1_TOPROCESS", " W1_toprocess"]
    rows = [(n, "gw-1", f'{{"m_name": "{n}", "m_value": 1, "m_timestamp": "2024-01-01 00:00:00"}}') for n in names]
    late = routing.late_series(msg.readings(topic(spark, rows))).collect()
    series = {names[r["offset"]]: (r["series"], r["name"]) for r in late}
    assert series["W1_toprocess"] == ("late_processed", "W1")
    for n in names[1:]:
        assert series[n] == ("late_rejected", "W1")


def test_lateness_boundaries(spark):
    ages = [timedelta(minutes=-10), timedelta(minutes=15), timedelta(days=2), timedelta(days=2, seconds=1)]
    data = [(i, BASE - a, BASE) for i, a in enumerate(ages)]
    df = spark.createDataFrame(data, "offset BIGINT, m_timestamp TIMESTAMP, arrival TIMESTAMP")
    got = {r["offset"]: r["verdict"] for r in routing.classify(df).collect()}
    assert got == {0: "on_time", 1: "on_time", 2: "processed", 3: "rejected"}


def test_published_raw_reads_back_exactly(spark):
    readings = msg.good_readings(topic(spark, CASES))
    layout = routing.raw_layout(readings, keys=("site",))
    parsed = msg.parse_readings(msg.raw_messages(layout))
    assert parsed.where(F.col("is_corrupt")).count() == 0
    back = parsed.select("site", "m_name", "m_timestamp", "m_value")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, layout.collect()), key=repr)


def test_cells_round_trip(spark):
    # Made-up points, including a millisecond time, a NULL value and an awkward double.
    points = spark.createDataFrame(
        [
            ("gw-1", "TH1_raw", "TH1", datetime(2024, 1, 1, 0, 0, 0), 12480000.123),
            ("gw-1", "TH1_raw", "TH1", datetime(2024, 1, 1, 0, 0, 0, 250000), None),
            ("gw-2", "Etot_DailyDiff", "Etot_DailyDiff", datetime(2024, 1, 2), 0.1 + 0.2),
        ],
        "site STRING, series STRING, name STRING, ts TIMESTAMP, value DOUBLE",
    )
    exported = cells.to_cells(points)
    assert "None" not in [r["value"] for r in exported.collect()]
    back = cells.from_cells(exported).select("site", "series", "name", "ts", "value")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, points.collect()), key=repr)


def test_cell_values_that_are_not_numbers(spark):
    rows = [("gw-1:W1_raw", f"2024-01-01 00:00:0{i}", "W1", f"2024-01-01 00:00:0{i}", v) for i, v in
            enumerate(["None", "nan", "", " 1.5e3 ", "-2", "abc"])]
    df = spark.createDataFrame(rows, "table_name STRING, row_key STRING, name STRING, datetime STRING, value STRING")
    got = [r["value"] for r in cells.from_cells(df).orderBy("ts").collect()]
    assert got == [None, None, None, 1500.0, -2.0, None]


def test_values_that_json_does_not_allow_are_corrupt(spark):
    """Made-up messages that a lenient parser would take for readings."""
    bad = ['"NaN"', '"Infinity"', "NaN"]
    rows = [("gw-a", f'{{"m_name": "W1", "m_value": {v}, "m_timestamp": "2024-01-01 00:00:00"}}') for v in bad]
    rows.append(("gw-a", "{'m_name': \"W1\", 'm_value': 1, 'm_timestamp': \"2024-01-01 00:00:00\"}"))
    table = spark.createDataFrame([(*r, "input", 0, i, None, 0) for i, r in enumerate(rows)], "key STRING, value STRING, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, timestamp_type INT")
    assert [r["is_corrupt"] for r in msg.parse_readings(table).select("is_corrupt").collect()] == [True] * 4


def test_text_around_the_object_makes_a_message_corrupt(spark):
    """Made-up messages: a good one with a nested object, then ones with something before or after the object."""
    good = '{"m_name": "W1", "m_value": 1, "m_timestamp": "2024-01-01 00:00:00", "note": {"a": "}"}}'
    texts = [good + " \n", good + " x", good + good, good + "," + good, "[" + good + "]", good.replace("}}", "}} }")]
    got = msg.parse_readings(topic(spark, [("", "gw-a", t) for t in texts])).orderBy("offset").collect()
    assert [r["reason"] for r in got] == [None] + ["bad_json"] * 5


def test_copies_are_removed_without_sorting(spark):
    """A record delivered twice counts once, and finding that takes a hash table instead of a sort of all readings."""
    twice = topic(spark, [CASES[0]] * 2).withColumn("offset", F.lit(7).cast("bigint"))
    once = msg.readings(twice, names=("TH1",))
    assert [tuple(r) for r in once.select("offset", "site", "m_name", "m_value").collect()] == [(7, "gw-1", "TH1", 1.0)]
    plan = once._jdf.queryExecution().sparkPlan().toString()
    assert "HashAggregate" in plan and "Sort" not in plan


def test_plain_messages_are_cut_as_the_parser_reads_them(spark):
    numbers = ["1", "0", "-7", "-0.0", "0.1", "1E5", "1.2480000123E7", "-3.25e-2", "123456789012345.125"]
    by_parser = ["-0", "01", ".5", "1.", "+1", "NaN", "1e400", "12345678901234567890123"]
    # Made-up messages, each a second time with a space at its end, which leaves it to the parser.
    text = '{"m_name": "%s", "m_value": %s, "m_timestamp": "%s"}'
    time = "2024-01-01 00:00:00"
    plain = [text % ("TH1", n, time) for n in numbers] + [text % (" a,b:{}", "1", time), text % ("", "1", time), text % ("TH1", "1", "2024-02-30 00:00:00.5")]
    others = [text % ("TH1", n, time) for n in by_parser] + [text % ("T\\u0048", "1", time), text % ("\u0422H1", "1", time), text % ("TH1", "1", time) + "{}"]
    texts = plain + others
    both = topic(spark, [("", "gw-1", t) for t in texts] + [("", "gw-1", t + " ") for t in texts])
    cut = both.withColumns(msg._plain_fields(F.col("value"))).where("_plain").select("value").collect()
    assert sorted(r[0] for r in cut) == sorted(plain)
    rows = msg.parse_readings(both).select("offset", "m_name", F.col("m_value").cast("string"), "m_timestamp", "reason").collect()
    read = {r[0]: tuple(r[1:]) for r in rows}
    assert [read[i] for i in range(len(texts))] == [read[i + len(texts)] for i in range(len(texts))]
