"""Dashboard answers then and now, on small made-up readings of one site."""

from __future__ import annotations

from datetime import datetime, timedelta

from sensorlake.operators import answers

T0 = datetime(2024, 1, 10)
READINGS = "topic STRING, partition INT, offset BIGINT, site STRING, m_name STRING, m_value DOUBLE, m_timestamp TIMESTAMP, arrival TIMESTAMP"
REQUESTS = "request_id BIGINT, received_at TIMESTAMP, site_code STRING, targets ARRAY<STRUCT<target STRING>>, range_from TIMESTAMP, range_to TIMESTAMP"


def hour(h: float) -> datetime:
    return T0 + timedelta(hours=h)


def readings(spark, *rows):
    """Rows of (name, value, hour of the reading, hour of its arrival)."""
    made = [("t", 0, i, "a", name, value, hour(at), hour(came)) for i, (name, value, at, came) in enumerate(rows)]
    return spark.createDataFrame(made, READINGS)


def counts(spark, main, late, *requests):
    """Requests are rows of (hour of the request, site, targets, first hour, last hour)."""
    made = [
        (i, hour(seen), site, None if targets is None else [(t,) for t in targets], None if lo is None else hour(lo), None if hi is None else hour(hi))
        for i, (seen, site, targets, lo, hi) in enumerate(requests)
    ]
    found = answers.audit(spark.createDataFrame(made, REQUESTS), readings(spark, *main), readings(spark, *late))
    return {(r["request_id"], r["target"]): (r["points_then"], r["points_now"], r["changed"]) for r in found.collect()}


def test_corrected_late_and_running_values(spark):
    main = [
        ("HVAC1", 1.0, 1, 1),
        ("HVAC1", 5.0, 1, 30),  # a correction on the next day
        ("HVAC1", 2.0, 2, 2),
        ("HVAC1", None, 3, 3),
        ("HVAC1", 4.0, 3, 31),  # NULL until then
        ("HVAC1", 7.0, 26, 26),
    ]
    late = [("W1_toprocess", 3.0, 1, 40)]
    got = counts(
        spark,
        main,
        late,
        (2.5, "a", ["HVAC1_raw", "HVAC1_aggr", "late_processed"], None, None),
        (30, "a", ["HVAC1_raw", "HVAC1_aggr", "Etot_AggDayRest"], 0, 23),
        (50, "a", ["HVAC1_raw", "HVAC1_aggr", "late_processed", "Etot_aggr"], None, 5),
        (50, "a", ["HVAC1_raw"], 5, 1),
        (50, "elsewhere", ["HVAC1_raw", "no_series"], None, None),
        (50, None, ["HVAC1_aggr"], None, None),
        (50, "a", None, None, None),
        (50, "a", [], None, None),
    )
    assert got == {
        (0, "HVAC1_raw"): (2, 4, 1),
        (0, "HVAC1_aggr"): (1, 2, 1),
        (0, "late_processed"): (0, 1, 0),
        (1, "HVAC1_raw"): (3, 3, 1),
        (1, "HVAC1_aggr"): (1, 1, 1),
        (1, "Etot_AggDayRest"): (1, 1, 1),
        (2, "HVAC1_raw"): (4, 4, 0),
        (2, "HVAC1_aggr"): (2, 2, 0),
        (2, "late_processed"): (1, 1, 0),
        (2, "Etot_aggr"): (0, 0, 0),
        (3, "HVAC1_raw"): (0, 0, 0),
        (4, "HVAC1_raw"): (0, 0, 0),
        (5, "HVAC1_aggr"): (0, 0, 0),
    }


def test_without_readings(spark):
    assert counts(spark, [], [], (1, "a", ["TH1_raw", "TH1_aggr"], None, None)) == {(0, "TH1_raw"): (0, 0, 0), (0, "TH1_aggr"): (0, 0, 0)}


def test_days_are_summed_once_for_all_series(spark):
    """Daily and balance series both use the daily rows, which are kept as tables instead of being worked out for each of them."""
    times = spark.createDataFrame([("a", hour(5))], "site STRING, asof TIMESTAMP")
    then, now = answers.daily_as_of(times, readings(spark, ("HVAC1", 1.0, 1, 1), ("HVAC1", 2.0, 2, 30)))
    assert then.inputFiles() and now.inputFiles()
    assert [r["window_daily_values"] for df in (then, now) for r in df.collect()] == [1.0, 3.0]
