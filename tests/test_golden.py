"""A hand-computed case for the rollup and the balance, and the properties they must keep."""

from __future__ import annotations

from datetime import datetime

import pytest

from sensorlake.operators import balance as bal
from sensorlake.operators.rollup import daily_rollup

# Made-up readings of one building over two and a half days: all ten sensors, a reading on each side
# of midnight, a motion event sent twice under two records, a silent sub-meter on day 2, an open day 3.
GOLDEN = [
    (1, "TH1", 20.0, "2023-01-01 00:00:00"),
    (2, "TH2", 18.0, "2023-01-01 00:00:00"),
    (3, "HVAC1", 10.0, "2023-01-01 00:00:00"),
    (4, "HVAC2", 100.0, "2023-01-01 00:00:00"),
    (5, "MiAC1", 50.0, "2023-01-01 00:00:00"),
    (6, "MiAC2", 60.0, "2023-01-01 00:00:00"),
    (7, "W1", 0.5, "2023-01-01 00:00:00"),
    (8, "MOV1", 1.0, "2023-01-01 08:15:30"),
    (9, "MOV1", 1.0, "2023-01-01 08:15:30"),
    (10, "TH1", 30.0, "2023-01-01 23:45:00"),
    (11, "HVAC1", 30.0, "2023-01-01 23:45:00"),
    (12, "W1", 0.25, "2023-01-01 23:45:00"),
    (13, "Etot", 62000.0, "2023-01-01 23:45:00"),
    (14, "Wtot", 100.0, "2023-01-01 23:45:00"),
    (15, "TH1", 12.0, "2023-01-02 00:00:00"),
    (16, "HVAC1", 20.0, "2023-01-02 00:00:00"),
    (17, "HVAC2", 70.0, "2023-01-02 00:00:00"),
    (18, "MiAC1", 5.0, "2023-01-02 00:00:00"),
    (19, "W1", 1.0, "2023-01-02 00:00:00"),
    (20, "Etot", 125000.0, "2023-01-02 23:45:00"),
    (21, "Wtot", 195.0, "2023-01-02 23:45:00"),
    (22, "TH1", 22.0, "2023-01-03 00:00:00"),
]

EXPECTED_DAILY = {
    ("2023-01-01", "TH1"): 25.0,
    ("2023-01-01", "TH2"): 18.0,
    ("2023-01-01", "HVAC1"): 40.0,
    ("2023-01-01", "HVAC2"): 100.0,
    ("2023-01-01", "MiAC1"): 50.0,
    ("2023-01-01", "MiAC2"): 60.0,
    ("2023-01-01", "W1"): 0.75,
    ("2023-01-01", "MOV1"): 2.0,
    ("2023-01-01", "Etot"): 62000.0,
    ("2023-01-01", "Wtot"): 100.0,
    ("2023-01-02", "TH1"): 12.0,
    ("2023-01-02", "HVAC1"): 20.0,
    ("2023-01-02", "HVAC2"): 70.0,
    ("2023-01-02", "MiAC1"): 5.0,
    ("2023-01-02", "W1"): 1.0,
    ("2023-01-02", "Etot"): 125000.0,
    ("2023-01-02", "Wtot"): 195.0,
    ("2023-01-03", "TH1"): 22.0,
}

EXPECTED_BALANCE = {
    "2023-01-01": (62000.0, 100.0, 61750.0, 99.25, True),
    "2023-01-02": (63000.0, 95.0, 62845.0, 94.0, False),
    "2023-01-03": (0.0, 0.0, -155.0, -1.0, False),
}


def readings_frame(spark, rows, site="site-a"):
    data = [
        (site, name, value, datetime.strptime(ts, "%Y-%m-%d %H:%M:%S"), seq) for seq, name, value, ts in rows
    ]
    return spark.createDataFrame(data, "site STRING, m_name STRING, m_value DOUBLE, m_timestamp TIMESTAMP, offset BIGINT")


def as_daily_map(df):
    return {(r["day"].strftime("%Y-%m-%d"), r["m_name"]): r["window_daily_values"] for r in df.collect()}


def test_daily_rollup_golden(spark):
    daily = daily_rollup(readings_frame(spark, GOLDEN))
    got = as_daily_map(daily)
    assert got == pytest.approx(EXPECTED_DAILY)
    last = {(r["day"].strftime("%Y-%m-%d"), r["m_name"]): r["the_timestamp"] for r in daily.collect()}
    assert last[("2023-01-01", "TH1")] == datetime(2023, 1, 1, 23, 45)


def test_balance_golden(spark):
    report = bal.balance_report(daily_rollup(readings_frame(spark, GOLDEN)))
    got = {
        r["day"].strftime("%Y-%m-%d"): (
            r["Etot_DailyDiff"],
            r["Wtot_DailyDiff"],
            r["Etot_AggDayRest"],
            r["Wtot_AggDayRest"],
            r["complete"],
        )
        for r in report.collect()
    }
    assert set(got) == set(EXPECTED_BALANCE)
    for day, expected in EXPECTED_BALANCE.items():
        assert got[day][:4] == pytest.approx(expected[:4]), day
        assert got[day][4] == expected[4], day


def test_sites_do_not_affect_each_other(spark):
    other = [(seq + 100, name, value * 3, ts) for seq, name, value, ts in GOLDEN if name != "TH1"]
    both = readings_frame(spark, GOLDEN, "site-a").unionByName(readings_frame(spark, other, "site-b"))
    alone = bal.balance_report(daily_rollup(readings_frame(spark, GOLDEN, "site-a"))).collect()
    mixed = bal.balance_report(daily_rollup(both)).where("site = 'site-a'").collect()
    assert sorted(map(tuple, alone)) == sorted(map(tuple, mixed))


def test_balance_laws(spark):
    report = bal.balance_report(daily_rollup(readings_frame(spark, GOLDEN))).collect()
    aligned = {r["day"]: r for r in bal.align(daily_rollup(readings_frame(spark, GOLDEN))).collect()}
    rows = sorted(report, key=lambda r: r["day"])
    # Differences add up to the last aligned meter reading.
    assert sum(r["Etot_DailyDiff"] for r in rows) == pytest.approx(aligned[rows[-1]["day"]]["Etot"])
    assert sum(r["Wtot_DailyDiff"] for r in rows) == pytest.approx(aligned[rows[-1]["day"]]["Wtot"])
    for r in rows:
        a = aligned[r["day"]]
        subs = a["HVAC1"] + a["HVAC2"] + a["MiAC1"] + a["MiAC2"]
        assert r["Etot_AggDayRest"] + subs == pytest.approx(r["Etot_DailyDiff"])
        assert r["Wtot_AggDayRest"] + a["W1"] == pytest.approx(r["Wtot_DailyDiff"])


def test_meter_reset_gives_negative_difference(spark):
    rows = [(1, "Wtot", 195.0, "2023-01-01 23:45:00"), (2, "Wtot", 10.0, "2023-01-02 23:45:00")]
    report = bal.balance_report(daily_rollup(readings_frame(spark, rows))).orderBy("day").collect()
    assert [r["Wtot_DailyDiff"] for r in report] == [195.0, -185.0]


def test_row_order_and_partitioning_do_not_matter(spark):
    base = readings_frame(spark, GOLDEN)
    shuffled = base.repartition(5).orderBy("m_value")
    assert as_daily_map(daily_rollup(base)) == pytest.approx(as_daily_map(daily_rollup(shuffled)))
