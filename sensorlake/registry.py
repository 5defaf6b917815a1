"""The sensor registry and the catalog of served series.

A building reports ten sensors. Each has a daily rule (mean, sum or maximum);
the four energy sub-meters and the water sub-meter belong to a cumulative
meter, whose daily difference they should add up to. The registry drives the
rollup, the balance and the catalog of 24 served series, so no query names a
sensor by hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The ten registered sensors, in the order the buildings report them (names are case-sensitive).
SENSORS = ("TH1", "TH2", "HVAC1", "HVAC2", "MiAC1", "MiAC2", "W1", "MOV1", "Etot", "Wtot")

# Daily rule of each sensor: temperatures are averaged, cumulative meters take the day's maximum,
# everything else (energy and water sub-meters, motion events) is summed.
RULES = {
    "TH1": "avg",
    "TH2": "avg",
    "HVAC1": "sum",
    "HVAC2": "sum",
    "MiAC1": "sum",
    "MiAC2": "sum",
    "W1": "sum",
    "MOV1": "sum",
    "Etot": "max",
    "Wtot": "max",
}

# Cumulative meters and the sub-meters whose daily sums they should cover.
SUB_METERS = {"Etot": ("HVAC1", "HVAC2", "MiAC1", "MiAC2"), "Wtot": ("W1",)}
METERS = tuple(SUB_METERS)

# The seven sensors the energy and water balance lines up per day.
BALANCE_SENSORS = ("Etot", "HVAC1", "HVAC2", "MiAC1", "MiAC2", "Wtot", "W1")

# Balance series: the meters' daily differences and the rest no sub-meter accounts for.
DIFF_SERIES = {"Etot": "Etot_DailyDiff", "Wtot": "Wtot_DailyDiff"}
REST_SERIES = {"Etot": "Etot_AggDayRest", "Wtot": "Wtot_AggDayRest"}
BALANCE_SERIES = ("Etot_DailyDiff", "Wtot_DailyDiff", "Etot_AggDayRest", "Wtot_AggDayRest")

# Late channel: the label that marks a late reading for processing, and the two late series.
LATE_PROCESS_LABEL = "W1_toprocess"
LATE_PROCESSED = "late_processed"
LATE_REJECTED = "late_rejected"
LATE_NAME = "W1"

RAW_SUFFIX = "_raw"
AGGR_SUFFIX = "_aggr"

# Motion has no balance role and no gap meaning; the gap report leaves it out.
GAP_SENSORS = tuple(s for s in SENSORS if s != "MOV1")


def avg_sensors() -> tuple[str, ...]:
    return tuple(s for s in SENSORS if RULES[s] == "avg")


def sum_sensors() -> tuple[str, ...]:
    return tuple(s for s in SENSORS if RULES[s] == "sum")


def max_sensors() -> tuple[str, ...]:
    return tuple(s for s in SENSORS if RULES[s] == "max")


def aggr_sensors() -> tuple[str, ...]:
    """Sensors whose daily values are served as ``<sensor>_aggr``; the meters are not."""
    return tuple(s for s in SENSORS if s not in METERS)


def served_series() -> list[tuple[str, str]]:
    """The 24 servable series and their kind, in catalog order."""
    out = [(s + RAW_SUFFIX, "raw") for s in SENSORS]
    out += [(s + AGGR_SUFFIX, "aggr") for s in aggr_sensors()]
    out += [(s, "balance") for s in BALANCE_SERIES]
    out += [(LATE_PROCESSED, "late"), (LATE_REJECTED, "late")]
    return out


def known_targets() -> tuple[str, ...]:
    """Every series name a request may ask for: the 24 served ones plus the two never-filled meter aggregates."""
    return tuple(name for name, _ in served_series()) + tuple(m + AGGR_SUFFIX for m in METERS)


def registry_frame(spark: SparkSession) -> DataFrame:
    """The registry as a ten-row DataFrame: name, daily rule and parent meter."""
    parent = {sub: meter for meter, subs in SUB_METERS.items() for sub in subs}
    rows = [(s, RULES[s], parent.get(s)) for s in SENSORS]
    return spark.createDataFrame(rows, "m_name STRING, rule STRING, parent_meter STRING")


def series_catalog_frame(spark: SparkSession) -> DataFrame:
    """The 24 served series as a DataFrame of (series, kind)."""
    return spark.createDataFrame(served_series(), "series STRING, kind STRING")
