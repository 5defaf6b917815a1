"""Energy and water balance: align the daily values, take meter differences, find the unaccounted rest.

For every site and day on which any registered sensor reported, the seven
balance sensors are lined up: a sensor that was silent that day keeps its
latest earlier value, one never seen is 0, and ``complete`` says whether all
seven reported. The meters' daily differences subtract the previous aligned
row (0, or the gateway's initial reading, on the first row), without clamping,
so a meter reset shows as a negative day. The rest is the difference minus
the sub-meters.

The window runs per site over one row per day, after the distributed rollup
has reduced the readings; a site's days are few, so no window partition grows
with the readings. Sites never affect each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake import registry

BALANCE_COLUMNS = ("Etot_DailyDiff", "Wtot_DailyDiff", "Etot_AggDayRest", "Wtot_AggDayRest", "complete")


def day_grid(daily: DataFrame, keys: tuple[str, ...] = ("site",)) -> DataFrame:
    """One row per keys and day with each balance sensor's value that day (NULL when silent)."""
    registered = daily.where(F.col("m_name").isin(list(registry.SENSORS)))
    cols = [
        F.max(F.when(F.col("m_name") == s, F.col("window_daily_values"))).alias(s)
        for s in registry.BALANCE_SENSORS
    ]
    present = [
        F.max(F.when(F.col("m_name") == s, F.lit(1)).otherwise(F.lit(0))).alias(f"_has_{s}")
        for s in registry.BALANCE_SENSORS
    ]
    return registered.groupBy(*keys, "day").agg(*cols, *present)


def align(daily: DataFrame, keys: tuple[str, ...] = ("site",)) -> DataFrame:
    """Aligned balance rows ``(*keys, day, Etot, HVAC1, HVAC2, MiAC1, MiAC2, Wtot, W1, complete)``."""
    grid = day_grid(daily, keys)
    w = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = [
        F.coalesce(F.last(F.col(s), ignorenulls=True).over(w), F.lit(0.0)).alias(s)
        for s in registry.BALANCE_SENSORS
    ]
    complete = sum(F.col(f"_has_{s}") for s in registry.BALANCE_SENSORS) == len(registry.BALANCE_SENSORS)
    return grid.select(*keys, "day", *carried, complete.alias("complete"))


def balance(
    aligned: DataFrame,
    keys: tuple[str, ...] = ("site",),
    initial: dict[str, str] | None = None,
) -> DataFrame:
    """Daily differences and rests of the aligned rows.

    ``initial`` maps a meter to a column of ``aligned`` holding the reading
    its first difference starts from; without one, the first difference is
    taken against 0.
    """
    w = Window.partitionBy(*keys).orderBy("day")
    out = aligned
    for meter in registry.METERS:
        start = F.lit(0.0)
        if initial and meter in initial:
            start = F.coalesce(F.col(initial[meter]), F.lit(0.0))
        previous = F.coalesce(F.lag(F.col(meter), 1).over(w), start)
        out = out.withColumn(registry.DIFF_SERIES[meter], F.col(meter) - previous)
    for meter, subs in registry.SUB_METERS.items():
        rest = F.col(registry.DIFF_SERIES[meter])
        for sub in subs:
            rest = rest - F.col(sub)
        out = out.withColumn(registry.REST_SERIES[meter], rest)
    return out


def balance_report(daily: DataFrame, keys: tuple[str, ...] = ("site",), initial=None) -> DataFrame:
    """``(*keys, day, Etot_DailyDiff, Wtot_DailyDiff, Etot_AggDayRest, Wtot_AggDayRest, complete)``."""
    return balance(align(daily, keys), keys, initial).select(*keys, "day", *BALANCE_COLUMNS)


def with_initial_meters(aligned: DataFrame, sites: DataFrame) -> DataFrame:
    """Attach the gateways' initial meter readings to aligned rows by site code.

    The site registry has one row per gateway, a size bounded by the number
    of buildings rather than by the readings, and is joined on the site key.
    """
    initial = sites.select(
        F.col("site_code").alias("site"),
        F.col("etot_initial").alias("_etot_initial"),
        F.col("wtot_initial").alias("_wtot_initial"),
    ).dropDuplicates(["site"])
    return aligned.join(initial, "site", "left")


def gap_report(daily: DataFrame, keys: tuple[str, ...] = ("site",)) -> DataFrame:
    """Site-days on which a registered sensor (motion aside) was silent, and whether a value was carried.

    ``carried_forward`` is true when the sensor reported on some earlier day of
    the same site. Each sensor's first day comes from one window per site over
    one row per day, so the work does not grow with the readings.
    """
    registered = daily.where(F.col("m_name").isin(list(registry.SENSORS)))
    per_day = registered.groupBy(*keys, "day").agg(F.collect_set("m_name").alias("_seen"))
    site = Window.partitionBy(*keys)
    firsts = [
        F.min(F.when(F.array_contains(F.col("_seen"), s), F.col("day"))).over(site).alias(f"_first_{s}")
        for s in registry.GAP_SENSORS
    ]
    with_firsts = per_day.select(*keys, "day", "_seen", *firsts)
    entries = F.array(
        *[F.struct(F.lit(s).alias("m_name"), F.col(f"_first_{s}").alias("first")) for s in registry.GAP_SENSORS]
    )
    missing = F.filter(entries, lambda e: ~F.array_contains(F.col("_seen"), e["m_name"]))
    exploded = with_firsts.select(*keys, "day", F.explode(missing).alias("gap"))
    return exploded.select(
        *keys,
        "day",
        F.col("gap.m_name").alias("m_name"),
        F.coalesce(F.col("gap.first") < F.col("day"), F.lit(False)).alias("carried_forward"),
    )
