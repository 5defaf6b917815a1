"""Data-quality and operations reports over the intake.

These reports help a team fix feeds at the source: unknown sensor names, repeated
deliveries and conflicting versions, how late readings arrive, whether late
labels match measured ages, and meter resets. All are grouped aggregates with
partial aggregation before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake import registry
from sensorlake.functions.timefmt import day_start
from sensorlake.sources.messages import RECORD_KEY


def unknown_sensors(readings: DataFrame) -> DataFrame:
    """Per site (NULL is a group) and unregistered name: records, first and last reading time."""
    unknown = readings.where(~F.col("m_name").isin(list(registry.SENSORS)))
    return unknown.groupBy("site", "m_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("m_timestamp").alias("first_ts"),
        F.max("m_timestamp").alias("last_ts"),
    )


def duplicates(parsed: DataFrame) -> DataFrame:
    """Repeated deliveries and conflicting versions per site, from parsed messages with copies still in.

    One chain of aggregates: per record (topic, partition, offset), counting
    its copies; per site, sensor name and time, counting versions and
    comparing values; per site. The first shuffles on the record key, which
    no site can skew; the others carry partial aggregates. Corrupt records
    have no name or time, so they form their own key per site and count only
    as rows and records.
    """
    per_record = parsed.where(F.col("site").isNotNull()).groupBy(*RECORD_KEY).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.first("site").alias("site"),
        F.first("m_name").alias("m_name"),
        F.first("m_timestamp").alias("m_timestamp"),
        F.first("m_value").alias("m_value"),
    )
    per_key = per_record.groupBy("site", "m_name", "m_timestamp").agg(
        F.sum("_rows").alias("_rows"),
        F.count(F.lit(1)).alias("_records"),
        F.min("m_value").alias("_low"),
        F.max("m_value").alias("_high"),
    )
    is_reading = F.col("m_name").isNotNull()
    per_site = per_key.groupBy("site").agg(
        F.sum("_rows").alias("rows"),
        F.sum("_records").alias("records"),
        F.sum(F.when(is_reading, F.col("_records")).otherwise(0)).alias("readings"),
        F.sum(F.when(is_reading, 1).otherwise(0)).alias("reading_keys"),
        # Two or more distinct non-NULL values exactly when the least and greatest differ.
        F.sum(F.when(is_reading & (F.col("_low") != F.col("_high")), 1).otherwise(0)).alias("conflicting_keys"),
    )
    return per_site.select(
        "site",
        F.col("rows").cast("bigint").alias("rows"),
        F.col("records").cast("bigint").alias("records"),
        (F.col("rows") - F.col("records")).cast("bigint").alias("copies"),
        F.col("readings").cast("bigint").alias("readings"),
        F.col("reading_keys").cast("bigint").alias("reading_keys"),
        (F.col("readings") - F.col("reading_keys")).cast("bigint").alias("extra_versions"),
        F.col("conflicting_keys").cast("bigint").alias("conflicting_keys"),
    )


def lag_profile(classified: DataFrame) -> DataFrame:
    """Per site and UTC day of event time: readings, counts per verdict and the greatest age."""
    def count_of(v: str):
        return F.sum(F.when(F.col("verdict") == v, 1).otherwise(0)).cast("bigint").alias(v)

    return classified.groupBy("site", day_start(F.col("m_timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        count_of("on_time"),
        count_of("processed"),
        count_of("rejected"),
        F.max("age_us").alias("max_age_us"),
    )


def label_audit(labelled: DataFrame) -> DataFrame:
    """Per site, late label and measured verdict: number of records."""
    return labelled.groupBy("site", F.col("series").alias("label"), "verdict").agg(
        F.count(F.lit(1)).alias("records")
    )


def meter_resets(report: DataFrame) -> DataFrame:
    """Site-days on which a meter's daily difference is below 0."""
    stacked = report.select(
        "site",
        "day",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(m).alias("meter"), F.col(registry.DIFF_SERIES[m]).alias("diff"))
                    for m in registry.METERS
                ]
            )
        ).alias("d"),
    )
    return stacked.select("site", "day", F.col("d.meter").alias("meter"), F.col("d.diff").alias("diff")).where(
        F.col("diff") < 0
    )
