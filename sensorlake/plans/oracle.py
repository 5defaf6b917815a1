"""Reference SQL for DuckDB: what each job returns, stated independently of the Spark code.

The tests run these statements in DuckDB over the same Parquet tables
(registered as views named after the tables) and compare the rows with the
Spark jobs. They are written for clarity, not speed, and share common table
expressions for parsing the topics, the daily rollup, the balance and the
series store. DuckDB must run with ``SET TimeZone = 'UTC'``.
"""

from __future__ import annotations

# Numeric JSON types as DuckDB reports them; a reading's m_value must be one of these or null.
_NUMERIC_JSON = "('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT', 'UHUGEINT', 'INTEGER')"
_TIME_RE = r"'\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,3})?'"
_CELL_TIME_RE = r"'\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?'"
_SENSORS = "('TH1', 'TH2', 'HVAC1', 'HVAC2', 'MiAC1', 'MiAC2', 'W1', 'MOV1', 'Etot', 'Wtot')"


def _site(col: str) -> str:
    return rf"NULLIF(regexp_replace({col}, '^[\s\xa0]+|[\s\xa0]+$', '', 'g'), '')"


def parsed_topic(table: str, alias: str) -> str:
    """CTEs ``{alias}`` with one row per record: site, arrival, reason and the parsed reading fields."""
    return f"""
{alias}_rows AS (
  SELECT DISTINCT ON (topic, "partition", "offset")
         topic, "partition", "offset", key, value, timezone('UTC', "timestamp") AS arrival
  FROM {table}
),
{alias}_q AS (
  SELECT *,
         {_site('key')} AS site,
         json_type(j, '$.m_name') AS name_type,
         json_extract_string(j, '$.m_name') AS name_text,
         json_type(j, '$.m_timestamp') AS ts_type,
         json_extract_string(j, '$.m_timestamp') AS ts_text,
         json_type(j, '$.m_value') AS value_type,
         json_extract_string(j, '$.m_value') AS value_text
  FROM (SELECT *, CASE WHEN value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
                       THEN value END AS j
        FROM {alias}_rows)
),
{alias}_r AS (
  SELECT *,
         CASE WHEN ts_type = 'VARCHAR' AND regexp_full_match(ts_text, {_TIME_RE})
              THEN TRY_CAST(ts_text AS TIMESTAMP) END AS ts_parsed
  FROM {alias}_q
),
{alias} AS (
  SELECT topic, "partition", "offset", key, value, site, arrival, reason,
         reason IS NOT NULL AS is_corrupt,
         CASE WHEN reason IS NULL THEN name_text END AS m_name,
         CASE WHEN reason IS NULL AND value_type IN {_NUMERIC_JSON} THEN CAST(value_text AS DOUBLE) END AS m_value,
         CASE WHEN reason IS NULL THEN ts_parsed END AS m_timestamp
  FROM (SELECT *,
               CASE WHEN j IS NULL OR name_type IS DISTINCT FROM 'VARCHAR' THEN 'bad_json'
                    WHEN ts_parsed IS NULL THEN 'bad_timestamp'
                    WHEN value_type IS NOT NULL AND value_type <> 'NULL' AND value_type NOT IN {_NUMERIC_JSON}
                         THEN 'bad_value'
               END AS reason
        FROM {alias}_r)
)"""


MAIN = parsed_topic("sensor_messages", "main_parsed")
LATE = parsed_topic("late_messages", "late_parsed")

READINGS = f"""{MAIN},
readings AS (SELECT * FROM main_parsed WHERE NOT is_corrupt AND site IS NOT NULL)"""

LATE_READINGS = f"""{LATE},
late_readings AS (SELECT * FROM late_parsed WHERE NOT is_corrupt AND site IS NOT NULL)"""

DAILY = f"""{READINGS},
daily AS (
  SELECT site, m_name, date_trunc('day', m_timestamp) AS day, max(m_timestamp) AS the_timestamp,
         CASE WHEN m_name IN ('TH1', 'TH2') THEN avg(m_value)
              WHEN m_name IN ('Etot', 'Wtot') THEN max(m_value)
              ELSE sum(m_value) END AS window_daily_values
  FROM readings
  WHERE m_name IN {_SENSORS} AND m_value IS NOT NULL
  GROUP BY site, m_name, date_trunc('day', m_timestamp)
)"""


def _balance_ctes(daily: str, prefix: str = "") -> str:
    """CTEs ``aligned`` and ``report``, their names after ``prefix``, over a CTE of daily rows named ``{daily}``."""
    sensors = ["Etot", "HVAC1", "HVAC2", "MiAC1", "MiAC2", "Wtot", "W1"]
    pivot = ",\n         ".join(
        f"max(CASE WHEN m_name = '{s}' THEN window_daily_values END) AS d_{s}" for s in sensors
    )
    carried = ",\n         ".join(
        f"coalesce(last_value(d_{s} IGNORE NULLS) OVER (PARTITION BY site ORDER BY day "
        f"ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0.0) AS {s}"
        for s in sensors
    )
    complete = " AND ".join(f"d_{s} IS NOT NULL" for s in sensors)
    return f"""
{prefix}grid AS (
  SELECT site, day,
         {pivot}
  FROM {daily} WHERE m_name IN {_SENSORS}
  GROUP BY site, day
),
{prefix}aligned AS (
  SELECT site, day,
         {carried},
         ({complete}) AS complete
  FROM {prefix}grid
),
{prefix}report AS (
  SELECT site, day, Etot_DailyDiff, Wtot_DailyDiff,
         Etot_DailyDiff - HVAC1 - HVAC2 - MiAC1 - MiAC2 AS Etot_AggDayRest,
         Wtot_DailyDiff - W1 AS Wtot_AggDayRest,
         complete
  FROM (SELECT *,
               Etot - coalesce(lag(Etot) OVER (PARTITION BY site ORDER BY day), 0.0) AS Etot_DailyDiff,
               Wtot - coalesce(lag(Wtot) OVER (PARTITION BY site ORDER BY day), 0.0) AS Wtot_DailyDiff
        FROM {prefix}aligned)
)"""


BALANCE = DAILY + "," + _balance_ctes("daily")

STORE = f"""{BALANCE},
{LATE_READINGS},
raw_points AS (
  SELECT site, m_name || '_raw' AS series, m_name AS name, m_timestamp AS ts, m_value AS value
  FROM (SELECT *, row_number() OVER (PARTITION BY site, m_name, m_timestamp
                                     ORDER BY arrival DESC, "partition" DESC, "offset" DESC) AS k
        FROM readings WHERE m_name IN {_SENSORS})
  WHERE k = 1
),
late_points AS (
  SELECT site, series, 'W1' AS name, m_timestamp AS ts, m_value AS value
  FROM (SELECT *, CASE WHEN m_name = 'W1_toprocess' THEN 'late_processed' ELSE 'late_rejected' END AS series,
               row_number() OVER (PARTITION BY site,
                                  CASE WHEN m_name = 'W1_toprocess' THEN 'late_processed' ELSE 'late_rejected' END,
                                  m_timestamp
                                  ORDER BY arrival DESC, "partition" DESC, "offset" DESC) AS k
        FROM late_readings)
  WHERE k = 1
),
aggr_points AS (
  SELECT site, m_name || '_aggr' AS series, m_name AS name, day AS ts, window_daily_values AS value
  FROM daily WHERE m_name NOT IN ('Etot', 'Wtot')
),
balance_points AS (
  SELECT site, series, series AS name, day AS ts, value
  FROM report UNPIVOT (value FOR series IN (Etot_DailyDiff, Wtot_DailyDiff, Etot_AggDayRest, Wtot_AggDayRest))
),
store AS (
  SELECT * FROM raw_points UNION ALL SELECT * FROM aggr_points
  UNION ALL SELECT * FROM balance_points UNION ALL SELECT * FROM late_points
)"""


def _daily_one(name: str) -> str:
    return f"""WITH {DAILY}
SELECT site, day, the_timestamp, window_daily_values FROM daily WHERE m_name = '{name}'"""


FEED = f"""
feed_rows AS (
  SELECT DISTINCT ON (topic, "partition", "offset")
         topic, "partition", "offset", key, value, timezone('UTC', "timestamp") AS arrival
  FROM daily_messages
),
feed_q AS (
  SELECT *, {_site('key')} AS site,
         json_type(j, '$.m_name') AS name_type, json_extract_string(j, '$.m_name') AS name_text,
         json_type(j, '$.the_timestamp') AS ts_type, json_extract_string(j, '$.the_timestamp') AS ts_text,
         json_type(j, '$.window_daily_values') AS value_type,
         json_extract_string(j, '$.window_daily_values') AS value_text
  FROM (SELECT *, CASE WHEN value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
                       THEN value END AS j FROM feed_rows)
),
feed AS (
  SELECT "partition", "offset", site, arrival,
         NOT ok AS is_corrupt,
         CASE WHEN ok THEN name_text END AS m_name,
         CASE WHEN ok THEN ts_parsed END AS the_timestamp,
         CASE WHEN ok THEN date_trunc('day', ts_parsed) END AS day,
         CASE WHEN ok THEN CAST(value_text AS DOUBLE) END AS window_daily_values
  FROM (SELECT *, (j IS NOT NULL AND name_type = 'VARCHAR' AND ts_parsed IS NOT NULL
                   AND value_type IN {_NUMERIC_JSON}) AS ok
        FROM (SELECT *, CASE WHEN ts_type = 'VARCHAR' AND regexp_full_match(ts_text, {_TIME_RE})
                             THEN TRY_CAST(ts_text AS TIMESTAMP) END AS ts_parsed FROM feed_q))
),
kept AS (
  SELECT site, m_name, day, the_timestamp, window_daily_values
  FROM (SELECT *, row_number() OVER (PARTITION BY site, m_name, day
                                     ORDER BY arrival DESC, "partition" DESC, "offset" DESC) AS k
        FROM feed WHERE NOT is_corrupt AND site IS NOT NULL AND m_name IN {_SENSORS})
  WHERE k = 1
)"""

CELLS = f"""
cells AS (
  SELECT DISTINCT ON (table_name, row_key) * FROM stored_cells
),
cell_points AS (
  SELECT split_part(table_name, ':', 1) AS site,
         substr(table_name, strpos(table_name, ':') + 1) AS series,
         name,
         coalesce(CASE WHEN regexp_full_match(datetime, {_CELL_TIME_RE}) THEN TRY_CAST(datetime AS TIMESTAMP) END,
                  CASE WHEN regexp_full_match(row_key, {_CELL_TIME_RE}) THEN TRY_CAST(row_key AS TIMESTAMP) END) AS ts,
         CASE WHEN regexp_full_match(trim(value), '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?')
              THEN TRY_CAST(trim(value) AS DOUBLE) END AS value,
         row_key
  FROM cells
)"""


LEGACY = f"""{CELLS},
legacy AS (
  SELECT site, series, name, ts, value
  FROM (SELECT *, row_number() OVER (PARTITION BY site, series, ts ORDER BY row_key DESC) AS k
        FROM cell_points WHERE ts IS NOT NULL)
  WHERE k = 1
)"""

FLEET = f"""{STORE}, {FEED}, {_balance_ctes('kept', 'feed_')}, {LEGACY},
frame_cells AS (
  SELECT site_code AS site, m_name, timezone('UTC', ts) AS ts, m_value
  FROM sample_frames UNPIVOT (m_value FOR m_name IN (TH1, TH2, HVAC1, HVAC2, MiAC1, MiAC2, W1))
),
all_feeds AS (
  SELECT *, 'stream' AS feed, 1 AS rank FROM store
  UNION ALL
  SELECT site, m_name || '_aggr', m_name, day, window_daily_values, 'edge', 2 FROM kept WHERE m_name NOT IN ('Etot', 'Wtot')
  UNION ALL
  SELECT site, series, series, day, value, 'edge', 2
  FROM feed_report UNPIVOT (value FOR series IN (Etot_DailyDiff, Wtot_DailyDiff, Etot_AggDayRest, Wtot_AggDayRest))
  UNION ALL
  SELECT site, m_name || '_raw', m_name, ts, max(m_value), 'export', 3 FROM frame_cells GROUP BY site, m_name, ts
  UNION ALL
  SELECT site, m_name || '_aggr', m_name, date_trunc('day', ts),
         CASE WHEN m_name IN ('TH1', 'TH2') THEN avg(m_value) ELSE sum(m_value) END, 'export', 3
  FROM frame_cells GROUP BY site, m_name, date_trunc('day', ts)
  UNION ALL
  SELECT *, 'legacy', 4 FROM legacy
),
fleet AS (
  SELECT site, series, name, ts, value, feed
  FROM (SELECT *, row_number() OVER (PARTITION BY site, series, ts ORDER BY rank) AS k FROM all_feeds) WHERE k = 1
)"""


def _classified(source: str) -> str:
    return f"""SELECT *, epoch_us(arrival) - epoch_us(m_timestamp) AS age_us,
       CASE WHEN epoch_us(arrival) - epoch_us(m_timestamp) <= 900000000 THEN 'on_time'
            WHEN epoch_us(arrival) - epoch_us(m_timestamp) <= 172800000000 THEN 'processed'
            ELSE 'rejected' END AS verdict
FROM {source}"""


QUERIES: dict[str, str] = {
    "ingest_readings": f"""WITH {MAIN}
SELECT "partition", "offset", site, m_name, m_value, m_timestamp, arrival, is_corrupt,
       CASE WHEN is_corrupt THEN value END AS raw
FROM main_parsed""",
    "ingest_late": f"""WITH {LATE}
SELECT "partition", "offset", site, m_name, m_value, m_timestamp, arrival, is_corrupt,
       CASE WHEN is_corrupt THEN value END AS raw
FROM late_parsed""",
    "corrupt_message_quarantine": f"""WITH {MAIN}, {LATE},
both_topics AS (SELECT * FROM main_parsed UNION ALL SELECT * FROM late_parsed)
SELECT topic, "partition", "offset", key, value, coalesce(reason, CASE WHEN site IS NULL THEN 'no_site' END) AS reason
FROM both_topics WHERE reason IS NOT NULL OR site IS NULL""",
    "raw_passthrough": f"""WITH {MAIN}
SELECT "partition", "offset", site, m_name, m_timestamp, m_value FROM main_parsed WHERE NOT is_corrupt""",
    "ingest_raw_output": f"""WITH {MAIN}
SELECT site, m_name, m_timestamp, m_value FROM main_parsed WHERE NOT is_corrupt""",
    "filter_sensor": f"""WITH {READINGS}
SELECT "partition", "offset", site, m_name, m_timestamp, m_value FROM readings WHERE m_name IN ('HVAC1', 'MiAC2')""",
    "route_raw": f"""WITH {READINGS}
SELECT "partition", "offset", site, m_name || '_raw' AS series, m_name AS name, m_timestamp AS ts, m_value AS value,
       arrival
FROM readings WHERE m_name IN {_SENSORS}""",
    "route_late": f"""WITH {LATE_READINGS}
SELECT "partition", "offset", site,
       CASE WHEN m_name = 'W1_toprocess' THEN 'late_processed' ELSE 'late_rejected' END AS series,
       'W1' AS name, m_timestamp AS ts, m_value AS value, arrival
FROM late_readings""",
    "classify_lateness": f"""WITH {MAIN}, {LATE},
good AS (SELECT * FROM main_parsed WHERE NOT is_corrupt UNION ALL SELECT * FROM late_parsed WHERE NOT is_corrupt)
SELECT topic, "partition", "offset", site, m_name, m_timestamp, arrival, age_us, verdict
FROM ({_classified('good')})""",
    "arrival_lag_profile": f"""WITH {READINGS}
SELECT site, date_trunc('day', m_timestamp) AS day, count(*) AS readings,
       count(*) FILTER (WHERE verdict = 'on_time') AS on_time,
       count(*) FILTER (WHERE verdict = 'processed') AS processed,
       count(*) FILTER (WHERE verdict = 'rejected') AS rejected,
       max(age_us) AS max_age_us
FROM ({_classified('readings')})
GROUP BY site, date_trunc('day', m_timestamp)""",
    "late_label_audit": f"""WITH {LATE_READINGS}
SELECT site, CASE WHEN m_name = 'W1_toprocess' THEN 'late_processed' ELSE 'late_rejected' END AS label,
       verdict, count(*) AS records
FROM ({_classified('late_readings')})
GROUP BY ALL""",
    "unknown_sensor_report": f"""WITH {MAIN}
SELECT site, m_name, count(*) AS records, min(m_timestamp) AS first_ts, max(m_timestamp) AS last_ts
FROM main_parsed WHERE NOT is_corrupt AND m_name NOT IN {_SENSORS}
GROUP BY site, m_name""",
    "duplicate_delivery_report": f"""WITH {READINGS},
deliveries AS (
  SELECT site, count(*) AS rows, count(DISTINCT (topic, "partition", "offset")) AS records
  FROM (SELECT *, {_site('key')} AS site FROM sensor_messages) WHERE site IS NOT NULL GROUP BY site
),
keys AS (
  SELECT site, m_name, m_timestamp, count(*) AS n, count(DISTINCT m_value) AS vals
  FROM readings GROUP BY ALL
),
versions AS (
  SELECT site, sum(n) AS readings, count(*) AS reading_keys, count(*) FILTER (WHERE vals >= 2) AS conflicting_keys
  FROM keys GROUP BY site
)
SELECT d.site, d.rows, d.records, d.rows - d.records AS copies,
       coalesce(v.readings, 0) AS readings, coalesce(v.reading_keys, 0) AS reading_keys,
       coalesce(v.readings - v.reading_keys, 0) AS extra_versions, coalesce(v.conflicting_keys, 0) AS conflicting_keys
FROM deliveries d LEFT JOIN versions v USING (site)""",
    "daily_all_sensors": f"""WITH {DAILY}
SELECT site, m_name, day, the_timestamp, window_daily_values FROM daily""",
    "daily_avg_th1": _daily_one("TH1"),
    "daily_avg_th2": _daily_one("TH2"),
    "daily_sum_hvac1": _daily_one("HVAC1"),
    "daily_sum_hvac2": _daily_one("HVAC2"),
    "daily_sum_w1": _daily_one("W1"),
    "daily_sum_miac1": _daily_one("MiAC1"),
    "daily_sum_miac2": _daily_one("MiAC2"),
    "daily_sum_mov1": _daily_one("MOV1"),
    "daily_max_etot": _daily_one("Etot"),
    "daily_max_wtot": _daily_one("Wtot"),
    "late_inclusive_daily_rollup": f"""WITH {READINGS}, {LATE_READINGS},
both_readings AS (
  SELECT site, m_name, m_value, m_timestamp FROM readings WHERE m_name IN {_SENSORS}
  UNION ALL
  SELECT site, 'W1', m_value, m_timestamp FROM late_readings WHERE m_name = 'W1_toprocess'
)
SELECT site, m_name, date_trunc('day', m_timestamp) AS day, max(m_timestamp) AS the_timestamp,
       CASE WHEN m_name IN ('TH1', 'TH2') THEN avg(m_value)
            WHEN m_name IN ('Etot', 'Wtot') THEN max(m_value) ELSE sum(m_value) END AS window_daily_values
FROM both_readings WHERE m_value IS NOT NULL
GROUP BY site, m_name, date_trunc('day', m_timestamp)""",
    "unpivot_frame": """SELECT site_code AS site, m_name, timezone('UTC', ts) AS m_timestamp, m_value
FROM sample_frames UNPIVOT (m_value FOR m_name IN (TH1, TH2, HVAC1, HVAC2, MiAC1, MiAC2, W1))""",
    "frame_daily_rollup": """WITH r AS (
  SELECT site_code AS site, m_name, timezone('UTC', ts) AS m_timestamp, m_value
  FROM sample_frames UNPIVOT (m_value FOR m_name IN (TH1, TH2, HVAC1, HVAC2, MiAC1, MiAC2, W1))
)
SELECT site, m_name, date_trunc('day', m_timestamp) AS day, max(m_timestamp) AS the_timestamp,
       CASE WHEN m_name IN ('TH1', 'TH2') THEN avg(m_value) ELSE sum(m_value) END AS window_daily_values
FROM r GROUP BY site, m_name, date_trunc('day', m_timestamp)""",
    "route_daily": f"""WITH {DAILY}
SELECT site, m_name || '_aggr' AS series, m_name AS name, day AS ts, window_daily_values AS value
FROM daily WHERE m_name NOT IN ('Etot', 'Wtot')""",
    "sensor_gap_report": f"""WITH {DAILY},
site_days AS (SELECT DISTINCT site, day FROM daily),
gap_sensors AS (SELECT unnest(['TH1', 'TH2', 'HVAC1', 'HVAC2', 'MiAC1', 'MiAC2', 'W1', 'Etot', 'Wtot']) AS m_name),
firsts AS (SELECT site, m_name, min(day) AS first_day FROM daily GROUP BY ALL)
SELECT sd.site, sd.day, g.m_name, coalesce(f.first_day < sd.day, false) AS carried_forward
FROM site_days sd, gap_sensors g
LEFT JOIN firsts f ON f.site = sd.site AND f.m_name = g.m_name
WHERE NOT EXISTS (SELECT 1 FROM daily d WHERE d.site = sd.site AND d.day = sd.day AND d.m_name = g.m_name)""",
    "align_daily": f"""WITH {BALANCE}
SELECT site, day, Etot, HVAC1, HVAC2, MiAC1, MiAC2, Wtot, W1, complete FROM aligned""",
    "etot_daily_diff": f"WITH {BALANCE}\nSELECT site, day, Etot_DailyDiff FROM report",
    "wtot_daily_diff": f"WITH {BALANCE}\nSELECT site, day, Wtot_DailyDiff FROM report",
    "etot_day_rest": f"WITH {BALANCE}\nSELECT site, day, Etot_AggDayRest FROM report",
    "wtot_day_rest": f"WITH {BALANCE}\nSELECT site, day, Wtot_AggDayRest FROM report",
    "unaccounted_balance_report": f"WITH {BALANCE}\nSELECT * FROM report",
    "meter_reset_days": f"""WITH {BALANCE}
SELECT site, day, 'Etot' AS meter, Etot_DailyDiff AS diff FROM report WHERE Etot_DailyDiff < 0
UNION ALL
SELECT site, day, 'Wtot', Wtot_DailyDiff FROM report WHERE Wtot_DailyDiff < 0""",
    "balance_with_initial_meters": f"""WITH {BALANCE},
init AS (SELECT DISTINCT ON (site_code) site_code AS site, etot_initial, wtot_initial FROM sites)
SELECT site, day, Etot_DailyDiff, Wtot_DailyDiff,
       Etot_DailyDiff - HVAC1 - HVAC2 - MiAC1 - MiAC2 AS Etot_AggDayRest, Wtot_DailyDiff - W1 AS Wtot_AggDayRest,
       complete
FROM (SELECT a.*,
             Etot - coalesce(lag(Etot) OVER (PARTITION BY a.site ORDER BY day), i.etot_initial, 0.0) AS Etot_DailyDiff,
             Wtot - coalesce(lag(Wtot) OVER (PARTITION BY a.site ORDER BY day), i.wtot_initial, 0.0) AS Wtot_DailyDiff
      FROM aligned a LEFT JOIN init i USING (site))""",
    "ingest_daily_output": f"""WITH {FEED}
SELECT "partition", "offset", site, m_name, the_timestamp, day, window_daily_values, arrival, is_corrupt FROM feed""",
    "day_key": f"""WITH {FEED}
SELECT "partition", "offset", site, m_name, the_timestamp, day, window_daily_values FROM feed WHERE NOT is_corrupt""",
    "daily_balance_from_feed": f"WITH {FEED}, {_balance_ctes('kept')}\nSELECT * FROM report",
    "daily_balance_consumer": f"""WITH {FEED}, {_balance_ctes('kept')}
SELECT site, m_name || '_aggr' AS series, m_name AS name, day AS ts, window_daily_values AS value
FROM kept WHERE m_name NOT IN ('Etot', 'Wtot')
UNION ALL
SELECT site, series, series AS name, day AS ts, value
FROM report UNPIVOT (value FOR series IN (Etot_DailyDiff, Wtot_DailyDiff, Etot_AggDayRest, Wtot_AggDayRest))""",
    "import_cells": f"""WITH {CELLS}
SELECT site, series, name, ts, value, row_key FROM cell_points WHERE ts IS NOT NULL""",
    "legacy_cells_import": f"""WITH {CELLS}
SELECT site, series, name, ts, value
FROM (SELECT *, row_number() OVER (PARTITION BY site, series, ts ORDER BY row_key DESC) AS k
      FROM cell_points WHERE ts IS NOT NULL)
WHERE k = 1""",
    "last_write_wins": f"WITH {STORE}\nSELECT * FROM raw_points",
    "store_raw": f"WITH {STORE}\nSELECT * FROM raw_points",
    "raw_series_consumer": f"WITH {STORE}\nSELECT * FROM raw_points",
    "store_daily": f"WITH {STORE}\nSELECT * FROM aggr_points",
    "store_balance": f"WITH {STORE}\nSELECT * FROM balance_points",
    "store_late": f"WITH {STORE}\nSELECT * FROM late_points",
    "late_series_consumer": f"WITH {STORE}\nSELECT * FROM late_points",
    "series_store_backfill": f"WITH {STORE}\nSELECT * FROM store",
    "incremental_series_upsert": f"WITH {STORE}\nSELECT * FROM store",
    "store_compaction": f"WITH {STORE}\nSELECT * FROM store",
    "stream_resume": f"WITH {STORE}\nSELECT * FROM raw_points UNION ALL SELECT * FROM late_points",
    "parallel_store_writers": f"""WITH {STORE}, {FEED}, {_balance_ctes('kept', 'feed_')}
SELECT * FROM raw_points UNION ALL SELECT * FROM late_points
UNION ALL
SELECT site, m_name || '_aggr', m_name, day, window_daily_values FROM kept WHERE m_name NOT IN ('Etot', 'Wtot')
UNION ALL
SELECT site, series, series, day, value
FROM feed_report UNPIVOT (value FOR series IN (Etot_DailyDiff, Wtot_DailyDiff, Etot_AggDayRest, Wtot_AggDayRest))""",
    "series_summary_store": f"""WITH {STORE},
periods AS (SELECT *, unnest(['hour', 'day', 'month']) AS resolution FROM store)
SELECT site, series, resolution, date_trunc(resolution, ts) AS start, count(*) AS points, count(value) AS filled,
       sum(value) AS total, min(value) AS min_value, max(value) AS max_value, max(ts) AS last_ts,
       last({{'v': value}} ORDER BY ts).v AS last_value
FROM periods GROUP BY ALL""",
    "stream_watermark_report": f"""WITH {READINGS},
good AS (SELECT date_trunc('day', m_timestamp) AS day, arrival FROM main_parsed WHERE NOT is_corrupt),
closings AS (
  SELECT d.day, (SELECT min(g.arrival) FROM good g WHERE g.day > d.day) AS closed_at FROM (SELECT DISTINCT day FROM good) d
)
SELECT site, m_name, day, count(*) AS readings,
       count(*) FILTER (WHERE closed_at IS NULL OR arrival <= closed_at) AS counted,
       count(*) FILTER (WHERE arrival > closed_at) AS dropped
FROM (SELECT *, date_trunc('day', m_timestamp) AS day FROM readings WHERE m_name IN {_SENSORS} AND m_value IS NOT NULL)
JOIN closings USING (day) GROUP BY ALL""",
    "stream_balance_closed_days": f"""WITH {BALANCE}
SELECT * FROM report WHERE day < (SELECT date_trunc('day', max(m_timestamp)) FROM main_parsed WHERE NOT is_corrupt)""",
    "publish_output_topics": f"""WITH {DAILY}
SELECT 'output_raw' AS topic, site, m_name, m_timestamp AS ts, m_value AS value FROM main_parsed WHERE NOT is_corrupt
UNION ALL
SELECT 'output_aggr', site, m_name, the_timestamp, window_daily_values FROM daily""",
    "fleet_series_store": f"WITH {FLEET}\nSELECT * FROM fleet",
    "monthly_consumption_statement": f"""WITH {FLEET},
diffs AS (SELECT site, split_part(series, '_', 1) AS meter, ts, value FROM fleet WHERE series IN ('Etot_DailyDiff', 'Wtot_DailyDiff')),
rests AS (SELECT site, split_part(series, '_', 1) AS meter, ts, value AS rest FROM fleet WHERE series IN ('Etot_AggDayRest', 'Wtot_AggDayRest')),
judged AS (
  SELECT *, coalesce(value >= 0, false) AND EXISTS (
           SELECT 1 FROM diffs e WHERE e.site = d.site AND e.meter = d.meter AND e.ts < d.ts AND e.value <> 0) AS kept
  FROM diffs d
)
SELECT site, meter, date_trunc('month', ts) AS month, count(*) FILTER (WHERE kept) AS days,
       count(*) FILTER (WHERE NOT kept) AS left_out, sum(value) FILTER (WHERE kept) AS used,
       sum(rest) FILTER (WHERE kept) AS unaccounted
FROM judged LEFT JOIN rests USING (site, meter, ts) GROUP BY ALL""",
    "legacy_balance_repair": f"""WITH {LEGACY},
daily AS (
  SELECT site, regexp_replace(series, '_raw$', '') AS m_name, date_trunc('day', ts) AS day, max(ts) AS the_timestamp,
         CASE WHEN series IN ('TH1_raw', 'TH2_raw') THEN avg(value) WHEN series IN ('Etot_raw', 'Wtot_raw') THEN max(value)
              ELSE sum(value) END AS window_daily_values
  FROM legacy WHERE series LIKE '%\\_raw' ESCAPE '\\' AND regexp_replace(series, '_raw$', '') IN {_SENSORS} AND value IS NOT NULL
  GROUP BY site, series, date_trunc('day', ts)
), {_balance_ctes('daily')},
rebuilt AS (
  SELECT site, m_name || '_aggr' AS series, day AS ts, window_daily_values AS rebuilt, 1 AS b FROM daily WHERE m_name NOT IN ('Etot', 'Wtot')
  UNION ALL
  SELECT site, series, day, value, 1
  FROM report UNPIVOT (value FOR series IN (Etot_DailyDiff, Wtot_DailyDiff, Etot_AggDayRest, Wtot_AggDayRest))
),
stored AS (
  SELECT site, series, ts, value AS stored, 1 AS a FROM legacy
  WHERE series IN ('Etot_DailyDiff', 'Wtot_DailyDiff', 'Etot_AggDayRest', 'Wtot_AggDayRest')
     OR (series LIKE '%\\_aggr' ESCAPE '\\' AND series NOT IN ('Etot_aggr', 'Wtot_aggr')
         AND regexp_replace(series, '_aggr$', '') IN {_SENSORS})
)
SELECT site, series, ts, stored, rebuilt,
       CASE WHEN a IS NULL THEN 'missing' WHEN b IS NULL THEN 'orphan'
            WHEN abs(stored - rebuilt) <= 1e-9 * greatest(abs(stored), abs(rebuilt)) THEN 'same' ELSE 'changed' END AS status
FROM stored FULL JOIN rebuilt USING (site, series, ts)""",
    "site_feed_audit": f"""WITH arrivals AS (
  SELECT {_site('key')} AS site, 'stream' AS feed, {{'t': topic, 'p': "partition", 'o': "offset"}}::VARCHAR AS record, "timestamp" AS arrived
  FROM sensor_messages
  UNION ALL
  SELECT {_site('key')}, 'edge', {{'t': topic, 'p': "partition", 'o': "offset"}}::VARCHAR, "timestamp" FROM daily_messages
  UNION ALL
  SELECT site_code, 'export', row_number() OVER ()::VARCHAR, ts FROM sample_frames
  UNION ALL
  SELECT split_part(table_name, ':', 1), 'legacy', {{'t': table_name, 'r': row_key}}::VARCHAR, NULL FROM stored_cells
),
actual AS (
  SELECT site, feed, count(DISTINCT record) AS records, timezone('UTC', max(arrived)) AS last_at
  FROM arrivals WHERE trim(site) <> '' GROUP BY ALL
),
expected AS (
  SELECT DISTINCT site_code AS site, kind AS feed, 1 AS e FROM sites WHERE kind IN ('stream', 'edge', 'export', 'legacy')
)
SELECT site, feed, coalesce(records, 0) AS records, last_at,
       CASE WHEN site NOT IN (SELECT site_code FROM sites) THEN 'unregistered' WHEN e IS NULL THEN 'misrouted'
            WHEN records IS NULL THEN 'silent' ELSE 'ok' END AS status
FROM expected FULL JOIN actual USING (site, feed)""",
    "stream_daily_feed": f"""WITH {FEED}, {_balance_ctes('kept')}
SELECT site, m_name || '_aggr' AS series, m_name AS name, day AS ts, window_daily_values AS value
FROM kept WHERE m_name NOT IN ('Etot', 'Wtot')
UNION ALL
SELECT site, series, series AS name, day AS ts, value
FROM report UNPIVOT (value FOR series IN (Etot_DailyDiff, Wtot_DailyDiff, Etot_AggDayRest, Wtot_AggDayRest))""",
    "daily_value_corrections": f"""WITH {READINGS}, {LATE_READINGS},
good AS (SELECT date_trunc('day', m_timestamp) AS day, arrival FROM main_parsed WHERE NOT is_corrupt),
both_readings AS (
  SELECT site, m_name, m_value, m_timestamp, arrival, false AS is_late FROM readings WHERE m_name IN {_SENSORS}
  UNION ALL
  SELECT site, 'W1', m_value, m_timestamp, arrival, true FROM late_readings WHERE m_name = 'W1_toprocess'
),
days AS (SELECT DISTINCT date_trunc('day', m_timestamp) AS day FROM both_readings),
closings AS (SELECT d.day, (SELECT min(g.arrival) FROM good g WHERE g.day > d.day) AS closed_at FROM days d),
timed AS (
  SELECT b.*, c.day, NOT is_late AND arrival <= closed_at AS early
  FROM both_readings b JOIN closings c ON c.day = date_trunc('day', b.m_timestamp)
  WHERE closed_at IS NOT NULL AND m_value IS NOT NULL
)
SELECT site, m_name, day, max(m_timestamp) AS the_timestamp,
       CASE WHEN m_name IN ('TH1', 'TH2') THEN avg(m_value) FILTER (WHERE early)
            WHEN m_name IN ('Etot', 'Wtot') THEN max(m_value) FILTER (WHERE early)
            ELSE sum(m_value) FILTER (WHERE early) END AS published,
       CASE WHEN m_name IN ('TH1', 'TH2') THEN avg(m_value)
            WHEN m_name IN ('Etot', 'Wtot') THEN max(m_value) ELSE sum(m_value) END AS corrected,
       count(*) FILTER (WHERE NOT early AND NOT is_late) AS dropped, count(*) FILTER (WHERE is_late) AS late
FROM timed GROUP BY site, m_name, day HAVING count(*) FILTER (WHERE NOT early) > 0""",
    "gateway_outages": f"""WITH {READINGS},
gaps AS (
  SELECT site, arrival AS down_at, lead(arrival) OVER (PARTITION BY site ORDER BY arrival) AS up_at
  FROM main_parsed WHERE site IS NOT NULL
),
outages AS (SELECT * FROM gaps WHERE up_at - down_at > INTERVAL 30 MINUTE),
quarters AS (
  SELECT site, down_at, unnest(generate_series(time_bucket(INTERVAL 15 MINUTE, down_at), up_at, INTERVAL 15 MINUTE)) AS q, up_at
  FROM outages
)
SELECT o.*,
       (SELECT count(DISTINCT (m_name, m_timestamp)) FROM readings r
        WHERE r.site = o.site AND r.arrival >= o.up_at AND r.m_timestamp > o.down_at
          AND r.m_timestamp < o.up_at - INTERVAL 15 MINUTE) AS recovered,
       (SELECT count(*) FROM quarters k
        WHERE k.site = o.site AND k.down_at = o.down_at AND q >= o.down_at AND q + INTERVAL 15 MINUTE <= o.up_at
          AND NOT EXISTS (SELECT 1 FROM readings r WHERE r.site = o.site AND r.m_timestamp >= q
                          AND r.m_timestamp < q + INTERVAL 15 MINUTE)) AS lost
FROM outages o""",
}
