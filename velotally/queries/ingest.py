"""Queries for ingestion completeness and data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from velotally.operators import quality
from velotally.operators.cleaning import SERIES_KEY, aggregate_hourly_counts
from velotally.queries.inputs import (
    HOURLY_COUNTS_SQL,
    VALID_READINGS_SQL,
    SITE_HOURS_SQL,
    PARSED_READINGS_SQL,
    load_site_hours,
    read_source,
)
from velotally.sources import manifest, weather_replies
from velotally.storage import materialize


def missing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landing status of every file expected for the study period."""
    return manifest.landing_status(read_source(spark, data_dir, "landed_lines"))


LANDING_STATUS_SQL = """
WITH expected AS (
    SELECT strftime(m, 'data-%Y-%m.csv') AS file_name, m::DATE AS month_start
    FROM generate_series(DATE '2019-08-01', DATE '2026-04-01', INTERVAL 1 MONTH) t(m)
    UNION ALL VALUES ('sites.csv', NULL), ('richtingen.csv', NULL))
SELECT file_name, month_start, count(line_no) AS n_lines, count(line_no) = 0 AS is_missing
FROM expected LEFT JOIN landed_lines USING (file_name) GROUP BY ALL"""


def _load_parsed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_replies.parse_responses(
        read_source(spark, data_dir, "weather_replies")
    )


def scan_weather_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode valid weather responses into hourly rows and log rejection counts by reason."""
    parsed_df = materialize(_load_parsed_responses(spark, data_dir))
    weather_replies.log_rejection_counts(parsed_df)
    return weather_replies.explode_response_hours(parsed_df)


RESPONSE_HOURS_SQL = r"""
WITH parsed AS (
    SELECT reply_id, site_id, fetched_at, try(payload::JSON -> 'hourly') AS hourly
    FROM weather_replies WHERE http_status = 200),
arrays AS (
    SELECT *, [CASE WHEN regexp_full_match(t, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d')
                    THEN try_strptime(t, '%Y-%m-%dT%H:%M') END
               FOR t IN (hourly ->> '$.time[*]')] AS times,
           [(hourly -> name) FOR name IN
               ['temperature_2m', 'precipitation', 'wind_speed_10m', 'cloud_cover']] AS series
    FROM parsed WHERE json_type(hourly, 'time') = 'ARRAY'),
good AS (
    SELECT *, [try_cast(s AS DOUBLE[]) FOR s IN series] AS v FROM arrays
    WHERE list_count(times) = len(times) AND list_bool_and([
        s IS NULL OR json_type(s) = 'NULL' OR (
            json_type(s) = 'ARRAY' AND json_array_length(s) = len(times)
            AND list_has_all(['DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'], json_type(s, '$[*]')))
        FOR s IN series]))
SELECT reply_id, unnest(range(len(times)))::INT AS hour_index, site_id, fetched_at,
       unnest(times) AS ts, unnest(v[1]) AS temperature_2m, unnest(v[2]) AS precipitation,
       unnest(v[3]) AS wind_speed_10m, unnest(v[4]) AS cloud_cover
FROM good"""


def rejected_weather_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected weather responses with their rejection reason, so they can be refetched."""
    return weather_replies.get_rejected_responses(
        _load_parsed_responses(spark, data_dir)
    )


def latest_site_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weather per site and hour from the latest valid response covering that hour."""
    hourly_df = weather_replies.explode_response_hours(
        _load_parsed_responses(spark, data_dir)
    )
    latest_df = weather_replies.get_latest_weather(hourly_df)
    return latest_df.select(
        "site_id", "ts", *latest_df.drop("site_id", "ts", "hour_index").columns
    )


LATEST_WEATHER_SQL = f"""
SELECT site_id, ts, reply_id, fetched_at, temperature_2m, precipitation, wind_speed_10m, cloud_cover
FROM ({RESPONSE_HOURS_SQL})
QUALIFY row_number() OVER (
    PARTITION BY site_id, ts ORDER BY fetched_at DESC, reply_id DESC, hour_index DESC) = 1"""


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings and late arrivals per monthly file and outcome (kept or the drop reason)."""
    readings = read_source(spark, data_dir, "readings")
    sites = read_source(spark, data_dir, "sites")
    return quality.cleaning_audit(readings, sites)


CLEANING_AUDIT_SQL = f"""
SELECT source_file,
       CASE WHEN vehicle_type IS DISTINCT FROM 'FIETSERS' THEN 'other_vehicle'
            WHEN started IS NULL THEN 'bad_time'
            WHEN volume IS NULL OR NOT isfinite(volume) THEN 'no_volume'
            WHEN r.site_id IS NULL OR direction IS NULL THEN 'no_key'
            WHEN s.site_id IS NULL THEN 'unknown_site' ELSE 'kept' END AS outcome,
       count(*) AS n_rows, min(started) AS first_ts, max(started) AS last_ts,
       count(*) FILTER (strftime(started, 'data-%Y-%m.csv') <> source_file) AS n_other_month
FROM ({PARSED_READINGS_SQL}) r LEFT JOIN sites s ON r.site_id = s.site_id GROUP BY ALL"""


def unknown_site_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the hourly rows and volume dropped for each site missing from the site registry."""
    counts_df = aggregate_hourly_counts(read_source(spark, data_dir, "readings"))
    return quality.unknown_site_rows(counts_df, read_source(spark, data_dir, "sites"))


UNKNOWN_SITE_ROWS_SQL = f"""
SELECT site_id, count(*) AS n_rows, sum(volume)::BIGINT AS total_volume, min(ts) AS first_ts,
       max(ts) AS last_ts
FROM ({HOURLY_COUNTS_SQL}) ANTI JOIN sites USING (site_id) GROUP BY ALL"""


def repeated_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate readings inflate the totals per site and month."""
    return quality.repeated_readings(read_source(spark, data_dir, "readings"))


DUPLICATE_READINGS_SQL = f"""
SELECT site_id, date_trunc('month', started)::DATE AS month_start, count(*) AS n_repeated,
       count(*) FILTER (n_volumes > 1) AS n_conflicting, sum(n - 1)::BIGINT AS n_extra_rows,
       sum(extra) AS extra_volume
FROM (SELECT site_id, direction, started, count(*) AS n, count(DISTINCT volume) AS n_volumes,
             sum(volume) - max(volume) AS extra
      FROM ({VALID_READINGS_SQL}) GROUP BY ALL)
WHERE n > 1 GROUP BY ALL"""


def counter_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each counter's hourly series, which silently lower daily totals."""
    return quality.counter_gaps(load_site_hours(spark, data_dir))


COUNTER_GAPS_SQL = f"""
SELECT site_id, direction, seen + INTERVAL 1 HOUR AS gap_start, ts - INTERVAL 1 HOUR AS gap_end,
       date_diff('hour', seen, ts) - 1 AS n_hours
FROM (SELECT site_id, direction, ts,
             lag(ts) OVER (PARTITION BY site_id, direction ORDER BY ts) AS seen
      FROM ({SITE_HOURS_SQL}))
WHERE n_hours > 0"""


def time_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each counter's first and last timestamps and its number of reported hours."""
    return quality.time_extent(load_site_hours(spark, data_dir), "ts", *SERIES_KEY)


TIME_EXTENT_SQL = f"""
SELECT site_id, direction, count(*) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts
FROM ({SITE_HOURS_SQL}) GROUP BY ALL"""
