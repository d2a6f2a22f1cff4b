"""Queries for hourly counts, their enrichment and their daily rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from velotally.operators import cleaning, enrichment, rollups
from velotally.operators.enrichment import (
    CYCLICAL_COLUMNS,
    DATE_PART_COLUMNS,
    RUSH_HOUR_COLUMNS,
)
from velotally.plans.prepare import report_unknown_sites
from velotally.queries.ingest import LATEST_WEATHER_SQL, latest_site_weather
from velotally.queries.inputs import (
    CYCLICAL_FEATURES_SQL,
    DATE_PARTS_SQL,
    HOURLY_COUNTS_SQL,
    IS_HOLIDAY_SQL,
    PERIOD_LABEL_SQL,
    SITE_HOURS_SQL,
    WEATHER_HOURS_SQL,
    WEATHER_NAN_TO_NULL_SQL,
    load_site_hours,
    read_source,
    load_weather_hours,
)
from velotally.sources.schemas import WEATHER_VARIABLES
from velotally.storage import materialize

_COUNT_COLUMNS = (*cleaning.HOUR_KEY, "volume")


def hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate valid readings into cyclist counts per site, direction and hour."""
    return cleaning.aggregate_hourly_counts(read_source(spark, data_dir, "readings"))


def join_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join hourly counts to site metadata, logging how many rows are dropped for unknown sites."""
    sites = enrichment.require_unique_sites(read_source(spark, data_dir, "sites"))
    counts = materialize(hourly_counts(spark, data_dir).select(*_COUNT_COLUMNS))
    report_unknown_sites(counts, sites)
    return enrichment.join_sites(counts, sites, validate=False)


def join_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join hourly counts to site coordinates, keeping rows for unknown sites."""
    counts = hourly_counts(spark, data_dir)
    return enrichment.join_coordinates(counts, read_source(spark, data_dir, "sites"))


LOCATED_HOURS_SQL = f"""
SELECT h.*, lat, lon FROM ({HOURLY_COUNTS_SQL}) h LEFT JOIN sites USING (site_id)"""


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add date parts, weekend and rush hour flags, and cyclical encodings to hourly rows."""
    hourly = enrichment.with_hour_features(
        enrichment.with_date_parts(load_site_hours(spark, data_dir))
    )
    return enrichment.with_cyclical_features(hourly).select(
        *_COUNT_COLUMNS,
        "hour",
        *DATE_PART_COLUMNS,
        *RUSH_HOUR_COLUMNS,
        *CYCLICAL_COLUMNS,
    )


CALENDAR_FEATURES_SQL = f"""
SELECT site_id, direction, ts, volume, hour(ts)::INT AS hour, {DATE_PARTS_SQL},
       hour(ts) IN (7, 8, 9) AS is_morning_rush, hour(ts) IN (16, 17, 18) AS is_evening_rush,
       {CYCLICAL_FEATURES_SQL}
FROM ({SITE_HOURS_SQL})"""


def flag_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hourly rows that fall on a Belgian public holiday."""
    hourly = enrichment.with_holiday_flag(load_site_hours(spark, data_dir))
    return hourly.select(*_COUNT_COLUMNS, "is_holiday")


HOLIDAY_HOURS_SQL = f"""
SELECT site_id, direction, ts, volume, {IS_HOLIDAY_SQL} FROM ({SITE_HOURS_SQL})"""


def label_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each hourly row with its pandemic period."""
    hourly = enrichment.with_period_label(load_site_hours(spark, data_dir))
    return hourly.select(*_COUNT_COLUMNS, "period_label")


PERIOD_HOURS_SQL = f"""
SELECT site_id, direction, ts, volume, {PERIOD_LABEL_SQL} FROM ({SITE_HOURS_SQL})"""


def label_calendar_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label hourly rows from the manually maintained calendar.

    Where spans overlap, the latest entry (highest ``span_id``) takes precedence.
    """
    hourly = load_site_hours(spark, data_dir).select(*_COUNT_COLUMNS)
    return enrichment.with_span_labels(
        hourly, read_source(spark, data_dir, "calendar_spans")
    )


SPAN_HOURS_SQL = f"""
SELECT site_id, direction, ts, volume, max(s.span_id) AS span_id,
       coalesce(arg_max(s.span_label, s.span_id), 'other') AS span_label,
       count(s.span_id) AS n_spans
FROM ({SITE_HOURS_SQL}) LEFT JOIN calendar_spans s
  ON ts::DATE BETWEEN starts_on AND coalesce(ends_on, DATE '9999-12-31')
GROUP BY site_id, direction, ts, volume"""


def join_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join hourly rows to the regional weather for the same hour."""
    hourly = load_weather_hours(spark, data_dir)
    return hourly.select(*_COUNT_COLUMNS, "municipality", *WEATHER_VARIABLES)


HOURLY_WEATHER_SQL = f"""
SELECT site_id, direction, ts, volume, municipality, temperature_2m, precipitation,
       wind_speed_10m, cloud_cover
FROM ({WEATHER_HOURS_SQL})"""


def daily_site_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the modelling table of volume, weather, calendar and location per site and day.

    Outliers are not removed.
    """
    return rollups.build_daily_site_table(load_weather_hours(spark, data_dir))


_DAILY_WEATHER_SQL = """
avg(temperature_2m) AS temperature_2m, coalesce(sum(precipitation), 0) AS precipitation,
avg(wind_speed_10m) AS wind_speed_10m, avg(cloud_cover) AS cloud_cover"""

DAILY_SITE_TABLE_SQL = f"""
SELECT obs_date, site_id, municipality, volume, temperature_2m, precipitation, wind_speed_10m,
       cloud_cover, {DATE_PARTS_SQL}, {IS_HOLIDAY_SQL}, {PERIOD_LABEL_SQL}, {CYCLICAL_FEATURES_SQL}, lat, lon
FROM (SELECT h.ts::DATE AS obs_date, site_id, municipality, lat, lon,
             sum(volume)::BIGINT AS volume, {_DAILY_WEATHER_SQL},
             first(h.ts ORDER BY direction, h.ts) AS ts
      FROM ({WEATHER_HOURS_SQL}) h GROUP BY ALL)
WHERE municipality IS NOT NULL AND NOT (isnan(temperature_2m) OR isnan(lat) OR isnan(lon))"""


def daily_local_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily site volume with local weather, falling back to regional weather."""
    return rollups.aggregate_daily_local_weather(
        load_site_hours(spark, data_dir),
        latest_site_weather(spark, data_dir),
        read_source(spark, data_dir, "weather"),
    )


DAILY_LOCAL_WEATHER_SQL = f"""
WITH days AS (
    SELECT ts::DATE AS obs_date, site_id, sum(volume)::BIGINT AS volume
    FROM ({SITE_HOURS_SQL}) GROUP BY ALL),
hours AS (SELECT *, obs_date + to_hours(unnest(range(24))) AS ts FROM days),
own AS ({LATEST_WEATHER_SQL}),
records AS (
    SELECT obs_date, site_id, 'local' AS origin, {WEATHER_NAN_TO_NULL_SQL}
    FROM hours JOIN own USING (site_id, ts)
    UNION ALL
    SELECT obs_date, site_id, 'regional', {WEATHER_NAN_TO_NULL_SQL}
    FROM hours ANTI JOIN own USING (site_id, ts) JOIN weather USING (ts))
SELECT obs_date, site_id, volume, (count(*) FILTER (origin = 'local'))::INT AS n_local_hours,
       (count(*) FILTER (origin = 'regional'))::INT AS n_regional_hours, {_DAILY_WEATHER_SQL}
FROM days LEFT JOIN records USING (obs_date, site_id) GROUP BY ALL"""


def daily_network_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily network volume with temperature, precipitation and wind speed."""
    return rollups.aggregate_daily_network_weather(load_weather_hours(spark, data_dir))


DAILY_NETWORK_WEATHER_SQL = f"""
SELECT ts::DATE AS obs_date, sum(volume)::BIGINT AS total_volume, count(*) AS n_rows,
       avg(temperature_2m) AS avg_temperature,
       coalesce(sum(precipitation), 0) AS total_precipitation, avg(wind_speed_10m) AS avg_wind
FROM ({WEATHER_HOURS_SQL}) GROUP BY ALL
HAVING avg_temperature IS NOT NULL AND avg_wind IS NOT NULL"""
