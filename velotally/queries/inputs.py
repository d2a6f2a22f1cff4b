"""Shared query inputs and their SQL equivalents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from velotally.ml.features import daily_model_rows
from velotally.ml.splits import Split, temporal_split
from velotally.operators.cleaning import aggregate_hourly_counts
from velotally.operators.enrichment import join_sites, join_weather
from velotally.sources.tables import Tables
from velotally.storage import new_scratch_path


def read_source(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return Tables(spark, data_dir).read(table_name)


def create_scratch_tables(spark: SparkSession, label: str) -> Tables:
    """Create a table store in an empty scratch directory for a query's output."""
    return Tables(spark, new_scratch_path(spark, label))


def load_site_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load cyclist counts per known site, direction and hour, joined with site attributes."""
    counts_df = aggregate_hourly_counts(read_source(spark, data_dir, "readings")).drop(
        "n_readings"
    )
    return join_sites(counts_df, read_source(spark, data_dir, "sites"))


def load_weather_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return join_weather(
        load_site_hours(spark, data_dir), read_source(spark, data_dir, "weather")
    )


def load_model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_model_rows(read_source(spark, data_dir, "site_days"))


def load_daily_split(spark: SparkSession, data_dir: str) -> Split:
    return temporal_split(load_model_rows(spark, data_dir))


PARSED_READINGS_SQL = r"""
SELECT *, CASE
    WHEN regexp_full_match(start_ts, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
         AND start_ts NOT LIKE '0000%'
    THEN try_strptime(start_ts, '%Y-%m-%d %H:%M:%S') END AS started
FROM readings"""

VALID_READINGS_SQL = f"""
SELECT * FROM ({PARSED_READINGS_SQL})
WHERE vehicle_type = 'FIETSERS' AND site_id IS NOT NULL AND direction IS NOT NULL
  AND isfinite(volume) AND started IS NOT NULL"""

HOURLY_COUNTS_SQL = f"""
SELECT site_id, direction, date_trunc('hour', started) AS ts,
       trunc(sum(volume))::BIGINT AS volume, count(*) AS n_readings
FROM ({VALID_READINGS_SQL}) GROUP BY ALL"""

SITE_HOURS_SQL = f"""
SELECT * EXCLUDE (n_readings) FROM ({HOURLY_COUNTS_SQL}) JOIN sites USING (site_id)"""

WEATHER_NAN_TO_NULL_SQL = """
if(isnan(temperature_2m), NULL, temperature_2m) AS temperature_2m,
if(isnan(precipitation), NULL, precipitation) AS precipitation,
if(isnan(wind_speed_10m), NULL, wind_speed_10m) AS wind_speed_10m,
if(isnan(cloud_cover), NULL, cloud_cover) AS cloud_cover"""

WEATHER_HOURS_SQL = f"""
SELECT h.*, {WEATHER_NAN_TO_NULL_SQL} FROM ({SITE_HOURS_SQL}) h LEFT JOIN weather USING (ts)"""

# The remaining fragments are expressions over a column named ts.

DATE_PARTS_SQL = """
(isodow(ts) - 1)::INT AS day_of_week, month(ts)::INT AS month, year(ts)::INT AS year,
isodow(ts) >= 6 AS is_weekend"""

CYCLICAL_FEATURES_SQL = """
sin(2 * pi() * (isodow(ts) - 1) / 7) AS day_of_week_sin,
cos(2 * pi() * (isodow(ts) - 1) / 7) AS day_of_week_cos,
if(month(ts) IN (6, 12), 0, sin(2 * pi() * month(ts) / 12)) AS month_sin,
if(month(ts) IN (3, 9), 0, cos(2 * pi() * month(ts) / 12)) AS month_cos"""

PERIOD_LABEL_SQL = """
CASE WHEN ts BETWEEN '2019-01-01' AND '2020-03-13' THEN 'pre_covid'
     WHEN ts BETWEEN '2020-03-14' AND '2020-05-03' THEN 'first_lockdown'
     WHEN ts BETWEEN '2020-05-04' AND '2020-10-18' THEN 'summer'
     WHEN ts BETWEEN '2020-10-19' AND '2021-05-08' THEN 'second_lockdown'
     WHEN ts BETWEEN '2022-03-07' AND '2099-12-31' THEN 'post_covid'
     ELSE 'other' END AS period_label"""

# Compute Easter with the Meeus/Jones/Butcher algorithm; the library uses a different one.
_PASCHAL_MOON_OFFSET_SQL = """((19 * (year(ts) % 19) + year(ts) // 100 - year(ts) // 400
    - (year(ts) // 100 - (year(ts) // 100 + 8) // 25 + 1) // 3 + 15) % 30)"""
_DAYS_TO_SUNDAY_SQL = f"""((32 + 2 * (year(ts) // 100 % 4) + 2 * (year(ts) % 100 // 4) - {_PASCHAL_MOON_OFFSET_SQL}
    - year(ts) % 4) % 7)"""
_EASTER_SQL = f"""(make_date(year(ts), 3, 22) + ({_PASCHAL_MOON_OFFSET_SQL} + {_DAYS_TO_SUNDAY_SQL}
    - 7 * ((year(ts) % 19 + 11 * {_PASCHAL_MOON_OFFSET_SQL} + 22 * {_DAYS_TO_SUNDAY_SQL}) // 451))::INT)"""
IS_HOLIDAY_SQL = f"""
strftime(ts, '%m-%d') IN ('01-01', '05-01', '07-21', '08-15', '11-01', '11-11', '12-25')
OR (ts::DATE - {_EASTER_SQL}) IN (0, 1, 39, 49, 50) AS is_holiday"""
