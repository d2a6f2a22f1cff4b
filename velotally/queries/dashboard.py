"""Queries for the dashboard's views and lookup tables, using the default selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from velotally.operators import selection
from velotally.operators.cleaning import HOUR_KEY
from velotally.operators.enrichment import with_date_parts
from velotally.queries.inputs import SITE_HOURS_SQL, load_site_hours, read_source
from velotally.storage import materialize

_RECENT_HOURS_SQL = f"""
SELECT * FROM ({SITE_HOURS_SQL}) QUALIFY dense_rank() OVER (ORDER BY year(ts) DESC) <= 3"""


def filter_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter hourly rows to the three latest years and their top municipality by row count."""
    hourly = materialize(
        load_site_hours(spark, data_dir).select(*HOUR_KEY, "volume", "municipality")
    )
    return selection.select_hours(hourly, *selection.get_default_selection(hourly))


SELECTED_HOURS_SQL = f"""
WITH recent AS ({_RECENT_HOURS_SQL})
SELECT site_id, direction, ts, volume, municipality, year(ts)::INT AS year FROM recent
WHERE municipality = (SELECT municipality FROM recent WHERE municipality IS NOT NULL
                      GROUP BY municipality ORDER BY count(*) DESC, municipality LIMIT 1)"""


def network_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the network's mean hourly weekday and weekend profiles for the three latest years."""
    return selection.network_hourly_profile(load_site_hours(spark, data_dir))


NETWORK_HOURLY_PROFILE_SQL = f"""
SELECT hour(ts)::INT AS hour, isodow(ts) >= 6 AS is_weekend,
       if(isodow(ts) >= 6, 'Weekend', 'Weekday') AS day_type, count(*) AS n_dates,
       avg(total) AS avg_volume
FROM (SELECT ts, sum(volume) AS total FROM ({_RECENT_HOURS_SQL}) GROUP BY ALL) GROUP BY ALL"""


def avg_daily_total_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the network's daily totals by day of week and by month for the three latest years."""
    return selection.average_daily_totals(load_site_hours(spark, data_dir))


AVERAGE_DAILY_TOTALS_SQL = f"""
SELECT view_name, bucket::INT AS bucket, count(*) AS n_dates, avg(total) AS avg_daily_volume
FROM (SELECT total, unnest(['day_of_week', 'month']) AS view_name,
             unnest([isodow(day) - 1, month(day)]) AS bucket
      FROM (SELECT ts::DATE AS day, sum(volume) AS total FROM ({_RECENT_HOURS_SQL}) GROUP BY ALL))
GROUP BY ALL"""


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return available municipalities and years with their sort order, flagging default years."""
    return selection.get_filter_options(
        with_date_parts(load_site_hours(spark, data_dir))
    )


FILTER_OPTIONS_SQL = f"""
WITH hours AS ({SITE_HOURS_SQL})
SELECT 'municipality' AS kind, municipality AS choice,
       (row_number() OVER (ORDER BY municipality))::INT AS sort_order, false AS is_default
FROM (SELECT DISTINCT municipality FROM hours WHERE municipality IS NOT NULL)
UNION ALL
SELECT 'year', year::VARCHAR, (row_number() OVER (ORDER BY year))::INT,
       row_number() OVER (ORDER BY year DESC) <= 3
FROM (SELECT DISTINCT year(ts) AS year FROM hours)"""


def municipality_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return municipality centroids weighted by observed days, defaulting to the region centre."""
    sites = read_source(spark, data_dir, "sites")
    daily = read_source(spark, data_dir, "site_days")
    return selection.compute_municipality_centroids(sites, daily)


MUNICIPALITY_CENTROIDS_SQL = """
SELECT m.municipality, count(d.lat) AS n_rows, coalesce(avg(d.lat), 51.0) AS lat,
       coalesce(avg(d.lon), 4.5) AS lon, count(d.lat) = 0 AS is_default
FROM (SELECT DISTINCT municipality FROM sites WHERE municipality IS NOT NULL) m
LEFT JOIN site_days d ON d.municipality = m.municipality AND isfinite(d.lat) AND isfinite(d.lon)
GROUP BY ALL"""


def observed_weather_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily temperature and volume scatter points for the top municipality by row count."""
    daily = read_source(spark, data_dir, "site_days")
    return selection.get_observed_weather_points(
        daily, selection.find_top_municipality(daily)
    )


OBSERVED_WEATHER_POINTS_SQL = """
SELECT obs_date, site_id, municipality, temperature_2m, volume FROM site_days
WHERE municipality = (SELECT municipality FROM site_days
                      GROUP BY municipality ORDER BY count(*) DESC, municipality LIMIT 1)"""
