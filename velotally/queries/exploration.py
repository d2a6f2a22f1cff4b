"""Exploratory queries on volume by time, location and weather."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from velotally.ml.site_types import site_types
from velotally.operators import effects, profiles, sketches
from velotally.operators.cleaning import (
    HOUR_KEY,
    aggregate_hourly_counts,
    filter_readings_by_date,
)
from velotally.operators.enrichment import join_sites
from velotally.queries.inputs import (
    PERIOD_LABEL_SQL,
    SITE_HOURS_SQL,
    load_site_hours,
    read_source,
)


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean volume per counter by hour of day, for weekdays and weekends."""
    return profiles.hourly_profile(load_site_hours(spark, data_dir))


HOURLY_PROFILE_SQL = f"""
SELECT hour(ts)::INT AS hour, isodow(ts) >= 6 AS is_weekend,
       if(isodow(ts) >= 6, 'Weekend', 'Weekday') AS day_type, count(*) AS n_rows,
       avg(volume) AS avg_volume
FROM ({SITE_HOURS_SQL}) GROUP BY ALL"""


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean hourly volume per counter by day of week."""
    return profiles.weekday_profile(load_site_hours(spark, data_dir))


WEEKDAY_PROFILE_SQL = f"""
SELECT (isodow(ts) - 1)::INT AS day_of_week, strftime(ts, '%a') AS day_name, count(*) AS n_rows,
       avg(volume) AS avg_volume
FROM ({SITE_HOURS_SQL}) GROUP BY ALL"""


def yearly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total network volume per year, with a formatted label."""
    return profiles.yearly_totals(load_site_hours(spark, data_dir))


YEARLY_TOTALS_SQL = f"""
SELECT year(ts)::INT AS year, sum(volume)::BIGINT AS total_volume,
       format('{{:,}}', sum(volume)::BIGINT) AS total_label, count(DISTINCT site_id) AS n_sites
FROM ({SITE_HOURS_SQL}) GROUP BY ALL"""


def monthly_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics of daily network totals by month, to show seasonality."""
    return profiles.monthly_distribution(load_site_hours(spark, data_dir))


MONTHLY_DISTRIBUTION_SQL = f"""
WITH days AS (
    SELECT ts::DATE AS day, month(ts)::INT AS month, sum(volume)::DOUBLE AS total
    FROM ({SITE_HOURS_SQL}) GROUP BY ALL),
boxes AS (
    SELECT month, quantile_cont(total, 0.25) AS q1, quantile_cont(total, 0.5) AS median,
           quantile_cont(total, 0.75) AS q3
    FROM days GROUP BY ALL)
SELECT month, count(*) AS n_dates,
       least(q1, min(total) FILTER (total >= q1 - 1.5 * (q3 - q1))) AS whisker_low, q1, median, q3,
       greatest(q3, max(total) FILTER (total <= q3 + 1.5 * (q3 - q1))) AS whisker_high
FROM days JOIN boxes USING (month) GROUP BY month, q1, median, q3"""


def busiest_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the site with the highest total volume."""
    return profiles.find_busiest_site(load_site_hours(spark, data_dir))


BUSIEST_SITE_SQL = f"""
SELECT site_id, municipality, sum(volume)::BIGINT AS total_volume FROM ({SITE_HOURS_SQL})
GROUP BY site_id, municipality ORDER BY total_volume DESC, site_id::VARCHAR LIMIT 1"""


def busiest_site_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full hourly time series for the busiest site."""
    return profiles.filter_to_busiest_site(load_site_hours(spark, data_dir)).select(
        *HOUR_KEY, "volume"
    )


BUSIEST_SITE_ROWS_SQL = f"""
SELECT site_id, direction, ts, volume
FROM ({SITE_HOURS_SQL}) SEMI JOIN ({BUSIEST_SITE_SQL}) USING (site_id)"""


def busiest_site_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean volume by day of week and hour for the busiest site."""
    return profiles.busiest_site_heatmap(load_site_hours(spark, data_dir))


_HOUR_PIVOT_SQL = ", ".join(
    f"avg(volume) FILTER (hour(ts) = {h}) AS h{h:02d}" for h in range(24)
)

BUSIEST_SITE_HEATMAP_SQL = f"""
SELECT site_id, municipality, (isodow(ts) - 1)::INT AS day_of_week, {_HOUR_PIVOT_SQL}
FROM ({BUSIEST_SITE_ROWS_SQL}) JOIN sites USING (site_id) GROUP BY ALL"""


def year_month_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean hourly volume for each month of the pandemic years."""
    readings = filter_readings_by_date(
        read_source(spark, data_dir, "readings"), *profiles.COMPARISON_RANGE
    )
    hourly = join_sites(
        aggregate_hourly_counts(readings), read_source(spark, data_dir, "sites")
    )
    return profiles.year_month_comparison(hourly)


YEAR_MONTH_COMPARISON_SQL = f"""
SELECT year(ts)::INT AS year, month(ts)::INT AS month, strftime(ts, '%b') AS month_name,
       count(*) AS n_rows, avg(volume) AS avg_volume
FROM ({SITE_HOURS_SQL}) WHERE ts BETWEEN '2019-04-01' AND '2022-04-01' GROUP BY ALL"""


def top_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 municipalities by mean volume per observed day."""
    return profiles.top_municipalities(load_site_hours(spark, data_dir))


TOP_MUNICIPALITIES_SQL = f"""
SELECT (row_number() OVER (ORDER BY avg_daily_volume DESC, municipality))::INT AS rank, *
FROM (SELECT municipality, count(DISTINCT ts::DATE) AS n_dates,
             sum(volume) / count(DISTINCT ts::DATE) AS avg_daily_volume
      FROM ({SITE_HOURS_SQL}) WHERE municipality IS NOT NULL GROUP BY ALL)
QUALIFY rank <= 15"""


def top_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 sites by mean volume per hour and direction."""
    return profiles.get_top_sites(load_site_hours(spark, data_dir))


TOP_SITES_SQL = f"""
SELECT (row_number() OVER (ORDER BY avg_volume DESC, site_id::VARCHAR))::INT AS rank, *
FROM (SELECT site_id, municipality, lat, lon, sum(volume) / count(*) AS avg_volume
      FROM ({SITE_HOURS_SQL})
      WHERE municipality IS NOT NULL AND NOT (isnan(lat) OR isnan(lon)) GROUP BY ALL)
QUALIFY rank <= 50"""


def site_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return map markers for the 50 busiest sites, with marker radii and the map centre."""
    return profiles.site_markers(load_site_hours(spark, data_dir))


SITE_MARKERS_SQL = f"""
SELECT *, 3 + 17 * avg_volume / nullif(max(avg_volume) OVER (), 0) AS radius,
       avg(lat) OVER () AS centre_lat, avg(lon) OVER () AS centre_lon
FROM ({TOP_SITES_SQL})"""


def rush_hour_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rush hour shares of weekday volume per site and direction, with direction labels."""
    directions = read_source(spark, data_dir, "directions")
    return profiles.compute_rush_hour_flows(
        load_site_hours(spark, data_dir), directions
    )


RUSH_HOUR_FLOWS_SQL = f"""
SELECT site_id, direction,
       (SELECT min(direction_label) FROM directions d
        WHERE d.site_id = f.site_id AND d.direction = f.direction) AS direction_label,
       total_volume, morning_volume, evening_volume,
       morning_volume / nullif(total_volume, 0) AS morning_share,
       evening_volume / nullif(total_volume, 0) AS evening_share
FROM (SELECT site_id, direction, sum(volume)::BIGINT AS total_volume,
             sum(if(hour(ts) IN (7, 8, 9), volume, 0))::BIGINT AS morning_volume,
             sum(if(hour(ts) IN (16, 17, 18), volume, 0))::BIGINT AS evening_volume
      FROM ({SITE_HOURS_SQL}) WHERE isodow(ts) <= 5 GROUP BY ALL) f"""


def site_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sites into commuter and leisure types by their weekday traffic profiles."""
    return site_types(load_site_hours(spark, data_dir))


def weather_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate daily volume with each weather variable, per municipality and overall."""
    return effects.compute_weather_correlations(
        read_source(spark, data_dir, "site_days")
    )


WEATHER_CORRELATIONS_SQL = """
SELECT municipality, feature, count(x) AS n_rows,
       if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(y, x), NULL) AS correlation,
       if(count(DISTINCT x) > 1, regr_slope(y, x), NULL) AS slope
FROM (SELECT municipality, feature, if(isfinite(value), value, NULL) AS x,
             if(isfinite(value), volume, NULL) AS y
      FROM site_days UNPIVOT INCLUDE NULLS (
          value FOR feature IN (temperature_2m, precipitation, wind_speed_10m, cloud_cover)))
GROUP BY GROUPING SETS ((municipality, feature), (feature))"""


def period_impact_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each site's mean daily volume per pandemic period with its pre-pandemic baseline."""
    return effects.compute_period_impact(read_source(spark, data_dir, "site_days"))


PERIOD_IMPACT_SQL = f"""
WITH means AS (
    SELECT site_id, {PERIOD_LABEL_SQL}, count(*) AS n_dates, avg(volume) AS avg_volume
    FROM (SELECT *, obs_date::TIMESTAMP AS ts FROM site_days) GROUP BY ALL)
SELECT m.*, b.avg_volume AS baseline_volume,
       100 * (m.avg_volume - b.avg_volume) / nullif(b.avg_volume, 0) AS pct_change
FROM means m LEFT JOIN means b ON b.site_id = m.site_id AND b.period_label = 'pre_covid'"""


def approx_volume_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reading volume quantiles and maxima per site and overall, to assess counter ranges."""
    return sketches.compute_volume_quantiles(read_source(spark, data_dir, "readings"))


def approx_seasonal_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles of daily site volume per municipality and month, using sketches."""
    return sketches.estimate_seasonal_quartiles(
        read_source(spark, data_dir, "site_days")
    )


def approx_network_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct sites and site hours per month.

    Helps distinguish network expansion from traffic growth.
    """
    return sketches.estimate_network_coverage(read_source(spark, data_dir, "readings"))
