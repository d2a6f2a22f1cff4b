"""Volume aggregations by time and location for the exploratory charts.

All functions take hourly rows joined with site columns. Missing hours are never treated as zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velotally.functions import calendar
from velotally.functions.times import month_start
from velotally.functions.values import format_thousands, is_present
from velotally.operators.cleaning import SERIES_KEY
from velotally.operators.enrichment import with_date_parts, with_hour_features
from velotally.operators.ordering import site_order, get_top_n_rows
from velotally.operators.rollups import obs_date
from velotally.operators.selection import filter_by_time_range

# Default time range for comparing months across the pandemic years.
COMPARISON_RANGE = ("2019-04-01", "2022-04-01")

# Map marker sizing: the radius at zero traffic, and the extra radius for the busiest site.
BASE_RADIUS = 3
EXTRA_RADIUS = 17


def _average_volume_by(hourly: DataFrame, *group_cols: str | Column) -> DataFrame:
    return hourly.groupBy(*group_cols).agg(
        F.count("*").alias("n_rows"), F.avg("volume").alias("avg_volume")
    )


def hourly_profile(hourly: DataFrame) -> DataFrame:
    """Compute mean volume per counter by hour of day, separately for weekdays and weekends."""
    profile = _average_volume_by(
        with_hour_features(with_date_parts(hourly)), "hour", "is_weekend"
    )
    day_type = calendar.day_type(F.col("is_weekend")).alias("day_type")
    return profile.select("hour", "is_weekend", day_type, "n_rows", "avg_volume")


def weekday_profile(hourly: DataFrame) -> DataFrame:
    """Compute mean hourly volume per counter for each day of the week."""
    reference_monday = F.lit("2024-01-01").cast("date")
    day_name = F.dayname(F.date_add(reference_monday, "day_of_week")).alias("day_name")
    profile = _average_volume_by(with_date_parts(hourly), "day_of_week")
    return profile.select("day_of_week", day_name, "n_rows", "avg_volume")


def year_month_comparison(
    hourly: DataFrame, first: str = COMPARISON_RANGE[0], last: str = COMPARISON_RANGE[1]
) -> DataFrame:
    """Compute mean hourly volume per year and month between two timestamps."""
    monthly = _average_volume_by(
        filter_by_time_range(hourly, first, last), month_start("ts").alias("start")
    )
    return monthly.select(
        F.year("start").alias("year"),
        F.month("start").alias("month"),
        F.monthname("start").alias("month_name"),
        "n_rows",
        "avg_volume",
    )


def yearly_totals(hourly: DataFrame) -> DataFrame:
    """Compute total volume and the number of reporting sites per year."""
    return hourly.groupBy(F.year("ts").alias("year")).agg(
        F.sum("volume").alias("total_volume"),
        format_thousands(F.sum("volume")).alias("total_label"),
        F.count_distinct("site_id").alias("n_sites"),
    )


def monthly_distribution(hourly: DataFrame) -> DataFrame:
    """Compute box plot statistics of network-wide daily totals for each month of the year.

    Each month has at most 31 totals per year, so exact quartiles are cheap at any network size.
    """
    daily_totals = hourly.groupBy(obs_date()).agg(
        F.sum("volume").cast("double").alias("total")
    )
    total = F.col("total")
    quartiles = F.percentile(total, [0.25, 0.5, 0.75]).over(Window.partitionBy("month"))
    q1, median, q3 = (F.col("quartiles")[index] for index in range(3))
    whisker_range = 1.5 * (q3 - q1)
    return (
        daily_totals.withColumn("month", F.month("obs_date"))
        .withColumn("quartiles", quartiles)
        .groupBy("month")
        .agg(
            F.count("*").alias("n_dates"),
            F.min(F.least(q1, F.when(total >= q1 - whisker_range, total))).alias(
                "whisker_low"
            ),
            F.max(q1).alias("q1"),
            F.max(median).alias("median"),
            F.max(q3).alias("q3"),
            F.max(F.greatest(q3, F.when(total <= q3 + whisker_range, total))).alias(
                "whisker_high"
            ),
        )
    )


def find_busiest_site(hourly: DataFrame) -> DataFrame:
    """Return the site with the highest total volume."""
    totals = hourly.groupBy("site_id", "municipality").agg(
        F.sum("volume").alias("total_volume")
    )
    return totals.orderBy(F.desc("total_volume"), site_order()).limit(1)


def filter_to_busiest_site(hourly: DataFrame) -> DataFrame:
    """Filter to the busiest site, collecting its ID first to allow predicate pushdown."""
    busiest = find_busiest_site(hourly).first()
    return hourly.where(F.col("site_id") == busiest.site_id) if busiest else hourly


def busiest_site_heatmap(hourly: DataFrame) -> DataFrame:
    """Pivot the busiest site's mean volume to one row per day of week, columns ``h00`` to ``h23``."""
    hour_aggs = (
        F.avg(F.when(F.col("hour") == hour, F.col("volume"))).alias(f"h{hour:02d}")
        for hour in range(24)
    )
    site_hourly = with_hour_features(with_date_parts(filter_to_busiest_site(hourly)))
    return site_hourly.groupBy("site_id", "municipality", "day_of_week").agg(*hour_aggs)


def top_municipalities(hourly: DataFrame, n: int = 15) -> DataFrame:
    """Return the top ``n`` municipalities by mean volume per observed day."""
    n_dates = F.count_distinct(F.to_date("ts"))
    averages = (
        hourly.where(F.isnotnull("municipality"))
        .groupBy("municipality")
        .agg(
            n_dates.alias("n_dates"),
            (F.sum("volume") / n_dates).alias("avg_daily_volume"),
        )
    )
    return get_top_n_rows(averages, [F.desc("avg_daily_volume"), "municipality"], n)


def get_top_sites(hourly: DataFrame, n: int = 50, per_day: bool = False) -> DataFrame:
    """Return the top ``n`` sites by mean volume per hourly row, or per observed day if ``per_day``.

    Sites without a municipality or coordinates are excluded.
    """
    divisor = F.count_distinct(F.to_date("ts")) if per_day else F.count("*")
    averages = (
        hourly.where(
            F.isnotnull("municipality") & is_present("lat") & is_present("lon")
        )
        .groupBy("site_id", "municipality", "lat", "lon")
        .agg((F.sum("volume") / divisor).alias("avg_volume"))
    )
    return get_top_n_rows(averages, [F.desc("avg_volume"), site_order()], n)


def site_markers(hourly: DataFrame, n: int = 50, per_day: bool = False) -> DataFrame:
    """Return the ``get_top_sites`` result with a marker radius per site and the map centre."""
    global_window = Window.partitionBy()
    extra_radius = F.try_divide(
        EXTRA_RADIUS * F.col("avg_volume"), F.max("avg_volume").over(global_window)
    )
    return get_top_sites(hourly, n, per_day).withColumns(
        {
            "radius": BASE_RADIUS + extra_radius,
            "centre_lat": F.avg("lat").over(global_window),
            "centre_lon": F.avg("lon").over(global_window),
        }
    )


def compute_rush_hour_flows(hourly: DataFrame, directions: DataFrame) -> DataFrame:
    """Compute each series' rush-hour shares of weekday volume and join its direction label."""

    def sum_volume_if(flag_col: str) -> Column:
        return F.sum(F.when(F.col(flag_col), F.col("volume")).otherwise(0))

    labels = directions.groupBy(*SERIES_KEY).agg(
        F.min("direction_label").alias("direction_label")
    )
    return (
        with_hour_features(with_date_parts(hourly))
        .where(~F.col("is_weekend"))
        .groupBy(*SERIES_KEY)
        .agg(
            F.sum("volume").alias("total_volume"),
            sum_volume_if("is_morning_rush").alias("morning_volume"),
            sum_volume_if("is_evening_rush").alias("evening_volume"),
        )
        .join(labels, list(SERIES_KEY), "left")
        .select(
            *SERIES_KEY,
            "direction_label",
            "total_volume",
            "morning_volume",
            "evening_volume",
            F.try_divide("morning_volume", "total_volume").alias("morning_share"),
            F.try_divide("evening_volume", "total_volume").alias("evening_share"),
        )
    )
