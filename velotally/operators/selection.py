"""Dashboard filters by year and municipality, and the aggregate views built on them."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velotally.functions import calendar
from velotally.functions.times import wall_clock
from velotally.functions.values import is_finite
from velotally.operators.ordering import with_row_position

# Number of most recent years selected by default.
DEFAULT_YEARS = 3

# The centre of the region, used as a fallback for municipalities without observed coordinates.
DEFAULT_CENTROID = {"lat": 51.0, "lon": 4.5}


class Selection(NamedTuple):
    years: Sequence[int]
    municipality: str | None = None


def filter_by_time_range(
    hourly: DataFrame, start: str | datetime, end: str | datetime
) -> DataFrame:
    """Return rows with a timestamp between ``start`` and ``end``, inclusive."""
    return hourly.where(F.col("ts").between(wall_clock(start), wall_clock(end)))


def filter_by_municipality(df: DataFrame, municipality: str | None) -> DataFrame:
    """Filter by exact municipality name, or return all rows if it is ``None``."""
    return (
        df if municipality is None else df.where(F.col("municipality") == municipality)
    )


def select_hours(
    hourly: DataFrame, years: Sequence[int], municipality: str | None = None
) -> DataFrame:
    """Filter by year and municipality. An empty ``years`` returns no rows.

    An existing ``year`` column is reused to allow partition pruning.
    """
    if "year" not in hourly.columns:
        hourly = hourly.withColumn("year", F.year("ts"))
    return filter_by_municipality(
        hourly.where(F.col("year").isin(list(years))), municipality
    )


def get_default_selection(hourly: DataFrame) -> Selection:
    """Return the default years and the municipality with the most rows in those years.

    The selection is empty if no municipality is found.
    """
    counts = (
        hourly.groupBy(F.year("ts").alias("year"), "municipality").count().persist()
    )
    try:
        latest = (
            counts.select("year").distinct().orderBy(F.desc("year")).take(DEFAULT_YEARS)
        )
        years = sorted(row.year for row in latest)
        municipality = find_top_municipality(
            select_hours(counts, years), F.sum("count")
        )
    finally:
        counts.unpersist()
    return Selection([] if municipality is None else years, municipality)


def find_top_municipality(df: DataFrame, metric: Column | None = None) -> str | None:
    """Return the top municipality by ``metric`` (row count by default), breaking ties by name."""
    top_row = (
        df.where(F.isnotnull("municipality"))
        .groupBy("municipality")
        .agg((F.count("*") if metric is None else metric).alias("size"))
        .orderBy(F.desc("size"), "municipality")
        .first()
    )
    return top_row.municipality if top_row else None


def _average_totals_by_bucket(
    hourly: DataFrame,
    grain: Column,
    buckets: Column,
    years: Sequence[int] | None,
    municipality: str | None,
) -> DataFrame:
    """Sum the selected volume per ``grain``, then average per element of the ``buckets`` array."""
    if years is None:
        filtered = filter_by_municipality(hourly, municipality)
    else:
        filtered = select_hours(hourly, years, municipality)
    total = F.sum("volume").alias("volume")
    yearly = (
        filtered.groupBy(grain.alias("ts"))
        .agg(total)
        .withColumn("bucket", F.explode(buckets))
        .groupBy(F.year("ts").alias("year"), "bucket")
        .agg(total, F.count("*").alias("n_dates"))
    )
    if years is None:
        # This unpartitioned window covers only a few dozen rows per year and avoids an extra
        # scan to find the latest years.
        year_rank = F.dense_rank().over(Window.orderBy(F.desc("year")))
        yearly = yearly.withColumn("recency", year_rank).where(
            F.col("recency") <= DEFAULT_YEARS
        )
    n_dates = F.sum("n_dates")
    return yearly.groupBy("bucket").agg(
        n_dates.alias("n_dates"), (F.sum("volume") / n_dates).alias("avg_volume")
    )


def _view_bucket_struct(view_name: Column | str, bucket: Column) -> Column:
    return F.struct(F.lit(view_name).alias("view_name"), bucket.alias("bucket"))


def _daily_view_buckets() -> list[Column]:
    return [
        _view_bucket_struct("day_of_week", F.weekday("ts")),
        _view_bucket_struct("month", F.month("ts")),
    ]


def network_hourly_profile(
    hourly: DataFrame,
    years: Sequence[int] | None = None,
    municipality: str | None = None,
) -> DataFrame:
    """Average the selected counters' total volume by hour of day, for weekdays and weekends.

    ``years`` defaults to the three latest years with data for those counters.
    """
    is_weekend = calendar.is_weekend(F.weekday("ts")).alias("is_weekend")
    hour_buckets = F.array(F.struct(F.hour("ts").alias("hour"), is_weekend))
    day_type = calendar.day_type(F.col("bucket.is_weekend")).alias("day_type")
    means = _average_totals_by_bucket(
        hourly, F.col("ts"), hour_buckets, years, municipality
    )
    return means.select("bucket.*", day_type, "n_dates", "avg_volume")


def average_daily_totals(
    hourly: DataFrame,
    years: Sequence[int] | None = None,
    municipality: str | None = None,
) -> DataFrame:
    """Average the selected counters' daily totals by day of week and by month.

    ``years`` defaults to the three latest years with data for those counters.
    """
    means = _average_totals_by_bucket(
        hourly, F.to_date("ts"), F.array(*_daily_view_buckets()), years, municipality
    )
    return means.select(
        "bucket.*", "n_dates", F.col("avg_volume").alias("avg_daily_volume")
    )


def aggregate_selection_patterns(hourly: DataFrame) -> DataFrame:
    """Pre-aggregate each view by year and municipality (null for the whole network).

    Totals and date counts are additive across years, so this table can serve any selection.
    """
    total = F.sum("volume").alias("volume")
    hourly_totals = (
        hourly.groupingSets([["municipality", "ts"], ["ts"]], "municipality", "ts")
        .agg(total, F.grouping("municipality").cast("boolean").alias("is_network"))
        .where(F.col("is_network") | F.isnotnull("municipality"))
        .drop("is_network")
    )
    daily_totals = hourly_totals.groupBy(
        "municipality", F.to_date("ts").alias("ts")
    ).agg(total)

    def explode_views(totals: DataFrame, *views: Column) -> DataFrame:
        year = F.year("ts").alias("year")
        return totals.select("municipality", year, "volume", F.inline(F.array(*views)))

    is_weekend = calendar.is_weekend(F.weekday("ts"))
    hour_view = _view_bucket_struct(
        F.when(is_weekend, "weekend_hour").otherwise("weekday_hour"), F.hour("ts")
    )
    return (
        explode_views(hourly_totals, hour_view)
        .unionByName(explode_views(daily_totals, *_daily_view_buckets()))
        .groupBy("municipality", "year", "view_name", "bucket")
        .agg(F.sum("volume").alias("total_volume"), F.count("*").alias("n_dates"))
        .withColumn("avg_volume", F.col("total_volume") / F.col("n_dates"))
    )


def compute_views_from_patterns(
    patterns: DataFrame, years: Sequence[int], municipality: str | None = None
) -> DataFrame:
    """Compute the views for one selection without scanning the hourly data.

    ``patterns`` is the output of ``aggregate_selection_patterns``.
    """
    return (
        select_hours(patterns, years)
        .where(F.col("municipality").eqNullSafe(municipality))
        .groupBy("view_name", "bucket")
        .agg(
            F.sum("n_dates").alias("n_dates"),
            (F.sum("total_volume") / F.sum("n_dates")).alias("avg_volume"),
        )
    )


def get_filter_options(df: DataFrame) -> DataFrame:
    """Return distinct municipalities and years with their sort order, flagging default years."""

    def build_option(kind: str, sort_key: Column) -> Column:
        label = F.col(kind).cast("string")
        return F.struct(
            F.lit(kind).alias("kind"), label.alias("choice"), sort_key.alias("number")
        )

    options = (
        df.select(
            F.inline(
                F.array(
                    build_option("municipality", F.lit(0)),
                    build_option("year", df.year),
                )
            )
        )
        .where(F.isnotnull("choice"))
        .distinct()
    )
    is_recent = F.col("group_size") - F.col("position") <= DEFAULT_YEARS
    return with_row_position(options, ["number", "choice"], within=["kind"]).select(
        "kind",
        "choice",
        (F.col("position") + 1).cast("int").alias("sort_order"),
        ((F.col("kind") == "year") & is_recent).alias("is_default"),
    )


def with_centroid(df: DataFrame, centroids: DataFrame) -> DataFrame:
    """Add the ``lat`` and ``lon`` of each row's municipality, defaulting to the region's centre."""
    return df.join(centroids, "municipality", "left").fillna(DEFAULT_CENTROID)


def compute_municipality_centroids(sites: DataFrame, daily: DataFrame) -> DataFrame:
    """Compute the centroid of each municipality in ``sites``, weighting sites by observed days."""
    observed_centroids = (
        daily.where(is_finite("lat") & is_finite("lon"))
        .groupBy("municipality")
        .agg(
            F.count("*").alias("n_rows"),
            F.avg("lat").alias("lat"),
            F.avg("lon").alias("lon"),
        )
    )
    municipalities = sites.select("municipality").dropna().distinct()
    return (
        with_centroid(municipalities, observed_centroids)
        .withColumn("is_default", F.isnull("n_rows"))
        .fillna({"n_rows": 0})
    )


def get_observed_weather_points(
    daily: DataFrame, municipality: str | None = None
) -> DataFrame:
    """Return observed temperature and daily volume pairs, optionally for one municipality."""
    return filter_by_municipality(daily, municipality).select(
        "obs_date", "site_id", "municipality", "temperature_2m", "volume"
    )
