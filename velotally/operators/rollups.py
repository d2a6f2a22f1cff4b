"""Roll up hourly counts and weather to daily aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velotally.functions.values import array_sum, is_present
from velotally.operators.enrichment import (
    CYCLICAL_COLUMNS,
    DATE_PART_COLUMNS,
    join_coordinates,
    with_day_calendar,
    replace_weather_nan_with_null,
)
from velotally.sources.schemas import WEATHER_VARIABLES

DAY_KEY = ("obs_date", "site_id")
DAILY_COLUMNS = (
    *DAY_KEY,
    "municipality",
    "volume",
    *WEATHER_VARIABLES,
    *DATE_PART_COLUMNS,
    "is_holiday",
    "period_label",
    *CYCLICAL_COLUMNS,
    "lat",
    "lon",
)


def obs_date() -> Column:
    return F.to_date("ts").alias("obs_date")


def _daily_weather_expr(name: str, total: Column, count: Column) -> Column:
    """Return the daily total for precipitation, or the daily mean for any other variable."""
    if name == "precipitation":
        return F.coalesce(total, F.lit(0.0)).alias(name)
    return F.try_divide(total, count).alias(name)


def _weather_sum_count_exprs() -> list[Column]:
    return [
        agg_fn(name).alias(f"{name}_{agg_fn.__name__}")
        for name in WEATHER_VARIABLES
        for agg_fn in (F.sum, F.count)
    ]


def _aggregate_site_days(
    hourly: DataFrame, location_cols: Sequence[str], weather_once_per_hour: bool
) -> DataFrame:
    """Aggregate volume and weather by site and date.

    ``first_ts`` is the earliest hour of the direction that sorts first.
    """
    hourly = hourly.where(F.isnotnull("municipality"))
    if weather_once_per_hour:
        hourly = hourly.groupBy(
            "site_id", *location_cols, "ts", *WEATHER_VARIABLES
        ).agg(F.sum("volume").alias("volume"), F.min("direction").alias("direction"))
    return hourly.groupBy(obs_date(), "site_id", *location_cols).agg(
        F.sum("volume").alias("volume"),
        F.min(F.struct("direction", "ts"))["ts"].alias("first_ts"),
        *(
            _daily_weather_expr(name, F.sum(name), F.count(name))
            for name in WEATHER_VARIABLES
        ),
    )


def _filter_valid_days(days: DataFrame) -> DataFrame:
    return days.where(
        is_present("temperature_2m") & is_present("lat") & is_present("lon")
    )


def build_daily_site_table(
    hourly: DataFrame, weather_once_per_hour: bool = False, whole_end_day: bool = False
) -> DataFrame:
    """Build the modelling table (one row per date and site) from hourly rows with site and weather.

    Days with no municipality, coordinates or temperature are dropped. By default weather is
    aggregated over every hourly row, so a site with two directions double-counts precipitation;
    ``weather_once_per_hour`` deduplicates it first. The period label is based on the day's first
    row, or on the date itself if ``whole_end_day`` is set.
    """
    days = _filter_valid_days(
        _aggregate_site_days(
            hourly, ["municipality", "lat", "lon"], weather_once_per_hour
        )
    )
    period_time = "obs_date" if whole_end_day else "first_ts"
    return with_day_calendar(days, "obs_date", period_time).select(*DAILY_COLUMNS)


def build_daily_table_by_date(hourly: DataFrame, sites: DataFrame) -> DataFrame:
    """Build the modelling table from hourly rows without coordinates, labelling periods by date."""
    days = join_coordinates(
        _aggregate_site_days(hourly, ["municipality"], False), sites
    )
    return with_day_calendar(_filter_valid_days(days), "obs_date").select(
        *DAILY_COLUMNS
    )


def aggregate_daily_network_weather(hourly: DataFrame) -> DataFrame:
    """Aggregate network-wide volume by date, weighting weather by the number of reporting rows."""
    return (
        hourly.groupBy(obs_date())
        .agg(
            F.sum("volume").alias("total_volume"),
            F.count("*").alias("n_rows"),
            F.avg("temperature_2m").alias("avg_temperature"),
            F.coalesce(F.sum("precipitation"), F.lit(0.0)).alias("total_precipitation"),
            F.avg("wind_speed_10m").alias("avg_wind"),
        )
        .where(F.isnotnull("avg_temperature") & F.isnotnull("avg_wind"))
    )


def aggregate_daily_local_weather(
    hourly: DataFrame, local: DataFrame, regional: DataFrame
) -> DataFrame:
    """Aggregate volume and 24-hour weather by site and date, with regional weather as a fallback.

    ``local`` must be unique on site and timestamp, and ``regional`` on timestamp. Both are
    pre-aggregated by day before the join: local weather to sums and a bitmask of the hours covered,
    regional weather to an array of 24 records that fills in the hours missing from the bitmask.
    """

    def clean_hourly_weather(weather: DataFrame) -> DataFrame:
        is_on_the_hour = F.expr("minute(ts) = 0 AND extract(SECOND FROM ts) = 0")
        return (
            replace_weather_nan_with_null(weather)
            .where(is_on_the_hour)
            .withColumn("hour", F.hour("ts"))
        )

    local_daily = (
        clean_hourly_weather(local)
        .groupBy(obs_date(), "site_id")
        .agg(
            F.expr("bit_or(shiftleft(1, hour))").alias("local_hours"),
            *_weather_sum_count_exprs(),
        )
    )
    regional_daily = (
        clean_hourly_weather(regional)
        .groupBy(obs_date())
        .agg(
            F.sort_array(F.collect_list(F.struct("hour", *WEATHER_VARIABLES))).alias(
                "records"
            )
        )
    )
    local_hours_mask = F.coalesce("local_hours", F.lit(0))
    fallback_records = F.filter(
        F.coalesce("records", F.array()),
        lambda record: F.getbit(local_hours_mask, record["hour"]) == 0,
    )

    def combine_weather(name: str) -> Column:
        values = F.array_compact(F.col("stand_ins")[name])
        total = F.coalesce(f"{name}_sum", F.lit(0.0)) + array_sum(values)
        return _daily_weather_expr(
            name, total, F.coalesce(f"{name}_count", F.lit(0)) + F.size(values)
        )

    return (
        hourly.groupBy(obs_date(), "site_id")
        .agg(F.sum("volume").alias("volume"))
        .join(local_daily, list(DAY_KEY), "left")
        .join(regional_daily, "obs_date", "left")
        .withColumn("stand_ins", fallback_records)
        .select(
            *DAY_KEY,
            "volume",
            F.bit_count(local_hours_mask).alias("n_local_hours"),
            F.size("stand_ins").alias("n_regional_hours"),
            *map(combine_weather, WEATHER_VARIABLES),
        )
    )
