"""Clean raw readings and aggregate them into hourly counts.

``start_ts`` may be a raw string or a parsed timestamp. Rows are never deduplicated, because
multiple detectors at one site can legitimately report identical values.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from velotally.frames import with_column_once
from velotally.functions.times import floor_hour, parse_hour, parse_time, wall_clock
from velotally.functions.values import is_finite, truncate_count

# The vehicle type under which counters report cyclists.
CYCLIST_VEHICLE_TYPE = "FIETSERS"

SERIES_KEY = ("site_id", "direction")
HOUR_KEY = (*SERIES_KEY, "ts")


def _has_string_timestamps(readings: DataFrame) -> bool:
    return isinstance(readings.schema["start_ts"].dataType, StringType)


def parse_start_time(readings: DataFrame) -> Column:
    """Return ``start_ts`` as a timestamp, or null if it cannot be parsed."""
    start_ts = F.col("start_ts")
    return parse_time(start_ts) if _has_string_timestamps(readings) else start_ts


def _parse_start_hour(readings: DataFrame) -> Column:
    start_ts = F.col("start_ts")
    return (
        parse_hour(start_ts)
        if _has_string_timestamps(readings)
        else floor_hour(start_ts)
    )


def has_series_key() -> Column:
    return F.isnotnull("site_id") & F.isnotnull("direction")


def filter_valid_readings(
    readings: DataFrame, vehicle_type: str = CYCLIST_VEHICLE_TYPE, by_hour: bool = True
) -> DataFrame:
    """Keep readings of one vehicle type with a site, direction, finite volume and valid start time.

    Adds the start time as ``ts``, truncated to the hour unless ``by_hour`` is false.
    """
    is_valid = (
        (F.col("vehicle_type") == vehicle_type) & has_series_key() & is_finite("volume")
    )
    start_ts = _parse_start_hour(readings) if by_hour else parse_start_time(readings)
    return with_column_once(readings.where(is_valid), "ts", start_ts).where(
        F.isnotnull("ts")
    )


def filter_readings_by_date(
    readings: DataFrame, start_date: str, end_date: str
) -> DataFrame:
    """Filter readings to an inclusive ISO date range, allowing predicate pushdown.

    Valid timestamp strings sort chronologically, so they do not need to be parsed.
    """
    bounds = [start_date, str(date.fromisoformat(end_date) + timedelta(days=1))]
    start, end = bounds if _has_string_timestamps(readings) else map(wall_clock, bounds)
    return readings.where((F.col("start_ts") >= start) & (F.col("start_ts") < end))


def hourly_sums(
    readings: DataFrame,
    vehicle_type: str = CYCLIST_VEHICLE_TYPE,
    per: Sequence[str] = (),
) -> DataFrame:
    """Sum volume by site, direction, hour and any ``per`` columns.

    The sums are not truncated, so they can be re-aggregated.
    """
    return (
        filter_valid_readings(readings, vehicle_type)
        .groupBy(*HOUR_KEY, *per)
        .agg(F.sum("volume").alias("volume"), F.count("*").alias("n_readings"))
    )


def aggregate_hourly_counts(
    readings: DataFrame, vehicle_type: str = CYCLIST_VEHICLE_TYPE
) -> DataFrame:
    """Return the truncated volume and the number of readings per site, direction and hour."""
    return hourly_sums(readings, vehicle_type).withColumn(
        "volume", truncate_count(F.col("volume"))
    )


def merge_hourly_sums(
    partial_sums: DataFrame, *extra_aggs: Column, keep: Sequence[str] = ()
) -> DataFrame:
    """Merge the ``hourly_sums`` of several batches into hourly counts, plus any extra aggregates.

    Columns in ``keep`` must be functionally dependent on site, direction and hour.
    """
    return partial_sums.groupBy(*HOUR_KEY, *keep).agg(
        truncate_count(F.sum("volume")).alias("volume"),
        F.sum("n_readings").alias("n_readings"),
        *extra_aggs,
    )


def union_batches(batches: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicate rows."""
    return reduce(lambda acc, df: acc.unionByName(df), batches)
