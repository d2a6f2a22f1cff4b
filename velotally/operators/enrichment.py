"""Enrich counts with site, calendar and weather columns.

These joins use no broadcast hints: Spark chooses a broadcast or shuffle join based on size. Skew on
a single site is not a concern, since each series has at most one row per hour.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velotally.functions import calendar
from velotally.functions.calendar import PANDEMIC_PERIODS, Period
from velotally.functions.values import nan_to_null
from velotally.sources.schemas import WEATHER_VARIABLES

DATE_PART_COLUMNS = ("day_of_week", "month", "year", "is_weekend")
RUSH_HOUR_COLUMNS = ("is_morning_rush", "is_evening_rush")
CYCLICAL_COLUMNS = ("day_of_week_sin", "day_of_week_cos", "month_sin", "month_cos")


def _find_duplicate_site_ids(sites: DataFrame) -> DataFrame:
    return sites.groupBy("site_id").count().where(F.col("count") > 1)


def flag_duplicate_sites(sites: DataFrame) -> DataFrame:
    """Add ``is_repeated``, which is true for every row with a duplicate ``site_id``."""
    return sites.join(_find_duplicate_site_ids(sites), "site_id", "left").select(
        *sites.columns, F.isnotnull("count").alias("is_repeated")
    )


def require_unique_sites(sites: DataFrame) -> DataFrame:
    """Return ``sites``, or raise ``ValueError`` if duplicate IDs would fan out a join."""
    duplicates = _find_duplicate_site_ids(sites).take(5)
    if duplicates:
        examples = ", ".join(str(row.site_id) for row in duplicates)
        raise ValueError(f"The site register repeats site_id {examples}")
    return sites


def join_sites(counts: DataFrame, sites: DataFrame, validate: bool = True) -> DataFrame:
    """Inner join counts to the site register, dropping rows for unknown sites."""
    return counts.join(require_unique_sites(sites) if validate else sites, "site_id")


def join_coordinates(counts: DataFrame, sites: DataFrame) -> DataFrame:
    """Add ``lat`` and ``lon``, null for unknown sites."""
    joined = counts.join(sites.select("site_id", "lat", "lon"), "site_id", "left")
    return joined.select(*counts.columns, "lat", "lon")


def replace_weather_nan_with_null(weather: DataFrame) -> DataFrame:
    return weather.withColumns({name: nan_to_null(name) for name in WEATHER_VARIABLES})


def join_weather(hourly: DataFrame, weather: DataFrame) -> DataFrame:
    """Left join regional weather on ``ts``. Hours without weather data get nulls."""
    clean_weather = replace_weather_nan_with_null(
        weather.select("ts", *WEATHER_VARIABLES)
    )
    return hourly.join(clean_weather, "ts", "left").select(
        *hourly.columns, *WEATHER_VARIABLES
    )


def with_date_parts(df: DataFrame, time: str = "ts") -> DataFrame:
    """Add ``day_of_week`` (Monday is 0), ``month``, ``year`` and ``is_weekend``."""
    day = F.to_date(time)
    return df.withColumns(
        {
            "day_of_week": F.weekday(day),
            "month": F.month(day),
            "year": F.year(day),
            "is_weekend": calendar.is_weekend(F.weekday(day)),
        }
    )


def with_hour_features(df: DataFrame, time: str = "ts") -> DataFrame:
    """Add ``hour`` and the two rush-hour flags."""
    hour = F.hour(time)
    return df.withColumns(
        {
            "hour": hour,
            "is_morning_rush": hour.between(*calendar.MORNING_RUSH),
            "is_evening_rush": hour.between(*calendar.EVENING_RUSH),
        }
    )


def with_cyclical_features(df: DataFrame) -> DataFrame:
    """Add sine/cosine encodings of ``day_of_week`` and ``month``, so December is next to January."""
    return df.withColumns(
        calendar.encode_cyclical("day_of_week", F.col("day_of_week"), 7)
        | calendar.encode_cyclical("month", F.col("month"), 12)
    )


def with_holiday_flag(
    df: DataFrame, time: str = "ts", holidays: DataFrame | None = None
) -> DataFrame:
    """Add ``is_holiday`` from the Belgian calendar, or from a table with a ``holiday_date`` column."""
    if holidays is None:
        return df.withColumn("is_holiday", calendar.is_holiday(F.to_date(time)))
    holiday_dates = holidays.select("holiday_date").distinct()
    return df.join(
        holiday_dates, F.to_date(time) == F.col("holiday_date"), "left"
    ).select(*df.columns, F.isnotnull("holiday_date").alias("is_holiday"))


def with_period_label(
    df: DataFrame,
    time: str = "ts",
    periods: Sequence[Period] = PANDEMIC_PERIODS,
    whole_end_day: bool = False,
) -> DataFrame:
    """Add ``period_label``; see ``calendar.period_label``."""
    label = calendar.period_label(F.col(time), periods, whole_end_day)
    return df.withColumn("period_label", label)


def with_day_calendar(
    df: DataFrame, time: str, period_time: str | None = None
) -> DataFrame:
    """Add all day-level calendar columns. The period lookup uses ``period_time`` if given."""
    enriched = with_holiday_flag(with_date_parts(df, time), time)
    return with_cyclical_features(with_period_label(enriched, period_time or time))


def with_hour_calendar(hourly: DataFrame) -> DataFrame:
    """Add all hour-level and day-level calendar columns."""
    return with_day_calendar(with_hour_features(hourly), "ts")


def with_span_labels(df: DataFrame, spans: DataFrame, time: str = "ts") -> DataFrame:
    """Label rows from a table of named date ranges, resolving overlaps by highest ``span_id``.

    Adds ``span_id``, ``span_label`` and ``n_spans``. Spans cover whole days, and a null
    ``ends_on`` is open-ended. Spans are first resolved to one row per day, which turns a range join
    into an equi-join with no fan-out. A year in which no span starts or ends needs only one lookup
    row, and all years after the last span boundary share a single row.
    """
    start_year = F.year("starts_on")
    end_year = F.year("ends_on")
    year_rows = (
        spans.select(F.explode(F.array(start_year, end_year)))
        .dropna()
        .distinct()
        .collect()
    )
    boundary_years = [year for (year,) in year_rows]
    max_year = F.lit(max(boundary_years, default=0) + 1)

    def make_date(year: Column, month: int = 1, day: int = 1) -> Column:
        return F.make_date(year, F.lit(month), F.lit(day))

    year, day = F.col("year"), F.col("_day")
    last_lookup_day = F.when(
        year.isin(boundary_years), make_date(year, 12, 31)
    ).otherwise(make_date(year))
    span_lookup = (
        spans.withColumn(
            "year", F.explode(F.sequence(start_year, F.coalesce(end_year, max_year)))
        )
        .withColumn("_day", F.explode(F.sequence(make_date(year), last_lookup_day)))
        .where(day.between(F.col("starts_on"), F.coalesce("ends_on", day)))
        .groupBy(day)
        .agg(
            F.max("span_id").alias("span_id"),
            F.max_by("span_label", "span_id").alias("span_label"),
            F.count("*").alias("n_spans"),
        )
    )
    year_key = make_date(F.least(F.year(time), max_year))
    join_key = F.when(F.year(time).isin(boundary_years), F.to_date(time)).otherwise(
        year_key
    )
    return (
        df.withColumn("_day", join_key)
        .join(span_lookup, "_day", "left")
        .fillna({"span_label": calendar.DEFAULT_PERIOD_LABEL, "n_spans": 0})
        .drop("_day")
    )
