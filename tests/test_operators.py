"""Tests for operator options and error handling; default results are tested against reference SQL."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.made_up import make_reading
from tests.support import (
    assert_same_rows,
    settings,
    make_source_df,
    collect_sorted_tuples,
)
from velotally.frames import create_small_df
from velotally.functions.times import parse_time
from velotally.operators import cleaning, enrichment, profiles, rollups, selection
from velotally.queries import hourly
from velotally.queries.inputs import load_site_hours, read_source

SITE = {"site_id": 1, "municipality": "Aa", "lat": 50.88, "lon": 4.7}


@pytest.fixture(scope="module")
def hours(spark, odd_dir):
    df = load_site_hours(spark, odd_dir).cache()
    yield df
    df.unpersist()


@pytest.fixture
def one_rainy_hour(spark):
    rows = [
        make_reading("2020-03-13 08:00:00", 10),
        make_reading("2020-03-13 08:15:00", 30, direction="OUT"),
    ]
    weather_rows = [
        {"ts": datetime(2020, 3, 13, 8), "temperature_2m": 9, "precipitation": 1.5}
    ]
    counts_df = cleaning.aggregate_hourly_counts(
        make_source_df(spark, "readings", rows)
    )
    enriched_df = enrichment.join_sites(
        counts_df, make_source_df(spark, "sites", [SITE])
    )
    return enrichment.join_weather(
        enriched_df, make_source_df(spark, "weather", weather_rows)
    )


def test_hourly_counts_filter_by_vehicle_type(spark):
    rows = [make_reading(f"2024-01-01 08:{15 * n:02d}:00", n + 1) for n in range(4)]
    rows += [
        make_reading("2024-01-01 08:00:00", 50, vehicle_type="VOETGANGERS"),
        make_reading("n/a"),
    ]
    readings_df = make_source_df(spark, "readings", rows)
    key = (1, "IN", datetime(2024, 1, 1, 8))
    assert collect_sorted_tuples(cleaning.aggregate_hourly_counts(readings_df)) == [
        (*key, 10, 4)
    ]
    assert collect_sorted_tuples(
        cleaning.aggregate_hourly_counts(readings_df, "VOETGANGERS")
    ) == [(*key, 50, 1)]


def test_counts_are_independent_of_partitioning_timestamp_type_and_session_conf(
    spark, odd_dir
):
    readings_df = read_source(spark, odd_dir, "readings")
    expected = cleaning.aggregate_hourly_counts(readings_df).toArrow()
    parsed_df = readings_df.withColumn(
        "start_ts", parse_time(F.col("start_ts"))
    ).repartition(5)
    conf_overrides = {
        "spark.sql.session.timeZone": "-03:30",
        "spark.sql.ansi.enabled": "false",
    }
    with settings(spark, conf_overrides):
        assert_same_rows(cleaning.aggregate_hourly_counts(parsed_df), expected)
    partial_sums = map(
        cleaning.hourly_sums, readings_df.randomSplit([1.0, 1.0, 1.0], seed=1)
    )
    assert_same_rows(
        cleaning.merge_hourly_sums(cleaning.union_batches(partial_sums)), expected
    )


def test_readings_scan_is_pruned_with_single_parse_and_shuffle(spark, odd_dir, capsys):
    counts_df = enrichment.with_hour_calendar(hourly.hourly_counts(spark, odd_dir))
    counts_df.where("is_holiday OR is_morning_rush").explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(vehicle_type,FIETSERS)" in plan
    assert "end_ts" not in plan and "source_file" not in plan
    assert plan.count("RLIKE") == 1 and plan.count("hashpartitioning") == 1


def test_join_sites_rejects_duplicate_site_ids(spark, hours):
    with pytest.raises(ValueError, match="repeats site_id 1"):
        enrichment.join_sites(hours, make_source_df(spark, "sites", [SITE, SITE]))


def test_join_coordinates_keeps_unmatched_rows(spark):
    counts_df = create_small_df(
        spark, [(1, 100), (2, 200)], "site_id bigint, volume bigint"
    )
    joined_df = enrichment.join_coordinates(
        counts_df, make_source_df(spark, "sites", [SITE])
    )
    assert collect_sorted_tuples(joined_df) == [
        (1, 100, 50.88, 4.7),
        (2, 200, None, None),
    ]


def test_holiday_flag_accepts_lookup_table(spark, hours):
    good_friday = date(2024, 3, 29)
    holidays_df = create_small_df(spark, [(good_friday,)] * 2, "holiday_date date")
    flagged_df = enrichment.with_holiday_flag(hours, holidays=holidays_df)
    assert flagged_df.count() == hours.count()
    assert {row.ts.date() for row in flagged_df.where("is_holiday").collect()} == {
        good_friday
    }


def test_empty_calendar_assigns_default_label(spark, hours):
    labelled_df = enrichment.with_span_labels(
        hours, make_source_df(spark, "calendar_spans", [])
    )
    assert set(
        collect_sorted_tuples(labelled_df, "span_id", "span_label", "n_spans")
    ) == {(None, "other", 0)}


@pytest.mark.parametrize(
    "corrected, day", [(False, (3.0, "other")), (True, (1.5, "pre_covid"))]
)
def test_daily_precipitation_and_period_label_options(one_rainy_hour, corrected, day):
    daily_df = rollups.build_daily_site_table(
        one_rainy_hour, weather_once_per_hour=corrected, whole_end_day=corrected
    )
    assert collect_sorted_tuples(
        daily_df, "volume", "precipitation", "period_label"
    ) == [(40, *day)]


@pytest.mark.parametrize("per_day, mean", [(False, 20), (True, 40)])
def test_site_markers_average_per_row_or_per_day(one_rainy_hour, per_day, mean):
    markers_df = profiles.site_markers(one_rainy_hour, per_day=per_day)
    assert collect_sorted_tuples(markers_df, "avg_volume", "radius") == [(mean, 20)]


def test_top_sites_break_ties_by_lexicographic_site_id(hours):
    assert collect_sorted_tuples(
        profiles.get_top_sites(hours, n=1), "rank", "site_id"
    ) == [(1, 10)]


@pytest.mark.parametrize(
    "view",
    [
        selection.select_hours,
        selection.network_hourly_profile,
        selection.average_daily_totals,
    ],
)
def test_empty_year_filter_returns_no_rows(hours, view):
    assert view(hours, []).isEmpty()
    assert view(hours, []).columns == view(hours, [2024]).columns


@pytest.mark.parametrize("municipality", [None, "aa"])
def test_preaggregated_patterns_match_direct_aggregation(hours, municipality):
    filters = ([2020, 2024], municipality)
    hourly_profile_df = selection.network_hourly_profile(hours, *filters).select(
        F.concat(F.lower("day_type"), F.lit("_hour")), "hour", "n_dates", "avg_volume"
    )
    expected_df = selection.average_daily_totals(hours, *filters).union(
        hourly_profile_df
    )
    actual_df = selection.compute_views_from_patterns(
        selection.aggregate_selection_patterns(hours), *filters
    )
    assert_same_rows(actual_df, expected_df.toDF(*actual_df.columns))


def test_select_hours_prunes_year_partitions(hours, tables, capsys):
    stored_df = tables.write(
        "hourly", enrichment.with_date_parts(hours), partition_by="year"
    )
    selection.select_hours(stored_df, [2020], "aa").explain("formatted")
    plan = capsys.readouterr().out
    assert "= 2020" in plan.partition("PartitionFilters")[2].splitlines()[0]
    assert "EqualTo(municipality,aa)" in plan


@pytest.mark.parametrize(
    "operator",
    [
        profiles.busiest_site_heatmap,
        profiles.monthly_distribution,
        profiles.site_markers,
        selection.network_hourly_profile,
        lambda df: selection.select_hours(df, *selection.get_default_selection(df)),
        lambda df: selection.get_filter_options(enrichment.with_date_parts(df)),
    ],
)
def test_empty_input_returns_no_rows(hours, operator):
    assert operator(hours.where("site_id < 0")).isEmpty()
