"""Test queries on small synthetic inputs against hand-computed results."""

import json
import math
from datetime import date, datetime

import pytest

from tests.made_up import make_reading
from tests.support import collect_sorted_tuples, write_source
from velotally.queries import exploration, hourly, ingest, serving


@pytest.fixture
def answer(spark, tmp_path):
    """Run a query on the given tables. The sites table defaults to sites 1 and 2."""

    def run(query, *columns, **tables):
        for name, rows in {"sites": [{"site_id": 1}, {"site_id": 2}], **tables}.items():
            write_source(tmp_path, name, rows)
        return collect_sorted_tuples(query(spark, str(tmp_path)), *columns)

    return run


def make_records(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def test_detects_gaps_between_observed_hours_per_direction(answer):
    hours = ["2024-03-30 22", "2024-03-31 01", "2024-03-31 03", "2024-03-31 04"]
    readings = [make_reading(f"{hour}:15:00", 0) for hour in hours]
    readings += [make_reading("2024-03-31 02:00:00", 5, direction="OUT")]
    readings += [make_reading(f"{hour}:00:00", 5, 9) for hour in hours]
    assert answer(ingest.counter_gaps, readings=readings) == [
        (1, "IN", datetime(2024, 3, 30, 23), datetime(2024, 3, 31, 0), 2),
        (1, "IN", datetime(2024, 3, 31, 2), datetime(2024, 3, 31, 2), 1),
    ]


def test_cleaning_audit_reports_first_failed_check_per_reading(answer):
    march = "2024-03-05 08:00:00"
    april = "2024-04-01 00:00:00"
    readings = [
        make_reading("n/a", None, vehicle_type="fietsers"),
        make_reading("2024-02-30 08:00:00", None),
        make_reading(march, math.inf, None),
        make_reading(april, 1, 9, direction=None),
        make_reading(march, 1, 9),
        *(make_reading(start, 0) for start in (march, march, april)),
    ]
    readings = [row | {"source_file": "data-2024-03.csv"} for row in readings]
    march_ts, april_ts = map(datetime.fromisoformat, (march, april))
    assert [row[1:] for row in answer(ingest.cleaning_audit, readings=readings)] == [
        ("bad_time", 1, None, None, 0),
        ("kept", 3, march_ts, april_ts, 1),
        ("no_key", 1, april_ts, april_ts, 1),
        ("no_volume", 1, march_ts, march_ts, 0),
        ("other_vehicle", 1, None, None, 0),
        ("unknown_site", 1, march_ts, march_ts, 0),
    ]


def test_duplicate_readings_require_identical_timestamps(answer):
    volumes = {"08:00:00": [4, 4, 4], "08:00:01": [7], "08:15:00": [2.5, 6, math.nan]}
    readings = [
        make_reading(f"2024-03-05 {t}", v, 9)
        for t, values in volumes.items()
        for v in values
    ]
    readings += [make_reading("2024-03-05 08:00:01", 7, 9, direction="OUT")]
    assert answer(ingest.repeated_readings, readings=readings) == [
        (9, date(2024, 3, 1), 2, 1, 3, 10.5)
    ]


def test_boxplot_whiskers_include_fences_and_clamp_to_quartiles(answer):
    totals_by_month = {1: [0, 40, 50, 60, 90], 2: [7], 3: [0, 0, 0, 100]}
    readings = [
        make_reading(f"{2020 + year_offset}-0{month}-01 08:00:00", total / 2, site)
        for month, totals in totals_by_month.items()
        for year_offset, total in enumerate(totals)
        for site in (1, 1)
    ]
    assert answer(exploration.monthly_distribution, readings=readings) == [
        (1, 5, 40, 40, 50, 60, 90),
        (2, 1, 7, 7, 7, 7, 7),
        (3, 4, 0, 0, 0, 25, 25),
    ]


def test_local_weather_overrides_entire_regional_hourly_record(answer):
    def make_response(reply_id, **hourly_fields):
        payload = json.dumps({"hourly": hourly_fields})
        return reply_id, 1, datetime(2024, 3, 6), 200, payload

    responses = make_records(
        "reply_id site_id fetched_at http_status payload",
        make_response(
            1, time=["2024-03-05T00:00", "2024-03-05T01:00"], temperature_2m=[20, 99]
        ),
        make_response(2, time=["2024-03-05T01:00"], precipitation=[4]),
    )
    weather = make_records(
        "ts temperature_2m precipitation",
        *((datetime(2024, 3, 5, hour), 10, 1) for hour in (1, 2)),
        (datetime(2024, 3, 5, 3), math.nan, None),
    )
    readings = [
        make_reading("2024-03-05 08:00:00", 3, direction=direction)
        for direction in ("IN", "OUT")
    ]
    readings += [make_reading(f"2024-03-0{day} 08:00:00", 1, 2) for day in (5, 6)]
    actual = answer(
        hourly.daily_local_weather,
        readings=readings,
        weather=weather,
        weather_replies=responses,
    )
    assert actual == [
        (date(2024, 3, 5), 1, 6, 2, 2, 15, 5, None, None),
        (date(2024, 3, 5), 2, 1, 0, 3, 10, 2, None, None),
        (date(2024, 3, 6), 2, 1, 0, 0, None, 0, None, None),
    ]


def test_latest_calendar_span_takes_precedence_and_covers_full_days(answer):
    spans = make_records(
        "span_id span_label starts_on ends_on",
        (1, "open", date(2024, 1, 1), None),
        (2, "fair", date(2023, 12, 31), date(2024, 1, 1)),
        (3, "Fair", date(2023, 12, 31), date(2024, 1, 1)),
        (4, "backwards", date(2024, 1, 2), date(2023, 1, 1)),
    )
    hours = ["2023-12-30 23", "2023-12-31 00", "2024-01-01 23", "2031-01-02 00"]
    readings = [make_reading(f"{hour}:00:00", 1) for hour in hours]
    actual = answer(
        hourly.label_calendar_spans, readings=readings, calendar_spans=spans
    )
    expected = [(None, "other", 0), (3, "Fair", 2), (3, "Fair", 3), (1, "open", 1)]
    assert [row[4:] for row in actual] == expected


def test_correlations_require_two_distinct_finite_values(answer):
    site_days = make_records(
        "municipality volume temperature_2m precipitation wind_speed_10m",
        ("A", 10, 0, 2, 5),
        ("A", 30, 1, 2, math.inf),
        ("A", 20, 2, 2, None),
        ("B", 20, 0, 2, None),
        ("B", 20, 2, 2, None),
    )
    actual = {
        row[:2]: row[2:]
        for row in answer(exploration.weather_correlations, site_days=site_days)
    }
    assert actual["A", "temperature_2m"] == pytest.approx((3, 0.5, 5))
    assert actual["B", "temperature_2m"] == (2, None, 0)
    assert actual[None, "temperature_2m"] == pytest.approx(
        (5, 10 / math.sqrt(4 * 200), 2.5)
    )
    assert actual["A", "precipitation"] == (3, None, None)
    assert actual["A", "wind_speed_10m"] == (1, None, None)
    assert actual[None, "cloud_cover"] == (0, None, None) and len(actual) == 12


def test_period_impact_uses_per_site_baseline(answer):
    site_days = make_records(
        "site_id obs_date volume",
        (1, date(2019, 1, 1), 0),
        (1, date(2020, 3, 13), 200),
        (1, date(2020, 3, 14), 25),
        (1, date(2021, 5, 9), 150),
        (2, date(2020, 3, 13), 0),
        (3, date(2022, 3, 7), 8),
    )
    assert answer(exploration.period_impact_by_site, site_days=site_days) == [
        (1, "first_lockdown", 1, 25, 100, -75),
        (1, "other", 1, 150, 100, 50),
        (1, "pre_covid", 2, 100, 100, 0),
        (2, "pre_covid", 1, 0, 0, None),
        (3, "post_covid", 1, 8, None, None),
    ]


def test_leaderboard_breaks_ties_by_latest_start_then_lowest_run_id(answer):
    early = datetime(2024, 1, 1)
    late = datetime(2024, 1, 2)
    runs = make_records(
        "run_id experiment started_at test_mae",
        ("a", "x", early, 1),
        ("b", "x", late, 1),
        ("C", "x", late, 1),
        ("d", "x", early, math.nan),
        ("e", "x", late, None),
        ("f", "X", late, math.nan),
    )
    columns = ("experiment", "rank", "run_id", "is_best")
    assert answer(serving.run_leaderboard, *columns, model_runs=runs) == [
        ("X", 1, "f", False),
        *(("x", rank, run_id, rank == 1) for rank, run_id in enumerate("Cbaed", 1)),
    ]


def test_latest_model_requires_version_and_path(answer):
    early = datetime(2024, 1, 1)
    late = datetime(2024, 1, 2)
    runs = make_records(
        "run_id experiment started_at registered_name model_version model_path",
        ("a", "trial", late, "m", 1, "p1"),
        ("b", "trial", early, "m", 2, "p2"),
        ("d", "trial", late, "m", 2, "p3"),
        ("c", "m", late, "m", 2, "p4"),
        ("e", "m", late, "m", 3, None),
        ("f", "m", late, "m ", None, "p5"),
    )
    assert answer(serving.latest_model, model_runs=runs) == [
        ("m", 4, 2, "c", "p4", False),
        ("m ", 0, None, None, "best_model", True),
        ("trial", 0, None, None, "best_model", True),
    ]


def test_rush_hours_have_inclusive_bounds_and_exclude_weekends(answer):
    volumes = {6: 1, 7: 2, 9: 4, 10: 8, 16: 16, 18: 32, 19: 37}
    readings = [
        make_reading(f"2024-03-08 {hour:02}:59:00", n) for hour, n in volumes.items()
    ]
    readings += [
        make_reading("2024-03-09 08:00:00", 500),
        make_reading("2024-01-01 08:00:00", 0, 2),
    ]
    labels = make_records(
        "site_id direction direction_label",
        *((1, "IN", label) for label in (None, "north", "Zoo", "Zoo")),
        (2, "OUT", "south"),
    )
    assert answer(
        exploration.rush_hour_flows, readings=readings, directions=labels
    ) == [
        (1, "IN", "Zoo", 100, 6, 48, 0.06, 0.48),
        (2, "IN", None, 0, 0, 0, None, None),
    ]


def test_year_month_comparison_ends_after_first_hour_of_april_2022(answer):
    volumes = {
        "2019-03-31 23:59:59": 100,
        "2019-04-01 00:00:00": 1,
        "2019-04-30 23:00:00": 4,
        "2022-04-01 00:00:00": 3,
        "2022-04-01 00:59:59": 4,
        "2022-04-01 01:00:00": 100,
    }
    readings = [make_reading(*row) for row in volumes.items()]
    assert answer(exploration.year_month_comparison, readings=readings) == [
        (2019, 4, "Apr", 2, 2.5),
        (2022, 4, "Apr", 1, 7),
    ]
