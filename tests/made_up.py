"""Synthetic source tables for tests, including malformed strings and invalid values."""

from __future__ import annotations

import json
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.support import write_source
from velotally.sources.schemas import WEATHER_VARIABLES

NAN, INF = math.nan, math.inf

# Covers case, whitespace, accents and non-BMP characters, where UTF-16 and code point order differ.
MUNICIPALITIES = ["Aa", "aa", "Aa ", "Éé", "\uff21", "\U0001d400", "it's=odd"]

# DST transitions, period boundaries, holidays, a leap day, and dates outside the study range.
DAYS = [
    date.fromisoformat(day)
    for day in """2008-05-01 2019-12-31 2020-01-01 2020-02-29 2020-03-13 2020-03-14 2021-05-08
    2021-09-01 2022-04-01 2024-03-29 2024-03-31 2024-04-01 2024-10-27 2026-05-01""".split()
]

INVALID_TIMESTAMPS = [
    None,
    "",
    "n/a",
    "0000-00-00 00:00:00",
    "2023-02-30 10:00:00",
    "2024-03-29 24:00:00",
    "2024-03-29 10:60:00",
    "2024-03-29 10:00:60",
    "2024-03-29T10:00:00",
    "2024-3-29 10:00:00",
    " 2024-03-29 10:00:00",
    "2024-03-29 10:00:00\n",
    "2024-03-29 10:00:00.0",
    "2024-03-29",
]


def make_reading(start_ts, volume=1.0, site_id=1, direction="IN", **overrides) -> dict:
    row = {
        "site_id": site_id,
        "direction": direction,
        "start_ts": start_ts,
        "volume": volume,
    }
    return {
        "vehicle_type": "FIETSERS",
        "source_file": "data-2024-03.csv",
        **row,
        **overrides,
    }


def make_weather_response(
    reply_id,
    times,
    fetched_at=datetime(2024, 4, 2),
    site_id=1,
    status=200,
    **hourly_values,
):
    payload = json.dumps({"latitude": 51, "hourly": {"time": times, **hourly_values}})
    row = {"reply_id": reply_id, "site_id": site_id, "fetched_at": fetched_at}
    return {**row, "http_status": status, "payload": payload}


def hourly_timestamps(day: date) -> list[datetime]:
    return [datetime(day.year, day.month, day.day, hour) for hour in range(24)]


def readings(rng: random.Random) -> list[dict]:
    rows = []
    for day in DAYS:
        files = [f"data-{day:%Y-%m}.csv"] * 8 + ["data-2026-05.csv", "stray file.csv"]
        for hour_start in hourly_timestamps(day):
            for site_id in [1] * 4 + list(range(2, 9)) + [99]:
                start_ts = hour_start + timedelta(
                    minutes=rng.choice([0, 15, 59]), seconds=site_id % 2
                )
                volume = rng.choice(
                    [0, 0.25, 0.5, -1.5, 3, 7, 20 * (hour_start.hour % site_id == 0)]
                )
                direction = rng.choice(["IN", "OUT", "IN/OUT", "in"])
                rows.append(
                    make_reading(
                        str(start_ts),
                        volume,
                        site_id,
                        direction,
                        source_file=rng.choice(files),
                    )
                )
    # Sites 9 and 10 tie for the highest total volume.
    rows += [
        make_reading("2024-03-29 08:00:00", 1_234_567, site_id) for site_id in (9, 10)
    ]
    invalid_overrides = [
        *({"start_ts": text} for text in INVALID_TIMESTAMPS),
        *({"volume": volume} for volume in (None, NAN, INF, -INF)),
        *({"vehicle_type": name} for name in (None, "fietsers", "FIETSERS ", "AUTO")),
        {"site_id": None},
        {"direction": None},
        {"site_id": None, "start_ts": None, "volume": None},
    ]
    return (
        rows
        + [rng.choice(rows) | override for override in invalid_overrides]
        + rng.sample(rows, 50)
    )


def sites() -> list[dict]:
    rows = [
        {
            "site_id": n,
            "municipality": MUNICIPALITIES[n % len(MUNICIPALITIES)],
            "lat": 51 + n / 64,
            "lon": 4 + n / 16,
        }
        for n in range(1, 13)
    ]
    rows[1]["municipality"], rows[2]["lat"], rows[5]["lon"] = None, NAN, None
    return [*rows, {"site_id": 13, "municipality": "Silent"}]


def weather(rng: random.Random) -> list[dict]:
    def random_measurements() -> dict:
        return {name: rng.choice([None, NAN, *range(12)]) for name in WEATHER_VARIABLES}

    rows = [
        {"ts": ts, **random_measurements()}
        for day in DAYS[2:]
        for ts in rng.sample(hourly_timestamps(day), 21)
    ]
    rows += [{"ts": ts, "temperature_2m": 3.5} for ts in hourly_timestamps(DAYS[0])]
    return [*rows, {"ts": datetime(2024, 3, 29, 8, 30), "precipitation": 100}]


def weather_replies() -> list[dict]:
    times = [f"{ts:%Y-%m-%dT%H:%M}" for ts in hourly_timestamps(date(2024, 3, 31))]
    return [
        make_weather_response(
            1,
            times,
            temperature_2m=list(range(24)),
            precipitation=[0.5] * 24,
            other=["x"],
        ),
        make_weather_response(2, times[:3], temperature_2m=[None, 30.5, 31]),
        make_weather_response(
            3, times[:6], datetime(2024, 4, 1), temperature_2m=[-9] * 6
        ),
        make_weather_response(
            4,
            [times[5], times[5], "2024-03-31T06:30"],
            site_id=4,
            cloud_cover=[1, 2, 3],
        ),
        make_weather_response(5, [], temperature_2m=[]),
        make_weather_response(6, times[:2], site_id=5, temperature_2m=[1]),
        make_weather_response(7, times[:2], site_id=5, temperature_2m=[1, "2"]),
        make_weather_response(8, [times[0], "2024-02-30T00:00"], site_id=5),
        make_weather_response(9, times[:1], site_id=5, status=500),
        make_weather_response(10, times[:1]) | {"payload": None},
        make_weather_response(11, times[:1])
        | {"payload": '{"hourly": {"time": ["2024-03-31T00:00"]}'},
    ]


def site_days(rng: random.Random) -> list[dict]:
    rows = []
    for site_id in range(5, 15):
        # The last site, and therefore its municipality, appears only at the end of the date range.
        offsets = rng.sample(range(420), 55) if site_id < 14 else range(400, 420)
        for day in (date(2019, 12, 1) + timedelta(days=offset) for offset in offsets):
            temperature = 10 - 8 * math.cos(math.tau * day.month / 12) + rng.gauss(0, 3)
            precipitation = rng.choice([0, 0, 0, 0.5, 2, 9])
            volume = (
                40 * (site_id % 7)
                + 12 * temperature
                - 9 * precipitation
                - 70 * (day.weekday() > 4)
            )
            rows.append(
                {
                    "site_id": site_id,
                    "obs_date": day,
                    "municipality": (
                        MUNICIPALITIES[site_id % 7] if site_id < 14 else "Latecomer"
                    ),
                    "volume": round(300 + volume + rng.gauss(0, 10)),
                    "temperature_2m": round(temperature, 2),
                    "precipitation": precipitation,
                    "wind_speed_10m": rng.choice([None, NAN, *range(70)]),
                    "cloud_cover": rng.choice([INF, None, *[40] * 60]),
                    "lat": 51 + site_id**2 % 7 / 50,
                    "lon": 4 + site_id / 10,
                }
            )
    return rows


def calendar_spans() -> list[dict]:
    spans = [
        ("festival", "2024-03-29", "2024-03-31"),
        ("Festival", "2024-03-31", "2024-03-31"),
        ("Festival", "2024-03-31", "2024-03-31"),
        ("backwards", "2020-03-14", "2020-03-13"),
        ("works", "2024-04-01", None),
        ("almost forever", "2021-06-01", "9998-12-31"),
        ("long ago", "1999-01-01", "2019-12-31"),
    ]
    return [
        {
            "span_id": span_id,
            "span_label": label,
            "starts_on": date.fromisoformat(start_date),
            "ends_on": end_date and date.fromisoformat(end_date),
        }
        for span_id, (label, start_date, end_date) in enumerate(spans)
    ]


def scenarios() -> list[dict]:
    scenario_params = [
        {},
        {
            "temperature_2m": 15,
            "precipitation": NAN,
            "wind_speed_10m": 10,
            "day_of_week": 2,
        },
        {"temperature_2m": 20.5, "day_of_week": 6},
        {
            "municipality": "Aa",
            "temperature_2m": -5,
            "precipitation": 30,
            "day_of_week": 9,
        },
        {"municipality": "Nowhere", "temperature_2m": NAN, "day_of_week": -1},
        {"municipality": "Silent", "wind_speed_10m": 600},
    ]
    return [
        {"scenario_id": scenario_id, **params}
        for scenario_id, params in enumerate(scenario_params)
    ]


def score_requests(rng: random.Random) -> list[dict]:
    numeric_features = [
        *WEATHER_VARIABLES,
        "day_of_week_sin",
        "day_of_week_cos",
        "month_sin",
        "month_cos",
    ]
    overrides = [{}] * 6 + [
        {"lat": None, "lon": NAN},
        {"is_holiday": None},
        {"precipitation": INF},
    ]
    rows = [
        {
            "request_id": request_id,
            "requested_at": datetime(2024, 3, 30, 23, 30)
            + timedelta(hours=request_id**2 // 2),
            **{name: rng.random() for name in numeric_features},
            "lat": 51.1,
            "lon": 4.9,
            "municipality": rng.choice([*MUNICIPALITIES, "Nowhere"]),
            "period_label": rng.choice(["summer", "Summer"]),
            "is_weekend": request_id % 2 == 0,
            "is_holiday": request_id % 5 == 0,
        }
        | overrides[request_id % len(overrides)]
        for request_id in range(45)
    ]
    return rows + rng.sample(rows, 12)


def model_runs(rng: random.Random) -> list[dict]:
    return [
        {
            "run_id": f"run-{i}",
            "experiment": rng.choice(
                ["daily-volume"] * 3 + ["Daily-volume", "unregistered"]
            ),
            "started_at": datetime(
                2024, 3, 31, rng.choice([1, 2, 3]), rng.choice([0, 30])
            ),
            "registered_name": rng.choice([None, "daily-volume", "elsewhere"]),
            "model_version": rng.choice([None, 1, 2, 7]),
            "model_path": rng.choice([None, f"runs/{i}"]),
            "test_mae": rng.choice([None, NAN, INF, 1.5, 2.5]),
        }
        for i in range(150)
    ] + [
        {
            "run_id": "failed",
            "experiment": "hopeless",
            "started_at": datetime(2024, 1, 1),
        }
    ]


def write_source_tables(data_dir: Path) -> None:
    for factory in (sites, weather_replies, calendar_spans, scenarios):
        write_source(data_dir, factory.__name__, factory())
    for factory in (readings, weather, site_days, score_requests, model_runs):
        write_source(data_dir, factory.__name__, factory(random.Random(7)))
    direction_rows = [
        (1, "IN", "b"),
        (1, "IN", "B"),
        (1, "IN", "b"),
        (1, "OUT", None),
        (77, "IN", "c"),
    ]
    columns = ("site_id", "direction", "direction_label")
    write_source(
        data_dir, "directions", [dict(zip(columns, row)) for row in direction_rows]
    )
    files = [
        "data-2019-08.csv",
        "data-2019-08.csv",
        "data-2019-09.csv.tmp",
        "Sites.csv",
    ]
    lines = [
        {"file_name": name, "line_no": n, "line_text": ""}
        for n, name in enumerate(files)
    ]
    write_source(data_dir, "landed_lines", lines)
