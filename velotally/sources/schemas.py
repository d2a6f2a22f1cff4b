"""Explicit schemas, so reads never depend on schema inference or on which files are present."""

WEATHER_VARIABLES = ("temperature_2m", "precipitation", "wind_speed_10m", "cloud_cover")

_WEATHER_FIELDS = ", ".join(f"{name} double" for name in WEATHER_VARIABLES)
_CYCLICAL_FIELDS = (
    "day_of_week_sin double, day_of_week_cos double, month_sin double, month_cos double"
)

SOURCE_TABLES = {
    "readings": """
        site_id bigint, direction string, vehicle_type string, start_ts string, end_ts string,
        volume double, source_file string""",
    "sites": """
        site_id bigint, site_name string, lon double, lat double, municipality string,
        operator_name string, post_number string, site_code string, site_location string,
        interval_min int, installed_on string""",
    "directions": "site_id bigint, direction string, direction_label string",
    "landed_lines": "file_name string, line_no bigint, line_text string",
    "weather": f"ts timestamp_ntz, {_WEATHER_FIELDS}",
    "weather_replies": """
        reply_id bigint, site_id bigint, fetched_at timestamp_ntz, http_status int,
        payload string""",
    "site_days": f"""
        site_id bigint, obs_date date, municipality string, volume bigint, {_WEATHER_FIELDS},
        lat double, lon double""",
    "calendar_spans": "span_id bigint, span_label string, starts_on date, ends_on date",
    "local_events": """
        entry_id bigint, site_id bigint, event_kind string, event_name string, starts_on date,
        ends_on date""",
    "scenarios": """
        scenario_id bigint, municipality string, temperature_2m double, precipitation double,
        wind_speed_10m double, day_of_week int""",
    "score_requests": f"""
        request_id bigint, requested_at timestamp_ntz, {_WEATHER_FIELDS}, lat double, lon double,
        {_CYCLICAL_FIELDS}, municipality string, period_label string, is_weekend boolean,
        is_holiday boolean""",
    "model_runs": """
        run_id string, experiment string, started_at timestamp_ntz, model_family string,
        registered_name string, model_version bigint, model_path string, n_train_rows bigint,
        params array<struct<param_name: string, param_value: string>>, cv_mae double,
        test_mae double, test_rmse double, test_r2 double""",
}

COUNT_FILE = """
    site_id bigint, direction string, vehicle_type string, start_ts timestamp_ntz,
    end_ts timestamp_ntz, volume double"""

_HOUR_KEY_FIELDS = "site_id bigint, direction string, ts timestamp_ntz"

HOURLY_SUMS = f"{_HOUR_KEY_FIELDS}, volume double, n_readings bigint"

HOURLY_COUNTS = f"{_HOUR_KEY_FIELDS}, volume bigint, n_readings bigint"

FLAGGED_HOURS = f"{_HOUR_KEY_FIELDS}, volume bigint, score double, threshold double, is_outlier boolean"

DAILY = f"""
    obs_date date, site_id bigint, municipality string, volume bigint, {_WEATHER_FIELDS},
    day_of_week int, month int, year int, is_weekend boolean, is_holiday boolean,
    period_label string, {_CYCLICAL_FIELDS}, lat double, lon double"""

SITE_WEATHER = f"""
    site_id bigint, ts timestamp_ntz, reply_id bigint, fetched_at timestamp_ntz,
    {_WEATHER_FIELDS}"""

REQUEST_RESULTS = """
    request_id bigint, requested_at timestamp_ntz, status string, n_missing int,
    prediction double"""

SERVING_STATISTICS = """
    request_date date, n_requests bigint, n_rejected bigint, avg_prediction double,
    min_prediction double, max_prediction double"""

IMPORTANCE = (
    "feature string, baseline_r2 double, importance double, importance_std double"
)

PARTIAL_DEPENDENCE = """
    feature string, grid_index int, grid_value double, prediction double, pct_change double,
    slope double"""
