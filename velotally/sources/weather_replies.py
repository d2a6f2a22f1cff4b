"""Parse stored weather API responses, whose JSON payloads hold one array per variable."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotally.frames import with_column_once
from velotally.functions.times import WEATHER_TIME_PATTERN, parse_time
from velotally.sources.schemas import WEATHER_VARIABLES

log = logging.getLogger(__name__)

_RESPONSE_COLUMNS = ("reply_id", "site_id", "fetched_at")
_STRICT_JSON_OPTIONS = {
    "allowNonNumericNumbers": "false",
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "misfit",
}


def parse_responses(
    responses: DataFrame, variables: Sequence[str] = WEATHER_VARIABLES
) -> DataFrame:
    """Parse each response into a row of typed arrays, with any rejection reason in ``refusal``."""
    array_fields = ", ".join(f"`{name}`: array<double>" for name in variables)
    schema = f"""
        body struct<hourly: struct<time: array<string>, {array_fields}>>, is_whole boolean,
        misfit string"""
    # The parser stops after the first JSON value, so wrap the payload to detect trailing content.
    wrapped_payload = F.concat(F.lit('{"body":'), "payload", F.lit(',"is_whole":true}'))
    parsed = with_column_once(
        responses, "json", F.from_json(wrapped_payload, schema, _STRICT_JSON_OPTIONS)
    )
    hourly = F.col("json.body.hourly")
    with_timestamps = with_column_once(
        parsed,
        "times",
        F.transform(
            hourly["time"], lambda text: parse_time(text, WEATHER_TIME_PATTERN)
        ),
    )
    length_mismatches = F.array(
        *(F.array_size(hourly[name]) != F.array_size("times") for name in variables)
    )
    rejection_reason = (
        F.when(~F.col("http_status").eqNullSafe(200), "http_error")
        .when(F.isnull("payload"), "no_payload")
        .when(F.isnull("json.is_whole") | F.isnotnull("json.misfit"), "malformed")
        .when(F.isnull("times") | F.exists("times", F.isnull), "bad_times")
        .when(F.array_contains(length_mismatches, True), "uneven_arrays")
    )
    return with_timestamps.select(
        *_RESPONSE_COLUMNS,
        rejection_reason.alias("refusal"),
        "times",
        *(hourly[name].alias(name) for name in variables),
    )


def get_rejected_responses(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.isnotnull("refusal")).select(*_RESPONSE_COLUMNS, "refusal")


def log_rejection_counts(parsed: DataFrame) -> None:
    for reason, count in sorted(
        get_rejected_responses(parsed).groupBy("refusal").count().collect()
    ):
        log.warning("Weather replies refused as %s: %d", reason, count)


def explode_response_hours(
    parsed: DataFrame, variables: Sequence[str] = WEATHER_VARIABLES
) -> DataFrame:
    """Explode each valid response into one row per array index. Missing arrays yield nulls."""
    return (
        parsed.where(F.isnull("refusal"))
        .select(
            *_RESPONSE_COLUMNS,
            *variables,
            F.posexplode("times").alias("hour_index", "ts"),
        )
        .select(
            "reply_id",
            "hour_index",
            "site_id",
            "fetched_at",
            "ts",
            *(F.get(name, "hour_index").alias(name) for name in variables),
        )
    )


def get_latest_weather(hourly_weather: DataFrame) -> DataFrame:
    """Return the most recently fetched row for each site and hour, including its null values.

    Ties are broken by highest ``reply_id``, then highest ``hour_index``. The output has the same
    columns as the input, so results from separate batches can be unioned and deduplicated again.
    """
    key_cols = ["site_id", "ts"]
    order_cols = ["fetched_at", "reply_id", "hour_index"]
    value_cols = [
        name for name in hourly_weather.columns if name not in key_cols + order_cols
    ]
    latest = F.max(F.struct(*order_cols, *value_cols)).alias("newest")
    return (
        hourly_weather.groupBy(*key_cols)
        .agg(latest)
        .select(*key_cols, "newest.*")
        .select(*hourly_weather.columns)
    )
