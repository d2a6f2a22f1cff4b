"""What-if analysis: predict the volume for a June day under given weather conditions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotally.frames import repartition_across_cores
from velotally.functions import calendar
from velotally.functions.values import collection_literal
from velotally.ml.features import DAILY_FEATURES
from velotally.operators.enrichment import with_cyclical_features
from velotally.operators.selection import DEFAULT_CENTROID

# Defaults for the settings a scenario can override, followed by the settings it cannot.
DEFAULT_SETTINGS = {
    "temperature_2m": 15.0,
    "precipitation": 0.0,
    "wind_speed_10m": 10.0,
    "day_of_week": 2,
}
FIXED_SETTINGS = {
    "cloud_cover": 50.0,
    "month": 6,
    "period_label": "post_covid",
    "is_holiday": False,
}
SWEEP_TEMPERATURES = range(-5, 36)


def scenario_rows(
    scenarios_df: DataFrame, centroids_df: DataFrame, key: str = "scenario_id"
) -> DataFrame:
    """Build one feature row per scenario and municipality; a null municipality matches all."""
    join_keys = F.array("municipality", F.lit(None))
    locations_df = centroids_df.select(
        F.explode(join_keys).alias("scope"),
        F.col("municipality").alias("place"),
        "lat",
        "lon",
    )
    features_df = (
        scenarios_df.fillna(DEFAULT_SETTINGS)
        .join(locations_df, F.col("municipality").eqNullSafe(F.col("scope")), "left")
        .withColumn("municipality", F.coalesce("municipality", "place"))
        .where(F.isnotnull("municipality"))
        .fillna(DEFAULT_CENTROID)
        .withColumns({name: F.lit(value) for name, value in FIXED_SETTINGS.items()})
        .withColumn("is_weekend", calendar.is_weekend(F.col("day_of_week")))
    )
    return with_cyclical_features(features_df).select(key, *DAILY_FEATURES.inputs)


def _with_settings_key(scenarios_df: DataFrame) -> DataFrame:
    """Add ``question``, a join key shared by scenarios with identical settings."""
    settings_key = F.struct("municipality", *DEFAULT_SETTINGS)
    return scenarios_df.fillna(DEFAULT_SETTINGS).withColumn("question", settings_key)


def _distinct_scenario_rows(keyed_df: DataFrame, centroids_df: DataFrame) -> DataFrame:
    """Deduplicate scenarios by their settings and build their feature rows.

    Settings come from sliders with few values, so scoring each combination once bounds the work.
    """
    distinct_df = (
        keyed_df.select("question").distinct().select("question", "question.*")
    )
    return scenario_rows(distinct_df, centroids_df, key="question")


def scenario_predictions(
    model: Transformer, scenarios_df: DataFrame, centroids_df: DataFrame
) -> DataFrame:
    """Return each scenario's unweighted mean prediction across its municipalities."""
    keyed_df = _with_settings_key(scenarios_df)
    predictions_df = (
        model.transform(_distinct_scenario_rows(keyed_df, centroids_df))
        .groupBy("question")
        .agg(
            F.count("*").alias("n_municipalities"),
            F.avg("prediction").alias("avg_prediction"),
        )
    )
    return (
        keyed_df.select("scenario_id", "question")
        .join(predictions_df, "question")
        .drop("question")
    )


def temperature_sweep(
    model: Transformer,
    scenarios_df: DataFrame,
    centroids_df: DataFrame,
    temperatures: Sequence[float] = SWEEP_TEMPERATURES,
) -> DataFrame:
    """Return each scenario's mean prediction at every temperature.

    ``is_current`` flags the row that matches the scenario's original temperature.
    """
    baseline_df = scenarios_df.fillna(DEFAULT_SETTINGS).withColumn(
        "own_temperature", F.col("temperature_2m")
    )
    keyed_df = _with_settings_key(baseline_df.withColumn("temperature_2m", F.lit(0.0)))
    sweep_df = repartition_across_cores(
        _distinct_scenario_rows(keyed_df, centroids_df), "question"
    ).withColumn(
        "temperature_2m",
        F.explode(collection_literal(list(temperatures), "array<double>")),
    )
    curves_df = (
        model.transform(sweep_df)
        .groupBy("question", "temperature_2m")
        .agg(F.avg("prediction").alias("avg_prediction"))
        .groupBy("question")
        .agg(
            F.collect_list(F.struct("temperature_2m", "avg_prediction")).alias("curve")
        )
    )
    return (
        keyed_df.join(curves_df, "question")
        .select("scenario_id", "own_temperature", F.inline("curve"))
        .withColumn("is_current", F.col("temperature_2m") == F.col("own_temperature"))
        .drop("own_temperature")
    )
