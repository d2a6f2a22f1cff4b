"""Queries for saving and registering models, and for scoring requests and what-if scenarios."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotally.ml import registry, scenarios
from velotally.ml.base import load_model, save_model
from velotally.ml.metrics import evaluate
from velotally.ml.registry import ModelStore, Run
from velotally.ml.ridge import Ridge, RidgeModel
from velotally.ml.serving import score_requests
from velotally.ml.splits import chronological_order, time_series_folds
from velotally.ml.tuning import DEFAULT_GRIDS
from velotally.operators.ordering import get_top_n_rows
from velotally.operators.rollups import DAY_KEY
from velotally.plans.train import tune
from velotally.queries.dashboard import (
    MUNICIPALITY_CENTROIDS_SQL,
    municipality_centroids,
)
from velotally.queries.inputs import (
    load_daily_split,
    create_scratch_tables,
    read_source,
)
from velotally.storage import new_scratch_path

_TEST_METRIC_COLUMNS = ("test_mae", "test_rmse", "test_r2")


def _fit_baseline(spark: SparkSession, data_dir: str) -> RidgeModel:
    return Ridge().fit(load_daily_split(spark, data_dir).train)


def fit_and_save_baseline(spark: SparkSession, data_dir: str) -> str:
    """Fit and save the ridge model, and return its path."""
    model_path = new_scratch_path(spark, "model")
    save_model(_fit_baseline(spark, data_dir), model_path)
    return model_path


def model_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload a ridge model, returning its metadata and the reloaded model's test MAE."""
    split = load_daily_split(spark, data_dir)
    ridge = Ridge()
    store = ModelStore(create_scratch_tables(spark, "models"))
    store.save_best(Run.tested("ridge", ridge, ridge.fit(split.train), split))
    reloaded_metrics = evaluate(store.load_best().transform(split.test))
    return store.best_metadata().select(
        "model_name",
        F.col("params")["alpha"].alias("alpha"),
        *_TEST_METRIC_COLUMNS,
        "cutoff_date",
        "n_train",
        "n_test",
        "features",
        F.lit(reloaded_metrics.mae).alias("reloaded_mae"),
    )


def log_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune ridge, register the best model in a copy of the run log, and return its run record."""
    store = ModelStore(create_scratch_tables(spark, "models"))
    store.append(read_source(spark, data_dir, "model_runs"))
    split = load_daily_split(spark, data_dir)
    run = tune("ridge", DEFAULT_GRIDS["ridge"], split, time_series_folds(split.train))
    store.register([run])
    runs_df = store.runs()
    return runs_df.where(F.col("run_id") == run.run_id).select(
        "run_id",
        "experiment",
        "model_family",
        "registered_name",
        "model_version",
        "model_path",
        F.map_from_entries("params")["alpha"].cast("double").alias("alpha"),
        "cv_mae",
        *_TEST_METRIC_COLUMNS,
        "n_train_rows",
        F.lit(runs_df.count()).cast("long").alias("n_runs"),
    )


def run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all logged runs by test MAE within each experiment."""
    return registry.leaderboard(read_source(spark, data_dir, "model_runs"))


RUN_LEADERBOARD_SQL = """
SELECT *, rank = 1 AND coalesce(NOT isnan(test_mae), false) AS is_best
FROM (SELECT experiment, (row_number() OVER (
                 PARTITION BY experiment
                 ORDER BY if(isnan(test_mae), NULL, test_mae) NULLS LAST, started_at DESC, run_id
             ))::INT AS rank,
             run_id, model_family, cv_mae, test_mae, test_rmse, test_r2
      FROM model_runs)"""


def latest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each model name to its latest version, or to the fallback model if it has none."""
    return registry.latest_versions(read_source(spark, data_dir, "model_runs"))


LATEST_VERSIONS_SQL = """
WITH names AS (SELECT experiment AS model_name FROM model_runs
               UNION SELECT registered_name FROM model_runs WHERE registered_name IS NOT NULL),
newest AS (
    SELECT *, count(*) OVER (PARTITION BY registered_name) AS n FROM model_runs
    WHERE model_version IS NOT NULL AND model_path IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY registered_name ORDER BY model_version DESC, started_at DESC, run_id) = 1)
SELECT model_name, coalesce(n, 0) AS n_versions, model_version, run_id,
       coalesce(model_path, 'best_model') AS model_path, n IS NULL AS is_fallback
FROM names LEFT JOIN newest ON registered_name = model_name"""


def latest_model_spot_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register four ridge models, load the latest by name, and score the first five test rows."""
    split = load_daily_split(spark, data_dir)
    candidates = DEFAULT_GRIDS["ridge"]
    store = ModelStore(create_scratch_tables(spark, "models"))
    models = Ridge.fit_all(candidates, split.train)
    store.register(
        [Run("ridge", ridge, model, split) for ridge, model in zip(candidates, models)]
    )
    model, version, *_ = store.load_latest()
    return model.transform(get_top_n_rows(split.test, chronological_order(), 5)).select(
        F.col("rank").alias("row_no"),
        *DAY_KEY,
        "volume",
        F.lit(version).cast("long").alias("model_version"),
        "prediction",
    )


def batch_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each prediction request once with the saved ridge model, rejecting incomplete ones."""
    model = load_model(spark, fit_and_save_baseline(spark, data_dir))
    return score_requests(
        model, read_source(spark, data_dir, "score_requests").drop("requested_at")
    )


def _load_scenario_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_source(spark, data_dir, "scenarios"), municipality_centroids(
        spark, data_dir
    )


def scenario_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each what-if scenario into one complete feature row per municipality it covers."""
    return scenarios.scenario_rows(*_load_scenario_inputs(spark, data_dir))


SCENARIO_ROWS_SQL = f"""
SELECT scenario_id, coalesce(if(isnan(temperature_2m), NULL, temperature_2m), 15) AS temperature_2m,
       coalesce(if(isnan(precipitation), NULL, precipitation), 0) AS precipitation,
       coalesce(if(isnan(wind_speed_10m), NULL, wind_speed_10m), 10) AS wind_speed_10m,
       50::DOUBLE AS cloud_cover, coalesce(lat, 51.0) AS lat, coalesce(lon, 4.5) AS lon,
       sin(2 * pi() * coalesce(day_of_week, 2) / 7) AS day_of_week_sin,
       cos(2 * pi() * coalesce(day_of_week, 2) / 7) AS day_of_week_cos,
       0::DOUBLE AS month_sin, -1::DOUBLE AS month_cos,
       coalesce(s.municipality, c.municipality) AS municipality, 'post_covid' AS period_label,
       coalesce(day_of_week, 2) >= 5 AS is_weekend, false AS is_holiday
FROM scenarios s LEFT JOIN ({MUNICIPALITY_CENTROIDS_SQL}) c
  ON s.municipality IS NULL OR s.municipality = c.municipality
WHERE coalesce(s.municipality, c.municipality) IS NOT NULL"""


def scenario_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each scenario's daily volume with ridge, averaged over its municipalities."""
    return scenarios.scenario_predictions(
        _fit_baseline(spark, data_dir), *_load_scenario_inputs(spark, data_dir)
    )


def scenario_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each scenario's volume at every temperature from -5 to 35 degrees."""
    return scenarios.temperature_sweep(
        _fit_baseline(spark, data_dir), *_load_scenario_inputs(spark, data_dir)
    )
