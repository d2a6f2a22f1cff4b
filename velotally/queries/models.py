"""Queries for training, tuning and evaluating the demand models."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotally.frames import create_small_df
from velotally.ml import metrics
from velotally.ml.base import Regressor
from velotally.ml.event_effects import event_effects
from velotally.ml.features import (
    HOURLY_FEATURES,
    daily_rows_with_gaps,
    hourly_model_rows,
)
from velotally.ml.ridge import Ridge, monthly_backtest
from velotally.ml.splits import Split, temporal_split, time_series_folds
from velotally.ml.trees.boosting import FAST_OVERLAP, GradientBoosting
from velotally.ml.trees.forest import RandomForest
from velotally.ml.tuning import DEFAULT_GRIDS, Search, grid_search
from velotally.operators.cleaning import HOUR_KEY
from velotally.operators.rollups import DAY_KEY
from velotally.queries.inputs import (
    load_daily_split,
    load_model_rows,
    read_source,
    load_weather_hours,
)
from velotally.storage import materialize

BOOSTING = GradientBoosting(overlap=FAST_OVERLAP)
# Trees are trained sequentially and constrained only by their maximum depth.
TEXTBOOK_BOOSTING = GradientBoosting(max_leaves=32)

_DAILY_PREDICTION_COLUMNS = (*DAY_KEY, "volume", "prediction")


def _fit_and_predict_holdout(regressor: Regressor, split: Split) -> DataFrame:
    return regressor.fit(split.train).transform(split.test)


def _run_grid_search(spark: SparkSession, data_dir: str, model_family: str) -> Search:
    return grid_search(
        DEFAULT_GRIDS[model_family],
        time_series_folds(load_daily_split(spark, data_dir).train),
    )


def fit_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the ridge baseline for daily volume and return its coefficients."""
    return Ridge().fit(load_daily_split(spark, data_dir).train).coefficients(spark)


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest and return its predictions for the daily test set."""
    return _fit_and_predict_holdout(
        RandomForest(), load_daily_split(spark, data_dir)
    ).select(*_DAILY_PREDICTION_COLUMNS)


def fit_gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit gradient-boosted trees and return their predictions for the daily test set."""
    return _fit_and_predict_holdout(BOOSTING, load_daily_split(spark, data_dir)).select(
        *_DAILY_PREDICTION_COLUMNS
    )


def boosting_missing_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit gradient-boosted trees and score all test days, allowing missing features in both."""
    split = temporal_split(
        daily_rows_with_gaps(read_source(spark, data_dir, "site_days"))
    )
    return _fit_and_predict_holdout(
        replace(BOOSTING, allow_missing=True), split
    ).select(
        *DAY_KEY,
        BOOSTING.features.n_missing().alias("n_missing"),
        F.lit(split.n_train).cast("long").alias("n_train"),
        "volume",
        "prediction",
    )


def event_calendar_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the volume uplift per local event type and whether it improves predictions."""
    return event_effects(
        load_daily_split(spark, data_dir), read_source(spark, data_dir, "local_events")
    )


def hourly_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit gradient-boosted trees with added direction and time-of-day features; score test hours."""
    split = temporal_split(
        materialize(hourly_model_rows(load_weather_hours(spark, data_dir)))
    )
    predictions_df = _fit_and_predict_holdout(
        replace(BOOSTING, features=HOURLY_FEATURES), split
    )
    return predictions_df.select(*HOUR_KEY, "volume", "prediction")


def ridge_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation MAE per ridge alpha and fold, flagging the best alpha."""
    search = _run_grid_search(spark, data_dir, "ridge")
    rows = [
        (trial.candidate.alpha, fold, mae, trial.cv_mae, trial is search.best)
        for trial in search.trials
        for fold, mae in enumerate(trial.fold_maes)
    ]
    schema = "alpha double, fold int, fold_mae double, cv_mae double, is_best boolean"
    return create_small_df(spark, rows, schema)


def boosting_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation MAEs of twelve boosting configurations, flagging the best one."""
    search = _run_grid_search(spark, data_dir, "hist_gradient_boosting")
    rows = [
        (
            trial.candidate.n_rounds,
            trial.candidate.max_depth,
            trial.candidate.learning_rate,
        )
        + (trial.fold_maes, trial.cv_mae, search.n_valid, trial is search.best)
        for trial in search.trials
    ]
    schema = """
        n_rounds int, max_depth int, learning_rate double, fold_maes array<double>, cv_mae double,
        n_valid bigint, is_best boolean"""
    return create_small_df(spark, rows, schema)


def boosting_early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last fold's boosting learning curve, with early stopping on validation error."""
    folds = time_series_folds(load_daily_split(spark, data_dir).train)
    last_fold = folds.n_folds - 1
    _, train_curve, valid_curve = TEXTBOOK_BOOSTING.fit_validated(
        folds.training(last_fold), folds.validation(last_fold)
    )
    best_round = valid_curve.rmse.index(min(valid_curve.rmse))
    rows = [
        (
            round_no,
            *errors,
            train_curve.n_rows,
            valid_curve.n_rows,
            round_no == best_round,
        )
        for round_no, errors in enumerate(zip(train_curve.rmse, valid_curve.rmse))
    ]
    schema = """
        round_no int, train_rmse double, valid_rmse double, n_train bigint, n_valid bigint,
        is_best boolean"""
    return create_small_df(spark, rows, schema)


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ridge model's test MAE, RMSE and R-squared, per municipality and overall."""
    predictions_df = _fit_and_predict_holdout(
        Ridge(), load_daily_split(spark, data_dir)
    )
    return metrics.regression_metrics(predictions_df, by="municipality")


def predicted_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the ridge prediction with the actual volume for each site-day in the test set."""
    predictions_df = _fit_and_predict_holdout(
        Ridge(), load_daily_split(spark, data_dir)
    )
    return metrics.predicted_vs_actual(
        predictions_df.select(*_DAILY_PREDICTION_COLUMNS, "is_weekend")
    )


def monthly_retrain_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backtest errors of a ridge model retrained at the start of every month."""
    return monthly_backtest(load_model_rows(spark, data_dir))
