from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests import by_hand
from tests.support import settings, collect_sorted_tuples
from velotally.ml.features import FeatureSet
from velotally.ml.splits import time_series_folds
from velotally.ml.trees.bins import fit_bins
from velotally.queries import explanations, models
from velotally.queries.inputs import load_daily_split, read_source

FEATURES = FeatureSet(
    ("a", "b", "flat"), ("colour",), ("flag",), keys=("id",), label="y"
)
ARROW_BATCH_SIZE_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


@pytest.fixture(scope="module")
def table():
    """Build low-cardinality features with one bin per value, so splits match exhaustive search."""
    rng, n_rows = np.random.default_rng(3), 600
    pdf = pd.DataFrame(
        {
            "id": range(n_rows),
            "a": rng.integers(-5, 5, n_rows) / 2,
            "b": rng.integers(0, 8, n_rows) * 1e6,
            "flat": 1.0,
            "colour": rng.choice(["red", "Red", "green", "é"], n_rows),
            "flag": rng.random(n_rows) < 0.3,
        }
    )
    signal = (
        8 * pdf["a"] ** 2
        + 60 * (pdf["colour"] == "green") * pdf["flag"]
        + pdf["b"] / 2e5
    )
    return pdf.assign(y=signal + rng.normal(0, 4, n_rows))


@pytest.fixture(scope="module")
def rows(spark, table):
    return spark.createDataFrame(table).cache()


def to_feature_matrix(pdf: pd.DataFrame) -> np.ndarray:
    return pd.get_dummies(pdf[list(FEATURES.inputs)]).to_numpy(float)


def predictions(model, df) -> np.ndarray:
    return np.array(
        [
            value
            for _, value in collect_sorted_tuples(
                model.transform(df), "id", "prediction"
            )
        ]
    )


@pytest.fixture(scope="module")
def rows_with_gaps(rows):
    null_intervals = {"a": 7, "b": 11, "colour": 13}
    return rows.withColumns(
        {c: F.when(F.col("id") % n > 0, F.col(c)) for c, n in null_intervals.items()}
    )


def test_bins_have_equal_frequency_within_each_fold(spark):
    df = spark.range(5100).selectExpr("int(id >= 2550) AS segment", "pow(id, 3) AS x")
    for n_rows, bins in zip(
        (2550, 5100), fit_bins(df, FeatureSet(("x",)), 2, max_bins=255)
    ):
        bin_counts = np.bincount(
            np.searchsorted(bins.edges["x"], np.arange(n_rows) ** 3)
        )
        assert bin_counts.tolist() == [n_rows // 255] * 255


@pytest.mark.parametrize(
    "query", [models.fit_random_forest, models.fit_gradient_boosting]
)
def test_ensembles_outperform_mean_baseline_on_test_set(spark, medium_dir, query):
    split = load_daily_split(spark, medium_dir)
    scored_pdf = query(spark, medium_dir).toPandas()
    train_mean = split.train.agg(F.avg("volume")).first()[0]
    assert len(scored_pdf) == split.n_test
    mae, baseline_mae = (
        by_hand.scores(scored_pdf["volume"], p)[0]
        for p in (scored_pdf["prediction"], train_mean)
    )
    assert mae < 0.55 * baseline_mae


def test_hourly_model_learns_morning_peak(spark, medium_dir):
    scored_pdf = models.hourly_demand_model(spark, medium_dir).toPandas()
    weekdays_pdf = scored_pdf[scored_pdf["ts"].dt.weekday < 5]
    mean_by_hour = weekdays_pdf.groupby(weekdays_pdf["ts"].dt.hour)["prediction"].mean()
    assert mean_by_hour[8] > 3 * mean_by_hour[3]
    baseline_mae = (scored_pdf["volume"] - scored_pdf["volume"].mean()).abs().mean()
    assert (
        by_hand.scores(scored_pdf["volume"], scored_pdf["prediction"])[0] < baseline_mae
    )


def test_learning_curve_matches_reference_booster(spark, small_dir, monkeypatch):
    config = replace(models.TEXTBOOK_BOOSTING, n_rounds=12)
    monkeypatch.setattr(models, "TEXTBOOK_BOOSTING", config)
    curve_pdf = models.boosting_early_stopping(spark, small_dir).toPandas()

    folds = time_series_folds(load_daily_split(spark, small_dir).train)
    (bins,) = fit_bins(
        folds.training(4).withColumn("segment", F.lit(0)), config.features, 1, 255
    )
    daily_pdf = by_hand.sort_by_time(folds.rows.toPandas())
    feature_names = list(config.features.inputs)
    binned_pdf = pd.DataFrame(
        bins.encode([pa.array(daily_pdf[name]) for name in feature_names]),
        columns=feature_names,
    )
    is_categorical = config.features.categorical.__contains__
    feature_matrix = np.column_stack(
        [
            pd.get_dummies(binned_pdf[n]) if is_categorical(n) else binned_pdf[n]
            for n in feature_names
        ]
    )
    volumes = daily_pdf["volume"].to_numpy()
    is_train = daily_pdf.index < len(daily_pdf) - len(daily_pdf) // 6
    staged_predictions = by_hand.staged_boosting_predictions(
        feature_matrix, np.where(is_train, volumes, np.nan), config
    )
    for name, mask in (("train", is_train), ("valid", ~is_train)):
        expected = [
            by_hand.scores(volumes[mask], stage[mask])[1]
            for stage in staged_predictions
        ]
        assert curve_pdf[f"{name}_rmse"].tolist() == pytest.approx(expected)
        assert set(curve_pdf[f"n_{name}"]) == {mask.sum()}
    assert curve_pdf["round_no"].tolist() == list(range(13))
    assert curve_pdf["round_no"][curve_pdf["is_best"]].tolist() == [
        curve_pdf["valid_rmse"].idxmin()
    ]


def test_boosting_trains_and_predicts_with_missing_features(spark, odd_dir):
    scored_pdf = models.boosting_missing_inputs(spark, odd_dir).toPandas()
    assert (
        len(scored_pdf) + scored_pdf["n_train"].max()
        == read_source(spark, odd_dir, "site_days").count()
    )
    assert scored_pdf["n_missing"].any() and np.isfinite(scored_pdf["prediction"]).all()


def test_ensembles_recover_synthetic_effects(spark, odd_dir):
    importances = dict(
        collect_sorted_tuples(
            explanations.forest_importance(spark, odd_dir), "term", "importance"
        )
    )
    assert (
        sum(importances.values()) == pytest.approx(1) and min(importances.values()) >= 0
    )
    assert (
        importances["cloud_cover"] == 0
        and max(importances, key=importances.get) == "temperature_2m"
    )

    # The test set covers only winter, when location explains more variation than temperature.
    ranks = dict(
        collect_sorted_tuples(
            explanations.top_features(spark, odd_dir), "feature", "rank"
        )
    )
    assert sorted(ranks.values()) == list(range(1, 15))
    assert min(ranks[name] for name in ("lat", "lon", "municipality")) == 1
    assert (
        ranks["temperature_2m"] <= 3
        and ranks["precipitation"] < ranks["wind_speed_10m"]
    )

    curves = {
        r.feature: r for r in explanations.weather_sensitivity(spark, odd_dir).collect()
    }
    temperature_curve = curves["temperature_2m"]
    assert temperature_curve.slope == pytest.approx(
        np.polyfit(temperature_curve.grid_values, temperature_curve.predictions, 1)[0]
    )
    assert (
        temperature_curve.swing
        == temperature_curve.predictions[-1] - temperature_curve.predictions[0]
    )
    # The true slopes are 12 and -9. On this small sample, sequential boosting estimates these.
    assert [temperature_curve.slope, curves["precipitation"].slope] == pytest.approx(
        [10.8, -6.6], rel=0.15
    )
    assert curves["cloud_cover"].slope is None
