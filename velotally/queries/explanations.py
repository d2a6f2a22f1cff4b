"""Feature importance and partial dependence for the daily volume models, on the full test set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotally.ml import dependence, importance
from velotally.ml.ridge import Ridge
from velotally.ml.trees.forest import RandomForest
from velotally.plans.train import IMPORTANCE, PARTIAL_DEPENDENCE
from velotally.queries.inputs import load_daily_split, create_scratch_tables
from velotally.queries.model_inputs import ROWS_WITH_CUTOFF_SQL
from velotally.queries.models import BOOSTING

TOP_N_FEATURES = 20


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the ridge model's permutation importance (drop in R squared per feature)."""
    split = load_daily_split(spark, data_dir)
    importances = importance.permutation_importance(
        Ridge().fit(split.train), split.test
    )
    return create_scratch_tables(spark, "explained").write(IMPORTANCE, importances)


def top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the boosted model's features by permutation importance."""
    split = load_daily_split(spark, data_dir)
    importances = importance.permutation_importance(
        BOOSTING.fit(split.train), split.test
    )
    ranked = importance.top_features(importances.drop("baseline_r2"))
    return ranked.withColumn("n_rows", F.lit(split.n_test).cast("long"))


def ridge_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 encoded features with the largest absolute ridge coefficients."""
    split = load_daily_split(spark, data_dir)
    importances = importance.native_importance(Ridge().fit(split.train), split.test)
    return importances.where(F.col("rank") <= TOP_N_FEATURES)


def forest_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random forest's normalised impurity-based importance per encoded feature."""
    split = load_daily_split(spark, data_dir)
    importances = importance.native_importance(
        RandomForest().fit(split.train), split.test
    )
    return importances.select(
        "term", "importance", "rank", (F.col("rank") <= TOP_N_FEATURES).alias("is_top")
    )


def pdp_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the partial dependence grid for each weather feature."""
    return dependence.dependence_grid(load_daily_split(spark, data_dir).test)


PDP_GRID_SQL = f"""
WITH sorted AS (
    SELECT feature, list(value ORDER BY value) AS v, list_sort(list(DISTINCT value)) AS own,
           count(*) AS n
    FROM (SELECT * FROM ({ROWS_WITH_CUTOFF_SQL}) WHERE obs_date >= cutoff_date)
    UNPIVOT (value FOR feature IN (temperature_2m, precipitation, wind_speed_10m, cloud_cover))
    GROUP BY feature),
ends AS (
    SELECT *, [v[floor(x)::INT] + (x - floor(x)) * (v[ceil(x)::INT] - v[floor(x)::INT])
               FOR x IN [greatest(1, least(n, n * p + 0.4 + 0.2 * p)) FOR p IN [0.05, 0.95]]] AS e
    FROM sorted),
grids AS (
    SELECT feature, if(len(own) < 50, own, [e[1] + (e[2] - e[1]) / 49 * i FOR i IN range(50)]) AS g
    FROM ends)
SELECT feature, unnest(range(len(g)))::INT AS grid_index, unnest(g) AS grid_value FROM grids"""


def partial_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the ridge model's partial dependence curve for each weather feature."""
    split = load_daily_split(spark, data_dir)
    curves = dependence.partial_dependence(Ridge().fit(split.train), split.test)
    return create_scratch_tables(spark, "explained").write(PARTIAL_DEPENDENCE, curves)


def weather_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the change in volume per unit of each weather feature, using the boosted model."""
    split = load_daily_split(spark, data_dir)
    curves = dependence.partial_dependence(BOOSTING.fit(split.train), split.test)
    return dependence.sensitivity(curves)
