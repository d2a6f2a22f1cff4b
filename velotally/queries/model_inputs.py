"""Queries for daily model features and their temporal splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from velotally.ml import splits
from velotally.ml.encoding import Encoding
from velotally.ml.features import SEED
from velotally.operators import ordering
from velotally.operators.rollups import DAY_KEY
from velotally.queries.inputs import (
    CYCLICAL_FEATURES_SQL,
    IS_HOLIDAY_SQL,
    PERIOD_LABEL_SQL,
    load_daily_split,
    load_model_rows,
    create_scratch_tables,
    read_source,
)

SAMPLE_SIZE = 5000


def model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features and label for site-days that have all 14 features."""
    return load_model_rows(spark, data_dir)


MODEL_FEATURES_SQL = f"""
SELECT obs_date, site_id, temperature_2m, precipitation, wind_speed_10m, cloud_cover, lat, lon,
       {CYCLICAL_FEATURES_SQL}, municipality, {PERIOD_LABEL_SQL}, isodow(ts) >= 6 AS is_weekend,
       {IS_HOLIDAY_SQL}, volume
FROM (SELECT *, obs_date::TIMESTAMP AS ts FROM site_days)
WHERE isfinite(temperature_2m) AND isfinite(precipitation) AND isfinite(wind_speed_10m)
  AND isfinite(cloud_cover) AND isfinite(lat) AND isfinite(lon)"""


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and summarise the training and test sets, split at the 0.8 date quantile."""
    return (
        load_daily_split(spark, data_dir)
        .stored(create_scratch_tables(spark, "split"))
        .summary()
    )


ROWS_WITH_CUTOFF_SQL = f"""
WITH model_rows AS ({MODEL_FEATURES_SQL}),
dates AS (
    SELECT list(obs_date ORDER BY obs_date) AS d, 4 * (count(*) - 1) AS fifths FROM model_rows)
SELECT *, (SELECT d[fifths // 5 + 1]
                  + ((d[(fifths + 4) // 5 + 1] - d[fifths // 5 + 1]) * (fifths % 5) // 5)::INT
           FROM dates) AS cutoff_date
FROM model_rows"""

TEMPORAL_SPLIT_SQL = f"""
SELECT if(obs_date < cutoff_date, 'train', 'test') AS side, cutoff_date, count(*) AS n_rows,
       min(obs_date) AS first_date, max(obs_date) AS last_date, sum(volume)::BIGINT AS total_volume
FROM ({ROWS_WITH_CUTOFF_SQL}) GROUP BY ALL"""


def chronological_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every site-day a zero-based row index in chronological order."""
    site_days_df = read_source(spark, data_dir, "site_days")
    return splits.chronological_index(site_days_df.select(*DAY_KEY, "volume"))


CHRONOLOGICAL_INDEX_SQL = """
SELECT obs_date, site_id, volume,
       row_number() OVER (ORDER BY obs_date, site_id::VARCHAR) - 1 AS row_index
FROM site_days"""


def time_series_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the five expanding-window cross-validation folds of the training set."""
    return splits.time_series_folds(load_daily_split(spark, data_dir).train).summary()


TIME_SERIES_FOLDS_SQL = f"""
WITH numbered AS (
    SELECT obs_date, volume, row_number() OVER (ORDER BY obs_date, site_id::VARCHAR) - 1 AS i,
           count(*) OVER () AS n
    FROM ({ROWS_WITH_CUTOFF_SQL}) WHERE obs_date < cutoff_date),
sides AS (
    SELECT *, i < n - (5 - fold) * (n // 6) AS trains
    FROM (SELECT *, unnest(range(5))::INT AS fold FROM numbered)
    WHERE i < n - (4 - fold) * (n // 6))
SELECT fold, count(*) FILTER (trains) AS n_train, count(*) FILTER (NOT trains) AS n_valid,
       max(obs_date) FILTER (trains) AS train_last_date,
       min(obs_date) FILTER (NOT trains) AS valid_first_date,
       max(obs_date) FILTER (NOT trains) AS valid_last_date,
       (sum(volume) FILTER (trains))::BIGINT AS train_volume,
       (sum(volume) FILTER (NOT trains))::BIGINT AS valid_volume
FROM sides GROUP BY fold"""


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all rows as numeric feature arrays, fitting the encoding on the training set only."""
    split = load_daily_split(spark, data_dir)
    features = Encoding.fit(split.train).encoded().alias("features")
    return split.rows.select(
        *DAY_KEY, split.is_train.alias("is_train"), features, "volume"
    )


def sample_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 5,000 test rows for low-cost model inspection."""
    split = load_daily_split(spark, data_dir)
    return ordering.sample_exact(split.test, DAY_KEY, SAMPLE_SIZE, SEED, split.n_test)
