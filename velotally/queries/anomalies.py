"""Queries that detect hourly outliers, measure the impact of removing them and classify them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from velotally.ml import events, outliers
from velotally.operators.cleaning import HOUR_KEY
from velotally.operators.enrichment import join_sites
from velotally.queries.inputs import load_site_hours, read_source
from velotally.storage import materialize


def _fit_isolation_forest(hourly: DataFrame) -> outliers.OutlierModel:
    return outliers.fit_outlier_model(outliers.volume_histogram(hourly))


def flag_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each distinct hourly volume and flag the most anomalous 1% of rows."""
    histogram = outliers.volume_histogram(load_site_hours(spark, data_dir))
    return outliers.scored_volumes(histogram, outliers.fit_outlier_model(histogram))


def outlier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the hourly rows and volume removed as outliers per site."""
    hourly = materialize(load_site_hours(spark, data_dir).select("site_id", "volume"))
    return outliers.outlier_summary(
        _fit_isolation_forest(hourly).flag(hourly), "site_id"
    )


def drop_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts for known sites with outliers removed."""
    hourly = materialize(load_site_hours(spark, data_dir).select(*HOUR_KEY, "volume"))
    return _fit_isolation_forest(hourly).drop(hourly)


def classify_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each flagged hour as a sensor fault, crowd or regular traffic, with evidence."""
    counts = events.hours_with_shape(read_source(spark, data_dir, "readings"))
    hourly = materialize(
        join_sites(counts, read_source(spark, data_dir, "sites").select("site_id"))
    )
    weather = read_source(spark, data_dir, "weather")
    spans = read_source(spark, data_dir, "calendar_spans")
    return events.judge_flagged_hours(
        hourly, _fit_isolation_forest(hourly), weather, spans
    )
