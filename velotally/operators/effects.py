"""Descriptive statistics on how weather and the pandemic affected daily volume."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velotally.functions.calendar import PANDEMIC_PERIODS, Period
from velotally.functions.values import is_finite
from velotally.operators.enrichment import with_period_label
from velotally.sources.schemas import WEATHER_VARIABLES


def compute_weather_correlations(
    daily: DataFrame, features: Sequence[str] = WEATHER_VARIABLES
) -> DataFrame:
    """Compute the correlation and regression slope of volume against each feature.

    Results are per municipality and overall; the overall rows have a null ``municipality``.
    """
    pairs = daily.unpivot(
        ["municipality", "volume"], list(features), "feature", "value"
    ).select(
        "municipality",
        "feature",
        F.when(is_finite("value"), F.col("value")).alias("x"),
        F.when(is_finite("value"), F.col("volume")).alias("y"),
    )
    x_varies, y_varies = (F.min(name) < F.max(name) for name in ("x", "y"))
    covariance = F.covar_pop("x", "y")
    correlation = F.try_divide(covariance, F.stddev_pop("x") * F.stddev_pop("y"))
    return pairs.groupingSets(
        [["municipality", "feature"], ["feature"]], "municipality", "feature"
    ).agg(
        F.count("x").alias("n_rows"),
        F.when(x_varies & y_varies, correlation).alias("correlation"),
        F.when(x_varies, F.try_divide(covariance, F.var_pop("x"))).alias("slope"),
    )


def compute_period_impact(
    daily: DataFrame, periods: Sequence[Period] = PANDEMIC_PERIODS
) -> DataFrame:
    """Compare each site's mean daily volume per period with its baseline in the first period."""
    baseline_volume = F.when(
        F.col("period_label") == periods[0].label, F.col("avg_volume")
    )
    scaled_diff = 100 * (F.col("avg_volume") - F.col("baseline_volume"))
    return (
        with_period_label(daily, "obs_date", periods)
        .groupBy("site_id", "period_label")
        .agg(F.count("*").alias("n_dates"), F.avg("volume").alias("avg_volume"))
        .withColumn(
            "baseline_volume",
            F.max(baseline_volume).over(Window.partitionBy("site_id")),
        )
        .withColumn("pct_change", F.try_divide(scaled_diff, "baseline_volume"))
    )
