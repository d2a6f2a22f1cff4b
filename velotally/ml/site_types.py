"""Classify sites as commuter or leisure by clustering their hourly weekday profiles."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velotally.functions import calendar
from velotally.functions.values import array_sum, collection_literal, dot
from velotally.storage import materialize

_HOURS = range(24)
_RUSH_HOUR_RANGES = (calendar.MORNING_RUSH, calendar.EVENING_RUSH)
_IS_RUSH = np.array(
    [any(start <= hour <= end for start, end in _RUSH_HOUR_RANGES) for hour in _HOURS]
)
_CONVERGENCE_TOLERANCE = 1e-10


def compute_weekday_profiles(hourly_df: DataFrame) -> DataFrame:
    """Compute each site's mean weekday volume per hour as a fraction of its daily total.

    Only sites with data for all 24 hours and a positive total are included.
    """
    means = F.sort_array(F.collect_list(F.struct("hour", "mean")))["mean"]
    return (
        hourly_df.where(~calendar.is_weekend(F.weekday("ts")))
        .groupBy("site_id", F.hour("ts").alias("hour"))
        .agg(F.avg("volume").alias("mean"))
        .groupBy("site_id")
        .agg(means.alias("means"))
        .withColumn("total", array_sum("means"))
        .where((F.size("means") == len(_HOURS)) & (F.col("total") > 0))
        .withColumn("profile", F.transform("means", lambda mean: mean / F.col("total")))
        .select("site_id", "profile")
    )


def _array_literal(values: np.ndarray) -> Column:
    return collection_literal(values.astype(float).tolist(), "array<double>")


def _aggregate_per_hour(agg_func: str) -> Column:
    return F.expr(
        "array(" + ", ".join(f"{agg_func}(profile[{hour}])" for hour in _HOURS) + ")"
    )


def _compute_centroids(
    profiles_df: DataFrame, cluster: Column
) -> dict[bool, np.ndarray]:
    centroid_rows = (
        profiles_df.groupBy(cluster.alias("side"))
        .agg(_aggregate_per_hour("avg"))
        .collect()
    )
    return {label: np.array(centroid) for label, centroid in centroid_rows}


def _fit_two_means(profiles_df: DataFrame) -> tuple[Column, dict[bool, np.ndarray]]:
    """Run k-means (Lloyd's algorithm, k=2) to convergence; return the assignment and centroids.

    Initialization is deterministic: profiles are split at the mean of the highest-variance hour.
    """
    means, stddevs = profiles_df.agg(
        _aggregate_per_hour("avg"), _aggregate_per_hour("stddev_pop")
    ).first()
    hour = int(np.argmax([value or 0 for value in stddevs]))
    cluster = F.col("profile")[hour] > F.lit(means[hour])
    centroids = _compute_centroids(profiles_df, cluster)
    while len(centroids) == 2:
        delta = centroids[True] - centroids[False]
        cluster = dot("profile", _array_literal(delta)) > float(
            delta @ (centroids[True] + centroids[False]) / 2
        )
        prev_centroids, centroids = centroids, _compute_centroids(profiles_df, cluster)
        if all(
            np.abs(centroid - prev_centroids[label]).max() < _CONVERGENCE_TOLERANCE
            for label, centroid in centroids.items()
        ):
            break
    return cluster, centroids


def site_types(hourly_df: DataFrame) -> DataFrame:
    """Group sites into two clusters; the one with the higher rush-hour share is ``commuter``."""
    profiles_df = materialize(compute_weekday_profiles(hourly_df))
    cluster, centroids = _fit_two_means(profiles_df)
    commuter_label = max(
        sorted(centroids), key=lambda label: centroids[label] @ _IS_RUSH, default=True
    )
    centroid_literals = {
        label: _array_literal(centroids.get(label, np.zeros(len(_HOURS))))
        for label in (False, True)
    }
    assigned_centroid = F.when(cluster, centroid_literals[True]).otherwise(
        centroid_literals[False]
    )
    squared_diffs = F.zip_with(
        "profile", assigned_centroid, lambda share, mean: (share - mean) ** 2
    )
    return profiles_df.withColumns(
        {
            "rush_share": dot("profile", _array_literal(_IS_RUSH)),
            "site_type": F.when(cluster == commuter_label, "commuter").otherwise(
                "leisure"
            ),
            "distance": F.sqrt(array_sum(squared_diffs)),
        }
    )
