"""Distribution statistics from mergeable summaries, so no task holds all the rows of a group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velotally.functions.times import month_start
from velotally.operators.cleaning import filter_valid_readings
from velotally.operators.ordering import with_row_position


def compute_volume_quantiles(readings: DataFrame) -> DataFrame:
    """Compute p50, p90, p99 and maximum reading volume per site and overall (null ``site_id``).

    Volume has low cardinality, so a frequency table is faster than a quantile sketch and gives
    exact results.
    """
    frequencies = (
        filter_valid_readings(readings)
        .groupBy("site_id", "volume")
        .count()
        .groupingSets([["site_id", "volume"], ["volume"]], "site_id", "volume")
        .agg(F.sum("count").alias("n_rows"))
    )

    def quantile(percent: int) -> Column:
        is_within_quantile = F.col("position") * 100 < F.col("group_size") * percent
        return F.max(F.when(is_within_quantile, F.col("volume"))).alias(f"p{percent}")

    return (
        with_row_position(frequencies, ["volume"], ["site_id"], weight="n_rows")
        .groupBy("site_id")
        .agg(
            F.sum("n_rows").alias("n_readings"),
            *map(quantile, (50, 90, 99)),
            F.max("volume").alias("max_volume"),
        )
    )


def estimate_seasonal_quartiles(
    daily: DataFrame, rank_error: float = 0.002
) -> DataFrame:
    """Compute approximate quartiles of daily site volume per municipality and month of year."""
    quartiles = F.percentile_approx("volume", [0.25, 0.5, 0.75], round(1 / rank_error))
    return daily.groupBy("municipality", F.month("obs_date").alias("month")).agg(
        F.count("*").alias("n_rows"),
        *(
            quartiles[index].alias(name)
            for index, name in enumerate(["q1", "median", "q3"])
        ),
    )


def estimate_network_coverage(
    readings: DataFrame, precision_bits: int = 14
) -> DataFrame:
    """Estimate distinct sites and site hours per month and overall, using HyperLogLog.

    The overall row (null ``month_start``) merges the monthly sketches. A precision of 14 bits
    gives a standard error of about 0.8%.
    """
    monthly_sketches = (
        filter_valid_readings(readings)
        .groupBy(month_start("ts").alias("month_start"))
        .agg(
            F.count("*").alias("n_readings"),
            F.sum("volume").alias("total_volume"),
            F.hll_sketch_agg("site_id", precision_bits).alias("sites"),
            F.hll_sketch_agg(F.xxhash64("site_id", "ts"), precision_bits).alias(
                "site_hours"
            ),
        )
    )
    return monthly_sketches.rollup("month_start").agg(
        F.sum("n_readings").alias("n_readings"),
        F.sum("total_volume").alias("total_volume"),
        F.hll_sketch_estimate(F.hll_union_agg("sites")).alias("n_sites"),
        F.hll_sketch_estimate(F.hll_union_agg("site_hours")).alias("n_site_hours"),
    )
