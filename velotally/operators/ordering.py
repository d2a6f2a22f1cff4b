"""Exact row numbering, ranking, quantiles and sampling without sorting a whole group in one task."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velotally.storage import materialize

SortKeys = Sequence[str | Column]


def site_order() -> Column:
    """Return the site sort key. IDs are labels, so they sort lexicographically (10 before 9)."""
    return F.col("site_id").cast("string")


def with_row_position(
    df: DataFrame,
    sort_keys: SortKeys,
    within: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Add each row's zero-based ``position`` within its group, and the ``group_size``.

    With a ``weight`` column, each row represents that many rows and gets the position of the first.

    Rows are range-partitioned on the full sort key, which spreads a large group across partitions.
    Each partition is numbered independently, and the group-wide window sees only partition sizes.
    The sorted rows are materialized because Spark resamples range bounds each time a plan runs.
    """
    sorted_df = materialize(
        df.repartitionByRange(*within, *sort_keys)
        .sortWithinPartitions(*within, *sort_keys)
        .withColumns(
            {"_slice": F.spark_partition_id(), "_step": F.monotonically_increasing_id()}
        )
    ).withColumn("_run", F.struct(*within, "_slice"))
    row_weight = F.col(weight) if weight else F.lit(1)
    group_window = Window.partitionBy(*(F.col("_run")[name] for name in within))
    partition_offsets = (
        sorted_df.groupBy("_run")
        .agg(F.sum(row_weight).alias("_size"), F.min("_step").alias("_first_step"))
        .select(
            "_run",
            "_first_step",
            (
                F.sum("_size").over(group_window.orderBy("_first_step"))
                - F.col("_size")
            ).alias("_offset"),
            F.sum("_size").over(group_window).alias("group_size"),
        )
    )
    if weight:
        local_position = (
            F.sum(row_weight).over(Window.partitionBy("_run").orderBy("_step"))
            - row_weight
        )
    else:
        local_position = F.col("_step") - F.col("_first_step")
    position = (F.col("_offset") + local_position).alias("position")
    return sorted_df.join(partition_offsets, "_run").select(
        *df.columns, position, "group_size"
    )


def get_top_n_rows(df: DataFrame, sort_keys: SortKeys, n: int) -> DataFrame:
    """Return the first ``n`` rows with a one-based ``rank``. ``sort_keys`` should break all ties."""
    rank = F.row_number().over(Window.orderBy(*sort_keys)).alias("rank")
    return df.orderBy(*sort_keys).limit(n).select(rank, "*")


def compute_value_positions(
    df: DataFrame, value_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Return each distinct value with its count (``n_rows``) and first ``position`` in sort order."""
    counts = df.groupBy(*within, value_col).agg(F.count("*").alias("n_rows"))
    return with_row_position(counts, [value_col], within, weight="n_rows")


def interpolate_quantiles(
    positions: DataFrame,
    value_col: str,
    within: Sequence[str],
    position_fns: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    """Compute exact quantiles and ``n_distinct`` per group from ``compute_value_positions`` output.

    ``position_fns`` maps each output column to a function from group size to a zero-based
    fractional position, so any quantile definition can be used.
    """
    group_size = F.col("group_size")
    start = F.col("position")

    def value_at(position: Column) -> Column:
        return F.max(
            F.when(
                (start <= position) & (position < start + F.col("n_rows")),
                F.col(value_col),
            )
        )

    quantiles = []
    for name, position_fn in position_fns.items():
        position = F.greatest(
            F.lit(0.0), F.least(position_fn(group_size), group_size - 1)
        )
        lower = value_at(F.floor(position))
        upper = value_at(F.ceil(position))
        quantiles.append(
            (lower + (upper - lower) * F.max(position - F.floor(position))).alias(name)
        )
    return positions.groupBy(*within).agg(F.count("*").alias("n_distinct"), *quantiles)


def sample_exact(
    df: DataFrame,
    keys: Sequence[str],
    sample_size: int,
    seed: int,
    n_rows: int | None = None,
) -> DataFrame:
    """Return the ``sample_size`` rows with the lowest seeded key hash, or all if there are fewer.

    The sample is independent of row order and partitioning. Pass ``n_rows`` if the count is known.
    """
    n_rows = df.count() if n_rows is None else n_rows
    if n_rows <= sample_size:
        return df
    key_hash = F.xxhash64(F.lit(seed), *keys)
    # Pre-filter on a hash threshold; otherwise every task would return `sample_size` rows.
    fraction = (sample_size + 8 * math.sqrt(sample_size) + 32) / n_rows
    if fraction < 0.5:
        candidates = df.where(key_hash < int((fraction - 0.5) * 2**64))
        if candidates.count() >= sample_size:
            df = candidates
    return df.orderBy(key_hash, *keys).limit(sample_size)
