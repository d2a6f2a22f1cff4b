"""Checkpoint and join helpers for operators that require multiple shuffles."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from velotally import storage
from velotally.llm.batches import unique_column_name

Store = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable deletion of each query's shuffle files as soon as it finishes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


@contextmanager
def stored_steps(spark: SparkSession, label: str) -> Iterator[Store]:
    """Yield a function that checkpoints DataFrames to shared storage until the context exits.

    Checkpoints survive executor loss, so their shuffle files are deleted immediately.
    """
    step_ids = itertools.count()
    with releasing_shuffles(spark), storage.scratch_folder(spark, label) as scratch_dir:
        yield lambda df: storage.materialize(df, f"{scratch_dir}/{next(step_ids)}")


def row_key() -> Column:
    """Build a composite key that handles null or duplicate IDs. Only duplicate rows share a key."""
    digest = F.xxhash64(F.col("text").cast("string"))
    return F.struct(F.col("doc_id").alias("doc_id"), digest.alias("digest"))


def skew_safe_join(
    left: DataFrame, right: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join ``left``, which may be heavily skewed, to ``right``, which has few rows per key.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle. Wrapping the join key stops Spark from fusing the join with an aggregation on that key.
    """
    right_key = unique_column_name(left, f"{join_key}_in_table")
    is_long_key = left.schema[join_key].dataType == LongType()

    def wrap_key(name: str) -> Column:
        return (
            F.bitwise_not(name) if is_long_key else F.struct(F.col(name).alias("key"))
        )

    renamed_right = right.withColumnRenamed(join_key, right_key)
    return left.join(
        renamed_right, wrap_key(join_key) == wrap_key(right_key), how
    ).drop(right_key)


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join on a narrow, corpus-scale table to avoid sorting the other side."""
    return df.hint("shuffle_hash")
