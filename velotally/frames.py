"""General-purpose DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so its plan needs no Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def collect_at_most(df: DataFrame, limit: int, description: str) -> pa.Table:
    """Collect a small result as an Arrow table, raising if it exceeds ``limit`` rows."""
    table = df.limit(limit + 1).toArrow()
    if table.num_rows > limit:
        raise ValueError(f"More than {limit:,} {description}")
    return table


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the ``with`` block."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    missing_columns = [name for name in names if name not in df.columns]
    if missing_columns:
        raise ValueError(f"Missing columns: {', '.join(missing_columns)}")


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, even if downstream filters reference it.

    Catalyst inlines a projected expression into each predicate that it pushes down, but it never
    pushes a predicate through the generator that produces its input.
    """
    return df.withColumn(name, F.explode_outer(F.array(expr)))


def get_parallelism(spark: SparkSession) -> int:
    """Return a partition count large enough to use all cores."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def repartition_across_cores(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Hash-partition rows across all cores before a fan-out that AQE cannot anticipate."""
    # Hash the keys: Spark would drop a repartition that matches the previous one, then coalesce.
    return df.repartition(get_parallelism(df.sparkSession), F.xxhash64(*keys))
