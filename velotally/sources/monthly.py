"""Month-partitioned Parquet tables that are updated incrementally.

An incremental job maintains two of them. The *log* stores each delivery's rows by delivery ID. The
*table* stores the result, and the months affected by a delivery are rebuilt from the log. Neither
write reads the data it overwrites, so replaying a failed delivery repairs any partial writes, and
rows may arrive any number of months late.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotally import storage
from velotally.frames import create_small_df
from velotally.sources.tables import Tables

MONTH_COLUMN = "year_month"
DELIVERY_COLUMN = "delivery"


def _with_month(df: DataFrame, time: str) -> DataFrame:
    return df.withColumn(MONTH_COLUMN, F.year(time) * 100 + F.month(time))


def _rebalance_by_month(df: DataFrame, time: str) -> DataFrame:
    # Rebalancing writes one file per small partition and splits large ones across tasks.
    return _with_month(df, time).hint("rebalance", MONTH_COLUMN)


def _overwrite_partitions(df: DataFrame, path: str, *subpartition_columns: str) -> None:
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(MONTH_COLUMN, *subpartition_columns).parquet(path)


@dataclass(frozen=True)
class MonthPartitionedTable:
    """A table partitioned by the month of its ``time`` column."""

    tables: Tables
    name: str
    schema: str
    time: str

    def arrange(self, df: DataFrame, *keys: str) -> DataFrame:
        """Add ``MONTH_COLUMN`` and range-partition by it and ``keys``, so each task has few months.

        Grouping by all of these columns needs no extra shuffle, so aggregation and write share one.
        """
        return _with_month(df, self.time).repartitionByRange(MONTH_COLUMN, *keys)

    def replace_months(self, df: DataFrame) -> None:
        """Overwrite the month partitions present in ``df``, leaving all others untouched.

        If ``df`` already has ``MONTH_COLUMN`` from ``arrange``, it is written without reshuffling.
        """
        partitioned_df = (
            df if MONTH_COLUMN in df.columns else _rebalance_by_month(df, self.time)
        )
        _overwrite_partitions(partitioned_df, self.tables.path(self.name))

    def read(self) -> DataFrame:
        return self.tables.read_optional(self.name, self.schema).drop(MONTH_COLUMN)


@dataclass(frozen=True)
class DeliveryLog:
    """A log of delivered rows, partitioned by the month of the ``time`` column and delivery ID."""

    tables: Tables
    name: str
    schema: str
    time: str

    def record(self, delivery_id: int, df: DataFrame) -> None:
        """Write a delivery to the log. Idempotent for the same rows and delivery ID."""
        delivery_df = _rebalance_by_month(df, self.time).withColumn(
            DELIVERY_COLUMN, F.lit(delivery_id)
        )
        _overwrite_partitions(delivery_df, self.tables.path(self.name), DELIVERY_COLUMN)

    def months_touched_by(self, delivery_id: int) -> DataFrame:
        """Read the rows of all deliveries for the months affected by ``delivery_id``."""
        spark = self.tables.spark
        table_path = self.tables.path(self.name)
        schema = f"{self.schema}, {DELIVERY_COLUMN} bigint"
        month_paths = _get_parent_dirs(
            storage.glob(
                spark, f"{table_path}/{MONTH_COLUMN}=*/{DELIVERY_COLUMN}={delivery_id}"
            )
        )
        if not month_paths:
            return create_small_df(spark, [], schema)
        return (
            spark.read.schema(schema)
            .option("basePath", table_path)
            .parquet(*month_paths)
            .drop(MONTH_COLUMN)
        )


def _get_parent_dirs(paths: Sequence[str]) -> list[str]:
    return [path.rpartition("/")[0] for path in paths]
