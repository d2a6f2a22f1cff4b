"""Date-partitioned Parquet tables whose frequent small upserts rewrite only affected partitions."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velotally import storage
from velotally.frames import create_small_df
from velotally.sources.tables import Tables

_PARTITION_COLUMN = "first_day"
_BATCH_COLUMN = "batch"


@dataclass(frozen=True)
class DatePartitionedTable:
    """A table partitioned on its ``time`` column into periods of ``days`` days.

    ``days`` must not change after the table is created.
    """

    tables: Tables
    name: str
    schema: str
    time: str
    days: int = 1

    def _period(self) -> Column:
        day = F.to_date(self.time)
        return F.date_sub(day, F.pmod(F.unix_date(day), self.days)).cast("string")

    def read(self) -> DataFrame:
        return self.tables.read_optional(self.name, self.schema).drop(_PARTITION_COLUMN)

    def _read_periods(self, periods: Collection[str]) -> DataFrame:
        spark = self.tables.spark
        table_path = self.tables.path(self.name)
        paths = (f"{table_path}/{_PARTITION_COLUMN}={period}" for period in periods)
        if existing_paths := [path for path in paths if storage.exists(spark, path)]:
            return spark.read.schema(self.schema).parquet(*existing_paths)
        return create_small_df(spark, [], self.schema)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, leaving all others untouched."""
        # Rebalancing writes one file per small partition and splits large ones across tasks.
        rebalanced_df = df.withColumn(_PARTITION_COLUMN, self._period()).hint(
            "rebalance", _PARTITION_COLUMN
        )
        writer = rebalanced_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy(_PARTITION_COLUMN).parquet(self.tables.path(self.name))

    def upsert(
        self,
        batch_id: int,
        batch_df: DataFrame,
        merge: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> DataFrame:
        """Overwrite affected partitions with ``merge(existing_df, batch_df)`` and return the result.

        The merged rows are first written to a staging table, which holds only the latest batch. A
        batch replayed after a failure is read from staging, so nothing is merged twice and any
        partially overwritten partition is restored.
        """
        spark = self.tables.spark
        staging_path = self.tables.path(f"{self.name}_pending")
        commit_markers = (
            f"{staging_path}/{_BATCH_COLUMN}={batch_id}",
            f"{staging_path}/_SUCCESS",
        )
        if not all(storage.exists(spark, path) for path in commit_markers):
            periods = [
                period
                for (period,) in batch_df.select(self._period()).distinct().collect()
            ]
            merged_df = merge(self._read_periods(periods), batch_df).withColumn(
                _BATCH_COLUMN, F.lit(batch_id)
            )
            writer = merged_df.write.mode("overwrite").option(
                "partitionOverwriteMode", "static"
            )
            writer.partitionBy(_BATCH_COLUMN).parquet(staging_path)
        staged_df = (
            spark.read.schema(self.schema).parquet(staging_path).drop(_BATCH_COLUMN)
        )
        self.replace_partitions(staged_df)
        return staged_df
