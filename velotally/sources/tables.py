"""A directory of Parquet tables, each stored as ``<name>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from velotally import storage
from velotally.frames import create_small_df
from velotally.session import size_tasks_for_readings
from velotally.sources.schemas import SOURCE_TABLES


@dataclass(frozen=True)
class Tables:
    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a source table with its declared schema, or a derived table with its stored schema.

        A large ``readings`` table reduces the session's task size; see ``size_tasks_for_readings``.
        """
        if name == "readings":
            size_tasks_for_readings(
                self.spark, storage.size(self.spark, self.path(name))
            )
        reader = self.spark.read
        if name in SOURCE_TABLES:
            reader = reader.schema(SOURCE_TABLES[name])
        return reader.parquet(self.path(name))

    def read_optional(self, name: str, schema: str) -> DataFrame:
        """Read a table, or return an empty DataFrame if it does not exist yet."""
        if not storage.exists(self.spark, self.path(name)):
            return create_small_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(self.path(name))

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a source table as a file stream."""
        reader = self.spark.readStream.schema(SOURCE_TABLES[name])
        return with_batch_size(reader, files_per_batch).parquet(self.path(name))

    def write(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite a table and return a DataFrame backed by the written files.

        If the table exists, the new data is staged in scratch space first, so a failed computation
        leaves the last good result intact. Files become visible only when the whole write commits,
        so rerunning an interrupted job leaves no duplicate rows or partial output.
        """
        path = self.path(name)
        if not storage.exists(self.spark, path):
            return self._overwrite(path, df, partition_by)
        with storage.scratch_scope(self.spark):
            return self._overwrite(path, storage.materialize(df), partition_by)

    def _overwrite(
        self, path: str, df: DataFrame, partition_by: str | None
    ) -> DataFrame:
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.parquet(path, partitionBy=partition_by)
        if partition_by and not storage.glob(self.spark, f"{path}/{partition_by}=*"):
            # An empty partitioned table has no data files, so write one to preserve the schema.
            df.limit(0).write.mode("append").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path).select(*df.columns)


def with_batch_size(reader, files_per_batch: int | None):
    """Set the optional files-per-batch limit, and raise ``maxFileAge`` to include backfilled files."""
    reader = reader.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
