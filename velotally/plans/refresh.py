"""Incremental monthly refresh: merge new files into hourly counts without rereading old files."""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotally.functions.values import truncate_count
from velotally.operators.cleaning import HOUR_KEY, hourly_sums, merge_hourly_sums
from velotally.sources import schemas
from velotally.sources.monthly import (
    DELIVERY_COLUMN,
    DeliveryLog,
    MonthPartitionedTable,
)
from velotally.sources.tables import Tables
from velotally.storage import materialize, scratch_scope

log = logging.getLogger(__name__)

_LEDGER_TABLE = "merged_files"
_LEDGER_SCHEMA = "merge_no bigint, source_file string, is_done boolean"


class HourlyRefresh:
    """Maintain the hourly counts table and a ledger of the source files merged into it.

    Each merge is recorded in the ledger before it starts and again when it completes. This makes
    merges idempotent: a file is counted exactly once, even if its merge is rerun or interrupted.
    """

    def __init__(self, tables: Tables):
        self._tables = tables
        self._log = DeliveryLog(tables, "hourly_sums_log", schemas.HOURLY_SUMS, "ts")
        table_schema = (
            f"{schemas.HOURLY_COUNTS}, merge_no bigint, earlier_volume bigint"
        )
        self._table = MonthPartitionedTable(tables, "hourly_counts", table_schema, "ts")

    def merged_files(self) -> DataFrame:
        """Return each source file with its merge number and completion status."""
        ledger = self._tables.read_optional(_LEDGER_TABLE, _LEDGER_SCHEMA)
        return ledger.groupBy("merge_no", "source_file").agg(
            F.bool_or("is_done").alias("is_done")
        )

    def merge(self, readings: DataFrame, files: Iterable[str] | None = None) -> None:
        """Merge readings from each unmerged ``source_file``, optionally restricted to ``files``."""
        if files is not None:
            readings = readings.where(F.col("source_file").isin(list(files)))
        ledger = self.merged_files()
        last_merge_no = self._last_merge()
        pending_files = ledger.where(~F.col("is_done")).select("source_file")
        with scratch_scope(self._tables.spark):
            input_files = materialize(readings.select("source_file").distinct())
            if not pending_files.isEmpty():
                if (
                    missing := pending_files.subtract(input_files)
                    .orderBy("source_file")
                    .first()
                ):
                    raise RuntimeError(f"First finish merging {missing.source_file}")
                self._apply(last_merge_no, readings, materialize(pending_files))
            new_files = materialize(
                input_files.join(ledger, "source_file", "left_anti")
            )
            if n_new_files := new_files.count():
                self._enter(last_merge_no + 1, new_files, is_done=False)
                self._apply(last_merge_no + 1, readings, new_files)
            log.info("New files merged: %d", n_new_files)

    def _last_merge(self) -> int:
        return self.merged_files().agg(F.max("merge_no")).first()[0] or 0

    def _enter(self, merge_no: int, files: DataFrame, is_done: bool) -> None:
        merge_no_col = F.lit(merge_no).cast("long")
        is_done_col = F.lit(is_done)
        entries = files.select(
            merge_no_col.alias("merge_no"), "source_file", is_done_col.alias("is_done")
        )
        # Write a single file so that a merge's ledger entries are appended atomically.
        entries.coalesce(1).write.mode("append").parquet(
            self._tables.path(_LEDGER_TABLE)
        )

    def _apply(self, merge_no: int, readings: DataFrame, files: DataFrame) -> None:
        # Pre-aggregate to keep the join input small, regardless of the number of readings per file.
        sums = hourly_sums(readings, per=["source_file"]).join(
            files, "source_file", "left_semi"
        )
        self._log.record(merge_no, sums.drop("source_file"))
        previous_volume = F.sum(
            F.when(F.col(DELIVERY_COLUMN) < merge_no, F.col("volume"))
        )
        self._table.replace_months(
            merge_hourly_sums(
                self._log.months_touched_by(merge_no),
                F.max(DELIVERY_COLUMN).alias("merge_no"),
                truncate_count(previous_volume).alias("earlier_volume"),
            )
        )
        self._enter(merge_no, files, is_done=True)

    def read(self) -> DataFrame:
        """Return the counts with ``previous_volume`` and ``change`` type for the latest merge."""
        is_unchanged = F.col("merge_no") != self._last_merge()
        previous_volume = F.when(is_unchanged, F.col("volume")).otherwise(
            F.col("earlier_volume")
        )
        change_type = F.when(is_unchanged, "unchanged").when(
            previous_volume.isNull(), "inserted"
        )
        return self._table.read().select(
            *HOUR_KEY,
            "volume",
            "n_readings",
            previous_volume.alias("previous_volume"),
            change_type.otherwise("updated").alias("change"),
        )
