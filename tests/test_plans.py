import json
import logging
from datetime import date
from pathlib import Path

import pytest

from tests.made_up import make_reading
from tests.support import make_source_df, collect_sorted_tuples
from velotally.ml.splits import temporal_split
from velotally.operators.rollups import build_daily_site_table
from velotally.plans.refresh import HourlyRefresh
from velotally.sources.monthly import MonthPartitionedTable
from velotally.sources.tables import Tables
from velotally.storage import exists, materialize, scratch_scope


def interrupt(*args, **kwargs):
    raise InterruptedError


def test_failed_overwrite_preserves_existing_table(spark, tables):
    tables.write("numbers", spark.range(3))
    with pytest.raises(Exception, match="made-up failure"):
        tables.write(
            "numbers",
            spark.range(3).selectExpr("int(raise_error('made-up failure')) id"),
        )
    doubled_df = tables.write(
        "numbers", tables.read("numbers").selectExpr("2 * id AS id")
    )
    assert collect_sorted_tuples(doubled_df) == [(0,), (2,), (4,)]


def test_scratch_tables_are_deleted_on_scope_exit(spark):
    with scratch_scope(spark):
        (scratch_file,) = materialize(spark.range(1).coalesce(1)).inputFiles()
        assert exists(spark, scratch_file)
    unscoped_df = materialize(spark.range(1))
    assert not exists(spark, scratch_file) and unscoped_df.count() == 1


def test_files_are_merged_exactly_once_across_failures_and_retries(
    spark, tables, monkeypatch
):
    rows_by_file = {
        "a": [
            ("2024-01-05 08:00:00", 1.5),
            ("2024-01-05 09:00:00", 1),
            ("2023-12-01 00:00:00", 9),
        ],
        "b": [("2024-01-05 08:30:00", 1.5), ("2024-02-01 00:00:00", 4)],
        "c": [("2024-02-01 00:15:00", 0)],
    }
    rows = [
        make_reading(*row, source_file=name)
        for name, file_rows in rows_by_file.items()
        for row in file_rows
    ]
    readings_df = make_source_df(spark, "readings", rows)
    refresh = HourlyRefresh(tables)

    def collect_state():
        hourly_rows = collect_sorted_tuples(
            refresh.read(), "ts", "volume", "previous_volume", "change"
        )
        return [row[1:] for row in hourly_rows]

    refresh.merge(readings_df, ["a"])
    december_files = [path for path in refresh.read().inputFiles() if "=202312" in path]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(MonthPartitionedTable, "replace_months", interrupt)
        refresh.merge(readings_df, ["b"])
    with pytest.raises(RuntimeError, match="finish merging b"):
        refresh.merge(readings_df, ["c"])
    for _ in range(2):
        HourlyRefresh(Tables(spark, tables.folder)).merge(readings_df, ["a", "b"])
        assert collect_state() == [
            (9, 9, "unchanged"),
            (3, 1, "updated"),
            (1, 1, "unchanged"),
            (4, None, "inserted"),
        ]
    refresh.merge(readings_df, rows_by_file)
    assert [change for *_, change in collect_state()] == ["unchanged"] * 3 + ["updated"]
    assert collect_sorted_tuples(refresh.merged_files()) == [
        (1, "a", True),
        (2, "b", True),
        (3, "c", True),
    ]
    assert december_files and set(december_files) <= set(refresh.read().inputFiles())
