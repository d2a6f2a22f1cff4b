"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from velotally.session import build_session
from velotally.sources.schemas import SOURCE_TABLES


def start_session() -> SparkSession:
    """Start a local session in a time zone with DST to expose accidental time zone dependence."""
    spark = build_session(
        "local[*]",
        {
            "spark.driver.memory": "2g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Europe/Brussels",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def data_folder(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def write_source(data_dir: Path, table_name: str, rows: Sequence[Mapping]) -> None:
    """Write a source table to Parquet, filling missing fields with null."""
    schema = to_arrow_schema(StructType.fromDDL(SOURCE_TABLES[table_name]))
    data_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema), data_dir / f"{table_name}.parquet"
    )


def make_source_df(
    spark: SparkSession, table_name: str, rows: Sequence[Mapping]
) -> DataFrame:
    schema = StructType.fromDDL(SOURCE_TABLES[table_name])
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def run_sql(
    sql: str, data_dir: str, table_names: Iterable[str] = SOURCE_TABLES
) -> pa.Table:
    with duckdb.connect() as connection:
        for name in table_names:
            if Path(path := f"{data_dir}/{name}.parquet").exists():
                connection.read_parquet(path).create_view(name)
        return pa.table(connection.sql(sql))


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as plain tuples, sorted with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by non-float columns, then rounded floats, so floating-point error does not reorder rows."""
    float_columns = [f.name for f in table.schema if pa.types.is_floating(f.type)]
    sort_keys = {
        name: table[name] for name in table.column_names if name not in float_columns
    }
    sort_keys |= {name: pc.round(table[name], 6) for name in float_columns}
    return table.take(
        pc.sort_indices(
            pa.table(sort_keys), [(name, "ascending") for name in sort_keys]
        )
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows, ignoring row order and with a tolerance for floats."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=name
            )
        else:
            assert actual_col.equals(expected_col), name


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def simulate_executor_loss(spark: SparkSession) -> None:
    """Drop all cached blocks and shuffle output to simulate losing an executor."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def force_multi_partition_shuffles(spark: SparkSession):
    """Disable partition coalescing and auto-broadcast so small tables shuffle like large ones."""
    return settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "7",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    )


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the physical plan of each query run in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def list_executions() -> list:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList().toVector()
        return [executions.apply(i) for i in range(executions.size())]

    last_execution_id = max((e.executionId() for e in list_executions()), default=-1)
    yield plans
    plans += [
        e.physicalPlanDescription()
        for e in list_executions()
        if e.executionId() > last_execution_id
    ]
