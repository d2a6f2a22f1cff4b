"""Tests for physical plan properties that matter at scale but are not visible in query results."""

import re

from pyspark.sql import functions as F

from tests.support import assert_same_rows, settings
from velotally import session, storage
from velotally.queries import exploration, hourly
from velotally.queries.inputs import read_source
from velotally.sources.tables import Tables


def get_physical_plan(df) -> str:
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}):
        return df._jdf.queryExecution().executedPlan().toString()


def test_year_month_comparison_pushes_down_date_filters(spark, small_dir):
    plan = get_physical_plan(exploration.year_month_comparison(spark, small_dir))
    assert "GreaterThanOrEqual(start_ts,2019-04-01)" in plan
    assert "LessThan(start_ts,2022-04-02)" in plan


def test_daily_site_table_uses_two_shuffles(spark, small_dir):
    plan = get_physical_plan(hourly.daily_site_table(spark, small_dir))
    assert plan.count("Exchange hashpartitioning") == 2


def test_partition_count_scales_with_input_size(spark, odd_dir, monkeypatch):
    expected = hourly.daily_site_table(spark, odd_dir).toArrow()
    n_bytes = storage.size(spark, f"{odd_dir}/readings.parquet")
    isolated_spark = spark.newSession()
    monkeypatch.setattr(session, "_SPLIT_BYTES", n_bytes // 20)
    assert read_source(isolated_spark, odd_dir, "readings").rdd.getNumPartitions() >= 20
    daily_df = hourly.daily_site_table(isolated_spark, odd_dir)
    assert re.findall(
        r"Exchange hashpartitioning\(.*, (\d+)\)", get_physical_plan(daily_df)
    ) == ["40", "40"]
    assert_same_rows(daily_df, expected)


def test_single_partition_write_is_read_as_multiple_partitions(
    spark, odd_dir, tmp_path, monkeypatch
):
    n_bytes = storage.size(spark, f"{odd_dir}/readings.parquet")
    isolated_spark = spark.newSession()
    monkeypatch.setattr(session, "_SPLIT_BYTES", min(n_bytes // 2, 50_000))
    read_source(isolated_spark, odd_dir, "readings")
    hourly_df = isolated_spark.range(100_000, numPartitions=1).select(
        F.xxhash64("id").alias("volume")
    )
    stored_df = Tables(isolated_spark, str(tmp_path)).write("hourly", hourly_df)
    partition_sizes = [
        n_rows
        for _, n_rows in stored_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 100_000 and max(partition_sizes) < 20_000
