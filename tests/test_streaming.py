"""Each streaming job must match its batch counterpart, including after restarts and replays."""

import re
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests import by_hand
from tests.support import (
    assert_same_rows,
    executed_plans,
    force_multi_partition_shuffles,
    run_sql,
    collect_sorted_tuples,
)
from velotally.frames import create_small_df
from velotally.ml.ridge import Ridge
from velotally.operators.cleaning import HOUR_KEY, aggregate_hourly_counts
from velotally.operators.enrichment import join_sites
from velotally.queries.hourly import DAILY_SITE_TABLE_SQL
from velotally.queries.ingest import LATEST_WEATHER_SQL
from velotally.queries.inputs import HOURLY_COUNTS_SQL, read_source
from velotally.queries.model_inputs import MODEL_FEATURES_SQL
from velotally.sources.csv_files import stream_counts
from velotally.sources.dated import DatePartitionedTable
from velotally.sources.tables import Tables
from velotally.streaming.counts import DailyTableJob, HourlyCountsJob
from velotally.streaming.online_ridge import OnlineRidgeJob
from velotally.streaming.weather import SiteWeatherJob


@pytest.fixture
def feed(spark, odd_dir, tmp_path):
    """Stream a table to a job in three interleaved micro-batches, so most rows arrive late.

    The second batch fails after it is applied but before Spark commits it, and is replayed on
    restart. A final, empty batch follows the third.
    """

    def run(table_name, job_factory, rows=None):
        input_store = Tables(spark, str(tmp_path / "inbox"))
        rows = (
            pq.read_table(f"{odd_dir}/{table_name}.parquet")
            if rows is None
            else rows.toArrow()
        )
        batches = [rows[start::3] for start in range(3)] + [rows[:0]]
        Path(input_store.path(table_name)).mkdir(parents=True)

        def process_batches(job, *batch_indices):
            for index in batch_indices:
                pq.write_table(
                    batches[index], f"{input_store.path(table_name)}/{index}.parquet"
                )
            job.catch_up(input_store.stream(table_name, files_per_batch=1))
            return job

        failing_job = job_factory()
        original_apply = failing_job.apply

        def apply_then_fail(batch_df, batch_id):
            original_apply(batch_df, batch_id)
            if batch_id == 1:
                raise InterruptedError("made-up failure")

        failing_job.apply = apply_then_fail
        with pytest.raises(StreamingQueryException, match="made-up failure"):
            process_batches(failing_job, 0, 1)
        return process_batches(job_factory(), 2, 3)

    return run


def test_hourly_counts_match_batch_query(feed, tables, odd_dir):
    job = feed("readings", lambda: HourlyCountsJob(tables))
    assert_same_rows(job.table.read(), run_sql(HOURLY_COUNTS_SQL, odd_dir))


def test_hourly_merge_and_write_use_single_shuffle(spark, tables, odd_dir):
    job = HourlyCountsJob(tables)
    with force_multi_partition_shuffles(spark), executed_plans(spark) as plans:
        job.apply(read_source(spark, odd_dir, "readings"), 0)
    (write_plan,) = (plan for plan in plans if "hourly_counts.parquet" in plan)
    assert (
        len(re.findall(r"\bExchange \(", write_plan.partition("Initial Plan")[0])) == 1
    )
    files = job.table.read().inputFiles()
    assert len(files) < len({Path(file).parent for file in files}) + 7
    assert_same_rows(job.table.read(), run_sql(HOURLY_COUNTS_SQL, odd_dir))


def test_count_files_are_ingested_exactly_once(spark, tmp_path, tables, caplog):
    caplog.set_level("INFO", "velotally")

    def run_ingest():
        job = HourlyCountsJob(tables)
        job.catch_up(stream_counts(spark, str(tmp_path)))
        return (
            collect_sorted_tuples(job.table.read(), "volume", "n_readings"),
            job.table.read().inputFiles(),
        )

    # These files contain synthetic test data.
    line = "007,IN,FIETSERS,2024-03-31 02:00:00,,1.5\n"
    assert run_ingest() == ([], [])
    (tmp_path / "data-2024-09.csv").write_text(line + "<html>\n")
    (tmp_path / "data-2024-03.csv.tmp").write_text(line)
    assert run_ingest()[0] == [(1, 1)]
    assert "'read': 2, 'set_aside': 1" in caplog.text
    (tmp_path / "data-2024-09.csv").write_text(line * 50)
    (tmp_path / "data-2024-03.csv").write_text(line)
    rows, files = run_ingest()
    assert rows == [(3, 2)] and run_ingest() == (rows, files)


def test_counts_quoted_empty_direction_and_drops_null_direction(
    spark, tmp_path, tables
):
    lines = [
        f"7,{direction},FIETSERS,2024-03-01 02:00:00,,3\n" for direction in ('""', "")
    ]
    (tmp_path / "data-2024-03.csv").write_text("".join(lines))
    job = HourlyCountsJob(tables)
    job.catch_up(stream_counts(spark, str(tmp_path)))
    assert collect_sorted_tuples(job.table.read(), "direction", "volume") == [("", 3)]


def test_upsert_reads_and_writes_only_affected_partitions(spark, tables):
    table = DatePartitionedTable(tables, "notes", "day date, n int", "day")
    files_read = []

    def append(existing_df, new_df):
        files_read.append(existing_df.inputFiles())
        return existing_df.union(new_df)

    def upsert(batch_id, day):
        batch_df = create_small_df(
            spark, [(date(2024, 5, day), batch_id)], table.schema
        )
        table.upsert(batch_id, batch_df, append)
        return set(table.read().inputFiles())

    *_, files_before, files_after = (upsert(day, day) for day in range(1, 21))
    assert files_read == [[]] * 20 and files_before < files_after
    assert len(files_after - upsert(21, day=3)) == len(files_read[-1]) == 1
    upsert(21, day=3)
    assert len(files_read) == 21 and collect_sorted_tuples(table.read(), "n") == [
        (n,) for n in range(1, 22)
    ]


def test_daily_table_matches_batch_query(spark, feed, tables, odd_dir):
    sites_df = read_source(spark, odd_dir, "sites")
    weather_df = read_source(spark, odd_dir, "weather")
    job = feed("readings", lambda: DailyTableJob(tables, sites_df, weather_df))
    assert_same_rows(job.table.read(), run_sql(DAILY_SITE_TABLE_SQL, odd_dir))


def test_site_weather_matches_batch_query(feed, tables, odd_dir, caplog):
    job = feed("weather_replies", lambda: SiteWeatherJob(tables))
    assert_same_rows(job.read(), run_sql(LATEST_WEATHER_SQL, odd_dir))
    assert "refused as http_error: 1" in caplog.text


def test_online_ridge_matches_batch_fit(spark, feed, tables, odd_dir):
    features_pdf = run_sql(MODEL_FEATURES_SQL, odd_dir).to_pandas()
    site_days_df = read_source(spark, odd_dir, "site_days")
    is_late = F.col("municipality") == "Latecomer"
    job = feed(
        "site_days", lambda: OnlineRidgeJob(tables), site_days_df.where(~is_late)
    )
    assert "municipality=Latecomer" not in job.model().weights
    job.apply(site_days_df.where(is_late), 4)
    assert job.moments().n_rows == len(features_pdf)
    coefficients = dict(job.model().coefficients(spark).collect())
    assert coefficients == pytest.approx(
        dict(by_hand.Ridge(features_pdf).weights), abs=1e-7
    )
