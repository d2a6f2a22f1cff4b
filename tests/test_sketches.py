"""Tests that approximate aggregates stay within their stated error bounds."""

import pandas as pd
import pytest

from tests.support import run_sql
from velotally.queries import exploration
from velotally.queries.inputs import VALID_READINGS_SQL


@pytest.fixture(params=["medium_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_rank_error_within(
    values: pd.Series, estimates: dict[float, float], relative_error: float
) -> None:
    assert list(estimates.values()) == sorted(estimates.values())
    for probability, estimate in estimates.items():
        assert (values == estimate).any()
        assert (values < estimate).sum() <= (probability + relative_error) * len(
            values
        ) + 1
        assert (values <= estimate).sum() >= (probability - relative_error) * len(
            values
        ) - 1


def test_volume_quantiles_within_error_bounds(spark, folder):
    valid_pdf = run_sql(VALID_READINGS_SQL, folder).to_pandas()
    groups = {
        None: valid_pdf["volume"],
        **dict(iter(valid_pdf.groupby("site_id")["volume"])),
    }
    for row in exploration.approx_volume_quantiles(spark, folder).collect():
        volumes = groups.pop(row.site_id)
        assert (row.n_readings, row.max_volume) == (len(volumes), volumes.max())
        assert_rank_error_within(
            volumes, {0.5: row.p50, 0.9: row.p90, 0.99: row.p99}, 0.001
        )
    assert not groups


def test_seasonal_quartiles_within_error_bounds(spark, folder):
    daily_pdf = run_sql(
        "SELECT *, month(obs_date) AS month FROM site_days", folder
    ).to_pandas()
    groups = dict(iter(daily_pdf.groupby(["municipality", "month"])["volume"]))
    for row in exploration.approx_seasonal_quartiles(spark, folder).collect():
        volumes = groups.pop((row.municipality, row.month))
        assert row.n_rows == len(volumes)
        assert_rank_error_within(
            volumes, {0.25: row.q1, 0.5: row.median, 0.75: row.q3}, 0.01
        )
    assert not groups


def test_network_coverage_within_error_bounds(spark, folder):
    exact_sql = f"""
        SELECT date_trunc('month', started)::DATE AS month, count(*), sum(volume),
               count(DISTINCT site_id), count(DISTINCT (site_id, date_trunc('hour', started)))
        FROM ({VALID_READINGS_SQL}) GROUP BY ROLLUP (month)"""
    expected_by_month = {
        row.pop("month"): tuple(row.values())
        for row in run_sql(exact_sql, folder).to_pylist()
    }
    for month, *actual in exploration.approx_network_coverage(spark, folder).collect():
        expected = expected_by_month.pop(month)
        assert tuple(actual[:2]) == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)
    assert not expected_by_month
