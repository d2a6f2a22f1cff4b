from datetime import date

import numpy as np
import pytest

from tests.made_up import hourly_timestamps
from tests.support import run_sql, collect_sorted_tuples
from velotally.frames import create_small_df
from velotally.ml.site_types import site_types
from velotally.queries.exploration import site_profile_clusters
from velotally.queries.inputs import SITE_HOURS_SQL


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_sites_are_assigned_to_nearest_centroid(spark, request, folder):
    folder = request.getfixturevalue(folder)
    weekday_sql = (
        f"SELECT *, hour(ts) AS hour FROM ({SITE_HOURS_SQL}) WHERE isodow(ts) <= 5"
    )
    hourly_means = (
        run_sql(weekday_sql, folder)
        .to_pandas()
        .pivot_table("volume", "site_id", "hour")
        .dropna()
    )
    clusters_pdf = (
        site_profile_clusters(spark, folder).toPandas().sort_values("site_id")
    )
    profiles = np.vstack(clusters_pdf["profile"])
    is_commuter = (clusters_pdf["site_type"] == "commuter").to_numpy()
    assert profiles == pytest.approx(
        hourly_means.div(hourly_means.sum(axis=1), axis=0).to_numpy()
    )

    commuter_distance, leisure_distance = (
        np.linalg.norm(profiles - profiles[mask].mean(axis=0), axis=1)
        for mask in (is_commuter, ~is_commuter)
    )
    assert np.array_equal(is_commuter, commuter_distance < leisure_distance)
    assert clusters_pdf["distance"].to_numpy() == pytest.approx(
        np.minimum(commuter_distance, leisure_distance)
    )
    rush_share = profiles[:, [7, 8, 9, 16, 17, 18]].sum(axis=1)
    assert clusters_pdf["rush_share"].to_numpy() == pytest.approx(rush_share)
    assert rush_share[is_commuter].mean() > rush_share[~is_commuter].mean()


@pytest.mark.parametrize(
    "levels, n_typed", [([], 0), ([0], 0), ([3], 1), ([1, 7, 10, 0], 3)]
)
def test_identical_normalized_profiles_form_one_cluster(spark, levels, n_typed):
    monday_hours = hourly_timestamps(date(2024, 1, 1))
    rows = [
        (site_id, ts, level * (ts.hour + 1))
        for site_id, level in enumerate(levels)
        for ts in monday_hours
    ]
    hourly_df = create_small_df(
        spark, rows, "site_id bigint, ts timestamp_ntz, volume bigint"
    )
    actual = collect_sorted_tuples(site_types(hourly_df), "site_type", "distance")
    assert actual == [("commuter", pytest.approx(0))] * n_typed
