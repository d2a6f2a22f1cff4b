import math
import random
import re
from datetime import date

import numpy as np
import pytest
from tests.support import run_sql, collect_sorted_tuples
from velotally.queries import anomalies
from velotally.queries.inputs import SITE_HOURS_SQL


def test_outlier_queries_are_consistent(spark, small_dir):
    flag_by_volume = dict(
        collect_sorted_tuples(
            anomalies.flag_outliers(spark, small_dir), "volume", "is_outlier"
        )
    )
    hourly_pdf = run_sql(SITE_HOURS_SQL, small_dir).to_pandas()
    hourly_pdf["flag"] = hourly_pdf["volume"].map(flag_by_volume)
    assert 0 < hourly_pdf["flag"].sum() <= len(hourly_pdf) / 100 + 1
    assert (
        anomalies.drop_outliers(spark, small_dir).count() == (~hourly_pdf["flag"]).sum()
    )
    assert collect_sorted_tuples(anomalies.outlier_summary(spark, small_dir)) == [
        (
            site_id,
            len(group),
            group.volume.sum(),
            group.flag.sum(),
            group.flag.mean(),
            group.volume[~group.flag].sum(),
        )
        for site_id, group in hourly_pdf.groupby("site_id")
    ]
