from datetime import date, timedelta

import pytest

from tests.support import collect_sorted_tuples
from velotally.frames import create_small_df
from velotally.ml.splits import temporal_split, time_series_folds


def days(spark, offsets):
    """Create one row per day offset from 2024-01-01, using the row index as site_id and volume."""
    rows = [
        (date(2024, 1, 1) + timedelta(offset), n, n) for n, offset in enumerate(offsets)
    ]
    return create_small_df(spark, rows, "obs_date date, site_id bigint, volume bigint")


def test_explicit_cutoff_preserves_all_rows(spark):
    split = temporal_split(days(spark, range(10)), cutoff=date(2024, 1, 6))
    assert collect_sorted_tuples(split.train, "volume") == [(n,) for n in range(5)]
    assert collect_sorted_tuples(split.test, "volume") == [(n,) for n in range(5, 10)]
    assert (split.n_train, split.n_test) == (5, 5)


@pytest.mark.parametrize(
    "offsets, cutoff",
    [
        (range(10), 7),
        ([0, 1, 1, 1, 1, 1, 1, 1, 1, 9], 1),
        ([0, 10], 8),
        ([0, 0, 0, 5], 2),
    ],
)
def test_default_cutoff_is_floored_quantile_of_row_dates(spark, offsets, cutoff):
    assert temporal_split(days(spark, offsets)).cutoff == date(2024, 1, 1) + timedelta(
        cutoff
    )


@pytest.mark.parametrize(
    "offsets, cutoff", [([], None), ([3] * 5, None), ([1, 2], date(2030, 1, 1))]
)
def test_split_rejects_empty_train_or_test_set(spark, offsets, cutoff):
    with pytest.raises(ValueError, match="empty"):
        temporal_split(days(spark, offsets), cutoff=cutoff)


def test_first_training_fold_includes_remainder_rows(spark):
    summary_df = time_series_folds(days(spark, range(20))).summary()
    assert collect_sorted_tuples(summary_df, "n_train", "n_valid") == [
        (n, 3) for n in (5, 8, 11, 14, 17)
    ]


def test_folds_break_date_ties_by_lexicographic_site_id(spark):
    folds = time_series_folds(days(spark, [0] * 12), n_folds=2)
    assert collect_sorted_tuples(folds.training(0), "site_id") == [
        (0,),
        (1,),
        (10,),
        (11,),
    ]
    assert collect_sorted_tuples(folds.validation(1), "site_id") == [
        (6,),
        (7,),
        (8,),
        (9,),
    ]


def test_folds_by_date_have_disjoint_train_and_validation_dates(spark):
    folds = time_series_folds(days(spark, [n // 4 for n in range(42)]), by_date=True)
    summary = folds.summary().collect()
    assert len(summary) == 5 and all(
        f.train_last_date < f.valid_first_date for f in summary
    )


@pytest.mark.parametrize(
    "offsets, by_date", [(range(5), False), ([0] * 9 + [1] * 9, True)]
)
def test_folds_reject_too_few_rows_or_dates(spark, offsets, by_date):
    with pytest.raises(ValueError, match="too few"):
        time_series_folds(days(spark, offsets), by_date=by_date)
