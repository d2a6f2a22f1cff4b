"""Time-based splits, so that no model is evaluated on dates earlier than its training data.

Split boundaries are computed from row counts per date and applied as filter predicates. The full
dataset is never sorted or shuffled.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date, timedelta
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velotally.operators.ordering import with_row_position, site_order
from velotally.sources.tables import Tables
from velotally.storage import scratch_scope

TRAIN_FRACTION = 0.8
N_FOLDS = 5


class DateOffsets:
    """The offset of each date's first row when the dataset is ordered by date."""

    def __init__(self, rows: DataFrame):
        counts = sorted(rows.groupBy("obs_date").count().collect())
        self.dates = [day for day, _ in counts]
        self.starts = [0, *accumulate(count for _, count in counts)]
        self.n_rows = self.starts[-1]

    def date_at(self, position: int) -> date:
        return self.dates[bisect_right(self.starts, position) - 1]

    def rows_before(self, day: date) -> int:
        return self.starts[bisect_left(self.dates, day)]

    def quantile(self, probability: float) -> date:
        """Return the interpolated quantile of the rows' dates, floored to a day."""
        position = Fraction(str(probability)) * (self.n_rows - 1)
        lower = self.date_at(math.floor(position))
        upper = self.date_at(math.ceil(position))
        return lower + timedelta(days=math.floor((upper - lower).days * (position % 1)))


@dataclass(frozen=True)
class Split:
    """A train/test split: rows before the cutoff are the training set, the rest the test set."""

    rows: DataFrame
    cutoff: date
    n_train: int
    n_test: int

    @property
    def is_train(self) -> Column:
        return F.col("obs_date") < F.lit(self.cutoff)

    @property
    def train(self) -> DataFrame:
        return self.rows.where(self.is_train)

    @property
    def test(self) -> DataFrame:
        return self.rows.where(~self.is_train)

    def stored(self, target: Tables) -> Split:
        """Write the ``train`` and ``test`` tables and return a split backed by them."""
        train_df = target.write("train", self.train)
        test_df = target.write("test", self.test)
        return replace(self, rows=train_df.unionByName(test_df))

    def summary(self) -> DataFrame:
        split_label = F.when(self.is_train, "train").otherwise("test").alias("side")
        return self.rows.groupBy(split_label).agg(
            F.lit(self.cutoff).alias("cutoff_date"),
            F.count("*").alias("n_rows"),
            F.min("obs_date").alias("first_date"),
            F.max("obs_date").alias("last_date"),
            F.sum("volume").alias("total_volume"),
        )


def temporal_split(
    rows: DataFrame, train_fraction: float = TRAIN_FRACTION, cutoff: date | None = None
) -> Split:
    """Split at a given date or at a quantile of the rows' dates. Raise if either set is empty."""
    offsets = DateOffsets(rows)
    if not offsets.n_rows:
        raise ValueError(
            "The training and test sides are empty: there are no complete rows"
        )
    cutoff = cutoff or offsets.quantile(train_fraction)
    n_train = offsets.rows_before(cutoff)
    if n_train in (0, offsets.n_rows):
        raise ValueError(
            f"The {'test' if n_train else 'training'} side is empty at {cutoff}"
        )
    return Split(rows, cutoff, n_train, offsets.n_rows - n_train)


def chronological_order() -> list[Column]:
    return [F.col("obs_date"), site_order()]


def chronological_index(rows: DataFrame) -> DataFrame:
    """Add a zero-based ``row_index``, ordered by date and then site."""
    indexed_df = with_row_position(rows, chronological_order())
    return indexed_df.select(*rows.columns, F.col("position").alias("row_index"))


@dataclass(frozen=True)
class Folds:
    """Cross-validation folds over consecutive segments of rows.

    Each predicate in ``cuts`` is true for the rows at or after one segment boundary.
    Fold ``i`` trains on segments 0 to ``i`` and is validated on segment ``i + 1``.
    """

    rows: DataFrame
    cuts: Sequence[Column]

    @property
    def n_folds(self) -> int:
        return len(self.cuts)

    def segmented(self) -> DataFrame:
        """Return the rows with a ``segment`` index column."""
        return self.rows.withColumn(
            "segment", sum(predicate.cast("int") for predicate in self.cuts)
        )

    def training(self, fold: int) -> DataFrame:
        return self.rows.where(~self.cuts[fold])

    def validation(self, fold: int) -> DataFrame:
        fold_df = self.rows if fold + 1 == self.n_folds else self.training(fold + 1)
        return fold_df.where(self.cuts[fold])

    def summary(self) -> DataFrame:
        segment_stats_df = (
            self.segmented()
            .groupBy("segment")
            .agg(
                F.count("*").alias("n_rows"),
                F.min("obs_date").alias("first_date"),
                F.max("obs_date").alias("last_date"),
                F.sum("volume").alias("volume"),
            )
        )
        fold_indices = F.sequence(
            F.greatest(F.col("segment") - 1, F.lit(0)), F.lit(self.n_folds - 1)
        )

        def train_col(name: str) -> Column:
            return F.when(F.col("segment") <= F.col("fold"), F.col(name))

        def validation_col(name: str) -> Column:
            return F.when(F.col("segment") > F.col("fold"), F.col(name))

        return (
            segment_stats_df.withColumn("fold", F.explode(fold_indices))
            .groupBy("fold")
            .agg(
                F.sum(train_col("n_rows")).alias("n_train"),
                F.sum(validation_col("n_rows")).alias("n_valid"),
                F.max(train_col("last_date")).alias("train_last_date"),
                F.min(validation_col("first_date")).alias("valid_first_date"),
                F.max(validation_col("last_date")).alias("valid_last_date"),
                F.sum(train_col("volume")).alias("train_volume"),
                F.sum(validation_col("volume")).alias("valid_volume"),
            )
        )


def time_series_folds(
    rows: DataFrame, n_folds: int = N_FOLDS, by_date: bool = False
) -> Folds:
    """Build expanding-window folds with equal-sized validation sets, ending at the last row.

    A boundary may fall within a date. ``by_date`` moves it back to the start of that date.
    """
    offsets = DateOffsets(rows)
    validation_size = offsets.n_rows // (n_folds + 1)
    if not validation_size:
        raise ValueError(f"{offsets.n_rows} rows are too few for {n_folds} folds")
    starts = range(
        offsets.n_rows - n_folds * validation_size, offsets.n_rows, validation_size
    )
    boundary_dates = [offsets.date_at(start) for start in starts]
    if not by_date:
        boundaries = [
            (day, start - offsets.rows_before(day))
            for day, start in zip(boundary_dates, starts)
        ]
        boundary_sites = _get_sites_at_positions(rows, boundaries)
    elif len({offsets.dates[0], *boundary_dates}) > n_folds:
        boundary_sites = [""] * n_folds
    else:
        raise ValueError(
            f"The rows lie on too few dates for {n_folds} folds of whole dates"
        )

    def is_at_or_after(boundary_date: date, boundary_site: str) -> Column:
        day, site = chronological_order()
        return (day >= boundary_date) & (
            (day > boundary_date) | (site >= boundary_site)
        )

    return Folds(rows, list(map(is_at_or_after, boundary_dates, boundary_sites)))


def _get_sites_at_positions(
    rows: DataFrame, boundaries: list[tuple[date, int]]
) -> list[str]:
    """Return the site at each given position within a date, sorting only those dates' rows."""
    boundary_df = rows.where(F.col("obs_date").isin([day for day, _ in boundaries]))
    keys_df = boundary_df.select("obs_date", site_order().alias("site"))
    with scratch_scope(rows.sparkSession):
        indexed_df = with_row_position(keys_df, ["site"], ["obs_date"])
        matched_rows = indexed_df.where(
            F.col("position").isin([position for _, position in boundaries])
        ).collect()
    sites = {(row.obs_date, row.position): row.site for row in matched_rows}
    return [sites[boundary] for boundary in boundaries]
