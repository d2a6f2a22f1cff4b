"""Feature set definitions and preparation of model input rows."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velotally.operators.cleaning import HOUR_KEY
from velotally.operators.enrichment import (
    CYCLICAL_COLUMNS,
    RUSH_HOUR_COLUMNS,
    with_day_calendar,
    with_hour_calendar,
)
from velotally.operators.rollups import DAY_KEY, obs_date
from velotally.sources.schemas import WEATHER_VARIABLES

SEED = 42
COORDINATES = ("lat", "lon")


@dataclass(frozen=True)
class FeatureSet:
    """Feature columns by type. ``keys`` identify a row and are not implicitly used as features."""

    numeric: tuple[str, ...]
    categorical: tuple[str, ...] = ()
    flags: tuple[str, ...] = ()
    keys: tuple[str, ...] = DAY_KEY
    label: str = "volume"

    @classmethod
    def from_dict(cls, data: Mapping) -> FeatureSet:
        return cls(
            **{k: v if isinstance(v, str) else tuple(v) for k, v in data.items()}
        )

    @property
    def inputs(self) -> tuple[str, ...]:
        return self.numeric + self.categorical + self.flags

    @property
    def columns(self) -> list[str]:
        return list(dict.fromkeys([*self.keys, *self.inputs, self.label]))

    def only(self, names: Collection[str]) -> FeatureSet:
        """Return a copy restricted to the features in ``names``."""
        groups = (self.numeric, self.categorical, self.flags)
        filtered_groups = (
            tuple(name for name in group if name in names) for group in groups
        )
        return FeatureSet(*filtered_groups, self.keys, self.label)

    def _usable(self) -> list[str]:
        """Return a validity predicate for each feature.

        Uses SQL strings because building Column expressions costs a JVM call per operation.
        """
        finite_checks = (
            f"coalesce(abs(`{name}`) < double('Infinity'), false)"
            for name in self.numeric
        )
        return [
            *finite_checks,
            *(f"`{name}` IS NOT NULL" for name in self.categorical + self.flags),
        ]

    def is_complete(self) -> Column:
        """Return a predicate that is true when no feature is null, NaN or infinite."""
        return F.expr(" AND ".join(self._usable()))

    def n_missing(self) -> Column:
        return F.expr(
            " + ".join(f"if({predicate}, 0, 1)" for predicate in self._usable())
        )


DAILY_FEATURES = FeatureSet(
    numeric=(*WEATHER_VARIABLES, *COORDINATES, *CYCLICAL_COLUMNS),
    categorical=("municipality", "period_label"),
    flags=("is_weekend", "is_holiday"),
)

HOURLY_FEATURES = FeatureSet(
    numeric=(*DAILY_FEATURES.numeric, "hour"),
    categorical=(*DAILY_FEATURES.categorical, "direction"),
    flags=(*DAILY_FEATURES.flags, *RUSH_HOUR_COLUMNS),
    keys=("obs_date", *HOUR_KEY),
)


def slot_name(feature: str, value: str) -> str:
    return f"{feature}={value}"


def select_complete_rows(df: DataFrame, features: FeatureSet) -> DataFrame:
    """Select the keys, features and label, dropping rows with a missing feature or label.

    No values are imputed.
    """
    is_valid = features.is_complete() & F.isnotnull(features.label)
    return df.where(is_valid).select(*features.columns)


def _with_derived_inputs(
    df: DataFrame,
    features: FeatureSet,
    derive_features: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Drop incomplete rows, then add the derived features.

    Features derived from a date cannot be missing, and validating them would compute them twice.
    """
    existing_features = features.only(df.columns)
    is_valid = (
        existing_features.is_complete()
        & F.isnotnull(features.label)
        & F.isnotnull("obs_date")
    )
    return derive_features(df.where(is_valid)).select(*features.columns)


def daily_model_rows(daily_df: DataFrame) -> DataFrame:
    """Build feature rows from a daily table, deriving calendar features unless already present."""
    if set(DAILY_FEATURES.inputs) <= set(daily_df.columns):
        return select_complete_rows(daily_df, DAILY_FEATURES)
    return _with_derived_inputs(
        daily_df, DAILY_FEATURES, partial(with_day_calendar, time="obs_date")
    )


def daily_rows_with_gaps(daily_df: DataFrame) -> DataFrame:
    """Build feature rows from all daily rows with a date and a label, allowing missing features."""
    labeled_df = daily_df.dropna(subset=["obs_date", DAILY_FEATURES.label])
    return with_day_calendar(labeled_df, "obs_date").select(*DAILY_FEATURES.columns)


def hourly_model_rows(hourly_df: DataFrame) -> DataFrame:
    """Build feature rows from an hourly table that has site and weather columns."""
    return _with_derived_inputs(
        hourly_df.select("*", obs_date()), HOURLY_FEATURES, with_hour_calendar
    )
