"""Ridge regression, solved in closed form from moments and scored as a Spark SQL expression."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from itertools import accumulate
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotally.frames import create_small_df
from velotally.functions.times import month_start
from velotally.functions.values import collection_literal
from velotally.ml.base import Regressor, PersistableModel
from velotally.ml.encoding import Encoding
from velotally.ml.features import FeatureSet, slot_name
from velotally.ml.metrics import residuals, mean_absolute_error, root_mean_squared_error
from velotally.ml.moments import (
    Moments,
    compute_moments_by_segment,
    validate_slot_count,
)


class Formula(NamedTuple):
    """A linear model on the raw features, with scaling absorbed into the coefficients.

    Holds a slope for each numeric feature and flag, and an effect for each categorical value.
    """

    offset: float
    slopes: list[float]
    effects: list[dict[str, float]]


_FORMULA_TYPE = (
    "struct<offset: double, slopes: array<double>, effects: array<map<string, double>>>"
)


def _apply_formula(rows: DataFrame, features: FeatureSet) -> DataFrame:
    """Compute ``prediction`` from each row's ``_formula``, then drop the formula column."""
    slopes = (
        f"_formula.slopes[{index}] * double(`{name}`)"
        for index, name in enumerate(features.numeric + features.flags)
    )
    effects = (
        f"coalesce(try_element_at(_formula.effects[{index}], `{name}`), 0D)"
        for index, name in enumerate(features.categorical)
    )
    prediction = F.expr(" + ".join(["_formula.offset", *slopes, *effects]))
    return rows.withColumn("prediction", prediction).drop("_formula")


class RidgeModel(PersistableModel):
    """A fitted ridge regression model.

    ``weights`` maps each encoded term to its coefficient. Unseen categories contribute zero.
    """

    def __init__(
        self, encoding: Encoding, weights: Mapping[str, float], intercept: float
    ):
        super().__init__()
        self.encoding = encoding
        self.weights = dict(weights)
        self.intercept = intercept

    def coefficients(self, spark: SparkSession) -> DataFrame:
        terms = {**self.weights, "intercept": self.intercept}
        return create_small_df(spark, terms.items(), "term string, coefficient double")

    def term_importances(self) -> dict[str, float]:
        return {term: abs(weight) for term, weight in self.weights.items()}

    def formula(self) -> Formula:
        encoding = self.encoding
        features = self.encoding.features
        slopes = [
            self.weights[n] / scale
            for n, scale in zip(features.numeric, encoding.scales)
        ]
        effects = [
            {
                value: self.weights[slot_name(name, value)]
                for value in encoding.categories[name]
            }
            for name in features.categorical
        ]
        offset = self.intercept - float(np.dot(slopes, encoding.means))
        return Formula(
            offset, slopes + [self.weights[name] for name in features.flags], effects
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        formula = collection_literal(self.formula()._asdict(), _FORMULA_TYPE)
        return _apply_formula(
            dataset.withColumn("_formula", formula), self.encoding.features
        )

    def state(self) -> dict[str, Any]:
        return {
            "encoding": asdict(self.encoding),
            "weights": self.weights,
            "intercept": self.intercept,
        }

    @classmethod
    def restore(
        cls, state: Mapping[str, Any], arrays: Mapping[str, np.ndarray]
    ) -> RidgeModel:
        return cls(
            Encoding.from_dict(state["encoding"]), state["weights"], state["intercept"]
        )


@dataclass(frozen=True)
class Ridge(Regressor):
    """Minimises the sum of squared errors plus an L2 penalty of strength ``alpha``.

    The normal equations grow quadratically with the number of category values, so inputs with more
    than ``max_slots`` values are rejected.
    """

    alpha: float = 1.0
    max_slots: int = field(default=4096, repr=False)

    def __post_init__(self):
        if self.alpha <= 0:
            raise ValueError(
                "alpha must be positive, as the one-hot slots are collinear"
            )

    def solve(self, moments: Moments) -> RidgeModel:
        validate_slot_count(sum(map(len, moments.categories.values())), self.max_slots)
        encoding = Encoding.from_moments(moments)
        n_numeric = len(encoding.scales)
        n_terms = len(encoding.terms)
        scales = np.r_[encoding.scales, np.ones(n_terms - n_numeric)]
        gram_matrix = moments.scatter[:-1, :-1] / np.outer(scales, scales)
        weights = np.linalg.solve(
            gram_matrix + self.alpha * np.eye(n_terms),
            moments.scatter[:-1, -1] / scales,
        )
        intercept = moments.mean[-1] - weights[n_numeric:] @ moments.mean[n_numeric:-1]
        return RidgeModel(
            encoding, dict(zip(encoding.terms, weights.tolist())), float(intercept)
        )

    @classmethod
    def fit_folds(
        cls, candidates: Sequence[Ridge], rows: DataFrame, n_folds: int
    ) -> list[list[RidgeModel]]:
        first = candidates[0]
        segment_moments = dict(
            compute_moments_by_segment(
                rows, first.features, F.col("segment"), first.max_slots
            )
        )
        if not segment_moments.keys() >= set(range(n_folds)):
            raise ValueError("There are no training rows")
        fold_moments = accumulate(segment_moments[fold] for fold in range(n_folds))
        return [
            [ridge.solve(moments) for ridge in candidates] for moments in fold_moments
        ]


def monthly_backtest(rows: DataFrame, ridge: Ridge | None = None) -> DataFrame:
    """Compute each month's error metrics using a model fitted on all earlier dates.

    Regardless of the number of months, one aggregation computes the monthly moments and one more
    pass joins each row to its month's formula.
    """
    ridge = ridge or Ridge()
    features = ridge.features
    month = month_start("obs_date")
    formulas, train_moments = [], None
    for start, moments in compute_moments_by_segment(
        rows, features, month, ridge.max_slots
    ):
        if train_moments:
            formulas.append(
                (
                    start,
                    train_moments.n_rows,
                    ridge.solve(train_moments).formula()._asdict(),
                )
            )
        train_moments = train_moments + moments if train_moments else moments
    schema = f"month_start date, n_train bigint, _formula {_FORMULA_TYPE}"
    error = residuals(features.label)
    return (
        rows.withColumn("month_start", month)
        .join(create_small_df(rows.sparkSession, formulas, schema), "month_start")
        .transform(_apply_formula, features)
        .groupBy("month_start", "n_train")
        .agg(
            F.count("*").alias("n_test"),
            F.avg(error).alias("mean_error"),
            mean_absolute_error(error).alias("mae"),
            root_mean_squared_error(error).alias("rmse"),
        )
    )
