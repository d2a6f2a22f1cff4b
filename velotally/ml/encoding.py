"""Encode features as z-scores, one-hot vectors and binary flags."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Any

import numpy as np
from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velotally.functions.values import collection_literal
from velotally.ml.base import Regressor, PersistableModel
from velotally.ml.features import DAILY_FEATURES, FeatureSet
from velotally.ml.moments import Categories, Moments, term_names

# A standard deviation below this fraction of a feature's magnitude is floating-point noise, such as
# the difference between the computed sines of 30 and 150 degrees.
_CONSTANT_TOLERANCE = 1e-10


def _scales(means: np.ndarray, stddevs: np.ndarray) -> list[float]:
    """Return scale factors. Features that are constant in training get 1 and are only centred."""
    return np.where(
        stddevs > _CONSTANT_TOLERANCE * np.maximum(np.abs(means), 1), stddevs, 1.0
    ).tolist()


@dataclass(frozen=True)
class Encoding:
    """Means, population standard deviations and sorted categories of the training data."""

    features: FeatureSet
    means: list[float]
    scales: list[float]
    categories: Categories

    @classmethod
    def fit(cls, df: DataFrame, features: FeatureSet = DAILY_FEATURES) -> Encoding:
        n_rows, means, stddevs, *category_values = df.agg(
            F.count("*"),
            F.array(*map(F.avg, features.numeric)),
            F.array(*map(F.stddev_pop, features.numeric)),
            *map(F.collect_set, features.categorical),
        ).first()
        if not n_rows:
            raise ValueError("There are no training rows")
        categories = dict(
            zip(features.categorical, map(sorted, category_values), strict=True)
        )
        return cls(
            features, means, _scales(np.array(means), np.array(stddevs)), categories
        )

    @classmethod
    def from_moments(cls, moments: Moments) -> Encoding:
        numeric_slice = slice(len(moments.features.numeric))
        means = moments.mean[numeric_slice]
        stddevs = np.sqrt(moments.scatter.diagonal()[numeric_slice] / moments.n_rows)
        return cls(
            moments.features,
            means.tolist(),
            _scales(means, stddevs),
            moments.categories,
        )

    def unscaled(self) -> Encoding:
        """Return a copy that skips standardization, which tree models do not need."""
        return replace(
            self, means=[0.0] * len(self.means), scales=[1.0] * len(self.scales)
        )

    @classmethod
    def from_dict(cls, data: Mapping[str, Any]) -> Encoding:
        return cls(**{**data, "features": FeatureSet.from_dict(data["features"])})

    @property
    def terms(self) -> list[str]:
        return term_names(self.features, self.categories)

    def z_scores(self) -> Column:
        means, scales = (
            collection_literal(values, "array<double>")
            for values in (self.means, self.scales)
        )
        numeric_values = F.array(*self.features.numeric).cast("array<double>")
        return F.transform(
            numeric_values, lambda value, index: (value - means[index]) / scales[index]
        )

    def one_hot(self, name: str) -> Column:
        """One-hot encode a column. Categories not seen in training encode as all zeros."""
        categories = self.categories[name]
        position = F.array_position(
            collection_literal(categories, "array<string>"), F.col(name)
        ).cast("int")
        # Slice the vector from a zero-padded 1. Position 0 (not found) starts just after the 1.
        zeros = [0.0] * len(categories)
        template = collection_literal([*zeros, 1.0, *zeros], "array<double>")
        return F.slice(
            template,
            len(categories) + 2 - F.coalesce(position, F.lit(0)),
            len(categories),
        )

    def encoded(self) -> Column:
        """Return the encoded features as an array of doubles, in ``terms`` order."""
        flags = F.array(*self.features.flags).cast("array<double>")
        return F.concat(
            self.z_scores(), *map(self.one_hot, self.features.categorical), flags
        )


class Encoder(PersistableModel):
    """A pipeline stage that adds the ``features`` vector which MLlib estimators expect."""

    def __init__(self, encoding: Encoding):
        super().__init__()
        self.encoding = encoding

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn("features", array_to_vector(self.encoding.encoded()))

    def state(self) -> dict[str, Any]:
        return asdict(self.encoding)

    @classmethod
    def restore(
        cls, state: Mapping[str, Any], arrays: Mapping[str, np.ndarray]
    ) -> Encoder:
        return cls(Encoding.from_dict(state))


@dataclass(frozen=True)
class MLlibRegressor(Regressor):
    """Adapts any MLlib regressor to the ``Regressor`` interface, using the shared encoding."""

    estimator: Estimator

    @classmethod
    def fit_folds(
        cls, candidates: Sequence[MLlibRegressor], df: DataFrame, n_folds: int
    ) -> list[list[Transformer]]:
        features = candidates[0].features
        models = []
        for fold in range(n_folds):
            train_df = df.where(F.col("segment") <= fold)
            encoder = Encoder(Encoding.fit(train_df, features))
            encoded_df = encoder.transform(train_df).withColumn(
                "label", F.col(features.label)
            )
            models.append(
                [
                    PipelineModel([encoder, c.estimator.fit(encoded_df)])
                    for c in candidates
                ]
            )
        return models

    def settings(self) -> dict[str, Any]:
        explicit_params = filter(self.estimator.isSet, self.estimator.params)
        return {
            param.name: self.estimator.getOrDefault(param) for param in explicit_params
        }
