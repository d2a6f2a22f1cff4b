"""Base classes and persistence helpers shared by all model families.

A fitted model is a ``pyspark.ml`` transformer that adds ``prediction`` to raw feature rows, so the
models in this package are interchangeable with MLlib pipelines.
"""

from __future__ import annotations

import io
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, fields, replace
from itertools import product
from typing import Any, Self

import numpy as np
from pyspark.ml import Transformer
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotally import storage
from velotally.ml.features import DAILY_FEATURES, FeatureSet

_ARRAYS_FILE = "arrays.npz"


@dataclass(frozen=True)
class Regressor(ABC):
    """A hyperparameter configuration for a model family.

    Training data must have no missing values; see ``select_complete_rows``.
    """

    features: FeatureSet = field(default=DAILY_FEATURES, kw_only=True, repr=False)

    @classmethod
    @abstractmethod
    def fit_folds(
        cls, candidates: Sequence[Self], df: DataFrame, n_folds: int
    ) -> list[list[Transformer]]:
        """Fit every candidate for each fold ``i``, using only rows with ``segment <= i``.

        Fitting them together lets an implementation share passes over the data.
        """

    @classmethod
    def fit_all(cls, candidates: Sequence[Self], df: DataFrame) -> list[Transformer]:
        return cls.fit_folds(candidates, df.withColumn("segment", F.lit(0)), 1)[0]

    @classmethod
    def predict_all(cls, models: Sequence[Transformer], df: DataFrame) -> DataFrame:
        """Add a ``predictions`` array with one element for each given model of this family."""
        prediction_cols = [f"_prediction_{index}" for index in range(len(models))]
        for name, model in zip(prediction_cols, models):
            df = (
                model.transform(df)
                .withColumnRenamed("prediction", name)
                .drop("features")
            )
        return df.withColumn("predictions", F.array(*prediction_cols)).drop(
            *prediction_cols
        )

    def fit(self, df: DataFrame) -> Transformer:
        return self.fit_all([self], df)[0]

    def grid(self, **param_grid: Sequence) -> list[Self]:
        """Return a copy for each parameter combination, with the last parameter varying fastest."""
        combinations = product(*param_grid.values())
        return [
            replace(self, **dict(zip(param_grid, values))) for values in combinations
        ]

    def settings(self) -> dict[str, Any]:
        return {f.name: getattr(self, f.name) for f in fields(self) if f.repr}


class PersistableModel(Transformer, MLReadable, MLWritable):
    """A transformer saved as JSON and NumPy arrays, standalone or in a ``PipelineModel``."""

    @abstractmethod
    def state(self) -> dict[str, Any]:
        """Return the model state, excluding arrays, as JSON-serializable values."""

    def arrays(self) -> dict[str, np.ndarray]:
        return {}

    @classmethod
    @abstractmethod
    def restore(
        cls, state: Mapping[str, Any], arrays: Mapping[str, np.ndarray]
    ) -> Self:
        """Rebuild a model from the output of ``state`` and ``arrays``."""

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader(cls)


class _ModelWriter(MLWriter):
    def __init__(self, model: PersistableModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        spark = self.sparkSession
        DefaultParamsWriter.saveMetadata(
            self.model, path, spark, {"state": self.model.state()}
        )
        buffer = io.BytesIO()
        np.savez_compressed(buffer, **self.model.arrays())
        storage.write_bytes(spark, f"{path}/{_ARRAYS_FILE}", buffer.getvalue())


class _ModelReader(MLReader):
    def __init__(self, model_class: type[PersistableModel]):
        super().__init__()
        self.model_class = model_class

    def load(self, path: str) -> PersistableModel:
        spark = self.sparkSession
        state = DefaultParamsReader.loadMetadata(path, spark)["state"]
        with np.load(
            io.BytesIO(storage.read_bytes(spark, f"{path}/{_ARRAYS_FILE}"))
        ) as arrays:
            return self.model_class.restore(state, dict(arrays))


def save_model(model: Transformer, path: str) -> None:
    """Save a model with its feature encoding, overwriting any existing model at ``path``."""
    model.write().overwrite().save(path)


def load_model(spark: SparkSession, path: str) -> Transformer:
    """Load a saved model of any family, including MLlib pipelines."""
    return DefaultParamsReader.loadParamsInstance(path, spark)
