"""Gradient-boosted tree model that finds leaves with bitmasks instead of tree traversal."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotally.ml.base import PersistableModel
from velotally.ml.trees.bins import Bins
from velotally.ml.trees.bundles import FeatureBundles
from velotally.session import ship_package

LEAF_SLOTS = 32

# Leaf lookups run in batches small enough to fit in the CPU cache.
_TREES_PER_LOOKUP = 64
_LEAVES_PER_LOOKUP = 1 << 16


def find_leaves(routes: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Return the leaf index for each tree and row.

    ``routes[tree, bin]`` is a bitmask of the leaves reachable by a row in that bin, so the bitwise
    AND over a row's bins has exactly one bit set (Lucchese et al., 2015).
    """
    masks_by_bin = np.ascontiguousarray(routes.T)
    leaves = np.empty((len(routes), len(codes)), dtype=np.uint8)
    batch_size = max(_LEAVES_PER_LOOKUP // max(len(routes), 1), 1)
    for start in range(0, len(codes), batch_size):
        first_column, *other_columns = codes[start : start + batch_size].T
        leaf_masks = masks_by_bin.take(first_column, axis=0)
        for column in other_columns:
            leaf_masks &= masks_by_bin.take(column, axis=0)
        leaf_masks -= 1
        leaves[:, start : start + batch_size] = np.bitwise_count(leaf_masks).T
    return leaves


@dataclass(frozen=True)
class TreeEnsemble:
    """Trees stored as ``routes`` bitmasks (see ``find_leaves``) and integer ``values[tree, leaf]``."""

    routes: np.ndarray
    values: np.ndarray

    def __len__(self) -> int:
        return len(self.routes)

    def __getitem__(self, rounds: slice) -> TreeEnsemble:
        return TreeEnsemble(self.routes[rounds], self.values[rounds])

    def leaves(
        self, codes: np.ndarray, bundles: FeatureBundles | None = None
    ) -> Iterator[np.ndarray]:
        """Yield the leaf index of every row, one tree at a time.

        ``codes`` holds bin indices, or bundle codes if ``bundles`` is given.
        """
        for start in range(0, len(self), _TREES_PER_LOOKUP):
            routes = self.routes[start : start + _TREES_PER_LOOKUP]
            yield from find_leaves(bundles.routes(routes) if bundles else routes, codes)

    def total(
        self, codes: np.ndarray, bundles: FeatureBundles | None = None
    ) -> np.ndarray:
        """Sum each row's leaf values across all trees."""
        totals = np.zeros(len(codes), np.int64)
        for values, leaves in zip(
            self.values, self.leaves(codes, bundles), strict=True
        ):
            # "wrap" is NumPy's cheapest bounds-checking mode.
            totals += values.take(leaves, mode="wrap")
        return totals


class BoostingModel(PersistableModel):
    """Predicts ``baseline`` plus the sum of the leaf values, both scaled by ``unit``.

    Rows with a missing feature get a null prediction unless ``allow_missing`` is set.
    """

    def __init__(
        self,
        bins: Bins,
        trees: TreeEnsemble,
        baseline: int,
        unit: float,
        allow_missing: bool,
    ):
        super().__init__()
        self.bins, self.trees = bins, trees
        self.baseline = baseline
        self.unit = unit
        self.allow_missing = allow_missing

    @property
    def n_rounds(self) -> int:
        return len(self.trees)

    def first_rounds(self, n: int) -> BoostingModel:
        trees = self.trees[:n]
        return BoostingModel(
            self.bins, trees, self.baseline, self.unit, self.allow_missing
        )

    def predict(self, codes: np.ndarray) -> np.ndarray:
        return (self.baseline + self.trees.total(codes)) * self.unit

    def _transform(self, dataset: DataFrame) -> DataFrame:
        ship_package(dataset.sparkSession)
        features = self.bins.features
        bc_model = dataset.sparkSession.sparkContext.broadcast(self)

        def predict(is_valid: pa.Array, *columns: pa.Array) -> pa.Array:
            predictions = bc_model.value.predict(bc_model.value.bins.encode(columns))
            return pa.array(predictions, mask=~is_valid.to_numpy(zero_copy_only=False))

        is_valid_expr = F.lit(True) if self.allow_missing else features.is_complete()
        prediction = F.arrow_udf(predict, "double")(is_valid_expr, *features.inputs)
        return dataset.withColumn("prediction", prediction)

    def state(self) -> dict[str, Any]:
        scalars = {
            name: getattr(self, name) for name in ("baseline", "unit", "allow_missing")
        }
        return {"bins": asdict(self.bins), **scalars}

    def arrays(self) -> dict[str, np.ndarray]:
        return asdict(self.trees)

    @classmethod
    def restore(
        cls, state: Mapping[str, Any], arrays: Mapping[str, np.ndarray]
    ) -> BoostingModel:
        return cls(
            **{**state, "bins": Bins.from_dict(state["bins"])},
            trees=TreeEnsemble(**arrays),
        )


def _count_shared_rounds(previous: BoostingModel, current: BoostingModel) -> int:
    """Return ``previous.n_rounds`` if ``current`` shares its bins and starts with its trees, else 0."""
    prefix = current.trees[: previous.n_rounds]
    pairs = (prefix.values, previous.trees.values), (
        prefix.routes,
        previous.trees.routes,
    )
    is_prefix = current.bins is previous.bins and all(
        np.array_equal(*pair) for pair in pairs
    )
    return previous.n_rounds if is_prefix else 0


def with_predictions(models: Sequence[BoostingModel], df: DataFrame) -> DataFrame:
    """Add a ``predictions`` array with one element per model. All models must use the same features.

    Consecutive models with the same bins reuse the binned features, and a model that extends the
    previous one evaluates only its additional trees.
    """
    ship_package(df.sparkSession)
    shared_rounds = [0, *(_count_shared_rounds(*pair) for pair in pairwise(models))]
    bc_models = df.sparkSession.sparkContext.broadcast(list(models))

    def predict(is_complete: pa.Array, *columns: pa.Array) -> pa.Array:
        scores = np.empty((len(is_complete), len(shared_rounds)))
        bins = None
        total = 0
        for model_scores, model, n_shared in zip(
            scores.T, bc_models.value, shared_rounds, strict=True
        ):
            if model.bins is not bins:
                bins = model.bins
                codes = model.bins.encode(columns)
            total = (total if n_shared else 0) + model.trees[n_shared:].total(codes)
            model_scores[:] = (model.baseline + total) * model.unit
        allows_missing = np.array([model.allow_missing for model in bc_models.value])
        is_valid = is_complete.to_numpy(zero_copy_only=False)[:, None] | allows_missing
        predictions = pa.array(scores.ravel(), mask=~is_valid.ravel())
        return pa.ListArray.from_arrays(
            np.arange(len(scores) + 1) * len(shared_rounds), predictions
        )

    features = models[0].bins.features
    predictions = F.arrow_udf(predict, "array<double>")(
        features.is_complete(), *features.inputs
    )
    return df.withColumn("predictions", predictions)
