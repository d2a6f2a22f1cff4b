"""Feature binning for tree models.

All features share one range of bin indices, so a single bin identifies a split. For a numeric
feature or flag, that bin and the feature's lower bins go left. For a categorical feature, only that
bin goes left, which is equivalent to splitting on a one-hot slot. Splits are invariant to scaling.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotally.functions.values import is_finite
from velotally.ml.features import FeatureSet
from velotally.ml.moments import Categories
from velotally.operators.ordering import with_row_position
from velotally.storage import scratch_scope

MAX_BINS = 255

_ZONES_PER_NUMERIC_FEATURE = 3


@dataclass(frozen=True)
class Bins:
    """Bin definitions: ``edges`` for numeric features, and one bin per categorical value.

    Each feature has an extra, final bin for missing and unseen values. A numeric feature uses it
    only if it had missing values in training (``with_gaps``); otherwise they map to its middle bin.
    """

    features: FeatureSet
    edges: Mapping[str, list[float]]
    categories: Categories
    with_gaps: Sequence[str] = ()

    @classmethod
    def from_dict(cls, data: Mapping[str, Any]) -> Bins:
        return cls(**{**data, "features": FeatureSet.from_dict(data["features"])})

    @cached_property
    def starts(self) -> np.ndarray:
        """The first bin index of each feature, followed by the total number of bins."""
        bin_counts = [
            *(len(self.edges[name]) + 2 for name in self.features.numeric),
            *(len(self.categories[name]) + 1 for name in self.features.categorical),
            *(3 for _ in self.features.flags),
        ]
        return np.cumsum([0, *bin_counts])

    @cached_property
    def size(self) -> int:
        return int(self.starts[-1])

    @cached_property
    def input_of(self) -> np.ndarray:
        return np.arange(len(self.features.inputs), dtype=np.int32).repeat(
            np.diff(self.starts)
        )

    @cached_property
    def lowest_left(self) -> np.ndarray:
        """A split at bin ``b`` sends the bins from ``lowest_left[b]`` through ``b`` to the left."""
        is_categorical = np.isin(self.features.inputs, self.features.categorical)[
            self.input_of
        ]
        return np.where(is_categorical, range(self.size), self.starts[self.input_of])

    @cached_property
    def zone_of(self) -> np.ndarray:
        """The zone of each bin. Splits in the same zone partition the rows similarly."""
        offsets = np.arange(self.size) - self.lowest_left
        bin_counts = np.diff(self.starts)[self.input_of]
        return self.lowest_left + np.minimum(
            offsets, offsets * _ZONES_PER_NUMERIC_FEATURE // bin_counts
        )

    def of(self, name: str, column: pa.Array) -> np.ndarray:
        """Return the bin index for each value of one feature."""
        if name in self.categories:
            known_values = self.categories[name]
            bin_indices = pc.index_in(
                column, pa.array(known_values, column.type)
            ).fill_null(len(known_values))
        else:
            edges = self.edges.get(name, [0.5])
            values = pc.cast(column, pa.float32(), safe=False).to_numpy(
                zero_copy_only=False
            )
            missing_bin = len(edges) + 1 if name in self.with_gaps else len(edges) // 2
            bin_indices = np.where(
                np.isfinite(values), np.searchsorted(edges, values), missing_bin
            )
        return (
            np.asarray(bin_indices) + self.starts[self.features.inputs.index(name)]
        ).astype(np.int32)

    def encode(self, columns: Sequence[pa.Array]) -> np.ndarray:
        """Return bin indices by row and feature. Columns must be in ``features.inputs`` order."""
        named_columns = zip(self.features.inputs, columns, strict=True)
        return np.array([self.of(name, column) for name, column in named_columns]).T


def fit_bins(
    df: DataFrame, features: FeatureSet, n_folds: int, max_bins: int
) -> list[Bins]:
    """Fit up to ``max_bins`` roughly equal-frequency bins per numeric feature for each fold.

    Edges are computed from exact ranks over the rows with ``segment <= fold``, so they do not depend
    on partitioning. Values are compared in single precision, which merges those that differ only by
    rounding error.
    """
    names = features.numeric + features.flags
    values = F.array(*(F.col(name).cast("float") for name in names))
    counts_df = (
        df.select("segment", F.posexplode(values).alias("input", "value"))
        .groupBy(
            "segment",
            "input",
            F.when(is_finite("value"), F.col("value")).alias("value"),
        )
        .count()
        .withColumn("fold", F.explode(F.sequence("segment", F.lit(n_folds - 1))))
        .groupBy("fold", "input", F.isnull("value").alias("is_gap"), "value")
        .agg(F.sum("count").alias("n_rows"))
    )
    group_cols = ["fold", "input", "is_gap"]
    midrank_fraction = (F.col("position") + F.col("n_rows") / 2) / F.col("group_size")
    with scratch_scope(df.sparkSession):
        ranges = (
            with_row_position(counts_df, ["value"], group_cols, weight="n_rows")
            .groupBy(*group_cols, F.floor(midrank_fraction * max_bins))
            .agg(F.array(F.min("value"), F.max("value")).alias("range"))
            .groupBy(*group_cols)
            .agg(F.sort_array(F.collect_list("range")).alias("ranges"))
            .collect()
        )
    edges = [{name: [] for name in features.numeric} for _ in range(n_folds)]
    features_with_missing = [[] for _ in range(n_folds)]
    for fold, index, is_missing, bin_ranges in sorted(ranges):
        if is_missing:
            features_with_missing[fold].append(names[index])
        elif names[index] in features.numeric:
            edges[fold][names[index]] = [
                (left_max + right_min) / 2
                for (_, left_max), (right_min, _) in pairwise(bin_ranges)
            ]

    first_seen = {
        name: sorted(
            df.where(F.isnotnull(name)).groupBy(name).agg(F.min("segment")).collect()
        )
        for name in features.categorical
    }

    def get_categories(fold: int) -> Categories:
        return {
            name: [value for value, segment in pairs if segment <= fold]
            for name, pairs in first_seen.items()
        }

    return [
        Bins(features, edges[f], get_categories(f), features_with_missing[f])
        for f in range(n_folds)
    ]
