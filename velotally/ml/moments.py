"""Means and co-moments of encoded features: sufficient statistics for scaling and ridge regression.

One aggregation computes them for any number of segments, and the moments of two datasets merge
exactly. Cross-validation, backtests and online updates therefore cost no more than one fit. One-hot
columns are never materialized: their statistics are derived by grouping on the categorical columns.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import asdict, dataclass
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velotally.ml.features import FeatureSet, slot_name

Categories = Mapping[str, list[str]]


def term_names(features: FeatureSet, categories: Categories) -> list[str]:
    """Return the encoded column names in order: numeric features, one-hot slots, then flags."""
    slots = (
        slot_name(name, value)
        for name in features.categorical
        for value in categories[name]
    )
    return [*features.numeric, *slots, *features.flags]


@dataclass(frozen=True)
class Moments:
    """Mean and scatter matrix (sums of centred products) of the unscaled terms, then the label."""

    features: FeatureSet
    categories: Categories
    n_rows: int
    mean: np.ndarray
    scatter: np.ndarray

    def __add__(self, other: Moments) -> Moments:
        """Merge the moments of two datasets (Chan, Golub and LeVeque, 1979)."""
        categories = {
            name: sorted({*values, *other.categories[name]})
            for name, values in self.categories.items()
        }
        mean, scatter = self._widened(categories)
        other_mean, other_scatter = other._widened(categories)
        n_rows = self.n_rows + other.n_rows
        weight = other.n_rows / n_rows
        delta = other_mean - mean
        between_scatter = self.n_rows * weight * np.outer(delta, delta)
        return Moments(
            self.features,
            categories,
            n_rows,
            mean + weight * delta,
            scatter + other_scatter + between_scatter,
        )

    def _widened(self, categories: Categories) -> tuple[np.ndarray, np.ndarray]:
        """Return the mean and scatter matrix, zero-padded for any additional one-hot slots."""
        term_to_index = {
            term: i for i, term in enumerate(term_names(self.features, categories))
        }
        indices = [
            *map(term_to_index.get, term_names(self.features, self.categories)),
            len(term_to_index),
        ]
        mean = np.zeros(len(term_to_index) + 1)
        scatter = np.zeros((len(term_to_index) + 1,) * 2)
        mean[indices], scatter[np.ix_(indices, indices)] = self.mean, self.scatter
        return mean, scatter

    def to_dict(self) -> dict[str, Any]:
        return {
            **asdict(self),
            "mean": self.mean.tolist(),
            "scatter": self.scatter.tolist(),
        }

    @classmethod
    def from_dict(cls, data: Mapping[str, Any]) -> Moments:
        return cls(
            FeatureSet.from_dict(data["features"]),
            data["categories"],
            data["n_rows"],
            np.array(data["mean"]),
            np.array(data["scatter"]),
        )


def validate_slot_count(n_slots: int, max_slots: int) -> None:
    if n_slots > max_slots:
        raise ValueError(
            f"{n_slots:,} category values are too many; max_slots is {max_slots:,}"
        )


def compute_moments(
    df: DataFrame, features: FeatureSet, max_slots: int
) -> Moments | None:
    """Compute the moments of all rows, or return ``None`` if the input is empty."""
    return dict(compute_moments_by_segment(df, features, F.lit(0), max_slots)).get(0)


def compute_moments_by_segment(
    df: DataFrame, features: FeatureSet, segment: Column, max_slots: int
) -> Iterator[tuple[Any, Moments]]:
    """Yield each non-empty segment with its moments, in ascending segment order.

    The data collected per segment is no larger than its moments, so ``max_slots`` bounds its size.
    """
    numeric_cols = [*features.numeric, features.label]
    # Shift each column by a value within its range to preserve precision in the sums of squares:
    # latitudes differ only in the third digit. The point of that range closest to zero is
    # independent of partitioning and outliers.
    origin_sql = ", ".join(
        f"least(greatest(0D, min(`{n}`)), max(`{n}`))" for n in numeric_cols
    )
    stats_df = df.agg(
        F.expr(f"array({origin_sql})"), *map(F.collect_set, features.categorical)
    )
    origin, *category_values = stats_df.first()
    validate_slot_count(sum(map(len, category_values)), max_slots)
    sums = _sums_per_pair(
        df, features, segment, dict(zip(numeric_cols, origin))
    ).toArrow()
    for value in sorted(pc.unique(sums["segment"]).to_pylist()):
        yield value, _moments_from_sums(
            sums.filter(pc.field("segment") == value), features, origin
        )


def _sums_per_pair(
    df: DataFrame, features: FeatureSet, segment: Column, origin: Mapping[str, float]
) -> DataFrame:
    """Count rows per segment and co-occurring pair of indicator terms (``one``, ``other``).

    The empty string denotes the constant term, which is 1 in every row. Only pairs that include it
    carry the ``sums`` of the numeric features and label, and only its pair with itself carries
    their ``products``.
    """
    offsets = [
        F.expr(f"`{name}` - {x!r}D AS d{i}")
        for i, (name, x) in enumerate(origin.items())
    ]
    sums = {f"s{i}": f"d{i}" for i in range(len(origin))}
    products = {
        f"p{i}_{j}": f"d{i} * d{j}" for i, j in zip(*np.triu_indices(len(origin)))
    }
    group_cols = [*features.categorical, *features.flags]
    active_terms = F.array(
        F.lit(""),
        *(F.concat(F.lit(slot_name(name, "")), name) for name in features.categorical),
        *(F.when(F.col(name), name) for name in features.flags),
    )

    def sum_if_constant_term(names: Iterable[str], term_col: str) -> Column:
        return F.expr(
            f"if({term_col} = '', array({', '.join(f'sum({n})' for n in names)}), NULL)"
        )

    return (
        df.select(segment.alias("segment"), *group_cols, *offsets)
        .groupBy("segment", *group_cols)
        .agg(
            F.count("*").alias("n_rows"),
            *(
                F.expr(f"sum({value}) AS {name}")
                for name, value in (sums | products).items()
            ),
        )
        .withColumn("ones", F.array_compact(active_terms))
        .selectExpr("*", "posexplode(ones) AS (place, one)")
        .selectExpr("*", "explode(slice(ones, place + 1, size(ones))) AS other")
        .groupBy("segment", "one", "other")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            sum_if_constant_term(sums, term_col="one").alias("sums"),
            sum_if_constant_term(products, term_col="other").alias("products"),
        )
    )


def _moments_from_sums(
    sums: pa.Table, features: FeatureSet, origin: list[float]
) -> Moments:
    (overall_stats,) = sums.filter(pc.field("other") == "").to_pylist()
    term_stats = sums.filter((pc.field("one") == "") & (pc.field("other") != ""))
    pair_stats = sums.filter(pc.field("one") != "")

    def get_category_values(name: str) -> list[str]:
        prefix = slot_name(name, "")
        observed_terms = term_stats["other"].to_pylist()
        return sorted(
            term.removeprefix(prefix)
            for term in observed_terms
            if term.startswith(prefix)
        )

    categories = {name: get_category_values(name) for name in features.categorical}
    terms = pa.array(term_names(features, categories))

    def get_term_indices(names: pa.ChunkedArray) -> np.ndarray:
        return pc.index_in(names, terms).to_numpy()

    numeric_idx = np.array([*range(len(features.numeric)), len(terms)])
    indicator_idx = get_term_indices(term_stats["other"])
    total = np.zeros(len(terms) + 1)
    upper = np.zeros((len(terms) + 1,) * 2)
    total[numeric_idx], total[indicator_idx] = (
        overall_stats["sums"],
        term_stats["n_rows"],
    )
    row_idx, col_idx = np.triu_indices(len(numeric_idx))
    upper[numeric_idx[row_idx], numeric_idx[col_idx]] = overall_stats["products"]
    sums_per_term = pc.list_flatten(term_stats["sums"]).to_numpy()
    upper[np.ix_(indicator_idx, numeric_idx)] = sums_per_term.reshape(
        -1, len(numeric_idx)
    )
    upper[
        get_term_indices(pair_stats["one"]), get_term_indices(pair_stats["other"])
    ] = pair_stats["n_rows"]

    n_rows = overall_stats["n_rows"]
    mean = total / n_rows
    sum_squares = upper.diagonal()
    scatter = upper + upper.T
    np.fill_diagonal(scatter, sum_squares)
    scatter -= np.outer(total, mean)
    # Zero the scatter of constant columns, because scaling would amplify their rounding error.
    is_constant = (
        scatter.diagonal() <= 4 * np.finfo(float).eps * min(n_rows, 10**7) * sum_squares
    )
    scatter[is_constant] = scatter[:, is_constant] = 0
    mean[numeric_idx] += origin
    return Moments(features, categories, n_rows, mean, scatter)
