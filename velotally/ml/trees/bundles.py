"""Feature bundling: encode features with low joint cardinality in a block of rows as one code.

Each row then needs a single lookup or addition for all features in a bundle, such as flags or
features derived from the same hour or location. Bundles are built separately for each block and do
not change any sums.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from velotally.ml.trees.bins import Bins

# Cost per table entry of converting per-code sums to per-bin sums, as an equivalent number of rows.
_ROWS_PER_ENTRY = 12


class _FeatureBundle(NamedTuple):
    """One bundle. ``width`` counts all possible bin combinations; ``table`` holds those observed."""

    width: int
    table: np.ndarray
    codes: np.ndarray

    def joined(
        self, bin_offsets: np.ndarray, first_bin: int, width: int
    ) -> _FeatureBundle:
        pair_ids = self.codes * width + bin_offsets
        is_observed = np.zeros(self.table.shape[1] * width, bool)
        is_observed[pair_ids] = True
        (observed,) = is_observed.nonzero()
        code_lookup = np.empty(len(is_observed), np.intp)
        code_lookup[observed] = np.arange(len(observed))
        table = np.vstack(
            [self.table.take(observed // width, axis=1), first_bin + observed % width]
        )
        return _FeatureBundle(self.width * width, table, code_lookup.take(pair_ids))


@dataclass(frozen=True)
class FeatureBundles:
    """One bin lookup ``table[feature, code]`` per bundle. Codes are consecutive across bundles."""

    n_bins: int
    tables: Sequence[np.ndarray]

    @classmethod
    def of_rows(
        cls, bins: Bins, binned: np.ndarray, max_width: int
    ) -> tuple[FeatureBundles, np.ndarray]:
        """Bundle a binned feature matrix and return the bundles with each row's code per bundle.

        Each feature is added to the bundle whose table grows least, provided the savings cover the
        cost or the result has at most ``max_width`` possible combinations.
        """
        n_rows = len(binned)
        widths = np.diff(bins.starts).tolist()
        bundles = []
        empty = _FeatureBundle(1, np.empty((0, 1), np.intp), np.zeros(n_rows, np.intp))
        for feature_idx, width in sorted(enumerate(widths), key=lambda pair: pair[1]):
            first_bin = bins.starts[feature_idx]
            candidates = []
            feature_args = binned[:, feature_idx] - first_bin, first_bin, width
            for bundle_idx, bundle in enumerate(bundles):
                merged = bundle.joined(*feature_args)
                added_entries = merged.table.size - bundle.table.size
                if (
                    added_entries * _ROWS_PER_ENTRY <= n_rows
                    or merged.width <= max_width
                ):
                    candidates.append((added_entries, bundle_idx, merged))
            if candidates:
                _, bundle_idx, merged = min(candidates)
                bundles[bundle_idx] = merged
            else:
                bundles.append(empty.joined(*feature_args))
        code_offsets = np.cumsum([0, *(bundle.table.shape[1] for bundle in bundles)])
        codes = [bundle.codes for bundle in bundles] + code_offsets[:-1, None]
        tables = [bundle.table for bundle in bundles]
        return cls(bins.size, tables), codes.astype(
            np.min_scalar_type(code_offsets[-1])
        )

    @classmethod
    def from_array(cls, flat: np.ndarray) -> FeatureBundles:
        n_bins, n_bundles = flat[:2].tolist()
        shapes = flat[2 : 2 + 2 * n_bundles].reshape(-1, 2)
        parts = np.split(flat[2 + 2 * n_bundles :], shapes.prod(axis=1).cumsum()[:-1])
        return cls(
            n_bins,
            [part.reshape(shape) for part, shape in zip(parts, shapes, strict=True)],
        )

    def as_array(self) -> np.ndarray:
        header = [
            (self.n_bins, len(self.tables)),
            *(table.shape for table in self.tables),
        ]
        return np.concatenate([*header, *self.tables], axis=None, dtype=np.int32)

    @cached_property
    def size(self) -> int:
        return sum(table.shape[1] for table in self.tables)

    @cached_property
    def _entries(self) -> tuple[np.ndarray, np.ndarray]:
        """The bin index and bundle code of every lookup table entry, as parallel arrays."""
        codes, code_offset = [], 0
        for n_features, n_codes in (table.shape for table in self.tables):
            codes += [np.arange(code_offset, code_offset + n_codes)] * n_features
            code_offset += n_codes
        return np.concatenate(self.tables, axis=None, dtype=np.intp), np.concatenate(
            codes
        )

    def places(
        self, bins: Bins, codes: np.ndarray, feature_indices: Collection[int]
    ) -> Iterator[tuple]:
        """Yield each requested feature's index and its per-row bins, relative to its first bin."""
        code_offset = 0
        for table, bundle_codes in zip(self.tables, codes, strict=True):
            for feature_bins in table:
                if (
                    feature_idx := int(bins.input_of[feature_bins[0]])
                ) in feature_indices:
                    start, end = bins.starts[feature_idx : feature_idx + 2]
                    bin_lookup = (feature_bins - start).astype(
                        np.min_scalar_type(end - start - 1)
                    )
                    yield feature_idx, bin_lookup.take(
                        bundle_codes - code_offset, mode="wrap"
                    )
            code_offset += table.shape[1]

    def routes(self, routes: np.ndarray) -> np.ndarray:
        """Return the leaf bitmask per tree and code: the bitwise AND over that code's bins."""
        masks_by_bin = np.ascontiguousarray(routes.T)
        return np.vstack(
            [
                np.bitwise_and.reduce(masks_by_bin.take(table, axis=0))
                for table in self.tables
            ]
        ).T

    def by_bin(self, code_hists: np.ndarray) -> np.ndarray:
        """Convert per-code histograms to per-bin histograms. Input and output are both flattened."""
        bins, codes = self._entries
        bin_hists = np.zeros(
            (len(code_hists) // self.size, self.n_bins), code_hists.dtype
        )
        for bin_hist, code_hist in zip(
            bin_hists, code_hists.reshape(-1, self.size), strict=True
        ):
            np.add.at(bin_hist, bins, code_hist.take(codes, mode="wrap"))
        return bin_hists.ravel()
