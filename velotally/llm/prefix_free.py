"""Prefix-free parsing and suffix sorting based on the resulting dictionary and parse.

Based on Boucher et al., "Prefix-free parsing for building big BWTs" (2019). A trigger is a
content-defined substring selected by a rolling hash. A phrase runs from just after the start of one
trigger to the end of the next. No phrase suffix that ends in a complete trigger is a proper prefix
of another, so text suffixes sort by their phrase suffix, then by the rest of the parse.

Only the first ``length`` bytes of a suffix, its window, matter for finding repeats. Equal windows
have the same first trigger, so suffixes are sorted independently for each trigger.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from velotally.llm.ragged import Ragged, concat_ranges, run_starts
from velotally.llm.words import LOW_BYTE_MASKS, uint64_windows, mix64


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


@dataclass(frozen=True)
class PrefixFreeParser:
    """Parser with the sparsest triggers such that every ``length``-byte window fully contains one.

    A substring is a trigger if its minimum rolling hash is at its first or last position. Any
    ``gap`` consecutive positions then include a trigger's start (closed syncmers; Edgar, 2021).
    """

    length: int

    def __post_init__(self):
        if self.length < 2:
            raise ValueError("Repeats must be at least two bytes long")

    @property
    def hashed_bytes(self) -> int:
        return min(8, self.length // 2)

    @property
    def gap(self) -> int:
        return (self.length - self.hashed_bytes + 1) // 2

    @property
    def trigger_bytes(self) -> int:
        return self.gap + self.hashed_bytes

    def phrases(self, texts: Ragged) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, offset and trigger offset of each phrase where a window starts."""
        ngrams = uint64_windows(texts.values) & LOW_BYTE_MASKS[self.hashed_bytes]
        hashes = mix64(ngrams).astype(np.uint32)
        endpoint_min = np.minimum(hashes[: -self.gap], hashes[self.gap :])
        triggers = np.flatnonzero(
            endpoint_min == _sliding_minimum(hashes, self.gap + 1)
        )
        text_indices = np.searchsorted(texts.offsets, triggers, "right") - 1
        text_starts = texts.offsets[text_indices]
        text_ends = texts.offsets[text_indices + 1]
        starts = np.maximum(np.append(0, triggers + 1)[:-1], text_starts)
        valid = (triggers + self.trigger_bytes <= text_ends) & (
            starts + self.length <= text_ends
        )
        return (
            text_indices[valid],
            (starts - text_starts)[valid],
            (triggers - text_starts)[valid],
        )


def _dictionary_ranks(heads: Ragged, core_ids: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the ranks of the phrase suffixes that start 0, 1, 2, ... bytes before their core.

    This builds the dictionary's suffix array one suffix length at a time. Each order is induced
    from the previous one by a stable sort on the preceding byte.
    """
    order = np.argsort(core_ids, kind="stable")
    ranks = core_ids.copy()
    lengths = heads.lengths
    for offset in range(1, lengths.max() + 2):
        yield ranks
        order = order[lengths[order] >= offset]
        preceding = heads.values[heads.offsets[order + 1] - offset]
        induced = np.argsort(preceding, kind="stable")
        order = order[induced]
        ranks[order] = np.cumsum(run_starts(preceding[induced], ranks[order]))


def _common_prefix_lengths(tails: Ragged) -> np.ndarray:
    """Return each sequence's longest common prefix (LCP) length with its predecessor, in bytes."""
    padded = np.full((len(tails), tails.lengths.max() + 1), -1, np.int16)
    padded[tails.owners(), concat_ranges(0, tails.lengths)] = tails.values
    return np.append(0, ((padded[1:] != padded[:-1]) | (padded[1:] < 0)).argmax(axis=1))


def find_unique_windows(contexts: pa.RecordBatch) -> np.ndarray:
    """Flag the windows starting 0, 1, 2, ... bytes before each core that no other context has.

    A context consists of a ``core`` (a trigger's fingerprint), a ``head`` (the phrase bytes before
    the trigger) and a ``tail`` (the bytes after it). A window spans ``reach`` bytes of head and tail
    combined. Contexts must be sorted by core and tail, which is the suffix order of the parse.
    """
    n_contexts = len(contexts)
    reach = contexts["reach"].to_numpy()
    heads = Ragged.of_bytes(contexts["head"])
    tails = Ragged.of_bytes(contexts["tail"])
    core_ids = contexts["core"].dictionary_encode().indices.to_numpy()
    phrase_keys = pc.binary_join_element_wise(contexts["head"], contexts["core"], b"")
    phrase_ids = phrase_keys.dictionary_encode().indices.to_numpy()
    first_rows = np.unique(phrase_ids, return_index=True)[1]
    dictionary = heads.take(first_rows), core_ids[first_rows].astype(
        np.min_scalar_type(n_contexts)
    )

    lcp = _common_prefix_lengths(tails)
    head_lengths = heads.lengths
    tail_lengths = tails.lengths
    is_unique = np.zeros((head_lengths.max() + 1, n_contexts), bool)
    for offset, ranks in enumerate(_dictionary_ranks(*dictionary)):
        suffixes = np.flatnonzero(
            (head_lengths >= offset) & (tail_lengths >= reach - offset)
        )
        sorted_suffixes = suffixes[
            np.argsort(ranks[phrase_ids[suffixes]], kind="stable")
        ]
        parse_ranks = np.cumsum(lcp < reach - offset)
        is_run_start = run_starts(
            ranks[phrase_ids[sorted_suffixes]], parse_ranks[sorted_suffixes]
        )
        is_unique[offset, sorted_suffixes] = is_run_start & np.roll(is_run_start, -1)
    return is_unique.T
