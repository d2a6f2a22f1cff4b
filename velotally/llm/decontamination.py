"""Detect benchmark contamination by greedy string tiling, even when passages are reordered.

Texts are compared as sequences of words (lowercased alphanumeric runs). Seeds are n-grams of
``min_tile`` words. A document's seeds are looked up in an inverted index of item seeds, and items
with enough seed coverage are tiled against the document: the longest common spans are marked
first, and no word is used twice. See Wise, "String Similarity via Greedy String Tiling and Running
Karp-Rabin Matching" (1993). Seed coverage is an upper bound on tile coverage, so candidate
filtering has no false negatives.

A template shared by many items would make them all candidates for any document containing it.
Template seeds are therefore left out of the index and assumed to match, which can only add
candidates.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotally.llm.batches import map_texts, unique_column_name
from velotally.llm.ragged import (
    Ragged,
    lengths_to_offsets,
    slices_by_weight,
    concat_ranges,
    run_starts,
)
from velotally.llm.steps import skew_safe_join
from velotally.llm.words import RollingHash, classify_utf8_bytes, hash_words
from velotally.operators.ordering import with_row_position
from velotally.storage import materialize

# Seeds that occur more often than this in the benchmark are treated as template text.
TEMPLATE_OCCURRENCE_THRESHOLD = 32
_POSITION_BATCH_SIZE = 1 << 20
# Sentinel between document spans. No more likely to collide with a word hash than any other value.
_GAP = 0


class Tile(NamedTuple):
    """A span shared by an item and a document. Positions and length are measured in words."""

    item_start: int
    doc_start: int
    length: int


@dataclass(frozen=True)
class TilingConfig:
    """An item matches if tiles of ``min_tile`` words or more cover ``min_coverage`` of its words.

    Executors hold an index of at most ``index_bytes`` of benchmark text, plus one item. A larger
    benchmark takes several passes over the documents, with the same result.
    """

    min_tile: int = 4
    min_coverage: float = 0.5
    index_bytes: int = 16 << 20

    def __post_init__(self):
        if self.min_tile < 1 or not 0 < self.min_coverage <= 1:
            raise ValueError(
                "min_tile must be positive, and min_coverage above 0 and at most 1"
            )


class _TilingSequence:
    """Tiling state for one of the two word sequences being compared."""

    def __init__(self, words: np.ndarray):
        self.marked = np.zeros(len(words), bool)
        self._rolling = RollingHash(words)

    def free_windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and hashes of windows with no marked words."""
        n_marked = lengths_to_offsets(self.marked)
        starts = np.flatnonzero(n_marked[length:] == n_marked[:-length])
        return starts, self._rolling.of(starts, length)

    def is_free(self, start: int, length: int) -> bool:
        """Return whether the window is unmarked.

        Existing tiles are at least ``length`` long, so checking both endpoints is sufficient.
        """
        return not (self.marked[start] or self.marked[start + length - 1])


def greedy_tiles(
    item_words: np.ndarray, doc_words: np.ndarray, min_tile: int
) -> list[Tile]:
    """Return tiles longest first, breaking ties by item position and then document position."""
    item = _TilingSequence(item_words)
    doc = _TilingSequence(doc_words)

    def is_too_long(length: int) -> bool:
        return not np.isin(
            doc.free_windows(length)[1], item.free_windows(length)[1]
        ).any()

    tiles = []
    lengths = range(min_tile, min(len(item_words), len(doc_words)) + 1)
    while n_feasible := bisect_left(lengths, True, key=is_too_long):
        length, lengths = lengths[n_feasible - 1], lengths[: n_feasible - 1]
        item_starts, item_hashes = item.free_windows(length)
        doc_starts, doc_hashes = doc.free_windows(length)
        starts_by_hash = defaultdict(list)
        for i in np.flatnonzero(np.isin(doc_hashes, item_hashes))[::-1]:
            starts_by_hash[int(doc_hashes[i])].append(int(doc_starts[i]))
        for start, window_hash in zip(
            item_starts.tolist(), item_hashes.tolist(), strict=True
        ):
            while starts_by_hash.get(window_hash) and item.is_free(start, length):
                doc_start = starts_by_hash[window_hash].pop()
                item_span = slice(start, start + length)
                doc_span = slice(doc_start, doc_start + length)
                if (
                    doc.is_free(doc_start, length)
                    and (item_words[item_span] == doc_words[doc_span]).all()
                ):
                    item.marked[item_span] = doc.marked[doc_span] = True
                    tiles.append(Tile(start, doc_start, length))
    return tiles


def _words(texts: pa.Array) -> Ragged:
    content = Ragged.of_bytes(pc.utf8_lower(texts))
    return hash_words(
        content, classify_utf8_bytes(content.values, str.isalnum).view(bool)
    )


def _seeds(words: Ragged, length: int) -> tuple[np.ndarray, Ragged]:
    """Return seed start positions in the flattened words, and each text's seed hashes in order."""
    starts = np.flatnonzero(words.remaining() >= length)
    hashes = RollingHash(words.values).of(starts, length)
    return starts, Ragged(hashes, np.searchsorted(starts, words.offsets))


def _covered_positions(starts: np.ndarray, length: int) -> np.ndarray:
    """Return the distinct word positions covered by seeds at ``starts`` (sorted ascending)."""
    return concat_ranges(
        starts, np.minimum(np.diff(starts, append=starts[-1:] + length), length)
    )


class _CandidateDocument:
    """A document with candidate items, each tiled against only the spans it shares.

    The work per item therefore scales with the overlap rather than the document length.
    """

    def __init__(self, words: np.ndarray, seeds: np.ndarray, min_tile: int):
        self._words, self._min_tile = words, min_tile
        self._starts = np.argsort(seeds)
        self._seeds = seeds[self._starts]

    def tiles(self, item_words: np.ndarray, item_seeds: np.ndarray) -> list[Tile]:
        unique_seeds = np.unique(item_seeds)
        start, end = (
            self._seeds.searchsorted(unique_seeds, side) for side in ("left", "right")
        )
        positions = _covered_positions(
            np.sort(self._starts[concat_ranges(start, end - start)]), self._min_tile
        )
        gaps = 1 + np.flatnonzero(np.diff(positions) > 1)
        shared_words, positions = np.insert(
            self._words[positions], gaps, _GAP
        ), np.insert(positions, gaps, -1)
        tiles = greedy_tiles(item_words, shared_words, self._min_tile)
        return sorted(
            tile._replace(doc_start=int(positions[tile.doc_start])) for tile in tiles
        )


class SeedIndex:
    """Inverted index from each seed to its start positions in the items' flattened words."""

    def __init__(self, items: pa.Table, config: TilingConfig):
        self._tiling = config
        self._item_ids = items["item_id"].to_pylist()
        self._words = _words(items["text"].combine_chunks())
        self._sizes = np.maximum(self._words.lengths, 1)
        starts, self._item_seeds = _seeds(self._words, config.min_tile)
        unique_seeds, seed_ids, counts = np.unique(
            self._item_seeds.values, return_inverse=True, return_counts=True
        )
        in_template = counts[seed_ids] > TEMPLATE_OCCURRENCE_THRESHOLD
        template_positions = _covered_positions(starts[in_template], config.min_tile)
        n_template_words = np.diff(
            np.searchsorted(template_positions, self._words.offsets)
        )
        # Keep template seeds indexed for items that can match on their template alone.
        below_threshold = n_template_words / self._sizes < config.min_coverage
        self._n_granted = n_template_words * below_threshold
        is_indexed = ~(in_template & below_threshold[self._item_seeds.owners()])
        starts = starts[is_indexed]
        seed_ids = seed_ids[is_indexed]
        self._seeds = pd.Index(unique_seeds)
        self._n_places = np.bincount(seed_ids, minlength=len(unique_seeds))
        self._places = Ragged.of_lengths(starts[np.argsort(seed_ids)], self._n_places)

    def _shared_places(self, seeds: Ragged) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield sorted batches of (document indices, item seed positions) for shared seeds."""
        hits = Ragged(self._seeds.get_indexer(seeds.values), seeds.offsets)
        hits = hits.where(hits.values >= 0)
        docs, seed_ids = np.divmod(
            np.unique((hits.owners() << 32) + hits.values), 1 << 32
        )
        n_positions = Ragged(
            self._n_places[seed_ids], np.searchsorted(docs, range(len(seeds) + 1))
        )
        for doc_slice in slices_by_weight(n_positions.sums(), _POSITION_BATCH_SIZE):
            rows = slice(
                n_positions.offsets[doc_slice.start],
                n_positions.offsets[doc_slice.stop],
            )
            positions = self._places.take(seed_ids[rows])
            yield np.divmod(
                np.sort((docs[rows][positions.owners()] << 32) + positions.values),
                1 << 32,
            )

    def _candidates(self, seeds: Ragged) -> Iterator[tuple[int, int]]:
        """Yield (document, item) pairs whose shared seeds could reach ``min_coverage``."""
        length = self._tiling.min_tile
        for docs, positions in self._shared_places(seeds):
            items = np.searchsorted(self._words.offsets, positions, "right") - 1
            group_starts = np.flatnonzero(run_starts(docs, items))
            n_new_words = np.minimum(np.diff(positions, prepend=0), length)
            n_new_words[group_starts] = length
            docs = docs[group_starts]
            items = items[group_starts]
            max_covered = (
                np.add.reduceat(n_new_words, group_starts) + self._n_granted[items]
            )
            is_candidate = max_covered / self._sizes[items] >= self._tiling.min_coverage
            yield from zip(docs[is_candidate], items[is_candidate], strict=True)

    def matches(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the (coverage, item id, tiles) of every matching item for each text."""
        words = _words(texts)
        min_tile = self._tiling.min_tile
        _, seeds = _seeds(words, min_tile)
        matches: list[list[tuple]] = [[] for _ in range(len(words))]
        for doc, candidates in groupby(self._candidates(seeds), itemgetter(0)):
            document = _CandidateDocument(words[doc], seeds[doc], min_tile)
            for _, item in candidates:
                tiles = document.tiles(self._words[item], self._item_seeds[item])
                coverage = sum(tile.length for tile in tiles) / len(self._words[item])
                if coverage >= self._tiling.min_coverage:
                    matches[doc].append((coverage, self._item_ids[item], tiles))
        return matches


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Deduplicate the items and bucket them by start offset into blocks of ``block_bytes``."""
    items = benchmark.select("item_id", F.col("text").cast("string")).toDF(
        "item_id", "text"
    )
    items = (
        items.withColumn("size", F.octet_length("text")).where("size > 0").distinct()
    )
    total_bytes = items.agg(F.sum("size")).first()[0] or 0
    if total_bytes <= block_bytes:
        return [items]
    positioned_df = with_row_position(items, ["item_id", "text"], weight="size")
    starts = range(0, total_bytes, block_bytes)
    return [
        positioned_df.where(F.col("position").between(start, start + block_bytes - 1))
        for start in starts
    ]


def _with_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    config: TilingConfig,
    keep: Sequence[str],
    output_col: str,
) -> DataFrame:
    id_type = benchmark.select("item_id").dtypes[0][1]
    schema = (
        f"{output_col} array<struct<coverage: double, item_id: {id_type},"
        " tiles: array<struct<item_start: long, doc_start: long, length: long>>>>"
    )

    def broadcast_index(block: DataFrame) -> Broadcast:
        return docs.sparkSession.sparkContext.broadcast(
            SeedIndex(block.toArrow(), config)
        )

    def search(df: DataFrame, index: Broadcast, columns: Sequence[str]) -> DataFrame:
        return map_texts(
            df, lambda texts: [index.value.matches(texts)], schema, columns
        )

    *prior_blocks, last_block = _split_benchmark(benchmark, config.index_bytes)
    if not prior_blocks:
        return search(docs, broadcast_index(last_block), keep)

    # Earlier passes materialize only their matches, keyed by text hash. The last pass joins them.
    join_key = unique_column_name(docs, "digest")
    prior_col = unique_column_name(docs, "earlier")
    keyed_df = docs.withColumn(join_key, F.unhex(F.sha2("text", 256)))
    pass_results = []
    for index in map(broadcast_index, prior_blocks):
        pass_results.append(
            materialize(
                search(keyed_df, index, [join_key])
                .where(F.size(output_col) > 0)
                .distinct()
            )
        )
        index.destroy()
    prior_df = reduce(DataFrame.union, pass_results).groupBy(join_key)
    prior_df = prior_df.agg(F.flatten(F.collect_list(output_col)).alias(prior_col))
    joined_df = skew_safe_join(
        search(keyed_df, broadcast_index(last_block), [*keep, join_key]),
        prior_df,
        join_key,
        "left",
    )
    return joined_df.withColumn(
        output_col, F.coalesce(F.concat(prior_col, output_col), output_col)
    ).drop(join_key, prior_col)


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    config: TilingConfig = TilingConfig(),
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each document's ``matches``: ``coverage``, ``item_id`` and ``tiles`` per item found.

    ``benchmark`` needs ``item_id`` and ``text`` columns and is deduplicated. Matches are sorted by
    coverage and then id, descending. Null texts and texts shorter than ``min_tile`` words match
    nothing. The documents are not shuffled if the benchmark fits in a single index.

    Returns one row per input row, including duplicates and rows without an id; empty input yields
    empty output. Output columns replace ``keep`` columns of the same name.
    """
    matches_df = _with_matches(docs, benchmark, config, keep, "matches")
    return matches_df.withColumn("matches", F.sort_array("matches", asc=False))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: TilingConfig = TilingConfig()
) -> DataFrame:
    """Drop rows for which ``find_benchmark_items`` finds a match, preserving all columns."""
    matches_col = unique_column_name(docs, "matches")
    matches_df = _with_matches(docs, benchmark, config, docs.columns, matches_col)
    return matches_df.where(F.size(matches_col) == 0).drop(matches_col)
