"""Exact byte-level BPE token counts, with merges vectorized across all pre-tokens in a batch."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from velotally.llm.batches import map_texts
from velotally.llm.bpe_vocabulary import CHUNK_BYTES, NO_MERGE, Vocabulary, pretokenize
from velotally.llm.ragged import Ragged, lengths_to_offsets, run_starts


def _drop_overlapping_pairs(pairs: np.ndarray) -> np.ndarray:
    """Keep the first, third, etc. pair in each run of consecutive positions, as in ``aaaa``."""
    indices = np.arange(len(pairs))
    run_start_indices = np.maximum.accumulate(
        np.where(run_starts(pairs - indices), indices, 0)
    )
    return pairs[(indices - run_start_indices) & 1 == 0]


def merge_by_rank(words: Ragged, vocabulary: Vocabulary) -> Ragged:
    """Return the BPE tokens of each non-empty byte sequence.

    In each iteration, every sequence merges all occurrences of its lowest-ranked pair. Only pairs
    adjacent to a merge are looked up again, and finished sequences are dropped from the arrays.

    A long sequence could need thousands of iterations, one per rank. Sequences are therefore first
    split at boundaries no token can span, and the segments merge in parallel with the same result.
    """
    # A merged token is stored at the position of its first byte; its other positions are set to -1.
    symbols = vocabulary.byte_tokens[words.values]
    ranks = vocabulary.ranks(symbols, np.roll(symbols, -1))
    is_segment_end = vocabulary.seams(words.values, ranks)
    is_segment_end[words.offsets[1:] - 1] = True
    positions = np.arange(len(symbols))
    lengths = np.diff(np.flatnonzero(is_segment_end), prepend=-1)
    while len(positions):
        offsets = lengths_to_offsets(lengths)
        ranks[offsets[1:] - 1] = NO_MERGE
        min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
        target_ranks = np.repeat(min_ranks, lengths)
        is_active = target_ranks != NO_MERGE
        pairs = _drop_overlapping_pairs(
            np.flatnonzero((ranks == target_ranks) & is_active)
        )
        symbols[positions[pairs]] = vocabulary.merges[ranks[pairs], 2]
        symbols[positions[pairs + 1]] = -1
        is_active[pairs + 1] = False

        new_indices = lengths_to_offsets(is_active)
        lengths = np.diff(new_indices[offsets])[min_ranks != NO_MERGE]
        positions = positions[is_active]
        ranks = ranks[is_active]
        changed_pairs = np.concatenate([new_indices[pairs] - 1, new_indices[pairs]])
        next_positions = positions.take(changed_pairs + 1, mode="wrap")
        ranks[changed_pairs] = vocabulary.ranks(
            symbols[positions[changed_pairs]], symbols[next_positions]
        )
    return Ragged(symbols, words.offsets).where(symbols >= 0)


def count_batch(texts: pa.Array, vocabulary: Vocabulary) -> np.ndarray:
    pretokens = pretokenize(texts, vocabulary)
    token_counts = merge_by_rank(pretokens.distinct, vocabulary).lengths
    token_counts[pretokens.special_at] = 1
    return Ragged(token_counts[pretokens.texts.values], pretokens.texts.offsets).sums()


def count_tokens(
    docs: DataFrame, tokenizer_path: str, keep_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Compute each document's UTF-8 ``n_bytes`` and ``n_tokens`` without a shuffle.

    Both are 0 for null text. No BOS or EOS token is added. A special token that appears literally
    in the text counts as one token.

    Returns one row per input row, including duplicates and rows with null IDs; empty input gives
    empty output. An output column replaces a ``keep_cols`` column of the same name.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(
        Vocabulary.from_file(tokenizer_path)
    )

    def compute_counts(texts: pa.Array) -> tuple:
        return pc.binary_length(texts), count_batch(texts, vocabulary.value)

    return map_texts(
        docs, compute_counts, "n_bytes long, n_tokens long", keep_cols, CHUNK_BYTES
    )
