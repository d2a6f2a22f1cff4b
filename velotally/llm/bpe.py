"""Speculative byte-level BPE encoding with verification, and decoding.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible,
meaning that re-encoding the pair's bytes yields the same two tokens (van Antwerpen and Neubeck,
"So many tokens, so little time", 2024). The encoder proposes tokens by greedy longest match,
verifies all pairs at once, and falls back to exact BPE only for words with an incompatible pair.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotally.llm.batches import (
    Batches,
    passthrough_columns,
    map_batches,
    map_texts,
    unique_column_name,
)
from velotally.llm.bpe_vocabulary import CHUNK_BYTES, NO_MERGE, Vocabulary, pretokenize
from velotally.llm.ragged import Ragged, slices_by_weight, concat_ranges
from velotally.llm.token_counts import merge_by_rank

# Long words are split into segments matched in parallel. Segment boundaries are verified too.
_SEGMENT_BYTES = 64
_DECODE_BATCH_SIZE = 1 << 18


class Codec:
    """Batch encoder and decoder, backed by a trie of the tokens that encoding can produce."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self._made_at = vocabulary.made_at()
        tokens = np.concatenate([vocabulary.byte_tokens, vocabulary.merges[:, 2]])
        reachable = (
            merge_by_rank(vocabulary.token_bytes.take(tokens), vocabulary).lengths == 1
        )
        # Edge n, keyed by parent node and byte, leads to node n + 1. The root is node 0.
        edges: dict[int, int] = {}
        terminal_nodes = []
        for token_bytes in vocabulary.token_bytes.take(tokens[reachable]):
            node = 0
            for byte in token_bytes.tolist():
                node = edges.setdefault(node * 257 + byte, len(edges) + 1)
            terminal_nodes.append(node)
        self._edges = pd.Index(list(edges))
        self._node_tokens = np.full(len(edges) + 1, -1, np.int32)
        self._node_tokens[terminal_nodes] = tokens[reachable]

    def propose(self, words: Ragged) -> Ragged:
        """Tokenize each word from left to right by greedy longest match."""
        n_segments = -(-words.lengths // _SEGMENT_BYTES)
        start = np.repeat(
            words.offsets[:-1], n_segments
        ) + _SEGMENT_BYTES * concat_ranges(0, n_segments)
        end = np.minimum(
            start + _SEGMENT_BYTES, np.repeat(words.offsets[1:], n_segments)
        )
        tokens = np.full(len(words.values), -1, np.int32)
        while len(start):
            active = np.arange(len(start))
            pos = start
            match_end = start.copy()
            node = np.zeros(len(start), np.int64)
            while len(active):
                node = self._edges.get_indexer(node * 257 + words.values[pos]) + 1
                pos = pos + 1
                token = self._node_tokens[node]
                hits = np.flatnonzero(token >= 0)
                tokens[start[active[hits]]], match_end[active[hits]] = (
                    token[hits],
                    pos[hits],
                )
                remaining = np.flatnonzero((node > 0) & (pos < end[active]))
                active = active[remaining]
                node = node[remaining]
                pos = pos[remaining]
            start = match_end[match_end < end]
            end = end[match_end < end]
        return Ragged(tokens, words.offsets).where(tokens >= 0)

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the token pairs whose boundary no merge would cross.

        The merges that built both tokens are undone in reverse rank order. The pair exposed at the
        boundary must not rank before the merge just undone; ties go to the leftmost pair.
        """
        is_compatible = np.ones(len(left), bool)
        pending = np.arange(len(left))
        rank_limit = np.full(len(left), NO_MERGE)
        while len(pending):
            crosses_boundary = self.vocabulary.ranks(left, right) < rank_limit
            is_compatible[pending[crosses_boundary]] = False
            rank = np.maximum(self._made_at[left], self._made_at[right])
            active = np.flatnonzero(~crosses_boundary & (rank >= 0))
            pending = pending[active]
            left = left[active]
            right = right[active]
            rank = rank[active]
            split_right = self._made_at[right] == rank
            left = np.where(split_right, left, self.vocabulary.merges[rank, 1])
            right = np.where(split_right, self.vocabulary.merges[rank, 0], right)
            rank_limit = rank + split_right
        return is_compatible

    def encode(self, texts: pa.Array) -> Ragged:
        pretokens = pretokenize(texts, self.vocabulary)
        proposal = self.propose(pretokens.distinct)
        pairs = np.flatnonzero(proposal.remaining() > 1)
        is_compatible = self.compatible(
            proposal.values[pairs], proposal.values[pairs + 1]
        )
        failed_words = np.unique(proposal.owners()[pairs[~is_compatible]])
        merged = merge_by_rank(pretokens.distinct.take(failed_words), self.vocabulary)
        special = Ragged(
            pretokens.special_ids, np.arange(len(pretokens.special_ids) + 1)
        )
        tokens = proposal.replace(failed_words, merged).replace(
            pretokens.special_at, special
        )
        return pretokens.texts.expand(tokens)

    def decode(self, ids: Ragged) -> pa.Array:
        token_bytes = self.vocabulary.token_bytes
        is_known = (ids.values >= 0) & (ids.values < len(token_bytes))
        content = (ids if is_known.all() else ids.where(is_known)).expand(token_bytes)
        try:
            return content.to_binary().cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.tobytes().decode(errors="replace") for text in content]
            )


def _broadcast_codec(df: DataFrame, tokenizer_path: str) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(
        Codec(Vocabulary.from_file(tokenizer_path))
    )


def encode(
    docs: DataFrame,
    tokenizer_path: str,
    keep: Sequence[str] = ("doc_id",),
    packed: bool = False,
    decoded: bool = False,
) -> DataFrame:
    """Tokenize each document into ``n_tokens`` and ``ids``, matching the ``tokenizers`` library.

    No BOS or EOS token is added, and special token strings in the text map to their token ids.
    Null text yields no ids. ``packed`` returns the ids as little-endian 32-bit binary instead of an
    array. ``decoded`` adds a ``decoded`` column with the round-tripped text, computed in the same
    pass. Does not shuffle.

    Returns one row per input row, including duplicates and rows without an id; empty input yields
    empty output. Output columns replace ``keep`` columns of the same name.
    """
    codec = _broadcast_codec(docs, tokenizer_path)

    def encode_batch(texts: pa.Array) -> list:
        ids = codec.value.encode(texts)
        fixed_width = Ragged(ids.values.astype("<i4", copy=False), ids.offsets)
        columns = [ids.lengths, fixed_width.to_binary() if packed else ids.to_lists()]
        return [*columns, codec.value.decode(ids)] if decoded else columns

    schema = f"n_tokens long, ids {'binary' if packed else 'array<int>'}"
    return map_texts(
        docs,
        encode_batch,
        schema + (", decoded string" if decoded else ""),
        keep,
        CHUNK_BYTES,
    )


def decode(
    encoded_df: DataFrame, tokenizer_path: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode each row's ``ids`` array into ``text``, including special tokens.

    Null and unknown ids are skipped, a null array decodes to an empty string, and invalid UTF-8
    bytes are replaced with U+FFFD.
    """
    codec = _broadcast_codec(encoded_df, tokenizer_path)

    def decode_batches(batches: Batches) -> Iterator[tuple]:
        for batch in batches:
            for rows in slices_by_weight(
                Ragged.of_lists(batch.column(0)).lengths, _DECODE_BATCH_SIZE
            ):
                ids, *passthrough = batch[rows].columns
                yield *passthrough, codec.value.decode(Ragged.of_lists(ids))

    keep_cols = passthrough_columns(keep, ["text"])
    input_df = encoded_df.select(
        F.array_compact("ids").alias(unique_column_name(encoded_df, "ids")), *keep_cols
    )
    return map_batches(
        input_df,
        decode_batches,
        encoded_df.select(*keep_cols, F.lit("").alias("text")).schema,
    )
