"""Array-backed byte-level BPE vocabulary and pre-tokenization."""

from __future__ import annotations

import json
import re
from dataclasses import dataclass
from functools import cache, cached_property
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers.pre_tokenizers import ByteLevel

from velotally.llm.ragged import Ragged
from velotally.llm.words import LOW_BYTE_MASKS, classify_utf8_bytes, uint64_windows

NO_MERGE = np.iinfo(np.uint32).max
# Pre-tokens are deduplicated per chunk before encoding, so larger chunks save work.
CHUNK_BYTES = 4 << 20

_LETTER, _NUMBER, _OTHER, _SPACE = range(4)
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")


def _byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes. Non-printable bytes use code points from U+0100 up."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(256)).difference(printable))
    return {chr(b): b for b in printable} | {
        chr(256 + n): b for n, b in enumerate(non_printable)
    }


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_flags = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or config["normalizer"]
        or any(map(model.get, options))
        or any(token[flag] for token in config["added_tokens"] for flag in token_flags)
    ):
        raise ValueError(
            "Only byte-level BPE without normalisation or word markers is supported"
        )


@dataclass(frozen=True)
class Vocabulary:
    """BPE vocabulary. ``merges`` holds one (left, right, merged) row of token ids per rank."""

    token_bytes: Ragged
    byte_tokens: np.ndarray
    merges: np.ndarray
    pairs: pd.Index
    special_tokens: dict[bytes, int]

    @classmethod
    def from_file(cls, path: str) -> Vocabulary:
        """Load a ``tokenizers`` JSON file. Executors do not need access to it."""
        config = json.loads(Path(path).read_bytes())
        _validate_byte_level_bpe(config)
        ids = config["model"]["vocab"]
        alphabet = _byte_alphabet()
        special_tokens = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        bytes_by_id = {
            token: bytes(map(alphabet.get, text)) for text, token in ids.items()
        }
        bytes_by_id |= {token: text for text, token in special_tokens.items()}
        rules = (
            r.split(" ") if isinstance(r, str) else r for r in config["model"]["merges"]
        )
        merges = np.array(
            [(ids[a], ids[b], ids[a + b]) for a, b in rules], np.int32
        ).reshape(-1, 3)
        vocabulary = cls(
            Ragged.of_bytes(
                pa.array(
                    [bytes_by_id.get(token) for token in range(max(bytes_by_id) + 1)]
                )
            ),
            np.array(
                [ids[text] for text in sorted(alphabet, key=alphabet.get)], np.int32
            ),
            merges,
            pd.Index(_pair_keys(merges[:, 0], merges[:, 1])),
            special_tokens,
        )
        token_ranks = vocabulary.made_at()[merges]
        ranks = np.arange(len(merges))
        if (token_ranks[:, 2] != ranks).any() or (
            token_ranks[:, :2].max(axis=1) >= ranks
        ).any():
            raise ValueError(
                "Each token must come from one merge, later than those of its parts"
            )
        return vocabulary

    def made_at(self) -> np.ndarray:
        """Return the rank of the merge that produces each token, or -1 if there is none."""
        ranks = np.full(len(self.token_bytes), -1)
        ranks[self.merges[:, 2]] = np.arange(len(self.merges))
        return ranks

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each token pair, or ``NO_MERGE``."""
        return self.pairs.get_indexer(_pair_keys(left, right)).astype(np.uint32)

    @cached_property
    def _triples(self) -> pd.Index:
        """Index of the distinct byte trigrams that occur in any token."""
        starts_trigram = self.token_bytes.remaining() >= 3
        return pd.Index(
            np.unique(
                uint64_windows(self.token_bytes.values)[starts_trigram]
                & LOW_BYTE_MASKS[3]
            )
        )

    def seams(self, content: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Return a mask of the adjacent byte pairs no token can span, given their merge ``ranks``.

        A spanning token would either be the pair itself or contain a trigram that includes it.
        """
        in_token = (
            self._triples.get_indexer(uint64_windows(content) & LOW_BYTE_MASKS[3]) >= 0
        )
        return (ranks == NO_MERGE) & ~in_token & ~np.roll(in_token, 1)


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    # An odd multiplier, unlike a bit shift, spreads the keys over the whole hash table.
    return left.astype(np.int64) * 0x9E3779B1 + right


@cache
def _character_class(character: str) -> int:
    """Classify a character using ``tokenizers``, whose Unicode tables may differ from Python's."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for char_class, example in ((_LETTER, "a"), (_NUMBER, "1"), (_OTHER, "!")):
        if len(pre_tokenizer.pre_tokenize_str(example + character)) == 1:
            return char_class
    return _SPACE


def _find_special_token_spans(
    texts: Ragged, vocabulary: Vocabulary
) -> list[tuple[int, int]]:
    longest_first = sorted(vocabulary.special_tokens, key=len, reverse=True)
    pattern = re.compile(b"|".join(map(re.escape, longest_first)))
    if not longest_first or not pattern.search(texts.values.data):
        return []
    bounds = zip(texts.offsets[:-1], texts.offsets[1:], strict=True)
    return [
        match.span()
        for span in bounds
        for match in pattern.finditer(texts.values.data, *span)
    ]


def _pretoken_bounds(texts: Ragged, special_spans: list[tuple[int, int]]) -> np.ndarray:
    r"""Return the match boundaries of this pattern, after splitting out special tokens:

    ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``
    """
    content = texts.values
    hard_splits = np.zeros(len(content) + 1, bool)
    hard_splits[texts.offsets] = True
    hard_splits[np.array(special_spans, np.int64)] = True

    classes = classify_utf8_bytes(content, _character_class)
    splits = hard_splits.copy()
    splits[1:-1] |= classes[1:] != classes[:-1]
    # Split off the last character of a whitespace run; a plain space prefixes the next pre-token.
    last_space = np.flatnonzero(
        (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~hard_splits[1:-1]
    )
    splits[last_space[content[last_space] == ord(" ")] + 1] = False
    while (is_continuation := content[last_space] >> 6 == 0b10).any():
        last_space -= is_continuation
    splits[last_space] = True

    quotes = np.flatnonzero((content == ord("'")) & splits[:-1])
    lookahead = uint64_windows(content)[quotes]
    for contraction in _CONTRACTIONS:
        length = len(contraction)
        starts = quotes[
            lookahead & LOW_BYTE_MASKS[length] == int.from_bytes(contraction, "little")
        ]
        starts = starts[~hard_splits[starts + 1] & ~hard_splits[starts + length - 1]]
        splits[starts + 1], splits[starts + length] = False, True
    for start, end in special_spans:
        splits[start + 1 : end] = False
    return np.flatnonzero(splits)


class Pretokens(NamedTuple):
    """Dictionary-encoded texts: indices into ``distinct`` pre-tokens, including special tokens."""

    texts: Ragged
    distinct: Ragged
    special_at: np.ndarray
    special_ids: np.ndarray


def pretokenize(texts: pa.Array, vocabulary: Vocabulary) -> Pretokens:
    content = Ragged.of_bytes(texts)
    bounds = _pretoken_bounds(content, _find_special_token_spans(content, vocabulary))
    encoded = Ragged(content.values, bounds).to_binary().dictionary_encode()
    special_tokens = pa.array(list(vocabulary.special_tokens), pa.large_binary())
    special_indices = pc.index_in(encoded.dictionary, special_tokens)
    return Pretokens(
        Ragged(encoded.indices.to_numpy(), np.searchsorted(bounds, content.offsets)),
        Ragged.of_bytes(encoded.dictionary),
        np.flatnonzero(special_indices.is_valid()),
        np.fromiter(vocabulary.special_tokens.values(), np.int32)[
            special_indices.drop_null().to_numpy()
        ],
    )
