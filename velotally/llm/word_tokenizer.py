"""Tokenize text with the ``tokenizers`` library, caching the token ids of repeated words."""

from __future__ import annotations

import json
import re
import string
from collections.abc import Iterable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, WhitespaceSplit

from velotally.llm.ragged import Ragged, lengths_to_offsets

_REMEMBERED_WORDS = 1_000_000
_WORDS_PER_CALL = 1024
_LATIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"
_WORD_END = "</w>"

_IS_ASCII_LETTER = np.isin(range(256), list(string.ascii_letters.encode()))
_IS_PUNCTUATION = bytes(byte in b'.,;:!?")#$%&*-' for byte in range(256))

# Preprocessing used by lowercasing BPE tokenizers that mark word ends and drop whitespace.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


def _encodes_words_independently(config: dict) -> bool:
    """Return whether encoding a text's ``_words`` separately is known to give the same ids."""
    return (
        (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _WORD_SPLITTERS
        and not config["model"].get("dropout")
        and config["model"].get("end_of_word_suffix") == _WORD_END
        and not config["model"].get("ignore_merges")
        and all(
            byte + _WORD_END in config["model"]["vocab"]
            for byte in ByteLevel.alphabet()
        )
        and all(
            re.fullmatch(r"<\|\w+\|>", token["content"])
            and not (token["single_word"] or token["normalized"])
            for token in config["added_tokens"]
        )
    )


def _words(texts: Ragged) -> tuple[pa.Array, np.ndarray]:
    """Split texts before spaces and newlines, and between a Latin-1 letter and punctuation."""
    raw = texts.values.tobytes().replace(b"\n", b" ")
    text_bytes = np.frombuffer(raw, np.uint8)
    punct_positions = 2 + np.flatnonzero(
        np.frombuffer(raw.translate(_IS_PUNCTUATION), bool)[2:]
    )
    lead_byte = text_bytes[punct_positions - 2]
    prev_byte = text_bytes[punct_positions - 1]
    # All characters with UTF-8 lead byte 0xC3 are letters, except for U+00D7 and U+00F7.
    follows_letter = _IS_ASCII_LETTER[prev_byte] | (lead_byte == 0xC3) & (
        prev_byte != 0x97
    ) & (prev_byte != 0xB7)

    is_boundary = np.append(text_bytes == ord(" "), False)
    is_boundary[punct_positions[follows_letter]] = True
    is_boundary[texts.offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return Ragged(text_bytes, word_offsets).to_binary(), np.searchsorted(
        word_offsets, texts.offsets
    )


def _to_ragged(sequences: Iterable[list[int]]) -> Ragged:
    ids, offsets = [], [0]
    for sequence in sequences:
        ids += sequence
        offsets.append(len(ids))
    return Ragged(np.array(ids, np.int32), np.array(offsets))


class WordTokenizer:
    """A caching wrapper that produces the same ids as ``tokenizers`` does for whole texts.

    It does not add special tokens, truncate or pad. Any tokenizer file is supported: if words may
    not encode independently, each text is encoded whole and the cache is bypassed.
    """

    def __init__(self, tokenizer_file: str):
        config_json = Path(tokenizer_file).read_text(encoding="utf-8")
        self._library = Tokenizer.from_str(config_json)
        self._library.no_truncation()
        self._library.no_padding()
        self._by_word = _encodes_words_independently(json.loads(config_json))
        self._known: dict[bytes, bytes] = {}
        vocabulary = self._library.get_vocab()
        self.n_ids = max(vocabulary.values()) + 1
        self._ends_word = np.zeros(self.n_ids, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(_WORD_END)
            ]
        ] = True

    def _ids_of_text(self, text: str) -> list[int]:
        return self._library.encode(text, add_special_tokens=False).ids

    def _preprocessed(self, text: str) -> str:
        normalized = self._library.normalizer.normalize_str(text)
        return "".join(
            part for part, _ in self._library.pre_tokenizer.pre_tokenize_str(normalized)
        )

    @cached_property
    def _spellings(self) -> list[str]:
        """Translation table from each Latin-1 character to its preprocessed form.

        Latin-1 letters are preprocessed independently, so a lookup can replace that slow step.
        """
        return [self._preprocessed(chr(code_point)) or " " for code_point in range(256)]

    def _ids_of_latin_words(self, words: np.ndarray) -> Ragged:
        """Encode Latin-1 words in batches, then split the ids after each end-of-word token."""
        bpe_tokenizer = Tokenizer(self._library.model)
        bpe_tokenizer.pre_tokenizer = WhitespaceSplit()
        flat_ids = []
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch_text = b" ".join(words[start : start + _WORDS_PER_CALL]).decode()
            flat_ids += bpe_tokenizer.encode_batch_fast(
                [batch_text.translate(self._spellings)]
            )[0].ids
        ids = np.array(flat_ids, np.int32)
        return Ragged(ids, np.flatnonzero(np.append(True, self._ends_word[ids])))

    def _ids_of_words(self, words: np.ndarray) -> Ragged:
        is_latin = np.asarray(
            pc.match_substring_regex(pa.array(words, pa.string()), _LATIN_WORD_PATTERN)
        )
        latin_ids = self._ids_of_latin_words(words[is_latin])
        non_latin_ids = _to_ragged(
            self._ids_of_text(word.decode()) for word in words[~is_latin]
        )
        aligned_ids = Ragged(
            latin_ids.values, latin_ids.offsets[lengths_to_offsets(is_latin)]
        )
        return aligned_ids.replace(np.flatnonzero(~is_latin), non_latin_ids)

    def encode(self, texts: pa.Array) -> Ragged:
        if not self._by_word:
            return _to_ragged(map(self._ids_of_text, texts.to_pylist()))
        words, offsets = _words(Ragged.of_bytes(texts))
        dict_encoded = words.dictionary_encode()
        unique_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        if len(self._known) > _REMEMBERED_WORDS:
            self._known = {
                word: self._known[word] for word in unique_words if word in self._known
            }
        cached_ids = pa.array(list(map(self._known.get, unique_words)), pa.binary())
        cache_misses = np.flatnonzero(cached_ids.is_null())
        new_ids = self._ids_of_words(unique_words[cache_misses])
        self._known.update(
            zip(
                unique_words[cache_misses], new_ids.to_binary().to_pylist(), strict=True
            )
        )
        ids_by_word = Ragged.of_bytes(cached_ids, np.int32).replace(
            cache_misses, new_ids
        )
        return Ragged(dict_encoded.indices.to_numpy(), offsets).expand(ids_by_word)
