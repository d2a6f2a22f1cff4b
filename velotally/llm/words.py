"""Vectorized word segmentation and hashing for batches of UTF-8 texts."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from velotally.llm.ragged import Ragged, lengths_to_offsets, concat_ranges

LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes starting at each position as a little-endian uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def classify_utf8_bytes(
    data: np.ndarray, classify_char: Callable[[str], int]
) -> np.ndarray:
    """Return the class of the character that each byte belongs to. Requires valid UTF-8."""
    ascii_table = bytes(classify_char(chr(code)) for code in range(128)).ljust(
        256, b"\0"
    )
    classes = np.frombuffer(bytearray(data).translate(ascii_table), np.uint8)
    lead_positions = np.flatnonzero(data >= 0xC0)
    widths = 2 + (data[lead_positions] >= 0xE0) + (data[lead_positions] >= 0xF0)
    codes, inverse = np.unique(
        uint64_windows(data)[lead_positions] & LOW_BYTE_MASKS[widths],
        return_inverse=True,
    )
    characters = (
        code.to_bytes(4, "little").rstrip(b"\0").decode() for code in codes.tolist()
    )
    char_classes = np.fromiter(map(classify_char, characters), np.uint8)
    classes[concat_ranges(lead_positions, widths)] = np.repeat(
        char_classes[inverse], widths
    )
    return classes


def hash_words(texts: Ragged, word_mask: np.ndarray) -> Ragged:
    """Compute a 64-bit hash of each maximal run of bytes selected by ``word_mask`` in a text."""
    continues_word = np.zeros(len(word_mask) + 1, bool)
    continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(word_mask & ~continues_word[:-1])
    ends = np.flatnonzero(word_mask & ~continues_word[1:]) + 1

    n_lanes = (ends - starts + 7) >> 3
    lane_starts = np.repeat(starts, n_lanes) + 8 * concat_ranges(0, n_lanes)
    remaining_bytes = np.repeat(ends, n_lanes) - lane_starts
    lanes = (
        uint64_windows(texts.values)[lane_starts]
        & LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    )
    hashes = np.add.reduceat(
        mix64(lanes + remaining_bytes.view(np.uint64) * _GOLDEN_RATIO_64),
        lengths_to_offsets(n_lanes)[:-1],
    )
    return Ragged(hashes, np.searchsorted(starts, texts.offsets))


class RollingHash:
    """Karp-Rabin hashes for any span of a sequence of word hashes, computed from prefix sums."""

    def __init__(self, values: np.ndarray):
        base_inverse = np.uint64(pow(int(_GOLDEN_RATIO_64), -1, 1 << 64))
        self._undo = np.cumprod(np.full(len(values), base_inverse))
        self._prefix = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(
            values * np.cumprod(np.full(len(values), _GOLDEN_RATIO_64)),
            out=self._prefix[1:],
        )

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return (self._prefix[starts + lengths] - self._prefix[starts]) * self._undo[
            starts
        ]
