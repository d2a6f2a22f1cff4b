"""Length-limited canonical Huffman codes, packed most significant bit first."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from velotally.llm.ragged import lengths_to_offsets, run_starts

# A code must fit in a byte-aligned 32-bit window, whatever its bit offset in the first byte.
MAX_CODE_LENGTH = 24


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_bits``, with 0 for unused symbols.

    Uses the package-merge algorithm of Larmore and Hirschberg (1990). When frequencies tie, the
    smaller symbol never gets the shorter code. If only one symbol occurs, it gets a one-bit code.
    """
    symbols = np.argsort(counts, kind="stable")[np.count_nonzero(counts == 0) :]
    if not 1 <= max_bits <= MAX_CODE_LENGTH or len(symbols) > 1 << max_bits:
        raise ValueError(
            f"Cannot give {len(symbols)} symbols codes of at most {max_bits} bits"
        )
    leaves = counts[symbols]
    packages, levels = leaves[:0], []
    for _ in range(max_bits):
        items = np.concatenate([leaves, packages])
        order = np.argsort(items, kind="stable")
        levels.append(order < len(leaves))
        packages = items[order[: len(items) // 2 * 2]].reshape(-1, 2).sum(axis=1)

    lengths = np.zeros(len(counts), np.uint8)
    n_items = max(2 * len(symbols) - 2, 1)
    for is_leaf in reversed(levels):
        n_leaves = np.count_nonzero(is_leaf[:n_items])
        lengths[symbols[:n_leaves]] += 1
        n_items = 2 * (n_items - n_leaves)
    return lengths


@dataclass(frozen=True)
class CanonicalCode:
    """A canonical Huffman code, fully determined by its code lengths.

    Codes are assigned in order of length, then symbol. Checkpoints hold the bit offset of every
    ``interval``-th symbol, followed by the end offset.
    """

    lengths: np.ndarray
    interval: int

    @cached_property
    def _width(self) -> int:
        return int(self.lengths.max(initial=1))

    @cached_property
    def _table(self) -> np.ndarray:
        """Decoding table that maps each ``_width``-bit pattern to its first symbol."""
        symbols = np.argsort(self.lengths, kind="stable")[
            np.count_nonzero(self.lengths == 0) :
        ]
        n_entries = 1 << (self._width - self.lengths[symbols].astype(np.int64))
        return np.resize(np.repeat(symbols, n_entries), 1 << self._width).astype(
            np.int32
        )

    @cached_property
    def _codes(self) -> np.ndarray:
        """Each symbol's code, left-aligned in 64 bits."""
        first_indices = np.flatnonzero(run_starts(self._table))
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[self._table[first_indices]] = first_indices.astype(np.uint64) << (
            64 - self._width
        )
        return codes

    def encode(self, symbols: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Return the bit-packed payload and its checkpoints. Every symbol must have a code."""
        symbols = symbols.astype(np.intp)
        offsets = lengths_to_offsets(self.lengths[symbols])
        starts, n_bits = offsets[:-1], int(offsets[-1])
        # A code that starts in one 32-bit word may overflow into the next.
        shifted = self._codes[symbols] >> (starts & 31).view(np.uint64)
        word_pairs = np.bitwise_or.reduceat(
            shifted, np.flatnonzero(run_starts(starts >> 5))
        )
        words = np.zeros(len(word_pairs) + 1, np.uint32)
        words[:-1] = word_pairs >> 32
        words[1:] |= word_pairs.astype(np.uint32)
        payload = words.astype(">u4").tobytes()[: (n_bits + 7) // 8]
        return payload, np.append(starts[:: self.interval], n_bits)

    def decode(
        self, payload: bytes, checkpoints: np.ndarray, n_symbols: int
    ) -> np.ndarray:
        """Decode the payload, vectorized across checkpoints, with one table lookup per symbol."""
        windows = np.ndarray(len(payload) + 1, ">u4", payload + bytes(4), strides=(1,))
        windows = windows.astype(np.uint32)
        offsets = checkpoints[:-1].astype(np.int64)
        decoded = np.empty((self.interval, len(offsets)), np.int32)
        last_step = (n_symbols - 1) % self.interval
        end_offset = offsets[-1:]
        for step in range(self.interval):
            bits = windows.take(offsets >> 3, mode="clip") >> (
                32 - self._width - (offsets & 7)
            )
            decoded[step] = self._table[bits & (len(self._table) - 1)]
            offsets = offsets + self.lengths.take(decoded[step])
            if step == last_step:
                end_offset = offsets[-1:]
        if not np.array_equal(np.append(offsets[:-1], end_offset), checkpoints[1:]):
            raise ValueError("The bits of a block do not agree with its checkpoints")
        return decoded.T.ravel()[:n_symbols]
