"""Length-limited canonical Huffman codes with vectorized encoding and decoding. Bits are packed MSB first."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from wardloom.llm.arrays import sizes_to_offsets, run_offsets

# A codeword plus up to seven preceding bits in its first byte must fit in a single 32-bit read.
MAX_CODE_LENGTH = 24


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_bits``. Symbols with a count of 0 get length 0.

    Uses package-merge (Larmore and Hirschberg, 1990). When counts tie, the higher symbol never gets the longer code.
    """
    symbols = np.flatnonzero(counts)
    symbols = symbols[np.argsort(counts[symbols], kind="stable")]
    if not 1 <= max_bits <= MAX_CODE_LENGTH or len(symbols) > 1 << max_bits:
        raise ValueError(
            f"max_bits must be at most {MAX_CODE_LENGTH}, and enough to tell {len(symbols)} symbols apart"
        )
    weights = counts[symbols].astype(np.int64)
    items, is_leaf_by_level = weights[:0], []
    for _ in range(max_bits):
        merged = np.concatenate([weights, items[:-1:2] + items[1::2]])
        order = np.argsort(merged, kind="stable")
        items = merged[order]
        is_leaf_by_level.append(order < len(symbols))

    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(2 * len(symbols) - 2, len(symbols))
    for is_leaf in reversed(is_leaf_by_level):
        n_leaves = np.count_nonzero(is_leaf[:n_selected])
        lengths[symbols[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


@dataclass(frozen=True)
class CanonicalCode:
    """A canonical Huffman code. Codewords are assigned in (length, symbol) order, so ``lengths`` fully defines it."""

    lengths: np.ndarray

    @cached_property
    def _longest(self) -> int:
        return int(self.lengths.max(initial=1))

    @cached_property
    def _spans(self) -> tuple[np.ndarray, np.ndarray]:
        """The symbols in canonical order, and the number of ``_longest``-bit strings prefixed by each codeword."""
        symbols = np.argsort(self.lengths, kind="stable")[
            np.count_nonzero(self.lengths == 0) :
        ]
        return symbols, 1 << (self._longest - self.lengths[symbols].astype(np.int64))

    @cached_property
    def words(self) -> np.ndarray:
        """Each symbol's codeword, left-aligned in 64 bits."""
        (symbols, spans), codewords = self._spans, np.zeros(
            len(self.lengths), np.uint64
        )
        codewords[symbols] = sizes_to_offsets(spans)[:-1].view(np.uint64) << (
            64 - self._longest
        )
        return codewords

    @cached_property
    def _table(self) -> np.ndarray:
        """Lookup table from each ``_longest``-bit string to its first symbol, with the code length in the low byte."""
        symbols, spans = self._spans
        entries = (symbols << 8 | self.lengths[symbols]).astype(np.uint32)
        return np.resize(np.repeat(entries, spans), 1 << self._longest)

    def encode(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[bytes, np.ndarray]:
        """Encode the non-empty sequences delimited by ``offsets``, zero-padding each to a byte boundary.

        Also returns the bit offset of each symbol, followed by the total bit count.
        """
        widths = self.lengths[symbols]
        widths[offsets[1:] - 1] += (
            -np.add.reduceat(widths, offsets[:-1], dtype=np.uint8) & 7
        )
        bit_offsets = sizes_to_offsets(widths)
        # Sum codewords starting in the same 32-bit word into 64 bits, then carry the overflow into the next word.
        shifted = self.words[symbols] >> (bit_offsets[:-1] & 31).view(np.uint64)
        sums = np.append(
            np.add.reduceat(shifted, run_offsets(bit_offsets[:-1] >> 5)[:-1]),
            np.uint64(0),
        )
        return (sums >> 32 | np.roll(sums, 1)).astype(">u4").tobytes()[
            : bit_offsets[-1] // 8
        ], bit_offsets

    def decode(
        self, data: bytes, start_bits: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Decode ``sizes[i]`` symbols from bit offset ``start_bits[i]`` for each i, advancing all runs in lockstep."""
        n_steps = int(sizes.max(initial=0))
        padded = data + bytes(
            3 * n_steps + 4
        )  # Shorter runs keep reading until the longest one finishes
        windows = np.ndarray(len(padded) - 3, ">u4", padded, strides=1).astype(
            np.uint32
        )
        bit_offsets = start_bits.astype(np.int64)
        entries = np.empty((n_steps, len(sizes)), np.uint32)
        for step_entries in entries:
            lookahead = windows.take(bit_offsets >> 3) << (bit_offsets & 7).astype(
                np.uint32
            )
            bit_offsets += (
                self._table.take(
                    lookahead >> (32 - self._longest), out=step_entries, mode="clip"
                )
                & 0xFF
            )
        return entries.T[np.arange(n_steps) < sizes[:, None]] >> 8
