"""Integer hashing on numpy arrays, and a minimal perfect hash built from it."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

# The multipliers of the SplitMix64 finalizer.
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
# Bits per unassigned key in each level. With 2, about 60% of the keys are assigned per level.
_BITS_PER_KEY = 2
_WORD_BITS = 64


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values.view(np.uint64)
    mixed = (mixed ^ (mixed >> 30)) * _MULTIPLIERS[0]
    mixed = (mixed ^ (mixed >> 27)) * _MULTIPLIERS[1]
    return mixed ^ (mixed >> 31)


@dataclass(frozen=True)
class PerfectHash:
    """Maps n distinct 128-bit keys onto 0..n-1, using about 3.3 bits per key.

    Implements the bitmap cascade of Limasset et al., "Fast and scalable minimal perfect hashing
    for massive key sets" (2017). A key is assigned to the first level where it has no collision,
    and its slot is the rank of its bit: the number of set bits before it.
    """

    level_words: np.ndarray
    words: np.ndarray

    @classmethod
    def build(cls, high: np.ndarray, low: np.ndarray) -> "PerfectHash":
        """Build a perfect hash from the high and low 64-bit halves of distinct keys."""
        levels = []
        while len(high):
            n_words = -(-_BITS_PER_KEY * len(high) // _WORD_BITS)
            bits = _bit_in_level(high, low, len(levels), n_words)
            is_unique = np.bincount(bits, minlength=n_words * _WORD_BITS) == 1
            levels.append(np.packbits(is_unique, bitorder="little").view("<u8"))
            high = high[~is_unique[bits]]
            low = low[~is_unique[bits]]
        sizes = np.array([len(level) for level in levels], np.int64)
        return cls(sizes, np.concatenate([np.empty(0, np.uint64), *levels]))

    def slots(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Look up the slot of each key. Unknown keys map to -1 or an arbitrary slot."""
        slots = np.full(len(high), -1)
        pending, word_offset = np.arange(len(high)), 0
        for level, n_words in enumerate(self.level_words.tolist()):
            bits = _bit_in_level(high[pending], low[pending], level, n_words)
            word_indices = word_offset + bits // _WORD_BITS
            bit_mask = np.uint64(1) << (bits % _WORD_BITS).astype(np.uint64)
            is_set = (self.words[word_indices] & bit_mask) > 0
            ranks = self._bits_before[word_indices] + np.bitwise_count(
                self.words[word_indices] & (bit_mask - 1)
            )
            slots[pending[is_set]] = ranks[is_set]
            pending = pending[~is_set]
            word_offset = word_offset + n_words
        return slots

    @cached_property
    def _bits_before(self) -> np.ndarray:
        counts = np.bitwise_count(self.words).astype(np.int64)
        return np.cumsum(counts) - counts


def _bit_in_level(
    high: np.ndarray, low: np.ndarray, level: int, n_words: int
) -> np.ndarray:
    hashed = mix64(mix64(high.view(np.uint64) + level) ^ low.view(np.uint64))
    return (hashed % (n_words * _WORD_BITS)).astype(np.int64)
