"""A minimal perfect hash of 128-bit keys, built level by level in about 3.3 bits per key.

Based on Limasset et al., "Fast and Scalable Minimal Perfect Hashing for Massive Key Sets" (2017).
Keys with no collision in a level's bit array set their bit, and colliding keys move to the next
level. A key's slot is the rank of its bit: the number of set bits before it.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from tailrace.llm.batches import lengths_to_offsets

_BITS_PER_KEY = 2
_MAX_LEVELS = 100

# The increment and the two multipliers of the SplitMix64 generator.
_STEP = 0x9E3779B97F4A7C15
_FIRST_MULTIPLIER = 0xBF58476D1CE4E5B9
_SECOND_MULTIPLIER = 0x94D049BB133111EB


class PerfectHash:
    """Maps a fixed set of ``n`` keys, each a row of two uint64 values, to slots 0 to ``n - 1``."""

    def __init__(self, level_bits: Sequence[int], words: np.ndarray) -> None:
        self.level_bits = list(level_bits)
        self.words = words
        self._set_before = lengths_to_offsets(np.bitwise_count(words))

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Build the hash function. The keys must be distinct."""
        levels = []
        while len(keys):
            if len(levels) == _MAX_LEVELS:
                raise ValueError("the keys are not distinct")
            n_bits = -(-_BITS_PER_KEY * len(keys) // 64) * 64
            positions = _hash_positions(keys, len(levels), n_bits)
            levels.append(np.bincount(positions, minlength=n_bits) == 1)
            keys = keys[~levels[-1][positions]]
        bits = np.packbits(
            np.concatenate([np.empty(0, bool), *levels]), bitorder="little"
        )
        return cls(
            [len(level) for level in levels], np.frombuffer(bits.tobytes(), "<u8")
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. An unknown key maps to -1 or to another key's slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        level_offset = 0
        for level, n_bits in enumerate(self.level_bits):
            word_indices, bit_indices = np.divmod(
                level_offset + _hash_positions(keys[pending], level, n_bits), 64
            )
            prefix_bits = self.words[word_indices] << (63 - bit_indices).astype(
                np.uint64
            )
            is_set = prefix_bits >> 63 == 1
            slots[pending[is_set]] = (
                self._set_before[word_indices] + np.bitwise_count(prefix_bits) - 1
            )[is_set]
            pending = pending[~is_set]
            level_offset = level_offset + n_bits
        return slots


def _hash_positions(keys: np.ndarray, level: int, n_bits: int) -> np.ndarray:
    hashes = _mix(_mix(keys[:, 0] + level * _STEP % 2**64) ^ keys[:, 1])
    return (hashes % n_bits).astype(np.int64)


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 30) * _FIRST_MULTIPLIER
    values = (values ^ values >> 27) * _SECOND_MULTIPLIER
    return values ^ values >> 31
