"""Number the distinct keys of a large set without gaps, in a few bits per key.

A key takes a pseudo-random bit of the first level. Keys alone on their bit
stay; the others try again on a smaller level. A key's number is how many set
bits come before its own. Keys that were not in the set may get a number as
well, so whoever stores things by number also stores the keys.
"""

from __future__ import annotations

import numpy as np

from threadfold.llm.buffers import U64, mix

STEP = 0x9E3779B97F4A7C15


def _spot(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys ^ U64((level + 1) * STEP % 2**64)) % U64(size)).astype(np.int64)


class PerfectHash:
    """Numbers from 0 for unsigned 64-bit keys; made of two arrays that can be stored."""

    def __init__(self, sizes: np.ndarray, words: np.ndarray):
        self.sizes, self.words = sizes, words
        self.starts = np.cumsum(sizes) - sizes
        self.before = np.cumsum(np.bitwise_count(words), dtype=np.int64) - np.bitwise_count(words)

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        """For distinct ``keys``."""
        sizes, bits = [], []
        while len(keys):
            size = -(-2 * len(keys) // 64) * 64
            spot = _spot(keys, len(sizes), size)
            alone = np.bincount(spot, minlength=size) == 1
            sizes.append(size)
            bits.append(alone)
            keys = keys[~alone[spot]]
        words = np.packbits(np.concatenate(bits or [np.zeros(0, bool)]), bitorder="little").view(U64)
        return cls(np.array(sizes, np.int64), words)

    def number(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; -1 for some of those that were not in the set."""
        out, open_ = np.full(len(keys), -1), np.arange(len(keys))
        for level, (start, size) in enumerate(zip(self.starts.tolist(), self.sizes.tolist())):
            spot = start + _spot(keys[open_], level, size)
            word, bit = self.words[spot >> 6], (spot & 63).astype(U64)
            hit = (word >> bit & U64(1)).astype(bool)
            lower = word & ((U64(1) << bit) - U64(1))
            out[open_[hit]] = (self.before[spot >> 6] + np.bitwise_count(lower))[hit]
            open_ = open_[~hit]
        return out
