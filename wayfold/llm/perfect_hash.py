"""Minimal perfect hash function over the digests in one index shard.

Uses a cascade of bit arrays (Limasset, Rizk, Chikhi and Peterlongo, 2017). At each level, a digest sets its bit if it
has no collision, and colliding digests are rehashed at the next level. A digest's slot is the rank of its bit, i.e.
the number of set bits before it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from wayfold.llm.arrays import lengths_to_offsets, splitmix64

_CELLS_PER_KEY = 2


@dataclass(frozen=True)
class PerfectHash:
    """Maps `n` distinct keys (the rows of a uint64 matrix) one-to-one onto `range(n)`."""

    level_sizes: list[int]
    bits: bytes

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Build the hash function, using about 3.3 bits per key. Keys must be distinct."""
        levels = []
        while len(keys):
            size = _CELLS_PER_KEY * len(keys)
            cells = _cells(keys, len(levels), size)
            levels.append(np.bincount(cells, minlength=size) == 1)
            keys = keys[~levels[-1][cells]]
        return cls(
            [len(level) for level in levels],
            np.packbits(np.concatenate(levels or [[False]])).tobytes(),
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. Keys outside the build set map to an arbitrary slot or -1."""
        bits = np.unpackbits(np.frombuffer(self.bits, np.uint8)).view(bool)
        ranks = np.cumsum(bits) - 1
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, (start, size) in enumerate(
            zip(lengths_to_offsets(self.level_sizes), self.level_sizes)
        ):
            cells = start + _cells(keys[pending], level, size)
            found = bits[cells]
            slots[pending[found]] = ranks[cells[found]]
            pending = pending[~found]
        return slots


def _cells(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    hashes = splitmix64(np.full(len(keys), level + 1))
    for column in keys.T:
        hashes = splitmix64(hashes ^ column)
    return (hashes % np.uint64(size)).astype(np.int64)
