"""Minimal perfect hashing of 64-bit keys, built and queried with numpy.

Keys are placed level by level: a key whose slot in a level's bit array is
taken by no other key settles there; the rest go on to the next, smaller
level. A key's index is the rank of its bit. That costs under four bits per
key; lookups of unknown keys return some index or -1, so callers keep a
fingerprint beside each entry.
"""

from __future__ import annotations

import numpy as np

from stancekit.llm.text import mix

SLOTS_PER_KEY = 2


def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Maps ``n`` distinct keys to 0..n-1 without gaps."""

    def __init__(self, sizes: np.ndarray, bits: np.ndarray):
        self.sizes, self.bits = sizes, bits
        flags = np.unpackbits(bits, count=int(sizes.sum()))
        self._flags = flags.view(bool)
        self._rank = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Build over distinct uint64 keys; repeated keys are an error."""
        if len(np.unique(keys)) != len(keys):
            raise ValueError("keys must be distinct")
        left, sizes, levels = keys, [], []
        while len(left):
            size = SLOTS_PER_KEY * len(left) + 1
            at = _slots(left, len(sizes), size)
            alone = np.bincount(at, minlength=size) == 1
            sizes.append(size)
            levels.append(alone)
            left = left[~alone[at]]
        flags = np.concatenate(levels) if levels else np.zeros(0, bool)
        return cls(np.array(sizes, np.int64), np.packbits(flags))

    def index(self, keys: np.ndarray) -> np.ndarray:
        """The index of each key; -1 or a stranger's index for keys it was not built over."""
        out = np.full(len(keys), -1, np.int64)
        left, base = np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes.tolist()):
            at = base + _slots(keys[left], level, size)
            found = self._flags[at]
            out[left[found]] = self._rank[at[found]]
            left, base = left[~found], base + size
        return out

    def to_bytes(self) -> bytes:
        return np.int64(len(self.sizes)).tobytes() + self.sizes.tobytes() + self.bits.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> PerfectHash:
        n = int(np.frombuffer(data, np.int64, 1)[0])
        sizes = np.frombuffer(data, np.int64, n, 8)
        return cls(sizes, np.frombuffer(data, np.uint8, -1, 8 + 8 * n))
