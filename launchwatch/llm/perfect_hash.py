"""A minimal perfect hash function, built level by level (Limasset, Rizk, Chikhi and Peterlongo, SEA 2017)."""

from dataclasses import dataclass

import numpy as np

from launchwatch.llm.arrays import mix64, counts_to_offsets

_BITS_PER_KEY = 2


def hash_keys(keys: np.ndarray, seed: int) -> np.ndarray:
    """Compute a 64-bit hash of each row of an integer matrix. Different seeds give independent hashes."""
    hashes = np.zeros(len(keys), np.uint64)
    for column in keys.T:
        hashes = mix64(hashes + column.astype(np.uint64), seed)
    return hashes


@dataclass(frozen=True)
class PerfectHash:
    """Maps n distinct keys to 0 .. n - 1 without storing them.

    Each level is a bitmap in which a bit is set if exactly one key hashes to it. Colliding keys (about 40%) move
    to the next level. A key's index is the rank of its bit, the number of set bits before it. A lookup probes
    fewer than two levels on average, regardless of n.
    """

    bitmap: np.ndarray
    set_before: np.ndarray
    level_starts: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        """Build the hash function for the rows of ``keys``, which must be distinct."""
        levels = [np.zeros(0, np.uint64)]
        while len(keys):
            if len(levels) > 100:
                raise ValueError("the keys are not distinct")
            n_bits = 64 * (len(keys) * _BITS_PER_KEY // 64 + 1)
            positions = (hash_keys(keys, len(levels) - 1) % n_bits).astype(np.int64)
            is_unique = np.bincount(positions, minlength=n_bits) == 1
            levels.append(np.packbits(is_unique, bitorder="little").view("<u8"))
            keys = keys[~is_unique[positions]]
        bitmap = np.concatenate(levels)
        return cls(
            bitmap,
            counts_to_offsets(np.bitwise_count(bitmap)),
            np.cumsum(list(map(len, levels))),
        )

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's index. A key outside the build set maps to -1 or to another key's index."""
        indices = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, (start, end) in enumerate(
            zip(self.level_starts.tolist(), self.level_starts[1:].tolist())
        ):
            if not len(pending):
                break
            positions = hash_keys(keys[pending], level) % (64 * (end - start))
            word = start + (positions >> 6)
            bit = 1 << (positions & 63)
            hit = self.bitmap[word] & bit != 0
            indices[pending[hit]] = (
                self.set_before[word] + np.bitwise_count(self.bitmap[word] & bit - 1)
            )[hit]
            pending = pending[~hit]
        return indices
