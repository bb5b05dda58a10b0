"""An open-addressing hash table in numpy that assigns one slot to each distinct n-gram in a batch.

Most n-gram occurrences in a batch are duplicates. Expensive per-n-gram values, such as the checksum, are computed
once per slot and then looked up by slot id.
"""

import zlib

import numpy as np
import xxhash

from launchwatch.llm.arrays import sliding_uint64, ragged_indices

# The five primes of the XXH64 specification.
_P1 = 0x9E3779B185EBCA87
_P2 = 0xC2B2AE3D27D4EB4F
_P3 = 0x165667B19E3779F9
_P4 = 0x85EBCA77C2B2AE63
_P5 = 0x27D4EB2F165667C5
# XXH64 processes inputs of at least this length in stripes.
_STRIPE_BYTES = 32
_EMPTY_SLOT = -1


class NgramTable:
    """Interns the slices ``data[start : start + length]`` using linear probing. Slices must be non-empty.

    ``slots`` holds each occurrence's slot id. For each slot, ``keys`` holds the n-gram's xxhash64, ``buckets`` its
    CRC-32 modulo ``n_buckets``, and ``counts`` its occurrence count (0 for an empty slot). Two occurrences share a
    slot only if their bytes are equal, so a hash collision costs an extra probe but does not affect the result.
    """

    def __init__(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, n_buckets: int
    ) -> None:
        # The load factor is at most 0.5, so the table never needs resizing.
        capacity = 2 << len(starts).bit_length()
        self.keys = np.zeros(capacity, np.uint64)
        slot_owners = np.full(capacity, _EMPTY_SLOT)
        lanes = sliding_uint64(data)
        hashes = xxhash64(data, starts, lengths)
        self.slots = (hashes & capacity - 1).view(np.int64)

        # Probe for all pending occurrences at once. If several hit the same empty slot, only one is inserted.
        pending = np.arange(len(starts))
        while len(pending):
            probe_slots = self.slots[pending]
            is_empty = slot_owners[probe_slots] == _EMPTY_SLOT
            new_slots = probe_slots[is_empty]
            slot_owners[new_slots] = pending[is_empty]
            self.keys[new_slots] = hashes[slot_owners[new_slots]]

            owner_idx = slot_owners[probe_slots]
            is_match = (self.keys[probe_slots] == hashes[pending]) & (
                lengths[owner_idx] == lengths[pending]
            )
            candidates = pending[is_match]
            is_match[is_match] = _slices_equal(
                lanes,
                starts[candidates],
                starts[owner_idx[is_match]],
                lengths[candidates],
            )
            pending = pending[~is_match]
            self.slots[pending] = probe_slots[~is_match] + 1 & capacity - 1

        self.counts = np.bincount(self.slots, minlength=capacity)
        self.buckets = np.zeros(capacity, np.int64)
        self.used = np.flatnonzero(self.counts)
        unique_idx = slot_owners[self.used]
        self.buckets[self.used] = (
            _hash_slices(zlib.crc32, data, starts[unique_idx], lengths[unique_idx])
            % n_buckets
        )


def xxhash64(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute XXH64 (seed 0) of each slice. Short slices are vectorized; the rare long ones fall back to ``xxhash``."""
    lanes = sliding_uint64(data)
    positions = starts.copy()
    hashes = lengths.astype(np.uint64) + _P5
    remaining = np.where(lengths < _STRIPE_BYTES, lengths, 0)
    for n_bytes, absorb in ((8, _absorb_eight), (4, _absorb_four), (1, _absorb_one)):
        active = np.flatnonzero(remaining >= n_bytes)
        while len(active):
            hashes[active] = absorb(hashes[active], lanes[positions[active]])
            positions[active] += n_bytes
            remaining[active] -= n_bytes
            active = active[remaining[active] >= n_bytes]
    hashes = (hashes ^ hashes >> 33) * _P2
    hashes = (hashes ^ hashes >> 29) * _P3
    hashes ^= hashes >> 32
    long_idx = np.flatnonzero(lengths >= _STRIPE_BYTES)
    hashes[long_idx] = _hash_slices(
        xxhash.xxh64_intdigest, data, starts[long_idx], lengths[long_idx]
    )
    return hashes


def _absorb_eight(hashes: np.ndarray, lanes: np.ndarray) -> np.ndarray:
    return _rotate_left(hashes ^ _rotate_left(lanes * _P2, 31) * _P1, 27) * _P1 + _P4


def _absorb_four(hashes: np.ndarray, lanes: np.ndarray) -> np.ndarray:
    return _rotate_left(hashes ^ (lanes & 0xFFFFFFFF) * _P1, 23) * _P2 + _P3


def _absorb_one(hashes: np.ndarray, lanes: np.ndarray) -> np.ndarray:
    return _rotate_left(hashes ^ (lanes & 0xFF) * _P5, 11) * _P1


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> 64 - bits


def _hash_slices(
    hash_fn, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    slices = map(
        data.tobytes().__getitem__,
        map(slice, starts.tolist(), (starts + lengths).tolist()),
    )
    return np.fromiter(map(hash_fn, slices), np.uint64, len(starts))


def _slices_equal(
    lanes: np.ndarray, left: np.ndarray, right: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Check whether the slices starting at ``left`` and ``right`` are equal, comparing eight bytes at a time."""

    def lanes_differ(
        left_pos: np.ndarray, right_pos: np.ndarray, n_bytes: np.ndarray
    ) -> np.ndarray:
        return (lanes[left_pos] ^ lanes[right_pos]) << (
            64 - 8 * np.minimum(n_bytes, 8)
        ).view(np.uint64) != 0

    is_equal = ~lanes_differ(left, right, lengths)
    long_idx = np.flatnonzero(lengths > 8)
    pair_idx, lane_idx = ragged_indices(lengths[long_idx] - 1 >> 3)
    pair_idx = long_idx[pair_idx]
    offsets = 8 * lane_idx + 8
    is_equal[
        pair_idx[
            lanes_differ(
                left[pair_idx] + offsets,
                right[pair_idx] + offsets,
                lengths[pair_idx] - offsets,
            )
        ]
    ] = False
    return is_equal
