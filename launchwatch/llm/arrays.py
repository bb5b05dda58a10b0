"""Process text bytes, words and hashes as flat numpy arrays inside a task.

A ragged array is a pair: the concatenated values, and the start offset of each row followed by the final end offset.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# Text is processed in chunks of about this size, which bounds task memory and keeps arrays in the CPU cache.
CHUNK_BYTES = 1 << 19

# Odd multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST = 0xBF58476D1CE4E5B9
_SECOND = 0x94D049BB133111EB

NOT_SPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash integers to uniformly distributed 64-bit values with SplitMix64. Distinct inputs never collide."""
    bits = values.astype(np.uint64)
    bits += (seed + 1) * _GOLDEN % 2**64
    bits ^= bits >> 30
    bits *= _FIRST
    bits ^= bits >> 27
    bits *= _SECOND
    bits ^= bits >> 31
    return bits


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert row lengths to ragged array offsets."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def ragged_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's row index and position within its row, given the row lengths."""
    row_indices = np.repeat(np.arange(len(counts)), counts)
    return row_indices, np.arange(len(row_indices)) - np.repeat(
        counts_to_offsets(counts)[:-1], counts
    )


def flag_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one in any column."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def iter_chunks(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield non-empty batch slices whose total ``text`` exceeds ``size`` bytes by less than one row's text."""
    for batch in batches:
        offsets = to_ragged_bytes(batch["text"])[1]
        chunk_starts = np.flatnonzero(flag_run_starts(offsets[:-1] // size)).tolist()
        for start, end in zip(chunk_starts, [*chunk_starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)
    release_memory()


def release_memory() -> None:
    """Release unused memory. Python workers are reused and would otherwise hold memory the executor could use."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def to_ragged_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert non-null string or binary values to a ragged array of bytes."""
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    is_large_type = pa.types.is_large_string(values.type) or pa.types.is_large_binary(
        values.type
    )
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(
        offsets,
        np.int64 if is_large_type else np.int32,
        values.offset + len(values) + 1,
    )
    offsets = offsets[values.offset :].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lookup_byte_mask(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte to a boolean using a 256-entry lookup table of zeros and ones."""
    return np.frombuffer(data.tobytes().translate(table), bool)


def runs(mask: np.ndarray, boundaries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of runs of true values, splitting runs before each index in ``boundaries``."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[boundaries] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    return starts, np.flatnonzero(mask & ~continues_run[1:]) + 1 - starts


def hash_words(
    values: pa.Array, word_bytes: bytes = NOT_SPACE
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's 64-bit word hashes as a ragged array. ``word_bytes`` is 1 for each non-delimiter byte."""
    data, offsets = to_ragged_bytes(values)
    starts, lengths = runs(lookup_byte_mask(data, word_bytes), offsets)
    windows = sliding_uint64(data)
    hashes = (
        mix64(windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.view(np.uint64) * _FIRST
    )
    long_word_idx = np.flatnonzero(lengths > 8)
    word_idx, block_idx = ragged_indices((lengths[long_word_idx] - 1) >> 3)
    word_idx = long_word_idx[word_idx]
    byte_offset = 8 * block_idx + 8
    tail = (
        windows[starts[word_idx] + byte_offset]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - byte_offset, 8)]
    )
    np.add.at(hashes, word_idx, mix64(tail + mix64(byte_offset)))
    return hashes, np.searchsorted(starts, offsets)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at every byte offset, including the end offset, zero-padded past the end."""
    return np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )


class RollingHash:
    """Rabin-Karp hashes modulo 2**64 of all windows of ``width`` values, computed from prefix sums."""

    def __init__(self, width: int) -> None:
        self.width = width
        self._powers = self._inverses = np.empty(0, np.uint64)

    def __call__(self, values: np.ndarray) -> np.ndarray:
        """Return the hash of each full sliding window of ``width`` values."""
        num_windows = len(values) - self.width + 1
        if num_windows < 1:
            return np.empty(0, np.uint64)
        if len(self._powers) < len(values):
            self._powers = np.cumprod(np.full(2 * len(values), _GOLDEN, np.uint64))
            self._inverses = np.cumprod(
                np.full(2 * len(values), pow(_GOLDEN, -1, 2**64), np.uint64)
            )
        prefix_sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self._powers[: len(values)], out=prefix_sums[1:])
        return (prefix_sums[self.width :] - prefix_sums[:num_windows]) * self._inverses[
            :num_windows
        ]
