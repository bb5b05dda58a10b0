"""Shingle sets and their PartEnum signatures (Arasu, Ganti and Kaushik, VLDB 2006).

Two sets of similar size with high Jaccard similarity differ in at most k elements, for a small k. The shingle domain
is hash-partitioned into ``n_parts`` parts of three cells each. A set has one signature per pair of cells in a part:
the hash of its elements in those cells. One difference changes two of a part's signatures, and changing the third
takes another, so k differences leave at least ``2 * n_parts - k`` signatures equal. There are no false negatives.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa

from launchwatch.llm.arrays import (
    flag_run_starts,
    ragged_indices,
    mix64,
    counts_to_offsets,
    hash_words,
)

_CELLS = 3
_MAX_SET_SIZE = 2**31


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct ``width``-word shingle hashes as a ragged array.

    A text shorter than ``width`` words yields one shingle, or none if it has no words.
    """
    hashes, offsets = hash_words(texts)
    lengths = np.diff(offsets)
    padded = np.insert(hashes, np.repeat(offsets[1:], width - 1), 0)
    n_windows = len(padded) - width + 1
    windows = padded[:n_windows]
    for shift in range(1, width):
        windows = mix64(windows) + padded[shift : shift + n_windows]

    counts = np.maximum(lengths - width + 1, np.minimum(lengths, 1))
    row, position = ragged_indices(counts)
    shingles = mix64(windows[offsets[row] + row * (width - 1) + position])
    bounds = counts_to_offsets(counts)
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        shingles[start:end].sort()
    distinct = np.flatnonzero(flag_run_starts(shingles, row))
    return shingles[distinct], np.searchsorted(distinct, bounds)


class PartEnum:
    """Signature generator for a Jaccard similarity ``threshold``.

    Set sizes are grouped into bands that grow by the threshold's ratio. A pair is matched in the band of its smaller
    set, so each set gets signatures for its own band and, if it could match a set there, for the band below.
    """

    def __init__(self, threshold: Fraction) -> None:
        self._above = threshold.numerator
        self._below = threshold.denominator
        upper_bounds = [1]
        while upper_bounds[-1] < _MAX_SET_SIZE:
            upper_bounds.append(
                int((upper_bounds[-1] + 1) / min(threshold, Fraction(19, 20)))
            )
        self._tops = np.array(upper_bounds)
        # At least 0.5 parts per difference are required. Using 20% more provides redundant signatures.
        self._parts = (
            self._differences(self._tops, self._largest_partner(self._tops)) * 3 // 5
            + 2
        )

    def signatures_per_shingle(self) -> float:
        """Estimate the number of signatures per element for a large set."""
        return 2 * _CELLS * self._parts[-1] / self._tops[-1]

    def sign(self, shingles: np.ndarray, offsets: np.ndarray):
        """Yield parallel arrays (signature, row, band, slack) for each set's own band, then for its lower band.

        A set shares more than ``slack`` of its signatures for a band with every similar set matched in that band.
        """
        sizes = np.diff(offsets)
        own_band = np.searchsorted(self._tops, sizes)
        lower_band = np.searchsorted(self._tops, -(-sizes * self._above // self._below))
        hashes = mix64(shingles)
        for band, is_eligible, max_candidate_size in (
            (own_band, sizes > 0, self._largest_partner(sizes)),
            (lower_band, lower_band < own_band, self._tops[lower_band]),
        ):
            n_parts = self._parts[band]
            cell_offsets = counts_to_offsets(n_parts * _CELLS)
            cell_idx = (shingles >> 33).view(np.int64) * np.repeat(
                n_parts * _CELLS, sizes
            ) >> 31
            cell_hashes = np.zeros(cell_offsets[-1], np.uint64)
            np.add.at(
                cell_hashes, np.repeat(cell_offsets[:-1], sizes) + cell_idx, hashes
            )
            pair_hashes = (
                np.repeat(cell_hashes.reshape(-1, _CELLS).sum(axis=1), _CELLS)
                - cell_hashes
            )

            row, sig_idx = ragged_indices(n_parts * _CELLS * is_eligible)
            slack = 2 * n_parts - self._differences(sizes, max_candidate_size) - 1
            yield pair_hashes[cell_offsets[row] + sig_idx] + mix64(
                band[row] << 40 | sig_idx
            ), row, band[row], slack[row]

    def _largest_partner(self, sizes: np.ndarray) -> np.ndarray:
        return sizes * self._below // self._above

    def _differences(
        self, sizes: np.ndarray, candidate_sizes: np.ndarray
    ) -> np.ndarray:
        """Return the maximum Hamming distance at which sets of these sizes still meet the threshold."""
        return (
            (sizes + candidate_sizes)
            * (self._below - self._above)
            // (self._below + self._above)
        )
