"""A run-length compressed Burrows-Wheeler transform (BWT) with suffix array samples at run boundaries (an r-index).

See Gagie, Navarro and Prezza (JACM 2020) for the index, and Boucher et al. (DCC 2021) for streaming matching
statistics against it.
"""

from dataclasses import dataclass

import numpy as np

from launchwatch.llm.arrays import flag_run_starts, sliding_uint64, counts_to_offsets

# The text is split into lanes of this many bytes, so that numpy can advance all lanes in one vectorised step.
_LANE_BYTES = 128


@dataclass(frozen=True)
class RunIndex:
    """The run-length BWT of a text, with the empty suffix at row 0 and match lengths capped at ``limit``.

    Each run stores its byte (``heads``), its length, and the text positions of its first and last suffix. The LF
    mapping sends each run to consecutive rows. ``seams`` holds the longest common prefix (LCP) length at each boundary
    between those mapped runs, in row order. ``lanes`` holds, for every ``_LANE_BYTES``-th suffix from the end, its row
    and its LCP lengths with the rows above and below.
    """

    heads: np.ndarray
    lengths: np.ndarray
    first_samples: np.ndarray
    last_samples: np.ndarray
    seams: np.ndarray
    lanes: np.ndarray
    limit: int

    @classmethod
    def build(cls, text: np.ndarray, limit: int | None = None) -> "RunIndex":
        """Index a non-empty byte array that does not end in zero. The full-text suffix gets the sentinel head -1."""
        size, limit = len(text), limit or len(text)
        suffixes = np.insert(build_suffix_array(text), 0, size)
        bwt = np.insert(text.astype(np.int16), 0, -1)[suffixes]
        run_starts = np.flatnonzero(flag_run_starts(bwt))
        heads = bwt[run_starts]
        lengths = np.diff(run_starts, append=size + 1)
        samples = suffixes[run_starts], suffixes[run_starts + lengths - 1]

        order = np.argsort(heads, kind="stable")
        lf_first_samples, lf_last_samples = (
            (positions[order] - 1) % (size + 1) for positions in samples
        )
        boundary_lcps = np.pad(
            _common_prefix_lengths(
                text, lf_last_samples[:-1], lf_first_samples[1:], limit
            ),
            1,
        )

        rows = np.flatnonzero((size - suffixes) % _LANE_BYTES == 0)
        rows = rows[np.argsort(-suffixes[rows])]
        lane_lcps = (
            _common_prefix_lengths(
                text, suffixes[rows], suffixes.take(rows + shift, mode="wrap"), limit
            )
            for shift in (-1, 1)
        )
        arrays = lengths, *samples, boundary_lcps, np.stack([rows, *lane_lcps])
        return cls(heads, *(array.astype(np.int32) for array in arrays), limit)

    def matching_statistics(
        self, text: np.ndarray, mask: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the length of the longest match at any other position, for each position of the indexed text.

        The text is streamed backwards without direct string comparisons. Each byte is ranked among the runs of that
        byte to find the row of the next longer suffix (the LF step). A suffix's longest match is with the row above or
        below. Inside a run, both neighbours take the same step, so both LCPs grow by one. At a run boundary, the
        neighbour on that side becomes another run's sample, and the LCP is read from ``seams``.

        If ``mask`` is given, only the selected positions are matched against each other, and the rest get 0.
        """
        order = np.argsort(self.heads, kind="stable")
        run_starts = counts_to_offsets(self.lengths)[order]
        lf_starts = counts_to_offsets(self.lengths[order])
        keys = self.heads[order].astype(np.int64) << 32 | run_starts

        row, lcp_above, lcp_below = self.lanes
        stream = np.zeros((len(row), _LANE_BYTES), np.int64)
        stream.ravel()[: len(text)] = text[::-1]
        steps = np.empty((3, _LANE_BYTES, len(row)), np.int32)
        for step, byte in enumerate(stream.T << 32):
            run = np.searchsorted(keys, byte | row, side="right") - 1
            lf_start = lf_starts[run]
            row = lf_start + row - run_starts[run]
            lcp_above = np.where(row > lf_start, lcp_above + 1, self.seams[run])
            lcp_below = np.where(
                row + 1 < lf_starts[run + 1], lcp_below + 1, self.seams[run + 1]
            )
            steps[0, step], steps[1, step], steps[2, step] = row, lcp_above, lcp_below
        rows, lcp_above, lcp_below = (
            array.T.ravel()[len(text) - 1 :: -1] for array in steps
        )
        return np.minimum(
            (
                np.maximum(lcp_above, lcp_below)
                if mask is None
                else _longest_match_among(rows, lcp_above, mask)
            ),
            self.limit,
        )


def _longest_match_among(
    rows: np.ndarray, lcp_above: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Return each selected position's longest match with its nearest selected rows, using LCP range minima."""
    lcp = np.zeros(len(rows) + 2, np.int32)
    is_selected = np.zeros(len(rows) + 1, bool)
    lcp[rows], is_selected[rows] = lcp_above, mask
    selected_rows = np.flatnonzero(is_selected)
    # The trailing zero sentinel ends the last range, and np.roll reuses it as the LCP above the first selected row.
    lcp_below = np.minimum.reduceat(lcp, selected_rows + 1)
    match_lengths = np.zeros(len(is_selected), np.int32)
    match_lengths[selected_rows] = np.maximum(np.roll(lcp_below, 1), lcp_below)
    return match_lengths[rows]


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the suffixes that are still tied."""
    size = len(text)
    bits = size.bit_length()
    prefix_len = (63 - bits) // 8
    order = np.arange(size)
    rank = np.zeros(size + 1, np.int64)
    tied, suffixes = order.copy(), order.copy()
    keys = (sliding_uint64(text)[:size].byteswap() >> 64 - 8 * prefix_len).view(
        np.int64
    )
    while len(tied):
        keys, suffixes = _sort_by_key(keys, suffixes, bits)
        is_run_start = flag_run_starts(keys)
        ranks = np.maximum.accumulate(tied * is_run_start) + 1
        order[tied], rank[suffixes] = suffixes, ranks
        is_run_start[:-1] &= is_run_start[1:]
        still_tied = np.flatnonzero(~is_run_start)
        tied = tied[still_tied]
        suffixes = suffixes[still_tied]
        keys = ranks[still_tied] << bits | rank.take(suffixes + prefix_len, mode="clip")
        prefix_len *= 2
    return order


def _sort_by_key(
    keys: np.ndarray, values: np.ndarray, value_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    if keys.max() >> 63 - value_bits:
        order = np.argsort(keys)
        return keys[order], values[order]
    packed = keys << value_bits | values
    packed.sort()
    return packed >> value_bits, packed & (1 << value_bits) - 1


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray, max_length: int
) -> np.ndarray:
    """Return the LCP length of each suffix pair, up to ``max_length``. The stride grows as fewer pairs still match."""
    windows = sliding_uint64(text)
    limit = np.minimum(len(text) - np.maximum(left, right), max_length)
    lcp = _count_trailing_zero_bytes(windows[left] ^ windows[right])
    active = np.flatnonzero((lcp == 8) & (limit > 8))
    stride = 1
    while len(active):
        offsets = lcp[active, None] + 8 * np.arange(stride)
        offsets = np.minimum(offsets, limit[active, None])
        equal_bytes = _count_trailing_zero_bytes(
            windows[left[active, None] + offsets]
            ^ windows[right[active, None] + offsets]
        )
        still_matching = np.logical_and.accumulate(equal_bytes == 8, axis=1)
        lcp[active] += equal_bytes[:, 0] + (
            equal_bytes[:, 1:] * still_matching[:, :-1]
        ).sum(axis=1)
        active = active[still_matching[:, -1] & (lcp[active] < limit[active])]
        stride = min(2 * stride, len(text) // (len(active) + 1) + 1)
    return np.minimum(lcp, limit)


def _count_trailing_zero_bytes(values: np.ndarray) -> np.ndarray:
    """Count the trailing (least significant) zero bytes of each value."""
    return np.bitwise_count(~values & values - 1).astype(np.int64) >> 3
