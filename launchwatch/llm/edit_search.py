"""Approximate search for short word sequences in longer texts, within a bounded edit distance.

The CGK embedding (Chakraborty, Goldenberg and Koucký, STOC 2016) scans a sequence with a random walk: each step
emits the current word, and a random bit derived from the step and the word decides whether to advance. Two walks
misaligned by an edit quickly resynchronize, so a small edit distance maps to a small Hamming distance, which
bit-sampling LSH can detect (Zhang and Zhang, KDD 2017).
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np

from launchwatch.llm.arrays import (
    flag_run_starts,
    ragged_indices,
    mix64,
    counts_to_offsets,
)

# Number of hash tables per walk, and number of randomly sampled steps whose words form each table's key.
_TABLES, _SAMPLES = 4, 4
_MAX_WALKS = 512
_TRIALS = 400
# Number of keys computed per batch.
_SLAB = 1 << 18


class EditIndex:
    """LSH index over the embeddings of ragged ``items``, allowing up to ``edit_rate`` edits per word of an item.

    Item lengths are rounded down to window widths that grow by a factor of 1.25, and texts are scanned with each
    width. An exact copy has the same embedding as its item, so it is always found.
    """

    def __init__(
        self, items: np.ndarray, offsets: np.ndarray, edit_rate: float, n_walks: int
    ) -> None:
        self.walks = n_walks
        self._items = items
        self._offsets = offsets
        self.lengths = np.diff(offsets)
        self.allowed = (self.lengths * edit_rate + 1e-9).astype(np.int64)

        width_bins = [1]
        while width_bins[-1] < self.lengths.max():
            width_bins.append(width_bins[-1] * 5 // 4 + 1)
        widths = np.array(width_bins)[
            np.searchsorted(width_bins, self.lengths, side="right") - 1
        ]
        self._tables = {}
        for width in np.unique(widths).tolist():
            item_ids = np.flatnonzero(widths == width).astype(np.int32)
            keys = self._keys(items, offsets[item_ids], width).ravel()
            order = np.argsort(keys)
            self._tables[width] = (
                keys[order],
                item_ids[order % len(item_ids)],
                self.allowed[item_ids].max(),
            )

        self._pair_shift = 64 - (32 * len(items)).bit_length()
        self._known_pairs = np.zeros(1 << 64 - self._pair_shift, bool)
        self._known_pairs[self._pairs(items)] = True

    @classmethod
    def reaching(
        cls, recall: float, items: np.ndarray, offsets: np.ndarray, edit_rate: float
    ) -> "EditIndex":
        """Build an index with enough walks to reach ``recall`` on copies with the maximum allowed edits."""
        n_walks = 4
        while (
            index := cls(items, offsets, edit_rate, n_walks)
        ).measure_recall() < recall:
            if (n_walks := n_walks * 2) > _MAX_WALKS:
                raise ValueError(
                    f"{_MAX_WALKS} walks do not reach a recall of {recall} at this edit rate"
                )
        return index

    def measure_recall(self) -> float:
        """Estimate recall on copies of the items with random substitutions, insertions and deletions."""
        rng = np.random.default_rng(0)
        # Items too short to allow an edit are always found and would inflate the estimate.
        editable_ids = np.flatnonzero(self.allowed >= min(self.allowed.max(), 1))
        sampled_ids = editable_ids[
            rng.integers(len(editable_ids), size=_TRIALS)
        ].tolist()
        variants = []
        for item_id in sampled_ids:
            variant = self._item(item_id)
            for random_word in rng.integers(2**63, size=self.allowed[item_id]).tolist():
                pos, (n_removed, n_added) = (
                    rng.integers(len(variant)),
                    ((1, 1), (0, 1), (1, 0))[rng.integers(3)],
                )
                variant[pos : pos + n_removed] = [random_word] * n_added
            variants.append([1, *variant, 1])
        words = np.array([word for variant in variants for word in variant], np.uint64)
        matches = self.search(words, counts_to_offsets(list(map(len, variants))))
        return (
            len({row for row, item_id, *_ in matches if item_id == sampled_ids[row]})
            / _TRIALS
        )

    def search(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield verified matches in ragged texts as (text row, item id, edit distance, exclusive end word offset)."""
        item_ids, starts = np.divmod(
            np.unique(np.concatenate(list(self._collisions(words)))), 1 << 32
        )
        rows = np.searchsorted(offsets, starts, side="right") - 1
        low = np.maximum(starts - self.lengths[item_ids], offsets[rows])
        high = np.minimum(starts + 2 * self.lengths[item_ids], offsets[rows + 1])
        run_starts = np.flatnonzero(
            flag_run_starts(item_ids, rows) | (low > np.roll(high, 1))
        )
        for first, last in zip(run_starts, np.append(run_starts[1:], len(rows)) - 1):
            edits, end = closest_substring(
                self._item(item_ids[first]), words[low[first] : high[last]].tolist()
            )
            if edits <= self.allowed[item_ids[first]]:
                yield int(rows[first]), int(item_ids[first]), edits, int(
                    low[first] + end - offsets[rows[first]]
                )

    def _collisions(self, words: np.ndarray) -> Iterator[np.ndarray]:
        """Yield arrays of ``item_id << 32 | start`` for the windows that share an LSH key with an item."""
        padded = np.concatenate([words, np.zeros(max(self._tables), np.uint64)])
        cum_misses = counts_to_offsets(~self._known_pairs[self._pairs(padded)])
        for width, (_, _, max_edits) in self._tables.items():
            # An edit introduces at most two new bigrams, so skip windows with too many bigrams that no item contains.
            starts = np.flatnonzero(
                cum_misses[width - 1 :][: len(words)] - cum_misses[: len(words)]
                <= 2 * max_edits
            )
            # Repetitive text has few distinct windows. Probe duplicates only if their first occurrence collides.
            hashes = reduce(
                lambda acc, step: mix64(acc) + padded[starts + step],
                range(1, width),
                padded[starts],
            )
            _, first_idx, inverse_idx = np.unique(
                hashes, return_index=True, return_inverse=True
            )
            yield (collisions := self._probe(padded, starts[first_idx], width))
            needs_probe = np.isin(starts[first_idx], collisions % (1 << 32))[
                inverse_idx
            ]
            needs_probe[first_idx] = False
            yield self._probe(padded, starts[needs_probe], width)

    def _probe(self, words: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
        keys, item_ids, _ = self._tables[width]
        batch_size = _SLAB // (self.walks * _TABLES)
        collisions = [np.empty(0, np.int64)]
        for batch in (
            starts[left : left + batch_size]
            for left in range(0, len(starts), batch_size)
        ):
            probe_keys = self._keys(words, batch, width).ravel()
            left = np.searchsorted(keys, probe_keys)
            hits = np.flatnonzero(keys.take(left, mode="clip") == probe_keys)
            hit_idx, run_offsets = ragged_indices(
                np.searchsorted(keys, probe_keys[hits], side="right") - left[hits]
            )
            matched_ids = item_ids[left[hits][hit_idx] + run_offsets].astype(np.int64)
            collisions.append(
                np.unique(matched_ids << 32 | batch[hits[hit_idx] % len(batch)])
            )
        return np.concatenate(collisions)

    def _keys(self, words: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
        """Compute each window's LSH key for every walk and table. A walk takes two steps per word on average."""
        rng = np.random.default_rng(width)
        multipliers = (
            rng.integers(2**64, size=(2 * width, self.walks, 1), dtype=np.uint64) | 1
        )
        sample_mask = rng.permuted(
            np.tile(np.arange(2 * width) < _SAMPLES, (self.walks, _TABLES, 1)), axis=2
        )
        keys = np.repeat(
            mix64(np.arange(self.walks * _TABLES)).reshape(-1, _TABLES, 1),
            len(starts),
            axis=2,
        )
        positions = np.tile(starts, (self.walks, 1))
        ends = starts + width
        for step, multiplier in enumerate(multipliers):
            step_hashes = (
                words.take(positions, mode="clip") * (positions < ends) * multiplier
            )
            walk_idx, table_idx = np.nonzero(sample_mask[:, :, step])
            keys[walk_idx, table_idx] += step_hashes[walk_idx]
            positions += (step_hashes >> 63).view(np.int64)
        return keys

    def _pairs(self, words: np.ndarray) -> np.ndarray:
        return ((mix64(words[:-1]) + words[1:]) >> self._pair_shift).view(np.int64)

    def _item(self, item_id: int) -> list[int]:
        return self._items[self._offsets[item_id] : self._offsets[item_id + 1]].tolist()


class QuotationIndex:
    """Extends ``item_index`` to partial matches by also indexing segments of ``segment_words`` words.

    Segments overlap by half, so an exact excerpt of 1.5 times the segment length always contains a full segment.
    """

    def __init__(
        self, item_index: EditIndex, segment_words: int, edit_rate: float, recall: float
    ) -> None:
        self._whole = item_index
        self.lengths = item_index.lengths
        stride = (segment_words + 1) // 2
        max_starts = item_index.lengths - segment_words
        self._owners, segment_idx = ragged_indices(
            np.where(max_starts > 0, -(-max_starts // stride) + 1, 0)
        )
        starts = item_index._offsets[self._owners] + np.minimum(
            segment_idx * stride, max_starts[self._owners]
        )
        segments = item_index._items[starts[:, None] + np.arange(segment_words)].ravel()
        offsets = np.arange(len(starts) + 1) * segment_words
        self._pieces = (
            EditIndex.reaching(recall, segments, offsets, edit_rate)
            if len(starts)
            else None
        )

    def search(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield the ``EditIndex.search`` matches, plus one per (text, item) pair that matches only partially.

        A partial match's edit distance is also measured against the full item, so missing words count as edits.
        """
        matches = list(self._whole.search(words, offsets))
        yield from matches
        matched_pairs = {match[:2] for match in matches}
        ends = defaultdict(list)
        for row, segment_id, _, end in (
            self._pieces.search(words, offsets) if self._pieces else ()
        ):
            ends[row, int(self._owners[segment_id])].append(end)
        for row, item_id in sorted(ends.keys() - matched_pairs):
            text = words[offsets[row] : offsets[row + 1]]
            pattern = self._whole._item(item_id)
            low = max(min(ends[row, item_id]) - 2 * len(pattern), 0)
            high = max(ends[row, item_id]) + 2 * len(pattern)
            edits, end = closest_substring(pattern, text[low:high].tolist())
            yield row, item_id, edits, low + end


def closest_substring(pattern: Sequence, text: Sequence) -> tuple[int, int]:
    """Return the minimum edit distance from ``pattern`` to a substring of ``text``, and the first best match's end.

    Uses Myers' bit-parallel algorithm (JACM 1999): each column of the dynamic programming table is stored as two
    bit vectors, marking the cells with a vertical delta of +1 and -1.
    """
    symbol_masks: dict = {}
    for pos, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << pos
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) - 1
    v_plus = full_mask
    v_minus = 0
    distance = len(pattern)
    best = distance, 0
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (((match_mask & v_plus) + v_plus) ^ v_plus) | match_mask | v_minus
        h_plus = v_minus | ~(diag_zero | v_plus)
        h_minus = v_plus & diag_zero
        distance += bool(h_plus & high_bit) - bool(h_minus & high_bit)
        best = min(best, (distance, end))
        v_plus = (h_minus << 1 | ~(diag_zero | h_plus << 1)) & full_mask
        v_minus = h_plus << 1 & diag_zero & full_mask
    return best
