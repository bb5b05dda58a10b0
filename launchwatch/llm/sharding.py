"""Partition a corpus into shards, minimising the largest shard and keeping identical texts together."""

from bisect import bisect_left, bisect_right
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchwatch.llm.corpus import (
    deduplicate_by_id,
    checkpoint_to_scratch,
    select_texts,
    with_offsets,
)
from launchwatch.operators.joins import skew_join

# Number of boundaries sampled from a range of groups in each search round.
FAN_OUT = 1024


def assign_shards(
    docs: DataFrame, shards: int = 40, row_overhead: int = 16
) -> DataFrame:
    """Return each ``doc_id`` with its ``size``, ``text_crc32``, ``shard`` and consecutive ``slot`` within the shard.

    A document's size is its UTF-8 byte length plus ``row_overhead``. Identical texts form one atomic group, groups are
    ordered by their smallest id, and each shard is a contiguous range of groups. The largest shard is minimal over all
    such partitions. Within that capacity the shards are as balanced as possible, and a shard is empty only if there
    are fewer groups than shards.

    Null and empty texts form one group. Rows with a null id are dropped and the rest are deduplicated by id. A very
    long text is hashed whole in the task that reads it and is never split, so the largest shard is at least that large.
    """
    if shards < 1 or row_overhead < 1:
        raise ValueError("there must be a shard, and a row must have a size")
    doc_stats = checkpoint_to_scratch(
        deduplicate_by_id(select_texts(docs)).select(
            "doc_id",
            (F.octet_length("text").cast("long") + row_overhead).alias("size"),
            F.crc32("text").alias("text_crc32"),
            F.unhex(F.sha2("text", 256)).alias("digest"),
        )
    )
    digest_counts = doc_stats.groupBy("digest").agg(
        F.min("doc_id").alias("leader"), F.count("*").alias("copies")
    )
    grouped = skew_join(doc_stats, digest_counts.filter("copies > 1"), "digest", "left")
    grouped = grouped.selectExpr(
        "doc_id", "size", "text_crc32", "coalesce(leader, doc_id) AS leader"
    )
    ranked = checkpoint_to_scratch(
        with_offsets(
            grouped,
            ["leader", "doc_id"],
            offset="size",
            row="1",
            rank="int(doc_id = leader)",
        )
    )

    totals = ranked.agg(
        F.count_if(F.expr("doc_id = leader")), F.sum("size"), F.count("*")
    ).first()
    cuts = (
        _Boundaries(ranked.filter("doc_id = leader"), *totals).best_cuts(shards)
        if totals[0]
        else [0]
    )
    shard = _range_index_sql("row", cuts, 0, len(cuts))
    slot = F.col("row") - F.expr(
        f"array({', '.join(f'{cut}L' for cut in cuts)})[shard]"
    )
    return ranked.withColumn("shard", F.expr(shard)).select(
        "doc_id", "size", "text_crc32", "shard", slot.alias("slot")
    )


class _Boundaries:
    """Group start offsets in bytes, held in a DataFrame and collected to the driver as the search needs them.

    A range of groups that has not been collected is assumed to be splittable anywhere, so the capacity found is a
    lower bound. If all cut points at that capacity fall on real boundaries, it is feasible and hence optimal.
    Otherwise the ranges containing them are sampled more finely and the search is repeated. One round collects at most
    ``3 * FAN_OUT`` boundaries per shard, regardless of corpus size.
    """

    def __init__(self, starts: DataFrame, groups: int, size: int, rows: int) -> None:
        self._starts = starts.select("offset", "rank", "row")
        self._groups = groups
        self._size = size
        self._known = {size: (groups, rows)}
        self._offsets: list[int] = []
        self._guessed: set[tuple[int, int]] = set()

    def best_cuts(self, shards: int) -> list[int]:
        """Return the index of the first row of each non-empty shard."""
        shards = min(shards, self._groups)
        self._read(
            _is_sampled_rank([(0, self._groups)])
            | (F.col("rank") >= self._groups - shards)
        )
        while True:
            capacity = bisect_left(
                range(self._size + 1),
                True,
                key=lambda candidate: self._fits(candidate, shards),
            )
            self._guessed.clear()
            cuts = self._even_cuts(capacity, shards)
            if not self._guessed:
                return [self._known[cut][1] for cut in cuts]
            self._read(_is_sampled_rank(self._guessed))

    def _fits(self, capacity: int, shards: int) -> bool:
        """Return whether all groups fit when each shard is greedily filled up to ``capacity``."""
        offset = 0
        for _ in range(shards):
            offset = self._around(offset + capacity)[0]
        return offset == self._size

    def _even_cuts(self, capacity: int, shards: int) -> list[int]:
        """Choose balanced cut points, each bounded by greedy packing from the end and from the previous cut."""
        lower_bounds = [self._size]
        for _ in range(shards - 1):
            lower_bounds.append(self._around(lower_bounds[-1] - capacity)[1])
        cuts = [0]
        for remaining in range(shards - 1, 0, -1):
            start = cuts[-1]
            low, high = max(lower_bounds[remaining], start + 1), min(
                start + capacity, self._offsets[-1 - remaining]
            )
            target = min(
                max(start + (self._size - start) // (remaining + 1), low), high
            )
            candidates = [cut for cut in self._around(target) if low <= cut <= high]
            cuts.append(min(candidates, key=lambda cut: abs(cut - target)))
        return cuts

    def _around(self, offset: int) -> tuple[int, int]:
        """Return the nearest boundaries at or before, and at or after, ``offset``.

        Inside an uncollected range, treat the offset itself as a boundary and mark the range for refinement.
        """
        offset = min(max(offset, 0), self._size)
        before = self._offsets[bisect_right(self._offsets, offset) - 1]
        after = self._offsets[bisect_left(self._offsets, offset)]
        rank_range = self._known[before][0], self._known[after][0]
        if rank_range[1] - rank_range[0] <= 1:
            return before, after
        self._guessed.add(rank_range)
        return offset, offset

    def _read(self, predicate: Column) -> None:
        self._known.update(
            {
                offset: (rank, row)
                for offset, rank, row in self._starts.filter(predicate).collect()
            }
        )
        self._offsets = sorted(self._known)


def _is_sampled_rank(rank_ranges) -> Column:
    """Build a predicate for up to ``FAN_OUT`` evenly spaced ranks per range, on a grid of powers of ``FAN_OUT``."""
    pages_by_step: dict[int, list[int]] = {}
    for start, end in rank_ranges:
        step = 1
        while start // (step * FAN_OUT) != (end - 1) // (step * FAN_OUT):
            step *= FAN_OUT
        pages_by_step.setdefault(step, []).append(start // (step * FAN_OUT))
    return F.expr(
        " OR ".join(
            f"rank % {step} = 0 AND rank div {step * FAN_OUT} IN ({', '.join(map(str, pages))})"
            for step, pages in pages_by_step.items()
        )
    )


def _range_index_sql(column: str, starts: Sequence[int], low: int, high: int) -> str:
    """Build SQL that binary-searches ``starts[low:high]`` for the index of the last value at or below ``column``."""
    if high - low == 1:
        return str(low)
    middle = (low + high) // 2
    below = _range_index_sql(column, starts, low, middle)
    above = _range_index_sql(column, starts, middle, high)
    return f"if({column} < {starts[middle]}, {below}, {above})"
