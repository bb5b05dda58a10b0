"""Ordered window functions over skewed keys.

A window partitioned by key sorts all rows of a key in one task, and one pinned product can account for a large
share of a table. ``SkewAwareWindow`` detects such hot keys by sampling and range-partitions each into slices.
The window runs per slice, and its results are merged with one partial aggregate row per slice of the same key.
Sampling only determines the slice boundaries; results are always exact.

Narrow rows compress well in a shuffle, but a task buffers them once per sort order. The task count is therefore
based on the row count, rather than on the compressed size that Spark would use.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchwatch.session import materialize

# Approximate maximum number of rows per task.
ROWS_PER_TASK = 250_000

# Target number of slices per shuffle partition or task, and the slice size below which splitting is not worthwhile.
SLICES_PER_PARTITION = 4
MIN_SLICE_ROWS = 1_000

# Number of samples between a key's slice boundaries. Higher values give more evenly sized slices.
_SAMPLES_PER_SLICE = 8

_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
_COALESCE_TEMPLATE = "coalesce({own}, {others})"
_SUM_TEMPLATE = "coalesce({own}, 0) + coalesce({others}, 0)"


@dataclass(frozen=True)
class WindowAggregate:
    """An aggregate of ``value`` over the preceding or following rows of a key, defined by three SQL templates.

    ``window`` evaluates it within a slice, ``total`` computes the partial aggregate of a whole slice, and ``merge``
    combines the result for a row's own slice with the result for the other slices.
    """

    value: str
    window: str
    total: str
    merge: str

    def over(
        self, value: str, partition_cols: Sequence[str], order: Sequence[str]
    ) -> str:
        """Build the SQL window expression for ``value``."""
        prefix = f"PARTITION BY {', '.join(partition_cols)} ORDER BY "
        descending = ", ".join(f"{column} DESC" for column in order)
        return self.window.format(
            value=value,
            forwards=prefix + ", ".join(order),
            backwards=prefix + descending,
        )


def lag_row(*columns: str) -> WindowAggregate:
    """Select a struct of ``columns`` from the previous row, or null for a key's first row."""
    return WindowAggregate(
        f"struct({', '.join(columns)})",
        "lag({value}) OVER ({forwards})",
        "max_by({value}, {at})",
        _COALESCE_TEMPLATE,
    )


def lead_row(*columns: str) -> WindowAggregate:
    """Select a struct of ``columns`` from the next row, or null for a key's last row."""
    return WindowAggregate(
        f"struct({', '.join(columns)})",
        "lead({value}) OVER ({forwards})",
        "min_by({value}, {at})",
        _COALESCE_TEMPLATE,
    )


def count_preceding() -> WindowAggregate:
    """Count the preceding rows."""
    return WindowAggregate(
        "1",
        f"sum({{value}}) OVER ({{forwards}} {_PRECEDING_FRAME})",
        "sum({value})",
        _SUM_TEMPLATE,
    )


def count_following() -> WindowAggregate:
    """Count the following rows as the total minus the running count, which avoids a descending sort."""
    remaining_expr = f"sum({{value}}) OVER ({{forwards}} {_UNBOUNDED_FRAME}) - sum({{value}}) OVER ({{forwards}} ROWS UNBOUNDED PRECEDING)"
    return WindowAggregate("1", remaining_expr, "sum({value})", _SUM_TEMPLATE)


def max_preceding(column: str) -> WindowAggregate:
    """Compute the maximum of ``column`` over the preceding rows."""
    return WindowAggregate(
        column,
        f"max({{value}}) OVER ({{forwards}} {_PRECEDING_FRAME})",
        "max({value})",
        "greatest({own}, {others})",
    )


def min_following(column: str) -> WindowAggregate:
    """Compute the minimum of ``column`` over the following rows."""
    return WindowAggregate(
        column,
        f"min({{value}}) OVER ({{backwards}} {_PRECEDING_FRAME})",
        "min({value})",
        "least({own}, {others})",
    )


class SkewAwareWindow:
    """An ordered window partitioned by ``key`` that splits the hot keys in ``rows`` into slices.

    The key must be non-null, and the ``order`` columns must be non-null integers or timestamps. The input is
    scanned several times, so materialize a narrow projection first if it is wide or expensive to compute.
    """

    def __init__(self, rows: DataFrame, key: str, order: Sequence[str]) -> None:
        self._key = key
        self._order = order
        dtypes = dict(rows.dtypes)
        order_exprs = [
            f"unix_micros({name})" if dtypes[name] == "timestamp" else f"bigint({name})"
            for name in order
        ]
        self._position = f"array(xxhash64({key}), {', '.join(order_exprs)})"

        count = rows.count()
        cores = rows.sparkSession.sparkContext.defaultParallelism
        self._tasks = (
            cores * math.ceil(count / ROWS_PER_TASK / cores)
            if count > ROWS_PER_TASK
            else None
        )
        sample = self._sample(rows, count)
        samples_by_key = (
            list(positions)
            for _, positions in groupby(sample, key=lambda position: position[0])
        )
        self._cuts = [
            boundary
            for positions in samples_by_key
            for boundary in positions[_SAMPLES_PER_SLICE::_SAMPLES_PER_SLICE]
        ]
        self._has_hot_row = any(
            start == end for start, end in zip(sample, sample[_SAMPLES_PER_SLICE:])
        )

    def thin_out(self, rows: DataFrame) -> DataFrame:
        """Add ``copies``, the number of input rows that each output row represents. Duplicates may remain.

        Identical rows cannot be split across slices. Pre-aggregating them costs a shuffle, so it is only done when
        the sample shows enough duplicates to cause skew.
        """
        if self._has_hot_row:
            return rows.groupBy(*rows.columns).agg(F.expr("count(*) AS copies"))
        return rows.selectExpr("*", "1L AS copies")

    def distinct(self, rows: DataFrame) -> DataFrame:
        """Deduplicate rows using the same shuffle that a subsequent ``fold`` requires."""
        if not self._cuts:
            return self._dealt(rows, [self._key]).distinct()
        return self._dealt(
            self._sliced(self.thin_out(rows).drop("copies")), [self._key, "_slice"]
        ).distinct()

    def fold(self, rows: DataFrame, **aggregates: WindowAggregate) -> DataFrame:
        """Add one column per window aggregate.

        If any key was split, the result also keeps ``_slice`` so that another ``fold`` needs no second shuffle.
        """
        partition_cols = [self._key, "_slice"] if self._cuts else [self._key]
        rows = self._sliced(rows) if self._cuts else rows
        window_exprs = [
            f"{agg.over(agg.value, partition_cols, self._order)} AS {name}"
            for name, agg in aggregates.items()
        ]
        windowed = (
            self._dealt(rows, partition_cols) if self._tasks else rows
        ).selectExpr("*", *window_exprs)
        if self._cuts:
            # Safe to broadcast: at most one row per hot-key slice, so it scales with partition count, not row count.
            windowed = windowed.join(
                F.broadcast(self._other_slices(rows, aggregates)),
                partition_cols,
                "left",
            )
        merge_exprs = (
            f"{agg.merge.format(own=name, others=f'_{name}' if self._cuts else 'NULL')} AS {name}"
            for name, agg in aggregates.items()
        )
        return windowed.selectExpr(*rows.columns, *merge_exprs)

    def _dealt(self, rows: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        """Repartition by ``partition_cols``. Spark skips the shuffle if the partitioning already matches."""
        return (
            rows.repartition(self._tasks, *partition_cols)
            if self._tasks
            else rows.repartition(*partition_cols)
        )

    def _sample(self, rows: DataFrame, count: int) -> list[list[int]]:
        """Return sorted sample positions: a fixed number per shuffle partition, or per task if there are more tasks."""
        num_partitions = max(
            int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            self._tasks or 1,
        )
        rows_per_slice = max(
            count / (SLICES_PER_PARTITION * num_partitions), MIN_SLICE_ROWS
        )
        sampled = rows.sample(
            min(_SAMPLES_PER_SLICE / rows_per_slice, 1.0), seed=0
        ).selectExpr(self._position)
        return sorted(position for (position,) in sampled.collect())

    def _sliced(self, rows: DataFrame) -> DataFrame:
        return (
            rows
            if "_slice" in rows.columns
            else rows.withColumn("_slice", self._slice())
        )

    def _is_hot(self) -> Column:
        hashes = ", ".join(
            f"{key_hash}L"
            for key_hash in sorted({boundary[0] for boundary in self._cuts})
        )
        return F.expr(f"xxhash64({self._key}) IN ({hashes})")

    def _slice(self) -> Column:
        """Compute a hot-key row's slice index, the number of boundaries before it, by binary search."""
        boundaries = F.from_json(F.lit(json.dumps(self._cuts)), "array<array<bigint>>")
        steps = F.lit(
            [1 << bit for bit in reversed(range(len(self._cuts).bit_length()))]
        )

        def binary_search(position: Column) -> Column:
            def advance(index: Column, step: Column) -> Column:
                return F.when(
                    F.try_element_at(boundaries, index + step) < position, index + step
                ).otherwise(index)

            return F.aggregate(steps, F.lit(0), advance)

        return F.when(
            self._is_hot(),
            F.transform(F.array(F.expr(self._position)), binary_search)[0],
        ).otherwise(0)

    def _other_slices(
        self, rows: DataFrame, aggregates: dict[str, WindowAggregate]
    ) -> DataFrame:
        """For each slice of a hot key, compute each aggregate over that key's preceding or following slices."""
        sort_key = f"struct({', '.join(self._order)})"
        partial_aggs = [
            F.expr(f"{agg.total.format(value=agg.value, at=sort_key)} AS _{name}")
            for name, agg in aggregates.items()
        ]
        window_exprs = [
            f"{agg.over(f'_{name}', [self._key], ['_slice'])} AS _{name}"
            for name, agg in aggregates.items()
        ]
        slices = (
            rows.filter(self._is_hot()).groupBy(self._key, "_slice").agg(*partial_aggs)
        )
        return slices.selectExpr(self._key, "_slice", *window_exprs)


def build_scd2_history(
    rows: DataFrame, key: str, order: Sequence[str], tracked_cols: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history by collapsing each key's consecutive rows with equal ``tracked_cols``.

    Returns the key, ``version_number``, the tracked columns, ``valid_from``, ``valid_to`` and each version's row
    count as ``observations``. Validity intervals use the first ``order`` column. Comparisons are null-safe, and
    rows are deduplicated on the key, order and tracked columns.
    """
    rows = materialize(rows.select(key, *order, *tracked_cols))
    window = SkewAwareWindow(rows, key, order)
    version_starts = window.fold(
        window.distinct(rows),
        before=lag_row(*tracked_cols),
        remaining=count_following(),
    ).filter(f"before IS NULL OR before != struct({', '.join(tracked_cols)})")
    return window.fold(
        version_starts, after=lead_row(order[0], "remaining"), earlier=count_preceding()
    ).selectExpr(
        key,
        "earlier + 1 AS version_number",
        *tracked_cols,
        f"{order[0]} AS valid_from",
        f"after.{order[0]} AS valid_to",
        "remaining - coalesce(after.remaining, -1) AS observations",
    )
