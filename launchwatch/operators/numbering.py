"""Gapless row numbering and rate-limited scheduling over a whole table, without moving it to a single partition.

Rows are range-partitioned, and each partition's offset is computed from one summary row per preceding partition. The
partitions are materialized first, so a retried task cannot see different ranges from the ones that were summarized.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from launchwatch.session import materialize


def number_rows(
    df: DataFrame, order: Sequence[Column | str], output_col: str, after: int | None = 0
) -> DataFrame:
    """Add row numbers as ``output_col``, starting at ``after + 1`` (1 by default). ``order`` must have no ties."""
    return _with_row_numbers(df, order, output_col, after or 0).drop("_range")


def assign_serial_ids(
    new_rows: DataFrame, existing: DataFrame, id_col: str, order: Sequence[str]
) -> DataFrame:
    """Assign consecutive ids to new rows in ``order``, starting after the largest existing id."""
    return number_rows(
        new_rows, order, id_col, after=existing.agg(F.max(id_col)).first()[0]
    )


def pace(
    df: DataFrame,
    order: Sequence[str],
    ready_at: Column,
    interval: int,
    start_at: int,
    output_col: str,
) -> DataFrame:
    """Schedule rows in ``order`` at least ``interval`` apart, adding the scheduled time as ``output_col``.

    Each row gets the earliest such time at or after both ``start_at`` and ``ready_at``. No sequential loop is needed:
    row n is scheduled n intervals after the running maximum of ``ready_at - k * interval`` over rows k up to n.
    """
    numbered = _with_row_numbers(df, order, "_turn", after=-1).withColumn(
        "_lead", ready_at - F.col("_turn") * interval
    )
    partition_maxima = dict(numbered.groupBy("_range").agg(F.max("_lead")).collect())
    prefix_maxima = accumulate(
        (
            partition_maxima.get(partition_id, start_at)
            for partition_id in range(max(partition_maxima, default=0))
        ),
        max,
        initial=start_at,
    )
    running_max = F.max("_lead").over(Window.partitionBy("_range").orderBy("_turn"))
    scheduled_at = (
        F.greatest(running_max, F.expr(_range_lookup_expr(prefix_maxima)))
        + F.col("_turn") * interval
    )
    return numbered.select(*df.columns, scheduled_at.alias(output_col))


def _with_row_numbers(
    df: DataFrame, order: Sequence[Column | str], output_col: str, after: int
) -> DataFrame:
    partitioned = materialize(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _mark",
        )
    )
    partition_stats = sorted(
        partitioned.groupBy("_range").agg(F.min("_mark"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    for partition_id, first_id, row_count in partition_stats:
        offsets[partition_id] = after + 1 - first_id
        after += row_count
    return partitioned.selectExpr(
        *df.columns, "_range", f"_mark + {_range_lookup_expr(offsets)} AS {output_col}"
    )


def _range_lookup_expr(values) -> str:
    return f"array({', '.join(f'{value}L' for value in values)})[_range]"
