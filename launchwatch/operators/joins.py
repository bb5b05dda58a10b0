"""Joins that tolerate heavily skewed keys."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchwatch.session import materialize

# Approximate number of rows per salt bucket on each side of a many-to-many join.
BLOCK_ROWS = 128

# Materialized input bytes per task, kept small because a many-to-many join outputs more than it reads.
_PAIRED_BYTES = 1 << 20

# Maximum number of rows (two integers each) in the Bloom filter, regardless of the number of keys.
SIEVE_WORDS = 1 << 19


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can split hot keys, including null, across tasks.

    Spark splits a skewed join only if both sides come directly from a shuffle and nothing downstream relies on its
    partitioning. That rules out the most common case here: a lookup in a table that was just aggregated to one
    row per key. Wrapping the keys in an identity expression prevents Spark from reusing a partitioning across
    the join. A side that turns out to be small is still broadcast.
    """
    keys = [on] if isinstance(on, str) else list(on)
    identity_exprs = {key: F.expr(f"greatest({key}, NULL)") for key in keys}
    return (
        left.withColumns(identity_exprs)
        .join(right.withColumns(identity_exprs), keys, how)
        .withColumns(identity_exprs)
    )


def as_lookup(rows: DataFrame) -> DataFrame:
    """Prepare a lookup table keyed on its first column, so that hot keys can be split as in ``skew_join``.

    The join would infer the null-key filter itself, but only in its own branch of the plan. Applying it here puts it
    in every branch that uses the lookup, so Spark sees identical shuffles and reuses the exchange.
    """
    key, *others = rows.columns
    return rows.selectExpr(f"greatest({key}, NULL) AS {key}", *others).filter(
        f"{key} IS NOT NULL"
    )


def left_join_lookups(rows: DataFrame, *lookups: DataFrame) -> DataFrame:
    """Left-join lookup tables from ``as_lookup`` in order, each on its first column."""
    for lookup in lookups:
        rows = rows.join(lookup, lookup.columns[0], "left")
    return rows


def many_to_many_join(
    left: DataFrame, right: DataFrame, on: str, num_partitions: int | None = None
) -> DataFrame:
    """Inner equi-join on a key that may be skewed on both sides.

    AQE sizes tasks by their input, but such a key has a small input and a very large output. Hot keys are therefore
    salted into buckets on each side, and every pair of buckets is joined separately. If ``right`` is within the
    session's broadcast threshold, repartitioning ``left`` is enough and no key counts are needed.
    The work is spread over ``num_partitions`` tasks, by default the session's number of shuffle partitions.
    """
    num_partitions = num_partitions or int(
        left.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    if _fits_broadcast(right):
        return left.repartition(num_partitions, F.xxhash64(*left.columns)).join(
            F.broadcast(right), on
        )

    tagged_keys = left.selectExpr(on, "true AS is_left").unionByName(
        right.selectExpr(on, "false AS is_left")
    )
    bucket_counts = tagged_keys.groupBy(on).agg(
        F.expr(f"ceil(count_if(is_left) / {BLOCK_ROWS}) AS _left"),
        F.expr(f"ceil(count_if(NOT is_left) / {BLOCK_ROWS}) AS _right"),
    )
    hot_keys = materialize(
        bucket_counts.filter(f"{on} IS NOT NULL AND _left * _right > 1")
    )

    def add_salt(rows: DataFrame, salt_col: str, other_salt_col: str) -> DataFrame:
        return (
            skew_join(rows.filter(f"{on} IS NOT NULL"), hot_keys, on, "left")
            .withColumn(
                salt_col,
                F.pmod(F.xxhash64(*rows.columns), F.expr(f"coalesce({salt_col}, 1)")),
            )
            .withColumn(
                other_salt_col,
                F.expr(f"explode(sequence(0, coalesce({other_salt_col}, 1) - 1))"),
            )
            .repartition(num_partitions, on, "_left", "_right")
            # Spark would increase a shuffle directly below the join to the session's partition count.
            .withColumnsRenamed({"_left": "_down", "_right": "_across"})
        )

    joined = add_salt(left, "_left", "_right").join(
        add_salt(right, "_right", "_left"), [on, "_down", "_across"]
    )
    return joined.drop("_down", "_across")


def estimate_join_partitions(*inputs: DataFrame) -> int:
    """Estimate partitions for a ``many_to_many_join`` from the size of materialized inputs, at least one per core."""
    num_cores = inputs[0].sparkSession.sparkContext.defaultParallelism
    return max(num_cores, math.ceil(sum(map(_size, inputs)) / _PAIRED_BYTES))


def filter_by_keys(
    rows: DataFrame, column: str, keys_df: DataFrame, value: str | None = None
) -> DataFrame:
    """Keep rows whose ``column`` appears in the ``value`` column of ``keys_df``, by default the one of the same name.

    Apply this before decoding or aggregating a lookup table to limit that work to the requested keys.
    """
    keys = keys_df.selectExpr(f"{value or column} AS {column}")
    if _fits_broadcast(keys):
        return rows.join(F.broadcast(keys), column, "left_semi")
    return skew_join(rows, keys.distinct(), column, "left_semi")


def prefilter_by_keys(rows: DataFrame, column: str, keys_df: DataFrame) -> DataFrame:
    """Keep rows whose ``column`` is in the materialized ``keys_df``, plus false positives, without shuffling them.

    Apply this before the exact join to avoid shuffling wide rows that have no match. Each key sets three bits of one
    word, as in a Bloom filter; the false positive rate grows as more keys share each word.
    """
    keys = keys_df.select(column)
    if _fits_broadcast(keys):
        return filter_by_keys(rows, column, keys)
    key_hash = f"xxhash64({column})"
    word_index = F.expr(f"pmod({key_hash}, {SIEVE_WORDS})")
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
            for shift in (40, 46, 52)
        )
    )
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    return rows.join(
        F.broadcast(bloom_filter),
        [word_index == F.col("_word"), mask.bitwiseAND(F.col("_bits")) == mask],
        "left_semi",
    )


def broadcast_or_deduplicate(keys: DataFrame) -> DataFrame:
    """Prepare the right side of a semi or anti join: broadcast it if small enough, otherwise deduplicate it."""
    return F.broadcast(keys) if _fits_broadcast(keys) else keys.distinct()


def with_match_flag(
    rows: DataFrame, others: DataFrame, on: str, flag_col: str
) -> DataFrame:
    """Add the boolean column ``flag_col``, true if any row of ``others`` has the same non-null value of ``on``."""
    flagged_keys = others.select(on).distinct().selectExpr(on, f"true AS {flag_col}")
    return skew_join(rows, flagged_keys, on, "left").withColumn(
        flag_col, F.expr(f"{flag_col} IS NOT NULL")
    )


def _fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size is within Spark's auto-broadcast threshold."""
    return (
        _size(rows)
        <= rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _size(rows: DataFrame) -> int:
    """Return Spark's size estimate in bytes, derived from the input file sizes."""
    return int(str(rows._jdf.queryExecution().analyzed().stats().sizeInBytes()))
