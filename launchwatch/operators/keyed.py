"""Deduplicate rows by key and merge them into a table.

Deduplication always selects a whole row: its nulls are never filled in from another row. It is implemented as an
aggregate, so partial aggregation reduces a hot key to one row per task before the shuffle.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from launchwatch.operators.joins import broadcast_or_deduplicate, skew_join

# Defines "earliest" and "latest" for landed rows. Data can arrive late, so seq only breaks ties.
OBSERVATION_ORDER = ("observed_at", "seq")


def earliest_struct(
    columns: Iterable[str], order: Sequence[str] = OBSERVATION_ORDER
) -> Column:
    """Return an aggregate expression for a struct of ``columns`` from the first row in ``order``."""
    return F.expr(f"min_by(struct({', '.join(columns)}), struct({', '.join(order)}))")


def latest_struct(
    columns: Iterable[str], order: Sequence[str] = OBSERVATION_ORDER
) -> Column:
    """Return an aggregate expression for a struct of ``columns`` from the last row in ``order``."""
    return F.expr(f"max_by(struct({', '.join(columns)}), struct({', '.join(order)}))")


def earliest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    columns: Iterable[str],
    order: Sequence[str] = OBSERVATION_ORDER,
) -> DataFrame:
    """Return ``keys`` and ``columns`` from the earliest row for each key."""
    return (
        df.groupBy(*keys)
        .agg(earliest_struct(columns, order).alias("_row"))
        .selectExpr(*keys, "_row.*")
    )


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    columns: Iterable[str],
    order: Sequence[str] = OBSERVATION_ORDER,
) -> DataFrame:
    """Return ``keys`` and ``columns`` from the latest row for each key."""
    return (
        df.groupBy(*keys)
        .agg(latest_struct(columns, order).alias("_row"))
        .selectExpr(*keys, "_row.*")
    )


def filter_newer_than(df: DataFrame, applied: DataFrame, key: str) -> DataFrame:
    """Keep rows observed after their key's row in ``applied``, or whose key is new. Keys are unique in ``applied``."""
    order_sql = f"struct({', '.join(OBSERVATION_ORDER)})"
    joined = skew_join(
        df, applied.selectExpr(key, f"{order_sql} AS _applied"), key, "left"
    )
    return joined.filter(f"_applied.seq IS NULL OR {order_sql} > _applied").selectExpr(
        *df.columns
    )


def top_n_per_key(
    df: DataFrame, key: str, order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per key with their rank (``place``). Spark also limits before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return df.withColumn("place", rank).filter(f"place <= {limit:d}")


def anti_join(
    incoming: DataFrame, current: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the incoming rows whose key is not in ``current``, which may contain duplicate keys."""
    return incoming.join(
        broadcast_or_deduplicate(current.selectExpr(*keys)), list(keys), "left_anti"
    )


def insert_if_absent(
    current: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Insert incoming rows with new keys, flagged ``is_new`` (first write wins). Keys must be unique on each side."""
    inserts = incoming.join(current, list(keys), "left_anti")
    return current.selectExpr("*", "false AS is_new").unionByName(
        inserts.selectExpr("*", "true AS is_new")
    )


def update_matched(
    current: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Update the columns present in ``incoming`` for all current rows with a matching key, without inserting.

    Keys must be unique in ``incoming``. ``outcome`` is 'updated' or 'kept'.
    """
    value_cols = [column for column in incoming.columns if column not in keys]
    updates = incoming.selectExpr(*keys, f"struct({', '.join(value_cols)}) AS _new")
    update_exprs = {
        name: f"if(_new IS NULL, {name}, _new.{name}) AS {name}" for name in value_cols
    }
    return skew_join(current, updates, keys, "left").selectExpr(
        *(update_exprs.get(name, name) for name in current.columns),
        "if(_new IS NULL, 'kept', 'updated') AS outcome",
    )


def upsert(current: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Update or insert whole rows (last write wins). Keys must be unique on each side.

    ``outcome`` is 'inserted', 'updated' or 'kept', and the struct ``previous`` holds the values before the upsert.
    """
    values_sql = f"struct({', '.join(column for column in current.columns if column not in keys)})"
    return (
        current.selectExpr(*keys, f"{values_sql} AS previous")
        .join(incoming.selectExpr(*keys, f"{values_sql} AS _new"), list(keys), "full")
        .selectExpr(
            *keys,
            "coalesce(_new, previous) AS _row",
            "previous",
            "CASE WHEN previous IS NULL THEN 'inserted' WHEN _new IS NULL THEN 'kept' ELSE 'updated' END AS outcome",
        )
        .selectExpr(*keys, "_row.*", "previous", "outcome")
    )


def mark_attempted(attempted_keys: DataFrame, processed: DataFrame) -> DataFrame:
    """Add the keys of the ``processed`` rows to ``attempted_keys`` and deduplicate."""
    return attempted_keys.unionByName(
        processed.select(*attempted_keys.columns)
    ).distinct()
