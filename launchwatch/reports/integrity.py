"""Integrity checks for the stored tables. Parquet enforces no key constraints, so they are validated after writing."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchwatch.operators.joins import skew_join
from launchwatch.sources.tables import (
    COMPANIES,
    NOTIFICATIONS,
    PRODUCT_COUNTS,
    PRODUCT_LINKS,
    PRODUCTS,
    QUEUED_MESSAGES,
    STAKEHOLDERS,
    Table,
)

STORED_TABLES = (
    PRODUCTS,
    PRODUCT_COUNTS,
    COMPANIES,
    PRODUCT_LINKS,
    STAKEHOLDERS,
    NOTIFICATIONS,
)
AUDITED_TABLES = (*STORED_TABLES, QUEUED_MESSAGES)

# The columns that should uniquely identify a row in each table with a surrogate key.
NATURAL_KEYS = (
    (PRODUCT_LINKS, ["product_id"]),
    (STAKEHOLDERS, ["company_id", "user_id"]),
    (NOTIFICATIONS, ["product_id", "num_votes"]),
)

# Non-nullable columns. A link with a null company is valid: it records that no match was found.
REQUIRED_COLUMNS = (
    (PRODUCT_LINKS, ["product_id"]),
    (STAKEHOLDERS, ["company_id", "user_id"]),
    (NOTIFICATIONS, ["product_id"]),
)

# Child table, parent table, and the violation reported when the child references a key missing from the parent.
FOREIGN_KEYS = (
    (PRODUCT_COUNTS, PRODUCTS, "unknown_product"),
    (PRODUCT_LINKS, PRODUCTS, "unknown_product"),
    (NOTIFICATIONS, PRODUCTS, "unknown_product"),
    (PRODUCT_LINKS, COMPANIES, "unknown_company"),
    (STAKEHOLDERS, COMPANIES, "unknown_company"),
)


def key_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per stored row and violation: a null key, an orphaned foreign key or a duplicate natural key."""
    violation_dfs = []
    for table, columns in REQUIRED_COLUMNS:
        null_key_rows = tables[table.name].filter(
            " OR ".join(f"{column} IS NULL" for column in columns)
        )
        violation_dfs.append(_to_violation_rows(null_key_rows, table, "null_key"))
    for child, parent, violation in FOREIGN_KEYS:
        violation_dfs.append(
            _to_violation_rows(
                _find_orphans(tables[child.name], tables[parent.name], *parent.key),
                child,
                violation,
            )
        )
    for table, key in NATURAL_KEYS:
        violation_dfs.append(
            _to_violation_rows(
                _find_duplicates(tables[table.name], key, *table.key),
                table,
                "repeated_key",
            )
        )
    return reduce(DataFrame.unionByName, violation_dfs)


def count_constraint_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count invalid primary and foreign ``keys`` per table and violation. Valid tables produce no rows."""
    violation_dfs = []
    for table in AUDITED_TABLES:
        has_null = " OR ".join(f"{column} IS NULL" for column in table.key)
        invalid_keys = (
            tables[table.name]
            .groupBy(*table.key)
            .count()
            .filter(f"count > 1 OR {has_null}")
        )
        violation_dfs.append(_to_violation_rows(invalid_keys, table, "bad_primary_key"))
    for child, parent, violation in (
        *FOREIGN_KEYS,
        (QUEUED_MESSAGES, PRODUCTS, "unknown_product"),
    ):
        violation_dfs.append(
            _to_violation_rows(
                _find_orphans(tables[child.name], tables[parent.name], *parent.key),
                child,
                violation,
            )
        )
    return (
        reduce(DataFrame.unionByName, violation_dfs)
        .groupBy("table_name", "violation")
        .agg(F.expr("count(*) AS keys"))
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact row, null and distinct counts per table and column, for reconciling two copies of the data."""
    return reduce(
        DataFrame.unionByName, (_profile_table(name, df) for name, df in tables.items())
    )


def _profile_table(name: str, df: DataFrame) -> DataFrame:
    column_stats = ", ".join(
        f"struct('{column}' AS column_name, count(*) AS row_count, count(*) - count({column}) AS null_count,"
        f" count(DISTINCT {column}) AS distinct_count)"
        for column in df.columns
    )
    return df.selectExpr(f"array({column_stats}) AS figures").selectExpr(
        f"'{name}' AS table_name", "inline(figures)"
    )


def _find_orphans(
    child_df: DataFrame, parent_df: DataFrame, join_key: str
) -> DataFrame:
    return child_df.filter(f"{join_key} IS NOT NULL").join(
        parent_df, join_key, "left_anti"
    )


def _find_duplicates(
    df: DataFrame, key_columns: list[str], id_column: str
) -> DataFrame:
    key_counts = df.groupBy(*key_columns).agg(
        F.expr(f"min({id_column}) AS first_id"), F.expr("count(*) AS copies")
    )
    return skew_join(df, key_counts.filter("copies > 1"), key_columns).filter(
        f"{id_column} > first_id"
    )


def _to_violation_rows(df: DataFrame, table: Table, violation: str) -> DataFrame:
    return df.selectExpr(
        f"'{table.name}' AS table_name",
        f"{table.key[0]} AS row_id",
        f"'{violation}' AS violation",
    )
