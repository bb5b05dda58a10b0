"""Shared query helpers."""

from collections.abc import Container
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from launchwatch.session import create_scratch_folder
from launchwatch.sources.store import TableStore
from launchwatch.sources.tables import Table

# Default query run time. Queries never read the system clock, so results are reproducible.
DEFAULT_AS_OF = datetime(2024, 3, 11, 20, tzinfo=UTC)


def read(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Read the given tables from ``data_dir``."""
    store = TableStore(spark, data_dir)
    return [store.read(table) for table in tables]


def create_scratch_store(
    spark: SparkSession, data_dir: str, ignore: Container[Table] = ()
) -> TableStore:
    """Create a store that reads from ``data_dir`` and writes changes to a new scratch folder."""
    return TableStore(spark, data_dir, create_scratch_folder(spark, "trial"), ignore)


def with_is_new(after: DataFrame, before: DataFrame, key: str) -> DataFrame:
    """Add an ``is_new`` column to ``after`` that flags rows whose key is not in ``before``."""
    existing_keys = before.selectExpr(key, "false AS is_new")
    return after.join(existing_keys, key, "left").withColumn(
        "is_new", F.expr("is_new IS NULL")
    )
