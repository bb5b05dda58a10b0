"""Helpers for building small test tables and comparing results."""

import os
from collections import Counter
from collections.abc import Iterable, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from launchwatch.queries.statements import render_statement
from launchwatch.sources import tables
from launchwatch.sources.store import TableStore

INPUT_TABLES = (
    tables.POST_POLLS,
    tables.API_RESPONSES,
    tables.LINK_LOOKUPS,
    tables.SEARCHES,
    tables.COMPANY_ROLES,
    tables.SIGNUPS,
    tables.PRODUCTS,
    tables.PRODUCT_COUNTS,
    tables.COMPANIES,
    tables.PRODUCT_LINKS,
    tables.STAKEHOLDERS,
    tables.NOTIFICATIONS,
    tables.QUEUED_MESSAGES,
)

# Start of feed day 2024-03-11, which contains the default run time.
MIDNIGHT = datetime(2024, 3, 11, 7, tzinfo=UTC)


def at_hour(hours: float) -> datetime:
    """Return the timestamp the given number of hours after ``MIDNIGHT``."""
    return MIDNIGHT + timedelta(hours=hours)


def sample_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple | Mapping]
) -> DataFrame:
    """Create a DataFrame from tuples or dictionaries. Columns missing from a dictionary are null."""
    return spark.createDataFrame(
        _to_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def write_rows(
    path: Path, table: tables.Table, rows: Iterable[tuple | Mapping]
) -> None:
    """Write rows as one Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table.schema, rows), path)


def write_input(input_dir: Path, **rows: Iterable[tuple | Mapping]) -> str:
    """Create an input directory from rows keyed by table name. Unspecified tables are empty."""
    for table in INPUT_TABLES:
        write_rows(input_dir / f"{table.name}.parquet", table, rows.pop(table.name, []))
    assert not rows, f"unknown tables {list(rows)}"
    return str(input_dir)


class LandingZone:
    """An input directory seeded with the given rows, where each delivered batch lands as a new file."""

    def __init__(
        self, spark: SparkSession, folder: Path, **seed_rows: Iterable[tuple | Mapping]
    ) -> None:
        self.folder = folder
        self._spark = spark
        self._numbers = count()
        for table in INPUT_TABLES:
            path = folder / f"{table.name}.parquet"
            write_rows(
                path / "empty.parquet" if table.landed else path,
                table,
                seed_rows.get(table.name, []),
            )

    def deliver(self, table: tables.Table, *rows: tuple | Mapping) -> None:
        """Append rows to the table as one new Parquet file."""
        write_rows(
            self.folder / f"{table.name}.parquet" / f"{next(self._numbers):04}.parquet",
            table,
            rows,
        )

    def spoil(self, *target_tables: tables.Table) -> None:
        """Zero-fill the tables' existing files so that any job reading them fails. Preserves sizes and timestamps."""
        for file in (
            file
            for table in target_tables
            for file in (self.folder / f"{table.name}.parquet").iterdir()
        ):
            original_stat = file.stat()
            file.write_bytes(bytes(original_stat.st_size))
            os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))

    def store(self, name: str = "out") -> TableStore:
        """Return a TableStore that reads this directory and writes to the named subdirectory."""
        return TableStore(self._spark, str(self.folder), str(self.folder / name))


def count_commits(store: TableStore) -> int:
    """Return the number of commits in the output directory."""
    return len(store.output.find("commits/0*"))


def create_duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Create an in-memory DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        connection.read_parquet(f"{data_dir}/{table.name}.parquet").create_view(
            table.name
        )
    return connection


def to_multiset(rows: DataFrame | pa.Table) -> Counter:
    """Convert rows to a multiset of tuples, preserving time zones and rounding floats to ten significant digits."""
    table = rows if isinstance(rows, pa.Table) else rows.toArrow()
    return Counter(
        zip(
            *(
                [_to_hashable(value) for value in column.to_pylist()]
                for column in table.columns
            )
        )
    )


def assert_rows_equal(actual: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that the result contains exactly the expected rows, in any order."""
    actual_counts = to_multiset(actual)
    expected_counts = Counter(expected)
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not (
        unexpected or missing
    ), f"unexpected {unexpected[:3]}, missing {missing[:3]}"


def assert_matches_sql(
    actual: DataFrame | pa.Table, statement_name: str, data_dir: str
) -> None:
    """Assert that the result has the same columns and rows as the named SQL statement run in DuckDB."""
    expected = (
        create_duckdb_connection(data_dir)
        .sql(render_statement(statement_name))
        .to_arrow_table()
    )
    assert actual.schema.names == expected.schema.names
    assert_rows_equal(actual, to_multiset(expected).elements())


def snapshot(store: TableStore, *target_tables: tables.Table) -> dict[str, Counter]:
    """Return the rows of the given tables, keyed by table name. Defaults to all application tables."""
    return {
        table.name: to_multiset(store.read(table))
        for table in target_tables or tables.APPLICATION_TABLES
    }


@contextmanager
def stopped_after(store: TableStore, commits: int):
    """Allow ``commits`` commits, then interrupt the job once the next is fully staged but not yet visible."""
    original_rename = store.output.rename
    commit_counter = count()

    def rename_or_interrupt(src, dst):
        if next(commit_counter) == commits:
            raise KeyboardInterrupt
        original_rename(src, dst)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(store.output, "rename", rename_or_interrupt)
        yield


def _to_arrow_table(schema: str, rows: Iterable[tuple | Mapping]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def _to_hashable(value):
    if isinstance(value, float):
        return float(f"{value:.10g}")
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(_to_hashable, value)) if isinstance(value, list) else value
