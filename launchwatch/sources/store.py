"""Versioned Parquet table storage with atomic multi-table commits.

The input directory holds each table as ``NAME.parquet`` and is never modified. Spark cannot update Parquet in
place, so a job writes all of its table changes to one new, numbered commit directory::

    OUTPUT/commits/00000001/products.whole/             a full copy of the table
    OUTPUT/commits/00000002/products.added/             appended rows
    OUTPUT/commits/00000003/products.newer/             upserted rows, which replace earlier rows with the same key
    OUTPUT/commits/00000004/products.00000003.whole/    a compacted copy of the table as of commit 3

A commit is written to a staging directory and renamed to its version number once complete. A job that fails
midway therefore changes nothing, and nothing is ever overwritten. An output directory allows one writer at a time.
After a table's first write, only changed rows (if any) are written until ``consolidate`` compacts the table.
Large writes are range-partitioned, so the cost of ``lookup`` scales with the request rather than the table size.
"""

import logging
from collections import defaultdict
from collections.abc import Container, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from launchwatch.operators.joins import broadcast_or_deduplicate, skew_join
from launchwatch.session import concurrently, materialize
from launchwatch.sources import ranges
from launchwatch.sources.folders import Folder, TemporaryFolder
from launchwatch.sources.ranges import (
    AfterTimestamp,
    LookupKeys,
    RangePartitionedFolder,
)
from launchwatch.sources.tables import Table

_log = logging.getLogger(__name__)

_WHOLE, _ADDED, _NEWER = "whole", "added", "newer"
_COMMITS = "commits/[0-9]*"
_COMMIT_ID_EXPR = (
    "left(substring_index(_metadata.file_path, '/commits/', -1), 8) AS _commit"
)

# A Parquet directory with no rows is always smaller than this.
_NON_EMPTY_THRESHOLD_BYTES = 1 << 14


@dataclass(frozen=True)
class Change:
    """A pending write to a table. Created by ``replace``, ``append``, ``supersede`` or ``update``."""

    table: Table
    rows: DataFrame
    kind: str
    result: DataFrame | None = None


def replace(table: Table, rows: DataFrame) -> Change:
    """Build a change that replaces the whole table with ``rows``."""
    return Change(table, table.checked(rows), _WHOLE)


def append(table: Table, rows: DataFrame) -> Change:
    """Build a change that appends ``rows`` to the table."""
    return Change(table, table.checked(rows), _ADDED)


def supersede(
    table: Table, rows: DataFrame, removed: DataFrame | None = None
) -> Change:
    """Build a change that upserts ``rows`` by key and deletes existing rows whose key appears in ``removed``."""
    rows = table.checked(rows)
    if removed is not None:
        rows = rows.unionByName(
            table.checked(removed).selectExpr("*", "true AS _removed"),
            allowMissingColumns=True,
        )
    return Change(table, rows, _NEWER)


def update(table: Table, result_df: DataFrame, changed: str) -> Change:
    """Build an upsert of the rows that match the condition ``changed``. ``result_df`` is the full updated table."""
    rows = result_df.filter(changed).selectExpr(*table.columns)
    return Change(
        table, table.checked(rows), _NEWER, result_df.selectExpr(*table.columns)
    )


class _AllTables:
    def __contains__(self, table: object) -> bool:
        return True


# Pass as ``ignore`` to read only landed data from the input directory.
ALL_STORED_TABLES = _AllTables()


class TableStore:
    """The tables in an input directory, with the commits in an output directory applied on top.

    The input directory may be the output of earlier runs, or the same as the output directory. Stored tables
    listed in ``ignore`` are not read from the input, so they start empty. ``landing`` overrides the paths of
    landed tables, by table name.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        output_dir: str | None = None,
        ignore: Container[Table] = (),
        landing: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self._input = Folder(spark, input_dir)
        self._output = Folder(spark, output_dir) if output_dir else None
        self._ignored = ignore
        self._landing = landing or {}
        self._opened: dict[str, dict[str, RangePartitionedFolder]] = {}

    @property
    def output(self) -> Folder:
        """The directory that commits are written to."""
        if self._output is None:
            raise ValueError("this store was opened without an output folder")
        return self._output

    def input_path(self, table: Table) -> str:
        """Return the path of the input file or directory for ``table``."""
        return self._landing.get(table.name, f"{self._input.path}/{table.name}.parquet")

    def has_written(self, table: Table) -> bool:
        """Return whether any commit in the output directory contains ``table``."""
        return bool(_list_active_parts(self._output, table))

    def has(self, table: Table) -> bool:
        """Return whether a stored table exists in either the input or the output directory."""
        return bool(self._parts(table))

    def read(self, table: Table) -> DataFrame:
        """Read the table's current snapshot with its declared schema. Later commits do not affect the result."""
        if table.landed:
            return self._scan(table, [self.input_path(table)])
        return self._read_parts(table, self._parts(table))

    def lookup(
        self,
        table: Table,
        predicate: LookupKeys | AfterTimestamp,
        by: str | None = None,
    ) -> DataFrame:
        """Return the current rows that match ``predicate`` on the column ``by`` (default: the first in ``sorted_by``).

        A column queried with ``LookupKeys`` must have the same value in every version of a row.
        """
        column = by or table.sorted_by[0]
        parts = self._open(table)
        if not parts:
            return table.empty(self.spark)
        rows = self._select(table, parts.values(), column, predicate)
        upsert_parts = [part for path, part in parts.items() if path.endswith(_NEWER)]
        if not upsert_parts:
            return rows.selectExpr(*table.columns)
        if isinstance(predicate, AfterTimestamp):
            # A newer version of a row may have a different timestamp, so look it up by key.
            rows = materialize(rows)
            column = table.sorted_by[0]
            predicate = LookupKeys(rows, column)
        return _resolve_current_rows(
            table, rows, self._select(table, upsert_parts, column, predicate)
        )

    def greatest(self, table: Table) -> dict[str, object]:
        """Return the maximum value written to each ``rising`` column from the last full copy onward, or None."""
        parts = self._open(table)
        if not parts:
            return dict.fromkeys(table.rising)
        stats_dfs = {
            path: part.peaks()
            for path, part in parts.items()
            if part.is_sorted_by(table.sorted_by[0])
        }
        unindexed_df = self._scan(
            table, [path for path in parts if path not in stats_dfs]
        ).selectExpr(*table.rising)
        values_df = reduce(DataFrame.union, stats_dfs.values(), unindexed_df)
        return (
            values_df.selectExpr(*(f"max({name}) AS {name}" for name in table.rising))
            .toArrow()
            .to_pylist()[0]
        )

    def changed_since(self, bookmark: str, table: Table) -> DataFrame | None:
        """Return the rows that may have been inserted or updated since the last commit with this bookmark.

        Return None if there is no such commit, or if the table has been fully replaced since. A bookmark is a job
        name, followed by ``=`` and the job's settings if its results depend on any.
        """
        markers = self.output.find(f"{_COMMITS}/_{bookmark.partition('=')[0]}*")
        if not markers or not markers[-1].endswith(f"/_{bookmark}"):
            return None
        new_parts = [
            part
            for part in _list_active_parts(self._output, table)
            if _get_commit_version(part) > _get_commit_version(markers[-1])
        ]
        if any(part.endswith(_WHOLE) for part in new_parts):
            return None
        # A table that another writer maintains in the input directory can change without a commit here.
        return (
            self._read_parts(table, new_parts)
            if self.has_written(table)
            else self.read(table)
        )

    def landed_files(self, table: Table) -> DataFrame:
        """List the ``path``, ``size`` and ``modified_at`` of a landed table's files without opening them."""
        files_df = self.spark.read.format("binaryFile").load(self.input_path(table))
        return files_df.selectExpr(
            "path", "length AS size", "modificationTime AS modified_at"
        )

    def read_files(self, table: Table, paths: Sequence[str]) -> DataFrame:
        """Read the given files of a landed table."""
        if not paths:
            return table.empty(self.spark)
        reader = self.spark.read.schema(table.schema)
        if Folder(self.spark, self.input_path(table)).exists():
            reader = reader.option("basePath", self.input_path(table))
        return reader.parquet(*paths).selectExpr(*table.columns)

    def consolidate(self, tables: Iterable[Table]) -> None:
        """Compact each table that has several parts or is still plain input into one copy optimized for key lookups."""
        changes = []
        for table in tables:
            parts = self._parts(table)
            if len(_list_active_parts(self._output, table)) > 1:
                changes.append(
                    Change(
                        table,
                        self.read(table),
                        f"{_get_commit_version(parts[-1])}.{_WHOLE}",
                    )
                )
            elif table.sorted_by and parts and parts[0].endswith(".parquet"):
                changes.append(replace(table, self.read(table)))
        self.commit(*changes)

    def superseded_folders(self) -> list[str]:
        """List the output table directories superseded by a later full copy, for a retention job to delete."""
        parts_by_table = defaultdict(list)
        for part in self.output.find(f"{_COMMITS}/*.*"):
            parts_by_table[part.rsplit("/", 1)[1].split(".")[0]].append(part)
        return sorted(
            part
            for parts in parts_by_table.values()
            for part in parts[: _last_full_copy_index(parts)]
        )

    def commit(
        self, *changes: Change, bookmark: str | None = None, even_if_empty: bool = False
    ) -> None:
        """Commit changes to distinct tables atomically, so readers see either all of them or none.

        A ``bookmark`` records that the job has processed all earlier commits, for use by ``changed_since``.
        """
        staging_dir = TemporaryFolder(
            self.spark, f"{self.output.path}/commits", "_draft"
        )
        try:
            part_names = concurrently(
                self.spark,
                *(partial(self._write, change, staging_dir) for change in changes),
            )
            if bookmark:
                staging_dir.make(f"_{bookmark}")
            if even_if_empty or any(part_names):
                previous_commits = self.output.find(_COMMITS)
                version = (
                    int(previous_commits[-1].rsplit("/", 1)[1]) + 1
                    if previous_commits
                    else 1
                )
                self.output.rename(
                    f"commits/{staging_dir.name}", f"commits/{version:08d}"
                )
                _log.info(
                    "commit %d in %s: %s",
                    version,
                    self.output.path,
                    ", ".join(filter(None, part_names)),
                )
        finally:
            staging_dir.discard()

    def _write(self, change: Change, staging_dir: Folder) -> str | None:
        """Write a change to the staging directory and return its subdirectory name, or None if it is a no-op."""
        table = change.table
        rows = change.rows
        kind = change.kind
        # A table's first write is a full copy, so that the output does not depend on the input directory.
        if not kind.endswith(_WHOLE) and not self.has_written(table):
            rows, kind = self._result_of(change), _WHOLE
        temp_dir = TemporaryFolder(self.spark, staging_dir.path)
        part_name = f"{table.name}.{kind}"
        try:
            ranges.write_without_shuffle(rows, table, temp_dir.path)
            size_bytes = temp_dir.size()
            read_back = partial(
                self.spark.read.schema(rows.schema).parquet, temp_dir.path
            )
            if (
                not kind.endswith(_WHOLE)
                and size_bytes < _NON_EMPTY_THRESHOLD_BYTES
                and read_back().isEmpty()
            ):
                return None
            if table.sorted_by and size_bytes > ranges.UNRANGED_BYTES:
                ranges.write_range_partitioned(
                    read_back(), table, f"{staging_dir.path}/{part_name}", size_bytes
                )
            else:
                staging_dir.rename(temp_dir.name, part_name)
            return part_name
        finally:
            temp_dir.discard()

    def _result_of(self, change: Change) -> DataFrame:
        if change.result is not None:
            return change.result
        table, rows = change.table, change.rows
        if "_removed" in rows.columns:
            rows = rows.filter("_removed IS NULL").drop("_removed")
        if not self.has(table):
            return rows
        base_df = self.read(table)
        if change.kind == _NEWER:
            base_df = skew_join(
                base_df,
                broadcast_or_deduplicate(change.rows.selectExpr(*table.key)),
                table.key,
                "left_anti",
            )
        return rows.unionByName(base_df)

    def _parts(self, table: Table) -> list[str]:
        output_parts = _list_active_parts(self._output, table)
        if output_parts or table in self._ignored:
            return output_parts
        return _list_active_parts(self._input, table) or self._input.find(
            f"{table.name}.parquet"
        )

    def _open(self, table: Table) -> dict[str, RangePartitionedFolder]:
        """Return the table's parts by path. Parts are immutable, so each range index is read once and cached."""
        cached = self._opened.get(table.name, {})
        parts = {
            path: cached.get(path) or RangePartitionedFolder(self.spark, table, path)
            for path in self._parts(table)
        }
        self._opened[table.name] = parts
        return parts

    def _read_parts(self, table: Table, parts: list[str]) -> DataFrame:
        upsert_parts = [part for part in parts if part.endswith(_NEWER)]
        if not upsert_parts:
            return self._scan(table, parts)
        return _resolve_current_rows(
            table, self._versions(table, parts), self._versions(table, upsert_parts)
        )

    def _select(
        self,
        table: Table,
        parts: Iterable[RangePartitionedFolder],
        column: str,
        predicate: LookupKeys | AfterTimestamp,
    ) -> DataFrame:
        paths = [path for part in parts for path in part.paths(column, predicate)]
        rows = self._versions(table, paths, **ranges.PAGE_READ_OPTIONS)
        return predicate.narrow(
            rows, column, is_sorted=any(part.is_sorted_by(column) for part in parts)
        )

    def _scan(self, table: Table, paths: list[str]) -> DataFrame:
        return (
            self.spark.read.schema(table.schema).parquet(*paths)
            if paths
            else table.empty(self.spark)
        )

    def _versions(self, table: Table, paths: list[str], **options: object) -> DataFrame:
        """Read all row versions in ``paths``, each with its ``_commit`` version and ``_removed`` tombstone flag."""
        if not paths:
            return table.empty(self.spark).selectExpr(
                "*", "true AS _removed", "'' AS _commit"
            )
        reader = self.spark.read.schema(f"{table.schema}, _removed boolean").options(
            **options
        )
        return reader.parquet(*paths).selectExpr("*", _COMMIT_ID_EXPR)


def _resolve_current_rows(
    table: Table, versions_df: DataFrame, upserts_df: DataFrame
) -> DataFrame:
    """Return the row versions that no later commit has superseded or deleted."""
    latest_commits_df = upserts_df.groupBy(*table.key).agg(
        F.expr("max(_commit) AS _newest")
    )
    return (
        skew_join(versions_df, latest_commits_df, table.key, "left")
        .filter("_removed IS NULL AND (_newest IS NULL OR _commit >= _newest)")
        .selectExpr(*table.columns)
    )


def _list_active_parts(root_dir: Folder | None, table: Table) -> list[str]:
    """List the table's last full copy in ``root_dir`` and the incremental writes after it."""
    parts = root_dir.find(f"{_COMMITS}/{table.name}.*") if root_dir else []
    return parts[_last_full_copy_index(parts) :]


def _last_full_copy_index(parts: list[str]) -> int:
    return max(
        (index for index, part in enumerate(parts) if part.endswith(_WHOLE)), default=0
    )


def _get_commit_version(path: str) -> str:
    """Return the version of the commit containing ``path`` or, for a compacted copy, the version it represents."""
    commit, name = path.split("/")[-2:]
    return name.split(".")[1] if name.count(".") == 2 else commit
