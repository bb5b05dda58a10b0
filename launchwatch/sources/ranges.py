"""A range-partitioned table layout that supports key lookups without a full scan.

A large table is range-partitioned by key into sorted files with small pages, and a range index records each file's
min and max key. A lookup opens only the files whose range contains a requested key. Small key sets are also pushed
down as a scan filter, so Parquet statistics narrow the read to one page per key and column::

    FOLDER/*.parquet                      the data, sorted by the table's first sort column
    FOLDER/_sorted/COLUMN/*.parquet       a sorted copy for each additional lookup column
    FOLDER/_ranges/COLUMN/*.parquet       the range index, with one row per file

The underscore prefix hides the extra directories, so any Parquet reader sees an ordinary table.
"""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from launchwatch.functions.days import to_epoch_micros
from launchwatch.operators.joins import filter_by_keys
from launchwatch.sources.folders import NO_SUCCESS_MARKER_OPTIONS, Folder
from launchwatch.sources.tables import Table

# Data larger than UNRANGED_BYTES is split into range partitions of about RANGE_BYTES each.
UNRANGED_BYTES, RANGE_BYTES = 2 << 20, 32 << 20

# The maximum key count, and maximum bytes per key, for inlining keys as literals in a scan filter.
LISTED_KEYS, _LISTED_BYTES = 256, 4096

# Spark pushes longer IN lists down in a form where only their min and max are checked against Parquet statistics.
_IN_FILTER_THRESHOLD = 10

# A page is the smallest readable unit, and reading any page also reads the column's dictionary. Row groups
# stay fairly large, because every task reads a footer that describes all of them.
_SMALL_PAGE_OPTIONS = {
    "parquet.block.row.count.limit": 65_536,
    "parquet.page.row.count.limit": 256,
    "parquet.dictionary.page.size": 2048,
    "parquet.size.statistics.enabled": False,
}

# A mounted file system reads ahead 64 KB after each seek, far more than a page. Its cached instance ignores options.
PAGE_READ_OPTIONS = {"io.file.buffer.size": 512, "fs.file.impl.disable.cache": True}

# Order-preserving hex encodings. Strings are truncated to a prefix, so distinct strings may share a sort key.
_SORT_KEY_TEMPLATES = {
    "bigint": "lpad(hex({} ^ -9223372036854775808L), 16, '0')",
    "timestamp": "lpad(hex(unix_micros({}) ^ -9223372036854775808L), 16, '0')",
    "string": "hex(left(binary({}), 256))",
}
_LITERAL_EXPRS = {
    "bigint": "value || 'L'",
    "string": f"""if(octet_length(value) <= {_LISTED_BYTES}, "string(X'" || hex(value) || "')", NULL)""",
}


class LookupKeys:
    """Integer or string lookup keys taken from a DataFrame column. Null keys never match.

    ``rows`` is evaluated more than once, so it should be materialized. The number of keys affects only how much data
    can be skipped, never the result. Set ``bulk`` for large key sets, such as all keys of a table, to skip the Spark
    job that checks whether the keys can be inlined in a filter.
    """

    def __init__(self, rows: DataFrame, column: str, bulk: bool = False) -> None:
        self._bulk = bulk
        self._type = "string" if dict(rows.dtypes)[column] == "string" else "bigint"
        self._values = rows.filter(f"{column} IS NOT NULL").selectExpr(
            f"{self._type}({column}) AS value"
        )

    def narrow(
        self, rows: DataFrame, column: str, is_sorted: bool = False
    ) -> DataFrame:
        """Filter to rows whose ``column`` matches a key. If they are sorted by it, data skipping applies per key."""
        if self._listed is None:
            return filter_by_keys(rows, column, self._values, "value")
        literals = list(self._listed)
        rows = rows.filter(
            f"{column} IN ({', '.join(literals)})" if literals else "false"
        )
        if is_sorted and len(literals) > _IN_FILTER_THRESHOLD:
            chunks = (
                literals[i : i + _IN_FILTER_THRESHOLD]
                for i in range(0, len(literals), _IN_FILTER_THRESHOLD)
            )
            rows = rows.filter(
                " OR ".join(f"{column} IN ({', '.join(chunk)})" for chunk in chunks)
            )
        return rows

    def reaching(self, ranges: Sequence[Row]) -> list[Row]:
        """Prune sorted (``low``, ``high``) ranges to those that may contain a key, using a binary search per key."""
        lows = [file_range.low for file_range in ranges]
        highs = [file_range.high for file_range in ranges]
        if self._listed is not None:
            spans = [
                (bisect_left(highs, key), bisect_right(lows, key))
                for key in self._listed.values()
            ]
        elif len(ranges) < 2:
            spans = [(0, len(ranges))]
        else:
            key = F.col("key")
            span = _bisect_bounds(highs, lambda high: high < key), _bisect_bounds(
                lows, lambda low: low <= key
            )
            # This collects at most two rows per range.
            spans = (
                self._values.selectExpr(f"{self._ordinal} AS key")
                .select(*span)
                .distinct()
                .collect()
            )
        return [
            ranges[index]
            for index in sorted({index for span in spans for index in range(*span)})
        ]

    @property
    def _ordinal(self) -> str:
        return _SORT_KEY_TEMPLATES[self._type].format("value")

    @cached_property
    def _listed(self) -> dict[str, str] | None:
        """A mapping of each key's SQL literal to its sort key, or None if keys are too many or too long to inline."""
        if self._bulk:
            return None
        key_rows = self._values.selectExpr(
            _LITERAL_EXPRS[self._type], self._ordinal
        ).take(LISTED_KEYS + 1)
        sort_key_by_literal = dict(key_rows)
        return (
            None
            if len(key_rows) > LISTED_KEYS or None in sort_key_by_literal
            else sort_key_by_literal
        )


# A function that returns a table's rows for the given keys.
Lookup = Callable[[LookupKeys], DataFrame]


@dataclass(frozen=True)
class AfterTimestamp:
    """A lookup predicate that matches timestamps strictly after ``instant``."""

    instant: datetime

    def narrow(
        self, rows: DataFrame, column: str, is_sorted: bool = False
    ) -> DataFrame:
        """Filter to rows whose ``column`` is after ``instant``. ``is_sorted`` has no effect."""
        return rows.filter(F.col(column) > self.instant)

    def reaching(self, ranges: Sequence[Row]) -> list[Row]:
        """Return the ranges whose upper bound is after ``instant``."""
        sort_key = f"{to_epoch_micros(self.instant) + 2**63:016X}"
        return [file_range for file_range in ranges if file_range.high > sort_key]


class RangePartitionedFolder:
    """A directory of table data that may or may not be range-partitioned. Its contents must be immutable."""

    def __init__(self, spark: SparkSession, table: Table, path: str) -> None:
        self._spark = spark
        self._table = table
        self._path = path
        self._ranges: dict[str, list[Row] | None] = {}

    def is_sorted_by(self, column: str) -> bool:
        """Return whether the data is range-partitioned by ``column``."""
        return self._ranges_of(column) is not None

    def paths(self, column: str, predicate: LookupKeys | AfterTimestamp) -> list[str]:
        """Return the paths to scan, which together contain every matching row exactly once."""
        if not self.is_sorted_by(column):
            return [self._path]
        sorted_dir = _sorted_copy_path(self._table, self._path, column)
        return [
            f"{sorted_dir}/{file_range.file}"
            for file_range in predicate.reaching(self._ranges_of(column))
        ]

    def peaks(self) -> DataFrame:
        """Return the per-file maximum of each ``rising`` column. The data must be range-partitioned."""
        return self._side_table(self._table.sorted_by[0]).select(*self._table.rising)

    def _ranges_of(self, column: str) -> list[Row] | None:
        if column not in self._ranges:
            file_ranges = None
            if Folder(self._spark, f"{self._path}/_ranges/{column}").exists():
                # Safe to collect: one small row per file is less than Spark itself holds to plan a full scan.
                file_ranges = sorted(
                    self._side_table(column)
                    .select("low", "high", "file")
                    .dropna()
                    .collect()
                )
            self._ranges[column] = file_ranges
        return self._ranges[column]

    def _side_table(self, column: str) -> DataFrame:
        max_value_fields = "".join(
            f", {name} {self._table.types[name]}" for name in self._table.rising
        )
        reader = self._spark.read.schema(
            f"file string, low string, high string{max_value_fields}"
        )
        return reader.parquet(f"{self._path}/_ranges/{column}")


def write_without_shuffle(rows: DataFrame, table: Table, path: str) -> None:
    """Write rows without a shuffle. If the table has lookup columns, sort each file and use small pages."""
    sort_cols = table.sorted_by[:1]
    writer = (
        rows.sortWithinPartitions(*sort_cols).write.options(**_page_options(table))
        if sort_cols
        else rows.write
    )
    writer.options(**NO_SUCCESS_MARKER_OPTIONS).parquet(path, mode="append")


def write_range_partitioned(
    rows: DataFrame, table: Table, path: str, size: int
) -> None:
    """Write materialized rows of ``size`` bytes as one range-partitioned copy and range index per lookup column."""
    for column in table.sorted_by:
        # Break ties on the table key, so a skewed value (say, in a third of all rows) spreads over many partitions.
        sort_cols = list(dict.fromkeys([column, *table.key]))
        sorted_dir = _sorted_copy_path(table, path, column)
        sorted_df = rows.repartitionByRange(
            math.ceil(size / RANGE_BYTES), *sort_cols
        ).sortWithinPartitions(*sort_cols)
        sorted_df.write.options(**_page_options(table)).parquet(sorted_dir)

        template = _SORT_KEY_TEMPLATES[table.types[column]]
        bounds = (
            f"{template.format(f'min({column})')} AS low",
            f"{template.format(f'max({column})')} AS high",
        )
        by_file = (
            rows.sparkSession.read.schema(table.schema)
            .parquet(sorted_dir)
            .groupBy(F.expr("_metadata.file_name file"))
        )
        index_df = by_file.agg(
            *map(F.expr, bounds), *(F.max(name).alias(name) for name in table.rising)
        )
        index_df.coalesce(1).write.parquet(f"{path}/_ranges/{column}")


def _page_options(table: Table) -> dict[str, object]:
    """Return small-page options without min/max stats on unsorted strings, which prune nothing and bloat footers."""
    unsorted_cols = (
        name
        for name, dtype in table.types.items()
        if dtype == "string" and name not in table.sorted_by
    )
    return _SMALL_PAGE_OPTIONS | {
        f"parquet.column.statistics.enabled#{name}": False for name in unsorted_cols
    }


def _sorted_copy_path(table: Table, path: str, column: str) -> str:
    return path if column == table.sorted_by[0] else f"{path}/_sorted/{column}"


def _bisect_bounds(
    bounds: Sequence[str], predicate: Callable[[Column], Column]
) -> Column:
    """Count the sorted bounds that match ``predicate`` by binary search. Matches must form a prefix of ``bounds``."""
    bounds_array = F.split(F.lit(",".join(bounds)), ",")
    steps = F.array(
        *(F.lit(1 << bit) for bit in reversed(range(len(bounds).bit_length())))
    )

    def advance(count: Column, step: Column) -> Column:
        return F.when(
            predicate(F.get(bounds_array, count + step - 1)), count + step
        ).otherwise(count)

    return F.aggregate(steps, F.lit(0), advance)
