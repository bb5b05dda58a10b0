"""Find the landed files that a job has not processed yet and read them in bounded batches.

Each incremental job keeps a ledger of processed files and appends to it in the same commit that applies their data.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchwatch.session import materialize
from launchwatch.sources.store import TableStore
from launchwatch.sources.tables import Table


@dataclass(frozen=True)
class BatchLimits:
    """File count and size limits for one commit. A file larger than ``max_bytes`` gets a batch of its own."""

    max_files: int = 10_000
    max_bytes: int = 1 << 40

    def __post_init__(self) -> None:
        if self.max_files < 1 or self.max_bytes < 1:
            raise ValueError("a group of files needs room for one file and one byte")


@dataclass(frozen=True)
class FileGroup:
    """A batch of unprocessed files: their ``rows``, their ledger ``entries``, and whether it is the last batch."""

    rows: DataFrame
    entries: DataFrame
    is_last: bool


def file_ledger_table(name: str) -> Table:
    """Define a ledger table of processed files. A file rewritten at the same path counts as a new file."""
    types = {"path": "string", "size": "bigint", "modified_at": "timestamp"}
    return Table(name, types, tuple(types))


def find_unprocessed_files(store: TableStore, table: Table, ledger: Table) -> DataFrame:
    """Return a ledger entry for each file of a landed table that is not yet in the ledger."""
    return store.landed_files(table).join(
        store.read(ledger), ledger.columns, "left_anti"
    )


def read_files(store: TableStore, table: Table, files_df: DataFrame) -> DataFrame:
    """Read the files listed in ``files_df`` in a single scan."""
    return store.read_files(
        table, [file.path for file in files_df.select("path").collect()]
    )


def iter_file_groups(
    store: TableStore, table: Table, ledger: Table, limits: BatchLimits
) -> Iterator[FileGroup]:
    """Yield the currently unprocessed files in batches, oldest first, or one empty batch if there are none.

    The file listing is materialized to a scratch table, and paths are collected to the driver one batch at a time.
    """
    sort_key = F.expr("struct(unix_micros(modified_at) AS micros, path)")
    backlog_df = pending_df = materialize(find_unprocessed_files(store, table, ledger))
    while True:
        candidates = (
            pending_df.select(sort_key.alias("place"), "size")
            .orderBy("place")
            .take(limits.max_files + 1)
        )
        running_bytes = accumulate(file.size for file in candidates[: limits.max_files])
        batch = [
            file.place
            for file in candidates[
                : max(sum(total <= limits.max_bytes for total in running_bytes), 1)
            ]
        ]
        batch_df = store.read_files(table, [file.path for file in batch])
        if len(batch) == len(candidates):
            yield FileGroup(batch_df, pending_df, is_last=True)
            return
        last_key = F.struct(
            *(F.lit(value).alias(name) for name, value in batch[-1].asDict().items())
        )
        yield FileGroup(
            batch_df, pending_df.filter(sort_key <= last_key), is_last=False
        )
        pending_df = backlog_df.filter(sort_key > last_key)
