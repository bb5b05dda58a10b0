"""Compact newly landed responses into the snapshots that jobs use for lookups."""

from functools import partial, reduce

from pyspark.sql import DataFrame

from launchwatch.session import concurrently, materialize
from launchwatch.sources.answers import RESPONSE_KINDS, COMPACTED_FILES, ResponseKind
from launchwatch.sources.backlog import read_files, find_unprocessed_files
from launchwatch.sources.ranges import LookupKeys
from launchwatch.sources.responses import DIRECTORY_ENDPOINTS, usable_documents
from launchwatch.sources.store import Change, TableStore, append, supersede
from launchwatch.sources.tables import API_RESPONSES, Table, keyed_table
from launchwatch.steps.lookups import compact

RESPONSE_TABLES = tuple(
    {kind.landed.name: kind.landed for kind in RESPONSE_KINDS}.values()
)


def _counted_deliveries_table(landed: Table) -> Table:
    """Define the table that tracks compacted deliveries, so late-arriving duplicates are not counted twice."""
    return keyed_table(f"compacted_{landed.name}", seq="bigint")


STATE_TABLES = (
    COMPACTED_FILES,
    *map(_counted_deliveries_table, RESPONSE_TABLES),
    *(kind.snapshot for kind in RESPONSE_KINDS),
)


def compact_responses(store: TableStore, *tables: Table) -> None:
    """Merge the uncompacted files of the landed ``tables`` into snapshots, keeping the latest response per request.

    The snapshots and the file ledger are updated in one commit, so a lookup finds every response either in a snapshot
    or in an uncompacted file. Snapshot rows are read and written only for requests with new responses.
    """
    plans = list(
        filter(
            None,
            concurrently(
                store.spark,
                *(partial(_plan_compaction, store, table) for table in tables),
            ),
        )
    )
    if plans:
        files = reduce(DataFrame.union, (files for files, _ in plans))
        store.commit(
            append(COMPACTED_FILES, files),
            *(change for _, changes in plans for change in changes),
        )


def _plan_compaction(
    store: TableStore, landed: Table
) -> tuple[DataFrame, list[Change]] | None:
    """Return a landed table's uncompacted files and the changes to commit, or None if it has no new files."""
    files = materialize(find_unprocessed_files(store, landed, COMPACTED_FILES))
    if files.isEmpty():
        return None
    rows = read_files(store, landed, files)
    deliveries_table = _counted_deliveries_table(landed)
    new_rows = rows.join(
        store.lookup(deliveries_table, LookupKeys(rows, "seq")), "seq", "left_anti"
    )
    snapshot_changes = [
        _merge_snapshot(store, kind, new_rows)
        for kind in RESPONSE_KINDS
        if kind.landed == landed
    ]
    return files, [
        append(deliveries_table, new_rows.select("seq").distinct()),
        *snapshot_changes,
    ]


def _merge_snapshot(
    store: TableStore, kind: ResponseKind, new_rows: DataFrame
) -> Change:
    responses = new_rows.filter(kind.condition)
    existing = store.lookup(kind.snapshot, LookupKeys(responses, kind.request))
    if kind.landed == API_RESPONSES:
        responses = usable_documents(responses, *DIRECTORY_ENDPOINTS).withColumnRenamed(
            "doc", "body"
        )
    return supersede(
        kind.snapshot,
        compact(responses.selectExpr(*kind.landed.columns), existing, kind.request),
    )
