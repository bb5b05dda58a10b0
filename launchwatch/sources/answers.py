"""Look up external service responses by request key without scanning the full response history.

Compaction stores the latest response per request in a snapshot sorted by request key, and records which files it
processed. A lookup reads the snapshot by key, plus any files that have landed since. It may return several responses
per request, but they always include the latest one, whether or not compaction has run.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from launchwatch.sources.backlog import (
    file_ledger_table,
    read_files,
    find_unprocessed_files,
)
from launchwatch.sources.ranges import LookupKeys, Lookup
from launchwatch.sources.store import TableStore
from launchwatch.sources.tables import (
    API_RESPONSES,
    COMPANY_ROLES,
    LINK_LOOKUPS,
    SEARCHES,
    Table,
)

COMPACTED_FILES = file_ledger_table("compacted_files")


@dataclass(frozen=True)
class ResponseKind:
    """A response type: the rows of a landed table that match ``condition``, keyed by the ``request`` column."""

    name: str
    landed: Table
    request: str
    condition: str = "true"

    @property
    def snapshot(self) -> Table:
        """The table of the latest response per request. ``superseded`` counts the responses that each replaced."""
        key = (self.request,)
        return Table(
            f"latest_{self.name}",
            {**self.landed.types, "superseded": "bigint"},
            key,
            sorted_by=key,
        )


REDIRECTS = ResponseKind(
    "redirects", LINK_LOOKUPS, "request_url", "service = 'redirect'"
)
SHORT_LINKS = ResponseKind(
    "short_links", LINK_LOOKUPS, "request_url", "service = 'shorten'"
)
SEARCH_HITS = ResponseKind("searches", SEARCHES, "search_text")
ROLE_LISTS = ResponseKind("roles", COMPANY_ROLES, "company_id")
# These three snapshots keep only valid documents, because a malformed response must not supersede an earlier one.
SLUGS = ResponseKind("slugs", API_RESPONSES, "request_key", "endpoint = 'slug'")
COMPANY_DOCUMENTS = ResponseKind(
    "companies", API_RESPONSES, "request_key", "endpoint = 'company'"
)
PROFILES = ResponseKind("profiles", API_RESPONSES, "request_key", "endpoint = 'user'")

RESPONSE_KINDS = (
    REDIRECTS,
    SHORT_LINKS,
    SEARCH_HITS,
    ROLE_LISTS,
    SLUGS,
    COMPANY_DOCUMENTS,
    PROFILES,
)


class ResponseReader:
    """Reads responses for a single run. Each landed table's files are listed once, on first access."""

    def __init__(self, store: TableStore) -> None:
        self._store = store
        self._recent: dict[str, DataFrame] = {}

    def of(self, kind: ResponseKind) -> Lookup:
        """Return a function that looks up responses of this kind by request key, in the landed table's schema."""
        return partial(self._find, kind)

    def _find(self, kind: ResponseKind, keys: LookupKeys) -> DataFrame:
        store, table = self._store, kind.landed
        is_compacted = store.has(kind.snapshot)
        if table.name not in self._recent:
            self._recent[table.name] = (
                self._landed_since(table) if is_compacted else store.read(table)
            )
        recent_df = keys.narrow(
            self._recent[table.name].filter(kind.condition), kind.request
        )
        return (
            recent_df.unionByName(store.lookup(kind.snapshot, keys).drop("superseded"))
            if is_compacted
            else recent_df
        )

    def _landed_since(self, table: Table) -> DataFrame:
        return read_files(
            self._store,
            table,
            find_unprocessed_files(self._store, table, COMPACTED_FILES),
        )
