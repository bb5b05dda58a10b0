"""Maintenance jobs: compact landed lookups, export stored tables and build history tables."""

from launchwatch.plans import keyed_access, refresh, snapshots
from launchwatch.plans.ingest import (
    APPLIED_FILES,
    PENDING_REDIRECTS,
    PROCESSED_LOOKUP_FILES,
    INGEST_LOG,
    LOGGED_FILES,
    REJECTED_POLLS,
    REJECTED_POSTS,
)
from launchwatch.plans.outbox import DISPATCH_LOG
from launchwatch.reports.estimates import daily_reach_sketches
from launchwatch.reports.votes import count_history
from launchwatch.sources.store import TableStore, replace, supersede
from launchwatch.sources.tables import (
    APPLICATION_TABLES,
    COMPANIES,
    COUNT_SOURCES,
    COUNT_TYPES,
    NOTIFICATIONS,
    POST_POLLS,
    PRODUCT_COUNTS,
    PRODUCT_LINKS,
    PRODUCTS,
    STAKEHOLDER_ATTEMPTS,
    STAKEHOLDERS,
    Table,
)
from launchwatch.streaming import activity, alerts, ingest, people

# Exports store the URL attempt ledger as a separate table rather than a products column.
EXPORTED_PRODUCTS = Table(
    PRODUCTS.name,
    {
        column: dtype
        for column, dtype in PRODUCTS.types.items()
        if column != "url_attempted"
    },
    PRODUCTS.key,
)
URL_ATTEMPTS = Table("url_attempts", {"product_id": "bigint"}, PRODUCTS.key)
_EXPORTED_UNCHANGED = (
    PRODUCT_COUNTS,
    COMPANIES,
    PRODUCT_LINKS,
    STAKEHOLDERS,
    NOTIFICATIONS,
)
EXPORTED_TABLES = (
    EXPORTED_PRODUCTS,
    URL_ATTEMPTS,
    *_EXPORTED_UNCHANGED,
    STAKEHOLDER_ATTEMPTS,
)

COUNT_HISTORY = Table(
    "count_history",
    {
        "product_id": "bigint",
        "version_number": "bigint",
        **COUNT_TYPES,
        "valid_from": "timestamp",
        "valid_to": "timestamp",
        "polls": "bigint",
    },
    ("product_id", "version_number"),
)
REACH_SKETCHES = Table(
    "reach_sketches",
    {"feed_day": "date", "products": "binary", "posters": "binary"},
    ("feed_day",),
)

# Tables that jobs and streams write incrementally.
_INCREMENTAL_TABLES = (
    *APPLICATION_TABLES,
    *snapshots.STATE_TABLES,
    *refresh.STATE_TABLES,
    *keyed_access.STATE_TABLES,
    *(COUNT_SOURCES, DISPATCH_LOG, REACH_SKETCHES),
    *(
        APPLIED_FILES,
        PENDING_REDIRECTS,
        PROCESSED_LOOKUP_FILES,
        INGEST_LOG,
        LOGGED_FILES,
        REJECTED_POLLS,
        REJECTED_POSTS,
    ),
    *(ingest.STREAMED_PRODUCTS, ingest.FIRST_SEEN),
    *(
        alerts.LIVE_ALERTS,
        alerts.ALERT_CROSSINGS,
        alerts.OUTBOX_CROSSINGS,
        alerts.STREAMED_ENTRIES,
    ),
    *(people.PROFILE_REFRESHES, people.MAILING_LIST, people.COUNTED_SIGNUPS),
    *(
        activity.HOURLY_VOTES,
        activity.WINDOW_LEADERS,
        activity.POLL_SESSIONS,
        activity.COUNTED_POLLS,
    ),
    *(activity.LINK_EVENTS, activity.REDIRECT_LATENCY),
)


def run_compaction(store: TableStore) -> None:
    """Merge newly landed responses into their snapshots, and compact each table's changes into one sorted copy."""
    snapshots.compact_responses(store, *snapshots.RESPONSE_TABLES)
    store.consolidate(_INCREMENTAL_TABLES)


def run_export(store: TableStore, export_dir: str) -> TableStore:
    """Export the stored tables as eight relational tables for loading into a database, and return the export store.

    The stakeholder attempt ledger is written only if it has rows; otherwise it reads as empty.
    """
    products = store.read(PRODUCTS)
    attempts = store.read(STAKEHOLDER_ATTEMPTS)
    changes = [
        replace(EXPORTED_PRODUCTS, products.drop("url_attempted")),
        replace(URL_ATTEMPTS, products.filter("url_attempted").select("product_id")),
        *(replace(table, store.read(table)) for table in _EXPORTED_UNCHANGED),
    ]
    if not attempts.isEmpty():
        changes.append(replace(STAKEHOLDER_ATTEMPTS, attempts))
    export_store = TableStore(store.spark, export_dir, export_dir)
    export_store.commit(*changes)
    return export_store


def run_count_history(store: TableStore) -> None:
    """Write ``count_history``: every version of each product's counts, with its validity interval (SCD Type 2)."""
    store.commit(replace(COUNT_HISTORY, count_history(store.read(POST_POLLS))))


def run_reach_sketches(store: TableStore) -> None:
    """Upsert the sketches for each feed day that has polls. Days whose polls were deleted keep their sketches."""
    store.commit(
        supersede(REACH_SKETCHES, daily_reach_sketches(store.read(POST_POLLS)))
    )
