"""Streaming vote threshold alerts.

A product's first poll above each threshold is enough to replay its alerts exactly, however many polls it has and
however late one of them arrives. Those few polls are stored in a table sorted by product, and a batch looks up
only its own products. Spark's state store is not used, so a stream's memory use does not grow over time, and a
poll that is years late is processed like any other.
"""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from launchwatch.functions.tiers import vote_tier
from launchwatch.operators.joins import skew_join
from launchwatch.plans.alerts import build_notification_rows
from launchwatch.plans.outbox import build_outbox_rows
from launchwatch.rules import DEFAULT_RULES, AlertRules
from launchwatch.session import concurrently, materialize
from launchwatch.sources.ranges import LookupKeys
from launchwatch.sources.store import Change, TableStore, supersede
from launchwatch.sources.tables import (
    NOTIFICATIONS,
    PRODUCTS,
    QUEUED_MESSAGES,
    Table,
    keyed_table,
)
from launchwatch.steps.alerts import (
    get_crossing_polls,
    get_first_crossings,
    get_high_water_marks,
    get_changed_crossings,
    filter_same_day_polls,
    replay_alerts,
    with_notified_votes,
)
from launchwatch.streaming.runner import start_stream

PRODUCER = "stream"

# The only poll columns that these streams read.
POLL_COLUMNS = ("seq", "observed_at", "product_id", "votes_count", "created_at")

# Keyed by product only: a late poll can retract a row, so all of a product's rows are replaced together.
_POLL_COLUMN_TYPES = {
    "votes_count": "bigint",
    "observed_at": "timestamp",
    "seq": "bigint",
}
LIVE_ALERTS = keyed_table(
    "live_alerts", product_id="bigint", tier="bigint", **_POLL_COLUMN_TYPES
)
ALERT_CROSSINGS = keyed_table(
    "alert_crossings", product_id="bigint", **_POLL_COLUMN_TYPES
)
OUTBOX_CROSSINGS = keyed_table(
    "outbox_crossings", product_id="bigint", **_POLL_COLUMN_TYPES
)

# Notification ledger entries written by the outbox stream. Only these may be corrected or retracted by a late poll.
STREAMED_ENTRIES = Table(
    "streamed_entries", NOTIFICATIONS.types, NOTIFICATIONS.key, sorted_by=PRODUCTS.key
)


def start_alerts(
    store: TableStore,
    polls: DataFrame,
    rules: AlertRules = DEFAULT_RULES,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``live_alerts``, with the same result as evaluating every poll in event-time order."""

    def build_alert_changes(crossings: DataFrame) -> list[Change]:
        alerts = replay_alerts(
            crossings.withColumn("notified_votes", F.lit(0)), rules.thresholds
        )
        return [supersede(LIVE_ALERTS, alerts)]

    return _start_crossings_stream(
        store, "alerts", ALERT_CROSSINGS, polls, build_alert_changes, rules, every
    )


def start_outbox(
    store: TableStore,
    polls: DataFrame,
    rules: AlertRules = DEFAULT_RULES,
    every: str | None = None,
    as_of: datetime | None = None,
) -> StreamingQuery:
    """Queue one rate-limited message per alert and stakeholder, sharing the outbox and ledger with the batch jobs.

    Each batch reads the current notification ledger, so it never duplicates an alert recorded by another run. Its
    send slots come after ``as_of`` (by default the processing time) and after any slots already assigned.

    A late poll can correct or retract an alert raised by this stream; its messages and ledger entry then change in
    one commit. An alert is final once one of its messages has been sent, or another run has recorded a higher one.
    """

    def build_outbox_changes(crossings: DataFrame) -> list[Change]:
        product_ids = LookupKeys(crossings, "product_id")
        stream_messages = store.lookup(QUEUED_MESSAGES, product_ids).filter(
            F.col("producer") == PRODUCER
        )
        revisions = materialize(
            _get_alert_revisions(
                store,
                crossings,
                product_ids,
                stream_messages.filter("sent_at IS NOT NULL"),
                rules,
            )
        )
        products = store.lookup(PRODUCTS, product_ids).select(
            "product_id", "product_name", "redirect_url"
        )
        new_alerts = (
            revisions.filter("num_votes IS NULL")
            .join(products, "product_id")
            .drop("notification_id", "num_votes")
        )
        new_messages, new_entries = concurrently(
            store.spark,
            lambda: build_outbox_rows(
                store,
                materialize(new_alerts),
                as_of or datetime.now(UTC),
                PRODUCER,
                rules,
            ),
            lambda: build_notification_rows(
                store, revisions.filter("votes_count IS NOT NULL")
            ),
        )
        stale_alerts = revisions.filter("num_votes IS NOT NULL")
        affected = skew_join(
            stream_messages.drop("votes_count"), stale_alerts, ["product_id", "tier"]
        ).select(*stream_messages.columns)
        corrected = affected.filter("votes_count IS NOT NULL")
        retracted = affected.filter("votes_count IS NULL")
        stale_entries = stale_alerts.select(*NOTIFICATIONS.columns)
        return [
            supersede(
                QUEUED_MESSAGES, new_messages.unionByName(corrected), removed=retracted
            ),
            *(
                supersede(ledger, new_entries, removed=stale_entries)
                for ledger in (NOTIFICATIONS, STREAMED_ENTRIES)
            ),
        ]

    return _start_crossings_stream(
        store, "outbox", OUTBOX_CROSSINGS, polls, build_outbox_changes, rules, every
    )


def _start_crossings_stream(
    store: TableStore,
    name: str,
    state_table: Table,
    polls: DataFrame,
    build_changes: Callable[[DataFrame], list[Change]],
    rules: AlertRules,
    every: str | None,
) -> StreamingQuery:
    """Start a stream that commits each batch's changed first crossings together with their ``build_changes`` output."""
    thresholds = rules.thresholds

    def get_candidate_polls(batch: DataFrame) -> DataFrame:
        return get_crossing_polls(
            get_first_crossings(
                filter_same_day_polls(batch, rules.time_zone), thresholds
            ),
            thresholds,
        )

    def merge_crossings(candidates: DataFrame) -> None:
        changed = materialize(
            get_changed_crossings(
                store.lookup(state_table, LookupKeys(candidates, "product_id")),
                candidates,
                thresholds,
            )
        )
        if not changed.isEmpty():
            store.commit(
                supersede(state_table, get_crossing_polls(changed, thresholds)),
                *build_changes(changed)
            )

    return start_stream(
        store, name, polls, merge_crossings, every, condense=get_candidate_polls
    )


def _get_alert_revisions(
    store: TableStore,
    crossings: DataFrame,
    product_ids: LookupKeys,
    sent_messages: DataFrame,
    rules: AlertRules,
) -> DataFrame:
    """Return the differences between non-final ledger entries and replayed alerts, per product and ``tier``.

    The entry's ``num_votes`` is null for a new alert, and the replay's ``votes_count`` is null for a retracted one.
    """
    stream_entries = store.lookup(STREAMED_ENTRIES, product_ids)
    external_entries = store.lookup(NOTIFICATIONS, product_ids).join(
        stream_entries, "notification_id", "left_anti"
    )
    final_votes = external_entries.select("product_id", "num_votes").union(
        sent_messages.select("product_id", "votes_count")
    )
    enriched_crossings = with_notified_votes(
        crossings, get_high_water_marks(final_votes)
    )
    pending_entries = (
        stream_entries.join(
            enriched_crossings.select("product_id", "notified_votes"), "product_id"
        )
        .filter("num_votes > notified_votes")
        .select(
            *stream_entries.columns,
            vote_tier("num_votes", rules.thresholds).alias("tier")
        )
    )
    alerts = replay_alerts(enriched_crossings, rules.thresholds).select(
        "product_id", "tier", "votes_count"
    )
    return pending_entries.join(alerts, ["product_id", "tier"], "full").filter(
        "NOT num_votes <=> votes_count"
    )
