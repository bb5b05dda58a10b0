"""Jobs that generate vote alerts."""

from datetime import datetime

from pyspark.sql import DataFrame

from launchwatch.functions.days import get_day_cutoff
from launchwatch.operators.numbering import number_rows
from launchwatch.plans.outbox import build_outbox_rows
from launchwatch.rules import DEFAULT_RULES, AlertRules
from launchwatch.session import concurrently, materialize
from launchwatch.sources.ranges import AfterTimestamp, LookupKeys
from launchwatch.sources.store import TableStore, append, replace
from launchwatch.sources.tables import (
    NOTIFICATIONS,
    POST_POLLS,
    PRODUCT_COUNTS,
    PRODUCTS,
    QUEUED_MESSAGES,
    Table,
)
from launchwatch.steps.alerts import NOTIFICATION_KEY, alerts_due, replay_hourly_alerts

# The notification ledger as hourly runs would have written it, with each entry's tier and run time.
HOURLY_NOTIFICATIONS = Table(
    "hourly_notifications",
    {**NOTIFICATIONS.types, "tier": "bigint", "run_at": "timestamp"},
    NOTIFICATIONS.key,
)


def run_alerts(
    store: TableStore,
    as_of: datetime,
    rules: AlertRules = DEFAULT_RULES,
    producer: str = "queue",
) -> DataFrame:
    """Queue a stakeholder message for each product with an alert due at ``as_of``, and return those products.

    Every alert is recorded, even if it has no recipients. The outbox and ledger are committed atomically, so an
    interrupted run cannot lose or duplicate a message. Today's products are read from the copy sorted by
    ``created_at`` and all other lookups are limited to them, which avoids scanning earlier launches.
    """
    todays_products = store.lookup(
        PRODUCTS,
        AfterTimestamp(get_day_cutoff(as_of, rules.time_zone)),
        by="created_at",
    )
    ids = LookupKeys(todays_products, "product_id")
    due_alerts = alerts_due(
        todays_products,
        store.lookup(PRODUCT_COUNTS, ids),
        store.lookup(NOTIFICATIONS, ids),
        as_of,
        rules,
    )
    due_alerts = materialize(due_alerts)
    messages, notifications = concurrently(
        store.spark,
        lambda: build_outbox_rows(store, due_alerts, as_of, producer, rules),
        lambda: build_notification_rows(store, due_alerts),
    )
    store.commit(
        append(QUEUED_MESSAGES, messages), append(NOTIFICATIONS, notifications)
    )
    return due_alerts


def build_notification_rows(store: TableStore, alerts: DataFrame) -> DataFrame:
    """Build ``notifications`` rows for new alerts, assigning the next sequential ids."""
    notifications = alerts.selectExpr("product_id", "votes_count AS num_votes")
    return number_rows(
        notifications,
        NOTIFICATION_KEY,
        "notification_id",
        store.greatest(NOTIFICATIONS)["notification_id"],
    )


def run_hourly_history(store: TableStore, rules: AlertRules = DEFAULT_RULES) -> None:
    """Rebuild ``hourly_notifications`` by replaying hourly ingest and alert runs over all polls."""
    alerts = replay_hourly_alerts(store.read(POST_POLLS), rules).withColumnRenamed(
        "votes_count", "num_votes"
    )
    store.commit(
        replace(
            HOURLY_NOTIFICATIONS,
            number_rows(alerts, ["run_at", "product_id"], "notification_id"),
        )
    )
