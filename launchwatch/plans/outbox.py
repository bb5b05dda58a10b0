"""Enqueue messages in the shared outbox, ``queued_messages``, and dispatch them to the sender."""

from datetime import datetime

from pyspark.sql import DataFrame

from launchwatch.functions.days import get_feed_date
from launchwatch.rules import DEFAULT_RULES, AlertRules
from launchwatch.session import concurrently, materialize
from launchwatch.sources.answers import SHORT_LINKS, ResponseReader
from launchwatch.sources.folders import Folder, TemporaryFolder
from launchwatch.sources.ranges import LookupKeys
from launchwatch.sources.store import TableStore, append, supersede
from launchwatch.sources.tables import (
    PRODUCT_LINKS,
    QUEUED_MESSAGES,
    STAKEHOLDERS,
    Table,
)
from launchwatch.steps import outbox

# Batches that were dispatched to the sender and marked as sent in the outbox.
DISPATCH_LOG = Table(
    "dispatch_log",
    {
        "batch": "bigint",
        "messages": "bigint",
        "first_sent_at": "timestamp",
        "last_sent_at": "timestamp",
    },
    ("batch",),
)


def build_alert_messages(
    store: TableStore,
    alerts: DataFrame,
    product_keys: LookupKeys,
    rules: AlertRules = DEFAULT_RULES,
) -> DataFrame:
    """Build the messages for materialized ``alerts``, reading only the given products' rows from each table."""
    links, short_links = concurrently(
        store.spark,
        lambda: store.lookup(PRODUCT_LINKS, product_keys),
        lambda: ResponseReader(store).of(SHORT_LINKS)(
            LookupKeys(alerts, "redirect_url")
        ),
    )
    return outbox.compose_messages(
        alerts, links, lambda keys: store.lookup(STAKEHOLDERS, keys), short_links, rules
    )


def build_outbox_rows(
    store: TableStore,
    alerts: DataFrame,
    as_of: datetime,
    producer: str,
    rules: AlertRules = DEFAULT_RULES,
) -> DataFrame:
    """Build the outbox rows for materialized ``alerts``. Append them in the same commit that records the alerts.

    Shared by alert runs, cycles and the poll stream. Messages already queued by any producer are excluded, whether
    sent or not. Ids and send slots continue from the highest assigned to any producer.
    """
    product_keys = LookupKeys(alerts, "product_id")
    messages, high_water_mark = concurrently(
        store.spark,
        lambda: build_alert_messages(store, alerts, product_keys, rules),
        lambda: _get_queue_end(store),
    )
    queued = store.lookup(QUEUED_MESSAGES, product_keys)
    return outbox.build_new_outbox_rows(
        messages, queued, high_water_mark, as_of, producer, rules.send_interval_seconds
    )


def run_dispatch(
    store: TableStore,
    handover_dir: str,
    start: datetime,
    rules: AlertRules = DEFAULT_RULES,
) -> DataFrame:
    """Dispatch pending messages to the sender, at most one per interval, and mark them as sent.

    Messages are written as Parquet to a new ``batch-N`` folder in ``handover_dir``, with ``sent_at`` as the time to
    post each one. The folder is published by a single rename, and only then is the outbox updated from its contents.
    If a run fails in between, the next run completes it first, so no message is lost or dispatched twice. The sender
    may delete a batch once it is in ``dispatch_log``.

    A message excluded from a batch stays unusable, expired or a duplicate until its row changes, so a run reads only
    the rows written since the last batch. It does a full scan if it starts on an earlier day or in another time zone.

    Returns the pending messages that were read, each with its ``outcome`` and, if that is 'posted', its ``sent_at``.
    """
    handover = Folder(store.spark, handover_dir)
    time_zone = rules.time_zone
    batch_number, last_start = (
        store.read(DISPATCH_LOG)
        .selectExpr("coalesce(max(batch), 0) + 1", "max(first_sent_at)")
        .first()
    )
    while handover.holds(_batch_name(batch_number)):
        _mark_sent(store, handover, batch_number)
        batch_number += 1

    bookmark = f"dispatch={time_zone.replace('/', '-')}"
    candidates = store.changed_since(bookmark, QUEUED_MESSAGES)
    if candidates is None or get_feed_date(start, time_zone) < get_feed_date(
        last_start.astimezone(), time_zone
    ):
        candidates = store.read(QUEUED_MESSAGES)
    pending = materialize(candidates.filter("sent_at IS NULL"))
    sent = store.lookup(QUEUED_MESSAGES, LookupKeys(pending, "product_id")).filter(
        "sent_at IS NOT NULL"
    )
    classified = materialize(
        outbox.classify_pending_messages(pending, sent, start, rules)
    )
    to_send = classified.filter("outcome = 'posted'")
    if to_send.isEmpty():
        return classified

    posted = outbox.assign_sending_times(
        to_send.drop("outcome"),
        _get_queue_end(store),
        start,
        rules.send_interval_seconds,
    )
    staging = TemporaryFolder(store.spark, handover.path, "_draft")
    try:
        posted.write.parquet(staging.path, mode="append")
        handover.rename(staging.name, _batch_name(batch_number))
    finally:
        staging.discard()
    _mark_sent(store, handover, batch_number, bookmark)
    return classified.filter("outcome != 'posted'").unionByName(
        posted.selectExpr("*", "'posted' AS outcome")
    )


def _mark_sent(
    store: TableStore, handover: Folder, batch_number: int, bookmark: str | None = None
) -> None:
    """Mark a batch as sent. Omit the bookmark when recovering a failed run, as messages may have been queued since."""
    dispatched = store.spark.read.schema(QUEUED_MESSAGES.schema).parquet(
        f"{handover.path}/{_batch_name(batch_number)}"
    )
    entry = dispatched.selectExpr(
        f"{batch_number}L", "count(*)", "min(sent_at)", "max(sent_at)"
    ).toDF(*DISPATCH_LOG.columns)
    store.commit(
        supersede(QUEUED_MESSAGES, dispatched),
        append(DISPATCH_LOG, entry),
        bookmark=bookmark,
    )


def _get_queue_end(store: TableStore) -> outbox.OutboxHighWaterMark:
    return outbox.OutboxHighWaterMark(**store.greatest(QUEUED_MESSAGES))


def _batch_name(batch_number: int) -> str:
    return f"batch-{batch_number:08d}"
