"""Build outbox messages from alerts and schedule them for sending."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchwatch.functions.days import SECOND, get_day_cutoff, to_epoch_micros
from launchwatch.functions.messages import pick_template, render_message
from launchwatch.operators.joins import (
    many_to_many_join,
    estimate_join_partitions,
    skew_join,
)
from launchwatch.operators.keyed import anti_join
from launchwatch.operators.numbering import number_rows, pace
from launchwatch.rules import DEFAULT_RULES, SEND_INTERVAL_SECONDS, AlertRules
from launchwatch.session import materialize
from launchwatch.sources.ranges import LookupKeys, Lookup
from launchwatch.sources.tables import MESSAGE_KEY, QUEUED_MESSAGES
from launchwatch.steps.lookups import get_short_links
from launchwatch.steps.stakeholders import get_company_handles

MESSAGE_CONTENT_COLUMNS = (*MESSAGE_KEY, "votes_count", "short_url", "message")

_SENDING_ORDER = ("send_at", "message_id")
_IS_USABLE_SQL = "product_id IS NOT NULL AND tier IS NOT NULL AND send_at IS NOT NULL AND handle != '' AND message != ''"


@dataclass(frozen=True)
class OutboxHighWaterMark:
    """The maximum ``message_id``, ``send_at`` and ``sent_at`` recorded in the outbox, each None if there is none yet."""

    message_id: int | None = None
    send_at: datetime | None = None
    sent_at: datetime | None = None


def attach_short_links(alerts: DataFrame, link_lookups: DataFrame) -> DataFrame:
    """Replace each alert's ``redirect_url`` with its ``short_url``. Alerts without one are dropped and get no message."""
    return skew_join(alerts, get_short_links(link_lookups), "redirect_url").drop(
        "redirect_url"
    )


def attach_recipients(
    alerts: DataFrame, links: DataFrame, stakeholder_lookup: Lookup
) -> DataFrame:
    """Look up the stakeholders of each product's companies and return one row per alert and distinct ``handle``."""
    company_alerts = materialize(
        skew_join(
            alerts, links.select("product_id", "company_id"), "product_id"
        ).distinct()
    )
    handles = materialize(
        get_company_handles(
            stakeholder_lookup(LookupKeys(company_alerts, "company_id"))
        )
    )
    joined = many_to_many_join(
        company_alerts,
        handles,
        "company_id",
        estimate_join_partitions(company_alerts, handles),
    )
    return joined.drop("company_id").distinct()


def compose_messages(
    alerts: DataFrame,
    links: DataFrame,
    stakeholder_lookup: Lookup,
    link_lookups: DataFrame,
    rules: AlertRules = DEFAULT_RULES,
) -> DataFrame:
    """Return one row per alert and recipient, with its ``template`` and rendered ``message``."""
    return (
        attach_recipients(
            attach_short_links(alerts, link_lookups), links, stakeholder_lookup
        )
        .withColumn("template", pick_template("product_id", "tier", "handle", rules))
        .withColumn(
            "message",
            render_message("template", "handle", "product_name", "short_url", "tier"),
        )
    )


def assign_send_slots(
    messages: DataFrame, start: datetime, interval_seconds: int = SEND_INTERVAL_SECONDS
) -> DataFrame:
    """Add a 1-based ``slot`` and a ``send_at`` time that is ``slot`` intervals after ``start``."""
    send_at = F.expr(
        f"timestamp_micros({to_epoch_micros(start)}L + slot * {interval_seconds * SECOND}L)"
    )
    return number_rows(messages, MESSAGE_KEY, "slot").withColumn("send_at", send_at)


def build_new_outbox_rows(
    messages: DataFrame,
    queued: DataFrame,
    high_water_mark: OutboxHighWaterMark,
    as_of: datetime,
    producer: str,
    interval_seconds: int = SEND_INTERVAL_SECONDS,
) -> DataFrame:
    """Build outbox rows for messages not yet ``queued``, assigning the next ids and free send slots.

    Slots start after ``as_of`` or the last assigned slot, whichever is later.
    """
    new_messages = anti_join(
        messages.selectExpr(*MESSAGE_CONTENT_COLUMNS), queued, MESSAGE_KEY
    )
    return (
        assign_send_slots(
            new_messages, max(as_of, high_water_mark.send_at or as_of), interval_seconds
        )
        .selectExpr(
            "*",
            f"slot + {high_water_mark.message_id or 0}L AS message_id",
            "timestamp(NULL) AS sent_at",
        )
        .withColumn("producer", F.lit(producer))
        .selectExpr(*QUEUED_MESSAGES.columns)
    )


def classify_pending_messages(
    pending: DataFrame,
    sent: DataFrame,
    start: datetime,
    rules: AlertRules = DEFAULT_RULES,
) -> DataFrame:
    """Add an ``outcome`` to each pending message, using the first rule that applies:

    'unusable' if it lacks a product, tier, recipient, text or slot; 'expired' if it was due before the day of
    ``start``; 'duplicate' if a message with the same key was already ``sent`` or will be sent first; otherwise 'posted'.
    """
    is_expired = F.col("send_at") <= get_day_cutoff(start, rules.time_zone)
    reject_reason = F.when(F.expr(f"({_IS_USABLE_SQL}) IS NOT TRUE"), "unusable").when(
        is_expired, "expired"
    )
    sort_key = f"struct({', '.join(_SENDING_ORDER)})"
    first_per_key = (
        pending.filter(reject_reason.isNull())
        .groupBy(*MESSAGE_KEY)
        .agg(F.expr(f"min({sort_key}).message_id AS message_id"))
    )
    to_send = anti_join(first_per_key, sent, MESSAGE_KEY).selectExpr(
        "message_id", "'posted' AS outcome"
    )
    joined = pending.join(to_send, "message_id", "left")
    return joined.withColumn(
        "outcome", F.coalesce(reject_reason, F.col("outcome"), F.lit("duplicate"))
    )


def assign_sending_times(
    messages: DataFrame,
    high_water_mark: OutboxHighWaterMark,
    start: datetime,
    interval_seconds: int = SEND_INTERVAL_SECONDS,
) -> DataFrame:
    """Set ``sent_at`` to the earliest time allowed by ``start``, the message's slot and the minimum send interval.

    Rate limiting is needed because overlapping runs may assign the same slot twice, and sender downtime leaves a backlog.
    """
    interval_micros = interval_seconds * SECOND
    start_micros = (
        max(
            to_epoch_micros(start),
            to_epoch_micros(high_water_mark.sent_at) + interval_micros,
        )
        if high_water_mark.sent_at
        else to_epoch_micros(start)
    )
    scheduled = pace(
        messages.drop("sent_at"),
        _SENDING_ORDER,
        F.unix_micros("send_at"),
        interval_micros,
        start_micros,
        "sent_at",
    )
    return scheduled.withColumn("sent_at", F.timestamp_micros("sent_at")).selectExpr(
        *messages.columns
    )
