"""Vote alert queries: end-to-end jobs, their individual steps, and reports."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from launchwatch.functions.days import day_start, local_date
from launchwatch.functions.tiers import vote_tier
from launchwatch.plans.alerts import (
    HOURLY_NOTIFICATIONS,
    run_alerts,
    run_hourly_history,
)
from launchwatch.plans.cycle import check_integrity, run_cycle
from launchwatch.plans.outbox import (
    build_alert_messages,
    build_outbox_rows,
    run_dispatch,
)
from launchwatch.plans.rehearsal import simulate_schedule
from launchwatch.queries.base import (
    DEFAULT_AS_OF,
    read,
    create_scratch_store,
    with_is_new,
)
from launchwatch.reports import alerts as reports
from launchwatch.rules import DEFAULT_RULES, FEED_TIME_ZONE, AlertRules
from launchwatch.session import materialize, create_scratch_folder
from launchwatch.sources.ranges import LookupKeys
from launchwatch.sources.store import ALL_STORED_TABLES, TableStore, append
from launchwatch.sources.tables import (
    COUNT_TYPES,
    LINK_LOOKUPS,
    MESSAGE_KEY,
    NOTIFICATIONS,
    POST_POLLS,
    PRODUCT_COUNTS,
    PRODUCT_LINKS,
    PRODUCTS,
    QUEUED_MESSAGES,
    STAKEHOLDERS,
)
from launchwatch.steps import alerts, outbox
from launchwatch.streaming.alerts import POLL_COLUMNS, start_outbox
from launchwatch.streaming.runner import replay_as_stream

_BOARD_TABLES = (PRODUCTS, PRODUCT_COUNTS, NOTIFICATIONS)
_RECIPIENT_TABLES = (PRODUCT_LINKS, STAKEHOLDERS)
_SCHEDULED_MESSAGE_COLUMNS = (
    *MESSAGE_KEY,
    "votes_count",
    "short_url",
    "send_at",
    "message",
)


def alert_job(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    rules: AlertRules = DEFAULT_RULES,
) -> DataFrame:
    """Queue messages in an empty outbox for the stakeholders of today's products that crossed a threshold."""
    store = create_scratch_store(spark, data_dir, ignore=[QUEUED_MESSAGES])
    run_alerts(store, as_of, rules)
    return store.read(QUEUED_MESSAGES).select(*_SCHEDULED_MESSAGE_COLUMNS)


def outbox_sink_job(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    rules: AlertRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the stored outbox after queuing any missing due messages behind the pending ones."""
    store = create_scratch_store(spark, data_dir)
    before = store.read(QUEUED_MESSAGES)
    run_alerts(store, as_of, rules)
    return with_is_new(
        store.read(QUEUED_MESSAGES).drop("producer"), before, "message_id"
    )


def shared_outbox_job(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    rules: AlertRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the messages added to the shared outbox by an alert run, a full cycle and the poll stream, in sequence."""
    store = create_scratch_store(spark, data_dir)
    before = store.read(QUEUED_MESSAGES)
    run_alerts(store, as_of, rules)
    run_cycle(store, as_of, rules)
    start_outbox(
        store, replay_as_stream(store, POST_POLLS, POLL_COLUMNS), rules, as_of=as_of
    ).awaitTermination()
    new_messages = store.read(QUEUED_MESSAGES).join(before, "message_id", "left_anti")
    return new_messages.select(
        *MESSAGE_KEY, "producer", "votes_count", "short_url", "message", "send_at"
    )


def outbox_dispatch_job(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    rules: AlertRules = DEFAULT_RULES,
) -> DataFrame:
    """Dispatch the outbox to the sender and return each pending message's outcome and send time."""
    outcomes = run_dispatch(
        create_scratch_store(spark, data_dir),
        create_scratch_folder(spark, "handover"),
        as_of,
        rules,
    )
    return outcomes.select("message_id", *MESSAGE_KEY, "send_at", "outcome", "sent_at")


def full_cycle_job(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    rules: AlertRules = DEFAULT_RULES,
) -> DataFrame:
    """Return each product's status after ingest, matching, stakeholder refresh and alerting into an empty outbox."""
    store = create_scratch_store(spark, data_dir, ignore=[QUEUED_MESSAGES])
    ledger_before = store.read(NOTIFICATIONS)
    run_cycle(store, as_of, rules)
    new_notifications = store.read(NOTIFICATIONS).join(
        ledger_before, "notification_id", "left_anti"
    )
    tables = map(store.read, (PRODUCTS, PRODUCT_COUNTS, *_RECIPIENT_TABLES))
    return reports.product_status(
        *tables, new_notifications, store.read(QUEUED_MESSAGES), rules.thresholds
    )


def incremental_cycle_job(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    rules: AlertRules = DEFAULT_RULES,
) -> DataFrame:
    """Return each product's state after three cycles, four hours apart, each reading only newly landed polls."""
    run_times = [as_of - timedelta(hours=hours) for hours in (8, 4, 0)]
    return simulate_schedule(
        spark, data_dir, create_scratch_folder(spark, "trial"), run_times, rules
    )


def cold_start_job(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    rules: AlertRules = DEFAULT_RULES,
) -> DataFrame:
    """Bootstrap all tables from landed data alone, check their integrity and return the initial outbox."""
    store = create_scratch_store(spark, data_dir, ignore=ALL_STORED_TABLES)
    run_cycle(store, as_of, rules)
    check_integrity(store)
    linked = store.read(QUEUED_MESSAGES).join(store.read(PRODUCT_LINKS), "product_id")
    return linked.select(
        *MESSAGE_KEY, "company_id", "link_id", "votes_count", "short_url", "send_at"
    )


def scheduled_alert_runs(
    spark: SparkSession, data_dir: str, rules: AlertRules = DEFAULT_RULES
) -> DataFrame:
    """Return the alerts raised by hourly runs over the full poll history."""
    store = create_scratch_store(spark, data_dir)
    run_hourly_history(store, rules)
    return store.read(HOURLY_NOTIFICATIONS).selectExpr(
        "product_id", "tier", "run_at", "num_votes AS votes_count"
    )


def local_day_starts(
    spark: SparkSession, data_dir: str, time_zone: str = FEED_TIME_ZONE
) -> DataFrame:
    """Return each product's local creation date, with the start times of that day and the previous day."""
    [products] = read(spark, data_dir, PRODUCTS)
    return products.select(
        "product_id",
        "created_at",
        local_date("created_at", time_zone).alias("local_day"),
    ).select(
        "*",
        day_start("local_day", time_zone).alias("day_start"),
        day_start(F.date_sub("local_day", 1), time_zone).alias("previous_day_start"),
    )


def products_today(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    time_zone: str = FEED_TIME_ZONE,
) -> DataFrame:
    """Return the products created since the start of today."""
    products = alerts.filter_created_since(
        *read(spark, data_dir, PRODUCTS), as_of, time_zone
    )
    return products.select("product_id", "product_name", "created_at")


def products_since_yesterday(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    time_zone: str = FEED_TIME_ZONE,
) -> DataFrame:
    """Return the products created since the start of yesterday, including today's."""
    products = alerts.filter_created_since(
        *read(spark, data_dir, PRODUCTS), as_of, time_zone, days_back=1
    )
    return products.select("product_id", "product_name", "created_at")


def product_board(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    time_zone: str = FEED_TIME_ZONE,
) -> DataFrame:
    """Return today's products with their counts and the vote counts of their previous alerts."""
    board = alerts.product_board(
        *read(spark, data_dir, *_BOARD_TABLES), as_of, time_zone
    )
    return board.select(
        "product_id",
        "notified_votes",
        "product_name",
        "created_at",
        "redirect_url",
        *COUNT_TYPES
    )


def board_since_yesterday(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    time_zone: str = FEED_TIME_ZONE,
    days_back: int = 1,
) -> DataFrame:
    """Return the board of products created since the start of yesterday, each with its local date."""
    return (
        alerts.product_board(
            *read(spark, data_dir, *_BOARD_TABLES), as_of, time_zone, days_back
        )
        .withColumn("local_day", local_date("created_at", time_zone))
        .withColumn("day_start", day_start("local_day", time_zone))
        .select("product_id", "notified_votes", "local_day", "day_start", *COUNT_TYPES)
    )


def vote_tiers(
    spark: SparkSession, data_dir: str, rules: AlertRules = DEFAULT_RULES
) -> DataFrame:
    """Return the tier for each product's stored vote count, or null below the first threshold."""
    [counts] = read(spark, data_dir, PRODUCT_COUNTS)
    return counts.select(
        "product_id",
        "votes_count",
        vote_tier("votes_count", rules.thresholds).alias("tier"),
    )


def distinct_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the notification ledger and count the occurrences of each entry."""
    return alerts.distinct_notifications(*read(spark, data_dir, NOTIFICATIONS))


def notification_high_water(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest vote count that triggered an alert for each product."""
    return alerts.get_high_water_marks(*read(spark, data_dir, NOTIFICATIONS))


def notifications_by_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the distinct notifications by vote count, descending."""
    return reports.notifications_by_votes(
        *read(spark, data_dir, NOTIFICATIONS)
    ).orderBy("place")


def alerts_due(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    rules: AlertRules = DEFAULT_RULES,
) -> DataFrame:
    """Return today's products that crossed a vote threshold and have no alert for it yet."""
    return _get_due_alerts(spark, data_dir, as_of, rules).drop("redirect_url")


def record_notifications(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    rules: AlertRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the notification ledger after recording all due alerts."""
    store = create_scratch_store(spark, data_dir)
    before = store.read(NOTIFICATIONS)
    store.commit(
        append(
            NOTIFICATIONS,
            alerts.build_new_notifications(
                _get_due_alerts(spark, data_dir, as_of, rules), before
            ),
        )
    )
    return with_is_new(store.read(NOTIFICATIONS), before, "notification_id")


def attach_short_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the short link to use in each product's messages. Products without one are excluded."""
    linked = outbox.attach_short_links(*read(spark, data_dir, PRODUCTS, LINK_LOOKUPS))
    return linked.select("product_id", "short_url")


def pick_templates(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    rules: AlertRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the template selected for each due message."""
    return _build_due_messages(spark, data_dir, as_of, rules).select(
        *MESSAGE_KEY, "template"
    )


def render_messages(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    rules: AlertRules = DEFAULT_RULES,
) -> DataFrame:
    """Render the text of each due message."""
    return _build_due_messages(spark, data_dir, as_of, rules).select(
        *MESSAGE_KEY, "message"
    )


def send_slots(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    rules: AlertRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the scheduled send time of each due message."""
    messages = _build_due_messages(spark, data_dir, as_of, rules).select(*MESSAGE_KEY)
    return outbox.assign_send_slots(messages, as_of, rules.send_interval_seconds).drop(
        "slot"
    )


def outbox_sink(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    rules: AlertRules = DEFAULT_RULES,
) -> DataFrame:
    """Append the due messages to an empty outbox and return it, without updating the notification ledger."""
    store = create_scratch_store(spark, data_dir, ignore=[QUEUED_MESSAGES])
    due_alerts = materialize(_get_due_alerts(spark, data_dir, as_of, rules))
    store.commit(
        append(
            QUEUED_MESSAGES, build_outbox_rows(store, due_alerts, as_of, "queue", rules)
        )
    )
    return store.read(QUEUED_MESSAGES).select(*_SCHEDULED_MESSAGE_COLUMNS)


def alert_reach_funnel(
    spark: SparkSession, data_dir: str, rules: AlertRules = DEFAULT_RULES
) -> DataFrame:
    """Count, per day and tier, the qualifying products that can be messaged and the drop-off at each funnel stage."""
    tables = read(
        spark, data_dir, PRODUCTS, PRODUCT_COUNTS, *_RECIPIENT_TABLES, LINK_LOOKUPS
    )
    return reports.reach_funnel(*tables, rules)


def missed_alerts(
    spark: SparkSession, data_dir: str, rules: AlertRules = DEFAULT_RULES
) -> DataFrame:
    """Return the thresholds that were crossed within the alert window but never triggered an alert."""
    return reports.missed_alerts(
        *read(spark, data_dir, POST_POLLS, NOTIFICATIONS), rules
    )


def repeated_alerts(
    spark: SparkSession, data_dir: str, rules: AlertRules = DEFAULT_RULES
) -> DataFrame:
    """Return the thresholds that triggered more than one alert."""
    return reports.repeated_alerts(
        *read(spark, data_dir, NOTIFICATIONS, *_RECIPIENT_TABLES), rules.thresholds
    )


def delivery_audit(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    rules: AlertRules = DEFAULT_RULES,
) -> DataFrame:
    """Report which recipients of each alert were notified, missed or sent duplicates."""
    tables = read(spark, data_dir, NOTIFICATIONS, *_RECIPIENT_TABLES, QUEUED_MESSAGES)
    return reports.delivery_audit(*tables, as_of, rules.thresholds)


def recipient_load(
    spark: SparkSession, data_dir: str, rules: AlertRules = DEFAULT_RULES
) -> DataFrame:
    """Count the alerts that each handle receives."""
    return reports.recipient_load(
        *read(spark, data_dir, NOTIFICATIONS, PRODUCTS, *_RECIPIENT_TABLES), rules
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily product and message counts that each candidate threshold would produce."""
    return reports.threshold_sweep(
        *read(spark, data_dir, POST_POLLS, *_RECIPIENT_TABLES)
    )


def _get_due_alerts(
    spark: SparkSession, data_dir: str, as_of: datetime, rules: AlertRules
) -> DataFrame:
    return alerts.alerts_due(*read(spark, data_dir, *_BOARD_TABLES), as_of, rules)


def _build_due_messages(
    spark: SparkSession, data_dir: str, as_of: datetime, rules: AlertRules
) -> DataFrame:
    due_alerts = materialize(_get_due_alerts(spark, data_dir, as_of, rules))
    return build_alert_messages(
        TableStore(spark, data_dir),
        due_alerts,
        LookupKeys(due_alerts, "product_id"),
        rules,
    )
