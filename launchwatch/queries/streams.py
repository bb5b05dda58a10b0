"""Queries that run each streaming job to completion by replaying the landed tables in micro-batches."""

from pyspark.sql import DataFrame, SparkSession

from launchwatch.queries.base import DEFAULT_AS_OF, create_scratch_store, with_is_new
from launchwatch.rules import DEFAULT_RULES, AlertRules
from launchwatch.sources.tables import (
    API_RESPONSES,
    COUNT_TYPES,
    LINK_LOOKUPS,
    POST_POLLS,
    PRODUCT_COUNTS,
    PRODUCTS,
    QUEUED_MESSAGES,
    SIGNUPS,
)
from launchwatch.steps.outbox import MESSAGE_CONTENT_COLUMNS
from launchwatch.streaming import activity, alerts, ingest, people
from launchwatch.streaming.runner import replay_as_stream

_VOTE_COLUMNS = ("seq", "observed_at", "product_id", "votes_count")
_LINK_COLUMNS = ("seq", "observed_at", "product_id", "redirect_url")


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the polls as a stream and return every product with its counts."""
    store = create_scratch_store(spark, data_dir)
    existing_products = store.read(PRODUCTS)
    ingest.start_ingest(store, replay_as_stream(store, POST_POLLS)).awaitTermination()
    return (
        with_is_new(store.read(PRODUCTS), existing_products, "product_id")
        .join(store.read(PRODUCT_COUNTS), "product_id", "left")
        .select(
            "product_id",
            "is_new",
            "product_name",
            "created_at",
            "redirect_url",
            *COUNT_TYPES
        )
    )


def stream_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products that the poll stream emitted for URL resolution, each exactly once."""
    store = create_scratch_store(spark, data_dir)
    ingest.start_first_seen(
        store, replay_as_stream(store, POST_POLLS, _LINK_COLUMNS)
    ).awaitTermination()
    return store.read(ingest.FIRST_SEEN)


def stream_alerts(
    spark: SparkSession, data_dir: str, rules: AlertRules = DEFAULT_RULES
) -> DataFrame:
    """Evaluate the alert rules on each streamed poll and return the alerts raised."""
    store = create_scratch_store(spark, data_dir)
    alerts.start_alerts(
        store, replay_as_stream(store, POST_POLLS, alerts.POLL_COLUMNS), rules
    ).awaitTermination()
    return store.read(alerts.LIVE_ALERTS)


def stream_outbox(
    spark: SparkSession, data_dir: str, rules: AlertRules = DEFAULT_RULES
) -> DataFrame:
    """Return the messages the poll stream queues in an empty outbox, resuming from the stored notification ledger."""
    store = create_scratch_store(
        spark,
        data_dir,
        ignore=[QUEUED_MESSAGES, alerts.OUTBOX_CROSSINGS, alerts.STREAMED_ENTRIES],
    )
    polls = replay_as_stream(store, POST_POLLS, alerts.POLL_COLUMNS)
    alerts.start_outbox(store, polls, rules, as_of=DEFAULT_AS_OF).awaitTermination()
    return store.read(QUEUED_MESSAGES).select(*MESSAGE_CONTENT_COLUMNS)


def stream_trending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten fastest-rising launches in each three-hour sliding window."""
    store = create_scratch_store(spark, data_dir)
    activity.start_trending(
        store, replay_as_stream(store, POST_POLLS, _VOTE_COLUMNS)
    ).awaitTermination()
    return activity.trending(store)


def stream_poll_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each product's polls into periods of continuous polling."""
    store = create_scratch_store(spark, data_dir)
    activity.start_sessions(
        store, replay_as_stream(store, POST_POLLS, _VOTE_COLUMNS)
    ).awaitTermination()
    return store.read(activity.POLL_SESSIONS)


def stream_redirect_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each newly polled link received a lookup response within an hour, and the latency."""
    store = create_scratch_store(spark, data_dir)
    polls = replay_as_stream(store, POST_POLLS, _LINK_COLUMNS)
    link_lookups = replay_as_stream(store, LINK_LOOKUPS)
    activity.start_redirect_latency(store, polls, link_lookups).awaitTermination()
    return store.read(activity.REDIRECT_LATENCY)


def stream_profile_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh profiles from a stream of directory responses and return the stakeholders."""
    store = create_scratch_store(spark, data_dir)
    people.start_profile_refresh(
        store, replay_as_stream(store, API_RESPONSES)
    ).awaitTermination()
    return people.refreshed_stakeholders(store)


def stream_mailing_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mailing list from the stream of raw sign-ups."""
    store = create_scratch_store(spark, data_dir)
    people.start_mailing_list(
        store, replay_as_stream(store, SIGNUPS)
    ).awaitTermination()
    return store.read(people.MAILING_LIST)
