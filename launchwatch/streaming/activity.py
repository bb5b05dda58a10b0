"""Streaming feed activity metrics: trending products, poll sessions and redirect latency."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from launchwatch.functions.days import HOUR, SECOND, elapsed_time, floor_time
from launchwatch.operators.joins import skew_join
from launchwatch.operators.keyed import OBSERVATION_ORDER, top_n_per_key
from launchwatch.operators.timeline import SkewAwareWindow, min_following
from launchwatch.session import materialize
from launchwatch.sources.ranges import LookupKeys
from launchwatch.sources.store import TableStore, append, supersede
from launchwatch.sources.tables import PRODUCTS, Table, keyed_table
from launchwatch.steps.ingest import (
    filter_polls_with_votes,
    filter_polls_with_product_id,
)
from launchwatch.steps.lookups import REDIRECT_SERVICE, filter_by_service
from launchwatch.streaming.runner import first_deliveries, start_stream

# Each batch's first and last poll per product and hour. Hours are counted from the Unix epoch.
_POLL_STRUCT_TYPE = "struct<observed_at:timestamp,seq:bigint,votes_count:bigint>"
HOURLY_VOTES = Table(
    "hourly_votes",
    {
        "product_id": "bigint",
        "hour": "bigint",
        "opening": _POLL_STRUCT_TYPE,
        "closing": _POLL_STRUCT_TYPE,
    },
    ("product_id", "hour"),
    sorted_by=("hour",),
)
# One row per window, so that a late poll can also replace a window's leaders with an empty list.
WINDOW_LEADERS = Table(
    "window_leaders",
    {
        "hour": "bigint",
        "leaders": "array<struct<place:int,product_id:bigint,gain:bigint,votes_count:bigint>>",
    },
    ("hour",),
)

# Keyed by product only: a late poll can merge two sessions, so all of a product's sessions are replaced together.
POLL_SESSIONS = Table(
    "poll_sessions",
    {
        "product_id": "bigint",
        "first_observed": "timestamp",
        "last_observed": "timestamp",
        "polls": "bigint",
        "peak_votes": "bigint",
    },
    PRODUCTS.key,
    sorted_by=PRODUCTS.key,
)
COUNTED_POLLS = keyed_table("counted_polls", seq="bigint")

# The first poll per link and product, and every response for the link. The subject is the product id for a poll
# and the sequence number for a response. A late poll appends a row with an earlier timestamp.
LINK_EVENTS = Table(
    "link_events",
    {
        "redirect_url": "string",
        "is_answer": "int",
        "subject": "bigint",
        "observed_at": "timestamp",
    },
    ("redirect_url", "is_answer", "subject"),
    sorted_by=("redirect_url",),
)
REDIRECT_LATENCY = Table(
    "redirect_latency",
    {
        "product_id": "bigint",
        "redirect_url": "string",
        "first_polled": "timestamp",
        "answered_at": "timestamp",
        "wait_seconds": "bigint",
    },
    ("product_id", "redirect_url"),
)


def start_trending(
    store: TableStore,
    polls: DataFrame,
    window_hours: int = 3,
    places: int = 10,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the top products by vote gain for sliding windows that start at each whole UTC hour.

    A batch re-ranks only the windows that contain one of its polls, and reads only their hours. A very late poll
    therefore recomputes its own few windows, and none of those between it and the present.
    """
    max_offset = window_hours - 1

    def aggregate_hourly(batch: DataFrame) -> DataFrame:
        return batch.groupBy("product_id", "hour").agg(
            F.min("poll").alias("opening"), F.max("poll").alias("closing")
        )

    def update_rankings(hourly_votes: DataFrame) -> None:
        nearby_hours = hourly_votes.selectExpr(
            "hour", f"explode(sequence({-max_offset:d}, {max_offset:d})) AS shift"
        )
        nearby_hours = materialize(
            nearby_hours.groupBy(F.expr("hour + shift AS hour")).agg(
                F.expr("min(shift) <= 0 AS opens")
            )
        )
        stored_votes = store.lookup(HOURLY_VOTES, LookupKeys(nearby_hours, "hour"))
        leaders = _rank_window_leaders(
            stored_votes.unionByName(hourly_votes),
            LookupKeys(nearby_hours.filter("opens"), "hour"),
            window_hours,
            places,
        )
        store.commit(
            append(HOURLY_VOTES, hourly_votes), supersede(WINDOW_LEADERS, leaders)
        )

    votes = filter_polls_with_votes(polls).selectExpr(
        "product_id",
        f"floor(unix_seconds(observed_at) / {HOUR // SECOND}) AS hour",
        "struct(observed_at, seq, votes_count) AS poll",
    )
    return start_stream(
        store, "trending", votes, update_rankings, every, condense=aggregate_hourly
    )


def trending(store: TableStore) -> DataFrame:
    """Return the stored trending products, one row per window and rank."""
    return store.read(WINDOW_LEADERS).selectExpr(
        f"timestamp_micros(hour * {HOUR}) AS window_start", "inline(leaders)"
    )


def _rank_window_leaders(
    hourly_votes: DataFrame, window_starts: LookupKeys, window_hours: int, places: int
) -> DataFrame:
    gains = (
        hourly_votes.groupBy("product_id", "hour")
        .agg(
            F.expr("min(opening).votes_count AS opening"),
            F.expr("max(closing).votes_count AS closing"),
        )
        .selectExpr("*", f"explode(sequence(0, {window_hours - 1:d})) AS position")
        .withColumn("hour", F.expr("hour - position"))
        .transform(window_starts.narrow, "hour")
        .groupBy("product_id", "hour")
        .agg(
            F.expr("max_by(closing, position) - min_by(opening, position) AS gain"),
            F.expr("max_by(closing, position) AS votes_count"),
        )
    )
    leaders_expr = "sort_array(collect_list(struct(place, product_id, gain, votes_count)) FILTER (WHERE gain > 0))"
    top_products = top_n_per_key(gains, "hour", [F.desc("gain"), "product_id"], places)
    return top_products.groupBy("hour").agg(F.expr(f"{leaders_expr} AS leaders"))


def start_sessions(
    store: TableStore, polls: DataFrame, gap_hours: int = 3, every: str | None = None
) -> StreamingQuery:
    """Sessionize each product's polls into ``poll_sessions``, splitting on gaps longer than ``gap_hours``."""
    gap = gap_hours * HOUR
    session_aggs = [
        F.expr("min(first_observed) AS first_observed"),
        F.expr("max(last_observed) AS last_observed"),
        F.expr("sum(polls) AS polls"),
        F.expr("max(peak_votes) AS peak_votes"),
    ]
    product_window = Window.partitionBy("product_id").orderBy("first_observed")
    previous_end = F.max("last_observed").over(
        product_window.rowsBetween(Window.unboundedPreceding, -1)
    )

    def merge_sessions(new_polls: DataFrame) -> None:
        # Pre-aggregate so that even a hot product has few rows. A bucket as wide as the gap never spans two sessions.
        buckets = materialize(
            new_polls.select(
                "product_id", "observed_at", "observed_at", F.lit(1), "votes_count"
            )
            .toDF(*POLL_SESSIONS.columns)
            .groupBy("product_id", floor_time("first_observed", gap).alias("span"))
            .agg(*session_aggs)
        )
        sessions = (
            store.lookup(POLL_SESSIONS, LookupKeys(buckets, "product_id"))
            .unionByName(buckets.drop("span"))
            .withColumn(
                "after_pause", elapsed_time(previous_end, "first_observed", gap) > 1
            )
            .withColumn("session", F.count_if("after_pause").over(product_window))
            .groupBy("product_id", "session")
            .agg(*session_aggs)
        )
        store.commit(
            supersede(POLL_SESSIONS, sessions.drop("session")),
            append(COUNTED_POLLS, new_polls.select("seq")),
        )

    votes = filter_polls_with_product_id(polls).select(
        "product_id", *OBSERVATION_ORDER, "votes_count"
    )
    return start_stream(
        store,
        "sessions",
        votes,
        merge_sessions,
        every,
        partial(first_deliveries, store, COUNTED_POLLS),
    )


def start_redirect_latency(
    store: TableStore,
    polls: DataFrame,
    link_lookups: DataFrame,
    within_seconds: int = 3_600,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``redirect_latency``: the time from the first poll of an unresolved product's link to its next response.

    Only responses within ``within_seconds`` count. Either input may arrive late, and a late poll moves the start
    time, so each batch re-matches all events for the links that it contains.
    """
    poll_events = (
        filter_polls_with_product_id(polls)
        .filter("redirect_url IS NOT NULL")
        .selectExpr(
            "redirect_url", "0 AS is_answer", "product_id AS subject", "observed_at"
        )
    )
    response_events = filter_by_service(link_lookups, REDIRECT_SERVICE).selectExpr(
        "request_url AS redirect_url", "1 AS is_answer", "seq AS subject", "observed_at"
    )

    def get_earliest_events(batch: DataFrame) -> DataFrame:
        return batch.groupBy(*LINK_EVENTS.key).agg(
            F.expr("min(observed_at) AS observed_at")
        )

    def update_latency(batch: DataFrame) -> None:
        batch_polls = batch.filter("is_answer = 0")
        resolved = store.lookup(PRODUCTS, LookupKeys(batch_polls, "subject")).filter(
            "url_attempted"
        )
        unresolved = skew_join(
            batch_polls,
            resolved.selectExpr("product_id AS subject"),
            "subject",
            "left_anti",
        )
        events = materialize(
            store.lookup(LINK_EVENTS, LookupKeys(batch, "redirect_url"))
            .selectExpr("*", "observed_at AS known_at")
            .unionByName(
                unresolved.unionByName(batch.filter("is_answer = 1")),
                allowMissingColumns=True,
            )
            .groupBy(*LINK_EVENTS.key)
            .agg(
                F.expr("min(observed_at) AS observed_at"),
                F.expr("min(known_at) AS known_at"),
            )
        )
        store.commit(
            append(
                LINK_EVENTS,
                events.filter("observed_at IS DISTINCT FROM known_at").drop("known_at"),
            ),
            supersede(REDIRECT_LATENCY, _match_next_responses(events, within_seconds)),
        )

    return start_stream(
        store,
        "redirect_latency",
        poll_events.unionByName(response_events),
        update_latency,
        every,
        get_earliest_events,
    )


def _match_next_responses(events: DataFrame, within_seconds: int) -> DataFrame:
    """Match each poll event to its link's next response. A window over both event types avoids a many-to-many join."""
    latency = elapsed_time("observed_at", "next_answer", SECOND)
    return (
        SkewAwareWindow(events, "redirect_url", ["observed_at", "is_answer", "subject"])
        .fold(
            events.selectExpr("*", "if(is_answer = 1, observed_at, NULL) AS answer"),
            next_answer=min_following("answer"),
        )
        .filter("is_answer = 0")
        .select(
            F.expr("subject AS product_id"),
            "redirect_url",
            F.expr("observed_at AS first_polled"),
            F.when(latency <= within_seconds, F.col("next_answer")).alias(
                "answered_at"
            ),
            F.when(latency <= within_seconds, F.floor(latency)).alias("wait_seconds"),
        )
    )
