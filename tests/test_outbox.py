"""Tests for the shared outbox and message dispatch. All products, people and messages are synthetic."""

import random
from datetime import timedelta
from functools import partial
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from launchwatch.operators.numbering import pace
from launchwatch.plans.alerts import run_alerts
from launchwatch.plans.cycle import run_cycle
from launchwatch.plans.outbox import DISPATCH_LOG, run_dispatch
from launchwatch.queries.alerts import (
    delivery_audit,
    outbox_sink_job,
    shared_outbox_job,
)
from launchwatch.queries.base import DEFAULT_AS_OF
from launchwatch.session import concurrently
from launchwatch.sources.store import TableStore, append, supersede
from launchwatch.sources.tables import (
    LINK_LOOKUPS,
    NOTIFICATIONS,
    POST_POLLS,
    PRODUCT_COUNTS,
    QUEUED_MESSAGES,
)
from launchwatch.streaming.alerts import start_outbox
from launchwatch.streaming.runner import read_stream
from tests.support import (
    LandingZone,
    assert_matches_sql,
    assert_rows_equal,
    at_hour,
    to_multiset,
    count_commits,
    create_df,
    sample_dir,
    stopped_after,
)


def seconds_after_as_of(seconds):
    return None if seconds is None else DEFAULT_AS_OF + timedelta(seconds=seconds)


def poll(seq, hours, product_id, votes):
    product_fields = {
        "product_id": product_id,
        "votes_count": votes,
        "created_at": at_hour(1),
    }
    return {
        "seq": seq,
        "observed_at": at_hour(hours),
        "feed_day": at_hour(0).date(),
        **product_fields,
    }


def message(message_id, handle, due, sent=None, **overrides):
    row = {
        "message_id": message_id,
        "product_id": 1,
        "tier": 50,
        "handle": handle,
        "message": "hello",
    }
    return (
        row
        | {"send_at": seconds_after_as_of(due), "sent_at": seconds_after_as_of(sent)}
        | overrides
    )


def launch_day(spark, data_dir, **tables):
    """Seed three products launched today, all linked to one company whose only stakeholder handle is 'ann'."""
    product_fields = {
        "created_at": at_hour(1),
        "redirect_url": "r",
        "url_attempted": True,
    }
    tables = {
        "products": [
            {"product_id": product_id, **product_fields} for product_id in (1, 2, 3)
        ],
        "product_links": [(product_id, product_id, 7) for product_id in (1, 2, 3)],
        "stakeholders": [(1, 7, 1, None, "ann")],
    } | tables
    landing = LandingZone(spark, data_dir, **tables)
    landing.deliver(
        LINK_LOOKUPS, (1, at_hour(0), "shorten", "r", "https://s.example/1")
    )
    return landing, TableStore(spark, str(data_dir), str(data_dir))


def run_stream(store, as_of=DEFAULT_AS_OF):
    polls_df = read_stream(store.spark, POST_POLLS, store.input_path(POST_POLLS))
    start_outbox(store, polls_df, as_of=as_of).awaitTermination()


def test_shared_outbox_assigns_unique_send_slots_across_producers(spark):
    new_messages_df = shared_outbox_job(spark, sample_dir("sf0.01"))
    normalized_df = new_messages_df.withColumn(
        "send_at", F.expr("if(producer = 'stream', NULL, send_at)")
    )
    assert_matches_sql(normalized_df, "shared_messages", sample_dir("sf0.01"))
    slots, producers = zip(
        *sorted(to_multiset(new_messages_df.select("send_at", "producer")).elements())
    )
    assert (
        list(producers) == sorted(producers, key=["queue", "cycle", "stream"].index)
        and len(set(producers)) == 3
    )
    assert len(set(slots)) == len(slots) and not any(
        (slot - slots[0]).total_seconds() % 10 for slot in slots
    )


def test_messages_are_queued_once_regardless_of_producer_order(spark, tmp_path):
    def run_and_verify(*producers):
        landing, store = launch_day(
            spark, tmp_path / producers[0].__name__, product_counts=[(1, 0, 60)]
        )
        landing.deliver(
            POST_POLLS,
            poll(1, 2, 1, 60),
            poll(2, 2, 2, 120),
            poll(3, 2, 3, 210),
            poll(4, 3, 3, 9),
        )
        for producer in producers:
            producer(store, DEFAULT_AS_OF)
        slots_df = store.read(QUEUED_MESSAGES).select("message_id", "send_at")
        assert_rows_equal(
            slots_df,
            [
                (message_id, seconds_after_as_of(10 * message_id))
                for message_id in (1, 2, 3)
            ],
        )
        assert_rows_equal(
            store.read(NOTIFICATIONS).drop("notification_id"),
            [(1, 60), (2, 120), (3, 210)],
        )
        expected_audit = [
            (product_id, tier, "ann", 1, 0, "waiting")
            for product_id, tier in enumerate([50, 100, 200], 1)
        ]
        assert_rows_equal(delivery_audit(spark, str(landing.folder)), expected_audit)

    order = [run_stream, run_cycle, run_alerts]
    concurrently(
        spark,
        *(
            partial(run_and_verify, *order[offset:], *order[:offset])
            for offset in range(3)
        ),
    )


def test_resumed_stream_accounts_for_intervening_notifications_and_dispatches(
    spark, tmp_path
):
    landing, store = launch_day(
        spark, tmp_path, queued_messages=[message(5, "ann", 0, product_id=3, tier=100)]
    )
    landing.deliver(POST_POLLS, poll(1, 5, 2, 150))
    run_stream(store)
    run_dispatch(store, str(tmp_path / "handover"), DEFAULT_AS_OF)
    landing.deliver(POST_POLLS, poll(2, 2, 1, 60), poll(3, 5, 3, 150))
    run_stream(store)
    store.commit(
        supersede(
            PRODUCT_COUNTS, create_df(spark, PRODUCT_COUNTS.schema, [(1, 0, 130)])
        )
    )
    run_alerts(store, DEFAULT_AS_OF)

    # A late-arriving poll of exactly 100 votes invalidates tier 100 for product 3; product 2's alert was already sent.
    landing.deliver(
        POST_POLLS,
        poll(4, 6, 1, 140),
        poll(5, 7, 1, 201),
        poll(6, 4, 2, 100),
        poll(7, 4, 3, 100),
    )
    run_stream(store, seconds_after_as_of(100))
    assert_rows_equal(
        store.read(QUEUED_MESSAGES).select(
            "message_id", "product_id", "tier", "producer", "send_at"
        ),
        [
            (5, 3, 100, None, seconds_after_as_of(0)),
            (6, 2, 100, "stream", seconds_after_as_of(10)),
            (7, 1, 50, "stream", seconds_after_as_of(20)),
            (8, 1, 100, "queue", seconds_after_as_of(30)),
            (9, 1, 200, "stream", seconds_after_as_of(110)),
            (10, 3, 50, "stream", seconds_after_as_of(120)),
        ],
    )
    assert_rows_equal(
        store.read(NOTIFICATIONS).drop("notification_id"),
        [(1, 60), (1, 130), (1, 201), (2, 150), (3, 100)],
    )


def test_new_messages_continue_existing_ids_and_slots_and_null_handles_never_match(
    spark, tmp_path
):
    existing_messages = [
        message(4, "ann", 25),
        message(9, None, None, product_id=2),
        message(6, "Ann", -5, product_id=3),
    ]
    launch_day(
        spark,
        tmp_path,
        queued_messages=existing_messages,
        product_counts=[(product_id, 0, 60) for product_id in (1, 2, 3)],
    )
    assert_rows_equal(
        outbox_sink_job(spark, str(tmp_path)).select(
            "message_id", "product_id", "send_at", "is_new"
        ),
        [
            (4, 1, seconds_after_as_of(25), False),
            (9, 2, None, False),
            (6, 3, seconds_after_as_of(-5), False),
        ]
        + [
            (10, 2, seconds_after_as_of(35), True),
            (11, 3, seconds_after_as_of(45), True),
        ],
    )


PENDING_MESSAGE_CASES = [
    (message(2, "bob", -60), "posted", 7),
    (message(3, "cy", -60), "posted", 17),
    (message(4, "bob", -30), "duplicate", None),
    (message(5, "ann", 1), "duplicate", None),
    (message(6, "Ann", 20), "posted", 27),
    (message(7, "dee", -13 * 3600), "expired", None),
    (message(8, "dee", 90_000), "posted", 90_000),
    (message(9, "eve", 90_000), "posted", 90_010),
    (message(10, "", 0), "unusable", None),
    (message(11, "eve", 0, message=None), "unusable", None),
    (message(12, "eve", None), "unusable", None),
    (message(13, "eve", -(10**6), tier=None), "unusable", None),
]


@pytest.mark.parametrize("stops", [False, True])
def test_dispatch_writes_each_message_once_before_marking_it_sent(
    spark, tmp_path, stops
):
    queued = [
        message(1, "ann", -9, sent=-3),
        *(row for row, _, _ in PENDING_MESSAGE_CASES),
    ]
    store = LandingZone(spark, tmp_path, queued_messages=queued).store()
    handover_dir = str(tmp_path / "handover")
    initial_df = store.read(QUEUED_MESSAGES)
    if stops:
        with stopped_after(store, commits=0):
            run_dispatch(store, handover_dir, DEFAULT_AS_OF)
        assert to_multiset(store.read(QUEUED_MESSAGES)) == to_multiset(initial_df)
    else:
        outcomes_df = run_dispatch(store, handover_dir, DEFAULT_AS_OF).select(
            "message_id", "outcome", "sent_at"
        )
        assert_rows_equal(
            outcomes_df,
            [
                (row["message_id"], outcome, seconds_after_as_of(sent))
                for row, outcome, sent in PENDING_MESSAGE_CASES
            ],
        )
    assert (
        run_dispatch(store, handover_dir, seconds_after_as_of(500))
        .filter("outcome = 'posted'")
        .isEmpty()
    )

    expected_posted = [
        (row["message_id"], seconds_after_as_of(sent))
        for row, _, sent in PENDING_MESSAGE_CASES
        if sent
    ]
    assert_rows_equal(
        spark.read.parquet(f"{handover_dir}/*").select("message_id", "sent_at"),
        expected_posted,
    )
    outbox_df = store.read(QUEUED_MESSAGES)
    assert_rows_equal(
        outbox_df.select("message_id", "sent_at").dropna(),
        [(1, seconds_after_as_of(-3)), *expected_posted],
    )
    assert to_multiset(outbox_df.drop("sent_at")) == to_multiset(
        initial_df.drop("sent_at")
    )
    assert_rows_equal(
        store.read(DISPATCH_LOG),
        [(1, 5, seconds_after_as_of(7), seconds_after_as_of(90_010))],
    )
    assert count_commits(store) == 1


def dispatch_and_get_outcomes(store, start_time):
    outcomes_df = run_dispatch(store, f"{store.output.path}/handover", start_time)
    return dict(outcomes_df.select("message_id", "outcome").collect())


def write_messages(store, write_op, *rows):
    store.commit(
        write_op(QUEUED_MESSAGES, create_df(store.spark, QUEUED_MESSAGES.schema, rows))
    )


def test_dispatch_reads_only_messages_written_since_last_batch(spark, tmp_path):
    queued = [
        message(1, "ann", 0),
        message(2, "", 0),
        message(3, "bob", -(10**6)),
        message(4, "ann", 5),
    ]
    store = LandingZone(spark, tmp_path, queued_messages=queued).store()
    assert dispatch_and_get_outcomes(store, seconds_after_as_of(0)) == {
        1: "posted",
        2: "unusable",
        3: "expired",
        4: "duplicate",
    }
    assert dispatch_and_get_outcomes(store, seconds_after_as_of(60)) == {}

    write_messages(store, supersede, message(2, "cy", 0))
    write_messages(store, append, message(5, "ann", 70))
    assert dispatch_and_get_outcomes(store, seconds_after_as_of(120)) == {
        2: "posted",
        5: "duplicate",
    }


def test_expired_message_is_sent_on_rerun_with_earlier_start_time(spark, tmp_path):
    store = LandingZone(
        spark,
        tmp_path,
        queued_messages=[message(1, "ann", 0), message(2, "bob", 90_000)],
    ).store()
    assert dispatch_and_get_outcomes(store, seconds_after_as_of(90_000)) == {
        1: "expired",
        2: "posted",
    }
    assert dispatch_and_get_outcomes(store, seconds_after_as_of(0)) == {1: "posted"}


def test_message_queued_after_interrupted_dispatch_is_not_skipped(spark, tmp_path):
    store = LandingZone(spark, tmp_path, queued_messages=[message(1, "ann", 0)]).store()
    with stopped_after(store, commits=0):
        dispatch_and_get_outcomes(store, seconds_after_as_of(0))
    write_messages(store, append, message(2, "bob", 0))
    assert dispatch_and_get_outcomes(store, seconds_after_as_of(0)) == {2: "posted"}
    assert_rows_equal(
        store.read(QUEUED_MESSAGES).select("message_id", "sent_at"),
        [(1, seconds_after_as_of(0)), (2, seconds_after_as_of(10))],
    )


def test_range_partitioned_pacing_matches_sequential_reference(spark, settings):
    settings(**{"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(4)
    ready_times = sorted([5000] * 700 + [rng.randrange(40_000) for _ in range(1300)])
    expected_slots = list(
        accumulate(
            ready_times,
            lambda prev_slot, ready_time: max(prev_slot + 10, ready_time),
            initial=300 - 10,
        )
    )[1:]
    df = create_df(
        spark, "id bigint, ready bigint", enumerate(ready_times)
    ).repartition(3)
    assert_rows_equal(
        pace(df, ["ready", "id"], F.col("ready"), 10, 300, "turn").drop("ready"),
        enumerate(expected_slots),
    )
