"""Tests for the streaming jobs under out-of-order input, restarts and batch replays."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import partial

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from launchwatch.plans.ingest import run_url_resolution
from launchwatch.queries.statements import render_statement
from launchwatch.queries.streams import stream_first_seen
from launchwatch.sources.store import TableStore
from launchwatch.sources.tables import (
    API_RESPONSES,
    COUNT_TYPES,
    LINK_LOOKUPS,
    NOTIFICATIONS,
    POST_POLLS,
    PRODUCT_COUNTS,
    PRODUCTS,
    QUEUED_MESSAGES,
    SIGNUPS,
)
from launchwatch.steps.alerts import get_first_crossings, replay_alerts
from launchwatch.steps.outbox import MESSAGE_CONTENT_COLUMNS
from launchwatch.streaming import activity, alerts, ingest, people
from launchwatch.streaming.runner import read_stream, replay_as_stream, start_stream
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    at_hour,
    to_multiset,
    create_duckdb_connection,
    create_df,
    sample_dir,
    write_input,
    write_rows,
)


class StreamHarness:
    """Writes each input batch to landing files and restarts the stream to process it. The outbox starts empty."""

    def __init__(self, spark, input_dir, work_dir, start, *tables):
        self.store = TableStore(
            spark, input_dir, str(work_dir / "out"), ignore=[QUEUED_MESSAGES]
        )
        self._folder = work_dir
        self._start = start
        self._tables = tables
        self._landed = 0

    def deliver(self, *rows_per_table, crash=False):
        """Write and process one batch. With ``crash``, fail after the table commit so the restart replays it."""
        self._landed += 1
        for table, rows in zip(self._tables, rows_per_table, strict=True):
            write_rows(
                self._folder / table.name / f"{self._landed}.parquet", table, rows
            )
        if crash:
            with pytest.MonkeyPatch.context() as patch, pytest.raises(
                StreamingQueryException, match="power cut"
            ):
                patch.setattr(
                    self.store,
                    "commit",
                    partial(self._commit_and_fail, self.store.commit),
                )
                self._run()
        self._run()

    def _run(self):
        streams = [
            read_stream(self.store.spark, table, str(self._folder / table.name))
            for table in self._tables
        ]
        self._start(self.store, *streams).awaitTermination()

    @staticmethod
    def _commit_and_fail(commit, *changes):
        commit(*changes)
        raise OSError("power cut")


def poll(seq, hours, votes, product_id=1):
    defaults = {
        "feed_day": date(2024, 3, 11),
        "created_at": at_hour(0.5),
        "redirect_url": "r/1",
    }
    return {
        "seq": seq,
        "observed_at": at_hour(hours),
        "product_id": product_id,
        "votes_count": votes,
        **defaults,
    }


def ingested(store):
    streamed_df = store.read(ingest.STREAMED_PRODUCTS).selectExpr(
        "product_id", "true AS is_new"
    )
    products_df = (
        store.read(PRODUCTS)
        .join(streamed_df, "product_id", "left")
        .fillna(False, ["is_new"])
    )
    with_counts_df = products_df.join(store.read(PRODUCT_COUNTS), "product_id", "left")
    return with_counts_df.select(
        "product_id",
        "is_new",
        "product_name",
        "created_at",
        "redirect_url",
        *COUNT_TYPES,
    )


def make_table_reader(table, *columns):
    return lambda store: store.read(table).select(*columns or table.columns)


STREAMS = {
    "stream_ingest": (ingest.start_ingest, [POST_POLLS], ingested),
    "stream_alerts": (
        alerts.start_alerts,
        [POST_POLLS],
        make_table_reader(alerts.LIVE_ALERTS),
    ),
    "stream_outbox": (
        alerts.start_outbox,
        [POST_POLLS],
        make_table_reader(QUEUED_MESSAGES, *MESSAGE_CONTENT_COLUMNS),
    ),
    "stream_trending": (activity.start_trending, [POST_POLLS], activity.trending),
    "stream_poll_sessions": (
        activity.start_sessions,
        [POST_POLLS],
        make_table_reader(activity.POLL_SESSIONS),
    ),
    "stream_redirect_latency": (
        activity.start_redirect_latency,
        [POST_POLLS, LINK_LOOKUPS],
        make_table_reader(activity.REDIRECT_LATENCY),
    ),
    "stream_profile_refresh": (
        people.start_profile_refresh,
        [API_RESPONSES],
        people.refreshed_stakeholders,
    ),
    "stream_mailing_list": (
        people.start_mailing_list,
        [SIGNUPS],
        make_table_reader(people.MAILING_LIST),
    ),
}


@pytest.fixture(scope="module")
def disturbed(spark, awkward_dir, tmp_path_factory):
    """Return a future with each stream's result after three shuffled batches, with a crash in the second."""
    rows_by_table = generate_edge_case_tables()

    def run_stream(work_dir, start, tables, read_result):
        harness = StreamHarness(spark, awkward_dir, work_dir, start, *tables)
        for batch_index in range(3):
            harness.deliver(
                *(rows_by_table[table.name][batch_index::3] for table in tables),
                crash=batch_index == 1,
            )
        return read_result(harness.store)

    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(run_stream, tmp_path_factory.mktemp(name), *spec)
            for name, spec in STREAMS.items()
        }


@pytest.mark.parametrize("name", STREAMS)
def test_result_is_independent_of_order_restarts_and_replays(
    disturbed, awkward_dir, name
):
    assert_matches_sql(disturbed[name].result(), name, awkward_dir)


def test_running_stream_processes_new_files(spark, empty_dir, tmp_path):
    store = TableStore(spark, empty_dir, str(tmp_path / "out"))
    landing_dir = tmp_path / "polls"
    landing_dir.mkdir()
    query = alerts.start_alerts(
        store,
        read_stream(spark, POST_POLLS, str(landing_dir)),
        every="200 milliseconds",
    )
    try:
        for seq, votes in enumerate([60, 130]):
            write_rows(tmp_path / "arriving.parquet", POST_POLLS, [poll(seq, 1, votes)])
            (tmp_path / "arriving.parquet").rename(landing_dir / f"{seq}.parquet")
            # The first call can return based on a file listing that started before this file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(
        store.read(alerts.LIVE_ALERTS).select("tier", "votes_count"),
        [(50, 60), (100, 130)],
    )


def test_late_poll_merges_sessions_and_duplicate_is_counted_once(
    spark, empty_dir, tmp_path
):
    harness = StreamHarness(
        spark, empty_dir, tmp_path, activity.start_sessions, POST_POLLS
    )
    harness.deliver([poll(1, 1, 5), poll(2, 7, None)])
    assert harness.store.read(activity.POLL_SESSIONS).count() == 2
    harness.deliver([poll(2, 7, None), poll(3, 4, 9)])
    assert_rows_equal(
        harness.store.read(activity.POLL_SESSIONS), [(1, at_hour(1), at_hour(7), 3, 9)]
    )


def test_late_poll_can_empty_one_window_without_affecting_others(
    spark, empty_dir, tmp_path
):
    harness = StreamHarness(
        spark, empty_dir, tmp_path, activity.start_trending, POST_POLLS
    )
    harness.deliver(
        [poll(1, 1, 10), poll(2, 3.5, 30), poll(3, 4.5, 35), poll(4, 6.5, 60)]
    )
    harness.deliver([poll(5, 2, 90)])
    gains_df = activity.trending(harness.store).select("window_start", "gain")
    assert_rows_equal(
        gains_df,
        [(at_hour(0), 80), (at_hour(1), 20), (at_hour(3), 5), (at_hour(4), 25)],
    )


def assert_first_seen_valid(rows, data_dir):
    candidates = create_duckdb_connection(data_dir).sql(f"""
        SELECT product_id, url_attempted IS NOT NULL, polled.redirect_url, request_url IS NOT NULL, origin
        FROM post_polls AS polled
        LEFT JOIN products USING (product_id)
        LEFT JOIN ({render_statement("url_origins")}) ON request_url = polled.redirect_url
        WHERE product_id IS NOT NULL AND url_attempted IS NOT TRUE
    """)
    candidates = set(candidates.fetchall())
    assert set(rows) <= candidates
    assert sorted(row[0] for row in rows.elements()) == sorted(
        {row[0] for row in candidates}
    )


def test_first_seen_is_written_once_per_product_and_never_updated(
    spark, awkward_dir, tmp_path
):
    polls = generate_edge_case_tables()["post_polls"]
    harness = StreamHarness(
        spark, awkward_dir, tmp_path, ingest.start_first_seen, POST_POLLS
    )
    harness.deliver(polls[:30])
    initial_rows = to_multiset(harness.store.read(ingest.FIRST_SEEN))
    harness.deliver(polls[30:], crash=True)
    final_rows = to_multiset(harness.store.read(ingest.FIRST_SEEN))
    assert initial_rows and initial_rows < final_rows
    assert_first_seen_valid(final_rows, awkward_dir)


def test_first_seen_is_valid_on_sample_data(spark):
    assert_first_seen_valid(
        to_multiset(stream_first_seen(spark, sample_dir("sf0.01"))),
        sample_dir("sf0.01"),
    )


def test_late_poll_retracts_tier_and_its_messages(spark, tmp_path):
    input_dir = write_input(
        tmp_path / "in",
        products=[{"product_id": 1, "redirect_url": "r/1", "url_attempted": True}],
        product_links=[(1, 1, 7)],
        stakeholders=[(1, 7, 1, None, "ann")],
        link_lookups=[(1, at_hour(0), "shorten", "r/1", "https://s.example/1")],
        notifications=[(40, 3, 60)],
    )
    harness = StreamHarness(spark, input_dir, tmp_path, alerts.start_outbox, POST_POLLS)
    batches = [
        (
            [
                poll(1, 5, 150),
                poll(2, 5, 70, product_id=2),
                poll(3, 5, 80, product_id=3),
            ],
            [(100, 150)],
        ),
        ([poll(4, 4, 100)], [(50, 100)]),
        ([poll(5, 3, 60)], [(50, 60), (100, 150)]),
    ]
    for batch_index, (polls, expected) in enumerate(batches):
        harness.deliver(polls, crash=batch_index == 1)
        assert_rows_equal(
            harness.store.read(QUEUED_MESSAGES).select("tier", "votes_count"), expected
        )
        notifications_df = harness.store.read(NOTIFICATIONS)
        assert_rows_equal(
            notifications_df.drop("notification_id"),
            [(3, 60), (2, 70), *((1, votes) for _, votes in expected)],
        )
    assert_rows_equal(
        notifications_df, [(40, 3, 60), (42, 2, 70), (44, 1, 60), (45, 1, 150)]
    )


def test_alerts_process_very_late_poll_without_state_store(spark, empty_dir, tmp_path):
    harness = StreamHarness(spark, empty_dir, tmp_path, alerts.start_alerts, POST_POLLS)
    harness.deliver(
        [
            poll(day, 24 * day + 5, 150, day) | {"created_at": at_hour(24 * day + 2)}
            for day in range(200)
        ]
    )
    harness.deliver([poll(900, 3, 60, product_id=0), poll(901, 6, 160, product_id=0)])
    alerts_df = harness.store.read(alerts.LIVE_ALERTS).select(
        "product_id", "tier", "votes_count"
    )
    assert_rows_equal(
        alerts_df, [(0, 50, 60), *((day, 100, 150) for day in range(200))]
    )
    assert (
        spark.read.parquet(
            *harness.store.output.find("commits/00000002/alert_crossings.*")
        ).count()
        == 2
    )
    assert not harness.store.output.holds("streams/alerts/state")


def test_notifications_are_independent_of_batch_boundaries_and_crashes(
    spark, awkward_dir, tmp_path
):
    polls = generate_edge_case_tables()["post_polls"]
    single_batch, multi_batch = (
        StreamHarness(
            spark, awkward_dir, tmp_path / name, alerts.start_outbox, POST_POLLS
        )
        for name in "ab"
    )
    initial_rows = to_multiset(single_batch.store.read(NOTIFICATIONS))
    single_batch.deliver(polls)
    for batch_index in range(3):
        multi_batch.deliver(polls[batch_index::3], crash=batch_index == 1)
    single_batch_df, multi_batch_df = (
        harness.store.read(NOTIFICATIONS) for harness in (single_batch, multi_batch)
    )
    assert initial_rows < to_multiset(multi_batch_df) and set(
        to_multiset(multi_batch_df.select("notification_id")).values()
    ) == {1}
    assert to_multiset(multi_batch_df.drop("notification_id")) == to_multiset(
        single_batch_df.drop("notification_id")
    )


def test_late_poll_updates_product_and_keeps_resolved_url_unless_redirect_changes(
    spark, tmp_path
):
    input_dir = write_input(
        tmp_path / "in",
        link_lookups=[(1, at_hour(0), "redirect", "r/1", "https://acme.example")],
    )
    harness = StreamHarness(spark, input_dir, tmp_path, ingest.start_ingest, POST_POLLS)
    harness.deliver([poll(1, 5, 9), poll(2, 5, 9, product_id=2)])
    run_url_resolution(harness.store)
    harness.deliver(
        [
            poll(3, 4, 1) | {"tagline": "first"},
            poll(4, 4, 1, product_id=2) | {"redirect_url": "r/2"},
        ]
    )
    products_df = harness.store.read(PRODUCTS).select(
        "product_id", "tagline", "product_url", "url_attempted"
    )
    assert_rows_equal(
        products_df,
        [(1, "first", "https://acme.example", True), (2, None, None, False)],
    )
    written_paths = [
        path.rsplit("/", 1)[1]
        for path in harness.store.output.find("commits/00000003/*")
    ]
    assert written_paths == ["products.newer", "streamed_products.newer"]
    assert not harness.store.output.holds("streams/ingest/state")


@pytest.mark.parametrize("files", [1, 6])
def test_replay_emits_all_rows_in_batches_with_aqe_enabled(
    spark, awkward_dir, tmp_path, files
):
    polls_df = TableStore(spark, awkward_dir).read(POST_POLLS)
    store = TableStore(spark, str(tmp_path), str(tmp_path))
    batches = []
    polls_df.repartition(files).write.parquet(store.input_path(POST_POLLS))

    def collect_batch(batch_df):
        assert batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
        batches.append(to_multiset(batch_df))

    start_stream(
        store, "copy", replay_as_stream(store, POST_POLLS), collect_batch
    ).awaitTermination()
    assert len(batches) == 3
    assert sum(batches, Counter()) == to_multiset(polls_df)


VOTES = st.sampled_from([0, 50, 51, 99, 100, 101, 150, 199, 200, 201, 300])


@settings(
    max_examples=10,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    recorded=VOTES,
    histories=st.lists(st.lists(VOTES, max_size=8), min_size=40, max_size=40),
)
def test_alerts_from_first_crossings_match_full_poll_replay(spark, recorded, histories):
    rows, expected = [], []
    for product_id, history in enumerate(histories):
        notified_votes = recorded
        for seq, votes in enumerate(history):
            rows.append(poll(seq, 1, votes, product_id))
            tier = max(
                (threshold for threshold in (50, 100, 200) if votes > threshold),
                default=0,
            )
            if tier > notified_votes:
                expected.append((product_id, tier, votes, at_hour(1), seq))
                notified_votes = votes
    crossings_df = get_first_crossings(create_df(spark, POST_POLLS.schema, rows))
    assert_rows_equal(
        replay_alerts(crossings_df.withColumn("notified_votes", F.lit(recorded))),
        expected,
    )
