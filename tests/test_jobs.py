"""Tests for batch job outputs, idempotency and recovery after an interruption.

All products, people and malformed files here are synthetic test data.
"""

import json
from datetime import date, timedelta
from itertools import count
from pathlib import Path

import pytest

from launchwatch.plans import ingest
from launchwatch.plans.alerts import run_alerts
from launchwatch.plans.cycle import IntegrityError, check_integrity, run_cycle
from launchwatch.plans.enrich import run_stakeholder_backlog
from launchwatch.plans.refresh import run_stakeholder_refresh
from launchwatch.plans.upkeep import run_compaction
from launchwatch.queries.alerts import cold_start_job
from launchwatch.queries.base import DEFAULT_AS_OF
from launchwatch.rules import AlertRules
from launchwatch.sources.answers import ROLE_LISTS
from launchwatch.sources.feed_files import land_feed_pages
from launchwatch.sources.store import TableStore, replace
from launchwatch.sources.tables import (
    API_RESPONSES,
    COMPANIES,
    COMPANY_ROLES,
    MESSAGE_KEY,
    NOTIFICATIONS,
    POST_POLLS,
    PRODUCT_COUNTS,
    PRODUCT_LINKS,
    PRODUCTS,
    QUEUED_MESSAGES,
    STAKEHOLDERS,
)
from launchwatch.steps.alerts import alerts_due, filter_due, product_board
from launchwatch.steps.stakeholders import STAKEHOLDER_KEY, upsert_stakeholders
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    at_hour,
    to_multiset,
    create_df,
    snapshot,
    stopped_after,
    write_input,
    write_rows,
)

ACME_JSON = json.dumps({"id": 7, "company_url": "http://www.acme.example/about"})


def landed(*rows):
    return [(seq, at_hour(1), *row) for seq, row in enumerate(rows)]


def poll(seq, hours, product_id, votes):
    common_fields = {"feed_day": date(2024, 3, 11), "created_at": at_hour(1)}
    return {
        "seq": seq,
        "observed_at": at_hour(hours),
        "product_id": product_id,
        "votes_count": votes,
        **common_fields,
    }


@pytest.fixture
def launch_day(tmp_path):
    """Write the input tables for one launch day.

    Products 1 and 2 belong to the same company. For product 3, that company is the first search result
    and the correct one is second. Product 4 has no website.
    """
    polls = [
        {
            "product_id": product_id,
            "votes_count": votes,
            "redirect_url": f"r/{product_id}",
            "product_name": "A$&B",
        }
        for product_id, votes in [(1, 101), (2, 60), (3, 250), (4, 50), (None, 70)]
    ]
    user_roles = [
        (1, "founder"),
        (1, "advisor"),
        (2, "founder"),
        (3, "employee"),
        (4, "advisor"),
    ]
    roles = [
        {"role_id": 1, "role_name": role, "person": {"user_id": user_id}}
        for user_id, role in user_roles
    ]
    profiles = [(1, "https://social.example/ann"), (2, "bob"), (3, "cy")]
    return write_input(
        tmp_path / "in",
        post_polls=[
            {
                "seq": seq,
                "observed_at": at_hour(2),
                "feed_day": date(2024, 3, 11),
                "created_at": at_hour(1),
                **poll,
            }
            for seq, poll in enumerate(polls)
        ],
        link_lookups=landed(
            ("redirect", "r/1", "https://acme.example/x"),
            ("redirect", "r/2", "https://acme.example/y"),
            ("redirect", "r/3", "https://other.example"),
            ("shorten", "r/1", "https://s.example/1"),
        ),
        searches=landed(
            (
                "https://acme.example",
                [
                    {"link": "https://dir.example/acme/jobs"},
                    {"link": "https://dir.example/acme"},
                ],
            ),
            (
                "https://other.example",
                [
                    {"link": "https://dir.example/acme"},
                    {"link": "https://dir.example/other"},
                ],
            ),
        ),
        api_responses=landed(
            ("slug", "acme", '{"id":7}'),
            ("slug", "other", '{"id":8}'),
            ("company", "7", ACME_JSON),
            ("company", "7", "<html>"),
            ("company", "8", '{"id":8,"company_url":"https://other.example"}'),
            *(
                ("user", str(user_id), json.dumps({"id": user_id, "social_url": url}))
                for user_id, url in profiles
            ),
        ),
        company_roles=landed((7, roles)),
    )


@pytest.fixture
def new_store(spark, tmp_path):
    store_ids = count()
    return lambda input_dir: TableStore(
        spark, input_dir, str(tmp_path / f"out-{next(store_ids)}")
    )


def test_cycle_processes_polls_into_messages_end_to_end(new_store, launch_day):
    store = new_store(launch_day)
    run_cycle(store, DEFAULT_AS_OF)
    check_integrity(store)

    assert_rows_equal(store.read(ingest.REJECTED_POLLS).select("seq"), [(4,)])
    assert_rows_equal(store.read(COMPANIES), [(7, ACME_JSON)])
    assert_rows_equal(
        store.read(PRODUCT_LINKS), [(1, 1, 7), (2, 2, 7), (3, 3, None), (4, 4, None)]
    )
    assert_rows_equal(
        store.read(STAKEHOLDERS).drop("doc"), [(1, 7, 1, "ann"), (2, 7, 2, "bob")]
    )
    assert_rows_equal(store.read(NOTIFICATIONS), [(1, 1, 101), (2, 2, 60), (3, 3, 250)])
    outbox = store.read(QUEUED_MESSAGES)
    slots = [DEFAULT_AS_OF + timedelta(seconds=seconds) for seconds in (10, 20)]
    assert_rows_equal(
        outbox.select(*MESSAGE_KEY, "send_at"),
        [(1, 100, "ann", slots[0]), (1, 100, "bob", slots[1])],
    )
    for row in outbox.collect():
        assert row.message.startswith(f"@{row.handle} ")
        assert "A$&B" in row.message and "https://s.example/1" in row.message


def test_cold_start_ignores_state_from_in_place_cycle(spark, launch_day):
    run_cycle(TableStore(spark, launch_day, launch_day), DEFAULT_AS_OF)
    slots = {
        "ann": DEFAULT_AS_OF + timedelta(seconds=10),
        "bob": DEFAULT_AS_OF + timedelta(seconds=20),
    }
    expected = [
        (1, 100, handle, 7, 1, 101, "https://s.example/1", slot)
        for handle, slot in slots.items()
    ]
    assert_rows_equal(cold_start_job(spark, launch_day), expected)


def test_cycle_rerun_after_interrupting_each_job_matches_single_run(
    new_store, awkward_dir
):
    inputs = {path: path.read_bytes() for path in Path(awkward_dir).iterdir()}
    baseline = new_store(awkward_dir)
    interrupted = new_store(awkward_dir)
    run_cycle(baseline, DEFAULT_AS_OF)
    for jobs_to_complete in (0, 1, 1, 1):
        with stopped_after(interrupted, jobs_to_complete):
            run_cycle(interrupted, DEFAULT_AS_OF)
    for as_of in (DEFAULT_AS_OF, DEFAULT_AS_OF + timedelta(minutes=5)):
        run_cycle(interrupted, as_of)
        assert len(interrupted.output.find("commits/0*")) == 4
        assert snapshot(interrupted) == snapshot(baseline)
        assert snapshot(interrupted, ingest.REJECTED_POLLS) == snapshot(
            baseline, ingest.REJECTED_POLLS
        )
    assert {path: path.read_bytes() for path in Path(awkward_dir).iterdir()} == inputs


def test_incremental_ingest_matches_full_load_and_writes_only_changes(
    spark, new_store, awkward_dir, tmp_path
):
    tables = generate_edge_case_tables()
    early_polls = [
        poll for poll in tables["post_polls"] if poll["observed_at"] < at_hour(-30)
    ]
    incremental = new_store(
        write_input(tmp_path / "in", **tables | {"post_polls": early_polls})
    )
    full_load = new_store(awkward_dir)
    ingest.run_ingest(incremental)
    write_input(tmp_path / "in", **tables)
    for store in (incremental, full_load):
        ingest.run_ingest(store)
    assert snapshot(incremental, PRODUCTS, PRODUCT_COUNTS) == snapshot(
        full_load, PRODUCTS, PRODUCT_COUNTS
    )
    null_id_polls = full_load.read(POST_POLLS).filter("product_id IS NULL").distinct()
    assert to_multiset(incremental.read(ingest.REJECTED_POLLS)) == to_multiset(
        null_id_polls
    )
    written = spark.read.parquet(
        *incremental.output.find("commits/00000002/products.*")
    )
    assert 0 < written.count() < incremental.read(PRODUCTS).count() / 4


@pytest.mark.parametrize("job", [ingest.run_ingest, ingest.run_daily_ingest])
def test_late_polls_are_ingested_without_overwriting_newer_counts(
    spark, empty_dir, tmp_path, monkeypatch, job
):
    landing = tmp_path / "new polls"
    store = TableStore(
        spark, empty_dir, str(tmp_path / "out"), landing={POST_POLLS.name: str(landing)}
    )
    paths_read, read_files = [], store.read_files
    monkeypatch.setattr(
        store,
        "read_files",
        lambda table, paths: paths_read.extend(paths) or read_files(table, paths),
    )
    write_rows(
        landing / "1.parquet", POST_POLLS, [poll(1, 5, 1, 50), poll(2, 5, 2, 20)]
    )
    job(store)
    write_rows(
        landing / "2.parquet",
        POST_POLLS,
        [poll(3, 4, 1, 40), poll(4, 6, 2, 25), poll(5, 2, 3, 7)],
    )
    job(store)
    job(store)

    assert_rows_equal(store.read(PRODUCTS).select("product_id"), zip([1, 2, 3]))
    assert_rows_equal(
        store.read(PRODUCT_COUNTS), [(1, None, 50), (2, None, 25), (3, None, 7)]
    )
    assert len(store.output.find("commits/0*")) == 2
    if job is ingest.run_ingest:
        assert [Path(path).name for path in paths_read] == ["1.parquet", "2.parquet"]
    else:
        assert_rows_equal(
            store.read(ingest.INGEST_LOG), [(date(2024, 3, 11), 5, 0, 3, 3, 4)]
        )


def test_two_alert_runs_never_share_a_send_slot(spark, new_store, launch_day):
    store = new_store(launch_day)
    run_cycle(store, DEFAULT_AS_OF)
    store.commit(
        replace(PRODUCT_COUNTS, create_df(spark, PRODUCT_COUNTS.schema, [(1, 0, 201)]))
    )
    run_alerts(store, DEFAULT_AS_OF + timedelta(seconds=10))
    slots = [
        (tier, DEFAULT_AS_OF + timedelta(seconds=10 * slot))
        for slot, tier in enumerate([100, 100, 200, 200], 1)
    ]
    assert_rows_equal(store.read(QUEUED_MESSAGES).select("tier", "send_at"), slots)


def test_outbox_deduplicates_messages_when_notification_history_is_lost(
    spark, new_store, awkward_dir
):
    store = new_store(awkward_dir)
    initial_notifications = store.read(NOTIFICATIONS)
    run_alerts(store, DEFAULT_AS_OF)
    queued = to_multiset(store.read(QUEUED_MESSAGES))
    store.commit(replace(NOTIFICATIONS, initial_notifications))
    run_alerts(store, DEFAULT_AS_OF + timedelta(hours=1))
    assert queued and to_multiset(store.read(QUEUED_MESSAGES)) == queued


def test_selects_due_alert_tiers(spark):
    cases = [
        (None, [], None),
        (50, [], None),
        (100, [], 50),
        (201, [], 200),
        (80, [60], None),
        (101, [60, None], 100),
        (150, [100], None),
        (130, [60, 120], None),
        (210, [60, 120], 200),
    ]
    created = dict.fromkeys(range(len(cases)), at_hour(30)) | {-1: at_hour(0), -2: None}
    products = create_df(
        spark,
        PRODUCTS.schema,
        [{"product_id": key, "created_at": time} for key, time in created.items()],
    )
    counts = [(key, 0, votes) for key, (votes, _, _) in enumerate(cases)] + [
        (-1, 0, 999),
        (-2, 0, 999),
    ]
    notifications = [
        (0, key, votes)
        for key, (_, notified_votes, _) in enumerate(cases)
        for votes in notified_votes
    ]
    tables = (
        products,
        create_df(spark, PRODUCT_COUNTS.schema, counts),
        create_df(spark, NOTIFICATIONS.schema, notifications),
    )

    due = alerts_due(*tables, DEFAULT_AS_OF)
    assert_rows_equal(
        due.select("product_id", "tier"),
        [(key, tier) for key, (_, _, tier) in enumerate(cases) if tier],
    )
    due_per_notification = filter_due(product_board(*tables, DEFAULT_AS_OF)).filter(
        "product_id >= 7"
    )
    assert_rows_equal(
        due_per_notification.select("tier", "notified_votes"),
        [(100, 60), (200, 60), (200, 120)],
    )
    due_in_utc = alerts_due(*tables, DEFAULT_AS_OF, AlertRules("UTC", thresholds=[500]))
    assert_rows_equal(due_in_utc.select("product_id", "tier"), [(-1, 500)])


def test_daily_ingest_resumes_after_partial_write(new_store, awkward_dir):
    baseline, interrupted, full_load = (new_store(awkward_dir) for _ in range(3))
    ingest.run_daily_ingest(baseline)
    with stopped_after(interrupted, commits=2):
        ingest.run_daily_ingest(interrupted)
    assert interrupted.read(ingest.INGEST_LOG).count() == 2
    ingest.run_daily_ingest(interrupted)
    ingest.run_daily_ingest(interrupted)

    log = interrupted.read(ingest.INGEST_LOG)
    assert_matches_sql(log, "daily_ingest_resume", awkward_dir)
    assert len(interrupted.output.find("commits/0*")) == log.count()
    assert snapshot(interrupted, PRODUCTS, PRODUCT_COUNTS) == snapshot(
        baseline, PRODUCTS, PRODUCT_COUNTS
    )
    ingest.run_ingest(full_load)
    assert snapshot(interrupted, PRODUCT_COUNTS) == snapshot(full_load, PRODUCT_COUNTS)


def test_backfill_loads_date_range_and_quarantines_invalid_records(
    spark, new_store, empty_dir, tmp_path
):
    post = {
        "id": 1,
        "name": "first",
        "screenshot_url": {"small": "s"},
        "maker_inside": True,
        "user": "ann",
    }
    page = json.dumps(
        {"posts": [post, None, {"id": 1, "name": "second", "votes_count": 5}]}
    )
    days = [
        ("2024-03-09", page),
        ("2024-03-10", page[:30]),
        ("2024-03-11", '{"posts":[{"id":2}]}'),
    ]
    feed_dir = tmp_path / "feed"
    land_feed_pages(
        create_df(
            spark, API_RESPONSES.schema, landed(*(("posts", *day) for day in days))
        ),
        str(feed_dir),
    )
    (feed_dir / "feed_day=2024-03-10" / "cut.json").write_text('{"seq":9,"body":"{')

    store = new_store(empty_dir)
    for _ in range(2):
        ingest.run_backfill(
            store, str(feed_dir), DEFAULT_AS_OF, from_days_ago=2, to_days_ago=1
        )
        products = store.read(PRODUCTS).select(
            "product_name", "screenshot_url", "viewer", "maker_inside", "poster"
        )
        assert_rows_equal(products, [("first", '{"small":"s"}', None, "true", '"ann"')])
        assert_rows_equal(store.read(PRODUCT_COUNTS), [(1, None, 5)])
        assert_rows_equal(
            store.read(ingest.REJECTED_POSTS).select("reason", "text"),
            [
                ("no_id", None),
                ("broken_body", page[:30]),
                ("broken_line", '{"seq":9,"body":"{'),
            ],
        )


def test_refresh_skips_companies_processed_by_backlog(spark, new_store, launch_day):
    store = new_store(launch_day)
    store.commit(
        replace(
            COMPANIES, create_df(spark, COMPANIES.schema, [(7, ACME_JSON), (8, None)])
        )
    )
    assert_rows_equal(run_stakeholder_backlog(store), [(7, 3, 2, 2)])
    assert run_stakeholder_backlog(store).isEmpty()
    assert_rows_equal(
        run_stakeholder_refresh(store).select("user_id", "outcome"),
        [(1, "kept"), (2, "kept")],
    )


@pytest.mark.parametrize(
    ("key", "expected"),
    [
        (STAKEHOLDER_KEY, [(5, 1, "ann"), (6, 2, "bob")]),
        (["company_id"], [(5, 2, "bob")]),
    ],
)
def test_stakeholders_are_upserted_per_person_or_per_company(spark, key, expected):
    existing = create_df(spark, STAKEHOLDERS.schema, [(5, 7, 1, "{}", "ann")])
    incoming = create_df(spark, STAKEHOLDERS.schema, [(None, 7, 2, "{}", "bob")]).drop(
        "stakeholder_id"
    )
    assert_rows_equal(
        upsert_stakeholders(existing, incoming, key).select(
            "stakeholder_id", "user_id", "handle"
        ),
        expected,
    )


def test_compaction_preserves_nested_values(new_store, awkward_dir):
    store = new_store(awkward_dir)
    run_compaction(store)
    compacted = to_multiset(store.read(ROLE_LISTS.snapshot).drop("superseded"))
    assert compacted and compacted <= to_multiset(store.read(COMPANY_ROLES))


def test_key_violations_fail_integrity_check(spark, new_store, empty_dir):
    store = new_store(empty_dir)
    store.commit(
        replace(
            PRODUCT_LINKS,
            create_df(spark, PRODUCT_LINKS.schema, [(1, 5, None), (1, None, None)]),
        )
    )
    with pytest.raises(IntegrityError) as exc_info:
        check_integrity(store)
    assert "bad_primary_key x 1" in str(
        exc_info.value
    ) and "unknown_product x 1" in str(exc_info.value)
