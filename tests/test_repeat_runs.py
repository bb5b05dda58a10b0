"""Tests that incremental runs produce the same results as full runs. All companies and people are synthetic."""

import json
import random
from functools import partial

import pytest

from launchwatch.plans import ingest, keyed_access
from launchwatch.plans.enrich import run_match
from launchwatch.plans.refresh import run_stakeholder_refresh
from launchwatch.plans.snapshots import compact_responses
from launchwatch.plans.upkeep import run_compaction
from launchwatch.queries.statements import render_statement
from launchwatch.session import concurrently
from launchwatch.sources.answers import SEARCH_HITS
from launchwatch.sources.backlog import BatchLimits, iter_file_groups
from launchwatch.sources.store import TableStore, append, supersede
from launchwatch.sources.tables import (
    API_RESPONSES,
    COMPANIES,
    COMPANY_ROLES,
    LINK_LOOKUPS,
    POST_POLLS,
    PRODUCT_COUNTS,
    PRODUCT_LINKS,
    PRODUCTS,
    SEARCHES,
    STAKEHOLDERS,
)
from launchwatch.steps import stakeholders
from tests.awkward import generate_edge_case_tables
from tests.support import (
    LandingZone,
    assert_rows_equal,
    at_hour,
    to_multiset,
    count_commits,
    create_duckdb_connection,
    create_df,
    snapshot,
    stopped_after,
)


def role_list(seq, hours, company_id, *user_ids):
    roles = [
        {"role_id": 1, "role_name": "founder", "person": {"user_id": user_id}}
        for user_id in user_ids
    ]
    return seq, at_hour(hours), company_id, roles


def profile_response(seq, hours, user_id, handle):
    return (
        seq,
        at_hour(hours),
        "user",
        str(user_id),
        json.dumps({"id": user_id, "social_url": handle}),
    )


def poll(seq, hours, product_id, votes):
    product_fields = {
        "product_id": product_id,
        "votes_count": votes,
        "redirect_url": f"r/{product_id}",
    }
    return {
        "seq": seq,
        "observed_at": at_hour(hours),
        "feed_day": at_hour(0).date(),
        **product_fields,
    }


def test_refresh_parses_only_unprocessed_profiles(spark, tmp_path, monkeypatch):
    landing = LandingZone(spark, tmp_path)
    store = landing.store()
    parsed_seqs = []
    original_parse = stakeholders.usable_documents

    def spy(responses_df, endpoint):
        parsed_seqs.extend(row.seq for row in responses_df.collect())
        return original_parse(responses_df, endpoint)

    def refresh_and_verify(expected_seqs, *expected_rows):
        parsed_seqs.clear()
        run_stakeholder_refresh(store)
        assert sorted(parsed_seqs) == expected_seqs
        assert_rows_equal(
            store.read(STAKEHOLDERS).drop("doc"),
            [(n, *row) for n, row in enumerate(expected_rows, 1)],
        )

    monkeypatch.setattr(stakeholders, "usable_documents", spy)
    store.commit(
        append(COMPANIES, create_df(spark, COMPANIES.schema, [(7, None), (8, None)]))
    )
    landing.deliver(
        COMPANY_ROLES,
        role_list(1, 1, 7, 1, 2),
        role_list(2, 1, 8, 1),
        role_list(3, 1, 9, 1, 3),
    )
    landing.deliver(
        API_RESPONSES,
        profile_response(1, 1, 1, "ann"),
        profile_response(2, 1, 2, "bob"),
        profile_response(3, 1, 3, "cy"),
    )
    refresh_and_verify([1, 2], (7, 1, "ann"), (7, 2, "bob"), (8, 1, "ann"))

    run_compaction(store)
    landing.spoil(COMPANY_ROLES, API_RESPONSES)
    commits_before = count_commits(store)
    refresh_and_verify([], (7, 1, "ann"), (7, 2, "bob"), (8, 1, "ann"))
    assert count_commits(store) == commits_before

    # User 1 leaves company 8 and changes handle. User 2's response is stale, and no stored company lists user 3 yet.
    landing.deliver(COMPANY_ROLES, role_list(4, 2, 8), role_list(5, 0, 7))
    landing.deliver(
        API_RESPONSES,
        profile_response(4, 2, 1, "anne"),
        profile_response(5, 0, 2, "rob"),
        profile_response(6, 0, 3, "si"),
    )
    refresh_and_verify([4], (7, 1, "anne"), (7, 2, "bob"), (8, 1, "ann"))

    manual_edit = supersede(
        STAKEHOLDERS, create_df(spark, STAKEHOLDERS.schema, [(2, 7, 2, None, "edited")])
    )
    store.commit(
        append(COMPANIES, create_df(spark, COMPANIES.schema, [(9, None)])), manual_edit
    )
    refresh_and_verify(
        [3, 6],
        (7, 1, "anne"),
        (7, 2, "bob"),
        (8, 1, "ann"),
        (9, 1, "anne"),
        (9, 3, "cy"),
    )


def test_incremental_stakeholder_refresh_matches_full_refresh_after_each_batch(
    spark, awkward_dir, tmp_path
):
    rows_by_table = generate_edge_case_tables()
    landing = LandingZone(spark, tmp_path, stakeholders=rows_by_table["stakeholders"])
    store = landing.store()
    duckdb_conn = create_duckdb_connection(awkward_dir)
    for batch_index in range(3):
        for table in (COMPANY_ROLES, API_RESPONSES):
            landing.deliver(table, *rows_by_table[table.name][batch_index::3])
        store.commit(
            append(
                COMPANIES,
                create_df(
                    spark, COMPANIES.schema, rows_by_table["companies"][batch_index::3]
                ),
            )
        )
        for table in (COMPANY_ROLES, API_RESPONSES, COMPANIES, STAKEHOLDERS):
            duckdb_conn.register(table.name, store.read(table).toArrow())
        run_stakeholder_refresh(store)
        expected = (
            duckdb_conn.sql(render_statement("stakeholder_job"))
            .to_arrow_table()
            .drop_columns("outcome")
        )
        assert_rows_equal(store.read(STAKEHOLDERS), to_multiset(expected).elements())


def test_match_does_not_read_already_compacted_files(spark, awkward_dir, tmp_path):
    rows_by_table = generate_edge_case_tables()
    landing = LandingZone(spark, tmp_path, **rows_by_table)
    store = landing.store()
    baseline_store = TableStore(spark, awkward_dir, str(tmp_path / "plain"))
    for batch_index in range(3):
        if batch_index:
            compact_responses(store, SEARCHES, API_RESPONSES)
            landing.spoil(SEARCHES, API_RESPONSES)
        for table in (SEARCHES, API_RESPONSES):
            landing.deliver(table, *rows_by_table[table.name][batch_index::3])

    def match_and_compact(target_store):
        run_match(target_store)
        compact_responses(target_store, SEARCHES)
        return snapshot(target_store, PRODUCT_LINKS, COMPANIES, SEARCH_HITS.snapshot)

    incremental_result, baseline_result = concurrently(
        spark,
        *(
            partial(match_and_compact, target_store)
            for target_store in (store, baseline_store)
        ),
    )
    assert incremental_result == baseline_result


def test_batched_backlog_ingest_matches_single_commit(
    spark, awkward_dir, tmp_path, monkeypatch
):
    rows_by_table = generate_edge_case_tables()
    landing = LandingZone(spark, tmp_path, **rows_by_table)
    landing.deliver(LINK_LOOKUPS, *rows_by_table["link_lookups"])
    for batch_index in range(5):
        landing.deliver(POST_POLLS, *rows_by_table["post_polls"][batch_index::5])
    store = landing.store()
    baseline_store = TableStore(spark, awkward_dir, str(tmp_path / "at-once"))
    file_groups = []
    original_read_files = store.read_files

    def spy(table, paths):
        file_groups.extend([paths] * (table == POST_POLLS))
        return original_read_files(table, paths)

    monkeypatch.setattr(store, "read_files", spy)
    with stopped_after(store, commits=1):
        ingest.run_ingest(store, BatchLimits(max_files=2))
    concurrently(
        spark,
        partial(ingest.run_ingest, store, BatchLimits(max_files=2)),
        partial(ingest.run_ingest, baseline_store),
    )

    first, interrupted, retried, last = file_groups
    assert (
        interrupted == retried
        and list(map(len, file_groups)) == [2] * 4
        and len({*first, *retried, *last}) == 6
    )
    output_tables = (
        PRODUCTS,
        PRODUCT_COUNTS,
        ingest.REJECTED_POLLS,
        ingest.PROVISIONAL_LISTINGS,
    )
    assert count_commits(store) == 3 and snapshot(store, *output_tables) == snapshot(
        baseline_store, *output_tables
    )


def test_file_group_respects_max_bytes_unless_single_file_exceeds_limit(
    spark, tmp_path
):
    landing = LandingZone(spark, tmp_path)
    for size in (0, 50_000, 0):
        landing.deliver(POST_POLLS, {"tagline": random.Random(0).randbytes(size).hex()})
    file_groups = iter_file_groups(
        landing.store(), POST_POLLS, ingest.APPLIED_FILES, BatchLimits(max_bytes=20_000)
    )
    assert [(group.entries.count(), group.is_last) for group in file_groups] == [
        (2, False),
        (1, False),
        (1, True),
    ]


def test_late_redirect_lookup_resolves_product_url_without_new_poll(spark, tmp_path):
    landing = LandingZone(
        spark,
        tmp_path,
        products=[{"product_id": 2, "redirect_url": "r/2", "url_attempted": False}],
    )
    store = landing.store()
    landing.deliver(POST_POLLS, poll(1, 1, 1, 0), poll(2, 1, 3, 0))
    ingest.run_ingest(store)
    landing.deliver(
        LINK_LOOKUPS,
        *(
            (key, at_hour(2), "redirect", f"r/{key}", f"http://{key}.example/")
            for key in (1, 2)
        ),
    )
    ingest.run_ingest(store)
    urls_df = store.read(PRODUCTS).select("product_id", "product_url", "url_attempted")
    assert_rows_equal(
        urls_df,
        [
            (1, "http://1.example", True),
            (2, "http://2.example", True),
            (3, None, False),
        ],
    )


@pytest.mark.parametrize("commits_before_stop", [0, 1])
def test_keyed_batches_are_logged_exactly_once_after_interruption(
    spark, tmp_path, commits_before_stop
):
    existing_product = {"product_id": 1, "redirect_url": "r/1", "url_attempted": False}
    landing = LandingZone(
        spark, tmp_path, products=[existing_product], product_counts=[(1, 0, 5)]
    )
    landing.deliver(
        LINK_LOOKUPS,
        (1, at_hour(0), "redirect", "r/1", "http://a.example"),
        (2, at_hour(0), "redirect", "r/3", ""),
    )
    store = landing.store()
    first_df = create_df(
        spark,
        POST_POLLS.schema,
        [poll(1, 5, 1, 50), poll(2, 5, 2, 20), poll(3, 5, None, 9)],
    )
    second_df = create_df(
        spark,
        POST_POLLS.schema,
        [poll(4, 4, 1, 40), poll(5, 6, 2, None), poll(6, 6, 3, 7)],
    )
    with stopped_after(store, commits_before_stop):
        keyed_access.apply_batch(store, 1, first_df)
    for batch_id, polls_df in [
        (1, first_df),
        (2, second_df),
        (1, first_df),
        (2, second_df),
    ]:
        keyed_access.apply_batch(store, batch_id, polls_df)

    assert count_commits(store) == 4
    assert_rows_equal(
        store.read(keyed_access.CHANGE_LOG),
        [
            (1, 1, False, True, True, 5, 50, "http://a.example"),
            (1, 2, True, False, True, None, 20, None),
            (2, 1, False, False, False, 50, 50, "http://a.example"),
            (2, 2, False, False, True, 20, None, None),
            (2, 3, True, True, True, None, 7, None),
        ],
    )
    assert_rows_equal(
        keyed_access.read_products(store, [1, 3, 4]).select(
            "product_id", "votes_count"
        ),
        [(1, 50), (3, 7)],
    )


def test_daily_ingest_counts_only_days_in_new_files(spark, tmp_path, monkeypatch):
    landing = LandingZone(spark, tmp_path)
    counted_days = []
    original_daily_volumes = ingest._daily_volumes
    store = landing.store()
    first_day = at_hour(0).date()
    second_day = at_hour(24).date()

    def spy(polls_df):
        counted_days.append({row.feed_day for row in polls_df.collect()})
        return original_daily_volumes(polls_df)

    monkeypatch.setattr(ingest, "_daily_volumes", spy)
    landing.deliver(POST_POLLS, poll(1, 1, 7, 10))
    landing.deliver(POST_POLLS, poll(2, 25, 7, 30) | {"feed_day": second_day})
    ingest.run_daily_ingest(store, max_days=1)
    ingest.run_daily_ingest(store, admission=BatchLimits(max_files=1))
    landing.deliver(POST_POLLS, poll(3, 2, 7, 20), poll(4, 2, 8, 5))
    ingest.run_daily_ingest(store)
    landing.deliver(POST_POLLS, poll(4, 2, 8, 5))
    ingest.run_daily_ingest(store)
    landing.spoil(POST_POLLS)
    ingest.run_daily_ingest(store)

    assert counted_days == [
        {first_day, second_day},
        {first_day, second_day},
        {first_day},
        {first_day},
    ]
    assert_rows_equal(
        store.read(ingest.INGEST_LOG),
        [(first_day, 3, 0, 2, 2, 2), (second_day, 1, 0, 1, 0, 1)],
    )
    assert_rows_equal(
        store.read(PRODUCT_COUNTS).select("product_id", "votes_count"),
        [(7, 30), (8, 5)],
    )
