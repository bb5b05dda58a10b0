"""Tests for the reports, using small tables with hand-computed expected results. All names and URLs are synthetic."""

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from launchwatch.queries.catalog import all_queries
from tests.support import assert_rows_equal, at_hour, write_input

# Feed day 2024-03-10 has only 23 hours (DST transition): it runs from at_hour(-23) to at_hour(0).
SHORT_DAY = date(2024, 3, 10)
TODAY = date(2024, 3, 11)


def product_row(product_id, **overrides):
    return {"product_id": product_id, "url_attempted": True, **overrides}


def poll(seq, hours, product_id, votes, **overrides):
    metadata = {"seq": seq, "observed_at": at_hour(hours), "feed_day": TODAY}
    return {**metadata, "product_id": product_id, "votes_count": votes, **overrides}


def company(company_id, url):
    return company_id, json.dumps({"id": company_id, "company_url": url})


def roles(seq, hours, company_id, *user_roles):
    entries = [
        {"role_id": 1, "role_name": role, "person": {"user_id": user_id}}
        for user_id, role in user_roles
    ]
    return seq, at_hour(hours), company_id, entries


def profile_response(seq, hours, url):
    return seq, at_hour(hours), "user", "1", json.dumps({"id": 1, "social_url": url})


def message(message_id, tier, handle, due, sent=None):
    return (
        message_id,
        1,
        tier,
        handle,
        None,
        None,
        None,
        at_hour(due),
        sent and at_hour(sent),
        None,
    )


# Product 1 has two recipients: "ann" (through both linked companies) and "Ann".
AUDIENCE_TABLES = {
    "product_links": [(1, 1, 7), (2, 1, 8), (3, 2, None)],
    "stakeholders": [
        (1, 7, 1, None, "ann"),
        (2, 8, 1, None, "ann"),
        (3, 8, 2, None, "Ann"),
        (4, 8, 3, None, ""),
    ],
}

# Product 1's votes in event-time order: 101, 100 (same timestamp, higher seq), null, 100, 60. One poll is duplicated.
DECREASING_VOTE_POLLS = [
    poll(5, 1, 1, 101, created_at=at_hour(0.5)),
    poll(6, 1, 1, 100),
    poll(6, 1, 1, 100),
    poll(1, 2, 1, None),
    poll(9, 2.5, 1, 100),
    poll(2, 4.5, 1, 60),
    poll(3, 1, None, 1),
]

CASES = {
    "key_violations": (
        {
            "products": [product_row(1)],
            "companies": [(7, None)],
            "product_counts": [(1, 0, 0), (9, 0, 0)],
            "product_links": [(1, 1, None), (2, 1, 8), (3, None, 7), (4, None, 7)],
            "stakeholders": [
                (1, 7, 1, None, None),
                (2, 7, 1, None, None),
                (3, 8, None, None, None),
            ],
            "notifications": [(1, 1, None), (2, 1, None), (3, 9, 60), (4, 9, 60)],
        },
        [
            ("product_counts", 9, "unknown_product"),
            ("product_links", 2, "unknown_company"),
            ("product_links", 2, "repeated_key"),
            ("product_links", 3, "null_key"),
            ("product_links", 4, "null_key"),
            ("stakeholders", 2, "repeated_key"),
            ("stakeholders", 3, "null_key"),
            ("stakeholders", 3, "unknown_company"),
            ("notifications", 3, "unknown_product"),
            ("notifications", 4, "unknown_product"),
            ("notifications", 4, "repeated_key"),
        ],
    ),
    "product_stakeholders": (
        {
            "products": [product_row(1, product_name="A")],
            "product_links": [(1, 1, 7), (2, 1, 7), (3, 1, None), (4, 9, 7)],
            "stakeholders": [
                (1, 7, 1, None, " "),
                (2, 7, None, None, ""),
                (3, None, 3, None, "cy"),
            ],
        },
        [
            (link_id, *rest)
            for link_id in (1, 2)
            for rest in [(1, 1, "A", 7, 1, " ", True), (2, 1, "A", 7, None, "", False)]
        ],
    ),
    "notifications_by_votes": (
        {
            "notifications": [
                (1, 2, 60),
                (2, 2, 60),
                (3, None, 60),
                (4, 1, 60),
                (5, 2, 120),
                (6, 3, None),
                (7, 3, None),
            ]
        },
        [
            (1, 3, None, 2, None),
            (2, 2, 120, 1, 120),
            (3, 1, 60, 1, 60),
            (4, 2, 60, 2, 120),
            (5, None, 60, 1, None),
        ],
    ),
    "pending_work": (
        {
            "products": [
                product_row(1, product_url="https://a.example"),
                product_row(2, url_attempted=False),
                product_row(3),
            ],
            "post_polls": [
                poll(1, 2, 4, 0, redirect_url="s"),
                poll(2, 1, 4, 0, redirect_url="r"),
                poll(3, 1, 1, 0),
            ],
            "link_lookups": [(1, at_hour(0), "redirect", "r", None)],
            "product_links": [(1, 3, None)],
            "searches": [(1, at_hour(0), "https://a.example", None)],
            "companies": [(7, None), (8, None)],
            "company_roles": [roles(1, 0, 7)],
        },
        [
            ("url", 2, None, False),
            ("url", 4, "r", True),
            ("company", 1, "https://a.example", True),
            ("company", 2, None, False),
            ("stakeholders", 7, "7", True),
            ("stakeholders", 8, "8", False),
        ],
    ),
    "rematch_misses": (
        {
            "products": [
                product_row(product_id, product_url="https://www.a.example")
                for product_id in (1, 2, 3)
            ],
            "product_links": [(1, 1, None), (2, 2, None), (3, 2, 7)],
            "companies": [
                company(7, "HTTP://A.example:80/x"),
                company(8, "https://old.example"),
            ],
            "api_responses": [
                (1, at_hour(0), "company", "8", company(8, "https://a.example")[1]),
                (2, at_hour(0), "company", "9", company(9, "https://app.a.example")[1]),
            ],
        },
        [(1, 7, "a.example", 2), (1, 8, "a.example", 2)],
    ),
    "stale_links": (
        {
            "products": [
                product_row(1, product_url="https://a.example"),
                product_row(2),
            ],
            "product_links": [
                (1, 1, 7),
                (2, 1, 8),
                (3, 1, 8),
                (4, 1, 9),
                (5, 2, 7),
                (6, 5, 7),
                (7, 1, None),
            ],
            "companies": [
                company(7, "https://www.a.example"),
                company(8, "https://a.example"),
            ],
            "api_responses": [
                (1, at_hour(0), "company", "8", company(8, "https://moved.example")[1])
            ],
        },
        [
            (1, 8, "a.example", "moved.example", "other_domain"),
            (1, 9, "a.example", None, "unknown_company"),
            (2, 7, None, "a.example", "no_domain"),
        ],
    ),
    "vote_drops": (
        {"post_polls": DECREASING_VOTE_POLLS},
        [
            (6, 1, at_hour(1), 100, 1, 101, True),
            (2, 1, at_hour(4.5), 60, 40, 101, False),
        ],
    ),
    "count_history": (
        {"post_polls": [*DECREASING_VOTE_POLLS, poll(10, 3, 1, 100)]},
        [
            (1, 1, 101, None, at_hour(1), at_hour(1), 1),
            (1, 2, 100, None, at_hour(1), at_hour(2), 1),
            (1, 3, None, None, at_hour(2), at_hour(2.5), 1),
            (1, 4, 100, None, at_hour(2.5), at_hour(4.5), 2),
            (1, 5, 60, None, at_hour(4.5), None, 1),
        ],
    ),
    "time_to_tier": (
        {"post_polls": DECREASING_VOTE_POLLS},
        [(1, 50, at_hour(1), 101, 1800, False), (1, 100, at_hour(1), 101, 1800, True)],
    ),
    "vote_velocity": (
        {"post_polls": DECREASING_VOTE_POLLS},
        [
            (1, at_hour(1), 2, 100, None, None),
            (1, at_hour(2), 1, 100, 0, 0.0),
            (1, at_hour(4), 1, 60, -40, -20.0),
        ],
    ),
    "daily_leaderboard": (
        {
            "post_polls": [
                poll(
                    seq,
                    hours,
                    product_id,
                    votes,
                    comments_count=comments,
                    feed_day=SHORT_DAY,
                )
                for seq, (hours, product_id, votes, comments) in enumerate(
                    [
                        (-1, 1, 10, None),
                        (0, 1, 99, 9),
                        (0.5, 4, 99, 9),
                        (-1, 2, 10, 0),
                        (-0.001, 3, 20, 0),
                    ]
                )
            ]
        },
        [
            (SHORT_DAY, 1, 3, None, 20, 0, 0.5),
            (SHORT_DAY, 2, 2, None, 10, 0, 0.25),
            (SHORT_DAY, 3, 1, None, 10, None, 0.25),
        ],
    ),
    "relaunch_history": (
        {
            "products": [
                product_row(
                    product_id, product_url="https://a.example", created_at=created_at
                )
                for product_id, created_at in [
                    (3, at_hour(-23.5)),
                    (1, at_hour(0)),
                    (2, at_hour(0)),
                    (4, None),
                ]
            ],
            "product_counts": [(3, 0, 30), (1, 0, 20)],
        },
        [
            (3, "a.example", 1, 3, None, None, None),
            (1, "a.example", 2, 3, 3, 2, -10),
            (2, "a.example", 3, 3, 1, 0, None),
        ],
    ),
    "poster_track_record": (
        {
            "products": [
                *(
                    product_row(n, poster='{"id":5}', launch_day=date(2024, 3, day))
                    for n, day in enumerate([1, 9, 10, 10])
                ),
                product_row(8, poster='{"id":6}'),
                product_row(9, poster='{"id":"6"}'),
            ],
            "product_counts": [(1, 0, 100), (2, 0, 101), (3, 0, 101)],
        },
        [(5, 4, 2, 302, 2, 2), (6, 1, 0, 0, 8, 0)],
    ),
    "launch_rollup": (
        {
            "products": [
                product_row(1, launch_day=TODAY),
                product_row(2, launch_day=TODAY),
                product_row(3),
            ],
            "product_counts": [(1, None, 51), (2, 4, 100)],
            "product_links": AUDIENCE_TABLES["product_links"],
        },
        [
            *(
                (*labels, 2, 1, 151, 4, 75.5)
                for labels in [
                    ("2024-03-11", "50"),
                    ("2024-03-11", "all"),
                    ("all", "50"),
                ]
            ),
            *(
                (*labels, 1, 0, 0, 0, None)
                for labels in [("unknown", "none"), ("unknown", "all"), ("all", "none")]
            ),
            ("all", "all", 3, 1, 151, 4, 75.5),
        ],
    ),
    "shared_handles": (
        {
            "stakeholders": [
                *AUDIENCE_TABLES["stakeholders"],
                (5, None, None, None, "@ann"),
                (6, 9, 9, None, "@@ann"),
            ]
        },
        [("ann", 2, 2, ("@ann", "Ann", "ann"))],
    ),
    "role_changes": (
        {
            "company_roles": [
                roles(3, 1, 7, (1, "founder"), (2, "advisor")),
                roles(1, 2, 7),
                roles(
                    2,
                    3,
                    7,
                    (1, "founder"),
                    (2, "board_member"),
                    (3, "Founder"),
                    (0, "founder"),
                ),
            ]
        },
        [
            (2, 2, "advisor", 7, at_hour(3), "removed"),
            (2, 2, "board_member", 7, at_hour(3), "added"),
        ],
    ),
    "handle_history": (
        {
            "api_responses": [
                profile_response(n, n, url)
                for n, url in enumerate(["ann", "social.example/ann", "Ann", ""])
            ]
        },
        [
            (1, 1, "ann", at_hour(0), at_hour(2)),
            (1, 2, "Ann", at_hour(2), at_hour(3)),
            (1, 3, None, at_hour(3), None),
        ],
    ),
    "stakeholder_portfolios": (
        {
            "company_roles": [
                roles(1, 0, 7, (1, "founder"), (1, "past_investor")),
                roles(2, 0, 8, (1, "past_investor")),
                roles(3, 0, 9, (2, "advisor")),
            ],
            "products": [product_row(1), product_row(2), product_row(3)],
            "product_links": [(1, 2, 7), (2, 2, 8), (3, 3, 8), (4, 1, 8), (5, 4, 9)],
            "product_counts": [(2, 0, 40), (3, 0, 40), (4, 0, 99)],
        },
        [(1, 2, 1, 2, 3, 80, 2), (2, 1, 0, 0, 0, 0, None)],
    ),
    "missed_alerts": (
        {
            "post_polls": [
                poll(1, 2, 1, 150, created_at=at_hour(1)),
                poll(2, 2, 2, 300, created_at=at_hour(0)),
                poll(3, -0.5, 3, 60, created_at=at_hour(-22.5)),
                poll(4, 0, 3, 300, created_at=at_hour(-22.5)),
                poll(5, -0.5, 4, 60, created_at=at_hour(-23.5)),
            ],
            "notifications": [(1, 1, 100)],
        },
        [(1, 150, 100, 100, 50, True), (3, 60, 50, 0, 0, False)],
    ),
    "repeated_alerts": (
        {
            **AUDIENCE_TABLES,
            "notifications": [
                (4, 1, 60),
                (3, 1, 100),
                (5, 1, 60),
                (6, 1, 101),
                (7, 2, 201),
                (8, 2, 201),
            ],
        },
        [(1, 50, 3, 3, 100, 2, 4), (2, 200, 2, 7, 201, 0, 0)],
    ),
    "recipient_load": (
        {
            "product_links": [*AUDIENCE_TABLES["product_links"], (4, 3, 7)],
            "stakeholders": AUDIENCE_TABLES["stakeholders"],
            "products": [
                product_row(1, created_at=at_hour(0)),
                product_row(3, created_at=at_hour(-0.5)),
            ],
            "notifications": [
                (1, 1, 60),
                (2, 1, 70),
                (3, 1, 101),
                (4, 3, 51),
                (5, 3, 201),
                (6, 3, 50),
            ],
        },
        [("ann", 4, 2, SHORT_DAY, 2), ("Ann", 2, 1, TODAY, 2)],
    ),
    "delivery_audit": (
        {
            **AUDIENCE_TABLES,
            "notifications": [(1, 1, 60), (2, 1, 100), (3, 1, 101), (4, 1, 201)],
            "queued_messages": [
                message(1, 50, "ann", 1, sent=1),
                message(2, 50, "ann", 2, sent=2),
                message(3, 50, "Ann", 1, sent=1),
                message(4, 50, "Ann", 14),
                message(5, 100, "ann", 13),
                message(6, 100, "Ann", 13.001),
                message(7, 100, "", 1, sent=1),
                message(8, 75, "ann", 1),
                message(9, None, "ann", 1),
            ],
        },
        [
            (1, 50, "ann", 2, 2, "repeated"),
            (1, 50, "Ann", 2, 1, "sent"),
            (1, 100, "ann", 1, 0, "lost"),
            (1, 100, "Ann", 1, 0, "waiting"),
            (1, 100, "", 1, 1, "not_owed"),
            (1, 75, "ann", 1, 0, "unrecorded"),
            (1, 200, "ann", 0, 0, "never_queued"),
            (1, 200, "Ann", 0, 0, "never_queued"),
        ],
    ),
    "feed_quality_report": (
        {
            "post_polls": [
                *DECREASING_VOTE_POLLS,
                poll(10, 3.5, 2, 1, comments_count=0, created_at=at_hour(4)),
            ]
        },
        [(TODAY, 8, 7, 1, 6, 1, 4, 12_600)],
    ),
    "response_health": (
        {
            "api_responses": [
                *(
                    (n, at_hour(0), "user", "1", body)
                    for n, body in enumerate([None, "", " ", "[]", '{"id":0}'])
                ),
                (8, at_hour(0), "user", "1", '{"id":1}'),
                *[(9, at_hour(-7.5), "posts", "a", '{"posts":[]}')] * 2,
                (10, at_hour(-7.5), "posts", "b", '{"posts":[null]}'),
            ]
        },
        [("user", TODAY, 6, 1, 2, 2, 1, 1), ("posts", SHORT_DAY, 2, 2, 0, 0, 1, 1)],
    ),
    "scheduled_alert_runs": (
        {
            "post_polls": [
                poll(1, 1.2, 1, 120, created_at=at_hour(1)),
                poll(2, 2, 1, 60),
                poll(3, 2.5, 1, 250),
                poll(4, 2.6, 1, None),
                poll(5, 3.5, 1, 201),
                poll(6, 23.5, 2, 99, created_at=at_hour(1)),
            ]
        },
        [(1, 50, at_hour(2), 60), (1, 200, at_hour(4), 201)],
    ),
    "hourly_rank_history": (
        {
            "post_polls": [
                poll(1, 21.5, 1, 5),
                poll(2, 22, 2, 9),
                poll(3, 22.5, 1, 9),
                poll(4, 24, 3, 10),
            ]
        },
        [
            (TODAY, at_hour(hour), *rank_row)
            for hour, leaderboard in {
                22: [(1, 5, 2, None), (2, 9, 1, None)],
                23: [(1, 9, 1, 1), (2, 9, 1, 0)],
                24: [(1, 9, 2, -1), (2, 9, 2, -1), (3, 10, 1, None)],
            }.items()
            for rank_row in leaderboard
        ],
    ),
    "threshold_sweep": (
        {**AUDIENCE_TABLES, "post_polls": [*DECREASING_VOTE_POLLS, poll(20, 1, 2, 50)]},
        [
            (TODAY, 25, 2, 1.0, 2),
            *((TODAY, votes, 1, 0.5, 2) for votes in (50, 75, 100)),
        ]
        + [(TODAY, votes, 0, 0.0, 0) for votes in range(125, 501, 25)],
    ),
    "alert_reach_funnel": (
        {
            "products": [
                product_row(
                    product_id, created_at=at_hour(-1), redirect_url=f"r/{product_id}"
                )
                for product_id in range(1, 8)
            ],
            "product_counts": [
                *((product_id, 0, 100) for product_id in range(1, 7)),
                (7, 0, 50),
            ],
            "product_links": [
                *AUDIENCE_TABLES["product_links"],
                (4, 3, 9),
                (5, 4, 10),
                (6, 5, 7),
            ],
            "stakeholders": [*AUDIENCE_TABLES["stakeholders"], (5, 10, 4, None, "")],
            "link_lookups": [
                (1, at_hour(0), "shorten", "r/1", "s"),
                (2, at_hour(0), "shorten", "r/5", ""),
            ],
        },
        [(SHORT_DAY, 50, 6, 5, 4, 3, 2, 1, 2)],
    ),
    "ignored_edits": (
        {
            "products": [
                product_row(1, product_name="Nova", tagline="", viewer="a"),
                product_row(2, product_name="Unpolled"),
            ],
            "post_polls": [
                poll(2, 1, 1, 0, poster="{}"),
                poll(1, 2, 1, 0, product_name="nova", viewer="b"),
            ],
        },
        [
            (1, "product_name", "Nova", "nova", at_hour(2)),
            (1, "tagline", "", None, at_hour(2)),
        ],
    ),
    # Runs occur at hours 5, 9 and 13. The second ingests a new product and a late poll older than any in the first run.
    "incremental_cycle_job": (
        {
            **AUDIENCE_TABLES,
            "products": [product_row(3, product_name="stored")],
            "link_lookups": [
                (1, at_hour(0), "shorten", "r", "s"),
                (2, at_hour(0), "redirect", "r", "http://a.example/x"),
            ],
            "post_polls": [
                poll(
                    1,
                    4,
                    1,
                    60,
                    product_name="first",
                    created_at=at_hour(1),
                    redirect_url="r",
                ),
                poll(2, 6, 2, 300, created_at=at_hour(1)),
                poll(3, 2, 1, 150, product_name="earlier"),
                poll(4, 10, 1, 210),
            ],
        },
        [
            (1, "first", "http://a.example", 210, 7, 4, 1, 3, (60, 210)),
            (2, None, None, 300, None, 0, 2, 2, (300,)),
            (3, "stored", None, None, None, 0, 0, 0, ()),
        ],
    ),
}


def test_export_profile_matches_expected_column_stats(spark, tmp_path):
    products = [
        product_row(n, tagline=text) for n, text in enumerate(["", "", "x"])
    ] + [product_row(4, url_attempted=False)]
    profile_df = all_queries()["table_io"](
        spark, write_input(tmp_path, products=products)
    )
    assert_rows_equal(
        profile_df.filter(
            "column_name IN ('tagline', 'url_attempted') OR table_name LIKE '%attempts'"
        ),
        [
            ("products", "tagline", 4, 1, 2),
            ("url_attempts", "product_id", 3, 0, 3),
            ("stakeholder_attempts", "company_id", 0, 0, 0),
        ],
    )


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    def run_query(name, input_dir):
        return all_queries()[name](
            spark, write_input(input_dir, **CASES[name][0])
        ).toArrow()

    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(run_query, name, tmp_path_factory.mktemp(name))
            for name in CASES
        }


@pytest.mark.parametrize("name", CASES)
def test_report_matches_expected_rows(results, name):
    assert_rows_equal(results[name].result(), CASES[name][1])
