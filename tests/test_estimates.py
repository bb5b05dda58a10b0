"""Tests comparing sketch-based estimates with exact counts."""

import pytest

from launchwatch.queries import launches
from launchwatch.queries.statements import render_statement
from tests.support import create_duckdb_connection, sample_dir


@pytest.fixture(params=["sample", "awkward"])
def folder(request, awkward_dir):
    return sample_dir("sf0.1") if request.param == "sample" else awkward_dir


def test_feed_reach_is_within_five_percent(spark, folder):
    poster_id_sql = render_statement(
        "integer_of", f"({render_statement('object_of', 'poster')}) -> 'id'"
    )
    distinct_polls = (
        create_duckdb_connection(folder)
        .sql(f"SELECT DISTINCT feed_day, product_id, {poster_id_sql} FROM post_polls")
        .fetchall()
    )
    rows = launches.approx_feed_reach(spark, folder).collect()
    assert sorted(row.feed_day for row in rows) == sorted(
        {day for day, _, _ in distinct_polls}
    )
    metrics = [
        ("products", 1, 1),
        ("posters", 2, 1),
        ("products_7d", 1, 7),
        ("posters_7d", 2, 7),
    ]
    for row in rows:
        for name, column_index, window_days in metrics:
            exact_count = len(
                {
                    poll[column_index]
                    for poll in distinct_polls
                    if 0 <= (row.feed_day - poll[0]).days < window_days
                }
                - {None}
            )
            assert abs(row[name] - exact_count) <= max(2, 0.05 * exact_count)


def test_vote_quantile_rank_error_is_within_half_a_percent(spark, folder):
    age_buckets = create_duckdb_connection(folder).sql(f"""
        SELECT least((epoch_us(observed_at) - epoch_us(created_at)) // 3600000000, 24), list(votes_count)
        FROM ({render_statement("vote_polls")}) WHERE observed_at >= created_at GROUP BY ALL
    """)
    votes_by_age = dict(age_buckets.fetchall())
    rows = launches.approx_vote_quantiles(spark, folder).collect()
    assert {row.age_hours: row.polls for row in rows} == {
        age: len(values) for age, values in votes_by_age.items()
    }
    for row in rows:
        values = votes_by_age[row.age_hours]
        for quantile, estimate in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            assert estimate in values
            assert (
                sum(value < estimate for value in values)
                <= (quantile + 0.005) * row.polls
            )
            assert (
                sum(value <= estimate for value in values)
                >= (quantile - 0.005) * row.polls
            )


def test_finds_all_heavy_hitter_hosts(spark, folder):
    domain_counts = create_duckdb_connection(folder).sql(f"""
        SELECT {render_statement("domain_of", "target_url")} AS domain_key, count(DISTINCT seq)
        FROM link_lookups WHERE service = 'redirect' AND domain_key IS NOT NULL GROUP BY ALL
    """)
    exact_counts = dict(domain_counts.fetchall())
    total = sum(exact_counts.values())
    rows = launches.approx_heavy_hosts(spark, folder).collect()
    assert {row.domain_key for row in rows} >= {
        domain for domain, lookups in exact_counts.items() if lookups >= 0.01 * total
    }
    for row in rows:
        assert row.total == total
        assert exact_counts[row.domain_key] >= 0.005 * total
        assert abs(row.lookups - exact_counts[row.domain_key]) <= 0.002 * total
