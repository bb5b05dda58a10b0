"""Tests for graph operators against Python reference implementations, on graphs with hubs, long chains and cycles."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

from launchwatch.operators.chains import follow_chains
from launchwatch.operators.components import connected_components, merge_components
from launchwatch.operators.distances import nearest_source
from launchwatch.operators.overlaps import find_cooccurring_pairs
from launchwatch.operators.pagerank import bipartite_pagerank
from launchwatch.queries.catalog import all_queries
from launchwatch.queries.people import stakeholder_influence
from launchwatch.queries.statements import render_statement
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    at_hour,
    create_duckdb_connection,
    create_df,
    sample_dir,
    write_input,
)


def make_mixed_topology_edges():
    """Build edges for a hub, a randomly ordered 400-node chain, a ring and a sparse random subgraph."""
    rng = random.Random(1)
    chain = rng.sample(range(1_000, 1_400), 400)
    random_edges = [
        (rng.randrange(200, 290), rng.randrange(200, 290)) for _ in range(90)
    ]
    ring = pairwise([*range(500, 520), 500])
    return [
        *((150, leaf) for leaf in range(150)),
        *pairwise([7, *chain]),
        *ring,
        *random_edges,
    ]


def distances_from(start, edges):
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in neighbours[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def test_follow_chains_finds_terminal_nodes_and_detects_cycles(spark):
    rng = random.Random(2)
    links = {node: node + 1 for node in range(700)} | {
        node: rng.randrange(990, 1_100) for node in range(1_000, 1_100)
    }
    links |= {2_000: 2_000, 2_001: 2_000} | {
        node: 3_000 + (node + 1) % 300 for node in range(2_900, 3_300)
    }

    def traverse_chain(start):
        node, visited = start, set()
        while node in links and node not in visited:
            visited.add(node)
            node = links[node]
        return (start, None, None) if node in visited else (start, node, len(visited))

    assert_rows_equal(
        follow_chains(create_df(spark, "node int, next int", links.items())),
        map(traverse_chain, links),
    )


def test_connected_components_match_bfs_reference(spark):
    edges = make_mixed_topology_edges()
    nodes = {node for edge in edges for node in edge} | {-1, 2**40}
    expected, unvisited = [], set(nodes)
    while unvisited:
        members = distances_from(min(unvisited), edges).keys()
        expected += [(node, min(members), len(members)) for node in members]
        unvisited -= members
    graph = create_df(spark, "node bigint", zip(nodes)), create_df(
        spark, "a bigint, b bigint", edges * 2
    )
    assert_rows_equal(connected_components(*graph), expected)


def test_nearest_source_breaks_ties_by_smallest_label(spark):
    edges = make_mixed_topology_edges()
    directed_edges = {edge for a, b in edges if a != b for edge in [(a, b), (b, a)]}
    sources = {3: 30, 4: 20, 1_200: 10, 210: 50, 250: 40, 9_999: 60}
    nearest = {}
    for source, label in sources.items():
        for node, distance in distances_from(source, edges).items():
            nearest[node] = min(nearest.get(node, (distance, label)), (distance, label))
    graph = create_df(spark, "node int, neighbour int", directed_edges), create_df(
        spark, "node int, label int", sources.items()
    )
    assert_rows_equal(
        nearest_source(*graph), [(node, *path) for node, path in nearest.items()]
    )


def test_cooccurring_pairs_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr("launchwatch.operators.overlaps._BLOCK_SIZE", 3)
    rng = random.Random(3)
    memberships = {(rng.randrange(60), rng.randrange(40)) for _ in range(250)}
    memberships |= {(0, group) for group in range(40)} | {
        (member, 0) for member in range(60)
    }
    groups_by_member = defaultdict(set)
    for member, group in memberships:
        groups_by_member[member].add(group)
    expected = [
        (
            a,
            b,
            len(groups_by_member[a] & groups_by_member[b]),
            len(groups_by_member[a]),
            len(groups_by_member[b]),
        )
        for a, b in combinations(sorted(groups_by_member), 2)
        if len(groups_by_member[a] & groups_by_member[b]) > 1
    ]
    assert_rows_equal(
        find_cooccurring_pairs(
            create_df(spark, "who int, club int", memberships), "who", "club"
        ),
        expected,
    )


def test_cooccurring_pairs_avoid_join_explosion_on_skewed_groups_and_members(spark):
    size = 100_000
    hot_group_df = spark.range(1, size).selectExpr(
        "id AS who", "explode(array(0, id)) AS club"
    )
    hot_member_df = spark.range(size, 2 * size).selectExpr(
        "explode(array(0, id)) AS who", "id AS club"
    )
    overlap_df = create_df(spark, "who bigint, club bigint", [(1, 2)])
    assert_rows_equal(
        find_cooccurring_pairs(
            hot_group_df.union(hot_member_df).union(overlap_df), "who", "club"
        ),
        [(1, 2, 2, 3, 2)],
    )


@pytest.mark.parametrize(
    "name", ["introduction_distance", "company_networks", "co_investor_pairs"]
)
def test_person_and_company_ids_do_not_collide(spark, tmp_path, name):
    rng = random.Random(4)

    def make_investor_roles():
        user_ids = [rng.randrange(150) for _ in range(rng.choice([1, 2, 2, 3, 6]))]
        return [
            {"role_id": 1, "role_name": "past_investor", "person": {"user_id": user_id}}
            for user_id in user_ids
        ]

    role_lists = [
        (company_id, at_hour(0), company_id, make_investor_roles())
        for company_id in range(100)
    ]
    data_dir = write_input(
        tmp_path,
        company_roles=role_lists,
        product_links=[(1, 1, 5), (2, 1, 6)],
        notifications=[(1, 1, None)],
    )
    assert_matches_sql(all_queries()[name](spark, data_dir), name, data_dir)


def assert_close_to_exact_pagerank(rows, edges):
    directed_edges = [
        (("person", person), ("company", company)) for person, company in edges
    ]
    directed_edges += [(b, a) for a, b in directed_edges]
    degrees = Counter(a for a, _ in directed_edges)
    node_index = {node: position for position, node in enumerate(degrees)}
    coefficients = np.eye(len(node_index))
    for a, b in directed_edges:
        coefficients[node_index[b], node_index[a]] -= 0.85 / degrees[a]
    exact_scores = np.linalg.solve(coefficients, np.full(len(node_index), 0.15))
    assert sorted(row[0] for row in rows) == sorted({person for person, _ in edges})
    for person, degree, score in rows:
        assert degree == degrees["person", person]
        assert abs(score / exact_scores[node_index["person", person]] - 1) <= 0.005


def test_pagerank_with_hubs_on_both_sides_and_a_chain(spark):
    edges = {(0, company) for company in range(300)} | {
        (person, 0) for person in range(300)
    }
    edges |= {
        (person, person + step) for person in range(299, 360) for step in (0, 1)
    } | {(900, 900)}
    scores_df = bipartite_pagerank(
        create_df(spark, "person int, company int", edges), "person", "company"
    )
    assert_close_to_exact_pagerank(scores_df.collect(), edges)


def test_sample_stakeholder_influence_is_close_to_exact_pagerank(spark):
    data_dir = sample_dir("sf0.01")
    edges = (
        create_duckdb_connection(data_dir)
        .sql(f"SELECT user_id, company_id FROM ({render_statement('seats')})")
        .fetchall()
    )
    assert_close_to_exact_pagerank(
        stakeholder_influence(spark, data_dir).collect(), edges
    )


def test_long_chain_of_companies_sharing_two_founders_converges_in_few_iterations(
    spark, tmp_path, monkeypatch
):
    def make_founder_roles(company_id):
        user_ids = range(2 * company_id + 1, 2 * company_id + 5)
        return [
            {"role_id": 1, "role_name": "founder", "person": {"user_id": user_id}}
            for user_id in user_ids
        ]

    role_lists = [
        (company_id, at_hour(0), company_id, make_founder_roles(company_id))
        for company_id in range(1000)
    ]
    data_dir = write_input(
        tmp_path,
        company_roles=role_lists,
        product_links=[(1, 1, 0)],
        notifications=[(1, 1, None)],
    )
    write_calls = []
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda *args, **kwargs: write_calls.append(original_write(*args, **kwargs)),
    )
    expected = [(user_id, 0, user_id) for user_id in range(1, 5)] + [
        (user_id, (user_id - 3) // 2, 3) for user_id in range(5, 2003)
    ]
    assert_rows_equal(all_queries()["introduction_distance"](spark, data_dir), expected)
    assert len(write_calls) < 30


def test_incremental_edges_merge_only_affected_components(spark):
    def create_edges_df(*pairs):
        return create_df(spark, "a bigint, b bigint", pairs)

    initial_df = merge_components(
        create_edges_df((2, 3), (5, 4), (7, 8), (10, 11), (12, 12))
    )
    assert_rows_equal(initial_df, [(3, 2), (5, 4), (8, 7), (11, 10)])
    merged_df = merge_components(
        create_edges_df((3, 8), (8, 5), (5, 1), (11, 10), (13, 14), (None, 3)),
        initial_df,
    )
    assert_rows_equal(
        merged_df, [*((node, 1) for node in (2, 3, 4, 5, 7, 8)), (11, 10), (14, 13)]
    )
