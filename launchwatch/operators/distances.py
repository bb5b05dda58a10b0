"""Multi-source shortest path distances."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchwatch.operators.chains import follow_chains
from launchwatch.operators.joins import filter_by_keys, skew_join
from launchwatch.session import materialize


def nearest_source(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with its ``distance`` in edges to the nearest source and that source's ``label``.

    ``edges`` (``node``, ``neighbour``) must contain each edge of a simple graph once in each direction, and
    ``sources`` (``node``, ``label``) each source once. Ties between sources are broken by the smallest label.

    Each iteration expands the frontier of nodes that improved in the previous one, until none improve. Chains of
    degree-2 nodes are contracted first, so the iteration count depends on the branch nodes along a path rather than
    its length. Each iteration materializes only the nodes it improved.
    """
    weighted_edges = materialize(_contract_chains(edges, sources))
    visited = frontier = materialize(
        sources.selectExpr("node", "struct(0L AS distance, label) AS found")
    )
    while not frontier.isEmpty():
        one_hop = _select_shortest_paths(_expand_frontier(frontier, weighted_edges))
        candidates = _select_shortest_paths(
            one_hop.unionByName(_expand_frontier(one_hop, weighted_edges))
        )
        current_best = _select_shortest_paths(
            filter_by_keys(visited, "node", candidates)
        ).withColumnRenamed("found", "known")
        frontier = materialize(
            candidates.join(current_best, "node", "left")
            .filter("known IS NULL OR found < known")
            .drop("known")
        )
        visited = edges.sparkSession.read.schema(visited.schema).parquet(
            *visited.inputFiles(), *frontier.inputFiles()
        )
    return _select_shortest_paths(visited).select("node", "found.*")


def deduplicate_memberships(
    memberships: DataFrame, member_col: str, group_col: str
) -> DataFrame:
    """Filter distinct memberships to one representative of the members that belong to exactly the same groups.

    The other members add no new paths between groups, but would turn each of their groups into a branch node.
    """
    digest_sql = ", ".join(
        f"bit_xor(xxhash64({group_col}, {seed}))" for seed in range(2)
    )
    digests = memberships.groupBy(member_col).agg(
        F.expr(f"array(count(*), {digest_sql}) AS digest")
    )
    return filter_by_keys(
        memberships,
        member_col,
        digests.groupBy("digest").agg(F.min(member_col).alias(member_col)),
    )


def _select_shortest_paths(candidates: DataFrame) -> DataFrame:
    return candidates.groupBy("node").agg(F.min("found").alias("found"))


def _expand_frontier(frontier: DataFrame, weighted_edges: DataFrame) -> DataFrame:
    return skew_join(weighted_edges, frontier, "node").selectExpr(
        "neighbour AS node",
        "struct(found.distance + length AS distance, found.label) AS found",
    )


def _contract_chains(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return edges with a ``length`` from each branch, leaf or source node to all nodes up to and including the next."""
    chain_nodes = (
        edges.groupBy("node")
        .agg(
            F.expr("count(*) AS degree"),
            F.expr("min(neighbour) AS one"),
            F.expr("max(neighbour) AS other"),
        )
        .filter("degree = 2")
        .join(sources, "node", "left_anti")
    )
    # A path that enters a degree-2 node from one neighbour continues to the other.
    transitions = chain_nodes.selectExpr(
        "node AS passage", "stack(2, one, other, other, one) AS (entrance, exit)"
    )
    next_edges = transitions.selectExpr(
        "struct(entrance AS tail, passage AS head) AS node",
        "struct(passage AS tail, exit AS head) AS next",
    )
    paths = edges.selectExpr("struct(node AS tail, neighbour AS head) AS node").join(
        follow_chains(next_edges), "node", "left"
    )
    return paths.selectExpr(
        "node.tail AS neighbour",
        "coalesce(hops, 0) + 1 AS length",
        "coalesce(last, node).head AS node",
    )
