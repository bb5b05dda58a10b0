"""Resolve chains of links to their terminal nodes using pointer jumping."""

from pyspark.sql import DataFrame

from launchwatch.operators.joins import skew_join
from launchwatch.session import materialize


def follow_chains(links: DataFrame) -> DataFrame:
    """Resolve each ``node`` in ``links`` (``node``, ``next``) to its terminal node. Expects at most one link per node.

    Returns ``node``, the ``last`` node of its chain and the number of ``hops``; both are null if the chain enters
    a cycle. Each iteration performs two pointer jumps, so a chain of n links takes about log3(n) iterations.
    Only unresolved nodes are materialized again.
    """
    pending = materialize(
        links.selectExpr("node", "next AS last", "1L AS hops", "false AS arrived")
    )
    resolved = pending.limit(0)
    pending_count = pending.count()
    while pending_count:
        pointers = pending.unionByName(resolved).selectExpr(
            "node AS last", "struct(last, hops, arrived) AS ahead"
        )
        advanced = materialize(
            _jump_pointers(_jump_pointers(pending, pointers), pointers)
        )
        resolved = resolved.unionByName(advanced.filter("arrived"))
        pending = advanced.filter("NOT arrived")
        # The node closest to a terminal node always resolves, so an iteration without progress leaves only cycles.
        previous_count = pending_count
        pending_count = pending.count()
        if pending_count == previous_count:
            break
    return resolved.drop("arrived").unionByName(
        pending.select("node"), allowMissingColumns=True
    )


def _jump_pointers(df: DataFrame, pointers: DataFrame) -> DataFrame:
    return skew_join(df, pointers, "last", "left").selectExpr(
        "node",
        "coalesce(ahead.last, last) AS last",
        "hops + coalesce(ahead.hops, 0) AS hops",
        "coalesce(ahead.arrived, true) AS arrived",
    )
