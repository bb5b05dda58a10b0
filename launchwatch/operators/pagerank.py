"""PageRank on an undirected bipartite graph, with a guaranteed error bound."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchwatch.operators.joins import skew_join
from launchwatch.session import materialize


def bipartite_pagerank(
    edges: DataFrame,
    node_col: str,
    neighbour_col: str,
    damping: float = 0.85,
    tolerance: float = 0.005,
) -> DataFrame:
    """Compute the ``degree`` and PageRank ``score`` of each node in ``node_col``.

    ``edges`` must contain distinct (``node_col``, ``neighbour_col``) pairs.

    A score is ``1 - damping`` plus ``damping`` times the sum of score / degree over the neighbours. Substituting
    the other side's scores gives ``score = base + damping**2 * walk(score)`` for this side alone, which Polyak's
    heavy-ball method solves in about a third as many passes as plain power iteration. Once no residual exceeds
    ``tolerance * base``, every score has a relative error of at most ``tolerance``, because the exact scores
    and the errors are the same non-negative matrix applied to the bases and to the residuals.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError("damping must be from 0 to below 1, and tolerance positive")
    damping_squared = damping**2
    root = math.sqrt(1 - damping_squared)
    step_size = 4 / (1 + root) ** 2
    momentum = ((1 - root) / (1 + root)) ** 2

    edges = materialize(
        edges.selectExpr(f"{node_col} AS node", f"{neighbour_col} AS other")
    )
    contributions = edges.groupBy("other").agg(F.expr("1 / count(*) AS share"))
    state = materialize(
        skew_join(edges, contributions, "other")
        .groupBy("node")
        .agg(
            F.expr("count(*) AS degree"),
            F.expr(f"{1 - damping}D * (1 + {damping}D * sum(share)) AS base"),
        )
        .selectExpr("*", f"base / {1 - damping_squared}D AS score", "0D AS step")
    )
    while True:
        state = state.withColumn("score", F.expr("score + step"))
        contributions = (
            edges.join(state, "node")
            .groupBy("other")
            .agg(F.expr("avg(score / degree) AS share"))
        )
        propagated = (
            skew_join(edges, contributions, "other")
            .groupBy("node")
            .agg(F.expr("sum(share) AS walked"))
        )
        state = materialize(
            state.join(propagated, "node")
            .withColumn(
                "residual", F.expr(f"base + {damping_squared}D * walked - score")
            )
            .withColumn("step", F.expr(f"{step_size}D * residual + {momentum}D * step"))
            .drop("walked")
        )
        if state.filter(f"abs(residual) > {tolerance}D * base").isEmpty():
            return state.selectExpr(
                f"node AS {node_col}", "degree", "score + residual AS score"
            )
