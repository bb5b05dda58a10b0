"""Connected components by iterative graph contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchwatch.operators.chains import follow_chains
from launchwatch.operators.joins import skew_join
from launchwatch.session import materialize


def shared_value_edges(df: DataFrame, node_col: str, value_col: str) -> DataFrame:
    """Build edges (``a``, ``b``) connecting nodes with the same non-null value, as a star rather than all pairs."""
    df = df.filter(F.col(value_col).isNotNull())
    hubs = (
        df.groupBy(value_col)
        .agg(F.min(node_col).alias("b"), F.max(node_col).alias("_largest"))
        .filter("b < _largest")
    )
    return skew_join(df, hubs, value_col).selectExpr(f"{node_col} AS a", "b")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component`` (smallest node id) and its ``size``, given edges (``a``, ``b``)."""
    labelled = materialize(
        _relabel(
            nodes.selectExpr("node", "node AS component"),
            "component",
            merge_components(edges),
        )
    )
    sizes = labelled.groupBy("component").agg(F.expr("count(*) AS size"))
    return skew_join(labelled, sizes, "component").select("node", "component", "size")


def merge_components(
    edges: DataFrame, previous_labels: DataFrame | None = None
) -> DataFrame:
    """Map each ``node`` connected to a smaller one by edges (``a``, ``b``) to the smallest one, as ``component``.

    If given, ``previous_labels`` (the result for earlier edges) is extended, iterating only over changed components.

    In each iteration, every node points to its smallest neighbour, if smaller than itself, and is merged into the
    root of that pointer chain. A node not involved in any merge has a smaller neighbour afterwards, so every two
    iterations at least halve the graph. Hubs and long chains usually collapse in a single iteration.
    """
    labels = mapping = (
        edges.selectExpr("b AS node", "a AS component").limit(0)
        if previous_labels is None
        else previous_labels
    )
    while not (
        edges := _normalize_edges(_relabel(_relabel(edges, "a", mapping), "b", mapping))
    ).isEmpty():
        mapping = follow_chains(
            edges.groupBy("b").agg(F.min("a")).toDF("node", "next")
        ).drop("hops")
        labels = _relabel(labels, "component", mapping).union(mapping)
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _relabel(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with the node it was merged into, if any."""
    other_cols = [name for name in df.columns if name != column]
    joined = df.join(mapping.toDF(column, "_target"), column, "left")
    return joined.selectExpr(*other_cols, f"coalesce(_target, {column}) AS {column}")
