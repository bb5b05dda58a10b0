"""Find pairs of members that co-occur in more than one group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchwatch.operators.joins import skew_join
from launchwatch.session import materialize

_BLOCK_SIZE = 500


def find_cooccurring_pairs(
    memberships: DataFrame, member_col: str, group_col: str
) -> DataFrame:
    """Return member pairs ``a`` < ``b`` that share at least two groups.

    ``memberships`` must be deduplicated and have integer ids. In the result, ``shared`` is the number of common
    groups, and ``groups_a`` and ``groups_b`` are each member's total group count.

    A self-join on group is quadratic in group size, and a self-join on member is quadratic in member degree.
    Two members and two shared groups form a four-cycle, so this enumerates four-cycles instead, each from its
    highest-degree vertex (Chiba and Nishizeki, 1985). The cost per edge is then the smaller of its endpoint
    degrees, and only qualifying pairs are generated.
    """
    edges = materialize(
        memberships.selectExpr(f"{member_col} AS member", f"{group_col} AS team")
    )
    member_degrees = edges.groupBy("member").agg(F.expr("count(*) AS groups"))
    wedges = materialize(_find_four_cycle_wedges(edges, member_degrees))

    member_wedge_pairs = wedges.filter("from_member").selectExpr(
        "least(corner, opposite) AS a",
        "greatest(corner, opposite) AS b",
        "middle AS team",
    )
    # Any two members of the same two groups qualify. Salt the self-join to split large intersections into blocks.
    group_wedges = wedges.filter("NOT from_member").selectExpr(
        "*", f"ceil(count / {_BLOCK_SIZE}) AS blocks"
    )
    salted = group_wedges.selectExpr(
        "corner", "opposite", "middle AS a", "pmod(xxhash64(middle), blocks) AS block"
    )
    replicated = group_wedges.selectExpr(
        "corner", "opposite", "middle AS b", "explode(sequence(0, blocks - 1)) AS block"
    )
    group_wedge_pairs = (
        salted.join(replicated.hint("merge"), ["corner", "opposite", "block"])
        .filter("a < b")
        .selectExpr("a", "b", "explode(array(corner, opposite)) AS team")
    )
    pairs = (
        member_wedge_pairs.unionByName(group_wedge_pairs)
        .groupBy("a", "b")
        .agg(F.expr("count(DISTINCT team) AS shared"))
    )
    for side in "ab":
        pairs = skew_join(pairs, member_degrees.toDF(side, f"groups_{side}"), side)
    return pairs.select("a", "b", "shared", "groups_a", "groups_b")


def _find_four_cycle_wedges(edges: DataFrame, member_degrees: DataFrame) -> DataFrame:
    """Return the wedges (two-edge paths ``corner``, ``middle``, ``opposite``) that form four-cycles.

    ``corner`` is the highest-degree vertex, and ``count`` (always > 1) is the number of wedges with the same endpoints.
    """
    team_degrees = (
        edges.groupBy("team").agg(F.expr("count(*) AS members")).filter("members > 1")
    )
    edges = skew_join(
        skew_join(edges, member_degrees.filter("groups > 1"), "member"),
        team_degrees,
        "team",
    )
    oriented_edges = materialize(
        edges.selectExpr(
            "struct(groups AS degree, true AS is_member, member AS id) AS one",
            "struct(members AS degree, false AS is_member, team AS id) AS other",
        ).selectExpr("greatest(one, other) AS corner", "least(one, other) AS middle")
    )
    adjacency = oriented_edges.selectExpr(
        "stack(2, corner, middle, middle, corner) AS (middle, opposite)"
    )
    wedges = (
        oriented_edges.join(adjacency, "middle")
        .filter("opposite < corner")
        .selectExpr("corner.is_member", "corner.id", "middle.id", "opposite.id")
        .toDF("from_member", "corner", "middle", "opposite")
    )
    endpoint_cols = ["from_member", "corner", "opposite"]
    return skew_join(
        wedges,
        wedges.groupBy(*endpoint_cols).count().filter("count > 1"),
        endpoint_cols,
    )
