"""Compute the distinct members reachable through each owner's groups without enumerating every pair.

A product's reach is the distinct set of people across its companies. Counting it with a full join would produce
the Cartesian product of an app store's products and people. Instead, each owner references its largest group,
which can be aggregated once for all its owners, and only the additional members of its other groups are enumerated.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchwatch.operators.joins import many_to_many_join, skew_join
from launchwatch.session import materialize


@dataclass(frozen=True)
class Reach:
    """A compact set of (owner, member) pairs, each represented exactly once, in either ``main`` or ``extra``."""

    main: DataFrame
    """The owner, its largest group and that group's ``size``. Owners with no reachable members are omitted."""

    extra: DataFrame
    """The owner and the member columns for each reachable member outside its largest group."""


def split_reach(
    owner_groups: DataFrame,
    members: DataFrame,
    owner_col: str,
    group_col: str,
    member_col: str,
) -> Reach:
    """Split each owner's reach into its largest group and the remaining members.

    ``owner_groups`` holds (owner, group) pairs, and ``members`` has one row per group and member.
    """
    group_sizes = members.groupBy(group_col).agg(F.expr("count(*) AS size"))
    owner_groups = materialize(
        skew_join(
            owner_groups.select(owner_col, group_col).distinct(), group_sizes, group_col
        )
    )
    main = (
        owner_groups.groupBy(owner_col)
        .agg(F.expr(f"max(struct(size, {group_col})) AS _main"))
        .select(owner_col, "_main.*")
    )
    other_groups = skew_join(
        owner_groups.drop("size"),
        main.selectExpr(owner_col, f"{group_col} AS _main"),
        owner_col,
    ).filter(f"{group_col} != _main")
    extra = (
        many_to_many_join(other_groups, members, group_col)
        .drop(group_col)
        .distinct()
        .join(
            members.selectExpr(f"{group_col} AS _main", member_col),
            ["_main", member_col],
            "left_anti",
        )
        .drop("_main")
    )
    return Reach(main, extra)


def count_reach(
    owner_groups: DataFrame,
    members: DataFrame,
    owner_col: str,
    group_col: str,
    member_col: str,
    output_col: str,
) -> DataFrame:
    """Count each owner's distinct reachable members as ``output_col``, omitting owners that have none."""
    reach = split_reach(owner_groups, members, owner_col, group_col, member_col)
    partial_counts = reach.main.select(owner_col, "size").unionByName(
        reach.extra.selectExpr(owner_col, "1L AS size")
    )
    return partial_counts.groupBy(owner_col).agg(F.sum("size").alias(output_col))
