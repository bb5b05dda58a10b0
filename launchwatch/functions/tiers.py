"""Vote tiers."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from launchwatch.rules import THRESHOLDS


def vote_tier(votes: str, thresholds: Sequence[int] = THRESHOLDS) -> Column:
    """Return the largest threshold that the column ``votes`` strictly exceeds, or null if there is none."""
    branches = " ".join(
        f"WHEN {votes} > {tier:d} THEN {tier:d}L"
        for tier in sorted(thresholds, reverse=True)
    )
    return F.expr(f"CASE {branches} END")
