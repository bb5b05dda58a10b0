"""Evaluate an expensive expression once per row."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expression: Column) -> Column:
    """Wrap ``expression`` in a generator so that downstream filters reuse its result.

    Spark pushes a filter below a projection by inlining the projected expression, which would parse the same JSON
    or match the same regex twice. It does not push a filter below the generator that produces its column.
    """
    return F.explode(F.array(expression))
