"""Registry for looking up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from launchwatch.queries import (
    alerts,
    ingest,
    launches,
    matching,
    models,
    people,
    streams,
    upkeep,
)

_MODULES = (ingest, matching, people, alerts, launches, upkeep, streams, models)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
