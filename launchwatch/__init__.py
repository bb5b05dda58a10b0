"""Track product launches with Spark: ingest launches, identify their stakeholders and raise vote alerts."""

from launchwatch.rules import AlertRules
from launchwatch.session import build_session
from launchwatch.sources.store import TableStore

__all__ = ["AlertRules", "TableStore", "build_session"]
