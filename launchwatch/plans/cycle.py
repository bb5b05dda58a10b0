"""Orchestrate the ingest, match, stakeholder and alert jobs as one pipeline run."""

import logging
from datetime import datetime
from functools import partial

from launchwatch.functions.days import to_time_zone
from launchwatch.plans.alerts import run_alerts
from launchwatch.plans.enrich import run_match
from launchwatch.plans.ingest import run_ingest
from launchwatch.plans.refresh import run_stakeholder_refresh
from launchwatch.reports.integrity import AUDITED_TABLES, count_constraint_violations
from launchwatch.rules import DEFAULT_RULES, DIRECTORY_PREFIX, SOCIAL_HOST, AlertRules
from launchwatch.session import scratch_scope
from launchwatch.sources.backlog import BatchLimits
from launchwatch.sources.store import TableStore

_log = logging.getLogger(__name__)


class IntegrityError(RuntimeError):
    """Raised when stored tables have null or duplicate primary keys, or orphaned foreign keys."""


def run_cycle(
    store: TableStore,
    as_of: datetime,
    rules: AlertRules = DEFAULT_RULES,
    directory_prefix: str = DIRECTORY_PREFIX,
    social_host: str = SOCIAL_HOST,
    admission: BatchLimits = BatchLimits(),
) -> None:
    """Run ingest, match, stakeholder refresh and alerts in order, each reading the previous job's committed output.

    A cycle is identified by ``as_of``: rerunning with the same value skips completed jobs. Jobs are idempotent,
    so one that committed before its completion marker was written runs again as a no-op.
    """
    jobs = {
        "ingest": partial(run_ingest, store, admission),
        "match": partial(run_match, store, directory_prefix),
        "stakeholders": partial(
            run_stakeholder_refresh, store, social_host=social_host
        ),
        "alert": partial(run_alerts, store, as_of, rules, producer="cycle"),
    }
    marker_dir = f"cycles/{to_time_zone(as_of, 'UTC'):%Y%m%dT%H%M%S.%fZ}"
    for name, job in jobs.items():
        if store.output.holds(f"{marker_dir}/{name}"):
            _log.info("%s is already finished for the cycle at %s", name, as_of)
            continue
        with scratch_scope(store.spark):
            job()
        store.output.make(f"{marker_dir}/{name}")


def check_integrity(store: TableStore) -> None:
    """Raise ``IntegrityError`` if any primary or foreign key constraint is violated."""
    violations = count_constraint_violations(
        {table.name: store.read(table) for table in AUDITED_TABLES}
    ).collect()
    if violations:
        raise IntegrityError(
            "; ".join(
                f"{row.table_name}: {row.violation} x {row.keys}" for row in violations
            )
        )
