"""Maintenance jobs and data quality audits."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from launchwatch.plans.snapshots import compact_responses
from launchwatch.plans.upkeep import EXPORTED_TABLES, run_export
from launchwatch.queries.base import read, create_scratch_store
from launchwatch.reports import health, integrity
from launchwatch.session import create_scratch_folder
from launchwatch.sources.answers import REDIRECTS, ROLE_LISTS, SEARCH_HITS, SHORT_LINKS
from launchwatch.sources.signup_log import append_signups, read_signup_log
from launchwatch.sources.store import TableStore
from launchwatch.sources.tables import (
    API_RESPONSES,
    COMPANIES,
    COMPANY_ROLES,
    LINK_LOOKUPS,
    POST_POLLS,
    PRODUCT_LINKS,
    PRODUCTS,
    SEARCHES,
    SIGNUPS,
    STAKEHOLDER_ATTEMPTS,
)


def pending_work(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each enrichment stage's backlog and whether the required responses have landed."""
    url_backlog = health.url_backlog(
        *read(spark, data_dir, PRODUCTS, POST_POLLS, LINK_LOOKUPS)
    )
    company_backlog = health.company_backlog(
        *read(spark, data_dir, PRODUCTS, PRODUCT_LINKS, SEARCHES)
    )
    stakeholder_backlog = health.stakeholder_backlog(
        *read(spark, data_dir, COMPANIES, STAKEHOLDER_ATTEMPTS, COMPANY_ROLES)
    )
    return url_backlog.unionByName(company_backlog).unionByName(stakeholder_backlog)


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored rows with null keys, duplicate keys or orphaned foreign keys."""
    store = TableStore(spark, data_dir)
    return integrity.key_violations(
        {table.name: store.read(table) for table in integrity.STORED_TABLES}
    )


def table_io(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored tables, read them back and return row, null and distinct counts for every column."""
    export = run_export(
        TableStore(spark, data_dir), create_scratch_folder(spark, "export")
    )
    return integrity.profile_columns(
        {table.name: export.read(table) for table in EXPORTED_TABLES}
    )


def compact_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the lookups and return the response retained for each request, with the number it supersedes."""
    store = create_scratch_store(spark, data_dir)
    compact_responses(store, LINK_LOOKUPS, SEARCHES, COMPANY_ROLES)
    lookup_kinds = {
        "redirect": REDIRECTS,
        "shorten": SHORT_LINKS,
        "search": SEARCH_HITS,
        "roles": ROLE_LISTS,
    }
    snapshots = (
        store.read(kind.snapshot).selectExpr(
            f"'{name}' AS lookup_kind",
            f"string({kind.request}) AS request_key",
            "seq",
            "observed_at",
            "superseded",
        )
        for name, kind in lookup_kinds.items()
    )
    return reduce(DataFrame.unionByName, snapshots)


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate, incomplete, invalid and late polls per feed day."""
    return health.feed_quality(*read(spark, data_dir, POST_POLLS))


def response_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the responses that the jobs silently skip, by endpoint, day and reason."""
    return health.response_health(*read(spark, data_dir, API_RESPONSES))


def ignored_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report differences between the stored products and the live feed."""
    return health.ignored_edits(*read(spark, data_dir, PRODUCTS, POST_POLLS))


def signup_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the landed sign-ups to an empty log and read its entries back."""
    log_dir = create_scratch_folder(spark, "signups")
    append_signups(*read(spark, data_dir, SIGNUPS), log_dir)
    return read_signup_log(spark, log_dir)


def signup_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sign-up log and count the occurrences of each entry."""
    return (
        signup_log(spark, data_dir)
        .groupBy("entry")
        .agg(F.expr("count(*) AS occurrences"))
    )
