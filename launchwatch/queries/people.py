"""Company stakeholder jobs, a standalone query for each step, and related reports."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from launchwatch.plans.enrich import run_stakeholder_backlog
from launchwatch.plans.refresh import run_stakeholder_refresh
from launchwatch.queries.base import read, create_scratch_store
from launchwatch.reports import networks, people
from launchwatch.session import materialize
from launchwatch.sources.tables import (
    API_RESPONSES,
    COMPANIES,
    COMPANY_ROLES,
    NOTIFICATIONS,
    PRODUCT_COUNTS,
    PRODUCT_LINKS,
    PRODUCTS,
    STAKEHOLDER_ATTEMPTS,
    STAKEHOLDERS,
)
from launchwatch.steps import stakeholders


def stakeholder_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh every company's stakeholders and their handles, then return the stakeholder table."""
    return run_stakeholder_refresh(create_scratch_store(spark, data_dir))


def stakeholder_backlog_job(
    spark: SparkSession,
    data_dir: str,
    first_run_at: datetime = datetime(2024, 3, 5, tzinfo=UTC),
) -> DataFrame:
    """Run the backlog from empty state, as of ``first_run_at`` and then now, and report which run processed each company."""
    store = create_scratch_store(
        spark, data_dir, ignore=[STAKEHOLDERS, STAKEHOLDER_ATTEMPTS]
    )
    first_run = run_stakeholder_backlog(store, observed_before=first_run_at).selectExpr(
        "1 AS run_number", "*"
    )
    second_run = run_stakeholder_backlog(store).selectExpr("2 AS run_number", "*")
    company_runs = (
        store.read(COMPANIES)
        .select("company_id")
        .join(first_run.unionByName(second_run), "company_id", "left")
    )
    return company_runs.fillna(0, ["eligible", "saved", "with_handle"])


def companies_pending_stakeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the companies with no recorded attempt, which the next refresh will process."""
    return stakeholders.get_companies_pending_stakeholders(
        *read(spark, data_dir, COMPANIES, STAKEHOLDER_ATTEMPTS)
    )


def eligible_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's current founders, investors, board members and advisors."""
    return stakeholders.get_latest_eligible_roles(*read(spark, data_dir, COMPANY_ROLES))


def social_handles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the social handle from each person's latest profile."""
    return stakeholders.profiles(*read(spark, data_dir, API_RESPONSES)).drop("doc")


def stakeholder_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profile and handle of each eligible person at a pending company, excluding people with no profile."""
    pending = companies_pending_stakeholders(spark, data_dir)
    company_people = stakeholders.get_company_people(
        pending, *read(spark, data_dir, COMPANY_ROLES, API_RESPONSES)
    )
    return company_people.filter("doc IS NOT NULL")


def upsert_stakeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stakeholder rows that the next refresh will update or insert."""
    incoming = materialize(stakeholder_profiles(spark, data_dir))
    return stakeholders.upsert_stakeholders(
        *read(spark, data_dir, STAKEHOLDERS), incoming
    ).filter("outcome != 'kept'")


def product_stakeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's stakeholders and whether they can be messaged."""
    return stakeholders.product_stakeholders(
        *read(spark, data_dir, PRODUCTS, PRODUCT_LINKS, STAKEHOLDERS)
    )


def reachable_handles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct handles that can be messaged at each company."""
    return stakeholders.get_company_handles(*read(spark, data_dir, STAKEHOLDERS))


def role_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare successive role lists to find who joined or left each company."""
    return people.role_changes(*read(spark, data_dir, COMPANY_ROLES))


def handle_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of each person's social handle."""
    return people.handle_history(*read(spark, data_dir, API_RESPONSES))


def shared_handles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find social accounts that would be messaged more than once."""
    return people.shared_handles(*read(spark, data_dir, STAKEHOLDERS))


def stakeholder_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the companies, launches and votes associated with each person."""
    return people.stakeholder_portfolios(
        *read(spark, data_dir, COMPANY_ROLES, PRODUCT_LINKS, PRODUCTS, PRODUCT_COUNTS)
    )


def co_investor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of investors who repeatedly invest in the same companies."""
    return networks.co_investor_pairs(*read(spark, data_dir, COMPANY_ROLES))


def company_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group companies into networks connected by shared people."""
    return networks.company_networks(*read(spark, data_dir, COMPANY_ROLES))


def stakeholder_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each person's centrality in the person-company graph to prioritize outreach."""
    return networks.stakeholder_influence(*read(spark, data_dir, COMPANY_ROLES))


def introduction_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's degrees of separation from someone whose product triggered an alert."""
    return networks.introduction_distance(
        *read(spark, data_dir, COMPANY_ROLES, NOTIFICATIONS, PRODUCT_LINKS)
    )
