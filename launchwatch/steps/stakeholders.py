"""Identify each company's stakeholders and their social handles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchwatch.functions.urls import extract_social_handle
from launchwatch.operators.joins import filter_by_keys, many_to_many_join, skew_join
from launchwatch.operators.keyed import (
    OBSERVATION_ORDER,
    anti_join,
    latest_per_key,
    update_matched,
)
from launchwatch.operators.numbering import assign_serial_ids
from launchwatch.operators.reach import count_reach
from launchwatch.rules import SOCIAL_HOST, STAKEHOLDER_ROLES
from launchwatch.session import materialize
from launchwatch.sources.responses import usable_documents
from launchwatch.steps.matching import get_linked_companies

# A stakeholder is unique per company and person, regardless of how many roles they hold there.
STAKEHOLDER_KEY = ("company_id", "user_id")


def get_companies_pending_stakeholders(
    companies: DataFrame, attempts: DataFrame
) -> DataFrame:
    """Return the ids of companies with no recorded stakeholder lookup attempt."""
    return companies.select("company_id").join(attempts, "company_id", "left_anti")


def explode_eligible_roles(
    role_lists: DataFrame, roles: Sequence[str] = STAKEHOLDER_ROLES
) -> DataFrame:
    """Explode ``startup_roles``, keeping entries that exactly match one of ``roles`` and have a role id and a user id.

    The directory represents a missing id as null or 0.
    """
    other_columns = [
        column for column in role_lists.columns if column != "startup_roles"
    ]
    exploded = role_lists.select(*other_columns, F.inline(_eligible_roles_expr(roles)))
    return exploded.selectExpr(*other_columns, "person.user_id", "role_name", "role_id")


def get_latest_eligible_roles(
    company_roles: DataFrame, roles: Sequence[str] = STAKEHOLDER_ROLES
) -> DataFrame:
    """Return one row per company, person and eligible role in the latest role list, with the minimum ``role_id``."""
    eligible_roles = explode_eligible_roles(
        latest_per_key(company_roles, ["company_id"], ["startup_roles"]), roles
    )
    return eligible_roles.groupBy(*STAKEHOLDER_KEY, "role_name").agg(
        F.min("role_id").alias("role_id")
    )


def seats(
    company_roles: DataFrame, roles: Sequence[str] = STAKEHOLDER_ROLES
) -> DataFrame:
    """Return the distinct (``company_id``, ``user_id``) pairs with an eligible role."""
    return (
        get_latest_eligible_roles(company_roles, roles)
        .select(*STAKEHOLDER_KEY)
        .distinct()
    )


def rosters(
    company_roles: DataFrame, roles: Sequence[str] = STAKEHOLDER_ROLES
) -> DataFrame:
    """Return the ``observed_at``, ``seq`` and distinct eligible ``user_ids`` of each company's latest role list."""
    latest = latest_per_key(
        company_roles, ["company_id"], [*OBSERVATION_ORDER, "startup_roles"]
    )
    return latest.select(
        "company_id",
        *OBSERVATION_ORDER,
        F.array_distinct(_eligible_roles_expr(roles).person.user_id).alias("user_ids"),
    )


def with_requested_user_id(responses: DataFrame) -> DataFrame:
    """Parse ``request_key`` into ``user_id``, dropping responses whose key is not a canonical decimal integer."""
    parsed = responses.withColumn("user_id", F.expr("try_cast(request_key AS bigint)"))
    return parsed.filter("string(user_id) = request_key")


def get_latest_profiles(responses: DataFrame, host: str = SOCIAL_HOST) -> DataFrame:
    """Return the latest usable response per requested ``user_id``: ``observed_at``, ``seq``, ``doc`` and ``handle``."""
    documents = with_requested_user_id(usable_documents(responses, "user"))
    latest = latest_per_key(
        documents, ["user_id"], [*OBSERVATION_ORDER, "doc", "doc_url"]
    )
    return latest.withColumn("handle", extract_social_handle("doc_url", host)).drop(
        "doc_url"
    )


def profiles(responses: DataFrame, host: str = SOCIAL_HOST) -> DataFrame:
    """Return the latest usable profile per ``request_key``: ``user_id``, ``social_url``, ``doc`` and ``handle``."""
    return (
        latest_per_key(
            usable_documents(responses, "user"),
            ["request_key"],
            ["doc_id", "doc_url", "doc"],
        )
        .toDF("request_key", "user_id", "social_url", "doc")
        .withColumn("handle", extract_social_handle("social_url", host))
    )


def get_company_people(
    companies: DataFrame,
    company_roles: DataFrame,
    responses: DataFrame,
    roles: Sequence[str] = STAKEHOLDER_ROLES,
    host: str = SOCIAL_HOST,
) -> DataFrame:
    """Return eligible people at the given companies with their profile's ``doc`` and ``handle``, null if no profile."""
    people = seats(filter_by_keys(company_roles, "company_id", companies), roles)
    requests = materialize(people.selectExpr("*", "string(user_id) AS request_key"))
    user_profiles = profiles(
        filter_by_keys(responses, "request_key", requests), host
    ).select("request_key", "doc", "handle")
    return skew_join(requests, user_profiles, "request_key", "left").drop("request_key")


def upsert_stakeholders(
    stakeholders: DataFrame, incoming: DataFrame, key: Sequence[str] = STAKEHOLDER_KEY
) -> DataFrame:
    """Upsert ``incoming``, which must be unique on ``key``, and return the stakeholder table with ``outcome``.

    Existing rows are updated and keep their ids, new rows get the next serial ids, and no rows are deleted.
    """
    new_rows = assign_serial_ids(
        anti_join(incoming, stakeholders, key), stakeholders, "stakeholder_id", key
    )
    inserted = new_rows.selectExpr("*", "'inserted' AS outcome")
    return update_matched(stakeholders, incoming, key).unionByName(
        inserted, allowMissingColumns=True
    )


def filter_with_handle(stakeholders: DataFrame) -> DataFrame:
    """Return stakeholders with a non-empty ``handle`` to send messages to."""
    return stakeholders.filter("handle != ''")


def get_company_handles(stakeholders: DataFrame) -> DataFrame:
    """Return the distinct (``company_id``, ``handle``) pairs that can be messaged."""
    return (
        filter_with_handle(stakeholders)
        .filter("company_id IS NOT NULL")
        .select("company_id", "handle")
        .distinct()
    )


def product_stakeholders(
    products: DataFrame, links: DataFrame, stakeholders: DataFrame
) -> DataFrame:
    """Join each known product's links to the company's stakeholders, flagging those with a handle as ``reachable``."""
    product_links = links.join(
        products.select("product_id", "product_name"), "product_id"
    )
    return many_to_many_join(
        product_links,
        stakeholders.select("stakeholder_id", *STAKEHOLDER_KEY, "handle"),
        "company_id",
    ).selectExpr(
        "link_id",
        "stakeholder_id",
        "product_id",
        "product_name",
        *STAKEHOLDER_KEY,
        "handle",
        "coalesce(handle != '', false) AS reachable",
    )


def get_audience_sizes(links: DataFrame, stakeholders: DataFrame) -> DataFrame:
    """Count the distinct handles at each product's linked companies as ``audience``, omitting products with none."""
    return count_reach(
        get_linked_companies(links),
        get_company_handles(stakeholders),
        "product_id",
        "company_id",
        "handle",
        "audience",
    )


def _eligible_roles_expr(roles: Sequence[str]) -> Column:
    def is_eligible(role: Column) -> Column:
        return (
            role.role_name.isin(*roles)
            & (role.role_id != 0)
            & (role.person.user_id != 0)
        )

    return F.filter("startup_roles", is_eligible)
