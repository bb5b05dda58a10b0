"""Jobs that enrich products with company and stakeholder data."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchwatch.rules import DIRECTORY_PREFIX, SOCIAL_HOST, STAKEHOLDER_ROLES
from launchwatch.session import materialize
from launchwatch.sources.answers import (
    COMPANY_DOCUMENTS,
    SEARCH_HITS,
    SLUGS,
    ResponseReader,
)
from launchwatch.sources.ranges import LookupKeys
from launchwatch.sources.store import TableStore, append, supersede, update
from launchwatch.sources.tables import (
    API_RESPONSES,
    COMPANIES,
    COMPANY_ROLES,
    PRODUCT_LINKS,
    PRODUCTS,
    STAKEHOLDER_ATTEMPTS,
    STAKEHOLDERS,
)
from launchwatch.steps import matching, stakeholders

_MATCH_BOOKMARK = "match"


def run_match(store: TableStore, directory_prefix: str = DIRECTORY_PREFIX) -> None:
    """Link each unprocessed product to a company by domain, or record it as unmatched.

    Unmatched products are never retried, so run this after ingest and after the searches and responses have landed.
    Subsequent runs are incremental and only consider products written since the last run. Responses are read from
    the compacted snapshots and any files that landed after them, so older files are never opened.
    """
    products = store.changed_since(_MATCH_BOOKMARK, PRODUCTS)
    needs_full_scan = (
        products is None or store.changed_since(_MATCH_BOOKMARK, PRODUCT_LINKS) is None
    )
    if needs_full_scan:
        products = store.read(PRODUCTS)
        links = store.read(PRODUCT_LINKS)
    else:
        links = store.lookup(PRODUCT_LINKS, LookupKeys(products, "product_id"))
    pending = materialize(
        matching.get_products_pending_match(
            products.select("product_id", "product_url"), links
        )
    )
    if not needs_full_scan and pending.isEmpty():
        return
    searches, slugs, documents = map(
        ResponseReader(store).of, (SEARCH_HITS, SLUGS, COMPANY_DOCUMENTS)
    )
    candidates = matching.company_candidates(
        pending, searches, slugs, documents, directory_prefix, bulk=False
    )
    new_links = matching.build_new_links(
        candidates, store.greatest(PRODUCT_LINKS)["link_id"]
    )
    companies = matching.get_latest_company_documents(
        matching.get_matched_responses(documents, new_links)
    )
    store.commit(
        # Materialize on the table's first write, which reads its changes twice.
        supersede(
            COMPANIES,
            companies if store.has_written(COMPANIES) else materialize(companies),
        ),
        append(PRODUCT_LINKS, new_links.selectExpr(*PRODUCT_LINKS.columns)),
        bookmark=_MATCH_BOOKMARK,
        even_if_empty=True,
    )


def run_stakeholder_backlog(
    store: TableStore,
    observed_before: datetime | None = None,
    roles: Sequence[str] = STAKEHOLDER_ROLES,
    social_host: str = SOCIAL_HOST,
) -> DataFrame:
    """Upsert the stakeholders of each pending company whose role list has landed.

    Attempts are recorded so that each company is processed once. If ``observed_before`` is given, only responses
    observed before it are used. Returns the processed companies with their counts of ``eligible`` people, those
    ``saved`` with a profile, and those ``with_handle``.
    """
    before_cutoff = (
        F.col("observed_at") < observed_before if observed_before else F.lit(True)
    )
    role_lists = store.read(COMPANY_ROLES).filter(before_cutoff)
    responses = store.read(API_RESPONSES).filter(before_cutoff)
    pending = stakeholders.get_companies_pending_stakeholders(
        store.read(COMPANIES), store.read(STAKEHOLDER_ATTEMPTS)
    )
    processed_companies = pending.join(
        role_lists.select("company_id").distinct(), "company_id", "left_semi"
    )

    people = materialize(
        stakeholders.get_company_people(
            pending, role_lists, responses, roles, social_host
        )
    )
    merged = stakeholders.upsert_stakeholders(
        store.read(STAKEHOLDERS), people.filter("doc IS NOT NULL")
    )
    store.commit(
        update(STAKEHOLDERS, merged, "outcome != 'kept'"),
        append(STAKEHOLDER_ATTEMPTS, processed_companies),
    )

    totals = people.groupBy("company_id").agg(
        F.expr("count(*) AS eligible"),
        F.expr("count(doc) AS saved"),
        F.expr("count(handle) AS with_handle"),
    )
    return processed_companies.join(totals, "company_id", "left").fillna(0)
