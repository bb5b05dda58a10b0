"""The product-to-company matching job, a standalone query for each step, and link quality checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from launchwatch.functions.urls import extract_domain, domain_key, is_top_level
from launchwatch.operators import numbering
from launchwatch.plans.enrich import run_match
from launchwatch.queries.base import read, create_scratch_store, with_is_new
from launchwatch.reports import links as link_reports
from launchwatch.session import materialize
from launchwatch.sources.answers import (
    COMPANY_DOCUMENTS,
    SEARCH_HITS,
    SLUGS,
    ResponseReader,
)
from launchwatch.sources.responses import DIRECTORY_ENDPOINTS, latest_documents
from launchwatch.sources.store import TableStore, replace
from launchwatch.sources.tables import (
    API_RESPONSES,
    COMPANIES,
    LINK_LOOKUPS,
    PRODUCT_LINKS,
    PRODUCTS,
    SEARCHES,
)
from launchwatch.steps import matching


def match_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each pending product to a company or record it as unmatched, then return all links."""
    store = create_scratch_store(spark, data_dir)
    existing_links = store.read(PRODUCT_LINKS)
    run_match(store)
    return with_is_new(store.read(PRODUCT_LINKS), existing_links, "link_id")


def response_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid slug, company or profile document for each directory request."""
    return latest_documents(
        *read(spark, data_dir, API_RESPONSES), *DIRECTORY_ENDPOINTS
    ).drop("observed_at")


def products_pending_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products pending company matching, with the URL to search for."""
    return matching.get_products_pending_match(
        *read(spark, data_dir, PRODUCTS, PRODUCT_LINKS)
    ).select("product_id", "product_url")


def directory_slugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every hit in each search's latest response, with its rank and slug."""
    return matching.rank_search_hits(*read(spark, data_dir, SEARCHES))


def top_level_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the search hits that point to a top-level company page in the directory."""
    return directory_slugs(spark, data_dir).filter(is_top_level(F.col("slug")))


def first_valid_hit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-ranked company page for each search."""
    return matching.get_first_valid_hits(*read(spark, data_dir, SEARCHES))


def domain_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the domain key used to match each stored product and company."""
    products, companies = read(spark, data_dir, PRODUCTS, COMPANIES)
    product_domains = products.select(
        F.lit("product"), "product_id", "product_url", extract_domain("product_url")
    )
    company_domains = matching.with_company_details(companies).select(
        F.lit("company"), "company_id", "company_url", domain_key("company_url")
    )
    return product_domains.union(company_domains).toDF(
        "side", "item_id", "url", "domain_key"
    )


def company_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pending product's candidate company from the directory and the step, if any, where matching fails."""
    return _get_company_candidates(spark, data_dir).select(
        "product_id", "slug", "company_id", "company_url", "outcome"
    )


def domain_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending products whose domain matches their candidate company's domain."""
    matches = _get_company_candidates(spark, data_dir).filter("outcome = 'match'")
    return matches.selectExpr(
        "product_id", "company_id", "company_domain AS domain_key"
    )


def assign_serial_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequential link ID that each pending product will be assigned."""
    products, links = read(spark, data_dir, PRODUCTS, PRODUCT_LINKS)
    pending = matching.get_products_pending_match(products.select("product_id"), links)
    return numbering.assign_serial_ids(pending, links, "link_id", ["product_id"])


def append_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links that the next match run will append, with a null company for unmatched products."""
    max_link_id = TableStore(spark, data_dir).greatest(PRODUCT_LINKS)["link_id"]
    return matching.build_new_links(
        _get_company_candidates(spark, data_dir), max_link_id
    ).select(*PRODUCT_LINKS.columns)


def upsert_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all landed company documents and return the merged company table."""
    store = create_scratch_store(spark, data_dir)
    merged = materialize(
        matching.upsert_companies(store.read(COMPANIES), store.read(API_RESPONSES))
    )
    store.commit(replace(COMPANIES, merged.drop("outcome")))
    return matching.with_company_details(merged).select(
        "company_id", "doc", "company_name", "company_url", "outcome"
    )


def rematch_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find known companies that share a domain with a product recorded as permanently unmatched."""
    return link_reports.rematch_misses(*_read_matching_tables(spark, data_dir))


def stale_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored links that no longer match the company's current document."""
    return link_reports.stale_links(*_read_matching_tables(spark, data_dir))


def fuzzy_company_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find similarly named companies for products with no domain match."""
    return link_reports.similarly_named_companies(
        *_read_matching_tables(spark, data_dir)
    )


def redirect_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each link to its final URL by following all click-tracker redirects."""
    return link_reports.redirect_chains(*read(spark, data_dir, LINK_LOOKUPS))


def _get_company_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    responses = map(
        ResponseReader(TableStore(spark, data_dir)).of,
        (SEARCH_HITS, SLUGS, COMPANY_DOCUMENTS),
    )
    return matching.company_candidates(
        products_pending_company(spark, data_dir), *responses
    )


def _read_matching_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read products, links and companies, with the latest company documents merged in."""
    products, links, companies, responses = read(
        spark, data_dir, PRODUCTS, PRODUCT_LINKS, COMPANIES, API_RESPONSES
    )
    return products, links, matching.upsert_companies(companies, responses)
