"""Match products to companies in the directory by website domain."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchwatch.functions.documents import parse_json_object
from launchwatch.functions.reuse import evaluate_once
from launchwatch.functions.urls import (
    extract_domain,
    extract_directory_slug,
    domain_key,
    is_top_level,
)
from launchwatch.operators.joins import filter_by_keys, as_lookup, left_join_lookups
from launchwatch.operators.keyed import (
    OBSERVATION_ORDER,
    anti_join,
    latest_per_key,
    upsert,
)
from launchwatch.operators.numbering import number_rows
from launchwatch.rules import DIRECTORY_PREFIX
from launchwatch.session import materialize
from launchwatch.sources.ranges import LookupKeys, Lookup
from launchwatch.sources.responses import usable_documents
from launchwatch.sources.tables import COMPANIES

_MATCH_OUTCOME_SQL = """
    CASE WHEN search_text IS NULL THEN 'no_url'
         WHEN valid_hits IS NULL THEN 'no_search'
         WHEN slug IS NULL THEN 'no_hit'
         WHEN company_request IS NULL THEN 'no_slug'
         WHEN company_id IS NULL THEN 'no_company'
         WHEN company_domain IS NULL THEN 'no_domain'
         WHEN company_domain != product_domain THEN 'other_domain'
         ELSE 'match' END
"""


def get_products_pending_match(products: DataFrame, links: DataFrame) -> DataFrame:
    """Return products with no match attempt yet. A link with no company records a failed match and is not retried."""
    return anti_join(products, links, ["product_id"])


def get_linked_companies(links: DataFrame) -> DataFrame:
    """Return the distinct non-null (``product_id``, ``company_id``) pairs in ``links``."""
    pairs = links.select("product_id", "company_id")
    return pairs.filter("product_id IS NOT NULL AND company_id IS NOT NULL").distinct()


def rank_search_hits(searches: DataFrame, prefix: str = DIRECTORY_PREFIX) -> DataFrame:
    """Explode each search's latest response into hits, each with its 1-based ``hit_rank``, ``link`` and ``slug``."""
    return (
        latest_per_key(searches, ["search_text"], ["hits"])
        .selectExpr("search_text", "posexplode(hits.link) AS (position, link)")
        .select(
            "search_text",
            F.expr("position + 1 AS hit_rank"),
            "link",
            extract_directory_slug("link", prefix).alias("slug"),
        )
    )


def get_first_valid_hits(
    searches: DataFrame, prefix: str = DIRECTORY_PREFIX
) -> DataFrame:
    """Return the ``slug`` and ``hit_rank`` of each search's first top-level page, and the count of ``valid_hits``."""
    slugs = F.transform("hits.link", lambda link: extract_directory_slug(link, prefix))
    return (
        latest_per_key(searches, ["search_text"], ["hits"])
        .select("search_text", slugs.alias("slugs"))
        .withColumn("valid", F.filter("slugs", is_top_level))
        .selectExpr(
            "search_text",
            "get(valid, 0) AS slug",
            "int(array_position(slugs, get(valid, 0))) AS hit_rank",
            "coalesce(array_size(valid), 0) AS valid_hits",
        )
    )


def company_candidates(
    products: DataFrame,
    search_lookup: Lookup,
    slug_lookup: Lookup,
    company_lookup: Lookup,
    prefix: str = DIRECTORY_PREFIX,
    bulk: bool = True,
) -> DataFrame:
    """Resolve each product's URL to a search hit, a slug and a company, then compare the two domains.

    ``outcome`` is 'match' or names the step that failed; no second hit is tried. ``company_request`` and
    ``company_seq`` reference the company's document, which is too large to include in every product row.
    Each step reads and parses only the responses for keys produced by the previous step. With ``bulk``, this is
    a single query plan. Otherwise each step is materialized so that a small key set can be pushed down to the next scan.
    """
    prepare_lookup = as_lookup if bulk else lambda df: as_lookup(materialize(df))
    candidates = products.selectExpr(
        "product_id", "nullif(product_url, '') AS search_text"
    )
    hits = prepare_lookup(
        get_first_valid_hits(
            search_lookup(LookupKeys(candidates, "search_text", bulk)), prefix
        )
    )

    slugs = usable_documents(slug_lookup(LookupKeys(hits, "slug", bulk)), "slug")
    slugs = latest_per_key(slugs, ["request_key"], ["doc_id"])
    slugs = prepare_lookup(
        slugs.selectExpr("request_key AS slug", "string(doc_id) AS company_request")
    )

    companies = usable_documents(
        company_lookup(LookupKeys(slugs, "company_request", bulk)), "company"
    )
    companies = (
        latest_per_key(companies, ["request_key"], ["seq", "doc_id", "doc_url"])
        .toDF("company_request", "company_seq", "company_id", "company_url")
        .withColumn("company_domain", domain_key("company_url"))
    )
    company_columns = (
        "slug",
        "company_id",
        "company_url",
        "company_domain",
        "company_request",
        "company_seq",
    )
    candidates = left_join_lookups(
        candidates, hits, slugs, as_lookup(companies)
    ).withColumn("product_domain", extract_domain("search_text"))
    return candidates.selectExpr(
        "product_id", *company_columns, f"{_MATCH_OUTCOME_SQL} AS outcome"
    )


def build_new_links(candidates: DataFrame, last_link_id: int | None) -> DataFrame:
    """Build one link per candidate with the next serial id. Company columns are null for unmatched products."""
    company_exprs = (
        f"if(outcome = 'match', company_{suffix}, NULL) AS company_{suffix}"
        for suffix in ("id", "request", "seq")
    )
    return number_rows(
        candidates.selectExpr("product_id", *company_exprs),
        ["product_id"],
        "link_id",
        after=last_link_id,
    )


def get_matched_responses(company_lookup: Lookup, links: DataFrame) -> DataFrame:
    """Return the company responses that the given new links were matched against."""
    return filter_by_keys(
        company_lookup(LookupKeys(links, "company_request")),
        "seq",
        links,
        "company_seq",
    )


def get_latest_company_documents(responses: DataFrame) -> DataFrame:
    """Return the latest usable ``doc`` for each ``company_id`` in ``responses``."""
    documents = usable_documents(responses, "company").selectExpr(
        "doc_id AS company_id", "doc", *OBSERVATION_ORDER
    )
    return latest_per_key(documents, COMPANIES.key, ["doc"])


def upsert_companies(companies: DataFrame, responses: DataFrame) -> DataFrame:
    """Upsert each company's latest usable document and return the updated table with ``outcome``."""
    return upsert(
        companies, get_latest_company_documents(responses), COMPANIES.key
    ).drop("previous")


def with_company_details(companies: DataFrame) -> DataFrame:
    """Add ``company_name``, ``company_url`` and ``pitch``, parsed from each company's JSON document."""
    parsed_doc = parse_json_object(
        "doc", "name string, company_url string, pitch string"
    )
    return companies.select("*", evaluate_once(parsed_doc).alias("decoded")).selectExpr(
        *companies.columns,
        "decoded.name AS company_name",
        "decoded.company_url",
        "decoded.pitch",
    )
