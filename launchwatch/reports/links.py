"""Checks on the links between products and companies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchwatch.functions.reuse import evaluate_once
from launchwatch.functions.urls import domain_key, extract_origin
from launchwatch.operators.chains import follow_chains
from launchwatch.operators.joins import many_to_many_join, skew_join
from launchwatch.operators.keyed import anti_join
from launchwatch.operators.similarity import fuzzy_join_names
from launchwatch.session import materialize
from launchwatch.steps.lookups import REDIRECT_SERVICE, get_latest_targets
from launchwatch.steps.matching import with_company_details, get_linked_companies


def rematch_misses(
    products: DataFrame, links: DataFrame, companies: DataFrame
) -> DataFrame:
    """Find all companies that share a domain with each product stored as permanently unmatched."""
    unmatched_ids = (
        links.groupBy("product_id")
        .agg(F.expr("count(company_id) AS matches"))
        .filter("matches = 0")
    )
    unmatched = products.join(unmatched_ids, "product_id", "left_semi").select(
        "product_id", evaluate_once(domain_key("product_url")).alias("domain_key")
    )
    company_domains = materialize(
        _company_domains(companies).toDF("company_id", "domain_key")
    )
    candidate_counts = company_domains.groupBy("domain_key").agg(
        F.expr("count(*) AS candidates")
    )
    matches = many_to_many_join(
        skew_join(unmatched, candidate_counts, "domain_key"),
        company_domains,
        "domain_key",
    )
    return matches.select("product_id", "company_id", "domain_key", "candidates")


def stale_links(
    products: DataFrame, links: DataFrame, companies: DataFrame
) -> DataFrame:
    """Return the links that fail validation against the company's current document, with the ``reason``."""
    product_domains = products.select(
        "product_id", domain_key("product_url").alias("product_domain")
    )
    company_domains = _company_domains(companies).withColumn("is_known", F.lit(True))
    reason = """
        CASE WHEN is_known IS NULL THEN 'unknown_company'
             WHEN product_domain IS NULL OR company_domain IS NULL THEN 'no_domain'
             WHEN product_domain != company_domain THEN 'other_domain' END
    """
    return (
        skew_join(
            get_linked_companies(links).join(product_domains, "product_id"),
            company_domains,
            "company_id",
            "left",
        )
        .selectExpr(
            "product_id",
            "company_id",
            "product_domain",
            "company_domain",
            f"{reason} AS reason",
        )
        .filter("reason IS NOT NULL")
    )


def _company_domains(companies: DataFrame) -> DataFrame:
    return with_company_details(companies).select(
        "company_id", domain_key("company_url").alias("company_domain")
    )


def similarly_named_companies(
    products: DataFrame, links: DataFrame, companies: DataFrame, threshold: float = 0.6
) -> DataFrame:
    """Fuzzy-match unmatched products to all companies with a name similarity of at least ``threshold``."""
    unmatched = anti_join(
        products, links.filter("company_id IS NOT NULL"), ["product_id"]
    )
    pairs = fuzzy_join_names(
        unmatched.select("product_id", "product_name"),
        materialize(
            with_company_details(companies).select("company_id", "company_name")
        ),
        "product_name",
        "company_name",
        threshold,
    )
    return pairs.select("product_id", "company_id", "similarity")


def redirect_chains(link_lookups: DataFrame) -> DataFrame:
    """Resolve each requested URL to its final URL and number of ``hops``, or flag it as a redirect loop."""
    redirects = materialize(
        get_latest_targets(link_lookups, REDIRECT_SERVICE).toDF("node", "next")
    )
    terminal_nodes = redirects.filter("coalesce(next, '') = ''").selectExpr(
        "node", "node AS last", "0L AS hops"
    )
    return (
        follow_chains(redirects.filter("next != ''"))
        .unionByName(terminal_nodes)
        .selectExpr(
            "node AS request_url",
            "last IS NULL AS is_loop",
            "int(hops) AS hops",
            "last AS final_url",
        )
        .withColumn("origin", extract_origin("final_url"))
    )
