"""Graph analytics on launches, companies and people."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchwatch.functions.urls import domain_key
from launchwatch.operators.components import connected_components, shared_value_edges
from launchwatch.operators.distances import nearest_source, deduplicate_memberships
from launchwatch.operators.joins import with_match_flag, skew_join
from launchwatch.operators.overlaps import find_cooccurring_pairs
from launchwatch.operators.pagerank import bipartite_pagerank
from launchwatch.session import materialize
from launchwatch.steps.stakeholders import get_latest_eligible_roles, seats


def venture_clusters(products: DataFrame, links: DataFrame) -> DataFrame:
    """Group launches into connected components, linked transitively by shared domains or companies."""
    product_domains = materialize(
        products.select("product_id", domain_key("product_url").alias("domain_key"))
    )
    edges = shared_value_edges(product_domains, "product_id", "domain_key").unionByName(
        shared_value_edges(
            links.join(product_domains, "product_id", "left_semi"),
            "product_id",
            "company_id",
        )
    )
    clusters = connected_components(
        product_domains.selectExpr("product_id AS node"), edges
    )
    return clusters.selectExpr(
        "node AS product_id", "component AS cluster_id", "size AS cluster_size"
    )


def company_networks(company_roles: DataFrame) -> DataFrame:
    """Group companies connected by shared stakeholders, and count each network's companies and people."""
    memberships = materialize(seats(company_roles))
    companies = company_roles.selectExpr("company_id AS node").distinct()
    networks = connected_components(
        companies, shared_value_edges(memberships, "company_id", "user_id")
    ).selectExpr("node AS company_id", "component AS network_id", "size AS companies")
    # All of a person's companies are in the same network, so count the person once under any one of them.
    people_per_company = (
        memberships.groupBy("user_id")
        .agg(F.expr("min(company_id) AS company_id"))
        .groupBy("company_id")
        .count()
    )
    people_per_network = (
        networks.join(people_per_company, "company_id")
        .groupBy("network_id")
        .agg(F.expr("sum(count) AS people"))
    )
    return skew_join(networks, people_per_network, "network_id", "left").selectExpr(
        "company_id", "network_id", "companies", "coalesce(people, 0) AS people"
    )


def co_investor_pairs(company_roles: DataFrame) -> DataFrame:
    """Find investor pairs that share at least two companies, with their portfolio ``overlap`` (Jaccard similarity)."""
    investments = get_latest_eligible_roles(company_roles, ["past_investor"])
    return find_cooccurring_pairs(investments, "user_id", "company_id").selectExpr(
        "a AS user_a",
        "b AS user_b",
        "shared AS shared_companies",
        "shared / (groups_a + groups_b - shared) AS overlap",
    )


def stakeholder_influence(company_roles: DataFrame) -> DataFrame:
    """Compute each person's PageRank in the bipartite graph of people and companies, to within 0.5%."""
    return bipartite_pagerank(seats(company_roles), "user_id", "company_id").toDF(
        "user_id", "companies", "influence"
    )


def introduction_distance(
    company_roles: DataFrame, notifications: DataFrame, links: DataFrame
) -> DataFrame:
    """Find each person's nearest contact and the number of hops to that contact.

    Contacts are the people at companies whose products triggered an alert. People who share a company are one hop
    apart. The search traverses company nodes to avoid generating every pair of people within a company.
    """
    memberships = materialize(seats(company_roles))
    alerted_links = skew_join(
        links, notifications.select("product_id").distinct(), "product_id", "left_semi"
    )
    user_flags = (
        with_match_flag(memberships, alerted_links, "company_id", "is_alerted")
        .groupBy("user_id")
        .agg(
            F.expr("any(is_alerted) AS is_contact"),
            F.expr("count(*) > 1 AS is_connector"),
        )
    )
    memberships = materialize(skew_join(memberships, user_flags, "user_id"))

    company_node = "struct(true AS is_company, company_id AS id)"
    person_node = "struct(false AS is_company, user_id AS id)"
    sources = (
        memberships.filter("is_contact")
        .groupBy(F.expr(f"{company_node} AS node"))
        .agg(F.expr("min(user_id) AS label"))
    )
    connectors = deduplicate_memberships(
        memberships.filter("is_connector AND NOT is_contact"), "user_id", "company_id"
    )
    edges = connectors.selectExpr(
        f"stack(2, {company_node}, {person_node}, {person_node}, {company_node}) AS (node, neighbour)"
    )
    reached_companies = nearest_source(materialize(edges), sources).filter(
        "node.is_company"
    )
    shortest_paths = reached_companies.selectExpr(
        "node.id AS company_id",
        "struct(int(distance DIV 2) + 1 AS hops, label AS contact_id) AS path",
    )
    return (
        memberships.join(shortest_paths, "company_id", "left")
        .groupBy("user_id")
        .agg(
            F.expr(
                "min(if(is_contact, struct(0 AS hops, user_id AS contact_id), path)) AS path"
            )
        )
        .select("user_id", "path.*")
    )
