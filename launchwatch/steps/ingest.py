"""Ingest feed polls into the product and count tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchwatch.operators.keyed import (
    OBSERVATION_ORDER,
    earliest_struct,
    insert_if_absent,
    latest_struct,
    update_matched,
    upsert,
)
from launchwatch.sources.tables import (
    COUNT_TYPES,
    LISTING_TYPES,
    PRODUCT_COUNTS,
    PRODUCTS,
)
from launchwatch.steps.lookups import get_redirect_origins


def filter_polls_with_product_id(polls: DataFrame) -> DataFrame:
    """Return polls with a non-null ``product_id``."""
    return polls.filter("product_id IS NOT NULL")


def filter_polls_with_votes(polls: DataFrame) -> DataFrame:
    """Return polls with a non-null ``product_id`` and ``votes_count``."""
    return polls.filter("product_id IS NOT NULL AND votes_count IS NOT NULL")


def poll_summary_aggregates(order: Sequence[str] = OBSERVATION_ORDER) -> list[Column]:
    """Build aggregates for the earliest ``listing``, the latest ``counts``, and the first and last polls' sort keys."""
    return [
        earliest_struct(LISTING_TYPES, order).alias("listing"),
        latest_struct(COUNT_TYPES, order).alias("counts"),
        F.min(F.struct(*OBSERVATION_ORDER)).alias("first_poll"),
        F.max(F.struct(*OBSERVATION_ORDER)).alias("last_poll"),
    ]


def summarize_polls(polls: DataFrame) -> DataFrame:
    """Aggregate polls into one summary row per product, with everything the product and count tables need."""
    return (
        filter_polls_with_product_id(polls)
        .groupBy("product_id")
        .agg(*poll_summary_aggregates())
    )


def with_is_newer(summary: DataFrame, count_sources: DataFrame) -> DataFrame:
    """Add ``is_newer``: whether a product's last poll is later than the source poll of its stored counts."""
    sources = count_sources.select(
        "product_id", F.struct(*OBSERVATION_ORDER).alias("source")
    )
    joined = summary.join(sources, "product_id", "left")
    return joined.selectExpr(
        *summary.columns, "coalesce(last_poll > source, true) AS is_newer"
    )


def to_product_rows(summary: DataFrame) -> DataFrame:
    """Convert poll summaries to product table rows with an unresolved ``product_url``."""
    return summary.selectExpr(
        "product_id",
        "listing.*",
        "string(NULL) AS product_url",
        "false AS url_attempted",
    )


def get_listings_to_upsert(
    summary: DataFrame, products: DataFrame, provisional: DataFrame
) -> DataFrame:
    """Return the summaries whose listing needs upserting, with any existing URL fields in the ``site`` struct.

    This covers new products and products whose stored listing is ``provisional`` and came from a later poll.
    """
    existing_sites = products.selectExpr(
        "product_id", "struct(redirect_url, product_url, url_attempted) AS site"
    )
    listing_sources = provisional.select(
        "product_id", F.struct(*OBSERVATION_ORDER).alias("listed_from")
    )
    joined = summary.join(existing_sites, "product_id", "left").join(
        listing_sources, "product_id", "left"
    )
    return joined.filter("site IS NULL OR first_poll < listed_from").drop("listed_from")


def to_upserted_product_rows(listings: DataFrame) -> DataFrame:
    """Convert ``get_listings_to_upsert`` output to product rows. A changed ``redirect_url`` resets URL resolution."""
    listings = listings.withColumn(
        "site", F.expr("if(site.redirect_url <=> listing.redirect_url, site, NULL)")
    )
    site_exprs = "site.product_url", "site.url_attempted IS TRUE AS url_attempted"
    return listings.selectExpr("product_id", "listing.*", *site_exprs)


def to_count_rows(summary: DataFrame) -> DataFrame:
    """Convert poll summaries to count table rows."""
    return summary.select("product_id", "counts.*")


def insert_new_products(products: DataFrame, summary: DataFrame) -> DataFrame:
    """Return the product table with new products inserted and flagged ``is_new``. Edits to existing ones are ignored."""
    return insert_if_absent(products, to_product_rows(summary), PRODUCTS.key)


def upsert_counts(counts: DataFrame, summary: DataFrame) -> DataFrame:
    """Upsert polled counts, adding ``previous_votes`` and ``outcome``. Even lower or null counts overwrite stored ones."""
    unchanged_sql = "previous.votes_count <=> votes_count AND previous.comments_count <=> comments_count"
    return upsert(counts, to_count_rows(summary), PRODUCT_COUNTS.key).selectExpr(
        "product_id",
        *COUNT_TYPES,
        "previous.votes_count AS previous_votes",
        f"CASE WHEN outcome != 'updated' THEN outcome WHEN {unchanged_sql} THEN 'unchanged' ELSE 'changed' END AS outcome",
    )


def get_products_pending_url(products: DataFrame) -> DataFrame:
    """Return products for which URL resolution has not been attempted."""
    return products.filter("NOT url_attempted")


def filter_url_attempted(batch: DataFrame, products: DataFrame) -> DataFrame:
    """Filter ``batch`` to products for which URL resolution has been attempted."""
    return batch.join(products.filter("url_attempted"), "product_id", "left_semi")


def resolve_urls(products: DataFrame, link_lookups: DataFrame) -> DataFrame:
    """Resolve pending URLs by following one redirect, and return all products with ``outcome`` 'updated' or 'kept'.

    ``product_url`` and ``url_attempted`` are updated in the same row, so the flag is never set ahead of the URL.
    A response with no host still counts as an attempt; a product with no response stays pending.
    """
    url_updates = get_redirect_origins(link_lookups).withColumn(
        "url_attempted", F.lit(True)
    )
    resolved = update_matched(
        get_products_pending_url(products), url_updates, ["redirect_url"]
    )
    return (
        products.filter("url_attempted")
        .withColumn("outcome", F.lit("kept"))
        .unionByName(resolved)
    )
