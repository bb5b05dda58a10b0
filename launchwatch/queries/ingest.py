"""Feed ingestion jobs, plus a standalone query for each ingestion step."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from launchwatch.functions.days import get_feed_date
from launchwatch.functions.urls import domain_key, extract_origin
from launchwatch.operators import keyed
from launchwatch.operators.joins import skew_join
from launchwatch.plans import keyed_access
from launchwatch.plans.ingest import (
    INGEST_LOG,
    run_backfill,
    run_daily_ingest,
    run_ingest,
    run_url_resolution,
)
from launchwatch.queries.base import (
    DEFAULT_AS_OF,
    read,
    create_scratch_store,
    with_is_new,
)
from launchwatch.reports.health import archive_overview
from launchwatch.rules import FEED_TIME_ZONE
from launchwatch.session import materialize, create_scratch_folder
from launchwatch.sources.feed_files import land_feed_pages
from launchwatch.sources.poll_archive import archive_polls, read_archive
from launchwatch.sources.responses import feed_posts
from launchwatch.sources.store import replace
from launchwatch.sources.tables import (
    API_RESPONSES,
    COUNT_SOURCES,
    COUNT_TYPES,
    LINK_LOOKUPS,
    LISTING_TYPES,
    POST_POLLS,
    PRODUCT_COUNTS,
    PRODUCTS,
)
from launchwatch.steps import ingest
from launchwatch.steps.lookups import (
    REDIRECT_SERVICE,
    get_latest_targets,
    get_redirect_origins,
)

_SITE_COLUMNS = ("redirect_url", "product_url", "url_attempted")


def ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed polls and return every product with its URL and counts."""
    store = create_scratch_store(spark, data_dir)
    existing_products = store.read(PRODUCTS)
    run_ingest(store)
    return (
        with_is_new(store.read(PRODUCTS), existing_products, "product_id")
        .join(store.read(PRODUCT_COUNTS), "product_id", "left")
        .select(
            "product_id",
            "is_new",
            "product_name",
            "created_at",
            *_SITE_COLUMNS,
            *COUNT_TYPES,
        )
    )


def keyed_access_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the polls by key, as a bulk load followed by two batches of ten, and return the change log."""
    store = create_scratch_store(
        spark, data_dir, ignore=[COUNT_SOURCES, *keyed_access.STATE_TABLES]
    )
    keyed_access.optimize_for_key_lookups(store)
    for batch_number, polls in enumerate(
        keyed_access.split_bulk_and_incremental(store.read(POST_POLLS)), 1
    ):
        keyed_access.apply_batch(store, batch_number, polls)
    return store.read(keyed_access.CHANGE_LOG)


def feed_backfill_job(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Land the archived feed pages as JSON files, backfill from them and return the backfilled products."""
    store = create_scratch_store(spark, data_dir)
    feed_dir = create_scratch_folder(spark, "feed")
    existing_products = store.read(PRODUCTS)
    land_feed_pages(store.read(API_RESPONSES), feed_dir)
    backfilled = run_backfill(store, feed_dir, as_of)
    return (
        with_is_new(
            store.read(PRODUCTS).join(backfilled, "product_id"),
            existing_products,
            "product_id",
        )
        .join(store.read(PRODUCT_COUNTS), "product_id")
        .select(
            "product_id",
            "is_new",
            "product_name",
            "created_at",
            "launch_day",
            *_SITE_COLUMNS,
            *COUNT_TYPES,
        )
    )


def daily_ingest_resume(
    spark: SparkSession, data_dir: str, stop_after_days: int = 7
) -> DataFrame:
    """Stop the daily ingest after ``stop_after_days`` days, resume it and return the ingest log."""
    store = create_scratch_store(spark, data_dir)
    run_daily_ingest(store, max_days=stop_after_days)
    run_daily_ingest(store)
    return store.read(INGEST_LOG)


def feed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw feed pages into one typed row per post."""
    return feed_posts(*read(spark, data_dir, API_RESPONSES)).select(
        "seq",
        "post_index",
        "observed_at",
        "feed_day",
        "product_id",
        "product_name",
        "tagline",
        "created_at",
        "launch_day",
        "redirect_url",
        "poster",
        "poster_id",
        *COUNT_TYPES,
    )


def poll_archive(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Archive the polls and summarize each feed day's partition."""
    archive_dir = create_scratch_folder(spark, "archive")
    archive_polls(*read(spark, data_dir, POST_POLLS), archive_dir)
    return archive_overview(
        read_archive(spark, archive_dir), get_feed_date(as_of, FEED_TIME_ZONE)
    )


def project_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a product table row from each product's first poll."""
    summary = ingest.summarize_polls(*read(spark, data_dir, POST_POLLS))
    return ingest.to_product_rows(summary).select(
        "product_id", *LISTING_TYPES, "product_url"
    )


def insert_new_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new products and return the product table. Changes to existing products are ignored."""
    store = create_scratch_store(spark, data_dir)
    existing_products = store.read(PRODUCTS)
    summary = ingest.summarize_polls(store.read(POST_POLLS))
    store.commit(
        replace(
            PRODUCTS,
            ingest.insert_new_products(existing_products, summary).drop("is_new"),
        )
    )
    return with_is_new(store.read(PRODUCTS), existing_products, "product_id")


def upsert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest polled counts and return the merged table, including what changed for each product."""
    store = create_scratch_store(spark, data_dir)
    summary = ingest.summarize_polls(store.read(POST_POLLS))
    merged = materialize(ingest.upsert_counts(store.read(PRODUCT_COUNTS), summary))
    store.commit(replace(PRODUCT_COUNTS, merged.select(*PRODUCT_COUNTS.columns)))
    return merged


def url_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each redirect's latest target URL with its origin and the domain key used for matching."""
    targets = get_latest_targets(*read(spark, data_dir, LINK_LOOKUPS), REDIRECT_SERVICE)
    return targets.withColumns(
        {"origin": extract_origin("target_url"), "domain_key": domain_key("target_url")}
    )


def urls_already_attempted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the polled products that can skip URL resolution because it was already attempted."""
    polls, products = read(spark, data_dir, POST_POLLS, PRODUCTS)
    return ingest.filter_url_attempted(
        materialize(polls.select("product_id").distinct()), products
    )


def products_pending_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored products pending URL resolution, with their redirect URLs."""
    return ingest.get_products_pending_url(*read(spark, data_dir, PRODUCTS)).select(
        "product_id", "redirect_url"
    )


def resolve_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve one redirect hop for each pending product whose lookup response has landed."""
    products, link_lookups = read(spark, data_dir, PRODUCTS, LINK_LOOKUPS)
    pending = ingest.get_products_pending_url(products).drop("product_url")
    resolved = skew_join(pending, get_redirect_origins(link_lookups), "redirect_url")
    return resolved.select("product_id", "redirect_url", "product_url")


def update_product_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the resolved redirects and return every stored product's URL, marked 'updated' or 'kept'."""
    [products] = read(spark, data_dir, PRODUCTS)
    resolved = resolve_redirects(spark, data_dir).drop("redirect_url")
    return keyed.update_matched(
        products.select(*resolved.columns), resolved, PRODUCTS.key
    )


def mark_attempted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger of completed URL lookups after applying the resolved redirects."""
    [products] = read(spark, data_dir, PRODUCTS)
    attempted_ids = products.filter("url_attempted").select("product_id")
    return keyed.mark_attempted(attempted_ids, resolve_redirects(spark, data_dir))


def resolve_pending_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run URL resolution for the pending products and return their previous and current URLs."""
    store = create_scratch_store(spark, data_dir)
    pending = ingest.get_products_pending_url(store.read(PRODUCTS)).select(
        "product_id", F.col("product_url").alias("previous_url")
    )
    run_url_resolution(store)
    return pending.join(store.read(PRODUCTS), "product_id").select(
        *pending.columns, "product_url", "url_attempted"
    )
