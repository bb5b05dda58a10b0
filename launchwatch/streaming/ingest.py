"""Streaming ingestion of polls."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from launchwatch.operators.joins import skew_join
from launchwatch.operators.keyed import earliest_per_key
from launchwatch.plans.ingest import (
    build_count_changes,
    flag_newer_counts,
    select_listings_to_write,
)
from launchwatch.plans.snapshots import compact_responses
from launchwatch.session import materialize, scratch_scope
from launchwatch.sources.answers import REDIRECTS, ResponseReader
from launchwatch.sources.ranges import LookupKeys
from launchwatch.sources.store import TableStore, append, supersede
from launchwatch.sources.tables import (
    COUNT_SOURCES,
    LINK_LOOKUPS,
    PRODUCTS,
    keyed_table,
)
from launchwatch.steps.ingest import (
    to_upserted_product_rows,
    filter_polls_with_product_id,
    summarize_polls,
)
from launchwatch.steps.lookups import get_redirect_origins
from launchwatch.streaming.runner import start_stream

# Products inserted by the stream, with their source poll. Only these may be corrected by an earlier poll.
STREAMED_PRODUCTS = keyed_table("streamed_products", **COUNT_SOURCES.types)

FIRST_SEEN = keyed_table(
    "first_seen",
    product_id="bigint",
    is_stored="boolean",
    redirect_url="string",
    answered="boolean",
    product_url="string",
)


def start_ingest(
    store: TableStore, polls: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert polls into the product and count tables, with the same result as a single batch ingest.

    A late poll with an earlier event time corrects a streamed product's listing. Its URL stays resolved unless the
    link changes. The first batch writes the tables sorted by product; later ones read and write only their products.
    """

    def upsert_products(summary: DataFrame) -> None:
        product_ids = LookupKeys(summary, "product_id")
        listings = materialize(
            select_listings_to_write(
                store, summary, product_ids, provisional=STREAMED_PRODUCTS
            )
        )
        store.commit(
            supersede(PRODUCTS, to_upserted_product_rows(listings)),
            supersede(STREAMED_PRODUCTS, listings.select("product_id", "first_poll.*")),
            *build_count_changes(flag_newer_counts(store, summary, product_ids)),
        )

    return start_stream(
        store, "ingest", polls, upsert_products, every, condense=summarize_polls
    )


def start_first_seen(
    store: TableStore, polls: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append each product with an unresolved URL to ``first_seen`` once, along with its redirect target.

    Products are deduplicated against the table itself. A streaming ``dropDuplicates`` would also work, but it
    shuffles every poll of a pinned product (a hot key) to the same task. Existing redirect responses are compacted at
    startup. A batch then looks up its links in that sorted snapshot, and filters the scan of later files by them.
    """
    with scratch_scope(store.spark):
        compact_responses(store, LINK_LOOKUPS)

    def get_first_polls(batch: DataFrame) -> DataFrame:
        return earliest_per_key(batch, PRODUCTS.key, ["redirect_url"], order=["seq"])

    def append_unseen_products(batch: DataFrame) -> None:
        product_ids = LookupKeys(batch, "product_id")
        seen, stored = (
            store.lookup(table, product_ids) for table in (FIRST_SEEN, PRODUCTS)
        )
        unseen = materialize(
            batch.join(seen, "product_id", "left_anti")
            .join(stored.select("product_id", "url_attempted"), "product_id", "left")
            .filter("url_attempted IS NOT TRUE")
        )
        responses = ResponseReader(store).of(REDIRECTS)(
            LookupKeys(unseen, "redirect_url")
        )
        redirect_origins = get_redirect_origins(responses).selectExpr(
            "*", "true AS answered"
        )
        resolved = skew_join(
            unseen, redirect_origins, "redirect_url", "left"
        ).selectExpr(
            "product_id",
            "url_attempted IS NOT NULL AS is_stored",
            "redirect_url",
            "answered IS NOT NULL AS answered",
            "product_url",
        )
        store.commit(append(FIRST_SEEN, resolved))

    product_polls = filter_polls_with_product_id(polls).select(
        "product_id", "seq", "redirect_url"
    )
    return start_stream(
        store,
        "first_seen",
        product_polls,
        append_unseen_products,
        every,
        condense=get_first_polls,
    )
