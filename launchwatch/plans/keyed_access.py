"""Key-based product reads and upserts, with a change log for each batch of polls.

Like any ingest, the first batch also backfills all stored products whose URL is still unresolved. Later batches look
up only the affected products, so a batch of ten costs about the same regardless of table size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchwatch.plans.ingest import (
    commit_products,
    build_count_changes,
    flag_newer_counts,
    select_listings_to_write,
)
from launchwatch.plans.snapshots import compact_responses
from launchwatch.session import materialize, scratch_scope
from launchwatch.sources.ranges import LookupKeys
from launchwatch.sources.store import TableStore, append, replace
from launchwatch.sources.tables import (
    LINK_LOOKUPS,
    PRODUCT_COUNTS,
    PRODUCTS,
    Table,
    keyed_table,
)
from launchwatch.steps.ingest import filter_polls_with_product_id, summarize_polls

# One row per batch and polled product: the changes applied, and the stored values before and after.
CHANGE_LOG = Table(
    "change_log",
    {
        "batch_number": "int",
        "product_id": "bigint",
        "inserted": "boolean",
        "url_marked": "boolean",
        "counts_written": "boolean",
        "previous_votes": "bigint",
        "votes_count": "bigint",
        "product_url": "string",
    },
    ("batch_number", "product_id"),
    sorted_by=PRODUCTS.key,
)
LOGGED_BATCHES = keyed_table("logged_batches", batch_number="bigint")

# Pre-update state of the products in the last applied batch, used to build its change log.
_LAST_BATCH = Table(
    "last_batch",
    {
        "batch_number": "int",
        "product_id": "bigint",
        "was_attempted": "boolean",
        "counts_written": "boolean",
        "previous_votes": "bigint",
    },
    PRODUCTS.key,
)

STATE_TABLES = (CHANGE_LOG, LOGGED_BATCHES, _LAST_BATCH)


def optimize_for_key_lookups(store: TableStore) -> None:
    """Compact and sort products, counts and redirect responses. Other jobs read them as before."""
    store.consolidate([PRODUCTS, PRODUCT_COUNTS])
    compact_responses(store, LINK_LOOKUPS)


def read_products(
    store: TableStore, product_ids: Sequence[int] | DataFrame
) -> DataFrame:
    """Look up products and their counts, if any, by a sequence of ids or a DataFrame with a ``product_id`` column."""
    if not isinstance(product_ids, DataFrame):
        product_ids = store.spark.sql(
            "SELECT explode(CAST(? AS array<bigint>)) AS product_id",
            [list(product_ids)],
        )
    return _read(store, LookupKeys(product_ids, "product_id"))


def apply_batch(store: TableStore, batch_number: int, polls: DataFrame) -> None:
    """Ingest a batch of polls and record the changes to each polled product in ``change_log``.

    Inserts new products, updates counts unless the stored ones come from a later poll, and resolves pending URLs.
    One commit updates the tables, and a second logs the values read back from them. If a run fails between the two,
    the next call completes the log first. A ``batch_number`` that is already logged is skipped.
    """
    with scratch_scope(store.spark):
        _finalize_change_log(store)
        if _is_logged(store, batch_number):
            return
        summary = materialize(summarize_polls(polls))
        keys = LookupKeys(summary, "product_id")
        counts = flag_newer_counts(store, summary, keys)
        before = (
            counts.selectExpr(
                f"{batch_number:d} AS batch_number", "product_id", "is_newer"
            )
            .join(store.lookup(PRODUCTS, keys), "product_id", "left")
            .join(store.lookup(PRODUCT_COUNTS, keys), "product_id", "left")
            .select(
                "batch_number", "product_id", "url_attempted", "is_newer", "votes_count"
            )
        )
        last_batch = replace(_LAST_BATCH, before.toDF(*_LAST_BATCH.columns))
        commit_products(
            store,
            select_listings_to_write(store, summary, keys),
            *build_count_changes(counts),
            last_batch,
        )
        _finalize_change_log(store)


def split_bulk_and_incremental(polls: DataFrame, size: int = 10) -> list[DataFrame]:
    """Split polls into a bulk load and two small batches: the newest ``size`` products, then the last deliveries."""
    polls = filter_polls_with_product_id(polls)
    last_seqs = polls.select("seq").distinct().orderBy(F.desc("seq")).take(size)
    is_last = F.col("seq").isin([row.seq for row in last_seqs])
    first_seen = (
        polls.filter(~is_last)
        .groupBy("product_id")
        .agg(F.min("seq").alias("first_seq"))
    )
    is_newest = F.col("product_id").isin(
        [row.product_id for row in first_seen.orderBy(F.desc("first_seq")).take(size)]
    )
    return [
        polls.filter(~is_last & ~is_newest),
        polls.filter(~is_last & is_newest),
        polls.filter(is_last),
    ]


def _read(store: TableStore, keys: LookupKeys) -> DataFrame:
    return store.lookup(PRODUCTS, keys).join(
        store.lookup(PRODUCT_COUNTS, keys), "product_id", "left"
    )


def _is_logged(store: TableStore, batch_number: int) -> bool:
    return (
        not store.read(LOGGED_BATCHES)
        .filter(f"batch_number = {batch_number:d}")
        .isEmpty()
    )


def _finalize_change_log(store: TableStore) -> None:
    before = store.read(_LAST_BATCH)
    last_batch = before.first()
    if last_batch is None or _is_logged(store, last_batch.batch_number):
        return
    change_log = before.join(
        _read(store, LookupKeys(before, "product_id")), "product_id"
    ).selectExpr(
        "*",
        "was_attempted IS NULL AS inserted",
        "url_attempted AND was_attempted IS NOT TRUE AS url_marked",
    )
    store.commit(
        append(CHANGE_LOG, change_log.selectExpr(*CHANGE_LOG.columns)),
        append(
            LOGGED_BATCHES,
            store.spark.sql(f"SELECT {last_batch.batch_number}L AS batch_number"),
        ),
    )
