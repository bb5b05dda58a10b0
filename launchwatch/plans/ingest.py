"""Launch feed ingestion jobs: incremental loads from polls, backfills from raw files, and daily loads."""

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from launchwatch.functions.days import get_feed_date
from launchwatch.operators.joins import prefilter_by_keys
from launchwatch.operators.keyed import OBSERVATION_ORDER, anti_join
from launchwatch.rules import FEED_TIME_ZONE
from launchwatch.session import materialize, scratch_scope
from launchwatch.sources.answers import REDIRECTS, ResponseReader
from launchwatch.sources.backlog import (
    BatchLimits,
    FileGroup,
    iter_file_groups,
    file_ledger_table,
    read_files,
    find_unprocessed_files,
)
from launchwatch.sources.feed_files import read_feed_pages
from launchwatch.sources.ranges import LookupKeys
from launchwatch.sources.responses import explode_posts
from launchwatch.sources.store import (
    Change,
    TableStore,
    append,
    replace,
    supersede,
    update,
)
from launchwatch.sources.tables import (
    COUNT_SOURCES,
    LINK_LOOKUPS,
    LISTING_TYPES,
    POST_POLLS,
    PRODUCT_COUNTS,
    PRODUCTS,
    Table,
    keyed_table,
)
from launchwatch.steps import ingest

APPLIED_FILES = file_ledger_table("applied_files")
# Products inserted by an unfinished backlog, with their source poll. A later file group may contain an earlier poll.
PROVISIONAL_LISTINGS = keyed_table("provisional_listings", **COUNT_SOURCES.types)
# Redirect URLs with no response at their product's last resolution attempt, and the lookup files available by then.
PENDING_REDIRECTS = Table(
    "awaited_redirects",
    {"redirect_url": "string", "product_id": "bigint"},
    ("redirect_url", "product_id"),
    sorted_by=("redirect_url",),
)
PROCESSED_LOOKUP_FILES = file_ledger_table("consulted_files")
_SITES_BOOKMARK = "sites"

REJECTED_POLLS = keyed_table("rejected_polls", **POST_POLLS.types)
REJECTED_POSTS = Table(
    "rejected_posts",
    {
        "feed_day": "date",
        "seq": "bigint",
        "post_index": "int",
        "reason": "string",
        "text": "string",
    },
    ("seq", "post_index"),
)
_REJECTION_REASON = """
    CASE WHEN broken_line IS NOT NULL THEN 'broken_line' WHEN post_index IS NULL THEN 'broken_body' ELSE 'no_id' END
"""

INGEST_LOG = Table(
    "ingest_log",
    {
        "feed_day": "date",
        "polls": "bigint",
        "rejected": "bigint",
        "products_seen": "bigint",
        "products_inserted": "bigint",
        "counts_written": "bigint",
    },
    ("feed_day",),
)
# Poll files whose rows are all counted in the ingest log.
LOGGED_FILES = file_ledger_table("logged_files")


def run_ingest(store: TableStore, admission: BatchLimits = BatchLimits()) -> None:
    """Ingest unprocessed poll files and resolve each product's URL once.

    Late-arriving polls are always accepted but never overwrite newer counts. Polls without a product id go to
    ``rejected_polls``. A backlog is committed one file group at a time, so an interruption loses at most one group's
    work. The result does not depend on how files are grouped: listings inserted by the backlog remain provisional
    until its last group, so an earlier poll can still correct them.
    """
    for group in iter_file_groups(store, POST_POLLS, APPLIED_FILES, admission):
        with scratch_scope(store.spark):
            _ingest_file_group(store, group)


def _ingest_file_group(store: TableStore, group: FileGroup) -> None:
    # Aggregate on the narrow columns, and fetch the text columns only for polls that become listings.
    polls = group.rows
    summary = materialize(ingest.summarize_polls(polls).drop("listing"))
    ids = LookupKeys(summary, "product_id")
    to_upsert = select_listings_to_write(store, summary, ids, PROVISIONAL_LISTINGS)
    first_polls = materialize(
        to_upsert.selectExpr("product_id", "first_poll.seq", "site")
    )
    listing_details = prefilter_by_keys(polls, "seq", first_polls).select(
        "seq", F.struct(*LISTING_TYPES).alias("listing")
    )
    listings = listing_details.join(first_polls, "seq").distinct()

    polls_without_id = polls.filter("product_id IS NULL")
    rejected = anti_join(
        polls_without_id.distinct(),
        store.lookup(REJECTED_POLLS, LookupKeys(polls_without_id, "seq")),
        POST_POLLS.key,
    )
    changes = [
        *build_count_changes(flag_newer_counts(store, summary, ids)),
        append(REJECTED_POLLS, rejected),
        append(APPLIED_FILES, group.entries),
    ]
    if not group.is_last:
        changes.append(
            supersede(
                PROVISIONAL_LISTINGS, to_upsert.select("product_id", "first_poll.*")
            )
        )
    elif not store.read(PROVISIONAL_LISTINGS).isEmpty():
        changes.append(
            replace(PROVISIONAL_LISTINGS, PROVISIONAL_LISTINGS.empty(store.spark))
        )
    commit_products(store, listings, *changes)


def select_listings_to_write(
    store: TableStore,
    summary: DataFrame,
    ids: LookupKeys,
    provisional: Table | None = None,
) -> DataFrame:
    """Return the summaries of new products and of products whose ``provisional`` listing came from a later poll."""
    source_polls = (
        store.lookup(provisional, ids)
        if provisional
        else COUNT_SOURCES.empty(store.spark)
    )
    return ingest.get_listings_to_upsert(
        summary, store.lookup(PRODUCTS, ids), source_polls
    )


def flag_newer_counts(
    store: TableStore, summary: DataFrame, ids: LookupKeys
) -> DataFrame:
    """Add ``is_newer`` to each summary: true unless the stored counts came from the same or a later poll."""
    return ingest.with_is_newer(summary, store.lookup(COUNT_SOURCES, ids))


def commit_products(store: TableStore, listings: DataFrame, *others: Change) -> None:
    """Atomically commit the listings from ``select_listings_to_write``, all newly resolvable URLs and ``others``."""
    changed_products = store.changed_since(_SITES_BOOKMARK, PRODUCTS)
    files = find_unprocessed_files(store, LINK_LOOKUPS, PROCESSED_LOOKUP_FILES)
    if changed_products is None:
        pending = store.read(PRODUCTS)
    else:
        files = materialize(files)
        pending = _get_products_to_retry(
            store, changed_products, read_files(store, LINK_LOOKUPS, files)
        )
    pending = ingest.get_products_pending_url(pending).selectExpr(
        "*", "false AS is_listed"
    )
    products = materialize(
        ingest.to_upserted_product_rows(listings)
        .selectExpr("*", "true AS is_listed")
        .unionByName(pending)
    )
    redirects = ResponseReader(store).of(REDIRECTS)(
        LookupKeys(
            ingest.get_products_pending_url(products),
            "redirect_url",
            bulk=changed_products is None,
        )
    )
    if store.has(PROVISIONAL_LISTINGS):
        # A corrected listing replaces the pending row for the same product.
        upserted = products.filter("is_listed")
        products = upserted.unionByName(
            products.filter("NOT is_listed").join(upserted, "product_id", "left_anti")
        )
    products = materialize(ingest.resolve_urls(products, redirects))
    store.commit(
        supersede(
            PRODUCTS,
            products.filter("is_listed OR outcome = 'updated'").selectExpr(
                *PRODUCTS.columns
            ),
        ),
        supersede(
            PENDING_REDIRECTS,
            ingest.get_products_pending_url(products)
            .selectExpr(*PENDING_REDIRECTS.columns)
            .dropna(),
        ),
        append(PROCESSED_LOOKUP_FILES, files),
        *others,
        bookmark=_SITES_BOOKMARK,
        even_if_empty=changed_products is None,
    )


def _get_products_to_retry(
    store: TableStore, changed_products: DataFrame, landed: DataFrame
) -> DataFrame:
    """Return products that other jobs wrote without a URL, or whose pending redirect has a response in ``landed``."""
    resolvable = store.lookup(
        PENDING_REDIRECTS, LookupKeys(landed.filter(REDIRECTS.condition), "request_url")
    )
    ids = resolvable.select("product_id").union(
        ingest.get_products_pending_url(changed_products).select("product_id")
    )
    return store.lookup(PRODUCTS, LookupKeys(ids, "product_id"))


def build_count_changes(summary: DataFrame) -> list[Change]:
    """Build upserts of the counts and their source poll for products flagged ``is_newer``."""
    newer = summary.filter("is_newer")
    source_polls = newer.select("product_id", "last_poll.*")
    return [
        supersede(PRODUCT_COUNTS, ingest.to_count_rows(newer)),
        supersede(COUNT_SOURCES, source_polls),
    ]


def run_backfill(
    store: TableStore,
    feed_dir: str,
    as_of: datetime,
    from_days_ago: int | None = None,
    to_days_ago: int | None = None,
    time_zone: str = FEED_TIME_ZONE,
) -> DataFrame:
    """Ingest the raw feed files for a date range (all days by default) and return their product ids.

    Malformed lines, bodies without a list of posts and posts without an id are quarantined in ``rejected_posts``.
    Counts already stored from a later poll are not overwritten.
    """
    date_range = [
        None if days_ago is None else get_feed_date(as_of, time_zone, days_ago)
        for days_ago in (from_days_ago, to_days_ago)
    ]
    posts = explode_posts(read_feed_pages(store.spark, feed_dir, *date_range))
    rejection_expr = f"struct(feed_day, seq, post_index, {_REJECTION_REASON} AS reason, coalesce(broken_line, text) AS text)"
    groups = posts.groupBy(
        "product_id",
        F.expr(f"if(product_id IS NULL, {rejection_expr}, NULL) AS rejection"),
    )
    groups = materialize(
        groups.agg(
            *ingest.poll_summary_aggregates(order=(*OBSERVATION_ORDER, "post_index"))
        )
    )
    summary = ingest.filter_polls_with_product_id(groups)
    ids = LookupKeys(summary, "product_id")
    rejected = (
        groups.filter("product_id IS NULL")
        .select("rejection.*")
        .subtract(store.read(REJECTED_POSTS))
    )
    count_changes = build_count_changes(flag_newer_counts(store, summary, ids))
    commit_products(
        store,
        select_listings_to_write(store, summary, ids),
        *count_changes,
        append(REJECTED_POSTS, rejected),
    )
    return summary.select("product_id")


def run_url_resolution(store: TableStore) -> None:
    """Resolve the pending URLs of stored products without reading any polls."""
    products = store.read(PRODUCTS)
    redirects = ResponseReader(store).of(REDIRECTS)(
        LookupKeys(ingest.get_products_pending_url(products), "redirect_url")
    )
    store.commit(
        update(
            PRODUCTS,
            ingest.resolve_urls(products, redirects),
            changed="outcome = 'updated'",
        )
    )


def run_daily_ingest(
    store: TableStore,
    max_days: int | None = None,
    admission: BatchLimits = BatchLimits(),
) -> None:
    """Ingest up to ``max_days`` feed days with polls not yet counted in ``ingest_log``, oldest first.

    Each day's products, counts and log row are committed atomically, so an interruption leaves no partial day.
    A day is reprocessed when late polls arrive, and its log row accumulates the inserts and writes of all its runs.
    The backlog is read and compared by key with the stored tables once; each day then writes only its own changes.
    Only days present in new files are recounted, so a run with no new files opens no poll files.
    """
    affected_days, files = _find_unlogged_days_and_files(store, admission)
    if not affected_days:
        return
    polls = store.read(POST_POLLS).filter(F.col("feed_day").isin(affected_days))
    existing_log = store.read(INGEST_LOG).selectExpr("feed_day", "struct(*) AS logged")
    volumes = _daily_volumes(polls).join(existing_log, "feed_day", "left")
    volumes = materialize(volumes.filter("polls > coalesce(logged.polls, 0)"))
    pending_days = sorted(row.feed_day for row in volumes.collect())
    if not pending_days:
        store.commit(append(LOGGED_FILES, files))
        return
    days = pending_days[:max_days]
    changes = materialize(
        _daily_changes(store, polls.filter(F.col("feed_day").isin(days))),
        partition_by="feed_day",
    )
    daily_metrics = changes.groupBy("feed_day").agg(
        F.expr("count(*) AS seen"),
        F.expr("count_if(is_new) AS inserted"),
        F.expr("count_if(is_newer) AS written"),
    )
    log_rows = materialize(
        volumes.join(daily_metrics, "feed_day", "left")
        .fillna(0)
        .selectExpr(
            "feed_day",
            "polls",
            "rejected",
            "seen AS products_seen",
            "inserted + coalesce(logged.products_inserted, 0) AS products_inserted",
            "written + coalesce(logged.counts_written, 0) AS counts_written",
        )
    )

    for day in days:
        day_filter = F.col("feed_day") == day
        day_changes = changes.filter(day_filter)
        store.commit(
            append(PRODUCTS, ingest.to_product_rows(day_changes.filter("is_new"))),
            *build_count_changes(day_changes),
            supersede(INGEST_LOG, log_rows.filter(day_filter)),
            *([append(LOGGED_FILES, files)] if day == pending_days[-1] else []),
        )


def _find_unlogged_days_and_files(
    store: TableStore, admission: BatchLimits
) -> tuple[list[date], DataFrame]:
    """Return the feed days in poll files that are not fully logged, and the ledger entries for those files."""
    days = set()
    files = LOGGED_FILES.empty(store.spark)
    for group in iter_file_groups(store, POST_POLLS, LOGGED_FILES, admission):
        days.update(
            row.feed_day for row in group.rows.select("feed_day").distinct().collect()
        )
        files = files.unionByName(group.entries)
    return sorted(days), files


def _daily_volumes(polls: DataFrame) -> DataFrame:
    distinct_polls = polls.selectExpr(
        "feed_day", "seq", "product_id IS NULL AS is_rejected"
    ).distinct()
    return distinct_polls.groupBy("feed_day").agg(
        F.expr("count(*) AS polls"), F.expr("count_if(is_rejected) AS rejected")
    )


def _daily_changes(store: TableStore, polls: DataFrame) -> DataFrame:
    """Summarize polls per feed day and product, flagging new products (``is_new``) and newer counts (``is_newer``)."""
    summary = (
        ingest.filter_polls_with_product_id(polls)
        .groupBy("feed_day", "product_id")
        .agg(*ingest.poll_summary_aggregates())
    )
    ids = LookupKeys(materialize(polls.select("product_id").distinct()), "product_id")
    existing_products = store.lookup(PRODUCTS, ids).selectExpr(
        "product_id", "true AS is_stored"
    )
    prior_days_window = (
        Window.partitionBy("product_id")
        .orderBy("feed_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        flag_newer_counts(store, summary, ids)
        .join(existing_products, "product_id", "left")
        .withColumn("earlier_poll", F.max("last_poll").over(prior_days_window))
        .selectExpr(
            *summary.columns,
            "is_stored IS NULL AND earlier_poll IS NULL AS is_new",
            "is_newer AND coalesce(last_poll > earlier_poll, true) AS is_newer",
        )
    )
