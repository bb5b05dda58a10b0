"""Reports on the data quality of external services and on job backlogs."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchwatch.functions.days import SECOND, elapsed_time, local_date
from launchwatch.functions.documents import parse_json_object
from launchwatch.functions.reuse import evaluate_once
from launchwatch.operators.joins import with_match_flag
from launchwatch.operators.keyed import (
    earliest_per_key,
    insert_if_absent,
    latest_per_key,
)
from launchwatch.operators.timeline import SkewAwareWindow, max_preceding
from launchwatch.sources.responses import FEED_ENDPOINT, PAGE_SCHEMA
from launchwatch.steps.ingest import (
    filter_polls_with_product_id,
    get_products_pending_url,
)
from launchwatch.steps.lookups import REDIRECT_SERVICE, filter_by_service
from launchwatch.steps.matching import get_products_pending_match
from launchwatch.steps.stakeholders import get_companies_pending_stakeholders

EDITABLE_FIELDS = (
    "product_name",
    "tagline",
    "discussion_url",
    "redirect_url",
    "screenshot_url",
    "maker_inside",
    "poster",
)

_RESPONSE_CLASSES = ("empty_bodies", "malformed", "no_content", "usable")
_RESPONSE_CLASS = f"""
    CASE WHEN coalesce(body, '') = '' THEN 'empty_bodies'
         WHEN decoded IS NULL THEN 'malformed'
         WHEN if(endpoint = '{FEED_ENDPOINT}', array_size(decoded.posts) > 0, decoded.id != 0) THEN 'usable'
         ELSE 'no_content' END
"""


def url_backlog(
    products: DataFrame, polls: DataFrame, link_lookups: DataFrame
) -> DataFrame:
    """Return the stored and newly polled products pending a redirect lookup."""
    polled = earliest_per_key(
        filter_polls_with_product_id(polls), ["product_id"], ["redirect_url"]
    ).selectExpr("*", "false AS url_attempted")
    pending = get_products_pending_url(
        insert_if_absent(products.select(*polled.columns), polled, ["product_id"])
    )
    response_keys = filter_by_service(link_lookups, REDIRECT_SERVICE).select(
        "request_url"
    )
    return _build_stage_backlog(
        "url", pending.select("product_id", "redirect_url"), response_keys
    )


def company_backlog(
    products: DataFrame, links: DataFrame, searches: DataFrame
) -> DataFrame:
    """Return the products pending a directory search."""
    pending = get_products_pending_match(products, links).select(
        "product_id", "product_url"
    )
    return _build_stage_backlog("company", pending, searches.select("search_text"))


def stakeholder_backlog(
    companies: DataFrame, attempts: DataFrame, company_roles: DataFrame
) -> DataFrame:
    """Return the companies pending a role list lookup."""
    pending = get_companies_pending_stakeholders(companies, attempts).selectExpr(
        "company_id", "string(company_id)"
    )
    return _build_stage_backlog(
        "stakeholders", pending, company_roles.selectExpr("string(company_id)")
    )


def _build_stage_backlog(
    stage: str, items: DataFrame, response_keys: DataFrame
) -> DataFrame:
    """Return each item with its request key, flagged ``ready`` if a response is available."""
    flagged = with_match_flag(
        items.toDF("item_id", "request_key"),
        response_keys.toDF("request_key"),
        "request_key",
        "ready",
    )
    return flagged.selectExpr(f"'{stage}' AS stage", "item_id", "request_key", "ready")


def archive_overview(archived_polls: DataFrame, today: date) -> DataFrame:
    """Summarize the poll archive by feed day."""
    return archived_polls.groupBy("feed_day").agg(
        F.datediff(F.lit(today), "feed_day").alias("days_ago"),
        F.expr("count(*) AS polls"),
        F.expr("count(DISTINCT product_id) AS products"),
        F.expr("min(observed_at) AS first_observed"),
        F.expr("max(observed_at) AS last_observed"),
    )


def feed_quality(polls: DataFrame, late_after_seconds: int = 3_600) -> DataFrame:
    """Report duplicate, incomplete, invalid and late-arriving polls per feed day.

    A poll's lateness is how far it lags behind the latest ``observed_at`` previously delivered for its feed day.
    """
    deliveries = polls.selectExpr(
        "feed_day",
        "seq",
        "observed_at",
        "product_id IS NULL AS no_product",
        "votes_count IS NULL OR comments_count IS NULL AS no_counts",
        "observed_at < created_at AS before_creation",
    )
    window = SkewAwareWindow(polls, "feed_day", ["seq"])
    quality_flags = ("no_product", "no_counts", "before_creation", "late")
    return (
        window.fold(
            window.thin_out(deliveries),
            newest=max_preceding("observed_at"),
            seq_before=max_preceding("seq"),
        )
        .withColumn(
            "lateness",
            F.greatest(elapsed_time("observed_at", "newest", SECOND), F.lit(0)),
        )
        .selectExpr(
            "*",
            "seq IS DISTINCT FROM seq_before AS is_first",
            f"lateness > {late_after_seconds:d} AS late",
        )
        .groupBy("feed_day")
        .agg(
            F.expr("sum(copies) AS delivered"),
            F.expr("count_if(is_first) AS polls"),
            *(
                F.expr(f"count_if(is_first AND {flag}) AS {flag}")
                for flag in quality_flags
            ),
            F.expr("floor(max(lateness)) AS max_late_seconds"),
        )
    )


def response_health(responses: DataFrame) -> DataFrame:
    """Count empty, malformed, no-content and usable responses per endpoint and UTC day."""
    return (
        responses.select(
            "*",
            evaluate_once(parse_json_object("body", f"id bigint, {PAGE_SCHEMA}")).alias(
                "decoded"
            ),
        )
        .withColumn("observed_day", local_date("observed_at", "UTC"))
        .selectExpr(
            "endpoint",
            "observed_day",
            "request_key",
            "seq",
            f"{_RESPONSE_CLASS} AS class",
        )
        .distinct()
        .groupBy("endpoint", "observed_day")
        .agg(
            F.expr("count(*) AS responses"),
            F.expr("count(DISTINCT request_key) AS requests"),
            *(
                F.expr(f"count_if(class = '{name}') AS {name}")
                for name in _RESPONSE_CLASSES
            ),
        )
    )


def ignored_edits(products: DataFrame, polls: DataFrame) -> DataFrame:
    """Return the fields where a stored product differs from its latest poll due to first-write-wins inserts."""
    polled = latest_per_key(
        filter_polls_with_product_id(polls),
        ["product_id"],
        ["observed_at", *EDITABLE_FIELDS],
    )
    stack_args = ", ".join(
        f"'{field}', stored.{field}, polled.{field}" for field in EDITABLE_FIELDS
    )
    return (
        products.alias("stored")
        .join(polled.alias("polled"), "product_id")
        .selectExpr(
            "product_id",
            f"stack({len(EDITABLE_FIELDS)}, {stack_args}) AS (field_name, stored_value, polled_value)",
            "observed_at",
        )
        .filter("stored_value IS DISTINCT FROM polled_value")
    )
