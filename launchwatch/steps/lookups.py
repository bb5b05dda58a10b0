"""Deduplicate landed lookups to one response per request to prevent join fan-out."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchwatch.functions.urls import extract_origin
from launchwatch.operators.keyed import latest_struct, latest_per_key

REDIRECT_SERVICE = "redirect"
SHORTEN_SERVICE = "shorten"


def filter_by_service(link_lookups: DataFrame, service: str) -> DataFrame:
    """Return the responses from the given link service."""
    return link_lookups.filter(F.col("service") == service)


def get_latest_targets(link_lookups: DataFrame, service: str) -> DataFrame:
    """Return the service's latest ``target_url`` for each ``request_url``, even if it is null."""
    return latest_per_key(
        filter_by_service(link_lookups, service), ["request_url"], ["target_url"]
    )


def get_redirect_origins(link_lookups: DataFrame) -> DataFrame:
    """Map each looked-up ``redirect_url`` to the origin of its first hop as ``product_url``, null if it has no host."""
    return get_latest_targets(link_lookups, REDIRECT_SERVICE).select(
        F.col("request_url").alias("redirect_url"),
        extract_origin("target_url").alias("product_url"),
    )


def get_short_links(link_lookups: DataFrame) -> DataFrame:
    """Map each ``redirect_url`` to its ``short_url``, skipping those whose latest response was null or empty."""
    valid_targets = get_latest_targets(link_lookups, SHORTEN_SERVICE).filter(
        "target_url != ''"
    )
    return valid_targets.selectExpr(
        "request_url AS redirect_url", "target_url AS short_url"
    )


def compact(responses: DataFrame, compacted: DataFrame, key_column: str) -> DataFrame:
    """Return the full latest response for each request, counting the other deliveries in ``superseded``.

    ``compacted`` is the output of a previous compaction of other deliveries.
    """
    value_columns = [column for column in responses.columns if column != key_column]
    superseded = F.expr(
        "count(DISTINCT seq) - 1 + coalesce(max(superseded), 0) AS superseded"
    )
    combined = responses.unionByName(compacted, allowMissingColumns=True)
    return (
        combined.groupBy(key_column)
        .agg(latest_struct(value_columns).alias("kept"), superseded)
        .select(key_column, "kept.*", "superseded")
    )
