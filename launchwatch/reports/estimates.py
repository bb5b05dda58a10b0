"""Approximate metrics computed from fixed-size sketches instead of exact counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchwatch.functions.days import HOUR, elapsed_time
from launchwatch.functions.documents import extract_poster_id
from launchwatch.functions.reuse import evaluate_once
from launchwatch.functions.urls import domain_key
from launchwatch.steps.ingest import filter_polls_with_votes
from launchwatch.steps.lookups import REDIRECT_SERVICE, filter_by_service

# 2^14 HyperLogLog buckets give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def daily_reach_sketches(polls: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of products and posters per feed day, mergeable across any set of days."""
    # Most polls repeat a product and its poster, and deduplicating is much cheaper than parsing their JSON.
    deduplicated = polls.select("feed_day", "product_id", "poster").distinct()
    return deduplicated.groupBy("feed_day").agg(
        F.hll_sketch_agg("product_id", _SKETCH_BITS).alias("products"),
        F.hll_sketch_agg(extract_poster_id("poster"), _SKETCH_BITS).alias("posters"),
    )


def feed_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct products and posters per feed day and trailing 7 days, using only the daily sketches."""
    return (
        sketches.selectExpr("*", "explode(sequence(0, 6)) AS age")
        .groupBy(F.expr("date_add(feed_day, age) AS feed_day"))
        .agg(
            F.expr(
                "max(hll_sketch_estimate(products)) FILTER (WHERE age = 0) AS products"
            ),
            F.expr(
                "max(hll_sketch_estimate(posters)) FILTER (WHERE age = 0) AS posters"
            ),
            F.expr("hll_sketch_estimate(hll_union_agg(products)) AS products_7d"),
            F.expr("hll_sketch_estimate(hll_union_agg(posters)) AS posters_7d"),
        )
        .filter("products IS NOT NULL")
    )


def vote_quantiles(polls: DataFrame, max_age_hours: int = 24) -> DataFrame:
    """Estimate the p50, p90 and p99 vote counts by launch age in whole hours, capping age at ``max_age_hours``."""
    age = F.least(
        F.floor(elapsed_time("created_at", "observed_at", HOUR)), F.lit(max_age_hours)
    ).cast("int")
    return (
        filter_polls_with_votes(polls)
        .filter("observed_at >= created_at")
        .select("seq", "votes_count", age.alias("age_hours"))
        .distinct()
        .groupBy("age_hours")
        .agg(
            F.expr("count(*) AS polls"),
            F.percentile_approx(
                "votes_count", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY
            ).alias("votes"),
        )
        .selectExpr(
            "age_hours",
            "polls",
            "votes[0] AS p50",
            "votes[1] AS p90",
            "votes[2] AS p99",
        )
    )


def heavy_hosts(link_lookups: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find domains that receive at least ``min_share`` of all redirects, such as app stores and click trackers.

    The sketch tracks enough domains to keep each count's error within an eighth of that share. The cutoff is set
    25% below the share, so an underestimate cannot cause a false negative.
    """
    cutoff = 0.75 * min_share
    redirects = filter_by_service(link_lookups, REDIRECT_SERVICE).select(
        "seq", evaluate_once(domain_key("target_url")).alias("domain_key")
    )
    return (
        redirects.filter("domain_key IS NOT NULL")
        .distinct()
        .selectExpr(
            f"approx_top_k(domain_key, {int(2 / min_share)}, {int(30 / min_share)}) AS top",
            "count(*) AS total",
        )
        .selectExpr("inline(top) AS (domain_key, lookups)", "total")
        .filter(f"lookups >= {cutoff}D * total")
    )
