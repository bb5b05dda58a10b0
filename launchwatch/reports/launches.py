"""Summaries of the stored launches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from launchwatch.functions.days import local_date
from launchwatch.functions.documents import extract_poster_id
from launchwatch.functions.reuse import evaluate_once
from launchwatch.functions.tiers import vote_tier
from launchwatch.functions.urls import domain_key
from launchwatch.operators.timeline import (
    SkewAwareWindow,
    count_following,
    count_preceding,
    lag_row,
)
from launchwatch.rules import FEED_TIME_ZONE, THRESHOLDS
from launchwatch.session import materialize

# The max of this struct selects the product with the most votes. Nulls rank lowest, and ties go to the smallest id.
VOTE_RANKING_EXPR = "struct(votes_count, ~product_id AS id_descending, product_id)"


def relaunch_history(
    products: DataFrame, counts: DataFrame, time_zone: str = FEED_TIME_ZONE
) -> DataFrame:
    """Number each domain's launches chronologically and compare each with the previous launch."""
    product_domains = products.filter("created_at IS NOT NULL").select(
        "product_id",
        "created_at",
        local_date("created_at", time_zone).alias("day"),
        evaluate_once(domain_key("product_url")).alias("domain_key"),
    )
    votes = counts.select("product_id", "votes_count")
    launches = materialize(
        product_domains.filter("domain_key IS NOT NULL").join(
            votes, "product_id", "left"
        )
    )
    previous_launch = lag_row("product_id", "day", "votes_count")
    return (
        SkewAwareWindow(launches, "domain_key", ["created_at", "product_id"])
        .fold(
            launches,
            before=previous_launch,
            earlier=count_preceding(),
            later=count_following(),
        )
        .selectExpr(
            "product_id",
            "domain_key",
            "earlier + 1 AS launch_number",
            "earlier + 1 + later AS launches",
            "before.product_id AS previous_product_id",
            "datediff(day, before.day) AS days_since",
            "votes_count - before.votes_count AS vote_change",
        )
    )


def launch_rollup(
    products: DataFrame,
    counts: DataFrame,
    links: DataFrame,
    thresholds: Sequence[int] = THRESHOLDS,
) -> DataFrame:
    """Aggregate launches, matches and votes by launch day and tier, with subtotals labelled 'all'.

    The exact median is computed from a vote histogram, to avoid collecting all of a group's launches in one task.
    """
    dimensions = ["day_label", "tier_label"]
    sums = _sum_columns("launches", "matched", "total_votes", "total_comments")
    matches = links.groupBy("product_id").agg(
        F.expr("any(company_id IS NOT NULL) AS is_matched")
    )
    launches = (
        products.join(counts, "product_id", "left")
        .join(matches, "product_id", "left")
        .withColumn("tier", vote_tier("votes_count", thresholds))
        .selectExpr(
            "coalesce(string(launch_day), 'unknown') AS day_label",
            "coalesce(string(tier), 'none') AS tier_label",
            "votes_count",
            "1 AS launches",
            "int(is_matched) AS matched",
            "votes_count AS total_votes",
            "comments_count AS total_comments",
        )
    )
    histogram = launches.groupBy(*dimensions, "votes_count").agg(*sums)
    for dimension in dimensions:
        histogram = histogram.withColumn(
            dimension, F.expr(f"explode(array({dimension}, 'all'))")
        )
    # The grand total is reported even when there are no launches.
    empty_total = products.sparkSession.sql(
        "SELECT 'all' AS day_label, 'all' AS tier_label"
    )
    histogram = (
        histogram.unionByName(empty_total, allowMissingColumns=True)
        .groupBy(*dimensions, "votes_count")
        .agg(*sums)
    )

    window = Window.partitionBy(*dimensions)
    non_null_count = F.sum(F.expr("if(votes_count IS NULL, 0, launches)"))
    lower_median, upper_median = (
        f"min(votes_count) FILTER (WHERE 2 * so_far {op} in_all)" for op in (">=", ">")
    )
    return (
        histogram.withColumn(
            "so_far", non_null_count.over(window.orderBy("votes_count"))
        )
        .withColumn("in_all", non_null_count.over(window))
        .groupBy(*dimensions)
        .agg(*sums, F.expr(f"{lower_median} / 2 + {upper_median} / 2 AS median_votes"))
    )


def poster_track_record(
    products: DataFrame, counts: DataFrame, hit_threshold: int = 100
) -> DataFrame:
    """Summarize each poster's launches, hits, votes, best launch and longest streak of consecutive launch days."""
    product_posters = products.select(
        "product_id",
        "launch_day",
        evaluate_once(extract_poster_id("poster")).alias("poster_id"),
    )
    sums = _sum_columns("launches", "hits", "total_votes")
    daily_totals = (
        product_posters.filter("poster_id IS NOT NULL")
        .join(counts, "product_id", "left")
        .selectExpr(
            "*",
            "1 AS launches",
            f"int(votes_count > {hit_threshold:d}) AS hits",
            "votes_count AS total_votes",
        )
        .groupBy("poster_id", "launch_day")
        .agg(*sums, F.expr(f"max({VOTE_RANKING_EXPR}) AS best"))
    )
    # Gaps and islands: the date minus the row number is constant across a poster's consecutive days.
    streak_id = F.unix_date("launch_day") - F.row_number().over(
        Window.partitionBy("poster_id").orderBy("launch_day")
    )
    return (
        daily_totals.withColumn("streak", streak_id)
        .groupBy("poster_id", "streak")
        .agg(*sums, F.expr("max(best) AS best"), F.expr("count(launch_day) AS length"))
        .groupBy("poster_id")
        .agg(
            *sums,
            F.expr("max(best).product_id AS best_product_id"),
            F.expr("int(max(length)) AS longest_streak"),
        )
    )


def _sum_columns(*columns: str) -> list[Column]:
    """Build null-safe sums aliased to their input column names, so they can be reused to re-aggregate the result."""
    return [F.expr(f"coalesce(sum({column}), 0) AS {column}") for column in columns]
