"""Reports on vote counts over time.

The number of polls per product is unbounded, so no window here runs over a product's raw polls: they are either
pre-aggregated to one row per hour or processed with a ``SkewAwareWindow``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from launchwatch.functions.days import HOUR, SECOND, day_start, elapsed_time, floor_time
from launchwatch.functions.tiers import vote_tier
from launchwatch.operators.joins import skew_join
from launchwatch.operators.keyed import (
    OBSERVATION_ORDER,
    earliest_struct,
    latest_struct,
    latest_per_key,
    top_n_per_key,
)
from launchwatch.operators.timeline import (
    SkewAwareWindow,
    max_preceding,
    lag_row,
    build_scd2_history,
)
from launchwatch.rules import FEED_TIME_ZONE, THRESHOLDS
from launchwatch.session import materialize
from launchwatch.sources.tables import COUNT_TYPES
from launchwatch.steps.alerts import first_poll_above
from launchwatch.steps.ingest import (
    filter_polls_with_votes,
    filter_polls_with_product_id,
)


def count_history(polls: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each product's counts, including values that the count table overwrites."""
    return build_scd2_history(
        filter_polls_with_product_id(polls),
        "product_id",
        OBSERVATION_ORDER,
        list(COUNT_TYPES),
    ).withColumnRenamed("observations", "polls")


def vote_drops(polls: DataFrame, thresholds: Sequence[int] = THRESHOLDS) -> DataFrame:
    """Return polls with fewer votes than the product's previous poll, flagging those that dropped out of a tier."""
    votes = materialize(_select_votes(polls))
    window = SkewAwareWindow(votes, "product_id", OBSERVATION_ORDER)
    # A duplicate delivery sorts directly after the original, so it never counts as a drop.
    return (
        window.fold(
            window.thin_out(votes),
            before=lag_row("votes_count"),
            peak_before=max_preceding("votes_count"),
        )
        .filter("votes_count < before.votes_count")
        .withColumn("tier_before", vote_tier("before.votes_count", thresholds))
        .selectExpr(
            "seq",
            "product_id",
            "observed_at",
            "votes_count",
            "before.votes_count - votes_count AS votes_lost",
            "peak_before",
            "coalesce(votes_count <= tier_before, false) AS lost_tier",
        )
    )


def vote_velocity(polls: DataFrame) -> DataFrame:
    """Compute the vote gain and hourly rate per product and UTC hour, since the product's previous polled hour."""
    hourly_votes = (
        _select_votes(polls)
        .distinct()
        .groupBy("product_id", floor_time("observed_at").alias("hour_start"))
        .agg(
            F.expr("count(*) AS polls"),
            latest_struct(["observed_at", "votes_count"]).alias("closing"),
        )
        .withColumn(
            "before",
            F.lag("closing").over(
                Window.partitionBy("product_id").orderBy("hour_start")
            ),
        )
    )
    gain = F.expr("closing.votes_count - before.votes_count")
    return hourly_votes.select(
        "product_id",
        "hour_start",
        "polls",
        "closing.votes_count",
        gain.alias("gain"),
        (gain / elapsed_time("before.observed_at", "closing.observed_at", HOUR)).alias(
            "votes_per_hour"
        ),
    )


def time_to_tier(polls: DataFrame, thresholds: Sequence[int] = THRESHOLDS) -> DataFrame:
    """Return when each product first exceeded each threshold, the time since creation, and whether it ``fell_back``."""
    tiers = [
        F.struct(
            F.expr(f"{tier:d}L AS tier"),
            first_poll_above(tier).alias("crossing"),
            F.expr(
                f"max(struct(observed_at, seq, votes_count)) FILTER (WHERE votes_count <= {tier:d}) AS last_below"
            ),
        )
        for tier in thresholds
    ]
    return (
        filter_polls_with_product_id(polls)
        .groupBy("product_id")
        .agg(
            earliest_struct(["created_at"]).alias("opening"),
            F.array(*tiers).alias("tiers"),
        )
        .selectExpr("product_id", "opening.created_at", "inline(tiers)")
        .filter("crossing IS NOT NULL")
        .select(
            "product_id",
            "tier",
            F.expr("crossing.observed_at AS crossed_at"),
            "crossing.votes_count",
            F.floor(elapsed_time("created_at", "crossing.observed_at", SECOND)).alias(
                "seconds_to_cross"
            ),
            F.expr("coalesce(last_below > crossing, false) AS fell_back"),
        )
    )


def daily_leaderboard(
    polls: DataFrame, top_n: int = 10, time_zone: str = FEED_TIME_ZONE
) -> DataFrame:
    """Return each feed day's ``top_n`` products by end-of-day votes, with their share of the day's total."""
    polls_before_close = filter_polls_with_votes(polls).filter(
        F.col("observed_at") < day_start(F.date_add("feed_day", 1), time_zone)
    )
    latest_polls = materialize(
        latest_per_key(
            polls_before_close,
            ["feed_day", "product_id"],
            ["product_name", *COUNT_TYPES],
        )
    )
    totals = latest_polls.groupBy("feed_day").agg(
        F.expr("sum(votes_count) AS day_votes")
    )
    order = [F.desc("votes_count"), F.desc_nulls_last("comments_count"), "product_id"]
    return (
        top_n_per_key(latest_polls, "feed_day", order, top_n)
        .join(totals, "feed_day")
        .selectExpr(
            "feed_day",
            "place",
            "product_id",
            "product_name",
            *COUNT_TYPES,
            "try_divide(votes_count, day_votes) AS vote_share",
        )
    )


def hourly_rank_history(polls: DataFrame, time_zone: str = FEED_TIME_ZONE) -> DataFrame:
    """Return full hourly leaderboard snapshots for each feed day, with rank changes since the previous hour."""
    vote_intervals = materialize(_hourly_boards(polls, time_zone))
    hourly_votes = vote_intervals.selectExpr(
        "feed_day",
        "product_id",
        "votes_count",
        "explode(sequence(hour, until)) AS hour",
    )

    # Rank distinct vote counts instead of products to avoid sorting a whole leaderboard in one task.
    # Their cardinality is low: n distinct counts require at least n^2 / 4 votes.
    rank_window = Window.partitionBy("feed_day", "hour").orderBy(F.desc("votes_count"))
    join_keys = ["feed_day", "hour", "votes_count"]
    ranks = (
        hourly_votes.groupBy(*join_keys)
        .agg(F.expr("count(*) AS tied"))
        .select(
            *join_keys,
            (F.sum("tied").over(rank_window) - F.col("tied") + 1).alias("place"),
        )
    )
    previous_rank = F.lag("place").over(
        Window.partitionBy("feed_day", "product_id").orderBy("hour")
    )
    as_of = F.timestamp_micros(
        F.unix_micros(day_start("feed_day", time_zone)) + F.col("hour") * HOUR
    )
    return skew_join(hourly_votes, ranks, join_keys).select(
        "feed_day",
        as_of.alias("as_of"),
        "product_id",
        "votes_count",
        "place",
        (previous_rank - F.col("place")).alias("places_gained"),
    )


def _hourly_boards(polls: DataFrame, time_zone: str) -> DataFrame:
    """Return each product's vote counts, valid from ``hour`` through ``until`` in 1-based hours of its feed day."""
    start = day_start("feed_day", time_zone)
    end = day_start(F.date_add("feed_day", 1), time_zone)
    hour = F.greatest(F.ceil(elapsed_time(start, "observed_at", HOUR)), F.lit(1))
    bucketed_polls = (
        filter_polls_with_votes(polls)
        .filter(F.col("observed_at") <= end)
        .withColumn("hour", hour)
    )
    next_hour = F.lead("hour").over(
        Window.partitionBy("feed_day", "product_id").orderBy("hour")
    )
    return latest_per_key(
        bucketed_polls, ["feed_day", "product_id", "hour"], ["votes_count"]
    ).withColumn(
        "until", F.coalesce(next_hour - 1, F.ceil(elapsed_time(start, end, HOUR)))
    )


def _select_votes(polls: DataFrame) -> DataFrame:
    return filter_polls_with_votes(polls).select(
        "product_id", *OBSERVATION_ORDER, "votes_count"
    )
