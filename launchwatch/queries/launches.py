"""Reports on launches and their votes."""

from pyspark.sql import DataFrame, SparkSession

from launchwatch.plans.upkeep import (
    COUNT_HISTORY,
    REACH_SKETCHES,
    run_count_history,
    run_reach_sketches,
)
from launchwatch.queries.base import read, create_scratch_store
from launchwatch.reports import estimates, launches, networks, votes
from launchwatch.rules import DEFAULT_RULES, FEED_TIME_ZONE, AlertRules
from launchwatch.sources.tables import (
    LINK_LOOKUPS,
    POST_POLLS,
    PRODUCT_COUNTS,
    PRODUCT_LINKS,
    PRODUCTS,
)


def daily_leaderboard(
    spark: SparkSession, data_dir: str, time_zone: str = FEED_TIME_ZONE
) -> DataFrame:
    """Return the top ten launches at the end of each day."""
    return votes.daily_leaderboard(
        *read(spark, data_dir, POST_POLLS), time_zone=time_zone
    )


def hourly_rank_history(
    spark: SparkSession, data_dir: str, time_zone: str = FEED_TIME_ZONE
) -> DataFrame:
    """Return hourly snapshots of the full leaderboard for each feed day."""
    return votes.hourly_rank_history(*read(spark, data_dir, POST_POLLS), time_zone)


def count_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each product's counts with its validity interval (SCD Type 2)."""
    store = create_scratch_store(spark, data_dir)
    run_count_history(store)
    return store.read(COUNT_HISTORY)


def vote_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly rate at which each launch gains votes."""
    return votes.vote_velocity(*read(spark, data_dir, POST_POLLS))


def time_to_tier(
    spark: SparkSession, data_dir: str, rules: AlertRules = DEFAULT_RULES
) -> DataFrame:
    """Report when each launch first crossed each threshold and whether it later dropped back."""
    return votes.time_to_tier(*read(spark, data_dir, POST_POLLS), rules.thresholds)


def vote_drops(
    spark: SparkSession, data_dir: str, rules: AlertRules = DEFAULT_RULES
) -> DataFrame:
    """Return every decrease in a product's votes, flagging those that reverse a threshold crossing."""
    return votes.vote_drops(*read(spark, data_dir, POST_POLLS), rules.thresholds)


def relaunch_history(
    spark: SparkSession, data_dir: str, time_zone: str = FEED_TIME_ZONE
) -> DataFrame:
    """Compare each launch with the previous launch on the same domain."""
    return launches.relaunch_history(
        *read(spark, data_dir, PRODUCTS, PRODUCT_COUNTS), time_zone
    )


def launch_rollup(
    spark: SparkSession, data_dir: str, rules: AlertRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate launches, votes and company matches by day and tier, with subtotals."""
    return launches.launch_rollup(
        *read(spark, data_dir, PRODUCTS, PRODUCT_COUNTS, PRODUCT_LINKS),
        rules.thresholds
    )


def poster_track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each poster's launch volume, successful launches and streaks."""
    return launches.poster_track_record(
        *read(spark, data_dir, PRODUCTS, PRODUCT_COUNTS)
    )


def venture_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster launches into ventures by shared domains and companies."""
    return networks.venture_clusters(*read(spark, data_dir, PRODUCTS, PRODUCT_LINKS))


def approx_feed_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct products and posters per feed day and trailing week from stored daily sketches."""
    store = create_scratch_store(spark, data_dir)
    run_reach_sketches(store)
    return estimates.feed_reach(store.read(REACH_SKETCHES))


def approx_vote_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate vote count quantiles by launch age."""
    return estimates.vote_quantiles(*read(spark, data_dir, POST_POLLS))


def approx_heavy_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter domains that receive too many redirects to identify a single company."""
    return estimates.heavy_hosts(*read(spark, data_dir, LINK_LOOKUPS))
