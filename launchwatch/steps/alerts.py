"""Determine which products are due an alert.

The notifications table records the vote count at each alert, not its tier, and a product is due when its tier exceeds
the highest recorded count. An alert at exactly 100 votes therefore triggers tier 50 and suppresses tier 100.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from launchwatch.functions.days import ceil_time, get_day_cutoff, is_current
from launchwatch.functions.tiers import vote_tier
from launchwatch.operators.keyed import (
    OBSERVATION_ORDER,
    anti_join,
    earliest_struct,
    latest_struct,
)
from launchwatch.operators.numbering import assign_serial_ids
from launchwatch.rules import DEFAULT_RULES, FEED_TIME_ZONE, THRESHOLDS, AlertRules
from launchwatch.steps.ingest import (
    filter_polls_with_votes,
    filter_polls_with_product_id,
)

NOTIFICATION_KEY = ("product_id", "num_votes")


def filter_created_since(
    products: DataFrame,
    as_of: datetime,
    time_zone: str = FEED_TIME_ZONE,
    days_back: int = 0,
) -> DataFrame:
    """Return products created strictly after local midnight ``days_back`` days before ``as_of``, with no upper bound."""
    return products.filter(
        F.col("created_at") > get_day_cutoff(as_of, time_zone, days_back)
    )


def distinct_notifications(notifications: DataFrame) -> DataFrame:
    """Deduplicate notifications by (``product_id``, ``num_votes``), with the row count per key as ``copies``."""
    return notifications.groupBy(*NOTIFICATION_KEY).agg(F.expr("count(*) AS copies"))


def get_high_water_marks(notifications: DataFrame) -> DataFrame:
    """Return the highest vote count each product was alerted at, as ``notified_votes``."""
    valid_notifications = notifications.filter(
        "product_id IS NOT NULL AND num_votes IS NOT NULL"
    )
    return valid_notifications.groupBy("product_id").agg(
        F.expr("max(num_votes) AS notified_votes")
    )


def with_notified_votes(df: DataFrame, high_water_marks: DataFrame) -> DataFrame:
    """Add each product's ``notified_votes`` from its high-water mark, defaulting to 0."""
    return df.join(high_water_marks, "product_id", "left").withColumn(
        "notified_votes", F.expr("coalesce(notified_votes, 0)")
    )


def product_board(
    products: DataFrame,
    counts: DataFrame,
    notifications: DataFrame,
    as_of: datetime,
    time_zone: str = FEED_TIME_ZONE,
    days_back: int = 0,
) -> DataFrame:
    """Left join recent products to their counts and to each distinct vote count they were alerted at."""
    notified_votes = distinct_notifications(notifications).selectExpr(
        "product_id", "num_votes AS notified_votes"
    )
    recent_products = filter_created_since(products, as_of, time_zone, days_back)
    return recent_products.join(counts, "product_id", "left").join(
        notified_votes, "product_id", "left"
    )


def filter_due(df: DataFrame, thresholds: Sequence[int] = THRESHOLDS) -> DataFrame:
    """Derive ``tier`` from ``votes_count`` and keep rows where it exceeds ``notified_votes`` (0 if null)."""
    return df.withColumn("tier", vote_tier("votes_count", thresholds)).filter(
        "tier > coalesce(notified_votes, 0)"
    )


def alerts_due(
    products: DataFrame,
    counts: DataFrame,
    notifications: DataFrame,
    as_of: datetime,
    rules: AlertRules = DEFAULT_RULES,
) -> DataFrame:
    """Return today's products whose ``tier`` exceeds their ``notified_votes``. Lower tiers are skipped."""
    eligible_counts = counts.filter(
        F.col("votes_count") > min(rules.thresholds)
    ).select("product_id", "votes_count")
    todays_products = filter_created_since(products, as_of, rules.time_zone).select(
        "product_id", "product_name", "redirect_url"
    )
    candidates = with_notified_votes(
        todays_products.join(eligible_counts, "product_id"),
        get_high_water_marks(notifications),
    )
    return filter_due(candidates, rules.thresholds).select(
        *todays_products.columns, "votes_count", "tier", "notified_votes"
    )


def build_new_notifications(alerts: DataFrame, notifications: DataFrame) -> DataFrame:
    """Build notification rows for the ``alerts`` not yet recorded, assigning the next serial ids."""
    new_rows = anti_join(
        alerts.selectExpr("product_id", "votes_count AS num_votes"),
        notifications,
        NOTIFICATION_KEY,
    )
    return assign_serial_ids(
        new_rows, notifications, "notification_id", NOTIFICATION_KEY
    )


def filter_same_day_polls(
    polls: DataFrame, time_zone: str = FEED_TIME_ZONE
) -> DataFrame:
    """Return polls that have a vote count and were observed while their product still counted as today's."""
    return filter_polls_with_votes(polls).filter(
        is_current("created_at", "observed_at", time_zone)
    )


def first_poll_above(threshold: int) -> Column:
    """Build an aggregate for the ``observed_at``, ``seq`` and ``votes_count`` of the first poll above ``threshold``."""
    return F.expr(
        f"min(struct(observed_at, seq, votes_count)) FILTER (WHERE votes_count > {threshold:d})"
    )


def get_first_crossings(
    observations: DataFrame, thresholds: Sequence[int] = THRESHOLDS, *extra_aggs: Column
) -> DataFrame:
    """Return each product's first observation above each threshold (``above_50`` etc.), plus any ``extra_aggs``."""
    eligible_observations = observations.filter(F.col("votes_count") > min(thresholds))
    crossing_aggs = (
        first_poll_above(threshold).alias(f"above_{threshold}")
        for threshold in thresholds
    )
    return eligible_observations.groupBy("product_id").agg(*crossing_aggs, *extra_aggs)


def get_crossing_polls(
    crossings: DataFrame, thresholds: Sequence[int] = THRESHOLDS
) -> DataFrame:
    """Explode first crossings into distinct observations, which yield the same crossings as the full history."""
    return crossings.selectExpr(
        "product_id", f"inline(array_distinct({_crossings_array_sql(thresholds)}))"
    )


def get_changed_crossings(
    previous_polls: DataFrame,
    new_polls: DataFrame,
    thresholds: Sequence[int] = THRESHOLDS,
) -> DataFrame:
    """Recompute first crossings from the previous crossing polls and ``new_polls``, keeping only changed products."""
    combined = new_polls.unionByName(
        previous_polls.selectExpr("*", "seq AS known"), allowMissingColumns=True
    )
    crossings = get_first_crossings(
        combined, thresholds, F.collect_set("known").alias("known")
    )
    return crossings.filter(
        f"size(array_except({_crossings_array_sql(thresholds)}.seq, known)) > 0"
    ).drop("known")


def replay_alerts(
    crossings: DataFrame, thresholds: Sequence[int] = THRESHOLDS
) -> DataFrame:
    """Return the alerts that checking every observation in order would raise, using only the first crossings.

    For any recorded vote count, the next alert fires at the first observation above the next higher threshold,
    since any earlier one would already have alerted. A single ascending pass over the thresholds, starting from
    ``notified_votes``, therefore covers a product's full history regardless of its length or arrival order.
    """
    for threshold in sorted(thresholds):
        alert_sql = f"if(notified_votes < {threshold}, above_{threshold}, NULL)"
        crossings = crossings.withColumn(
            f"above_{threshold}", F.expr(alert_sql)
        ).withColumn(
            "notified_votes",
            F.expr(f"coalesce(above_{threshold}.votes_count, notified_votes)"),
        )
    return crossings.selectExpr(
        "product_id", f"inline({_crossings_array_sql(thresholds)})"
    ).select(
        "product_id",
        vote_tier("votes_count", thresholds).alias("tier"),
        "votes_count",
        *OBSERVATION_ORDER,
    )


def replay_hourly_alerts(
    polls: DataFrame, rules: AlertRules = DEFAULT_RULES
) -> DataFrame:
    """Simulate a run at every whole UTC hour, with no prior notifications, and return the alerts with their ``run_at``.

    A run cannot alert for a product without a new poll, so only the last poll of each hour is evaluated.
    """
    hourly_polls = (
        filter_polls_with_product_id(polls)
        .groupBy("product_id", ceil_time("observed_at").alias("run_at"))
        .agg(
            earliest_struct(["created_at"]).alias("opening"),
            latest_struct(["seq", "votes_count"]).alias("closing"),
        )
    )
    stored_created_at = F.first("opening.created_at").over(
        Window.partitionBy("product_id").orderBy("run_at")
    )
    runs = hourly_polls.select(
        "product_id",
        F.col("run_at").alias("observed_at"),
        "closing.*",
        stored_created_at.alias("created_at"),
    )
    crossings = get_first_crossings(
        filter_same_day_polls(runs, rules.time_zone), rules.thresholds
    )
    alerts = replay_alerts(
        crossings.withColumn("notified_votes", F.lit(0)), rules.thresholds
    )
    return alerts.selectExpr(
        "product_id", "tier", "observed_at AS run_at", "votes_count"
    )


def _crossings_array_sql(thresholds: Sequence[int]) -> str:
    return f"array_compact(array({', '.join(f'above_{threshold}' for threshold in thresholds)}))"
