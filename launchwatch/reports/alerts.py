"""Reports on alert reach, missed alerts and duplicate alerts.

Audiences are aggregated per company rather than per (product, handle) pair to avoid join fan-out: an app store
with many products and many people costs O(products + people) instead of O(products * people).
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchwatch.functions.days import local_date
from launchwatch.functions.tiers import vote_tier
from launchwatch.operators.joins import with_match_flag, many_to_many_join, skew_join
from launchwatch.operators.numbering import number_rows
from launchwatch.operators.reach import count_reach, split_reach
from launchwatch.rules import DEFAULT_RULES, THRESHOLDS, AlertRules
from launchwatch.session import materialize
from launchwatch.sources.tables import MESSAGE_KEY
from launchwatch.steps.alerts import (
    distinct_notifications,
    get_high_water_marks,
    filter_same_day_polls,
    with_notified_votes,
)
from launchwatch.steps.ingest import filter_polls_with_votes
from launchwatch.steps.lookups import get_short_links
from launchwatch.steps.matching import get_linked_companies
from launchwatch.steps.stakeholders import (
    STAKEHOLDER_KEY,
    get_audience_sizes,
    get_company_handles,
)

CANDIDATE_THRESHOLDS = tuple(range(25, 501, 25))


def notifications_by_votes(notifications: DataFrame) -> DataFrame:
    """Rank distinct notifications by descending vote count and add each product's ``high_water`` mark."""
    high_water_marks = get_high_water_marks(notifications).toDF(
        "product_id", "high_water"
    )
    deduplicated = skew_join(
        distinct_notifications(notifications), high_water_marks, "product_id", "left"
    )
    ranked = number_rows(
        deduplicated,
        [F.desc_nulls_first("num_votes"), F.asc_nulls_last("product_id")],
        "place",
    )
    return ranked.select("place", "product_id", "num_votes", "copies", "high_water")


def product_status(
    products: DataFrame,
    counts: DataFrame,
    links: DataFrame,
    stakeholders: DataFrame,
    new_notifications: DataFrame,
    outbox: DataFrame,
    thresholds: Sequence[int] = THRESHOLDS,
) -> DataFrame:
    """Summarize each product's status after the cycle that raised ``new_notifications``."""
    company_links = get_linked_companies(links)
    metric_dfs = [
        counts,
        company_links.groupBy("product_id").agg(
            F.expr("min(company_id) AS company_id")
        ),
        count_reach(
            company_links,
            stakeholders.select(*STAKEHOLDER_KEY).dropna().distinct(),
            "product_id",
            *STAKEHOLDER_KEY,
            "people",
        ),
        new_notifications.groupBy("product_id").agg(
            F.max(vote_tier("num_votes", thresholds)).alias("alert_tier")
        ),
        outbox.groupBy("product_id").agg(F.expr("count(*) AS messages")),
    ]
    for metric_df in metric_dfs:
        products = products.join(metric_df, "product_id", "left")
    return products.select(
        "product_id",
        "product_url",
        "votes_count",
        "company_id",
        "people",
        "alert_tier",
        "messages",
    ).fillna(0, ["people", "messages"])


def reach_funnel(
    products: DataFrame,
    counts: DataFrame,
    links: DataFrame,
    stakeholders: DataFrame,
    link_lookups: DataFrame,
    rules: AlertRules = DEFAULT_RULES,
) -> DataFrame:
    """Count the above-threshold products at each stage of the message delivery funnel, by day and tier."""
    popular = (
        products.join(counts, "product_id")
        .select(
            "product_id",
            "redirect_url",
            local_date("created_at", rules.time_zone).alias("local_day"),
            vote_tier("votes_count", rules.thresholds).alias("tier"),
        )
        .filter("local_day IS NOT NULL AND tier IS NOT NULL")
    )
    link_status = (
        with_match_flag(links, stakeholders, "company_id", "is_staffed")
        .groupBy("product_id")
        .agg(
            F.expr("any(company_id IS NOT NULL) AS is_linked"),
            F.expr("any(is_staffed) AS is_staffed"),
        )
    )
    popular = popular.join(link_status, "product_id", "left").join(
        get_audience_sizes(links, stakeholders), "product_id", "left"
    )
    return (
        skew_join(popular, get_short_links(link_lookups), "redirect_url", "left")
        .groupBy("local_day", "tier")
        .agg(
            F.expr("count(*) AS products"),
            F.expr("count(is_linked) AS examined"),
            F.expr("count_if(is_linked) AS linked"),
            F.expr("count_if(is_staffed) AS staffed"),
            F.expr("count(audience) AS reachable"),
            F.expr(
                "count(audience) FILTER (WHERE short_url IS NOT NULL) AS deliverable"
            ),
            F.expr(
                "coalesce(sum(audience) FILTER (WHERE short_url IS NOT NULL), 0) AS messages"
            ),
        )
    )


def missed_alerts(
    polls: DataFrame, notifications: DataFrame, rules: AlertRules = DEFAULT_RULES
) -> DataFrame:
    """Find products with no alert for the tier reached on launch day, and whether the high-water mark ``blocked`` it."""
    qualifying_polls = filter_same_day_polls(
        polls.filter(F.col("votes_count") > min(rules.thresholds)), rules.time_zone
    )
    peaks = qualifying_polls.groupBy("product_id").agg(
        F.expr("max(votes_count) AS peak_votes")
    )
    return (
        with_notified_votes(peaks, get_high_water_marks(notifications))
        .select(
            "product_id",
            "peak_votes",
            vote_tier("peak_votes", rules.thresholds).alias("earned_tier"),
            "notified_votes",
            F.coalesce(vote_tier("notified_votes", rules.thresholds), F.lit(0)).alias(
                "alerted_tier"
            ),
        )
        .filter("earned_tier > alerted_tier")
        .selectExpr("*", "notified_votes >= earned_tier AS blocked")
    )


def repeated_alerts(
    notifications: DataFrame,
    links: DataFrame,
    stakeholders: DataFrame,
    thresholds: Sequence[int] = THRESHOLDS,
) -> DataFrame:
    """Find duplicate alerts for the same product and tier, and count the resulting surplus messages."""
    duplicates = (
        _with_tier(notifications, thresholds)
        .groupBy("product_id", "tier")
        .agg(
            F.expr("count(*) AS alerts"),
            F.expr("min(notification_id) AS first_notification_id"),
            F.expr("min_by(num_votes, notification_id) AS first_votes"),
        )
        .filter("alerts > 1")
    )
    return duplicates.join(
        get_audience_sizes(links, stakeholders), "product_id", "left"
    ).selectExpr(
        *duplicates.columns,
        "coalesce(audience, 0) AS recipients",
        "(alerts - 1) * coalesce(audience, 0) AS surplus_messages",
    )


def recipient_load(
    notifications: DataFrame,
    products: DataFrame,
    links: DataFrame,
    stakeholders: DataFrame,
    rules: AlertRules = DEFAULT_RULES,
) -> DataFrame:
    """Count the alerts each handle receives, in total and on its busiest day."""
    tiered_notifications = _with_tier(notifications, rules.thresholds)
    alert_counts = tiered_notifications.groupBy("product_id").agg(
        F.expr("count(DISTINCT tier) AS alerts")
    )
    launch_days = products.filter("created_at IS NOT NULL").select(
        "product_id", local_date("created_at", rules.time_zone).alias("day")
    )
    alerted_products = materialize(
        alert_counts.join(launch_days, "product_id").selectExpr("*", "1L AS products")
    )
    company_links = get_linked_companies(links).join(
        alerted_products, "product_id", "left_semi"
    )
    handles = get_company_handles(stakeholders)
    reach = split_reach(company_links, handles, "product_id", "company_id", "handle")

    agg_exprs = [F.expr("sum(alerts) AS alerts"), F.expr("sum(products) AS products")]
    company_totals = (
        reach.main.join(alerted_products, "product_id")
        .groupBy("company_id", "day")
        .agg(*agg_exprs)
    )
    main_company_load = skew_join(handles, company_totals, "company_id").drop(
        "company_id"
    )
    other_company_load = skew_join(reach.extra, alerted_products, "product_id").drop(
        "product_id"
    )
    return (
        main_company_load.unionByName(other_company_load)
        .groupBy("handle", "day")
        .agg(*agg_exprs)
        .groupBy("handle")
        .agg(
            *agg_exprs,
            F.expr("min_by(day, struct(-alerts, day)) AS busiest_day"),
            F.expr("max(alerts) AS busiest_day_alerts"),
        )
    )


def threshold_sweep(
    polls: DataFrame,
    links: DataFrame,
    stakeholders: DataFrame,
    thresholds: Sequence[int] = CANDIDATE_THRESHOLDS,
) -> DataFrame:
    """Count the products that would exceed each candidate threshold, and the resulting messages, per feed day."""
    peaks = (
        filter_polls_with_votes(polls)
        .groupBy("feed_day", "product_id")
        .agg(F.expr("max(votes_count) AS peak"))
    )
    histogram = (
        peaks.join(get_audience_sizes(links, stakeholders), "product_id", "left")
        .groupBy("feed_day", "peak")
        .agg(
            F.expr("count(*) AS launches"),
            F.expr("coalesce(sum(audience), 0) AS audience"),
        )
    )
    return (
        histogram.withColumn(
            "threshold", F.explode(F.lit(list(thresholds)).cast("array<bigint>"))
        )
        .groupBy("feed_day", "threshold")
        .agg(
            F.expr("sum(if(peak > threshold, launches, 0)) AS products"),
            F.expr(
                "sum(if(peak > threshold, launches, 0)) / sum(launches) AS product_share"
            ),
            F.expr("sum(if(peak > threshold, audience, 0)) AS messages"),
        )
    )


def delivery_audit(
    notifications: DataFrame,
    links: DataFrame,
    stakeholders: DataFrame,
    messages: DataFrame,
    as_of: datetime,
    thresholds: Sequence[int] = THRESHOLDS,
) -> DataFrame:
    """Reconcile expected and outbox messages, returning ``queued`` and ``sent`` counts and an outcome for each.

    Notifications are recorded whether or not their messages are sent, so only this reconciliation reveals missed or
    duplicate deliveries. Messages with a null product, tier or handle are ignored.
    """
    alerts = materialize(
        _with_tier(notifications, thresholds).select("product_id", "tier").distinct()
    )
    company_alerts = skew_join(alerts, get_linked_companies(links), "product_id")
    expected_messages = many_to_many_join(
        company_alerts, get_company_handles(stakeholders), "company_id"
    )
    all_messages = expected_messages.selectExpr(
        *MESSAGE_KEY, "true AS is_owed"
    ).unionByName(
        messages.dropna(subset=MESSAGE_KEY).select(*MESSAGE_KEY, "send_at", "sent_at"),
        allowMissingColumns=True,
    )
    totals = all_messages.groupBy(*MESSAGE_KEY).agg(
        F.expr("any(is_owed) AS is_owed"),
        F.expr("count_if(is_owed IS NULL) AS queued"),
        F.expr("count(sent_at) AS sent"),
        (F.max("send_at") > as_of).alias("is_waiting"),
    )
    outcome_sql = """
        CASE WHEN is_recorded IS NULL THEN 'unrecorded'
             WHEN is_owed IS NULL THEN 'not_owed'
             WHEN queued = 0 THEN 'never_queued'
             WHEN sent > 1 THEN 'repeated'
             WHEN sent = 1 THEN 'sent'
             WHEN is_waiting THEN 'waiting'
             ELSE 'lost' END
    """
    audited = skew_join(
        totals, alerts.selectExpr("*", "true AS is_recorded"), alerts.columns, "left"
    )
    return audited.selectExpr(
        *MESSAGE_KEY, "queued", "sent", f"{outcome_sql} AS outcome"
    )


def _with_tier(notifications: DataFrame, thresholds: Sequence[int]) -> DataFrame:
    tiered_notifications = notifications.withColumn(
        "tier", vote_tier("num_votes", thresholds)
    )
    return tiered_notifications.filter("product_id IS NOT NULL AND tier IS NOT NULL")
