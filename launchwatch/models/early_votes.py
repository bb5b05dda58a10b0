"""Predict a launch's first-day votes from its first two hours.

Models are trained on products first polled before ``train_before`` and applied to those first polled at or after
``predict_from``. Leave a one-day gap between the two so that every training label is known at prediction time.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchwatch.functions.days import HOUR, elapsed_time, floor_time
from launchwatch.models.linear import fit_linear, fit_logistic
from launchwatch.session import materialize
from launchwatch.steps.ingest import filter_polls_with_votes

EARLY_HOURS = 2
OUTCOME_HOURS = 24

_SPAN = 12 * HOUR

# Votes grow roughly in proportion to the current count, so counts and rates are log-transformed.
_FEATURES = (
    "log1p(early_votes)",
    "log1p(opening_votes)",
    "log1p(early_comments)",
    "watched_hours",
    "ln(opening_age)",
    "ln(opening_age + watched_hours)",
    "log1p(early_votes / (opening_age + watched_hours))",
    "log1p(greatest(early_votes - opening_votes, 0) / greatest(watched_hours, 0.1))",
    "watched_hours = 0",
    "if(watched_hours = 0, log1p(early_votes), 0)",
)


def build_launch_examples(polls: DataFrame) -> DataFrame:
    """Return one row per product with its early-poll features and first-day ``peak_votes`` and ``final_votes``.

    Only first, last and maximum values are used, so duplicate deliveries do not affect the result.
    """
    # Adding a time bucket to the join key reduces skew from continuously polled products.
    first_bucket = floor_time("first_polled", _SPAN)
    buckets = F.sequence(
        F.unix_micros(first_bucket),
        F.unix_micros("first_polled") + OUTCOME_HOURS * HOUR,
        F.lit(_SPAN),
    )
    first_polls = polls.groupBy("product_id").agg(
        F.expr("min(observed_at) AS first_polled")
    )
    early_filter = f"FILTER (WHERE hours <= {EARLY_HOURS})"
    return (
        polls.withColumn("span", F.unix_micros(floor_time("observed_at", _SPAN)))
        .join(
            first_polls.withColumn("span", F.explode(buckets)), ["product_id", "span"]
        )
        .withColumn("hours", elapsed_time("first_polled", "observed_at", HOUR))
        .withColumn("age", elapsed_time("created_at", "first_polled", HOUR))
        .filter(f"hours <= {OUTCOME_HOURS}")
        .groupBy("product_id", "first_polled")
        .agg(
            F.expr(
                "greatest(min_by(votes_count, struct(observed_at, seq)), 0) AS opening_votes"
            ),
            F.expr(
                f"greatest(max_by(votes_count, struct(observed_at, seq)) {early_filter}, 0) AS early_votes"
            ),
            F.expr(
                f"greatest(max(comments_count) {early_filter}, 0) AS early_comments"
            ),
            F.expr(f"max(hours) {early_filter} AS watched_hours"),
            # The creation time can be null or later than the first poll.
            F.expr(
                f"least(greatest(coalesce(max(age) {early_filter}, 0.2), 0.05), {OUTCOME_HOURS}) AS opening_age"
            ),
            F.expr("max(votes_count) AS peak_votes"),
            F.expr("max_by(votes_count, struct(observed_at, seq)) AS final_votes"),
        )
    )


def predict_breakout(
    polls: DataFrame, train_before: datetime, predict_from: datetime, votes: int = 100
) -> DataFrame:
    """Predict the ``probability`` that a product exceeds ``votes`` votes within a day of its first poll."""
    training, to_predict = _split_by_time(
        filter_polls_with_votes(polls), train_before, predict_from
    )
    fallback = F.expr(f"early_votes / {votes + 1}")
    probability = fit_logistic(
        training, _FEATURES, f"peak_votes > {votes:d}", untrained=fallback
    )
    exceeds_threshold = F.col("early_votes") > votes
    return to_predict.select(
        "product_id",
        "first_polled",
        F.when(exceeds_threshold, 1.0).otherwise(probability).alias("probability"),
    )


def forecast_votes(
    polls: DataFrame, train_before: datetime, predict_from: datetime
) -> DataFrame:
    """Return a ``forecast`` of each product's votes one day after its first poll."""
    training, to_predict = _split_by_time(
        filter_polls_with_votes(polls).filter("votes_count >= 0"),
        train_before,
        predict_from,
    )
    log_votes = fit_linear(
        training, _FEATURES, "log1p(final_votes)", untrained=F.log1p("early_votes")
    )
    forecast = F.least(F.greatest(F.expm1(log_votes), F.lit(0.0)), F.lit(2.0**63))
    return to_predict.select("product_id", "first_polled", forecast.alias("forecast"))


def _split_by_time(
    polls: DataFrame, train_before: datetime, predict_from: datetime
) -> tuple[DataFrame, DataFrame]:
    examples = materialize(build_launch_examples(polls))
    return examples.filter(F.col("first_polled") < train_before), examples.filter(
        F.col("first_polled") >= predict_from
    )
